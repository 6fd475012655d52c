"""Inspect every file of a table, where Spark's readers would assume that one is representative.

Files are identified by the percent-encoded URIs that Spark reports.
"""

from __future__ import annotations

import io
import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cache
from typing import BinaryIO
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from evenhand.sources.storage import Folder, resolve_hadoop_path

# Open up to this many files on the driver without a job, like Spark's parallel listing threshold.
FEW_FILES = 32
FILES_PER_TASK = 1000

# Maps Hadoop URI schemes to their Arrow equivalents, where they differ.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

MAX_FILES_IN_MESSAGE = 5

# Takes an open file and its URI, reads a small part of the file, and returns a description.
FileDescriber = Callable[[BinaryIO, str], str]


class MissingColumnsError(ValueError):
    """Raised when files lack required columns. ``lacking`` maps each file to its missing ones."""

    def __init__(self, missing_by_file: Mapping[str, Sequence[str]]) -> None:
        self.lacking = dict(sorted(missing_by_file.items()))
        shown_files = list(self.lacking)[:MAX_FILES_IN_MESSAGE]
        messages = [
            f"{unquote(f)} lacks required columns: {', '.join(missing_by_file[f])}"
            for f in shown_files
        ]
        if len(missing_by_file) > len(shown_files):
            messages.append(
                f"and so do {len(missing_by_file) - len(shown_files)} more files"
            )
        super().__init__("; ".join(messages))


def list_files(spark: SparkSession, path: str, **options: str) -> list[str]:
    """Recursively list the files Spark would read under ``path``, sorted, without opening them."""
    reader = spark.read.option("recursiveFileLookup", True).options(**options)
    return sorted(reader.load(path, "binaryFile").inputFiles())


def relative_file_path(
    spark: SparkSession, folder: str, file_col: str = "file"
) -> Column:
    """Return a file's decoded path relative to ``folder``, which is stable if the folder moves."""
    prefix_pattern = rf"^[^/]*(//[^/]*)?+(/[^/]+){{{Folder(spark, folder).depth()}}}/?"
    return _decode_uri(F.regexp_replace(file_col, prefix_pattern, ""))


def input_file_path() -> Column:
    """Return the decoded URI of a row's source file, e.g. for an error message."""
    return _decode_uri(F.col("_metadata.file_path"))


def group_files(
    spark: SparkSession, files: Sequence[str], describe: FileDescriber
) -> dict[str, list[str]]:
    """Group files by the result of ``describe``, such as a header or a footer's columns.

    Executors open the files through Arrow and return each distinct description once per task. If
    Arrow cannot open a file because only Spark has the connector or credentials, the driver falls
    back to Spark's own connector. No file is skipped.
    """
    if len(files) > FEW_FILES:
        descriptions = dict(_describe_on_executors(spark, files, describe))
    else:
        descriptions = dict(enumerate(_describe_through_arrow(files, describe)))
    groups = defaultdict(list)
    for index, file in enumerate(files):
        if descriptions[index] is None:
            with io.BufferedReader(_HadoopFile(spark, file)) as stream:
                descriptions[index] = describe(stream, file)
        groups[descriptions[index]].append(file)
    return dict(groups)


def _decode_uri(uri: Column) -> Column:
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def _describe_on_executors(
    spark: SparkSession, files: Sequence[str], describe: FileDescriber
) -> Iterator[tuple[int, str | None]]:
    def describe_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            descriptions = _describe_through_arrow(batch["file"].to_pylist(), describe)
            table = pa.table(
                {
                    "finding": pa.array(descriptions, pa.string()),
                    "place": batch["place"],
                }
            )
            yield from table.group_by("finding").aggregate(
                [("place", "list")]
            ).to_batches()

    n_tasks = max(
        math.ceil(len(files) / FILES_PER_TASK), spark.sparkContext.defaultParallelism
    )
    files_df = spark.createDataFrame(
        pa.table({"place": range(len(files)), "file": files})
    )
    descriptions_df = files_df.repartition(n_tasks, "place").mapInArrow(
        describe_partition, "finding string, place_list array<long>"
    )
    return (
        (index, description)
        for description, indices in descriptions_df.collect()
        for index in indices
    )


def _describe_through_arrow(
    files: Sequence[str], describe: FileDescriber
) -> list[str | None]:
    """Return each file's description, or ``None`` for a file that Arrow cannot open."""
    get_file_system = cache(_get_arrow_file_system)

    def try_describe(file: str) -> str | None:
        uri = urlsplit(file)
        if (file_system := get_file_system(uri.scheme, uri.netloc)) is None:
            return None
        try:
            with file_system.open_input_file(
                _to_arrow_path(file_system, uri.netloc, uri.path)
            ) as stream:
                return describe(stream, file)
        except OSError:
            return None

    return list(map(try_describe, files))


def _get_arrow_file_system(scheme: str, authority: str) -> FileSystem | None:
    try:
        return FileSystem.from_uri(
            f"{ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
        )[0]
    except (OSError, pa.ArrowException):
        return None


def _to_arrow_path(file_system: FileSystem, authority: str, path: str) -> str:
    """Build an Arrow path, which on an object store starts with the bucket or container."""
    bucket = (
        ""
        if file_system.type_name in ("local", "hdfs")
        else authority.partition("@")[0]
    )
    return bucket + unquote(path)


class _HadoopFile(io.RawIOBase):
    """A seekable reader for any file system Spark supports. Fetches only the requested bytes."""

    def __init__(self, spark: SparkSession, file: str) -> None:
        self._stream, self._at = None, 0
        file_system, path = resolve_hadoop_path(spark, unquote(file))
        self._size = file_system.getFileStatus(path).getLen()
        self._stream = file_system.open(path)

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._at = (
            offset
            + {io.SEEK_SET: 0, io.SEEK_CUR: self._at, io.SEEK_END: self._size}[whence]
        )
        return self._at

    def readinto(self, buffer) -> int:
        if self._at >= self._size:
            return 0
        self._stream.seek(self._at)
        data = self._stream.readNBytes(len(buffer))
        buffer[: len(data)] = data
        self._at += len(data)
        return len(data)

    def close(self) -> None:
        if self._stream is not None and not self.closed:
            self._stream.close()
        super().close()
