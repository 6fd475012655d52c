"""Stage a source idempotently, without ever reusing the output of an interrupted write.

Each attempt writes to a new subdirectory of the target, then writes a checksum manifest
(``receipt``) with each file's name and digest, and only then records both in a completion marker.
A target without a marker is incomplete and is staged again, whatever files it contains; Spark's own
``mode("ignore")`` would accept it. Staged data is rejected if any file has been modified, removed
or added, but the target can be moved.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from evenhand.session import temporary_settings
from evenhand.sources.digests import compute_file_digests
from evenhand.sources.files import MAX_FILES_IN_MESSAGE, relative_file_path
from evenhand.sources.storage import Folder

COMPLETE_MARKER = "_COMPLETE"
SCHEMA_FILE = "_schema.json"

# Checksums shuffle only one row per split, so AQE replanning is not worth a job per stage.
SINGLE_JOB_SETTINGS = {"spark.sql.adaptive.enabled": "false"}

# A callable defers opening the source, which may no longer be available on a rerun.
Source = DataFrame | Callable[[], DataFrame]


def resolve_source(source: Source) -> DataFrame:
    """Return the source as a DataFrame, calling it first if it is a callable."""
    return source if isinstance(source, DataFrame) else source()


def write_once(
    spark: SparkSession, target: str, write: Callable[[str], None], verify: bool = True
) -> str:
    """Run ``write`` under ``target`` unless it already completed, and return its output directory.

    Files from a previous run are read once to verify their checksums, and an ``OSError`` lists
    those that do not match. Disable ``verify`` for immutable storage.
    """
    folder = Folder(spark, target)
    if folder.has(COMPLETE_MARKER):
        staged_dirs = json.loads(folder.read_marker(COMPLETE_MARKER))
        if not all(
            folder.has(staged_dirs.get(key, key)) for key in ("data", "receipt")
        ):
            raise OSError(
                f"{target} is marked complete, but its files or their receipt are gone"
            )
        if verify:
            _verify_checksums(
                spark,
                f"{target}/{staged_dirs['data']}",
                f"{target}/{staged_dirs['receipt']}",
            )
    else:
        staged_dirs = {key: folder.reserve(key) for key in ("data", "receipt")}
        write(f"{target}/{staged_dirs['data']}")
        checksums_df = _compute_checksums(spark, f"{target}/{staged_dirs['data']}")
        with temporary_settings(spark, SINGLE_JOB_SETTINGS):
            checksums_df.write.json(f"{target}/{staged_dirs['receipt']}")
        folder.write_marker(COMPLETE_MARKER, json.dumps(staged_dirs))
    return f"{target}/{staged_dirs['data']}"


def stage_once(
    spark: SparkSession,
    source: Source,
    target: str,
    partition_by: Sequence[str] = (),
    verify: bool = True,
) -> DataFrame:
    """Write ``source`` as Parquet under ``target`` once, and return the staged DataFrame.

    Later calls write nothing and do not read the source. See :func:`write_once` for ``verify``.
    """

    def write_parquet(path: str) -> None:
        df = resolve_source(source)
        df.write.partitionBy(*partition_by).parquet(path)
        # An empty partitioned table has no data files to infer the schema from.
        Folder(spark, path).write_marker(SCHEMA_FILE, df.schema.json())

    path = write_once(spark, target, write_parquet, verify)
    schema = StructType.fromJson(
        json.loads(Folder(spark, path).read_marker(SCHEMA_FILE))
    )
    return spark.read.schema(schema).parquet(path)


def _compute_checksums(spark: SparkSession, path: str) -> DataFrame:
    return compute_file_digests(spark, [path]).select(
        relative_file_path(spark, path).alias("name"), "digest"
    )


def _verify_checksums(spark: SparkSession, path: str, checksums_path: str) -> None:
    actual_df = _compute_checksums(spark, path)
    combined_df = actual_df.union(spark.read.json(checksums_path, actual_df.schema))
    unmatched_df = (
        combined_df.groupBy("name", "digest")
        .count()
        .filter("count = 1")
        .select("name")
        .distinct()
    )
    if changed_files := [
        row.name for row in unmatched_df.orderBy("name").take(MAX_FILES_IN_MESSAGE)
    ]:
        raise OSError(
            f"{path} is marked complete, but files have changed: {', '.join(changed_files)}"
        )
