"""Resolve the columns of each CSV file from its own header.

Spark applies one header to all files in a read, so values silently end up in the wrong columns when
the files differ in column order. This module reads the first bytes of every file and groups the
files into *layouts*, each of which Spark can then read with the correct column names.
"""

from __future__ import annotations

import csv
import io
import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import islice
from pathlib import PurePosixPath
from typing import BinaryIO, NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import SparkSession

from evenhand.sources.files import MissingColumnsError, group_files, list_files
from evenhand.sources.storage import literal_path

COMPRESSIONS = {".gz": "gzip", ".bz2": "bz2", ".zst": "zstd"}

# A first line that reaches this length is rejected as a header.
MAX_HEADER_LENGTH = 2**22

# Files above this size (four default Spark splits) are too large for a single task.
LARGE_FILE_BYTES = 2**29


class Layout(NamedTuple):
    """A group of files with the same header and line ending.

    Attributes:
        header, ending: The raw header text and line ending, without a byte order mark.
        names: The header's column names after :func:`deduplicate_column_names`.
        paths: The paths to pass to a reader, with ``recursiveFileLookup``, to read only ``files``.
        large: Whether the files are uncompressed and each exceeds :data:`LARGE_FILE_BYTES`.
    """

    header: str
    ending: str
    names: list[str]
    files: list[str]
    paths: list[str]
    large: bool

    def renamed(self, aliases: Mapping[str, str]) -> list[str]:
        """Return each field's alias (matched case-insensitively) or a placeholder, in file order."""
        alias_by_name = {name.lower(): alias for name, alias in aliases.items()}
        return [
            alias_by_name.get(name.lower(), f"_extra{i}")
            for i, name in enumerate(self.names)
        ]


def read_layouts(
    spark: SparkSession, path: str, options: Mapping[str, str] | None = None
) -> list[Layout]:
    """Return the layouts of all non-empty files under a path, ordered by their first file's name.

    ``options`` are Spark CSV reader options. The separator, quote, encoding, ``multiLine`` and
    file filter options are honored.
    """
    normalized_options = {
        key.lower(): str(value) for key, value in (options or {}).items()
    }
    read_header = partial(
        _read_first_record,
        encoding=normalized_options.get(
            "encoding", normalized_options.get("charset", "utf-8")
        ),
        multi_line=normalized_options.get("multiline", "").lower() == "true",
        delimiter=get_separator(normalized_options),
        quotechar=normalized_options.get("quote", '"'),
    )

    def get_layout_key(opened: BinaryIO, file: str) -> str:
        n_bytes = opened.seek(0, io.SEEK_END)
        opened.seek(0)
        is_large = (
            n_bytes > LARGE_FILE_BYTES
            and PurePosixPath(file).suffix not in COMPRESSIONS
        )
        return json.dumps([*read_header(opened, file), is_large])

    layouts = []
    for layout_key, files in group_files(
        spark, list_files(spark, path, **normalized_options), get_layout_key
    ).items():
        raw_header, names, is_large = json.loads(layout_key)
        if names:
            header = raw_header.removesuffix("\n").removesuffix("\r")
            line_ending = raw_header[len(header) :] or "\n"
            paths = list(map(literal_path, files))
            layouts.append(
                Layout(
                    header,
                    line_ending,
                    deduplicate_column_names(names),
                    files,
                    paths,
                    is_large,
                )
            )
    # Listing a directory is much faster than looking up its files individually.
    return [layouts[0]._replace(paths=[path])] if len(layouts) == 1 else layouts


def get_separator(options: Mapping[str, str]) -> str:
    """Return the field separator specified by Spark CSV reader options."""
    normalized_options = {key.lower(): value for key, value in options.items()}
    return normalized_options.get(
        "sep", normalized_options.get("delimiter", ",")
    ).replace(r"\t", "\t")


def merge_column_names(layouts: Sequence[Layout], path: str) -> list[str]:
    """Return all layouts' columns in first-seen order. Raises ``ValueError`` if there are none."""
    if not layouts:
        raise ValueError(f"{path} has no header to take column names from")
    names: dict[str, str] = {}
    for layout in layouts:
        for name in layout.names:
            names.setdefault(name.lower(), name)
    return list(names.values())


def require_header_columns(layouts: Sequence[Layout], names: Sequence[str]) -> None:
    """Raise :class:`MissingColumnsError` if a header lacks any of ``names``, ignoring case."""
    missing_by_file = {}
    for layout in layouts:
        header_columns = {name.lower() for name in layout.names}
        if missing := [name for name in names if name.lower() not in header_columns]:
            missing_by_file |= dict.fromkeys(layout.files, missing)
    if missing_by_file:
        raise MissingColumnsError(missing_by_file)


def deduplicate_column_names(header: Iterable[str]) -> list[str]:
    """Keep each name's first occurrence and add a numeric suffix to duplicates, ignoring case."""
    names: dict[str, str] = {}
    for index, raw_name in enumerate(header):
        base_name = raw_name or f"unnamed_{index}"
        name, suffix = base_name, 0
        while name.lower() in names:
            suffix += 1
            name = f"{base_name}_{suffix}"
        names[name.lower()] = name
    return list(names.values())


def _read_first_record(
    opened: BinaryIO, file: str, encoding: str, multi_line: bool, **dialect: str
) -> tuple[str, list[str]]:
    """Return the raw text and parsed fields of the first non-empty record."""
    if compression := COMPRESSIONS.get(PurePosixPath(file).suffix):
        opened = pa.input_stream(opened, compression)
    text_stream = io.TextIOWrapper(
        opened, encoding, "replace", newline="" if multi_line else "\n"
    )
    consumed_lines: list[str] = []

    def iter_lines() -> Iterator[str]:
        while line := text_stream.readline(MAX_HEADER_LENGTH):
            if len(line) == MAX_HEADER_LENGTH or "\0" in line:
                raise csv.Error("its first line is not a line of text")
            line = line if consumed_lines else line.removeprefix("﻿")
            if consumed_lines or line.strip("\r\n"):
                consumed_lines.append(line)
                yield line

    try:
        names = next(
            csv.reader(islice(iter_lines(), None if multi_line else 1), **dialect), []
        )
    except csv.Error as error:
        raise ValueError(f"{unquote(file)} has no readable header: {error}") from error
    return "".join(consumed_lines), names
