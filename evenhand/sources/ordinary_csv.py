"""Read CSV files written by spreadsheets and DataFrame libraries, with or without a schema.

Each file is read using its own header, so files may differ in column order and line endings.
Duplicate column names get the suffixes ``_1``, ``_2`` and so on after the first occurrence. Quoted
fields may contain line breaks, which forces Spark's reader to process a whole file in one task.
Large files are therefore split into records by :mod:`evenhand.sources.records`, and each record is
passed to the same parser.

``options`` are passed to Spark's CSV reader, such as ``sep`` or an ASCII-compatible ``encoding``.
Even a large file is read in one task if it is compressed or if any option outside
:data:`SPLITTABLE_OPTIONS` is overridden.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from evenhand.functions.expressions import named_exprs, quoted, text
from evenhand.sources import csv
from evenhand.sources.headers import (
    Layout,
    merge_column_names,
    read_layouts,
    require_header_columns,
    get_separator,
)
from evenhand.sources.records import assemble_multiline_records
from evenhand.sources.storage import store_with_metrics, scratch_table

# Common representations of a missing value, in addition to the empty field.
NULL_MARKERS = (
    *("NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan", "<NA>"),
    *("#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"),
)

READER_OPTIONS = csv.PARSER_OPTIONS | dict.fromkeys(
    ("header", "multiLine", "recursiveFileLookup"), "true"
)

# Options that do not affect quoting, line endings or character encoding.
SPLITTABLE_OPTIONS = {"sep", "delimiter", "pathglobfilter", "maxcolumns"}

FILE_COL = "_file"


class CsvReadResult(NamedTuple):
    """Typed ``records``, and ``(file, line)`` for ``malformed`` ones with the wrong field count."""

    records: DataFrame
    malformed: DataFrame
    n_malformed: int


def read_files(
    spark: SparkSession,
    path: str,
    options: Mapping[str, str] | None = None,
    null_markers: Sequence[str] = NULL_MARKERS,
) -> CsvReadResult:
    """Read a file or directory, inferring the schema from all records in all files.

    A column is ``bigint`` if all its values are 64-bit integers, ``double`` if they are numbers or
    infinities, and ``string`` otherwise or if it has no values. The files are parsed only once:
    types are inferred while the string fields are written to a scratch table. Raises
    ``MissingColumnsError`` if a file lacks a column that another file has.
    """
    options = READER_OPTIONS | dict(options or {})
    layouts = read_layouts(spark, path, options)
    # Use positional aliases until the end to avoid name collisions with internal columns.
    aliases = {
        name: f"field{index}"
        for index, name in enumerate(merge_column_names(layouts, path))
    }
    fields_df, metrics = store_with_metrics(
        _read_text_fields(spark, layouts, aliases, options, null_markers).drop(
            csv.LINE_COL
        ),
        scratch_table,
        types=csv.type_inference_sql(list(aliases.values())),
        n_malformed=f"count({csv.CORRUPT_RECORD_COL})",
    )
    typed_cols = (
        F.col(alias).cast(data_type)
        for alias, data_type in zip(aliases.values(), metrics["types"])
    )
    malformed_df = fields_df.select(
        *named_exprs(file=FILE_COL, line=csv.CORRUPT_RECORD_COL)
    ).filter("line IS NOT NULL")
    records_df = (
        fields_df.filter(f"{csv.CORRUPT_RECORD_COL} IS NULL")
        .select(*typed_cols)
        .toDF(*aliases)
    )
    return CsvReadResult(records_df, malformed_df, metrics["n_malformed"])


def read_and_validate_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    options: Mapping[str, str] | None = None,
    null_markers: Sequence[str] = NULL_MARKERS,
) -> DataFrame:
    """Return ``(reason, line, *schema)`` per record; the first two are null for valid records.

    Extra columns are ignored. Raises ``MissingColumnsError`` if a file lacks a ``schema`` column.
    """
    options = READER_OPTIONS | dict(options or {})
    layouts = read_layouts(spark, path, options)
    if not layouts:
        raise ValueError(f"{path} has no header to find the columns by")
    fields_df = _read_text_fields(
        spark, layouts, {n: n for n in schema.names}, options, null_markers
    )
    # Integer columns that contain nulls are often exported as floats, such as 3.0.
    integer_cols = {
        field.name: F.regexp_replace(quoted(field.name), r"(?<=[0-9])\.0+\z", "")
        for field in schema
        if isinstance(field.dataType, IntegralType)
    }
    return csv.validate_and_cast(fields_df.withColumns(integer_cols), schema)


def _read_text_fields(
    spark: SparkSession,
    layouts: Sequence[Layout],
    aliases: Mapping[str, str],
    options: Mapping[str, str],
    null_markers: Sequence[str],
) -> DataFrame:
    """Return each record's :data:`FILE_COL`, line, corrupt record text and aliased fields."""
    require_header_columns(layouts, list(aliases))
    markers_sql = ", ".join(map(text, ("", *null_markers)))
    value_exprs = {
        a: f"if({quoted(a)} IN ({markers_sql}), NULL, {quoted(a)})"
        for a in aliases.values()
    }
    to_csv_options = {
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    overridden_keys = {
        key.lower()
        for key, value in options.items()
        if READER_OPTIONS.get(key) != value
    }

    def read_layout_files(layout: Layout) -> DataFrame:
        names = layout.renamed(aliases)
        parse = (
            _read_by_record
            if layout.large and overridden_keys <= SPLITTABLE_OPTIONS
            else _read_by_file
        )
        fields_df = parse(spark, layout, names, options)
        line = F.coalesce(
            csv.CORRUPT_RECORD_COL,
            F.to_csv(F.struct(*map(quoted, names)), to_csv_options),
        )
        return fields_df.select(
            FILE_COL,
            line.alias(csv.LINE_COL),
            csv.CORRUPT_RECORD_COL,
            *named_exprs(**value_exprs),
        )

    return reduce(DataFrame.union, map(read_layout_files, layouts))


def _read_by_file(
    spark: SparkSession,
    layout: Layout,
    names: Sequence[str],
    options: Mapping[str, str],
) -> DataFrame:
    # An explicit lineSep stops the parser from normalizing line breaks inside quoted fields.
    reader = spark.read.option("lineSep", layout.ending).options(**options)
    fields_df = reader.schema(csv.build_string_schema(names)).csv(layout.paths)
    return fields_df.select("*", F.col("_metadata.file_path").alias(FILE_COL))


def _read_by_record(
    spark: SparkSession,
    layout: Layout,
    names: Sequence[str],
    options: Mapping[str, str],
) -> DataFrame:
    text_df = spark.read.options(**options).text(
        layout.paths, lineSep=layout.ending[-1]
    )
    records_df = assemble_multiline_records(
        text_df, get_separator(options), layout.ending
    ).filter("record_no > 1")
    # Prepend an empty field so the parser does not drop a leading byte order mark. The parser also
    # treats U+FFFF as the end of the record, so escape it with U+FFFE.
    escaped = F.expr(
        r"replace(replace(record, '\ufffe', '\ufffe0'), '\uffff', '\ufffe1')"
    )
    prefixed = F.concat(F.lit(get_separator(options)), escaped)
    parsed = F.from_csv(
        prefixed, csv.build_string_schema(["_lead", *names]), dict(options)
    )
    output_exprs = {
        name: rf"replace(replace({quoted(name)}, '\ufffe1', '\uffff'), '\ufffe0', '\ufffe')"
        for name in names
    }
    output_exprs[csv.CORRUPT_RECORD_COL] = (
        f"if({csv.CORRUPT_RECORD_COL} IS NULL, NULL, {csv.LINE_COL})"
    )
    fields_df = records_df.select(
        *named_exprs(**{FILE_COL: "file", csv.LINE_COL: "record"}),
        F.inline(F.array(parsed)),
    )
    return fields_df.select(FILE_COL, *named_exprs(**output_exprs))
