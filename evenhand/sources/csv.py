"""Strict CSV reading on top of Spark's built-in parser.

Each file is read using its own header. Fields cannot contain line breaks, so large files can be
split across tasks; use :mod:`evenhand.sources.ordinary_csv` for files with multiline fields.

Each non-empty line is a record, and lines end in LF or CRLF. Fields are separated by commas and
may be quoted, with quotes escaped by doubling. Backslashes are literal and whitespace is not
trimmed. Empty and ``N/A`` fields are null, quoted or not. A record is malformed when it has the
wrong number of fields (``field_count``), an invalid integer field (``bad_integer``) or another
value that cannot be cast to its type (``bad_value``). Malformed records never fail a read.

Every field is parsed as a string and cast afterwards, because Spark's own conversion accepts more
than plain integers and does not report why it rejected a record.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, StringType, StructField, StructType

from evenhand.functions.expressions import named_exprs, quoted, text
from evenhand.functions.reshape import explode_rows
from evenhand.sources.headers import (
    Layout,
    merge_column_names,
    read_layouts,
    require_header_columns,
    deduplicate_column_names,
)

NULL_MARKER = "N/A"

# The raw line, and a column that is null unless the record has the wrong number of fields.
LINE_COL = "_line"
CORRUPT_RECORD_COL = "_unparsed"

# One field: an optional, possibly unterminated quoted part, then everything up to the next comma.
FIELD_PATTERN = '(?:"(?:[^"]++|"")*+"?)?+[^,]*+'

# An integer field has an optional sign and up to nine digits, which always fits in 32 bits.
INTEGER_FIELD_PATTERN = "[+-]?[0-9]{1,9}"

# Patterns that type inference uses to recognise integers, decimals and infinities.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
INFINITY_PATTERN = r"(?i)\A[+-]?inf(inity)?\z"

PARSER_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COL,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    # With pruning, the parser skips the field count check when a query needs only some columns.
    "columnPruning": "false",
}


def scan_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the valid records of a CSV file or directory, typed. Column order may vary by file.

    Without ``schema``, names come from the headers and types are inferred from all values, which
    costs an extra scan. Duplicate names after the first get the suffixes ``_1``, ``_2`` and so on.
    Raises ``MissingColumnsError`` if a file lacks a column of the given or inferred schema.
    """
    layouts = read_layouts(spark, path)
    columns = merge_column_names(layouts, path) if schema is None else schema.names
    fields_df = _read_fields_by_layout(spark, layouts, columns)
    if schema is None:
        schema = StructType()
        for name, dtype in zip(
            columns, fields_df.selectExpr(type_inference_sql(columns)).first()[0]
        ):
            schema.add(name, DataType.fromDDL(dtype))
    return fields_df.filter(malformed_reason(schema).isNull()).select(
        *cast_columns(schema)
    )


def read_and_validate_csv(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read and cast all records, adding the ``reason`` and raw ``line`` for malformed ones."""
    return validate_and_cast(read_fields(spark, path, schema.names), schema)


def validate_and_cast(fields_df: DataFrame, schema: StructType) -> DataFrame:
    """Validate and cast string fields, returning ``(reason, line, *schema)``.

    A schema field named ``reason`` or ``line`` gets a numeric suffix.
    """
    reason = malformed_reason(schema)
    validated_df = fields_df.select(
        reason, F.when(reason.isNotNull(), F.col(LINE_COL)), *cast_columns(schema)
    )
    return validated_df.toDF(
        *deduplicate_column_names(["reason", "line", *schema.names])
    )


def read_fields(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read each record as :data:`LINE_COL`, the given string fields and :data:`CORRUPT_RECORD_COL`.

    Header lines are dropped, including those repeated inside concatenated files.
    """
    return _read_fields_by_layout(spark, read_layouts(spark, path), columns)


def with_parsed_fields(
    df: DataFrame, line_col: str, columns: Sequence[str]
) -> DataFrame:
    """Parse a column of CSV lines and add their string fields and :data:`CORRUPT_RECORD_COL`."""
    line = quoted(line_col)
    # The parser fails the task on a line with very many fields, so truncate to one extra field. It
    # also treats an opening quote at the very end of a line as a literal, so close that quote.
    truncated = rf"regexp_substr({line}, r'\A(?:{FIELD_PATTERN},){{{len(columns)}}}')"
    ends_with_open_quote = (
        f"""endswith({line}, ',"') AND regexp_count({line}, '"') % 2 = 1"""
    )
    parsable = f"""coalesce({truncated}, if({ends_with_open_quote}, concat({line}, '"'), {line}))"""
    # The parser strips a leading BOM from a task's first line, so prepend an empty field. It also
    # treats U+FFFF as end of line, so temporarily replace that with LF, which no line contains.
    escaped = F.expr(rf"concat(',', replace({parsable}, '\uffff', '\n'))")
    unescaped_cols = {
        name: F.expr(rf"replace({quoted(name)}, '\n', '\uffff')") for name in columns
    }
    options = PARSER_OPTIONS | {"nullValue": NULL_MARKER, "emptyValue": NULL_MARKER}
    # A generator stops the optimiser from reparsing the line for each field used in a filter.
    fields = F.inline(
        F.array(F.from_csv(escaped, build_string_schema(["_lead", *columns]), options))
    )
    return df.select("*", fields).withColumns(unescaped_cols).drop("_lead")


def build_string_schema(columns: Sequence[str]) -> str:
    """Build an all-string DDL schema for ``columns`` and the corrupt record column."""
    return ", ".join(
        f"{quoted(name)} string" for name in (*columns, CORRUPT_RECORD_COL)
    )


def malformed_reason(schema: StructType) -> Column:
    """Return the reason a record's string fields do not match ``schema``, or null if they do."""
    integer_cols, cast_failures = ["'0'"], ["false"]
    for field in schema:
        name = quoted(field.name)
        if field.dataType == IntegerType():
            integer_cols.append(name)
        elif field.dataType != StringType():
            cast_failures.append(
                f"{name} IS NOT NULL AND {_try_cast_sql(field)} IS NULL"
            )
    # One regex match over the newline-joined non-null integers is far cheaper than one per field.
    concat_args = ", ".join(integer_cols)
    pattern = rf"\A0(?:\n{INTEGER_FIELD_PATTERN})*+\z"
    return F.expr(rf"""CASE WHEN {CORRUPT_RECORD_COL} IS NOT NULL THEN 'field_count'
                  WHEN concat_ws('\n', {concat_args}) NOT RLIKE r'{pattern}' THEN 'bad_integer'
                  WHEN {" OR ".join(cast_failures)} THEN 'bad_value' END""")


def cast_columns(schema: StructType) -> list[Column]:
    """Return expressions that cast string fields to the types in ``schema``."""
    return named_exprs(**{field.name: _try_cast_sql(field) for field in schema})


def type_inference_sql(columns: Sequence[str]) -> str:
    """Build a SQL aggregate that infers the narrowest type for each string column.

    The type is ``bigint``, ``double`` or ``string``; an all-null column is ``string``. Records
    with the wrong number of fields are ignored.
    """

    def narrowest_type_sql(value: str) -> str:
        is_bigint = f"{value} RLIKE r'{INTEGER_PATTERN}' AND try_cast({value} AS bigint) IS NOT NULL"
        is_double = f"{value} RLIKE r'{DECIMAL_PATTERN}|{INFINITY_PATTERN}'"
        type_rank = f"""CASE WHEN {value} IS NULL OR {CORRUPT_RECORD_COL} IS NOT NULL THEN NULL
                        WHEN {is_bigint} THEN 0 WHEN {is_double} THEN 1 ELSE 2 END"""
        return f"array('bigint', 'double', 'string')[coalesce(max({type_rank}), 2)]"

    return f"array({', '.join(narrowest_type_sql(quoted(name)) for name in columns)})"


def infer_types(fields_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Infer column types from all values, without sampling.

    Returns ``(column_no, column_name, dtype, is_numeric, n_null)``.
    ``dtype`` is ``integer``, ``double`` or ``string``; an all-null column is ``string``.
    Records with the wrong number of fields are ignored.
    """
    agg_exprs, rows = {}, []
    for column_no, name in enumerate(columns, 1):
        value = quoted(name)
        type_rank = f"""CASE WHEN {value} IS NULL THEN NULL
                        WHEN {value} RLIKE r'{INTEGER_PATTERN}' THEN 0
                        WHEN {value} RLIKE r'{DECIMAL_PATTERN}' THEN 1 ELSE 2 END"""
        agg_exprs[f"widest{column_no}"] = f"coalesce(max({type_rank}), 2)"
        agg_exprs[f"nulls{column_no}"] = f"count_if({value} IS NULL)"
        rows.append(
            {
                "column_no": str(column_no),
                "column_name": text(name),
                "dtype": f"array('integer', 'double', 'string')[widest{column_no}]",
                "is_numeric": f"widest{column_no} < 2",
                "n_null": f"nulls{column_no}",
            }
        )
    return explode_rows(
        fields_df.filter(f"{CORRUPT_RECORD_COL} IS NULL").agg(
            *named_exprs(**agg_exprs)
        ),
        [],
        rows,
    )


def _read_fields_by_layout(
    spark: SparkSession, layouts: Sequence[Layout], columns: Sequence[str]
) -> DataFrame:
    require_header_columns(layouts, columns)

    def read_group(layout: Layout) -> DataFrame:
        records_df = _lines(spark, layout.paths).filter(
            F.col(LINE_COL) != layout.header
        )
        fields_df = with_parsed_fields(
            records_df, LINE_COL, layout.renamed({name: name for name in columns})
        )
        return fields_df.selectExpr(LINE_COL, *map(quoted, columns), CORRUPT_RECORD_COL)

    if not layouts:
        return with_parsed_fields(_lines(spark, []), LINE_COL, columns)
    return reduce(DataFrame.union, map(read_group, layouts))


def _lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    line = r"if(endswith(value, '\r'), left(value, length(value) - 1), value)"
    lines_df = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
    return lines_df.filter(r"value NOT IN ('', '\r')").select(
        F.expr(line).alias(LINE_COL)
    )


def _try_cast_sql(field: StructField) -> str:
    return f"try_cast({quoted(field.name)} AS {field.dataType.simpleString()})"
