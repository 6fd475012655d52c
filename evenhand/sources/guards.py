"""Detect missing Parquet columns at scan time.

A stream writing to Spark's file sink has no hook for validating a footer between file discovery and
commit. Instead, the reader fills a missing column with a *sentinel* rather than nulls, as it does
for a column added to a table with a default value. A task that reads the sentinel fails with the
file name, and nothing from that micro-batch is committed. No file is listed or opened twice, and a
column that is present but null passes the check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from evenhand.functions.expressions import quoted
from evenhand.sources.files import input_file_path

# Spark's field metadata key for a column's default value in files that lack the column.
DEFAULT_KEY = "EXISTS_DEFAULT"

# For each type, a SQL literal that should never occur in real data.
SENTINELS = {
    "string": "'absent column 9f1c5e7a40d24b6b'",
    "bigint": "-9223372036854712347L",
}


def with_sentinel_defaults(schema: StructType, columns: Sequence[str]) -> StructType:
    """Return a schema that fills ``columns`` with sentinels when they are missing from a file.

    Raises ``ValueError`` for a type that is too narrow to reserve a sentinel value.
    """

    def with_sentinel(field: StructField) -> StructField:
        if (sentinel := SENTINELS.get(field.dataType.simpleString())) is None:
            raise ValueError(
                f"{field.name} cannot be guarded: it is not {' or '.join(SENTINELS)}"
            )
        return StructField(field.name, field.dataType, metadata={DEFAULT_KEY: sentinel})

    guarded_fields = {name: with_sentinel(schema[name]) for name in columns}
    return StructType([guarded_fields.get(field.name, field) for field in schema])


def raise_on_sentinels(df: DataFrame) -> DataFrame:
    """Make columns read with a :func:`with_sentinel_defaults` schema raise on their sentinel."""

    def guard_column(field: StructField) -> Column:
        value = F.col(quoted(field.name))
        message = F.lit(f" lacks required columns: {field.name}")
        error = F.raise_error(F.concat(input_file_path(), message))
        return F.when(value == F.expr(field.metadata[DEFAULT_KEY]), error).otherwise(
            value
        )

    guarded_cols = {
        field.name: guard_column(field)
        for field in df.schema
        if DEFAULT_KEY in field.metadata
    }
    return df.withColumns(guarded_cols) if guarded_cols else df
