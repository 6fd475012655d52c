"""Write result tables. Each table overwrites only its own subdirectory of the output directory."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SLICE_COL = "slice_key"

# Preserve whitespace, quotes, line breaks, nulls and empty strings in a CSV round trip.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_table(
    df: DataFrame,
    output_dir: str,
    name: str,
    format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` to ``<output_dir>/<name>``, overwriting any existing data, and read it back."""
    if not name.isidentifier():
        raise ValueError(f"a table name must be a plain word, not {name!r}")
    path = f"{output_dir}/{name}"
    options = CSV_OPTIONS if format == "csv" else {}
    df.write.partitionBy(*partition_by).save(path, format, mode="overwrite", **options)
    return read_written_table(df.sparkSession, path, format, df.schema)


def read_written_table(
    spark: SparkSession, path: str, format: str, schema: StructType
) -> DataFrame:
    """Read a table written by :func:`write_table`."""
    return spark.read.load(
        path, format, schema, **(CSV_OPTIONS if format == "csv" else {})
    )


def write_slices(
    df: DataFrame, col: str, output_dir: str, name: str = "slices"
) -> DataFrame:
    """Write ``df`` with one partition per distinct value of ``col`` and return the written table.

    The partition key is a hash of the value, because partitioning by the value itself merges nulls
    with empty strings, as well as values that the file system treats as the same name. There is no
    shuffle, so a skewed group is written by as many tasks as read it.
    """
    keyed_df = df.withColumn(SLICE_COL, F.xxhash64(col))
    return write_table(keyed_df, output_dir, name, partition_by=[SLICE_COL])


def read_slice(slices_df: DataFrame, col: str, value: Any) -> DataFrame:
    """Filter a table written by :func:`write_slices` to one value, pruning other partitions."""
    target_value = F.lit(value).cast(slices_df.schema[col].dataType)
    in_slice = (F.col(SLICE_COL) == F.xxhash64(target_value)) & F.col(col).eqNullSafe(
        target_value
    )
    return slices_df.filter(in_slice).drop(SLICE_COL)
