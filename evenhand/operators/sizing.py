"""Size-based execution choices: shuffle partition counts, broadcast joins and salting."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.functions.expressions import quoted, unique_column_name
from evenhand.sources.storage import checkpoint

# Maximum row count for broadcasting a narrow lookup table.
BROADCAST_ROWS = 500_000

# A join key is salted when it may account for this fraction of a table's rows.
HOT_KEY_FRACTION = 0.01


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's partition count for a large shuffle."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    partitions = int(initial or spark.conf.get("spark.sql.shuffle.partitions"))
    return max(partitions, spark.sparkContext.defaultParallelism)


def repartition_by_hash(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Repartition to full parallelism by a hash of ``columns``, before a step that multiplies rows.

    Adaptive query execution sizes partitions by their input, and would coalesce a small table
    into a single partition.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), F.xxhash64(*columns))


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if ``n_rows`` is small enough. For joins on unique keys."""
    return F.broadcast(df) if n_rows <= BROADCAST_ROWS else df


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    lookup_rows: int | None = None,
) -> DataFrame:
    """Join a narrow lookup to a large, possibly skewed table using a broadcast or salted join.

    If ``lookup_rows`` is not given, the lookup is checkpointed and counted.
    """
    if lookup_rows is None:
        lookup = checkpoint(lookup)
        lookup_rows = lookup.count()
    if lookup_rows <= BROADCAST_ROWS:
        return df.join(F.broadcast(lookup), list(on), how)
    return salted_join(df, lookup, on, how)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    n_salts: int | None = None,
) -> DataFrame:
    """Run an inner, left or semi join of two large tables, salting the hot keys in ``left``.

    One pass without a wide shuffle finds at most ``1 / HOT_KEY_FRACTION`` candidate hot keys.
    Their rows are distributed by row hash over ``n_salts`` salts (by default, the shuffle
    partition count), and only the matching rows of ``right`` are replicated.
    """
    key_hash = F.xxhash64(*on)
    hot_keys = (
        left.select(key_hash.alias("key"))
        .freqItems(["key"], HOT_KEY_FRACTION)
        .first()[0]
    )
    salt_count = F.when(
        key_hash.isin(hot_keys), n_salts or get_shuffle_partitions(left.sparkSession)
    ).otherwise(1)
    salt_col = unique_column_name("salt", left, right)
    hashable_cols = [
        quoted(name)
        for name, dtype in left.dtypes
        if not re.search("map<|variant", dtype)
    ]
    salted_left = left.withColumn(salt_col, F.pmod(F.hash(*hashable_cols), salt_count))
    replicated_right = right.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted_left.join(replicated_right, [*on, salt_col], how).drop(salt_col)
