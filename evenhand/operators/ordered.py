"""Exact running totals and quantiles without sorting a whole group in one task.

A window partitioned by group would send all of a group's distinct values to one task, and an audit
has only two groups. Instead, the values are range-partitioned. Each range is sorted independently
and starts from an offset: the total of the preceding ranges, computed on a table with one row per
range. Duplicate values are aggregated first, so even a very frequent value is a single row.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, IntegerType, ShortType

from evenhand.functions.expressions import named_exprs
from evenhand.operators.sizing import lookup_join, get_shuffle_partitions
from evenhand.sources.storage import checkpoint, store_with_metrics

RANGE = "value_range"
IS_TOTAL = "is_range_total"

# Ranges are sized to use the available parallelism, within these row count bounds.
MIN_RANGE_ROWS = 10_000
MAX_RANGE_ROWS = 20_000_000

# Sampling is only used to estimate range boundaries, which do not affect the results.
SAMPLED_ROWS_PER_RANGE = 100


class RangeAggregates(NamedTuple):
    """Measures aggregated per key and distinct value, with per-range totals in the same table."""

    rows: DataFrame

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        value: str,
        measures: Sequence[str],
        combine: str = "sum",
    ) -> RangeAggregates:
        """Aggregate ``df`` by value and by range. See :func:`running_totals` for the arguments."""
        agg_exprs = _merged(measures, combine)
        df = df.select(*keys, value, *measures)
        if not _has_fixed_ranges(df, value):
            # Every value is shuffled anyway, so scan the input once and derive the range
            # boundaries from the aggregated rows.
            df = checkpoint(df.groupBy(*keys, value).agg(*agg_exprs))
        return _aggregate_values_and_ranges(
            _assign_range_ids(df, value)[0], keys, value, agg_exprs
        )

    @property
    def values(self) -> DataFrame:
        """The per-value aggregate rows."""
        return self.rows.filter(f"NOT {IS_TOTAL}").drop(IS_TOTAL)

    @property
    def totals(self) -> DataFrame:
        """The per-range total rows."""
        return self.rows.filter(IS_TOTAL)

    def stored(self) -> tuple[RangeAggregates, int]:
        """Return a checkpointed copy and its range count, an upper bound on the number of keys."""
        checkpointed_df, metrics = store_with_metrics(
            self.rows, checkpoint, n_ranges=f"count_if({IS_TOTAL})"
        )
        return RangeAggregates(checkpointed_df), metrics["n_ranges"]


def running_totals(
    data: DataFrame | RangeAggregates,
    keys: Sequence[str],
    value: str,
    measures: Sequence[str],
    *,
    descending: bool = False,
    combine: str = "sum",
    only: str | None = None,
) -> DataFrame:
    """Compute running aggregates, returning one row per ``keys`` and distinct ``value``.

    Each measure ``m`` produces three columns: ``m`` aggregates the rows with that value,
    ``m_through`` the key's rows up to and including it, and ``m_total`` all the key's rows.

    Args:
        value: A numeric column without nulls or NaN.
        combine: The aggregate function: ``sum``, ``min`` or ``max``.
        only: A SQL predicate on the key and measure columns that filters the output. If it holds
            for a value, it must also hold for the aggregate of any range containing that value, so
            that whole ranges can be pruned.
    """
    sort_order = F.desc_nulls_first if descending else F.asc_nulls_first
    aggs_by_measure = {name: F.expr(f"{combine}({name})") for name in measures}
    agg_exprs = _merged(measures, combine)

    def with_cumulative_totals(range_totals_df: DataFrame) -> DataFrame:
        key_window = Window.partitionBy(*keys).orderBy(sort_order(RANGE))
        frame_ends = {
            "before": -1,
            "through": Window.currentRow,
            "total": Window.unboundedFollowing,
        }
        frames = {
            suffix: key_window.rowsBetween(Window.unboundedPreceding, end)
            for suffix, end in frame_ends.items()
        }
        cumulative_cols = {
            f"{name}_{suffix}": column.over(frame)
            for name, column in aggs_by_measure.items()
            for suffix, frame in frames.items()
        }
        return range_totals_df.withColumns(cumulative_cols)

    if isinstance(data, RangeAggregates):
        range_aggs = data
    elif only:
        bucketed_df, n_boundaries = _assign_range_ids(
            data.select(*keys, value, *measures), value
        )
        range_aggs = (
            None
            if n_boundaries
            else _aggregate_values_and_ranges(bucketed_df, keys, value, agg_exprs)
        )
    else:
        range_aggs = RangeAggregates.of(data, keys, value, measures, combine)

    if range_aggs is None:
        # An extra scan finds the ranges that match the predicate, so only their rows are shuffled.
        ranges_df = with_cumulative_totals(
            bucketed_df.groupBy(*keys, RANGE).agg(*agg_exprs)
        ).filter(only)
        ranges_df, metrics = store_with_metrics(
            ranges_df, checkpoint, n_rows="count(*)"
        )
        join_key = F.struct(*keys, RANGE).alias("slot")
        matched_df = lookup_join(
            bucketed_df.select("*", join_key),
            ranges_df.select(join_key),
            ["slot"],
            "left_semi",
            metrics["n_rows"],
        )
        values_df = matched_df.groupBy(*keys, RANGE, value).agg(*agg_exprs)
    else:
        values_df = range_aggs.values
        ranges_df = with_cumulative_totals(range_aggs.totals)

    # Each offset row has a null value, so it sorts first within its range.
    offsets_df = ranges_df.select(
        *keys,
        RANGE,
        *named_exprs(**{name: f"{name}_before" for name in measures}),
        *(f"{name}_total" for name in measures),
    )
    range_window = (
        Window.partitionBy(*keys, RANGE)
        .orderBy(sort_order(value))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_cols = {
        f"{name}_through": column.over(range_window)
        for name, column in aggs_by_measure.items()
    }
    total_cols = {
        f"{name}_total": F.first(f"{name}_total").over(range_window)
        for name in measures
    }
    return (
        values_df.unionByName(offsets_df, allowMissingColumns=True)
        .withColumns(running_cols | total_cols)
        .filter(f"{value} IS NOT NULL AND ({only or 'true'})")
        .drop(RANGE)
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, n_intervals: int
) -> DataFrame:
    """Return ``(*keys, n, step, quantile)`` for the quantiles ``step / n_intervals``, from 0 to 1.

    Each input row represents ``n`` cases. A quantile is the value at position
    ``step * (n - 1) / n_intervals`` of the key's sorted cases, interpolated linearly (Hyndman and
    Fan 1996, type 7).
    """
    quantile_sql = _interpolation_sql("x", "step", n_intervals)
    grouped = _find_quantile_neighbours(df, keys, value, n_intervals).groupBy(
        *keys, "n", "step"
    )
    return grouped.agg(*named_exprs(quantile=quantile_sql))


def quantile_columns(
    data: DataFrame | RangeAggregates,
    keys: Sequence[str],
    value: str,
    n_intervals: int,
    steps: Mapping[str, int],
) -> DataFrame:
    """Return ``(*keys, n, *steps)``: selected :func:`exact_quantiles` pivoted to named columns."""
    quantile_exprs = {
        name: _interpolation_sql(f"if(step = {step}, x, NULL)", str(step), n_intervals)
        for name, step in steps.items()
    }
    return (
        _find_quantile_neighbours(data, keys, value, n_intervals)
        .groupBy(*keys, "n")
        .agg(*named_exprs(**quantile_exprs))
    )


def _find_quantile_neighbours(
    data: DataFrame | RangeAggregates, keys: Sequence[str], value: str, n_intervals: int
) -> DataFrame:
    """Return ``(*keys, n, x, step)`` for values less than one rank from each quantile position."""
    first_step = f"if(n_through = n, 0, (n_through - n - 1) * {n_intervals} div nullif(n_total - 1, 0) + 1)"
    last_step = f"least({n_intervals}, (n_through * {n_intervals} - 1) div nullif(n_total - 1, 0))"
    return running_totals(
        data, keys, value, ["n"], only=f"{first_step} <= {last_step}"
    ).select(
        *keys,
        *named_exprs(
            n="n_total",
            x=f"double({value})",
            step=f"explode(sequence({first_step}, {last_step}))",
        ),
    )


def _interpolation_sql(neighbour: str, step: str, n_intervals: int) -> str:
    fraction = f"{step} * (n - 1) % {n_intervals} / {n_intervals}"
    return f"min({neighbour}) + (max({neighbour}) - min({neighbour})) * ({fraction})"


def _merged(measures: Sequence[str], combine: str) -> list[Column]:
    return named_exprs(**{name: f"{combine}({name})" for name in measures})


def _aggregate_values_and_ranges(
    bucketed_df: DataFrame, keys: Sequence[str], value: str, agg_exprs: Sequence[Column]
) -> RangeAggregates:
    """Aggregate by value and by range in one shuffle, duplicating each row with a null value.

    Range totals are flagged by an aggregate expression. A filter on the value column itself would
    be pushed below the shuffle, causing separate input scans for the values and the totals.
    """
    exploded_df = bucketed_df.withColumn(
        value, F.expr(f"explode(array({value}, NULL))")
    )
    is_total = F.expr(f"bool_and({value} IS NULL) AS {IS_TOTAL}")
    return RangeAggregates(
        exploded_df.groupBy(*keys, RANGE, value).agg(*agg_exprs, is_total)
    )


def _has_fixed_ranges(df: DataFrame, value: str) -> bool:
    """Check whether ``value`` is an integer column of at most 32 bits.

    Such a column splits into at most 65,536 ranges of 65,536 values without scanning the data.
    """
    return isinstance(df.schema[value].dataType, (ByteType, ShortType, IntegerType))


def _assign_range_ids(df: DataFrame, value: str) -> tuple[DataFrame, int]:
    """Add a range ID that is non-decreasing in ``value``.

    Returns the DataFrame and the number of boundaries computed, which is 0 for fixed ranges.
    """
    if _has_fixed_ranges(df, value):
        return df.withColumn(RANGE, F.shiftright(value, 16)), 0

    # Adding zero normalises -0.0 to 0.0, so both fall in the same range.
    df = df.withColumn(value, F.expr(f"{value} + 0"))
    boundaries = _compute_range_boundaries(df.select(value))
    if not boundaries:
        return df.withColumn(RANGE, F.lit(0)), 0
    splits = [-math.inf, *boundaries, math.inf]
    bucketizer = Bucketizer(
        splits=splits, inputCol=value, outputCol=RANGE, handleInvalid="keep"
    )
    return bucketizer.transform(df), len(boundaries)


def _compute_range_boundaries(values_df: DataFrame) -> list[float]:
    """Return ascending boundaries that split a single-column table into ranges of similar size."""
    n_rows = values_df.count()
    target_parallelism = min(
        2 * get_shuffle_partitions(values_df.sparkSession), n_rows // MIN_RANGE_ROWS
    )
    n_ranges = max(target_parallelism, math.ceil(n_rows / MAX_RANGE_ROWS))
    if n_ranges < 2:
        return []
    sample_df = values_df.sample(
        min(1.0, SAMPLED_ROWS_PER_RANGE * n_ranges / n_rows), seed=0
    )
    probabilities = [index / n_ranges for index in range(1, n_ranges)]
    boundaries = sample_df.approxQuantile(
        values_df.columns[0], probabilities, 0.1 / n_ranges
    )
    return sorted(set(filter(math.isfinite, boundaries)))
