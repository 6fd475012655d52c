"""Mix data sources according to target weights that change during training.

A source's *schedule* is its weight at evenly spaced times from the start of training to the end,
linearly interpolated. Its integral is the source's overall weight, which determines how many words
the source must supply. Scaled to that target, the integral up to a given time is the source's
cumulative demand. Each source's documents are ordered pseudo-randomly, and a document is scheduled
at the time when the demand reaches its midpoint. Sorting by that time gives the curriculum.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenhand.functions.expressions import unique_column_name
from evenhand.llm.expressions import quoted_col, let
from evenhand.operators.sizing import broadcast_if_small, get_shuffle_partitions
from evenhand.sources.storage import scratch_table

# Each source is split into this many hash-range buckets per shuffle task, summed independently.
RANGES_PER_TASK = 8

ROW_BITS = 33


def assign_schedules_round_robin(
    docs: DataFrame, cycle: Sequence[Sequence[float]], source_col: str = "source"
) -> DataFrame:
    """Assign the schedules in ``cycle`` to sources round-robin, returning ``(source, schedule)``.

    Sources are ordered by code point, with null last.
    """
    sources = docs.select(
        quoted_col(source_col).cast("string").alias("source")
    ).distinct()
    sorted_sources = sources.orderBy(F.asc_nulls_last("source"))
    ranges = scratch_table(sorted_sources.withColumn("part", F.spark_partition_id()))
    local_rank = F.row_number().over(
        Window.partitionBy("part").orderBy(F.asc_nulls_last("source"))
    )
    rank = _range_offset(ranges, F.col("part")) + local_rank - 1
    schedules = F.array(*(F.lit(list(map(float, schedule))) for schedule in cycle))
    return ranges.select("source", schedules[rank % len(cycle)].alias("schedule"))


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.5,
    max_repeats: int = 2,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    size_col: str = "size",
) -> DataFrame:
    """Add ``source_size``, ``target``, ``positions`` and ``taken`` to every row.

    ``budget`` times the total size is allocated to sources by weight. Each source is capped at
    ``max_repeats`` times its own size, and the excess is redistributed among the others.
    ``positions`` has one entry per use of the document: the word offset of its midpoint in the
    overall mix. ``taken`` is its size times the number of uses. Documents are never split, so a
    source misses its target by at most half a document. The result depends on ids, sizes and
    ``seed``, not on partitioning.

    A null source is treated as its own source, and a source without a schedule gets a target of 0.
    A null or negative size counts as 0, and such a document is never used. Duplicate rows and rows
    with a null id are separate documents, and empty input gives empty output. Existing columns with
    the four output names are replaced, and others pass through.

    Args:
        schedules: ``(source, schedule)``, one row per source. All schedules must have the same
            length of two or more, and no negative weights; otherwise ``ValueError`` is raised.
    """
    n_knots = _schedule_length(schedules)
    size = F.greatest(quoted_col(size_col).cast("long"), F.lit(0))
    sort_hash = F.xxhash64(quoted_col(id_col), size, F.lit(seed))
    bucket_bits = (
        RANGES_PER_TASK * get_shuffle_partitions(docs.sparkSession)
    ).bit_length()
    hashed_docs = docs.select(
        F.struct("*").alias("row"),
        _source_key(quoted_col(source_col)),
        F.shiftright(sort_hash, 64 - bucket_bits).alias("stretch"),
        sort_hash.alias("draw"),
        size.alias("size"),
    )
    buckets = scratch_table(
        hashed_docs.groupBy("key", "stretch").agg(F.sum("size").alias("words"))
    )
    sources = buckets.groupBy("key").agg(F.sum("words").alias("source_size"))
    keyed_schedules = schedules.select(_source_key(F.col("source")), "schedule")
    curves = _demand_curves(
        sources.join(keyed_schedules, "key", "left"), budget, max_repeats
    )
    totals = curves.agg(
        *(F.sum(F.col("rates")[knot]) for knot in range(n_knots))
    ).first()
    total_rates = F.lit([rate or 0.0 for rate in totals])

    bucket_offset = _preceding_sum(
        Window.partitionBy("key").orderBy("stretch"), "words"
    )
    offsets = buckets.select("key", "stretch", bucket_offset.alias("opening")).join(
        curves, "key"
    )
    local_offset = _preceding_sum(
        Window.partitionBy("key", "stretch").orderBy("draw", "size"), "size"
    )
    joined = hashed_docs.join(
        broadcast_if_small(offsets, buckets.count()), ["key", "stretch"]
    )
    joined = joined.withColumn(
        "middle", F.col("opening") + local_offset + F.col("size") / 2
    )

    midpoints = F.array(
        *(F.col("middle") + k * F.col("source_size") for k in range(max_repeats))
    )
    selected = F.filter(
        midpoints, lambda offset: (offset < F.col("target")) & (F.col("size") > 0)
    )
    times = F.transform(
        selected, lambda offset: _inverse_demand(F.col("rates"), offset)
    )
    new_cols = {
        "source_size": F.col("source_size"),
        "target": F.col("target"),
        "positions": F.transform(
            times, lambda time: _cumulative_demand(total_rates, time)
        ),
        "taken": F.col("size") * F.size(selected),
    }
    passthrough_cols = (
        F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in new_cols
    )
    return joined.withColumns(new_cols).select(*passthrough_cols, *new_cols)


def training_order(plan: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Explode a plan into one row per document use, range-sorted by ``position`` and then by id.

    ``positions`` is dropped, and any existing ``position`` column is replaced.
    """
    samples = plan.withColumn("position", F.explode("positions")).drop("positions")
    return samples.orderBy("position", quoted_col(id_col))


def with_training_index(samples: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Add or replace ``training_index``, the zero-based row number by ``position`` and id.

    The index depends only on those two columns, so the output of :func:`training_order` may be
    stored, filtered or shuffled first. Range partitions are sorted independently, and each is
    offset by the number of rows in the preceding partitions.
    """
    # The row id holds the partition id in its upper bits and the local row index in its lower bits.
    row_id_col = unique_column_name("row", samples)
    sorted_samples = samples.orderBy("position", quoted_col(id_col))
    numbered = scratch_table(
        sorted_samples.withColumn(row_id_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(row_id_col, ROW_BITS).cast("int")
    index = _range_offset(numbered, partition_id) + F.col(row_id_col) % 2**ROW_BITS
    return numbered.withColumn("training_index", index).drop(row_id_col)


def _range_offset(ranges: DataFrame, partition_id: Column) -> Column:
    """Count the rows in preceding range partitions. Only one count per sort task is collected."""
    sizes = dict(ranges.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(p, 0) for p in range(max(sizes, default=0))), initial=0
    )
    return F.lit(list(offsets))[partition_id]


def _schedule_length(schedules: DataFrame) -> int:
    is_valid = F.forall("schedule", lambda weight: (weight >= 0) & (weight < math.inf))
    length = F.when(is_valid, F.size("schedule")).otherwise(0)
    min_length, max_length = schedules.agg(F.min(length), F.max(length)).first()
    if min_length != max_length or min_length in (0, 1):
        raise ValueError(
            "schedules need the same number of non-negative weights, two or more"
        )
    return max_length or 2


def _source_key(source: Column) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(source.cast("string").alias("source")).alias("key")


def _preceding_sum(window: Window, value_col: str) -> Column:
    cumsum = F.sum(value_col).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return cumsum - F.col(value_col)


def _demand_curves(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Compute each source's ``target`` and ``rates`` (its schedule scaled to integrate to it)."""
    schedule = F.col("schedule").cast("array<double>")
    weight = F.col("weight")
    area = F.coalesce(_integral_to_knot(schedule, F.size(schedule) - 1), F.lit(0.0))
    cap = F.col("source_size") * max_repeats
    sources = scratch_table(sources.withColumns({"weight": area, "cap": cap}))
    quota = F.least(
        F.col("cap").cast("double"), _water_filling_level(sources, budget) * weight
    )
    target = F.when(weight > 0, quota).otherwise(0.0)
    rates = F.transform(schedule, lambda value: F.try_divide(value * target, weight))
    return sources.select(
        "key", "source_size", target.alias("target"), rates.alias("rates")
    )


def _water_filling_level(sources: DataFrame, budget: float) -> float:
    """Compute the number of words per unit of weight that each uncapped source supplies.

    Each iteration caps the sources that exceed their limit at the current level and redistributes
    the remaining budget, until no more sources are capped.
    """
    level, prev_n_capped = 0.0, -1
    while True:
        is_capped = F.col("cap") < level * F.col("weight")
        n_capped, total_size, capped_size, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("cap")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if not uncapped_weight:
            return math.inf
        if n_capped <= prev_n_capped:
            return level
        level = (budget * total_size - capped_size) / uncapped_weight
        prev_n_capped = n_capped


def _integral_to_knot(rates: Column, knot: Column) -> Column:
    """Integrate a schedule up to the given knot. Knots are one time unit apart."""
    total = F.aggregate(
        F.slice(rates, 1, knot + 1), F.lit(0.0), lambda acc, rate: acc + rate
    )
    return total - (rates[0] + rates[knot]) / 2


def _cumulative_demand(rates: Column, time: Column) -> Column:
    """Integrate a schedule up to an arbitrary time."""
    knot = F.least(F.floor(time).cast("int"), F.size(rates) - 2)
    elapsed = time - knot
    slope = rates[knot + 1] - rates[knot]
    return _integral_to_knot(rates, knot) + elapsed * (
        rates[knot] + slope * elapsed / 2
    )


def _inverse_demand(rates: Column, demand: Column) -> Column:
    """Invert :func:`_cumulative_demand`, using a quadratic formula that also handles zero slope."""

    def solve(knot: Column) -> Column:
        remaining = demand - _integral_to_knot(rates, knot)
        rate = rates[knot]
        discriminant = F.greatest(
            rate * rate + 2 * (rates[knot + 1] - rate) * remaining, F.lit(0.0)
        )
        return knot + F.coalesce(
            F.try_divide(2 * remaining, rate + F.sqrt(discriminant)), F.lit(0.0)
        )

    knots = F.sequence(F.lit(0), F.size(rates) - 2)
    return let(
        F.array_max(
            F.filter(knots, lambda knot: _integral_to_knot(rates, knot) <= demand)
        ),
        solve,
    )
