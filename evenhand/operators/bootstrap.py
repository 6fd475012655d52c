"""Cluster bootstrap confidence intervals that account for multiple rows per person."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenhand.functions.counts import COHORT_COUNTS, sum_counts
from evenhand.functions.expressions import double, named_exprs, text
from evenhand.functions.metrics import FORMULAS
from evenhand.functions.reshape import explode_rows, with_placeholder_rows
from evenhand.operators.cases import cohort_counts
from evenhand.operators.sizing import get_shuffle_partitions
from evenhand.sources.storage import checkpoint
from evenhand.spec import AuditSpec

DEFAULT_METRICS = ("disparate_impact_predictions", "fpr_gap_pp", "fnr_gap_pp")

# Count profiles are hashed into this many blocks, each resampled by a single task.
N_BLOCKS = 32

# Approximate maximum number of draws that a task holds in memory at once.
MAX_DRAWS_PER_BATCH = 2**22


def bootstrap_intervals(
    df: DataFrame,
    spec: AuditSpec,
    person_col: str,
    names: Sequence[str] = DEFAULT_METRICS,
    confidence: float = 0.95,
    resamples: int = 20_000,
    seed: int = 0,
) -> DataFrame:
    """Return ``(metric, value, ci_low, ci_high)`` from a percentile bootstrap clustered by person.

    Each resample draws the original number of persons, with replacement. Persons with equal counts
    are interchangeable, so this reduces to one multinomial draw over the distinct count profiles,
    of which there are only thousands even for billions of people. Results are deterministic.
    """
    profiles = checkpoint(
        cohort_counts(df.dropna(subset=[person_col]), spec, [person_col])
        .groupBy(*COHORT_COUNTS)
        .agg(*named_exprs(persons="count(*)"))
        .withColumn("block", F.pmod(F.hash(*COHORT_COUNTS), F.lit(N_BLOCKS)))
    )
    totals = (
        _resample_block_counts(profiles, resamples, seed)
        .groupBy("resample")
        .agg(*sum_counts(COHORT_COUNTS))
    )
    values = explode_rows(
        totals, ["resample"], ({"metric": text(n), "x": FORMULAS[n]} for n in names)
    )
    tail = (1 - confidence) / 2
    per_metric = with_placeholder_rows(values, "metric", names).groupBy("metric")
    return per_metric.agg(
        *named_exprs(
            value="max(x) FILTER (WHERE resample = 0)",
            ci_low=f"percentile(x, {double(tail)}) FILTER (WHERE resample > 0)",
            ci_high=f"percentile(x, {double(1 - tail)}) FILTER (WHERE resample > 0)",
        )
    )


def _resample_block_counts(profiles: DataFrame, resamples: int, seed: int) -> DataFrame:
    """Return counts per block and resample. Resample 0 is the full data, for the point estimate.

    Every task makes the same draw of the number of persons per block, then distributes its own
    block's persons across that block's profiles. The two stages combined are exactly multinomial.
    """
    sizes = np.zeros(N_BLOCKS, np.int64)
    for block, persons in profiles.groupBy("block").sum("persons").collect():
        sizes[block] = persons

    def resample_block(table: pa.Table) -> pa.Table:
        table = table.sort_by([(column, "ascending") for column in COHORT_COUNTS])
        block = table["block"][0].as_py()
        persons = table["persons"].to_numpy()
        counts = np.column_stack([table[column] for column in COHORT_COUNTS]).astype(
            float
        )
        shared_rng = np.random.default_rng([seed, N_BLOCKS])
        block_rng = np.random.default_rng([seed, block])
        sample_sizes = shared_rng.multinomial(
            sizes.sum(), sizes / sizes.sum(), resamples
        )[:, block]
        batches = np.array_split(
            sample_sizes, resamples * len(persons) // MAX_DRAWS_PER_BATCH + 1
        )
        resampled = [
            block_rng.multinomial(batch, persons / persons.sum()) @ counts
            for batch in batches
        ]
        totals = np.vstack([persons @ counts, *resampled]).astype(np.int64)
        return pa.table(
            [np.arange(len(totals)), *totals.T], ["resample", *COHORT_COUNTS]
        )

    schema = ", ".join(f"{name} long" for name in ("resample", *COHORT_COUNTS))
    blocks = profiles.repartition(
        get_shuffle_partitions(profiles.sparkSession), "block"
    ).groupBy("block")
    return blocks.applyInArrow(resample_block, schema)
