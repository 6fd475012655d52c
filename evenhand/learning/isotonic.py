"""Exact isotonic regression of the label on the score, for all groups at once.

The pool adjacent violators algorithm (PAVA) is valid on any contiguous range of sorted scores and
in any order. Each task therefore pools its own partition, and the few remaining steps are pooled
again per group. Risks are distinct fractions, so n rows produce at most about n^(2/3) steps, and
usually n^(1/3).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evenhand.functions.expressions import named_exprs
from evenhand.operators.distributions import select_labelled_scores
from evenhand.spec import AuditSpec

# Pickle the helper below by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def monotone_recalibration(df: DataFrame, spec: AuditSpec) -> DataFrame:
    """Return each group's isotonic fit as ``(grp, step, score_low, score_high, n, risk)``."""
    sort_cols = ["grp", "score_low"]
    scores_df = (
        select_labelled_scores(df, spec)
        .groupBy("grp", *named_exprs(score_low="score"))
        .agg(*named_exprs(n="sum(n)", positives="sum(if(label = 1, n, 0))"))
        .selectExpr("grp", "score_low", "score_low AS score_high", "n", "positives")
    )
    steps_df = (
        scores_df.orderBy(*sort_cols)
        .mapInPandas(_pool_adjacent_violators, scores_df.schema)
        .repartition("grp")
        .sortWithinPartitions(*sort_cols)
        .mapInPandas(_pool_adjacent_violators, scores_df.schema)
    )
    step = (
        F.row_number()
        .over(Window.partitionBy("grp").orderBy("score_low"))
        .alias("step")
    )
    return steps_df.select(
        "grp", step, "score_low", "score_high", "n", *named_exprs(risk="positives / n")
    )


def _pool_adjacent_violators(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Run PAVA in one pass over a sorted partition, holding only one batch and the pooled steps."""
    steps = []
    for batch in batches:
        for grp, low, high, n, positives in batch.itertuples(index=False, name=None):
            while steps:
                last_grp, last_low, _, last_n, last_positives = steps[-1]
                if last_grp != grp or last_positives * n < positives * last_n:
                    break
                steps.pop()
                low = last_low
                n = n + last_n
                positives = positives + last_positives
            steps.append((grp, low, high, n, positives))
    if steps:
        yield pd.DataFrame(
            steps, columns=["grp", "score_low", "score_high", "n", "positives"]
        )
