"""Disparity and score distributions over time.

Window functions run over monthly aggregates, so partition size is bounded by the number of months.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from evenhand.functions.counts import COHORT_COUNTS, count_where
from evenhand.functions.expressions import (
    month_number,
    named_exprs,
    period_start,
    quoted,
)
from evenhand.functions.metrics import fpr, selection_rate
from evenhand.operators.cases import cohort_counts, with_standard_columns
from evenhand.spec import AuditSpec

# Added to every score's count, so that a score absent from one period has a finite log ratio.
SMOOTHING = 0.5


def monthly_trend(
    df: DataFrame,
    spec: AuditSpec,
    time_col: str,
    by: Sequence[str] = (),
    months: int = 12,
) -> DataFrame:
    """Compute the count, impact ratio and FPR gap per month and over the trailing ``months``.

    The rolling columns have the suffix ``_<months>m``. The window spans calendar months, including
    months with no data. Rows with a null time or ``by`` value are excluded.
    """
    month_exprs = named_exprs(month_start=period_start(time_col, "month"))
    counts = cohort_counts(df.dropna(subset=[*by, time_col]), spec, [*by, *month_exprs])

    rolling_suffix = f"_{months}m"
    partition_clause = f"PARTITION BY {', '.join(map(quoted, by))}" if by else ""
    window = f"{partition_clause} ORDER BY {month_number('month_start')} RANGE {months - 1} PRECEDING"
    rolling_sums = {
        count + rolling_suffix: f"sum({count}) OVER ({window})"
        for count in COHORT_COUNTS
    }

    metrics = {}
    for suffix in ("", rolling_suffix):
        u, p = f"_u{suffix}", f"_p{suffix}"
        metrics[f"n{suffix}"] = f"n{u} + n{p}"
        metrics[f"impact_ratio{suffix}"] = (
            f"try_divide({selection_rate(u)}, {selection_rate(p)})"
        )
        metrics[f"fpr_gap_pp{suffix}"] = f"100 * ({fpr(u)} - {fpr(p)})"
    return counts.select("*", *named_exprs(**rolling_sums)).select(
        *by, "month_start", *named_exprs(**metrics)
    )


def score_drift(
    df: DataFrame, spec: AuditSpec, time_col: str, scale: range
) -> DataFrame:
    """Measure each group's monthly score drift against its first calendar year.

    Returns ``(grp, month_start, n, mean_score, psi)``. ``psi`` is the population stability index
    over all scores in ``scale``, including unobserved ones. Scores outside ``scale`` are excluded.
    """
    is_valid_score = f"score IN ({', '.join(map(str, scale))})"
    histogram = ", ".join(count_where(f"score = {level}") for level in scale)
    monthly_stats = (
        with_standard_columns(df.dropna(subset=[time_col]), spec)
        .filter(is_valid_score)
        .groupBy("grp", *named_exprs(month_start=period_start(time_col, "month")))
        .agg(
            *named_exprs(
                n="sum(weight)",
                mean_score="sum(score * weight) / sum(weight)",
                histogram=f"array({histogram})",
            )
        )
    )
    level_counts = monthly_stats.selectExpr(
        "*",
        "year(month_start) = min(year(month_start)) OVER (PARTITION BY grp) AS in_baseline",
    ).selectExpr("*", "posexplode(histogram) AS (level, n_level)")

    def smoothed_proportion(count: str, total: str) -> str:
        return f"({count} + {SMOOTHING}D) / ({total} + {SMOOTHING * len(scale)}D)"

    baseline_sum = "sum(if(in_baseline, {}, 0)) OVER (PARTITION BY grp, level)"
    proportions = named_exprs(
        current=smoothed_proportion("n_level", "n"),
        baseline=smoothed_proportion(
            baseline_sum.format("n_level"), baseline_sum.format("n")
        ),
    )
    return (
        level_counts.select("*", *proportions)
        .groupBy("grp", "month_start", "n", "mean_score")
        .agg(*named_exprs(psi="sum((current - baseline) * ln(current / baseline))"))
    )
