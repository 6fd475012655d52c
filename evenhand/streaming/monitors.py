"""Live metrics, sliding windows and alerts over a single stream of scored cases.

State is managed by Spark's built-in operators, and rows are pre-aggregated before every shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evenhand.functions import metrics
from evenhand.functions.counts import (
    COHORT_COUNTS,
    cohort_count_aggregates,
    count_where,
    sum_counts,
)
from evenhand.functions.expressions import (
    month_number,
    named_exprs,
    period_start,
    quoted,
)
from evenhand.operators.cases import (
    cohort_counts,
    filter_cohort_rows,
    with_standard_columns,
)
from evenhand.spec import AuditSpec
from evenhand.streaming.keyed import deduplicate_stream
from evenhand.streaming.live import (
    STATE_STORE_SETTINGS,
    LiveTable,
    Sink,
    maintain_live_table,
    query_settings,
)

LIVE_METRICS = (
    "disparate_impact_labels",
    "statistical_parity_difference",
    *metrics.CLASSIFIER_METRICS,
)


def live_fairness_report(cases: DataFrame, spec: AuditSpec, sink: Sink) -> LiveTable:
    """Maintain one row of cohort sizes and metrics, deduplicating by ID across all batches."""
    cohort_df = filter_cohort_rows(cases, spec).select(
        spec.id_col, "in_u", "in_p", "label", "pred"
    )

    def update_report(
        batch_df: DataFrame, _: int, stored_df: DataFrame | None
    ) -> DataFrame:
        counts = batch_df.withColumn("weight", F.lit(1)).agg(
            *cohort_count_aggregates(spec.positive_label)
        )
        if stored_df is not None:
            counts = counts.unionByName(stored_df.select(*COHORT_COUNTS)).agg(
                *sum_counts(COHORT_COUNTS)
            )
        return counts.select("*", *metrics.metric_columns(*LIVE_METRICS))

    with query_settings(cases.sparkSession, STATE_STORE_SETTINGS):
        deduped_df = deduplicate_stream(cohort_df, spec.id_col)
        return maintain_live_table(
            deduped_df, sink, update_report, "append", ["n_u", "n_p", *LIVE_METRICS]
        )


def windowed_rates(
    cases: DataFrame,
    spec: AuditSpec,
    time_col: str,
    filed_col: str,
    sink: Sink,
    weeks: int = 4,
    late_after_days: int = 7,
) -> LiveTable:
    """Maintain ``(window_start, grp, n, n_late, predicted_pct, mean_score)`` over sliding windows.

    Windows are ``weeks`` long and slide by seven days, aligned to 1970-01-01. A row filed more than
    ``late_after_days`` after its event time counts only toward ``n_late``. Each row is aggregated
    once into its week, and the weekly totals are then rolled up into windows.
    """
    event_time = quoted(time_col)
    is_late = f"({quoted(filed_col)} > {event_time} + INTERVAL {int(late_after_days)} DAYS) IS TRUE"
    agg_exprs = {
        "n": count_where("NOT late"),
        "n_late": count_where("late"),
        "flagged": count_where("NOT late AND pred = 1"),
        "n_scored": count_where("NOT late AND score IS NOT NULL"),
        "score_sum": "sum(if(late, NULL, double(score) * weight))",
    }
    weekly_counts = (
        with_standard_columns(cases.dropna(subset=[time_col]), spec)
        .withColumn("late", F.expr(is_late))
        .groupBy(
            "grp", *named_exprs(week=f"int(floor(unix_date(date({event_time})) / 7))")
        )
        .agg(*named_exprs(**agg_exprs))
    )

    def aggregate_windows(counts: DataFrame) -> DataFrame:
        return (
            counts.withColumn(
                "start", F.expr(f"explode(sequence(week - {weeks - 1}, week))")
            )
            .groupBy(*named_exprs(window_start="date_from_unix_date(7 * start)"), "grp")
            .agg(*sum_counts(agg_exprs))
            .select(
                "window_start",
                "grp",
                "n",
                "n_late",
                *metrics.metric_columns("predicted_pct"),
                *named_exprs(mean_score="try_divide(score_sum, n_scored)"),
            )
        )

    return _publish_snapshot(weekly_counts, aggregate_windows, sink)


def parity_alerts(
    cases: DataFrame,
    spec: AuditSpec,
    unit_col: str,
    time_col: str,
    sink: Sink,
    min_size: int = 5,
    max_gap: float = metrics.MAX_DIFFERENCE,
) -> LiveTable:
    """Maintain ``(unit, first_quarter, n_quarters, n, worst_gap)`` per run of consecutive breaches.

    A quarter is in breach when both cohorts have at least ``min_size`` rows and their selection
    rates differ by more than ``max_gap``. Alerts are recomputed from the quarterly counts, so late
    data can create, merge or retract alerts.
    """
    quarter = named_exprs(quarter=period_start(time_col, "quarter"))
    valid_df = cases.dropna(subset=[unit_col, time_col])
    quarterly_counts = cohort_counts(valid_df, spec, [unit_col, *quarter])
    within_limit = metrics.proportions_within_limit(
        "flagged_u", "n_u", "flagged_p", "n_p", max_gap
    )

    def build_alerts(counts: DataFrame) -> DataFrame:
        # Gaps and islands: month number - 3 * rank is constant across consecutive quarters.
        rank = F.row_number().over(Window.partitionBy(unit_col).orderBy("quarter"))
        return (
            counts.filter(f"least(n_u, n_p) >= {int(min_size)} AND NOT {within_limit}")
            .withColumn("run", F.expr(month_number("quarter")) - 3 * rank)
            .groupBy(unit_col, "run")
            .agg(
                *named_exprs(
                    first_quarter="min(quarter)",
                    n_quarters="int(count(*))",
                    n="sum(n_u + n_p)",
                    worst_gap=f"max(abs({metrics.rate_difference(metrics.selection_rate)}))",
                )
            )
            .drop("run")
        )

    return _publish_snapshot(quarterly_counts, build_alerts, sink)


def _publish_snapshot(
    counts: DataFrame, transform: Callable[[DataFrame], DataFrame], sink: Sink
) -> LiveTable:
    """Transform a small complete-mode aggregate and overwrite the stored table on each batch."""
    shuffle_settings = {"spark.sql.shuffle.partitions": str(sink.summary_partitions)}
    with query_settings(counts.sparkSession, shuffle_settings):
        return maintain_live_table(
            counts, sink, lambda batch_df, _id, _stored: transform(batch_df), "complete"
        )
