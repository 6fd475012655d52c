"""Audits of whether score overrides and outcome revisions affect groups equally."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenhand.functions.counts import (
    CONFUSION_CELL_EXPR,
    CONFUSION_CELLS,
    HAS_BINARY_LABEL,
)
from evenhand.functions.expressions import double, named_exprs, period_start, quoted
from evenhand.functions.metrics import metric_columns
from evenhand.operators.cases import deduplicate_cases, with_standard_columns
from evenhand.operators.groups import ERROR_RATES
from evenhand.spec import AuditSpec

FACT_COLUMNS = ("own", "finding", "erased")


def report_fact_exprs(spec: AuditSpec) -> dict[str, str]:
    """Return SQL expressions for an outcome report's facts, to be merged per case with ``max``.

    A report has the case id, ``report_id``, ``reported_at``, ``expunged`` and the reported label.
    Merging with ``max`` makes downstream results insensitive to row order and duplicates.
    """
    label = quoted(spec.label_col)
    finding = (
        f"if({label} IN (0, 1), struct(reported_at, report_id, {label} AS label), NULL)"
    )
    return {"finding": finding, "erased": "expunged"}


def build_case_facts(
    cases: DataFrame,
    reports: DataFrame,
    spec: AuditSpec,
    shared_cols: Sequence[Column] = (),
) -> DataFrame:
    """Union cases and reports into one batch or stream of ``(id, *shared_cols, own, finding, erased)``."""
    case_exprs = named_exprs(own="struct(grp, label, pred)")
    case_facts = with_standard_columns(cases, spec).select(
        spec.id_col, *shared_cols, *case_exprs
    )
    report_facts = reports.select(
        spec.id_col, *shared_cols, *named_exprs(**report_fact_exprs(spec))
    )
    return case_facts.unionByName(report_facts, allowMissingColumns=True)


def merge_facts(
    facts: DataFrame, spec: AuditSpec, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the output of :func:`build_case_facts` to one row per id and ``extra_keys``.

    Unlike a join, this partially aggregates rows before the shuffle.
    """
    merge_aggs = named_exprs(
        own="max(own)", finding="max(finding)", erased="max(erased) IS TRUE"
    )
    return facts.groupBy(spec.id_col, *extra_keys).agg(*merge_aggs)


def outcome_revisions(
    cases: DataFrame, reports: DataFrame, spec: AuditSpec
) -> DataFrame:
    """Count each group's ``n`` cases by revision status; every case has exactly one status."""
    status_conditions = {
        "n_erased": "erased",
        "n_unrevised": "NOT erased AND finding IS NULL",
        "n_confirmed": "NOT erased AND finding.label = label",
        "n_filled_in": f"NOT erased AND finding IS NOT NULL AND ({HAS_BINARY_LABEL}) IS NOT TRUE",
        "n_turned_positive": "NOT erased AND label = 0 AND finding.label = 1",
        "n_turned_negative": "NOT erased AND label = 1 AND finding.label = 0",
    }
    return (
        merge_facts(build_case_facts(cases, reports, spec), spec)
        .filter("own IS NOT NULL")
        .select("own.*", "finding", "erased")
        .groupBy("grp")
        .agg(
            *named_exprs(
                n="count(*)",
                **{
                    name: f"count_if({cond})"
                    for name, cond in status_conditions.items()
                },
            )
        )
    )


def counts_as_of(
    cases: DataFrame,
    reports: DataFrame,
    spec: AuditSpec,
    groups: Sequence[Any],
    filed_col: str,
) -> DataFrame:
    """Compute each group's confusion counts as of each month end, from records filed by then.

    Returns ``(month_start, grp, tp, fp, tn, fn, n_unknown, fpr_pct, fnr_pct)`` for each of
    ``groups`` and each month in which either table has a filing. A case is processed only for the
    months in which it changes, and the monthly counts are running sums of those deltas.
    """
    month = named_exprs(month_start=period_start(filed_col, "month"))
    facts = merge_facts(
        build_case_facts(cases, reports, spec, month), spec, ["month_start"]
    )
    case_window = Window.partitionBy(spec.id_col).orderBy("month_start")
    snapshots = facts.withColumns(
        {fact: F.max(fact).over(case_window) for fact in FACT_COLUMNS}
    ).select(
        spec.id_col,
        "month_start",
        "own.grp",
        "own.pred",
        *named_exprs(
            label="coalesce(finding.label, own.label)",
            counts="own IS NOT NULL AND NOT erased",
        ),
    )
    cells = [*CONFUSION_CELLS, "n_unknown"]
    delta_exprs = {
        cell: f"count_if(cell = '{cell}') - count_if(was = '{cell}')" for cell in cells
    }
    deltas = (
        snapshots.withColumn(
            "cell",
            F.expr(f"if(counts, coalesce({CONFUSION_CELL_EXPR}, 'n_unknown'), NULL)"),
        )
        .withColumn("was", F.lag("cell").over(case_window))
        .groupBy("month_start", F.col("grp").alias("mover"))
        .agg(*named_exprs(**delta_exprs))
    )
    over_clause = "OVER (PARTITION BY grp ORDER BY month_start)"
    return (
        deltas.withColumn("grp", F.explode(F.lit(list(groups))))
        .groupBy("month_start", "grp")
        .agg(
            *named_exprs(**{cell: f"sum(if(mover = grp, {cell}, 0))" for cell in cells})
        )
        .select(
            "month_start",
            "grp",
            *named_exprs(**{cell: f"sum({cell}) {over_clause}" for cell in cells}),
        )
        .select("*", *metric_columns(*ERROR_RATES))
        .fillna(0, ERROR_RATES)
    )


def score_overrides(
    cases: DataFrame, edits: DataFrame, spec: AuditSpec, score_range: range
) -> DataFrame:
    """Summarise the effect of manual score overrides on each group's ``n`` distinct cases.

    An edit has the case id, ``edit_id``, ``edited_at`` and ``old_score``. The score before a
    case's earliest edit is compared with its current score, so edits that cancel out have no
    effect. A case is ``unclear`` if either score is missing or outside ``score_range``.
    ``net_flagged_pp`` is the net change in the group's flagged rate, in percentage points.
    """
    first_edits = edits.groupBy(spec.id_col).agg(
        *named_exprs(first="min((edited_at, edit_id, old_score))")
    )
    current = deduplicate_cases(
        with_standard_columns(cases, spec), spec, ["grp", "score"]
    )
    in_range = f"BETWEEN {score_range[0]} AND {score_range[-1]}"
    original_score = (
        f"if(first.old_score {in_range} AND score {in_range}, first.old_score, NULL)"
    )
    threshold = double(spec.threshold)
    return (
        current.join(first_edits, spec.id_col, "left")
        .withColumn("before", F.expr(original_score))
        .groupBy("grp")
        .agg(
            *named_exprs(
                n="count(*)",
                n_edited="count(first)",
                n_unclear="count(first) - count(before)",
                n_raised="count_if(score > before)",
                n_lowered="count_if(score < before)",
                n_flags_added=f"count_if(before < {threshold} AND score >= {threshold})",
                n_flags_removed=f"count_if(before >= {threshold} AND score < {threshold})",
            )
        )
        .withColumn(
            "net_flagged_pp", F.expr("100 * (n_flags_added - n_flags_removed) / n")
        )
    )
