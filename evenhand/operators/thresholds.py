"""Effect of the decision threshold on accuracy and fairness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenhand.functions.counts import cohort_count_aggregates, count_aggregates
from evenhand.functions.expressions import double, named_exprs, quoted, text
from evenhand.functions.metrics import metric_columns, proportions_within_limit
from evenhand.functions.reshape import explode_rows, with_placeholder_rows
from evenhand.operators.cases import (
    filter_cohort_rows,
    aggregate_to_weighted_rows,
    with_standard_columns,
)
from evenhand.spec import AuditSpec


def counts_by_threshold(
    df: DataFrame, spec: AuditSpec, thresholds: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Compute both cohorts' counts per ``by`` value and ``threshold`` in a single scan.

    Scores are first bucketed by the highest threshold they meet, so the table that is exploded per
    threshold stays small even for a continuous score.
    """
    spec.require_readable(*by)
    thresholds_desc = map(double, sorted(thresholds, reverse=True))
    when_clauses = " ".join(
        f"WHEN score >= {cutoff} THEN {cutoff}" for cutoff in thresholds_desc
    )
    predictions = (
        filter_cohort_rows(df, spec)
        .groupBy(
            *by,
            "in_u",
            "in_p",
            "label",
            *named_exprs(reached=f"CASE {when_clauses} END"),
        )
        .agg(*named_exprs(weight="sum(weight)"))
        .withColumn("threshold", F.explode(F.lit(sorted(set(thresholds)))))
        .withColumn("pred", F.expr("if(reached >= threshold, 1, 0)"))
    )
    if not by:
        predictions = with_placeholder_rows(predictions, "threshold", thresholds)
    return predictions.groupBy(*by, "threshold").agg(
        *cohort_count_aggregates(spec.positive_label)
    )


def threshold_sweep(
    df: DataFrame, spec: AuditSpec, thresholds: Sequence[float]
) -> DataFrame:
    """Compute the selection rate, disparate impact, FPR and FNR gaps and accuracy per threshold."""
    return counts_by_threshold(df, spec, thresholds).select(
        "threshold",
        *named_exprs(
            predicted_pct="100 * try_divide(flagged_u + flagged_p, n_u + n_p)"
        ),
        *metric_columns(
            "disparate_impact_predictions", "fpr_gap_pp", "fnr_gap_pp", "accuracy_pct"
        ),
    )


def local_threshold_audit(
    df: DataFrame, spec: AuditSpec, cutoffs: DataFrame, on: str, cutoff_col: str
) -> DataFrame:
    """Compute each group's error rates under the ``common`` threshold and ``local`` cutoffs.

    ``cutoffs`` has one row per value of the join key ``on``. Missing cutoffs fall back to the common
    threshold. Rows are pre-aggregated before the join to avoid skew from large units.
    """
    spec.require_readable(on, cutoff_col)
    weighted_df, weighted_spec = aggregate_to_weighted_rows(df, spec, keep=[on])
    lookup = cutoffs.select(on, *named_exprs(cutoff=quoted(cutoff_col)))
    joined_df = with_standard_columns(weighted_df, weighted_spec).join(
        lookup, on, "left"
    )
    common_cutoff = double(spec.threshold)
    policies = (
        {"policy": text(policy), "pred": f"if(score >= {threshold}, 1, 0)"}
        for policy, threshold in (
            ("common", common_cutoff),
            ("local", f"coalesce(cutoff, {common_cutoff})"),
        )
    )
    return (
        explode_rows(joined_df, ["grp", "label", "weight"], policies)
        .groupBy("policy", "grp")
        .agg(*count_aggregates())
        .select(
            "policy",
            "grp",
            "n",
            *named_exprs(n_flagged="flagged"),
            *metric_columns("fpr_pct", "fnr_pct"),
        )
    )


def group_threshold_search(
    df: DataFrame,
    spec: AuditSpec,
    thresholds: Sequence[float],
    by: Sequence[str] = (),
    max_gap: float = 0.1,
) -> DataFrame:
    """Find the most accurate pair of cohort thresholds with both error gaps within ``max_gap``.

    Returns ``(*by, threshold_u, threshold_p, n, n_correct, n_correct_common)``. The last column is
    the baseline with both cohorts at ``spec.threshold``, which must be in ``thresholds``. Ties are
    broken by the closest and then the lowest thresholds. A unit is omitted if either cohort lacks
    a label class or no pair satisfies ``max_gap``.
    """
    if spec.threshold not in thresholds:
        raise ValueError("thresholds must include the common threshold")
    labelled_df = df.filter(F.col(spec.label_col).isin(0, 1))
    counts = counts_by_threshold(labelled_df, spec, thresholds, by).filter(
        "least(tp_u + fn_u, fp_u + tn_u, tp_p + fn_p, fp_p + tn_p) > 0"
    )
    candidate_template = (
        "struct(threshold, tp{0} AS tp, fp{0} AS fp, tn{0} AS tn, fn{0} AS fn)"
    )
    common_threshold_filter = f"FILTER (WHERE threshold = {double(spec.threshold)})"
    # Each collected list has one entry per threshold, regardless of the unit's row count.
    candidates = counts.groupBy(*by).agg(
        *named_exprs(
            options_u=f"collect_list({candidate_template.format('_u')})",
            options_p=f"collect_list({candidate_template.format('_p')})",
            n="max(n_u + n_p)",
            n_correct_common=f"max(tp_u + tn_u + tp_p + tn_p) {common_threshold_filter}",
        )
    )
    feasible_pairs = (
        candidates.withColumn("u", F.explode("options_u"))
        .withColumn("p", F.explode("options_p"))
        .filter(
            proportions_within_limit(
                "u.tp", "u.tp + u.fn", "p.tp", "p.tp + p.fn", max_gap
            )
        )
        .filter(
            proportions_within_limit(
                "u.fp", "u.fp + u.tn", "p.fp", "p.fp + p.tn", max_gap
            )
        )
    )
    sort_key = """struct(
        u.fp + u.fn + p.fp + p.fn AS n_wrong, abs(u.threshold - p.threshold) AS spread,
        u.threshold AS threshold_u, p.threshold AS threshold_p)"""
    best_pairs = feasible_pairs.groupBy(*by, "n", "n_correct_common").agg(
        *named_exprs(best=f"min({sort_key})")
    )
    return best_pairs.select(
        *by,
        "best.threshold_u",
        "best.threshold_p",
        "n",
        *named_exprs(n_correct="n - best.n_wrong"),
        "n_correct_common",
    )
