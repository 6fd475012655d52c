"""Per-group metrics: outcome rates, confusion matrices and error rates.

Each operator runs one partial and one final aggregation, so skewed group sizes add no cost.
All groups in the input are reported; apply ``filter_groups`` first to restrict the population.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from evenhand.functions.counts import (
    CONFUSION_CELLS,
    HAS_BINARY_LABEL,
    count_aggregates,
)
from evenhand.functions.expressions import named_exprs, text
from evenhand.functions.metrics import GROUP_RATES, metric_columns
from evenhand.functions.reshape import unpivot_attributes, explode_rows
from evenhand.operators.cases import (
    filter_cohort_rows,
    group_counts,
    with_standard_columns,
)
from evenhand.spec import AuditSpec

# In per-group tables, these rates default to 0 when a group has no cases of the relevant class.
ERROR_RATES = ["fpr_pct", "fnr_pct"]


def group_scorecard(df: DataFrame, spec: AuditSpec) -> DataFrame:
    """Return ``(grp, fpr_pct, fnr_pct, predicted_pct, mean_score, n)`` for each group."""
    return _compute_group_metrics(
        df, spec, *ERROR_RATES, "predicted_pct", "mean_score", "n"
    )


def actual_vs_predicted(df: DataFrame, spec: AuditSpec) -> DataFrame:
    """Return ``(grp, actual_pct, predicted_pct)``: each group's base rate and selection rate."""
    return _compute_group_metrics(df, spec, "actual_pct", "predicted_pct")


def base_rate(df: DataFrame, spec: AuditSpec) -> DataFrame:
    """Return ``(grp, actual_pct)``: the percentage of all rows in each group with label 1."""
    return _compute_group_metrics(df, spec, "actual_pct")


def selection_rate(df: DataFrame, spec: AuditSpec) -> DataFrame:
    """Return ``(grp, predicted_pct)``: the percentage of all rows in each group predicted as 1."""
    return _compute_group_metrics(df, spec, "predicted_pct")


def false_positive_rate(df: DataFrame, spec: AuditSpec) -> DataFrame:
    """Return ``(grp, fpr_pct)``: the percentage of rows with label 0 that are predicted as 1.

    The rate is 0 for a group that has no rows with label 0.
    """
    return _compute_group_metrics(df, spec, "fpr_pct")


def false_negative_rate(df: DataFrame, spec: AuditSpec) -> DataFrame:
    """Return ``(grp, fnr_pct)``: the percentage of rows with label 1 that are predicted as 0.

    The rate is 0 for a group that has no rows with label 1.
    """
    return _compute_group_metrics(df, spec, "fnr_pct")


def mean_score(df: DataFrame, spec: AuditSpec) -> DataFrame:
    """Return ``(grp, mean_score)``, ignoring missing scores."""
    return _compute_group_metrics(df, spec, "mean_score")


def group_size(df: DataFrame, spec: AuditSpec) -> DataFrame:
    """Return ``(grp, n)``: the number of cases in each group."""
    return _compute_group_metrics(df, spec, "n")


def predictive_values(df: DataFrame, spec: AuditSpec) -> DataFrame:
    """Return ``(grp, n, ppv_pct, npv_pct, accuracy_pct)``: predictive values and accuracy.

    When base rates differ, equal predictive values and equal error rates cannot both hold
    (Chouldechova 2017), so an audit should show both. ``n`` is the confusion matrix total.
    """
    return group_counts(df, spec).selectExpr(
        "grp",
        "tp + fp + tn + fn AS n",
        "100 * try_divide(tp, tp + fp) AS ppv_pct",
        "100 * try_divide(tn, tn + fn) AS npv_pct",
        "100 * try_divide(tp + tn, tp + fp + tn + fn) AS accuracy_pct",
    )


def cohort_scorecard(df: DataFrame, spec: AuditSpec) -> DataFrame:
    """Return ``(cohort, n, tp, fp, tn, fn, fpr_pct, fnr_pct)`` for both cohorts, even if empty."""
    count_cols = ("n", *CONFUSION_CELLS)
    wide_df = filter_cohort_rows(df, spec).agg(
        *count_aggregates("_u", "in_u"), *count_aggregates("_p", "in_p")
    )
    rows = (
        {"cohort": text(cohort)} | {name: name + suffix for name in count_cols}
        for cohort, suffix in (("privileged", "_p"), ("unprivileged", "_u"))
    )
    return (
        explode_rows(wide_df, [], rows)
        .select("*", *metric_columns(*ERROR_RATES))
        .fillna(0, ERROR_RATES)
    )


def confusion_matrix(df: DataFrame, spec: AuditSpec) -> DataFrame:
    """Return ``(grp, label, pred, n, pct)`` for all four cells, with ``pct`` per actual class."""
    cells = {(0, 0): "tn", (0, 1): "fp", (1, 0): "fn", (1, 1): "tp"}
    rows = (
        {
            "label": str(label),
            "pred": str(pred),
            "n": cell,
            "pct": f"100 * try_divide({cell}, {cells[label, 0]} + {cells[label, 1]})",
        }
        for (label, pred), cell in cells.items()
    )
    return explode_rows(group_counts(df, spec), ["grp"], rows)


def confusion_pct(df: DataFrame, spec: AuditSpec) -> DataFrame:
    """Return ``(grp, label, pred, pct)``: the confusion matrix normalised by the actual class."""
    return confusion_matrix(df, spec).drop("n")


def crosstab_pct(
    df: DataFrame, spec: AuditSpec, attributes: Sequence[str]
) -> DataFrame:
    """Cross-tabulate labels by each attribute as ``(attribute, grp, label, n, pct)``.

    Null groups and unknown labels are excluded. Every group has a row for each of the two labels,
    and its percentages sum to 100.
    """
    spec.require_readable(*attributes)
    labelled_df = with_standard_columns(df, spec).filter(HAS_BINARY_LABEL)
    counts_df = (
        unpivot_attributes(labelled_df, attributes, keep=["label", "pred", "weight"])
        .filter("grp IS NOT NULL")
        .groupBy("attribute", "grp")
        .agg(*count_aggregates())
    )
    rows = (
        {"label": label, "n": count_sql, "pct": f"100 * try_divide({count_sql}, n)"}
        for label, count_sql in (("0", "n - positives"), ("1", "positives"))
    )
    return explode_rows(counts_df, ["attribute", "grp"], rows)


def _compute_group_metrics(df: DataFrame, spec: AuditSpec, *columns: str) -> DataFrame:
    """Select the requested per-group metrics. Catalyst prunes the unused aggregates."""
    mean_sql = (
        "try_divide(sum(double(score) * weight), sum(if(score IS NULL, 0, weight)))"
    )
    counts_df = (
        with_standard_columns(df, spec)
        .groupBy("grp")
        .agg(*count_aggregates(), *named_exprs(mean_score=mean_sql))
    )
    rates_df = counts_df.select("grp", "n", "mean_score", *metric_columns(*GROUP_RATES))
    return rates_df.fillna(0, ERROR_RATES).select("grp", *columns)
