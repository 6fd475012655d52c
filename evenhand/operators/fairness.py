"""Between-cohort fairness metrics. Each operator scans once and shuffles one row per task."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenhand.functions import metrics
from evenhand.functions.counts import cohort_count_aggregates
from evenhand.functions.expressions import named_exprs, text
from evenhand.functions.reshape import explode_rows
from evenhand.operators.cases import cohort_counts, filter_cohort_rows, group_counts
from evenhand.operators.validation import validate_and_aggregate
from evenhand.spec import AuditSpec


def fairness_report(
    df: DataFrame,
    spec: AuditSpec,
    names: Iterable[str] = tuple(metrics.FAIRNESS_METRICS),
) -> DataFrame:
    """Return ``(metric, value)`` for the named between-cohort metrics (all eight by default).

    The input is not validated: unknown labels count toward cohort size but not toward error rates.
    """
    return compute_metric_rows(cohort_counts(df, spec), names)


def disparate_impact_labels(df: DataFrame, spec: AuditSpec) -> DataFrame:
    """Compute the ratio of the cohorts' observed outcome rates (ideally 1)."""
    return fairness_report(df, spec, ["disparate_impact_labels"])


def statistical_parity_difference(df: DataFrame, spec: AuditSpec) -> DataFrame:
    """Compute the difference between the cohorts' observed outcome rates (ideally 0)."""
    return fairness_report(df, spec, ["statistical_parity_difference"])


def mean_difference(df: DataFrame, spec: AuditSpec) -> DataFrame:
    """Compute the mean difference, a common alias for the statistical parity difference."""
    return fairness_report(df, spec, ["mean_difference"])


def equal_opportunity_difference(df: DataFrame, spec: AuditSpec) -> DataFrame:
    """Compute the cohorts' difference in true positive rate (Hardt, Price and Srebro 2016)."""
    return fairness_report(df, spec, ["equal_opportunity_difference"])


def average_odds_difference(df: DataFrame, spec: AuditSpec) -> DataFrame:
    """Average the true and false positive rate differences. Opposite signs can cancel out."""
    return fairness_report(df, spec, ["average_odds_difference"])


def disparate_impact_predictions(df: DataFrame, spec: AuditSpec) -> DataFrame:
    """Compute the ratio of the cohorts' selection rates (Feldman et al. 2015), ideally 1."""
    return fairness_report(df, spec, ["disparate_impact_predictions"])


def error_rate_gaps(
    df: DataFrame, spec: AuditSpec, names: Iterable[str] = ("fpr", "fnr")
) -> DataFrame:
    """Return ``(metric, unprivileged_pct, privileged_pct, gap_pp)`` for the named error rates.

    A rate is null when its denominator is zero.
    """
    rate_funcs = {"fpr": metrics.fpr, "fnr": metrics.fnr}
    rows = (
        {
            "metric": text(name),
            "unprivileged_pct": f"100 * {rate_funcs[name]('_u')}",
            "privileged_pct": f"100 * {rate_funcs[name]('_p')}",
            "gap_pp": f"100 * {metrics.rate_difference(rate_funcs[name])}",
        }
        for name in names
    )
    return explode_rows(cohort_counts(df, spec), [], rows)


def fpr_gap(df: DataFrame, spec: AuditSpec) -> DataFrame:
    """Return ``(unprivileged_pct, privileged_pct, gap_pp)`` for the false positive rate."""
    return error_rate_gaps(df, spec, ["fpr"]).drop("metric")


def fnr_gap(df: DataFrame, spec: AuditSpec) -> DataFrame:
    """Return ``(unprivileged_pct, privileged_pct, gap_pp)`` for the false negative rate."""
    return error_rate_gaps(df, spec, ["fnr"]).drop("metric")


def label_audit(
    df: DataFrame, spec: AuditSpec, strict: bool = False, max_ratio: float | None = None
) -> DataFrame:
    """Return ``(metric, value, ideal, acceptable, n_valid, n_invalid)`` for the observed outcomes.

    Invalid rows are counted and excluded, or raise ``InvalidDataError`` if ``strict`` is set. The
    ratio has only a lower bound unless ``max_ratio`` is given, which matters when label 1 is the
    unfavourable outcome.
    """
    impact_ratio = metrics.LABEL_METRICS["disparate_impact_labels"]
    parity_diff = metrics.LABEL_METRICS["statistical_parity_difference"]
    criteria = {
        "disparate_impact_labels": (
            "1D",
            metrics.ratio_is_acceptable(impact_ratio, max_ratio),
        ),
        "statistical_parity_difference": (
            "0D",
            metrics.difference_is_acceptable(parity_diff),
        ),
        "mean_difference": ("double(NULL)", "boolean(NULL)"),
    }
    rows = (
        {
            "metric": text(name),
            "value": metrics.LABEL_METRICS[name],
            "ideal": ideal,
            "acceptable": acceptable,
            "n_valid": "n_u + n_p",
            "n_invalid": "n_invalid",
        }
        for name, (ideal, acceptable) in criteria.items()
    )
    return explode_rows(
        _count_valid_rows(df, spec, spec.positive_label, strict), [], rows
    )


def classifier_audit(df: DataFrame, spec: AuditSpec, strict: bool = False) -> DataFrame:
    """Return ``(positive_label, metric, value)`` for the predictions, with each class as positive.

    Invalid rows are excluded, or raise ``InvalidDataError`` if ``strict`` is set.
    """
    # Using 0 as the positive class only swaps confusion matrix cells, so the counts can be reused.
    cell_swaps = {"tp": "tn", "fp": "fn", "tn": "tp", "fn": "fp"}
    flipped_counts = {}
    for suffix in ("_u", "_p"):
        flipped_counts[f"flagged{suffix}"] = f"n{suffix} - flagged{suffix}"
        flipped_counts |= {
            cell + suffix: source + suffix for cell, source in cell_swaps.items()
        }
    original_counts = {name: name for name in flipped_counts}
    class_counts_df = explode_rows(
        _count_valid_rows(df, spec, 1, strict),
        ["n_u", "n_p"],
        [
            {"positive_label": "1"} | original_counts,
            {"positive_label": "0"} | flipped_counts,
        ],
    )
    return compute_metric_rows(
        class_counts_df, metrics.CLASSIFIER_METRICS, keep=["positive_label"]
    )


def acceptance_check(
    df: DataFrame,
    spec: AuditSpec,
    by: Sequence[str] = (),
    max_ratio: float = metrics.MAX_RATIO,
) -> DataFrame:
    """Check the fairness thresholds for each ``basis``: ``labels`` and ``predictions``."""
    rows = []
    for basis, rate_func in (
        ("labels", metrics.base_rate),
        ("predictions", metrics.selection_rate),
    ):
        impact_ratio = metrics.rate_ratio(rate_func)
        parity_diff = metrics.rate_difference(rate_func)
        rows.append(
            {
                "basis": text(basis),
                "impact_ratio": impact_ratio,
                "parity_difference": parity_diff,
                "ratio_ok": metrics.ratio_is_acceptable(impact_ratio),
                "ratio_ok_two_sided": metrics.ratio_is_acceptable(
                    impact_ratio, max_ratio
                ),
                "difference_ok": metrics.difference_is_acceptable(parity_diff),
            }
        )
    return explode_rows(cohort_counts(df, spec, by), by, rows)


def inequality_index(df: DataFrame, spec: AuditSpec) -> DataFrame:
    """Return the generalised entropy of the errors as ``(alpha, total_index, between_index)``.

    A case's benefit is ``pred - label + 1`` (Speicher et al. 2018): 0 for a false negative, 1 for a
    correct prediction and 2 for a false positive. Both indices can therefore be derived from the
    confusion matrix counts.
    """
    group_benefits_df = (
        group_counts(df, spec)
        .selectExpr("tp + fp + tn + fn AS n", "tp + tn + 2 * fp AS benefit", "fp")
        .withColumn("group_mean", F.try_divide("benefit", "n"))
    )
    totals_df = group_benefits_df.agg(
        *named_exprs(
            n="sum(n)",
            benefit="sum(benefit)",
            case_log="sum(2 * fp) * ln(2)",
            case_square="sum(benefit + 2 * fp)",
            group_log="sum(if(benefit = 0, 0, benefit * ln(group_mean)))",
            group_square="sum(benefit * group_mean)",
        )
    ).withColumn("mean", F.try_divide("benefit", "n"))
    index_templates = {
        "1": "try_divide({0}_log, benefit) - ln(mean)",
        "2": "(try_divide({0}_square, benefit * mean) - 1) / 2",
    }
    rows = []
    for alpha, template in index_templates.items():
        # Floating-point error must not make an index negative or between_index exceed total_index.
        total, between = (
            f"abs({template.format(level)})" for level in ("case", "group")
        )
        rows.append(
            {
                "alpha": alpha,
                "total_index": total,
                "between_index": f"least({between}, {total})",
            }
        )
    return explode_rows(totals_df, [], rows)


def compute_metric_rows(
    counts_df: DataFrame,
    names: Iterable[str] = tuple(metrics.FAIRNESS_METRICS),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Compute ``(*keep, metric, value)`` from rows containing both cohorts' counts."""
    rows = ({"metric": text(name), "value": metrics.FORMULAS[name]} for name in names)
    return explode_rows(counts_df, keep, rows)


def _count_valid_rows(
    df: DataFrame, spec: AuditSpec, positive_label: int, strict: bool
) -> DataFrame:
    """Compute cohort counts over valid rows, and count invalid rows in ``n_invalid``."""
    valid_count_aggs = cohort_count_aggregates(
        positive_label, within="rejection IS NULL"
    )
    return validate_and_aggregate(
        filter_cohort_rows(df, spec), spec, valid_count_aggs, strict
    )
