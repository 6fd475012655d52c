"""Baseline classifiers to compare with an audited score.

They take one row per case with a boolean ``held_out`` column, train only on rows that are not held
out, and return every row. Features are passed as ``terms``: non-null SQL expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenhand.functions.counts import HAS_BINARY_LABEL, count_aggregates
from evenhand.functions.expressions import matches, named_exprs, quoted
from evenhand.functions.metrics import metric_columns
from evenhand.functions.reshape import explode_rows
from evenhand.learning.linear import LinearModel
from evenhand.operators.cases import with_standard_columns
from evenhand.operators.ordered import exact_quantiles
from evenhand.operators.ranking import cross_group_auc
from evenhand.operators.sizing import lookup_join
from evenhand.operators.thresholds import group_threshold_search
from evenhand.sources.storage import checkpoint
from evenhand.spec import AuditSpec


def fit_outcome_model(
    cases: DataFrame, spec: AuditSpec, terms: Sequence[str]
) -> LinearModel:
    """Fit a logistic regression for the label on the labelled training rows."""
    return LinearModel.fit(
        _training_rows(cases, spec), terms, quoted(spec.label_col), "binomial"
    )


def held_out_error_rates(scored_df: DataFrame, spec: AuditSpec) -> DataFrame:
    """Compute per-group holdout rates for the ``model`` (probability >= 0.5) and the ``score``."""
    decision_rules = [
        {"decided_by": "'model'", "pred": "int(probability >= 0.5)"},
        {"decided_by": "'score'", "pred": "pred"},
    ]
    holdout_df = with_standard_columns(scored_df, spec).filter(
        f"held_out AND {HAS_BINARY_LABEL}"
    )
    return (
        explode_rows(holdout_df, ["grp", "label", "weight"], decision_rules)
        .groupBy("decided_by", "grp")
        .agg(*count_aggregates())
        .select(
            "decided_by",
            "grp",
            "n",
            *named_exprs(accuracy_pct="100 * (tp + tn) / n"),
            *metric_columns("predicted_pct", "fpr_pct", "fnr_pct"),
        )
    )


def fair_decisions(
    cases: DataFrame,
    spec: AuditSpec,
    terms: Sequence[str],
    max_gap: float = 0.02,
    quantiles: int = 100,
) -> DataFrame:
    """Add ``pred``, a decision that approximately satisfies equalised odds across both cohorts.

    Fit a risk model, then choose one risk threshold per cohort: the most accurate pair whose true
    and false positive rates differ by at most ``max_gap`` on the training set (Hardt, Price and
    Srebro 2016, without randomisation). If a cohort is missing a label class, both use 0.5.

    Candidate thresholds are 0.5, 1 and ``quantiles`` evenly spaced quantiles of the training risk.
    """
    scored_df = cases.withColumn(
        "risk", fit_outcome_model(cases, spec, terms).probability()
    )
    risk_spec = replace(spec, score_col="risk", pred_col=None, threshold=0.5)
    train_df = checkpoint(
        _training_rows(scored_df, spec).select(
            *risk_spec.role_cols, *named_exprs(n="1")
        )
    )
    quantile_rows = exact_quantiles(train_df, [], "risk", quantiles).collect()
    candidates = sorted({0.5, 1.0, *(row.quantile for row in quantile_rows)})
    best = group_threshold_search(
        train_df, risk_spec, candidates, max_gap=max_gap
    ).first()
    threshold_u, threshold_p = (
        (best.threshold_u, best.threshold_p) if best else (0.5, 0.5)
    )
    threshold = F.when(matches(spec.unprivileged), threshold_u).otherwise(threshold_p)
    return scored_df.select(
        *cases.columns, (F.col("risk") >= threshold).cast("int").alias("pred")
    )


def predict_cohort(
    cases: DataFrame, spec: AuditSpec, terms: Sequence[str], category_col: str
) -> DataFrame:
    """Add the ``probability`` of being unprivileged, predicted without the group as a feature.

    ``category_col`` may be high-cardinality and contain nulls. It is target-encoded as the smoothed
    log-odds of each category's training rows, and used as an offset when fitting ``terms``. Unseen
    categories get an offset of 0.
    """
    labelled_df = cases.withColumns(
        {
            "is_u": matches(spec.unprivileged).eqNullSafe(True),
            "category": F.struct(category_col),
        }
    )
    log_odds = named_exprs(
        category_log_odds="ln((count_if(is_u) + 1) / (count_if(NOT is_u) + 1))"
    )
    categories_df = (
        labelled_df.filter("NOT held_out").groupBy("category").agg(*log_odds)
    )
    encoded_df = lookup_join(labelled_df, categories_df, ["category"], "left").fillna(
        0, "category_log_odds"
    )
    train_df = encoded_df.filter("NOT held_out")
    model = LinearModel.fit(
        train_df, terms, "is_u", "binomial", offset="category_log_odds"
    )
    return encoded_df.select(*cases.columns, model.probability().alias("probability"))


def cohort_leakage(predictions_df: DataFrame, spec: AuditSpec) -> DataFrame:
    """Return holdout ``(n_u, n_p, auc)`` for :func:`predict_cohort`; AUC 0.5 means no leakage."""
    is_u = matches(spec.unprivileged).cast("int").alias("is_u")
    holdout_df = predictions_df.filter("held_out").select(
        "held_out", "probability", is_u
    )
    cohort_spec = AuditSpec(
        group_col="held_out", label_col="is_u", score_col="probability"
    )
    auc_df = cross_group_auc(holdout_df, cohort_spec, [True])
    return auc_df.selectExpr("n_positive AS n_u", "n_negative AS n_p", "auc")


def _training_rows(cases: DataFrame, spec: AuditSpec) -> DataFrame:
    return cases.filter(f"NOT held_out AND {quoted(spec.label_col)} IN (0, 1)")
