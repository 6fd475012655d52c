"""Audit the predictions of candidate models, which are supplied in a separate table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evenhand.functions.counts import HAS_BINARY_LABEL, count_where
from evenhand.functions.expressions import named_exprs, quoted
from evenhand.functions.metrics import CLASSIFIER_METRICS, metric_columns
from evenhand.operators.cases import (
    cohort_counts,
    prediction_expr,
    deduplicate_cases,
    with_standard_columns,
)
from evenhand.spec import AuditSpec


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order`` values per key, regardless of its other values.

    Uses an aggregate rather than a window, so each task shuffles only one row per key.
    """
    value_cols = [column for column in df.columns if column not in (*keys, *order)]
    latest = df.groupBy(*keys).agg(F.max(F.struct(*order, *value_cols)).alias("latest"))
    return latest.select(*keys, "latest.*")


def mark_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``is_latest``, true for exactly one row per key. Intended for keys with few rows."""
    latest_window = Window.partitionBy(*keys).orderBy(*map(F.desc, order))
    return df.withColumn("is_latest", F.row_number().over(latest_window) == 1)


def attach_predictions(truth: DataFrame, predictions: DataFrame, on: str) -> DataFrame:
    """Left join cases to their predictions; an unmatched case keeps one row with null predictions.

    Rows of ``truth`` that share a join key are duplicates. They are deduplicated before the join to
    avoid skew, and ``n_copies`` records how many there were. Deduplication compares whole rows, so
    pass only the columns that are needed.
    """
    cases = truth.groupBy(*map(quoted, truth.columns)).agg(
        *named_exprs(n_copies="count(*)")
    )
    return cases.join(predictions, on, "left")


def model_comparison(pairs: DataFrame, spec: AuditSpec, model_col: str) -> DataFrame:
    """Compute count, accuracy and classifier metrics per model on binary labels and predictions."""
    return cohort_counts(_filter_binary_pairs(pairs, spec), spec, [model_col]).select(
        model_col,
        *named_exprs(n="n_u + n_p"),
        *metric_columns("accuracy_pct", *CLASSIFIER_METRICS),
    )


def model_calibration(
    pairs: DataFrame, spec: AuditSpec, model_col: str, bins: int = 10
) -> DataFrame:
    """Compute the Brier score and binned calibration error per model and group.

    The score must be a probability.
    """
    spec.require_readable(model_col)
    binned = (
        with_standard_columns(pairs, spec)
        .filter(f"{HAS_BINARY_LABEL} AND score BETWEEN 0 AND 1")
        .groupBy(
            model_col,
            "grp",
            *named_exprs(bin=f"least(floor({bins} * score), {bins - 1})"),
        )
        .agg(
            *named_exprs(
                n="sum(weight)",
                expected="sum(weight * score)",
                observed="sum(weight * label)",
                squared_error="sum(weight * pow(score - label, 2))",
            )
        )
    )
    return binned.groupBy(model_col, "grp").agg(
        *named_exprs(
            n="sum(n)",
            mean_probability="sum(expected) / sum(n)",
            actual_rate="sum(observed) / sum(n)",
            brier="sum(squared_error) / sum(n)",
            calibration_error="sum(abs(expected - observed)) / sum(n)",
        )
    )


def decision_flips(pairs: DataFrame, spec: AuditSpec, model_col: str) -> DataFrame:
    """Count the errors each model would fix or introduce by replacing the thresholded score."""
    spec.require_readable(model_col)
    flips = {
        "n_same": "pred = current",
        "fp_mended": "label = 0 AND current = 1 AND pred = 0",
        "fp_caused": "label = 0 AND current = 0 AND pred = 1",
        "fn_mended": "label = 1 AND current = 0 AND pred = 1",
        "fn_caused": "label = 1 AND current = 1 AND pred = 0",
    }
    with_baseline = _filter_binary_pairs(pairs, spec).withColumn(
        "current", prediction_expr(replace(spec, pred_col=None))
    )
    return (
        with_standard_columns(with_baseline, spec)
        .groupBy(model_col, "grp")
        .agg(*named_exprs(**{name: count_where(flip) for name, flip in flips.items()}))
    )


def model_coverage(
    cases: DataFrame, predictions: DataFrame, spec: AuditSpec, model_col: str
) -> DataFrame:
    """Measure each model's coverage of each group and whether the covered cases are representative.

    ``predictions`` has one row per case and model. Returns ``(model, grp, n_covered, covered_pct,
    covered_actual_pct, actual_pct)``; the last two are the percentage labelled 1 among the covered
    cases and in the whole group. If they differ, the model was evaluated on a biased sample. Every
    model gets a row for every group, including groups for which it has no predictions.
    """
    covering_models = F.collect_set(
        F.when(prediction_expr(spec).isin(0, 1), F.col(model_col))
    )
    models_per_case = predictions.groupBy(spec.id_col).agg(
        F.sort_array(covering_models).alias("deciders")
    )
    unique_cases = deduplicate_cases(cases, spec, [spec.group_col, spec.label_col])
    coverage_counts = (
        unique_cases.join(models_per_case, spec.id_col, "left")
        .groupBy(*named_exprs(grp=quoted(spec.group_col)), "deciders")
        .agg(
            *named_exprs(
                n="count(*)", positives=f"count_if({quoted(spec.label_col)} = 1)"
            )
        )
        .withColumn("models", predictions.agg(F.collect_set(model_col)).scalar())
    )
    covered_filter = f"FILTER (WHERE array_contains(deciders, {quoted(model_col)}))"
    return (
        coverage_counts.withColumn(model_col, F.explode("models"))
        .groupBy(model_col, "grp")
        .agg(
            *named_exprs(
                n_covered=f"coalesce(sum(n) {covered_filter}, 0)",
                covered_pct=f"100 * coalesce(sum(n) {covered_filter}, 0) / sum(n)",
                covered_actual_pct=f"100 * sum(positives) {covered_filter} / sum(n) {covered_filter}",
                actual_pct="100 * sum(positives) / sum(n)",
            )
        )
    )


def _filter_binary_pairs(pairs: DataFrame, spec: AuditSpec) -> DataFrame:
    if spec.pred_col is None:
        raise ValueError("auditing a model's decisions needs pred_col")
    return pairs.filter(
        f"{quoted(spec.label_col)} IN (0, 1) AND {quoted(spec.pred_col)} IN (0, 1)"
    )
