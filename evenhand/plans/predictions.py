"""Jobs that audit predictions from external candidate models.

Selecting the latest predictions dominates the cost of each job. Pass the same ``store_dir`` to do
it only once: the first job materializes the result bucketed by screening ID, and later jobs join
that table without sorting or shuffling it. The table is rebuilt when the predictions change.
"""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from evenhand.operators import candidates, validation
from evenhand.operators.sizing import get_shuffle_partitions
from evenhand.plans.screenings import SPEC, read_all_screenings, read_audited_screenings
from evenhand.sources.buckets import stage_bucketed
from evenhand.sources.tables import read_table, list_table_files

PREDICTION_SPEC = replace(SPEC, pred_col="pred")
PROBABILITY_SPEC = replace(SPEC, score_col="probability")

# Deduplication keeps the prediction that sorts highest on these columns.
RECENCY_COLUMNS = ["scored_at", "prediction_id"]
SCREENING_KEYS = ["screening_id"]
SCREENING_MODEL_KEYS = ["screening_id", "model_name"]

# Target on-disk bytes of predictions per bucket. A task joins one bucket in memory.
BUCKET_BYTES = 2**24


def attach_predictions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Join each screening to its latest prediction from any model, if it has one."""
    value_cols = ["model_name", "probability", "pred"]
    latest = _get_latest_predictions(
        spark, data_dir, store_dir, SCREENING_KEYS, value_cols
    )
    labels = read_all_screenings(spark, data_dir).select(
        "screening_id", "race", "two_year_recid"
    )
    return candidates.attach_predictions(labels, latest, "screening_id").selectExpr(
        "screening_id",
        "race AS grp",
        "two_year_recid AS label",
        "prediction_id",
        *value_cols,
    )


def validate_dataset(
    spark: SparkSession,
    data_dir: str,
    strict: bool = False,
    store_dir: str | None = None,
) -> DataFrame:
    """Count data quality violations in the screenings and their latest predictions.

    With ``strict``, any violation other than a missing score raises ``InvalidDataError``.
    """
    latest = _get_latest_predictions(
        spark, data_dir, store_dir, SCREENING_KEYS, ["pred"]
    )
    cols_to_validate = [*SPEC.role_cols, *SPEC.feature_cols, *SPEC.category_cols]
    screenings = read_all_screenings(spark, data_dir).select(
        "screening_id", *cols_to_validate
    )
    joined = candidates.attach_predictions(screenings, latest, "screening_id")
    weighted_spec = replace(PREDICTION_SPEC, id_col=None, weight_col="n_copies")
    return validation.validate_dataset(joined, weighted_spec, strict)


def model_fairness_comparison(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compare the candidate models on accuracy and fairness metrics."""
    joined = _join_latest_per_model(spark, data_dir, store_dir, "pred")
    return candidates.model_comparison(joined, PREDICTION_SPEC, "model_name")


def model_calibration(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Measure the calibration of each candidate model's probabilities per group."""
    joined = _join_latest_per_model(spark, data_dir, store_dir, "probability")
    return candidates.model_calibration(joined, PROBABILITY_SPEC, "model_name")


def model_decision_flips(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report the errors each model would fix or introduce per group if it replaced the score."""
    joined = _join_latest_per_model(spark, data_dir, store_dir, "pred")
    return candidates.decision_flips(joined, PREDICTION_SPEC, "model_name")


def model_coverage(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Check that each candidate model has comparable coverage and case mix in both groups."""
    latest = _get_latest_predictions(
        spark, data_dir, store_dir, SCREENING_MODEL_KEYS, ["pred"]
    )
    screenings = read_audited_screenings(spark, data_dir)
    return candidates.model_coverage(screenings, latest, PREDICTION_SPEC, "model_name")


def _get_latest_predictions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None,
    per: list[str],
    values: list[str],
) -> DataFrame:
    columns = [*per, *RECENCY_COLUMNS, *values]
    if store_dir is None:
        predictions = read_table(spark, data_dir, "predictions", needs=columns)
        return candidates.get_latest_per_key(
            predictions.select(*columns), per, RECENCY_COLUMNS
        )
    staged = _stage_latest_predictions(spark, data_dir, store_dir)
    return (staged.filter("is_latest") if per == SCREENING_KEYS else staged).select(
        *columns
    )


def _stage_latest_predictions(
    spark: SparkSession, data_dir: str, store_dir: str
) -> DataFrame:
    """Stage the latest prediction per screening and model as a bucketed table.

    ``is_latest`` flags each screening's latest prediction across all models.
    """

    def build_latest() -> DataFrame:
        predictions = read_table(spark, data_dir, "predictions")
        per_model = candidates.get_latest_per_key(
            predictions, SCREENING_MODEL_KEYS, RECENCY_COLUMNS
        )
        return candidates.mark_latest(per_model, SCREENING_KEYS, RECENCY_COLUMNS)

    files = list_table_files(spark, data_dir, "predictions")
    fingerprint, n_bytes = files.selectExpr(
        "hex(bit_xor(xxhash64(file, stamp)))", "sum(n_bytes)"
    ).first()
    n_buckets = max(
        get_shuffle_partitions(spark), math.ceil((n_bytes or 0) / BUCKET_BYTES)
    )
    staging_path = f"{store_dir}/latest_predictions/{fingerprint or 'empty'}"
    return stage_bucketed(spark, build_latest, staging_path, "screening_id", n_buckets)


def _join_latest_per_model(
    spark: SparkSession, data_dir: str, store_dir: str | None, value: str
) -> DataFrame:
    """Join audited screenings to each model's latest ``value``, even if that value is invalid."""
    latest = _get_latest_predictions(
        spark, data_dir, store_dir, SCREENING_MODEL_KEYS, [value]
    )
    screenings = read_audited_screenings(spark, data_dir).select(
        "screening_id", *SPEC.role_cols
    )
    return candidates.attach_predictions(screenings, latest, "screening_id")
