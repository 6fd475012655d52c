"""Jobs that analyze score distributions, ranking quality and thresholds."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.operators import distributions, ranking, repair, thresholds, trends
from evenhand.operators.cases import deduplicate_cases
from evenhand.plans.screenings import (
    DECILES,
    RACES,
    RAW_SCORE_SPEC,
    SPEC,
    read_all_screenings,
    read_audited_screenings,
)
from evenhand.sources.sinks import write_table
from evenhand.sources.storage import make_unique_path, scratch_table
from evenhand.sources.tables import read_table


def score_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return decile score quartiles per group and outcome for the violin plot."""
    return distributions.score_quartiles(read_audited_screenings(spark, data_dir), SPEC)


def score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smoothed decile score density per group and outcome for the violin plot."""
    return distributions.score_density(read_audited_screenings(spark, data_dir), SPEC)


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count screenings by decile score, group and outcome, flagging the high-risk scores."""
    return distributions.score_histogram(read_audited_screenings(spark, data_dir), SPEC)


def score_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return decile score quartiles, whiskers and outliers per group and outcome."""
    return distributions.score_box(read_audited_screenings(spark, data_dir), SPEC)


def raw_score_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare exact raw score percentiles between the groups."""
    return distributions.score_percentiles(
        read_audited_screenings(spark, data_dir), RAW_SCORE_SPEC
    )


def approx_score_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate raw score quartiles per agency, group and outcome in a single scan."""
    screenings = read_audited_screenings(spark, data_dir)
    return distributions.approx_score_quartiles(
        screenings, RAW_SCORE_SPEC, by=["agency_id"]
    )


def approx_score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the raw score density for the violin plot to within 1% of its peak."""
    return distributions.approx_score_density(
        read_audited_screenings(spark, data_dir), RAW_SCORE_SPEC
    )


def score_distribution_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the distance between the groups' raw score distributions for each outcome."""
    return ranking.score_distribution_distance(
        read_audited_screenings(spark, data_dir), RAW_SCORE_SPEC
    )


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each group's monthly score drift against its first-year baseline."""
    return trends.score_drift(
        read_audited_screenings(spark, data_dir), SPEC, "screened_at", DECILES
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's true and false positive rates at every raw score threshold."""
    return ranking.roc_curve(read_audited_screenings(spark, data_dir), RAW_SCORE_SPEC)


def cross_group_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute within-group and cross-group AUC for the decile and raw scores."""
    screenings = read_audited_screenings(spark, data_dir)
    decile_auc, raw_auc = (
        ranking.cross_group_auc(screenings, spec, RACES).select(
            F.lit(spec.score_col).alias("score_name"), "*"
        )
        for spec in (SPEC, RAW_SCORE_SPEC)
    )
    return decile_auc.unionByName(raw_auc)


def repair_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Equalize the groups' raw score distributions, preserving rank order within each group.

    Writes ``repair_effect``: each group's mean score and the pooled ROC AUC, before and after
    the repair.
    """
    cases = deduplicate_cases(
        read_audited_screenings(spark, data_dir), SPEC, RAW_SCORE_SPEC.role_cols
    )
    repaired = scratch_table(repair.repair_scores(scratch_table(cases), RAW_SCORE_SPEC))
    before, after = (
        repair.score_summary(repaired, replace(SPEC, score_col=score_col)).select(
            F.lit(stage).alias("stage"), "*"
        )
        for stage, score_col in (("before", "raw_score"), ("after", "repaired_score"))
    )
    write_table(
        before.union(after),
        output_dir or make_unique_path(spark, "repair"),
        "repair_effect",
    )
    return repaired.select(
        "screening_id", "grp", "raw_score", "rank_share", "repaired_score"
    )


def calibration_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the groups' observed recidivism rates at each decile score."""
    return ranking.calibration_by_score(read_audited_screenings(spark, data_dir), SPEC)


def top_share_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit selection parity when each agency can supervise only its top 10% by score."""
    return ranking.top_share_parity(
        read_all_screenings(spark, data_dir), RAW_SCORE_SPEC, ["agency_id"]
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and fairness metrics at each candidate high-risk threshold."""
    return thresholds.threshold_sweep(
        read_audited_screenings(spark, data_dir), SPEC, DECILES
    )


def local_threshold_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare error rates under agency-specific thresholds and under the common threshold."""
    agencies = read_table(spark, data_dir, "agencies")
    return thresholds.local_threshold_audit(
        read_audited_screenings(spark, data_dir),
        SPEC,
        agencies,
        on="agency_id",
        cutoff_col="local_threshold",
    )


def group_threshold_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each agency's most accurate group thresholds with both error gaps within ten points."""
    agency_screenings = read_audited_screenings(spark, data_dir).dropna(
        subset=["agency_id"]
    )
    # Include a threshold above the maximum score, which flags no one.
    candidates = [*DECILES, DECILES.stop]
    best = thresholds.group_threshold_search(
        agency_screenings, SPEC, candidates, by=["agency_id"]
    )
    return best.withColumnRenamed("n_correct_common", f"n_correct_at_{SPEC.threshold}")
