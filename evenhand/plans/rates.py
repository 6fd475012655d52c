"""Jobs that compute per-group statistics on outcomes, predictions and errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from evenhand.operators import groups, persons, survival
from evenhand.plans.screenings import (
    RACES,
    SPEC,
    read_all_screenings,
    read_audited_screenings,
    build_working_table,
)
from evenhand.sources.tables import read_table
from evenhand.spec import AuditSpec

# Audits a minimum document length filter for language bias, using quality labels as ground truth.
LENGTH_FILTER_SPEC = AuditSpec(
    group_col="lang",
    label_col="quality",
    score_col="n_chars",
    threshold=1500,
    privileged=({"lang": "en"},),
    unprivileged=({"lang": "de"}, {"lang": "es"}, {"lang": "fr"}),
)


def group_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each group's error rates, selection rate, mean score and size."""
    return groups.group_scorecard(read_audited_screenings(spark, data_dir), SPEC)


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each group's observed recidivism rate with its high-risk rate."""
    return groups.actual_vs_predicted(read_audited_screenings(spark, data_dir), SPEC)


def base_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of each group that reoffended."""
    return groups.base_rate(read_audited_screenings(spark, data_dir), SPEC)


def selection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of each group that is flagged as high risk."""
    return groups.selection_rate(read_audited_screenings(spark, data_dir), SPEC)


def false_positive_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of each group's non-reoffenders flagged as high risk."""
    return groups.false_positive_rate(read_audited_screenings(spark, data_dir), SPEC)


def false_negative_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of each group's reoffenders not flagged as high risk."""
    return groups.false_negative_rate(read_audited_screenings(spark, data_dir), SPEC)


def mean_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's mean decile score."""
    return groups.mean_score(read_audited_screenings(spark, data_dir), SPEC)


def group_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the screenings in each group."""
    return groups.group_size(read_audited_screenings(spark, data_dir), SPEC)


def predictive_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's positive and negative predictive values."""
    return groups.predictive_values(read_audited_screenings(spark, data_dir), SPEC)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's confusion matrix, as counts and normalized by actual class."""
    return groups.confusion_matrix(read_audited_screenings(spark, data_dir), SPEC)


def confusion_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's confusion matrix as percentages for the heat map."""
    return groups.confusion_pct(read_audited_screenings(spark, data_dir), SPEC)


def crosstab_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate observed outcomes by race and by sex, as percentages of each group."""
    df = build_working_table(read_all_screenings(spark, data_dir))
    return groups.crosstab_pct(df, SPEC, ["race", "sex"])


def first_screening_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit first and repeat screenings separately so often-screened people do not dominate."""
    screenings = read_all_screenings(spark, data_dir)
    return persons.first_visit_audit(
        screenings, SPEC, RACES, "person_id", "screened_at"
    )


def time_to_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the time to the next screening for each group's flagged and unflagged people."""
    screenings = read_all_screenings(spark, data_dir)
    return survival.time_to_return(screenings, SPEC, RACES, "person_id", "screened_at")


def approx_distinct_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of screened and falsely flagged people, per agency and overall."""
    return persons.approx_distinct_persons(
        read_audited_screenings(spark, data_dir), SPEC, "person_id", "agency_id"
    )


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample five cases per agency, group and confusion cell for review."""
    return persons.review_sample(
        read_audited_screenings(spark, data_dir), SPEC, by=["agency_id"]
    )


def audit_other_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same audit on documents to check a length filter for language bias."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return groups.cohort_scorecard(documents.join(labels, "doc_id"), LENGTH_FILTER_SPEC)
