"""Jobs that locate disparities, analyse contributing factors and test statistical significance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.operators import (
    bootstrap,
    breakdowns,
    inference,
    neighbours,
    revisions,
    strata,
    trends,
)
from evenhand.plans.screenings import (
    DECILES,
    PERSONAL_RECORD_COLUMNS,
    RACES,
    SPEC,
    age_band,
    read_all_screenings,
    read_audited_screenings,
)
from evenhand.sources.tables import read_table


def fairness_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fairness metrics per agency, per district and overall."""
    agencies = read_table(spark, data_dir, "agencies")
    return breakdowns.fairness_rollup(
        read_audited_screenings(spark, data_dir),
        SPEC,
        agencies,
        unit_col="agency_id",
        parent_col="district",
    )


def fairness_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each agency's disparity by month and over the trailing twelve months."""
    return trends.monthly_trend(
        read_audited_screenings(spark, data_dir), SPEC, "screened_at", by=["agency_id"]
    )


def intersectional_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rates for every intersection of race, sex, age band and charge degree."""
    screenings = read_all_screenings(spark, data_dir).withColumn("age_band", age_band())
    dimensions = ["race", "sex", "age_band", "c_charge_degree"]
    return breakdowns.intersectional_cube(screenings, SPEC, dimensions)


def pairwise_group_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every pair of races and of sexes, not just the two audited cohorts."""
    return breakdowns.pairwise_group_gaps(
        read_all_screenings(spark, data_dir), SPEC, ["race", "sex"]
    )


def worst_subgroups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 50 subgroups with the largest false positive rate gap between races."""
    screenings = read_audited_screenings(spark, data_dir).withColumn(
        "charge", F.lower(F.trim("c_charge_desc"))
    )
    attributes = [
        "agency_id",
        "sex",
        "age",
        "priors_count",
        "c_charge_degree",
        "charge",
    ]
    return breakdowns.worst_subgroups(screenings, SPEC, attributes)


def conditional_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the gap in high-risk rates into within-stratum and between-stratum components."""
    controls = ["agency_id", "age", "priors_count", "c_charge_degree"]
    return strata.conditional_parity(
        read_audited_screenings(spark, data_dir), SPEC, controls
    )


def matched_case_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often an agency's decisions differ between matched records of different races."""
    screenings = read_audited_screenings(spark, data_dir)
    return strata.matched_case_disagreement(
        screenings, SPEC, PERSONAL_RECORD_COLUMNS, by=["agency_id"]
    )


def neighbour_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how consistent each group's decisions are with those of the nearest neighbours."""
    return neighbours.neighbour_consistency(
        read_audited_screenings(spark, data_dir), SPEC
    )


def proxy_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's association with race to identify potential proxies."""
    features = ["agency_id", *PERSONAL_RECORD_COLUMNS, "c_charge_desc"]
    return strata.proxy_association(
        read_audited_screenings(spark, data_dir), SPEC, features
    )


def score_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether manual score overrides move one group toward high risk more often."""
    edits = read_table(spark, data_dir, "score_edits")
    return revisions.score_overrides(
        read_audited_screenings(spark, data_dir), edits, SPEC, DECILES
    )


def outcome_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether later reports correct or erase one group's outcomes more often."""
    reports = read_table(spark, data_dir, "outcome_reports")
    return revisions.outcome_revisions(
        read_audited_screenings(spark, data_dir), reports, SPEC
    )


def audit_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time error rates from the data filed by the end of each past month."""
    screenings = read_all_screenings(spark, data_dir)
    reports = read_table(spark, data_dir, "outcome_reports")
    return revisions.counts_as_of(screenings, reports, SPEC, RACES, "filed_at")


def agency_gap_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each agency's FPR gap for significance, correcting for multiple comparisons."""
    return inference.gap_tests(
        read_audited_screenings(spark, data_dir), SPEC, "agency_id"
    )


def shrunken_agency_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each agency's FPR gap, shrinking small agencies' gaps toward the overall mean."""
    return inference.shrunken_gaps(
        read_audited_screenings(spark, data_dir), SPEC, "agency_id"
    )


def bootstrap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for the main metrics, clustering screenings by person."""
    return bootstrap.bootstrap_intervals(
        read_audited_screenings(spark, data_dir), SPEC, "person_id"
    )
