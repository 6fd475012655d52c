"""Jobs that compute between-group fairness metrics and check them against acceptance limits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from evenhand.operators import fairness, spec_batch
from evenhand.plans.screenings import SPEC, read_all_screenings, read_audited_screenings
from evenhand.sources.tables import read_table
from evenhand.spec import AuditSpec


def fairness_report(
    spark: SparkSession, data_dir: str, spec: AuditSpec = SPEC
) -> DataFrame:
    """Compute all eight between-group metrics on the unvalidated screenings in a single scan.

    Pass a custom ``spec`` to change the columns, groups, threshold or positive label.
    Raises ``MissingColumnsError`` if any input file is missing a column that the spec requires.
    """
    return fairness.fairness_report(
        read_all_screenings(spark, data_dir, spec.role_cols), spec
    )


def label_fairness_audit(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Audit the gap in observed outcomes on valid rows; ``strict`` raises on invalid rows."""
    return fairness.label_audit(read_audited_screenings(spark, data_dir), SPEC, strict)


def classifier_fairness_audit(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Audit predictions for both classes on valid rows; ``strict`` raises on invalid rows."""
    return fairness.classifier_audit(
        read_audited_screenings(spark, data_dir), SPEC, strict
    )


def disparate_impact_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of the groups' recidivism rates."""
    return fairness.disparate_impact_labels(
        read_audited_screenings(spark, data_dir), SPEC
    )


def statistical_parity_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the difference between the groups' recidivism rates."""
    return fairness.statistical_parity_difference(
        read_audited_screenings(spark, data_dir), SPEC
    )


def mean_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the difference in group mean outcomes, equal to the statistical parity difference."""
    return fairness.mean_difference(read_audited_screenings(spark, data_dir), SPEC)


def equal_opportunity_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the difference between the groups' true positive rates."""
    return fairness.equal_opportunity_difference(
        read_audited_screenings(spark, data_dir), SPEC
    )


def average_odds_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of the groups' true and false positive rate differences."""
    return fairness.average_odds_difference(
        read_audited_screenings(spark, data_dir), SPEC
    )


def disparate_impact_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of the groups' high-risk rates."""
    return fairness.disparate_impact_predictions(
        read_audited_screenings(spark, data_dir), SPEC
    )


def error_rate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both groups' error rates and their gaps in percentage points."""
    return fairness.error_rate_gaps(read_audited_screenings(spark, data_dir), SPEC)


def fpr_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both groups' false positive rates and their gap."""
    return fairness.fpr_gap(read_audited_screenings(spark, data_dir), SPEC)


def fnr_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both groups' false negative rates and their gap."""
    return fairness.fnr_gap(read_audited_screenings(spark, data_dir), SPEC)


def acceptance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each agency's outcomes and predictions against the acceptance limits."""
    agency_screenings = read_audited_screenings(spark, data_dir).dropna(
        subset=["agency_id"]
    )
    return fairness.acceptance_check(agency_screenings, SPEC, by=["agency_id"])


def inequality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the inequality of errors across individuals and its between-group component."""
    return fairness.inequality_index(read_audited_screenings(spark, data_dir), SPEC)


def audit_spec_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every audit requested in the ``audit_specs`` table in a single scan."""
    audit_specs = read_table(spark, data_dir, "audit_specs")
    return spec_batch.audit_spec_batch(
        read_all_screenings(spark, data_dir), SPEC, audit_specs
    )
