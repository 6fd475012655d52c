"""Jobs that prepare, tag, profile and validate the screenings before metrics are computed."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.functions.metrics import ERROR_GAPS, metric_columns
from evenhand.operators import prepare, profile, repair, validation
from evenhand.operators.cases import cohort_counts, deduplicate_cases
from evenhand.plans.screenings import (
    ALL_RACES,
    AUDIT_COLUMNS,
    BINARY_CODES,
    OUTCOME_NAMES,
    RACES,
    SEXES,
    SPEC,
    UNPRIVILEGED,
    read_all_screenings,
    read_audited_screenings,
    build_working_table,
)
from evenhand.sources import sinks
from evenhand.sources.storage import make_unique_path, scratch_table
from evenhand.sources.tables import read_raw_table


def prepare_audit_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the audit's working table, overwriting any previous version."""
    raw_df = read_raw_table(
        spark, data_dir, "screenings", ["screening_id", *AUDIT_COLUMNS]
    )
    df = build_working_table(raw_df, keep=["screening_id"])
    df = prepare.cast_label(df, "two_year_recid", "two_year_recid_binary")
    return sinks.write_table(
        df, output_dir or make_unique_path(spark, "prepare"), "audit_table"
    )


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the eleven audit columns from all screenings."""
    return prepare.project_columns(
        read_all_screenings(spark, data_dir, AUDIT_COLUMNS), AUDIT_COLUMNS
    )


def filter_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the screenings whose race exactly matches one of the two audited groups."""
    return read_audited_screenings(spark, data_dir).select("screening_id", "race")


def keep_original(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the sex and race columns to preserve their raw values before recoding."""
    attributes = read_audited_screenings(spark, data_dir).select(
        "screening_id", "sex", "race"
    )
    return prepare.keep_original(attributes, ["sex", "race"])


def recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each outcome to its display label, or to null if the outcome is unknown."""
    outcomes = read_audited_screenings(spark, data_dir).select(
        "screening_id", "two_year_recid"
    )
    return prepare.recode(
        outcomes, "two_year_recid", OUTCOME_NAMES, "two_year_recid_label"
    )


def encode_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the privileged race as 1, the unprivileged race as 0 and any other as null."""
    races = read_all_screenings(spark, data_dir).select("screening_id", "race")
    return prepare.encode_binary(races, "race", *BINARY_CODES["race"], "race_binary")


def threshold_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binarize each decile score at the high-risk threshold."""
    scores = read_audited_screenings(spark, data_dir).select(
        "screening_id", "decile_score"
    )
    return prepare.threshold_score(scores, SPEC)


def cast_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each outcome to the integer label that confusion counts compare with the prediction."""
    outcomes = read_audited_screenings(spark, data_dir).select(
        "screening_id", "two_year_recid"
    )
    return prepare.cast_label(outcomes, "two_year_recid", "two_year_recid_binary")


def feature_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a numeric table of encoded attributes, features, label and prediction."""
    required_cols = [*BINARY_CODES, *SPEC.feature_cols, *SPEC.role_cols]
    raw_df = read_raw_table(spark, data_dir, "screenings", required_cols)
    screenings = prepare.filter_groups(raw_df, "race", RACES)
    return prepare.feature_frame(screenings, SPEC, BINARY_CODES, "predicted_high_risk")


def tag_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each screening with its cohort, including Hispanic women in the unprivileged cohort."""
    extended_spec = replace(
        SPEC, unprivileged=(*SPEC.unprivileged, {"race": "Hispanic", "sex": "Female"})
    )
    tagged = prepare.tag_cohorts(read_all_screenings(spark, data_dir), extended_spec)
    return tagged.select("screening_id", "race", "sex", "cohort")


def slice_group(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    race: str | None = UNPRIVILEGED,
) -> DataFrame:
    """Write the screenings partitioned by race and return the rows for the given race."""
    output_path = output_dir or make_unique_path(spark, "slice_group")
    slices = sinks.write_slices(
        read_all_screenings(spark, data_dir), "race", output_path
    )
    return sinks.read_slice(slices, "race", race).select(
        "screening_id", "race", "sex", "c_charge_desc", "decile_score", "two_year_recid"
    )


def confusion_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each audited screening as a true or false positive or negative."""
    return prepare.confusion_cell(
        read_audited_screenings(spark, data_dir), SPEC, keep=["screening_id"]
    )


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the working table's shape, groups, score range and selection rate."""
    df = build_working_table(read_all_screenings(spark, data_dir, AUDIT_COLUMNS))
    return profile.dataset_profile(df, SPEC)


def distinct_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct race and sex values with their counts, to show what the group filter drops."""
    return profile.distinct_groups(
        read_all_screenings(spark, data_dir), {"race": RACES, "sex": SEXES}
    )


def exclusion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down excluded rows by agency and group, since uneven exclusions bias an audit."""
    return validation.exclusion_funnel(
        read_all_screenings(spark, data_dir), SPEC, by=["agency_id"]
    )


def missing_label_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bounds on each group's error rates given the missing labels."""
    return validation.missing_label_bounds(
        read_audited_screenings(spark, data_dir), SPEC
    )


def reconcile_race(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalize race values and resolve each person's conflicting records by majority vote.

    Writes ``race_gaps``: both groups' sizes and error-rate gaps, before and after reconciliation.
    """
    cases = deduplicate_cases(
        read_all_screenings(spark, data_dir), SPEC, ["person_id", *SPEC.role_cols]
    )
    reconciled = repair.reconcile_groups(
        scratch_table(cases), SPEC, "person_id", ALL_RACES
    )
    recorded_gaps, resolved_gaps = (
        cohort_counts(reconciled.withColumn("race", F.col(race_col)), SPEC).select(
            F.lit(basis).alias("basis"), "n_u", "n_p", *metric_columns(*ERROR_GAPS)
        )
        for basis, race_col in (("recorded", "race"), ("resolved", "resolved_race"))
    )
    output_path = output_dir or make_unique_path(spark, "reconcile_race")
    sinks.write_table(recorded_gaps.union(resolved_gaps), output_path, "race_gaps")
    return reconciled.drop(SPEC.label_col, SPEC.score_col)
