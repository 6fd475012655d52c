"""Audit configuration and screenings table readers shared by the built-in jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession

from evenhand.functions.expressions import bucketize
from evenhand.operators import prepare
from evenhand.sources.tables import read_table, stream_table
from evenhand.spec import AuditSpec

# The two audited groups and the accepted sex values, exactly as they appear in the data.
PRIVILEGED = "Caucasian"
UNPRIVILEGED = "African-American"
RACES = (UNPRIVILEGED, PRIVILEGED)
SEXES = ("Male", "Female")

# The decile score range and the minimum score classified as high risk.
DECILES = range(1, 11)
HIGH_RISK_THRESHOLD = 5

# Canonical values for every race that the agencies record.
ALL_RACES = (*RACES, "Hispanic", "Asian", "Native American", "Other")

# The display label for each outcome.
OUTCOME_NAMES = {1: "Reincidió", 0: "No Reincidió"}

# The values encoded as 1 and 0, respectively, in the feature table.
BINARY_CODES = {"race": (PRIVILEGED, UNPRIVILEGED), "sex": ("Male", "Female")}

RECORD_COUNT_COLUMNS = (
    "juv_fel_count",
    "juv_misd_count",
    "juv_other_count",
    "priors_count",
)
FEATURES = ("age", *RECORD_COUNT_COLUMNS)
PERSONAL_RECORD_COLUMNS = ("sex", *FEATURES, "c_charge_degree")

# The eleven columns selected for the audit.
AUDIT_COLUMNS = (
    "sex",
    "age",
    "race",
    *RECORD_COUNT_COLUMNS,
    "c_charge_degree",
    "two_year_recid",
    "decile_score",
    "score_text",
)

SPEC = AuditSpec(
    group_col="race",
    label_col="two_year_recid",
    score_col="decile_score",
    threshold=HIGH_RISK_THRESHOLD,
    privileged=({"race": PRIVILEGED},),
    unprivileged=({"race": UNPRIVILEGED},),
    feature_cols=FEATURES,
    category_cols={"sex": SEXES},
    id_col="screening_id",
)
RAW_SCORE_SPEC = replace(SPEC, score_col="raw_score")


def read_all_screenings(
    spark: SparkSession, data_dir: str, required_cols: Sequence[str] = ()
) -> DataFrame:
    """Read all screenings, including duplicates. Every file must contain ``required_cols``."""
    return read_table(spark, data_dir, "screenings", needs=required_cols)


def read_audited_screenings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the screenings of the two audited groups, including duplicates."""
    return prepare.filter_groups(read_all_screenings(spark, data_dir), "race", RACES)


def read_audited_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the same rows as :func:`read_audited_screenings` as a streaming DataFrame."""
    screenings = stream_table(spark, data_dir, "screenings", needs=SPEC.role_cols)
    return prepare.filter_groups(screenings, "race", RACES)


def build_working_table(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` and audit columns for the audited groups and add derived columns.

    Adds copies of the original sex and race, the outcome's display label and the prediction.
    """
    df = prepare.project_columns(records, [*keep, *AUDIT_COLUMNS])
    df = prepare.filter_groups(df, "race", RACES)
    df = prepare.keep_original(df, ["sex", "race"])
    df = prepare.recode(df, "sex", {sex: sex for sex in SEXES}, "sex")
    df = prepare.recode(df, "two_year_recid", OUTCOME_NAMES, "two_year_recid_label")
    return prepare.threshold_score(df, SPEC, "predicted_high_risk")


def age_band() -> Column:
    """Bucket age into ``under_25``, ``25_to_45`` or ``over_45``."""
    return bucketize("age", {"under_25": 24, "25_to_45": 45}, above="over_45")
