"""Jobs that fit models to adjust the gap, explain the score and provide a baseline for it."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.functions.expressions import bucketize, is_finite
from evenhand.learning import classifiers, isotonic, odds, raking, segments, surrogate
from evenhand.learning.linear import LinearModel
from evenhand.operators.cases import deduplicate_cases
from evenhand.operators.validation import rejection_reason
from evenhand.plans.screenings import (
    PERSONAL_RECORD_COLUMNS,
    RACES,
    RAW_SCORE_SPEC,
    RECORD_COUNT_COLUMNS,
    SEXES,
    SPEC,
    UNPRIVILEGED,
    age_band,
    read_audited_screenings,
)
from evenhand.sources.sinks import write_table
from evenhand.sources.storage import make_unique_path, scratch_table

# Models are trained on earlier screenings and evaluated on later and undated ones.
IS_HOLDOUT = "(screened_at < TIMESTAMP_NTZ '2022-01-01') IS NOT TRUE"

PLAUSIBLE_AGE = "age BETWEEN 18 AND 100"

# Feature expressions per input column. Missing or implausible values are imputed with a typical
# value and long-tailed columns are log-transformed, so every expression is finite on every row.
_SCALED_AGE = f"if({PLAUSIBLE_AGE}, age, 35) / 35"
_CLIPPED_COUNTS = {count: f"greatest({count}, 0)" for count in RECORD_COUNT_COLUMNS}
RECORD_TERMS = {
    "sex": ["sex <=> 'Female'"],
    "age": [f"{_SCALED_AGE} - 1", f"ln({_SCALED_AGE})"],
    **{
        name: [f"log1p({count})", f"{count} / 10"]
        for name, count in _CLIPPED_COUNTS.items()
    },
    "c_charge_degree": ["c_charge_degree <=> 'M'"],
}
RACE_BLIND_TERMS = list(chain.from_iterable(RECORD_TERMS.values()))

# Missing or out-of-range scores are imputed with a mid-range value.
SCORE_TERMS = [
    f"if({is_finite('raw_score')}, raw_score, 0)",
    "if(decile_score BETWEEN 1 AND 10, decile_score - 5, 0)",
]


def adjusted_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the odds ratio of a flag by race, controlling for sex, age, history and outcome."""
    valid_df = read_audited_screenings(spark, data_dir).filter(
        rejection_reason(SPEC).isNull()
    )
    plausible_df = valid_df.filter(
        f"{PLAUSIBLE_AGE} AND least({', '.join(RECORD_COUNT_COLUMNS)}) >= 0"
    )
    terms = {
        "unprivileged": "in_u",
        "male": "sex = 'Male'",
        "age": "age",
        "juvenile_count": "bigint(juv_fel_count) + juv_misd_count + juv_other_count",
        "priors_count": "priors_count",
        "two_year_recid": "two_year_recid",
    }
    return odds.adjusted_odds_ratios(plausible_df, SPEC, terms)


def raked_selection_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the high-risk rates after raking both groups to the same marginal distributions."""
    priors_band = bucketize("priors_count", {"none": 0, "1_to_3": 3}, above="over_3")
    screenings = read_audited_screenings(spark, data_dir).withColumns(
        {"age": age_band(), "priors": priors_band}
    )
    factors = {
        "sex": SEXES,
        "c_charge_degree": ("F", "M"),
        "age": ("under_25", "25_to_45", "over_45"),
        "priors": ("none", "1_to_3", "over_3"),
    }
    return raking.raked_selection_rates(screenings, SPEC, RACES, factors)


def monotone_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic regression of observed risk on the continuous score for each group."""
    return isotonic.monotone_recalibration(
        read_audited_screenings(spark, data_dir), RAW_SCORE_SPEC
    )


def learn_error_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment by age and priors to show where each group's false positives are concentrated."""
    screenings = read_audited_screenings(spark, data_dir).withColumnRenamed(
        "priors_count", "priors"
    )
    return segments.error_segments(screenings, SPEC, "age", "priors")


def learn_baseline_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model without race or score features as a baseline for the published score.

    Writes the ``model``, scores every screening with the saved model, and writes per-group
    ``held_out_error_rates`` for both the baseline and the published score.
    """
    output_dir = output_dir or make_unique_path(spark, "baseline_model")
    cases = scratch_table(_cases(spark, data_dir, *SPEC.role_cols))
    model = classifiers.fit_outcome_model(cases, SPEC, RACE_BLIND_TERMS)
    saved_model = LinearModel.from_table(
        write_table(model.to_table(spark), output_dir, "model")
    )
    scored_df = cases.withColumn("probability", saved_model.probability())
    write_table(
        classifiers.held_out_error_rates(scored_df, SPEC),
        output_dir,
        "held_out_error_rates",
    )
    return scored_df.select("screening_id", "held_out", "probability")


def learn_fair_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a high-risk classifier with approximately equal error rates across the groups."""
    cases = scratch_table(_cases(spark, data_dir, *SPEC.role_cols, "raw_score"))
    terms = [*RACE_BLIND_TERMS, *SCORE_TERMS, f"race = '{UNPRIVILEGED}'"]
    return classifiers.fair_decisions(cases, SPEC, terms).select(
        "screening_id", "held_out", "pred"
    )


def learn_group_proxy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test for proxy leakage by predicting race from the agency and personal record features.

    Writes ``leakage``, the held-out area under the ROC curve.
    """
    cases = scratch_table(_cases(spark, data_dir, "race", "agency_id"))
    scored_df = classifiers.predict_cohort(cases, SPEC, RACE_BLIND_TERMS, "agency_id")
    target_dir = output_dir or make_unique_path(spark, "group_proxy")
    write_table(classifiers.cohort_leakage(scored_df, SPEC), target_dir, "leakage")
    return scored_df.select("screening_id", "held_out", "probability")


def explain_score_gap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Attribute the groups' gap in mean published score to the personal record features.

    Uses every distinct screening with a score. Writes ``stand_in``, the surrogate model of the
    score used for the attribution.
    """
    cases = scratch_table(_cases(spark, data_dir, *SPEC.role_cols))
    surrogate_model = surrogate.fit_surrogate(cases, SPEC, RECORD_TERMS)
    write_table(
        surrogate_model.to_table(spark),
        output_dir or make_unique_path(spark, "gap"),
        "stand_in",
    )
    return surrogate.attribute_gap(cases, SPEC, RECORD_TERMS, surrogate_model)


def _cases(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return deduplicated audited screenings with ``held_out``, record features and ``columns``."""
    screenings = read_audited_screenings(spark, data_dir).withColumn(
        "held_out", F.expr(IS_HOLDOUT)
    )
    return deduplicate_cases(
        screenings, SPEC, ["held_out", *PERSONAL_RECORD_COLUMNS, *columns]
    )
