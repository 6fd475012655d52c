"""Audit specs, row-level preparation and validation."""

import math
from dataclasses import replace

import pytest

from evenhand import AuditSpec
from evenhand.operators import fairness, prepare, profile
from evenhand.operators.validation import InvalidDataError
from evenhand.plans import parity, predictions, preparation
from evenhand.plans.screenings import BINARY_CODES, SPEC, read_all_screenings
from tests.compare import assert_rows
from tests.samples import START, P, U, append_to_tables, make_df, make_screening


@pytest.mark.parametrize(
    "change, message",
    [
        ({"unprivileged": [{"sex": "Female"}]}, "can match the same row"),
        (
            {"unprivileged": [{"race": U}, {"race": P, "sex": "Female"}]},
            "can match the same row",
        ),
        ({"privileged": [{}]}, "can match the same row"),
        ({"privileged": [{"race": None}]}, "non-null values"),
        ({"privileged": [P]}, "maps columns"),
        ({"positive_label": 2}, "0 or 1"),
        ({"score_col": None}, "score_col or pred_col"),
        ({"weight_col": "age"}, "not both"),
    ],
)
def test_invalid_specs_are_rejected(change, message):
    with pytest.raises(ValueError, match=message):
        replace(SPEC, **change)


def test_cohort_comparison_requires_selectors(spark, small):
    spec_without_cohorts = AuditSpec("race", "two_year_recid", "decile_score")
    with pytest.raises(ValueError, match="selector"):
        fairness.fairness_report(
            read_all_screenings(spark, small), spec_without_cohorts
        )


def test_threshold_is_inclusive_and_never_flags_a_missing_score(spark):
    values = [4.999, 5, None, math.nan, math.inf]
    scores = make_df(spark, enumerate(values), "i int, decile_score double")
    result = prepare.threshold_score(scores, SPEC).select("i", "pred")
    assert_rows(result, enumerate([0, 1, 0, 0, 1]))


def test_recode_returns_null_for_unmapped_values(spark):
    words = make_df(spark, [("yes",), ("Yes",), (None,)], "word string")
    recoded = prepare.recode(words, "word", {"yes": "sí"}, "out")
    assert_rows(recoded, [("yes", "sí"), ("Yes", None), (None, None)])


def test_non_integer_label_is_cast_to_null(spark):
    labels = make_df(spark, [("1",), ("maybe",)], "text string")
    assert_rows(prepare.cast_label(labels, "text", "out"), [("1", 1), ("maybe", None)])


def test_slice_group_treats_null_as_a_distinct_group(spark):
    df = make_df(spark, [(1, None), (2, ""), (3, "a")], "i int, team string")
    assert_rows(prepare.slice_group(df, "team", None), [(1, None)])


def test_schema_types_lists_each_type_once(spark):
    df = make_df(spark, [], "a int, b int, c double, d string")
    assert_rows(
        profile.schema_types(df), [("int", True), ("double", True), ("string", False)]
    )


def test_feature_frame_rejects_string_columns(spark, small):
    spec = replace(SPEC, feature_cols=("age", "score_text"))
    with pytest.raises(TypeError, match="score_text"):
        prepare.feature_frame(read_all_screenings(spark, small), spec, BINARY_CODES)


def test_prepare_audit_table_reports_all_missing_columns(spark, small, tmp_path):
    incomplete_df = read_all_screenings(spark, small).drop("age", "score_text")
    incomplete_df.write.parquet(str(tmp_path / "screenings.parquet"))
    with pytest.raises(ValueError, match="age, score_text"):
        preparation.prepare_audit_table(spark, str(tmp_path))


@pytest.mark.parametrize(
    "job", [parity.label_fairness_audit, parity.classifier_fairness_audit]
)
def test_strict_audits_fail_only_on_invalid_rows_in_audited_groups(
    spark, tmp_path, job
):
    accepted_rows = [
        make_screening(1, U, score=None),
        make_screening(2, P),
        make_screening(3, "Other", label=9),
    ]
    data_dir = append_to_tables(tmp_path, screenings=accepted_rows)
    assert job(spark, data_dir, strict=True).count() in (3, 6)

    invalid_rows = [
        make_screening(4, label=None, age=None),
        make_screening(5, sex="M"),
        make_screening(6, sex=None),
    ]
    append_to_tables(tmp_path, screenings=invalid_rows)
    with pytest.raises(InvalidDataError) as exc_info:
        job(spark, data_dir, strict=True)
    assert exc_info.value.violations == {"bad_label": 1, "bad_sex": 2}


def test_strict_validation_reports_violated_rules_and_allows_null_score(
    spark, tmp_path
):
    prediction = {"prediction_id": 1, "screening_id": 1, "scored_at": START, "pred": 1}
    data_dir = append_to_tables(
        tmp_path, screenings=[make_screening(1, score=None)], predictions=[prediction]
    )
    counts = predictions.validate_dataset(spark, data_dir, strict=True)
    assert_rows(counts.filter("n_violations > 0"), [("null_score", 1)])

    append_to_tables(tmp_path, screenings=[make_screening(2, label=2)] * 2)
    with pytest.raises(
        InvalidDataError, match=r"non_binary_label \(2\), null_pred \(2\)$"
    ):
        predictions.validate_dataset(spark, data_dir, strict=True)
