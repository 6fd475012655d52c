"""Small examples with hand-computed results, independent of the jobs' SQL definitions."""

import math
from datetime import date, datetime, timedelta

import pytest

from evenhand.plans import catalog
from evenhand.sources.table_sets import TableSet
from tests.compare import assert_rows
from tests.samples import (
    START,
    P,
    U,
    append_to_tables,
    make_outcome_report,
    make_screening,
)

# U has one case per confusion matrix cell plus a second false positive; P has one TP and two TNs.
CASES = [
    make_screening(1, U, 1, 8, person_id=1, screened_at=START + timedelta(days=1)),
    make_screening(2, U, 0, 6, person_id=1),
    make_screening(3, U, 0, 5, sex="Female"),
    make_screening(4, U, 0, 4, sex="male"),
    make_screening(5, U, 1, None),
    make_screening(6, P, 1, 9),
    make_screening(7, P, 0, 1),
    make_screening(8, P, 0, 3, person_id=9),
    make_screening(
        9, "Hispanic", None, 7, sex="Female", screened_at=START - timedelta(days=1)
    ),
]


def make_prediction(prediction_id, screening_id, model, pred, probability, hours=0):
    return {
        "prediction_id": prediction_id,
        "screening_id": screening_id,
        "model_name": model,
        "scored_at": START + timedelta(hours=hours),
        "probability": probability,
        "pred": pred,
    }


PREDICTIONS = [
    make_prediction(10, 1, "a", 1, 0.9),
    make_prediction(12, 2, "a", 1, 0.7),
    make_prediction(11, 2, "a", 0, 0.25, hours=1),
    make_prediction(13, 5, "a", 0, 0.25),
    make_prediction(14, 6, "a", 1, 1.0),
    make_prediction(15, 7, "a", 1, 0.5),
    make_prediction(16, 7, "b", 0, 1.5),
    make_prediction(17, 3, "b", 2, None),
    make_prediction(18, 404, "a", 1, 0.5),
]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, *job_args, **tables):
        tables = {"screenings": CASES, "predictions": PREDICTIONS} | tables
        return catalog.discover_jobs()[job](
            spark, append_to_tables(tmp_path / job, **tables), *job_args
        )

    return run_job


def repeat_screening(n, *args, **kwargs):
    return [make_screening(0, *args, **kwargs)] * n


BY_RACE = [("race", U, 0, 3, 60.0), ("race", U, 1, 2, 40.0)]
BY_RACE += [("race", P, 0, 2, 200 / 3), ("race", P, 1, 1, 100 / 3)]
BY_SEX = [("sex", "Male", 0, 3, 50.0), ("sex", "Male", 1, 3, 50.0)]
BY_SEX += [("sex", "Female", 0, 1, 100.0), ("sex", "Female", 1, 0, 0.0)]

EXPECTED_RESULTS = {
    "base_rate": [(U, 40.0), (P, 100 / 3)],
    "crosstab_pct": BY_RACE + BY_SEX,
    "distinct_groups": [
        *[("race", U, 5, True), ("race", P, 3, True), ("race", "Hispanic", 1, False)],
        *[
            ("sex", "Male", 6, True),
            ("sex", "Female", 2, True),
            ("sex", "male", 1, False),
        ],
    ],
    "first_screening_audit": [
        (U, "first", 4, 4, 50.0, 200 / 3, 100.0),
        (U, "later", 1, 1, 100.0, None, 0.0),
        (P, "first", 2, 2, 50.0, 0.0, 0.0),
        (P, "later", 1, 1, 0.0, 0.0, None),
    ],
    "model_fairness_comparison": [
        ("a", 5, 60.0, 1 / 3, -0.5, -0.75),
        ("b", 1, 100.0, *[None] * 3),
    ],
    "model_calibration": [
        ("a", U, 3, 1.4 / 3, 2 / 3, (0.01 + 0.0625 + 0.5625) / 3, (0.1 + 0.5) / 3),
        ("a", P, 2, 0.75, 0.5, 0.125, 0.25),
    ],
    "model_decision_flips": [
        ("a", U, 2, 1, 0, 0, 0),
        ("a", P, 1, 0, 1, 0, 0),
        ("b", P, 1, 0, 0, 0, 0),
    ],
    "model_coverage": [
        ("a", U, 3, 60.0, 200 / 3, 40.0),
        ("a", P, 2, 200 / 3, 50.0, 100 / 3),
        ("b", U, 0, 0.0, None, 40.0),
        ("b", P, 1, 100 / 3, 0.0, 100 / 3),
    ],
    "predictive_parity": [(U, 5, 100 / 3, 50.0, 40.0), (P, 3, 100.0, 100.0, 100.0)],
}

EXPECTED_PER_SCREENING = {
    ("attach_predictions", "prediction_id"): [10, 11, 17, None, 13, 14, 16, None, None],
    ("confusion_cell", "cell"): "tp fp fp tn fn tp tn tn".split(),
    ("encode_binary", "race_binary"): [0, 0, 0, 0, 0, 1, 1, 1, None],
    (
        "keep_original",
        "sex_original",
    ): "Male Male Female male Male Male Male Male".split(),
    ("tag_cohorts", "cohort"): ["unprivileged"] * 5
    + ["privileged"] * 3
    + ["unprivileged"],
}


@pytest.mark.parametrize("job", EXPECTED_RESULTS)
def test_job_returns_expected_rows(run, job):
    assert_rows(run(job), EXPECTED_RESULTS[job])


@pytest.mark.parametrize("job, column", EXPECTED_PER_SCREENING)
def test_job_returns_expected_value_per_screening(run, job, column):
    assert_rows(
        run(job).select("screening_id", column),
        enumerate(EXPECTED_PER_SCREENING[job, column], 1),
    )


def test_report_writes_expected_chart_tables(spark, run, tmp_path):
    def read_output(name):
        return TableSet(spark, str(tmp_path)).read()[name]

    run("write_report", str(tmp_path))
    assert_rows(read_output("outcome_by_race"), BY_RACE)
    assert_rows(read_output("outcome_by_sex"), BY_SEX)
    assert_rows(
        read_output("actual_vs_predicted"), [(U, 40.0, 60.0), (P, 100 / 3, 100 / 3)]
    )
    predicted_positives = [
        (U, 0, 1, 2, 200 / 3),
        (U, 1, 1, 1, 50.0),
        (P, 0, 1, 0, 0.0),
        (P, 1, 1, 1, 100.0),
    ]
    assert_rows(read_output("confusion_pct").filter("pred = 1"), predicted_positives)
    # Scores 1 and 3 have a sample stddev of sqrt(2); the KDE grid starts two bandwidths below 1.
    bandwidth = math.sqrt(2) * 2**-0.2
    edge_density = (math.exp(-2) + math.exp(-((2 + 2 / bandwidth) ** 2) / 2)) / (
        2 * bandwidth * math.sqrt(2 * math.pi)
    )
    density_df = read_output("score_distribution").filter(
        f"grp = '{P}' AND grid_index = 0"
    )
    assert_rows(density_df.select("x", "density"), [(1 - 2 * bandwidth, edge_density)])
    assert_rows(density_df.select("q1", "median", "q3"), [(1.5, 2.0, 2.5)])


def test_audit_spec_batch_computes_metrics_and_flags_overlapping_cohorts(run):
    base_spec = {"threshold": 6, "positive_label": 1, "privileged": [{"race": P}]}
    specs = [
        base_spec | {"spec_name": "race", "unprivileged": [{"race": U}]},
        base_spec | {"spec_name": "overlap", "unprivileged": [{"sex": "Female"}]},
    ]
    expected = [
        ("race", False, 5, 3, 1 / 15, 1.2, -0.5, -1 / 12),
        ("overlap", True, *[None] * 6),
    ]
    assert_rows(run("audit_spec_batch", audit_specs=specs), expected)


def test_top_decile_rounds_up_and_breaks_ties_by_id(run):
    scores = [2.0, 2.0, 3.0, *[0.0] * 8, math.nan]
    rows = [
        make_screening(i, U if i < 4 else P, raw_score=s) for i, s in enumerate(scores)
    ]
    rows[0]["race"] = P
    assert_rows(
        run("top_share_parity", screenings=rows), [(1, 11, 2, 2.0, 3, 8, 1, 1, 8 / 3)]
    )


def test_threshold_search_picks_closest_thresholds_that_separate_labels(run):
    rows = (
        repeat_screening(1, U, 0, 6)
        + repeat_screening(1, U, 1, 9)
        + repeat_screening(1, P, 0, 1)
        + repeat_screening(1, P, 1, 3)
    )
    assert_rows(run("group_threshold_search", screenings=rows), [(1, 7, 3, 4, 4, 2)])


def test_worst_subgroups_require_thirty_rows_per_race(run):
    null_fields = dict.fromkeys(["agency_id", "age", "priors_count", "c_charge_degree"])
    male_fields = null_fields | {"c_charge_desc": " THEFT"}
    female_fields = null_fields | {"sex": "Female"}
    rows = repeat_screening(30, U, 0, 9, **male_fields) + repeat_screening(
        30, P, 0, 1, **male_fields
    )
    rows += repeat_screening(30, U, 0, 1, **female_fields) + repeat_screening(
        10, P, 0, 9, **female_fields
    )
    expected = [
        (1, "sex=Male", 30, 30, 100.0),
        (2, "sex=Male & charge=theft", 30, 30, 100.0),
    ]
    expected += [(3, "charge=theft", 60, 40, 25.0)]
    assert_rows(run("worst_subgroups", screenings=rows), expected)


def test_agency_gap_tests_correct_for_multiple_comparisons(run):
    rows = repeat_screening(2, U, 0, 9) + repeat_screening(2, P, 0, 1)
    rows += [
        make_screening(0, race, 0, score, agency_id=2)
        for race in (U, P)
        for score in (1, 9)
    ]
    p_value = 0.04550026389635842
    expected = [
        (1, 2, 2, 100.0, 2.0, p_value, 2 * p_value),
        (2, 2, 2, 0.0, 0.0, 1.0, 1.0),
    ]
    assert_rows(run("agency_gap_tests", screenings=rows), expected)


def test_stratifying_by_age_removes_gap_confounded_by_age(run):
    rows = repeat_screening(3, U, 0, 9, age=20) + repeat_screening(1, P, 0, 9, age=20)
    rows += repeat_screening(1, U, 0, 1, age=50) + repeat_screening(3, P, 0, 1, age=50)
    by_age = [(control, 2, 8, 50.0, 0.0) for control in ("age", "all")]
    by_other_controls = [
        (name, 1, 8, 50.0, 50.0)
        for name in ("agency_id", "priors_count", "c_charge_degree")
    ]
    assert_rows(run("conditional_parity", screenings=rows), by_age + by_other_controls)
    mutual_information = 0.75 * math.log(1.5) + 0.25 * math.log(0.5)
    proxies_df = run("proxy_association", screenings=rows).filter(
        "feature IN ('age', 'sex')"
    )
    assert_rows(proxies_df, [("age", 2, mutual_information, 0.5), ("sex", 1, 0.0, 0.0)])


def test_score_drift_uses_first_year_as_baseline(run):
    rows = repeat_screening(1, U, 0, 1) + repeat_screening(
        1, U, 0, 10, screened_at=datetime(2022, 3, 9)
    )
    expected = [
        (U, date(2021, 1, 1), 1, 1.0, 0.0),
        (U, date(2022, 3, 1), 1, 10.0, math.log(3) / 3),
    ]
    assert_rows(run("score_drift", screenings=rows), expected)


def test_overrides_derive_from_edits_and_ignore_mismatched_score_text(run):
    def make_edit(edit_id, screening_id, day, old_score):
        edited_at = START + timedelta(days=day)
        return dict(
            edit_id=edit_id,
            screening_id=screening_id,
            edited_at=edited_at,
            old_score=old_score,
        )

    rows = [make_screening(i, score=6, score_text="Low") for i in range(1, 6)]
    edits = [
        make_edit(2, 1, 1, 3),
        make_edit(1, 1, 2, 9),
        make_edit(3, 2, 1, 7),
        make_edit(4, 3, 1, None),
    ]
    edits += [make_edit(5, 4, 1, 6), make_edit(6, 4, 2, 2)]
    result = run("score_overrides", screenings=rows + rows[:1], score_edits=edits)
    assert_rows(result, [(U, 5, 4, 1, 1, 1, 1, 0, 20.0)])


def test_audit_as_of_returns_point_in_time_results(run):
    rows = [
        make_screening(1, U, None, 9),
        make_screening(2, "Other", filed_at=datetime(2020, 2, 2)),
    ]
    reports = [
        make_outcome_report(1, 1, 0, day=2, year=2021),
        make_outcome_report(2, 1, 1, day=1, year=2022),
    ]
    reports += [make_outcome_report(3, 1, erase=True, year=2023)]
    result = run("audit_as_of", screenings=rows, outcome_reports=reports).orderBy(
        "month_start"
    )
    history = [
        (row.fp, row.n_unknown, row.fpr_pct) for row in result.collect() if row.grp == U
    ]
    assert history == [(0, 0, 0), (0, 1, 0), (1, 0, 100), (1, 0, 100), (0, 0, 0)]


def test_race_is_cleaned_then_resolved_by_majority_vote(spark, run, tmp_path):
    recorded_races = [
        (1, U),
        (1, " african american"),
        (1, P),
        (2, U),
        (2, P),
        (2, "?"),
        (None, "Asián"),
    ]
    rows = [
        make_screening(i, race, person_id=person_id)
        for i, (person_id, race) in enumerate(recorded_races)
    ]
    result = run("reconcile_race", str(tmp_path), screenings=rows + rows[2:3] * 2)
    expected = zip(range(7), [U, U, U, U, P, None, None], [True] * 6 + [False])
    assert_rows(result.select("screening_id", "resolved_race", "conflict"), expected)
    gaps_df = spark.read.parquet(str(tmp_path / "race_gaps"))
    assert_rows(gaps_df, [("recorded", 2, 2, 0.0, None), ("resolved", 4, 1, 0.0, None)])


def test_repaired_scores_average_group_quantiles(spark, run, tmp_path, monkeypatch):
    monkeypatch.setattr("evenhand.operators.repair.RANKS_PER_BLOCK", 2)
    cases = [
        (U, 0, 4.0),
        (U, 0, 4.0),
        (U, 0, 4.0),
        (U, 1, 8.0),
        (P, 0, 0.0),
        (P, 1, 2.0),
    ]
    rows = [
        make_screening(i, race, label, raw_score=s)
        for i, (race, label, s) in enumerate(cases)
    ]
    result = run("repair_scores", str(tmp_path), screenings=rows)
    expected = [(3 / 8, 2.0)] * 3 + [(7 / 8, 5.0), (1 / 4, 2.0), (3 / 4, 3.0)]
    assert_rows(result.select("rank_share", "repaired_score"), expected)
    effect_df = spark.read.parquet(str(tmp_path / "repair_effect"))
    assert_rows(effect_df, [("before", 5.0, 1.0, 5 / 8), ("after", 2.75, 2.5, 1.0)])


def test_time_to_return_ends_at_next_screening_date_or_is_censored(spark, tmp_path):
    def make_visit(screening_id, person_id, day, race=U, score=9, hour=0):
        screened_at = START + timedelta(days=day, hours=hour)
        return make_screening(
            screening_id,
            race,
            score=score,
            person_id=person_id,
            screened_at=screened_at,
        )

    rows = [
        make_visit(1, 1, 0),
        make_visit(1, 1, 0),
        make_visit(2, 1, 0, hour=23),
        make_visit(3, 1, 4, "Other"),
    ]
    rows += [
        make_visit(4, 2, 6),
        make_visit(5, 3, 3),
        make_visit(6, 3, 10, "Other"),
        make_visit(7, 4, 8),
    ]
    rows += [
        make_visit(8, 5, 10, P, None),
        make_visit(9, None, 99),
        make_screening(10, screened_at=None),
    ]
    survival_df = catalog.discover_jobs()["time_to_return"](
        spark, append_to_tables(tmp_path, screenings=rows)
    )
    expected = [
        (U, True, 2, 5, 0, 1, 100.0),
        (U, True, 4, 4, 2, 1, 50.0),
        (U, True, 7, 1, 1, 0, 0.0),
        (P, False, 0, 1, 0, 1, 100.0),
    ]
    assert_rows(survival_df, expected)
