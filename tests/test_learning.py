"""Fitted models, checked against brute force or by their quality on held-out rows."""

import math
from datetime import datetime
from fractions import Fraction
from itertools import product

import numpy as np
import pytest

from evenhand.plans import modelling
from evenhand.plans.screenings import RECORD_COUNT_COLUMNS
from tests.brute import (
    area_under_curve,
    load_audited_rows,
    has_finite_score,
    flagged,
    group_rows,
)
from tests.compare import assert_rows
from tests.samples import P, U, append_to_tables, load, make_screening

every_data_set = pytest.mark.parametrize(
    "data_dir", ["small", "awkward", "one_sided", "empty"], indirect=True
)
CLASSIFIERS = [
    modelling.learn_baseline_model,
    modelling.learn_fair_classifier,
    modelling.learn_group_proxy,
]


def held_out(row):
    return row["screened_at"] is None or row["screened_at"] >= datetime(2022, 1, 1)


def collect_by_id(result, data_dir):
    """Collect predictions by screening ID, asserting that each screening appears exactly once."""
    rows = result.collect()
    screenings = load_audited_rows(data_dir, distinct=True)
    assert_rows(
        (row[:2] for row in rows),
        ((row["screening_id"], held_out(row)) for row in screenings),
    )
    return {row[0]: row[2] for row in rows}


def load_labelled_rows(data_dir, is_held_out):
    screenings = load_audited_rows(data_dir, distinct=True)
    return [
        r
        for r in screenings
        if r["two_year_recid"] in (0, 1) and held_out(r) == is_held_out
    ]


@pytest.mark.parametrize("data_dir", ["small", "awkward"], indirect=True)
def test_odds_ratios_maximise_the_likelihood(spark, data_dir):
    rows = [
        row
        for row in load_audited_rows(data_dir)
        if row["sex"] in ("Male", "Female")
        and row["age"] in range(18, 101)
        and row["two_year_recid"] in (0, 1)
        and all(
            row[column] is not None and row[column] >= 0
            for column in RECORD_COUNT_COLUMNS
        )
    ]
    terms = {
        "intercept": lambda row: 1,
        "unprivileged": lambda row: row["race"] == U,
        "male": lambda row: row["sex"] == "Male",
        "age": lambda row: row["age"],
        "juvenile_count": lambda row: sum(
            row[column] for column in RECORD_COUNT_COLUMNS[:3]
        ),
        "priors_count": lambda row: row["priors_count"],
        "two_year_recid": lambda row: row["two_year_recid"],
    }
    result = {
        row.term: row
        for row in modelling.adjusted_odds_ratios(spark, data_dir).collect()
    }
    assert {term: row.n for term, row in result.items()} == dict.fromkeys(
        terms, len(rows)
    )
    x = np.array([[term(row) for term in terms.values()] for row in rows], dtype=float)
    probabilities = 1 / (
        1 + np.exp(-x @ np.log([result[term].odds_ratio for term in terms]))
    )
    gradient = (np.array([flagged(row) for row in rows]) - probabilities) @ x
    assert gradient == pytest.approx(0, abs=1e-7)


@pytest.mark.parametrize(
    "change",
    [
        pytest.param(lambda row: {"sex": "Male"}, id="constant term"),
        pytest.param(lambda row: {"race": "Other"}, id="no rows"),
        pytest.param(
            lambda row: {"decile_score": (row["age"] or 0) // 8}, id="separated"
        ),
        pytest.param(
            lambda row: {"decile_score": 1} if row["race"] == P else {}, id="no flags"
        ),
        pytest.param(
            lambda row: {"decile_score": 9} if row["race"] == U else {},
            id="all flagged",
        ),
    ],
)
def test_odds_ratios_are_null_without_a_unique_finite_maximum(
    spark, small, tmp_path, change
):
    data_dir = append_to_tables(
        tmp_path, screenings=[row | change(row) for row in load(small)]
    )
    assert_rows(
        modelling.adjusted_odds_ratios(spark, data_dir).select("odds_ratio"),
        [(None,)] * 7,
    )


@pytest.mark.parametrize(
    "data_dir", ["small", "awkward", "one_sided", "empty"], indirect=True
)
def test_raking_matches_iterative_proportional_fitting(spark, data_dir):
    rows = [
        row
        for row in load_audited_rows(data_dir)
        if row["sex"] in ("Male", "Female")
        and row["c_charge_degree"] in ("F", "M")
        and None not in (row["age"], row["priors_count"])
    ]
    factors = [
        lambda row: row["sex"],
        lambda row: row["c_charge_degree"],
        lambda row: (row["age"] >= 25) + (row["age"] > 45),
        lambda row: (row["priors_count"] > 0) + (row["priors_count"] > 3),
    ]
    expected = []
    for (race,), race_rows in group_rows(rows, "race").items():
        margins = [
            (
                np.array([f(r) == level for r in race_rows]),
                np.mean([f(r) == level for r in rows]),
            )
            for f in factors
            for level in set(map(f, rows))
        ]
        weights = np.ones(len(race_rows))
        for mask, target_share in margins * 300:
            weights[mask] *= target_share / weights[mask].sum()
        rate = 100 * np.average([flagged(row) for row in race_rows], weights=weights)
        expected.append(
            (race, len(race_rows), rate, weights.sum() ** 2 / (weights**2).sum())
        )
    assert_rows(modelling.raked_selection_rates(spark, data_dir), expected)


@pytest.mark.parametrize(
    "own_cells, other_cells",
    [
        pytest.param(["MF", "MM"], ["MF", "MM", "FF", "FM"], id="a level is missing"),
        pytest.param(
            ["MF", "FM"], ["MF", "MM", "MM", "FF", "FM"], id="factors move together"
        ),
        pytest.param(
            ["MF", "FM", "MM"], ["MF", "MM", "FF", "FF", "FM"], id="a zero weight"
        ),
        pytest.param(
            ["MF", "FM", "MM"], ["MF", "MM", "FM"] + ["FF"] * 5, id="a negative one"
        ),
    ],
)
def test_raking_is_null_only_for_group_without_feasible_weights(
    spark, tmp_path, own_cells, other_cells
):
    cells = [(U, cell) for cell in own_cells] + [(P, cell) for cell in other_cells]
    rows = [
        make_screening(
            screening_id,
            race,
            sex={"M": "Male", "F": "Female"}[sex],
            c_charge_degree=degree,
        )
        for screening_id, (race, (sex, degree)) in enumerate(cells)
    ]
    result = modelling.raked_selection_rates(
        spark, append_to_tables(tmp_path, screenings=rows)
    )
    assert_rows(
        result.selectExpr("grp", "n", "weighted_pct", "effective_n IS NULL"),
        [(U, len(own_cells), None, True), (P, len(other_cells), 0.0, False)],
    )


def reference_isotonic(data_dir):
    valid_rows = [
        r
        for r in load_audited_rows(data_dir)
        if r["two_year_recid"] in (0, 1) and has_finite_score(r)
    ]
    for (race,), rows in group_rows(valid_rows, "race").items():
        blocks = []
        for (score,), tied_rows in sorted(group_rows(rows, "raw_score").items()):
            low = score
            n = len(tied_rows)
            positives = sum(row["two_year_recid"] for row in tied_rows)
            while blocks and Fraction(blocks[-1][3], blocks[-1][2]) >= Fraction(
                positives, n
            ):
                low, _, prev_n, prev_positives = blocks.pop()
                n = n + prev_n
                positives = positives + prev_positives
            blocks.append((low, score, n, positives))
        for block_id, (low, high, n, positives) in enumerate(blocks, 1):
            yield race, block_id, low, high, n, positives / n


@every_data_set
def test_recalibration_matches_pool_adjacent_violators(spark, data_dir):
    assert_rows(
        modelling.monotone_recalibration(spark, data_dir), reference_isotonic(data_dir)
    )


def test_recalibration_does_not_depend_on_partitions_or_batches(spark, small, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    settings("spark.sql.shuffle.partitions", "13")
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    assert_rows(
        modelling.monotone_recalibration(spark, small), reference_isotonic(small)
    )


@every_data_set
def test_segments_partition_rows_and_match_or_beat_best_split_pair(spark, data_dir):
    def in_range(values, low, high):
        return (low <= values) & (values <= high)

    def squared_error(flags):
        return flags.sum() * (1 - flags.mean()) if len(flags) else 0

    negative_rows = [
        row
        for row in load_audited_rows(data_dir)
        if row["two_year_recid"] == 0 and None not in (row["age"], row["priors_count"])
    ]
    segments_by_race = group_rows(
        modelling.learn_error_segments(spark, data_dir).collect(), "grp"
    )
    assert segments_by_race.keys() == group_rows(negative_rows, "race").keys()
    for race, rows in group_rows(negative_rows, "race").items():
        age, priors, flags = np.array(
            [(r["age"], r["priors_count"], flagged(r)) for r in rows]
        ).T
        segments = segments_by_race[race]
        assert len(segments) <= 8
        assert sorted(s.segment for s in segments) == list(range(1, len(segments) + 1))
        masks = [
            in_range(age, s.age_low, s.age_high)
            & in_range(priors, s.priors_low, s.priors_high)
            for s in segments
        ]
        assert (np.sum(masks, axis=0) == 1).all()
        expected_counts = [(mask.sum(), flags[mask].sum()) for mask in masks]
        assert [(s.n, s.n_flagged) for s in segments] == expected_counts
        best_pair_loss = min(
            sum(
                squared_error(flags[2 * (age > a) + (priors > b) == quadrant])
                for quadrant in range(4)
            )
            for a, b in product(set(age), set(priors))
        )
        assert (
            sum(squared_error(flags[mask]) for mask in masks) <= best_pair_loss + 1e-9
        )


def test_segments_find_xor_pattern_that_no_single_split_improves(spark, tmp_path):
    rows = [
        make_screening(
            screening_id,
            score=9 * ((age < 22) == (priors < 2)),
            age=age,
            priors_count=priors,
        )
        for screening_id, (age, priors) in enumerate(product(range(20, 24), range(4)))
    ]
    result = modelling.learn_error_segments(
        spark, append_to_tables(tmp_path, screenings=rows)
    )
    assert_rows(
        result.drop("grp", "segment"),
        [
            (20, 21, 0, 1, 4, 4),
            (20, 21, 2, 3, 4, 0),
            (22, 23, 0, 1, 4, 0),
            (22, 23, 2, 3, 4, 4),
        ],
    )


def test_baseline_outperforms_priors_alone_and_writes_artifacts(
    spark, medium, tmp_path
):
    probabilities = collect_by_id(
        modelling.learn_baseline_model(spark, medium, str(tmp_path)), medium
    )
    rows = load_labelled_rows(medium, True)
    labels = np.array([row["two_year_recid"] for row in rows])
    predicted = np.array([probabilities[row["screening_id"]] for row in rows])

    def log_loss(p):
        return -np.mean(np.log(np.where(labels, p, 1 - p)))

    priors = [row["priors_count"] or 0 for row in rows]
    assert area_under_curve(predicted, labels) >= area_under_curve(priors, labels)
    base_rate = np.mean(
        [row["two_year_recid"] for row in load_labelled_rows(medium, False)]
    )
    assert log_loss(predicted) <= 0.98 * log_loss(base_rate)

    assert (
        spark.read.parquet(str(tmp_path / "model")).count()
        == len(modelling.RACE_BLIND_TERMS) + 1
    )
    predictors = {
        "model": lambda row: probabilities[row["screening_id"]] >= 0.5,
        "score": flagged,
    }
    expected = [
        (
            name,
            race,
            100 * np.mean([predict(r) for r in race_rows if r["two_year_recid"] == 0]),
        )
        for name, predict in predictors.items()
        for (race,), race_rows in group_rows(rows, "race").items()
    ]
    stored = spark.read.parquet(str(tmp_path / "held_out_error_rates"))
    assert_rows(stored.select("decided_by", "grp", "fpr_pct"), expected)


def test_fair_classifier_equalises_odds_with_small_accuracy_loss(spark, medium):
    predictions = collect_by_id(modelling.learn_fair_classifier(spark, medium), medium)
    for is_held_out, max_gap in ((False, 0.05), (True, 0.1)):
        strata = group_rows(
            load_labelled_rows(medium, is_held_out), "race", "two_year_recid"
        )
        rates = {
            k: np.mean([predictions[r["screening_id"]] for r in v])
            for k, v in strata.items()
        }
        assert all(
            abs(rates[U, label] - rates[P, label]) <= max_gap for label in (0, 1)
        )
    rows = load_labelled_rows(medium, True)
    accuracy = np.mean(
        [predictions[row["screening_id"]] == row["two_year_recid"] for row in rows]
    )
    assert (
        accuracy
        >= np.mean([flagged(row) == row["two_year_recid"] for row in rows]) - 0.02
    )


def test_proxy_model_outperforms_agency_alone_and_writes_leakage_metrics(
    spark, medium, tmp_path
):
    probabilities = collect_by_id(
        modelling.learn_group_proxy(spark, medium, str(tmp_path)), medium
    )
    screenings = load_audited_rows(medium, distinct=True)
    agencies = group_rows((row for row in screenings if not held_out(row)), "agency_id")
    agency_rates = {
        k: (sum(r["race"] == U for r in v) + 1) / (len(v) + 2)
        for (k,), v in agencies.items()
    }
    rows = list(filter(held_out, screenings))
    labels = [row["race"] == U for row in rows]
    auc = area_under_curve([probabilities[row["screening_id"]] for row in rows], labels)
    assert auc >= area_under_curve(
        [agency_rates.get(row["agency_id"], 0.5) for row in rows], labels
    )
    stored = spark.read.parquet(str(tmp_path / "leakage"))
    assert_rows(stored, [(sum(labels), len(labels) - sum(labels), auc)])


@pytest.mark.parametrize("data_dir", ["one_sided", "empty"], indirect=True)
@pytest.mark.parametrize("job", CLASSIFIERS)
def test_classifiers_score_every_row_of_degenerate_data(spark, job, data_dir):
    assert all(
        0 <= value <= 1
        for value in collect_by_id(job(spark, data_dir), data_dir).values()
    )


@pytest.mark.parametrize(
    "job, hidden",
    list(zip(CLASSIFIERS, [{"two_year_recid": 1}, {"two_year_recid": 1}, {"race": U}])),
)
def test_held_out_labels_do_not_leak_into_model(spark, awkward, tmp_path, job, hidden):
    altered = [
        row | hidden if held_out(row) else row for row in load_audited_rows(awkward)
    ]
    original = collect_by_id(job(spark, awkward), awkward)
    assert all(0 <= value <= 1 for value in original.values())
    result = job(spark, append_to_tables(tmp_path, screenings=altered)).drop("held_out")
    assert_rows(result, original.items())


def test_baseline_ignores_race_and_scores(spark, small, tmp_path):
    overrides = {"race": P, "decile_score": None, "raw_score": math.nan}
    data_dir = append_to_tables(
        tmp_path, screenings=[row | overrides for row in load_audited_rows(small)]
    )
    original = modelling.learn_baseline_model(spark, small).collect()
    assert_rows(modelling.learn_baseline_model(spark, data_dir), original)


def test_gap_is_attributed_to_the_feature_that_causes_it(spark, tmp_path):
    # The score is 1 + priors, plus one point for the unprivileged group.
    cases = [(U, 2), (U, 3), (U, 4), (U, 7), (P, 0), (P, 1), (P, 3), (P, 4)]
    rows = [
        make_screening(
            screening_id,
            race,
            score=1 + priors + (race == U),
            priors_count=priors,
            screened_at=ts,
        )
        for screening_id, ((race, priors), ts) in enumerate(
            product(cases, [datetime(2021, 1, 1), None])
        )
    ]
    result = modelling.explain_score_gap(
        spark, append_to_tables(tmp_path, screenings=rows)
    )
    contributions = dict.fromkeys(modelling.RECORD_TERMS, 0.0) | {
        "priors_count": 2.0,
        "unexplained": 1.0,
    }
    expected = [
        (feature, value, 100 * value / 3, 3.0, 1.0)
        for feature, value in contributions.items()
    ]
    assert_rows(result, expected, tolerance=1e-3)


def test_score_gap_includes_out_of_range_scores(spark, tmp_path):
    rows = [
        make_screening(1, U, score=11),
        make_screening(2, P, score=-1),
        make_screening(3, P, score=3),
    ]
    result = modelling.explain_score_gap(
        spark, append_to_tables(tmp_path, screenings=rows)
    )
    assert result.first().score_gap == 10


@pytest.mark.parametrize("data_dir", ["one_sided", "empty"], indirect=True)
def test_score_gap_is_null_when_a_group_is_missing(spark, data_dir):
    result = modelling.explain_score_gap(spark, data_dir).select(
        "contribution", "score_gap"
    )
    assert_rows(result, [(None, None)] * 8)
