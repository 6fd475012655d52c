"""Hand-checkable examples and property-based tests for group tables and fairness metrics."""

import math
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from evenhand import AuditSpec
from evenhand.operators import (
    distributions,
    fairness,
    groups,
    prepare,
    ranking,
    thresholds,
)
from evenhand.operators.cases import aggregate_to_weighted_rows
from tests.compare import assert_rows
from tests.samples import make_df

SCHEMA = "team string, outcome int, points double"
SPEC = AuditSpec(
    "team",
    "outcome",
    "points",
    privileged=[{"team": "P"}],
    unprivileged=[{"team": "U"}],
)
SCORES = {
    ("U", 1): [10, 9, 7, 6, 5, 3],
    ("U", 0): [8, 6, 5, 4, 2, 2, 1],
    ("P", 1): [8, 5, 4, 3, 2],
    ("P", 0): [9, 4, 3, 2, 2, 1, 1],
    ("X", 1): [10],
    ("X", 0): [1],
}
EXPECTED_METRICS = {
    "disparate_impact_labels": (72 / 65, 12 / 13),
    "statistical_parity_difference": (7 / 156, -7 / 156),
    "mean_difference": (7 / 156, -7 / 156),
    "equal_opportunity_difference": (13 / 30, -2 / 7),
    "average_odds_difference": (151 / 420, -151 / 420),
    "disparate_impact_predictions": (32 / 13, 20 / 39),
    "fpr_gap_pp": (200 / 7, -130 / 3),
    "fnr_gap_pp": (-130 / 3, 200 / 7),
}


@pytest.fixture(scope="module")
def everyone(spark):
    rows = [(*key, score) for key, scores in SCORES.items() for score in scores]
    return make_df(spark, rows, SCHEMA)


@pytest.fixture(scope="module")
def table(everyone):
    return prepare.filter_groups(everyone, "team", ["U", "P"])


def make_df_with_rates(spark, **rates):
    """Build a DataFrame from a (positive count, row count) pair for each team."""
    rows = [
        (team, int(i < positives), 1)
        for team, (positives, n) in rates.items()
        for i in range(n)
    ]
    return make_df(spark, rows, SCHEMA)


@pytest.mark.parametrize("positive_label", [1, 0])
def test_report_for_either_positive_label(everyone, positive_label):
    report = fairness.fairness_report(
        everyone, replace(SPEC, positive_label=positive_label)
    )
    assert_rows(
        report,
        [
            (name, values[1 - positive_label])
            for name, values in EXPECTED_METRICS.items()
        ],
    )


def test_scorecard(table):
    assert_rows(
        groups.group_scorecard(table, SPEC),
        [
            ("P", 100 / 7, 60, 25, 11 / 3, 12),
            ("U", 300 / 7, 100 / 6, 800 / 13, 68 / 13, 13),
        ],
    )


def test_group_tables_include_all_input_groups(everyone):
    assert_rows(groups.group_size(everyone, SPEC), [("P", 12), ("U", 13), ("X", 2)])


def test_box_plot_score_on_tukey_fence_is_not_an_outlier(table):
    assert_rows(
        distributions.score_box(table, SPEC),
        [
            ("P", 0, 1.5, 2.0, 3.5, 1.0, 4.0, 1),
            ("P", 1, 3.0, 4.0, 5.0, 2.0, 8.0, 0),
            ("U", 0, 2.0, 4.0, 5.5, 1.0, 8.0, 0),
            ("U", 1, 5.25, 6.5, 8.5, 3.0, 10.0, 0),
        ],
    )


def test_density_follows_scotts_rule(table):
    curve = distributions.score_density(table, SPEC, gridsize=3).filter(
        "grp = 'P' AND label = 0"
    )
    low, middle, high = curve.orderBy("grid_index").collect()
    assert (low.x, middle.x, high.x) == pytest.approx(
        (1 - 2 * 1.893619, 5, 9 + 2 * 1.893619)
    )
    assert middle.density == pytest.approx(0.070269, abs=1e-6)


def test_histogram_with_fractional_bins(spark):
    df = make_df(
        spark, [("U", 0, score) for score in (-0.1, 0, 2.4, 5, math.inf)], SCHEMA
    )
    bins = distributions.score_histogram(df, SPEC, bin_width=2.5).drop("grp", "label")
    assert_rows(bins, [(-2.5, 1, False), (0.0, 2, False), (5.0, 1, True)])


def test_missing_scores_are_unflagged_and_excluded_from_mean(spark):
    df = make_df(
        spark, [("U", 1, score) for score in (4.999, 5, None, math.nan)], SCHEMA
    )
    assert_rows(groups.group_scorecard(df, SPEC), [("U", 0, 75, 25, 4.9995, 4)])


def test_empty_class_rate_is_zero_in_scorecard_but_null_in_gap(spark):
    df = make_df(spark, [("U", 1, 9), ("P", 0, 9), ("P", 1, 1)], SCHEMA)
    assert_rows(groups.false_positive_rate(df, SPEC), [("U", 0.0), ("P", 100.0)])
    assert_rows(fairness.fpr_gap(df, SPEC), [(None, 100.0, None)])


@pytest.mark.parametrize(
    "u, p, verdicts",
    [
        ((4, 10), (5, 10), (False, False, True)),
        ((8, 10), (7, 10), (True, True, True)),
        ((5, 10), (4, 10), (True, False, True)),
        ((81, 100), (7, 10), (True, True, False)),
        ((1, 10), (0, 10), (None, None, True)),
    ],
)
def test_acceptance_check_boundary_values(spark, u, p, verdicts):
    result = fairness.acceptance_check(
        make_df_with_rates(spark, U=u, P=p), SPEC
    ).filter("basis = 'labels'")
    assert_rows(
        result.select("ratio_ok", "ratio_ok_two_sided", "difference_ok"), [verdicts]
    )


@pytest.mark.parametrize("max_ratio, acceptable", [(None, True), (1.25, False)])
def test_label_audit_enforces_max_ratio_only_when_set(spark, max_ratio, acceptable):
    audit = fairness.label_audit(
        make_df_with_rates(spark, U=(2, 4), P=(1, 4)), SPEC, max_ratio=max_ratio
    )
    assert (
        audit.filter("metric = 'disparate_impact_labels'").first().acceptable
        is acceptable
    )


def test_sweep_accepts_fractional_thresholds(table):
    sweep = thresholds.threshold_sweep(table, SPEC, [4.5, 10.5]).select(
        "threshold", "fpr_gap_pp"
    )
    assert_rows(sweep, [(4.5, 200 / 7), (10.5, 0.0)])


def test_supports_special_characters_in_column_names(everyone):
    names = ("a team", "won?", "a.b`c")
    spec = AuditSpec(
        *names, privileged=[{"a team": "P"}], unprivileged=[{"a team": "U"}]
    )
    report = fairness.fairness_report(everyone.toDF(*names), spec)
    assert_rows(
        report, [(name, values[0]) for name, values in EXPECTED_METRICS.items()]
    )


@pytest.mark.parametrize(
    "operator",
    [
        fairness.fairness_report,
        fairness.inequality_index,
        groups.group_scorecard,
        groups.confusion_matrix,
        distributions.score_box,
        distributions.score_density,
        ranking.roc_curve,
    ],
)
def test_weighted_rows_match_unaggregated_results(table, operator):
    duplicated_df = table.union(table.filter("points > 3"))
    assert_rows(
        operator(*aggregate_to_weighted_rows(duplicated_df, SPEC)),
        operator(duplicated_df, SPEC).collect(),
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["U", "P", "U", "P", "u", None]),
            st.sampled_from([0, 1, 0, 1, 2, None]),
            st.sampled_from([1, 4.5, 5, 9, math.nan, None]),
        ),
        min_size=30,
    )
)
def test_fairness_report_invariants(spark, rows):
    def collect_metrics(rows, spec):
        pairs = fairness.fairness_report(make_df(spark, rows, SCHEMA), spec).collect()
        return {name: math.nan if value is None else value for name, value in pairs}

    baseline = collect_metrics(rows, SPEC)
    assert collect_metrics(rows[::-1] * 2, SPEC) == pytest.approx(baseline, nan_ok=True)
    equal_opportunity = baseline["equal_opportunity_difference"]
    assert baseline["fnr_gap_pp"] == pytest.approx(
        -100 * equal_opportunity, nan_ok=True
    )

    swapped_spec = replace(
        SPEC, privileged=SPEC.unprivileged, unprivileged=SPEC.privileged
    )
    swapped = collect_metrics(rows, swapped_spec)
    for name, value in baseline.items():
        if not name.startswith("disparate_impact"):
            assert swapped[name] == pytest.approx(-value, nan_ok=True)
        elif value > 0:
            assert swapped[name] == pytest.approx(1 / value)
