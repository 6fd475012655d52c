"""Tests for estimates, sampling and nearest-neighbour search against brute-force references."""

import itertools
import math
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from evenhand import AuditSpec
from evenhand.operators import neighbours, sizing
from evenhand.operators.distributions import approx_score_quartiles
from evenhand.plans import disparities, rates, scores
from evenhand.plans.screenings import FEATURES, SPEC, read_audited_screenings
from tests.brute import load_audited_rows, has_finite_score, flagged, group_rows
from tests.compare import assert_rows
from tests.samples import P, U, append_to_tables, load, make_screening

every_data_set = pytest.mark.parametrize(
    "data_dir", ["small", "awkward", "one_sided", "empty"], indirect=True
)


def load_grouped_scores(data_dir, *keys):
    valid_rows = [
        r
        for r in load_audited_rows(data_dir)
        if r["two_year_recid"] in (0, 1) and has_finite_score(r)
    ]
    return {
        key: np.array([row["raw_score"] for row in rows])
        for key, rows in group_rows(valid_rows, *keys, "race", "two_year_recid").items()
    }


@every_data_set
def test_approx_quartiles_are_within_rank_error(spark, data_dir):
    expected = load_grouped_scores(data_dir, "agency_id")
    result = scores.approx_score_quartiles(spark, data_dir).collect()
    assert len(result) == len(expected)
    for row in result:
        values = expected[row.agency_id, row.grp, row.label]
        assert (row.n, row.min_score, row.max_score) == (
            len(values),
            values.min(),
            values.max(),
        )
        for quantile, estimate in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert (values < estimate).sum() <= (quantile + 0.001) * row.n + 1
            assert (values <= estimate).sum() >= (quantile - 0.001) * row.n - 1


def assert_density_is_close(spark, data_dir):
    curves = group_rows(
        scores.approx_score_density(spark, data_dir).collect(), "grp", "label"
    )
    expected = {
        key: x for key, x in load_grouped_scores(data_dir).items() if x.min() < x.max()
    }
    assert curves.keys() == expected.keys()
    for key, values in expected.items():
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        grid = np.linspace(
            values.min() - 2 * bandwidth, values.max() + 2 * bandwidth, 100
        )
        kernels = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2)
        density = kernels.mean(axis=1) / (bandwidth * math.sqrt(2 * math.pi))
        points = sorted(curves[key], key=lambda row: row.grid_index)
        assert [row.x for row in points] == pytest.approx(grid)
        assert [row.density for row in points] == pytest.approx(
            density, abs=0.003 * density.max()
        )


@every_data_set
def test_binned_density_is_close_to_exact_kde(spark, data_dir):
    assert_density_is_close(spark, data_dir)


def test_binned_density_is_accurate_when_outliers_widen_grid(spark, tmp_path):
    values = [*np.random.default_rng(1).normal(size=3000), -400.0, 1000.0]
    rows = [make_screening(i, raw_score=value) for i, value in enumerate(values)]
    assert_density_is_close(spark, append_to_tables(tmp_path, screenings=rows))


@pytest.mark.parametrize(
    "data_dir", ["medium", "awkward", "one_sided", "empty"], indirect=True
)
def test_approx_distinct_person_counts_are_within_five_percent(spark, data_dir):
    valid_rows = [
        row for row in load_audited_rows(data_dir) if row["person_id"] is not None
    ]
    expected = {
        ("agency", *key): rows
        for key, rows in group_rows(valid_rows, "agency_id", "race").items()
    }
    expected |= {
        ("all", None, *key): rows
        for key, rows in group_rows(valid_rows, "race").items()
    }
    result = rates.approx_distinct_persons(spark, data_dir).collect()
    assert len(result) == len(expected)
    for row in result:
        rows = expected[row.level, row.agency_id, row.grp]
        false_positives = [r for r in rows if flagged(r) and r["two_year_recid"] == 0]
        assert row.n_rows == len(rows)
        for estimate, subset in (
            (row.n_persons, rows),
            (row.n_wrongly_flagged, false_positives),
        ):
            exact = len({r["person_id"] for r in subset})
            assert abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def bootstrap_metrics(totals):
    """Compute fairness metrics from an array of counts.

    The last three axes of ``totals`` are cohort, (all, label 0, label 1) and (rows, flagged).
    """
    unpriv_rates, priv_rates = np.moveaxis(totals[..., 1] / totals[..., 0], -2, 0)
    return {
        "disparate_impact_predictions": unpriv_rates[..., 0] / priv_rates[..., 0],
        "fpr_gap_pp": 100 * (unpriv_rates[..., 1] - priv_rates[..., 1]),
        "fnr_gap_pp": 100 * (priv_rates[..., 2] - unpriv_rates[..., 2]),
    }


@pytest.mark.parametrize("data_dir", ["small", "awkward"], indirect=True)
def test_bootstrap_intervals_match_person_level_resampling(spark, data_dir):
    counts_by_person = defaultdict(lambda: np.zeros((2, 3, 2)))
    for row in load_audited_rows(data_dir):
        if row["person_id"] is not None:
            label_indices = [0] + {0: [1], 1: [2]}.get(row["two_year_recid"], [])
            counts_by_person[row["person_id"]][
                int(row["race"] == P), label_indices
            ] += (1, flagged(row))
    counts = np.array(list(counts_by_person.values()))
    weights = np.random.default_rng(0).multinomial(
        len(counts), [1 / len(counts)] * len(counts), 8000
    )
    point_estimates = bootstrap_metrics(counts.sum(axis=0))
    resampled = bootstrap_metrics(np.tensordot(weights, counts, 1))

    result = disparities.bootstrap_intervals(spark, data_dir).collect()
    assert {row.metric for row in result} == point_estimates.keys()
    for row in result:
        low, high = np.percentile(resampled[row.metric], [2.5, 97.5])
        assert row.value == pytest.approx(point_estimates[row.metric])
        assert (row.ci_low, row.ci_high) == pytest.approx(
            (low, high), abs=0.15 * (high - low)
        )
    assert sorted(disparities.bootstrap_intervals(spark, data_dir).collect()) == sorted(
        result
    )


@pytest.mark.parametrize("data_dir", ["one_sided", "empty"], indirect=True)
def test_undefined_metrics_have_null_intervals(spark, data_dir):
    result_df = disparities.bootstrap_intervals(spark, data_dir).drop("metric")
    assert_rows(result_df, [(None, None, None)] * 3)


@pytest.mark.parametrize("n_persons", [2, 3, 4, 5])
def test_small_sample_intervals_match_exhaustive_bootstrap(spark, tmp_path, n_persons):
    rng = np.random.default_rng(n_persons)
    counts = np.zeros((n_persons, 2, 3, 2))
    rows = []
    for i in range(12 * n_persons):
        person_id, cohort, label, flag = rng.integers([n_persons, 2, 2, 2]).tolist()
        rows.append(
            make_screening(i, (U, P)[cohort], label, 9 * flag, person_id=person_id)
        )
        counts[person_id, cohort, [0, 1 + label]] += (1, flag)
    all_resamples = list(itertools.product(range(n_persons), repeat=n_persons))
    with np.errstate(divide="ignore", invalid="ignore"):
        resampled = bootstrap_metrics(counts[np.array(all_resamples)].sum(axis=1))
    for row in disparities.bootstrap_intervals(
        spark, append_to_tables(tmp_path, screenings=rows)
    ).collect():
        finite_values = resampled[row.metric][np.isfinite(resampled[row.metric])]
        low, high = np.percentile(finite_values, [2.5, 97.5], method="inverted_cdf")
        assert (row.ci_low, row.ci_high) == pytest.approx(
            (low, high), abs=0.25 * (high - low)
        )


def test_approx_quartiles_are_accurate_for_large_group_across_partitions(spark):
    n_rows = 100_000
    ranks_df = spark.range(n_rows, numPartitions=8).selectExpr(
        f"double(id * 7919 % {n_rows}) AS rank"
    )
    spec = AuditSpec(group_col="one", label_col="one", score_col="rank")
    approx = approx_score_quartiles(ranks_df.withColumn("one", F.lit(1)), spec).first()
    exact = (0.25 * n_rows, 0.5 * n_rows, 0.75 * n_rows)
    assert (approx.q1, approx.median, approx.q3) == pytest.approx(
        exact, abs=0.001 * n_rows
    )


def reference_consistency(data_dir, features=FEATURES, k=5):
    rows = load_audited_rows(data_dir, distinct=True)
    rows = [row for row in rows if all(row[name] is not None for name in features)]
    points = np.array([[row[name] for name in features] for row in rows], dtype=float)
    decisions = np.array([flagged(row) for row in rows])
    agreement = defaultdict(list)
    for index, row in enumerate(rows):
        distances = np.delete(((points - points[index]) ** 2).sum(axis=1), index)
        neighbour_mask = distances <= np.sort(distances)[:k].max()
        same_decision = np.delete(decisions, index)[neighbour_mask] == decisions[index]
        agreement[row["race"]].append(same_decision.mean())
    return [
        (race, len(values), float(np.mean(values)))
        for race, values in agreement.items()
    ]


@every_data_set
def test_neighbour_consistency_matches_brute_force(spark, data_dir):
    assert_rows(
        disparities.neighbour_consistency(spark, data_dir),
        reference_consistency(data_dir),
    )


def test_neighbour_search_matches_brute_force_without_broadcast(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr(sizing, "BROADCAST_ROWS", 0)
    spec = replace(SPEC, feature_cols=("age", "priors_count"))
    result_df = neighbours.neighbour_consistency(
        read_audited_screenings(spark, awkward), spec, k=2
    )
    assert_rows(result_df, reference_consistency(awkward, spec.feature_cols, k=2))


def test_distant_points_are_all_neighbours_when_fewer_than_k(spark, tmp_path):
    ages = [-(2**31), 0, 1, 2**31 - 1]
    rows = [make_screening(i, score=3 * i, age=age) for i, age in enumerate(ages)]
    data_dir = append_to_tables(tmp_path, screenings=rows)
    assert_rows(disparities.neighbour_consistency(spark, data_dir), [(U, 4, 1 / 3)])


def test_consistency_is_null_for_single_distinct_screening(spark, tmp_path):
    data_dir = append_to_tables(
        tmp_path, screenings=[make_screening(1), make_screening(1)]
    )
    assert_rows(disparities.neighbour_consistency(spark, data_dir), [(U, 1, None)])


@pytest.mark.parametrize("data_dir", ["medium", "awkward", "one_sided"], indirect=True)
def test_sample_takes_five_per_stratum_without_id_bias(spark, data_dir):
    strata = defaultdict(list)
    for row in load_audited_rows(data_dir, distinct=True):
        if row["agency_id"] is not None and row["two_year_recid"] in (0, 1):
            cell = [["tn", "fp"], ["fn", "tp"]][row["two_year_recid"]][flagged(row)]
            strata[row["agency_id"], row["race"], cell].append(row["screening_id"])

    samples = group_rows(
        rates.review_sample(spark, data_dir).collect(), "agency_id", "grp", "cell"
    )
    assert samples.keys() == strata.keys()
    relative_ranks = []
    for key, ids in strata.items():
        sampled_ids = {row.screening_id for row in samples[key]}
        assert sampled_ids <= set(ids) and len(sampled_ids) == len(samples[key]) == min(
            5, len(ids)
        )
        assert {row.stratum_size for row in samples[key]} == {len(ids)}
        if len(ids) > 5:
            relative_ranks += [
                (sorted(ids).index(screening_id) + 0.5) / len(ids)
                for screening_id in sampled_ids
            ]
    assert abs(np.mean(relative_ranks) - 0.5) <= 1.5 / math.sqrt(len(relative_ranks))


def test_sample_ignores_row_order(spark, awkward, tmp_path):
    reversed_data_dir = append_to_tables(tmp_path, screenings=load(awkward)[::-1])
    expected = rates.review_sample(spark, awkward).collect()
    assert_rows(rates.review_sample(spark, reversed_data_dir), expected)


@pytest.mark.parametrize(
    "data_dir", ["medium", "small", "awkward", "empty"], indirect=True
)
def test_shrunken_gaps_match_bisection_reference(spark, data_dir):
    negatives = [
        row for row in load_audited_rows(data_dir) if row["two_year_recid"] == 0
    ]
    agencies, gaps, variances = [], [], []
    for (agency,), rows in group_rows(negatives, "agency_id").items():
        cohort_flags = [
            [flagged(row) for row in rows if row["race"] == race] for race in (U, P)
        ]
        if agency is not None and all(cohort_flags):
            smoothed_fprs = [
                (sum(flags) + 1) / (len(flags) + 2) for flags in cohort_flags
            ]
            agencies.append(agency)
            gaps.append(smoothed_fprs[0] - smoothed_fprs[1])
            variances.append(
                sum(
                    fpr * (1 - fpr) / (len(flags) + 2)
                    for fpr, flags in zip(smoothed_fprs, cohort_flags)
                )
            )

    low, high, mean = 0.0, 4.0, None
    for _ in range(80 if agencies else 0):
        tau2 = (low + high) / 2
        weights = 1 / (np.array(variances) + tau2)
        mean = np.average(gaps, weights=weights)
        is_overdispersed = weights @ (np.array(gaps) - mean) ** 2 > len(gaps) - 1
        low, high = (tau2, high) if is_overdispersed else (low, tau2)
    expected = [
        (agency, gap, mean + (gap - mean) * low / (low + variance), mean, low)
        for agency, gap, variance in zip(agencies, gaps, variances)
    ]
    assert_rows(disparities.shrunken_agency_gaps(spark, data_dir), expected)


def test_shrinkage_leaves_single_agency_gap_unchanged(spark, tmp_path):
    data_dir = append_to_tables(
        tmp_path, screenings=[make_screening(1, U, score=9), make_screening(2, P)]
    )
    assert_rows(
        disparities.shrunken_agency_gaps(spark, data_dir),
        [(1, 1 / 3, 1 / 3, 1 / 3, 0.0)],
    )
