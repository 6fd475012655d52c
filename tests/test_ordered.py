"""Distributed running totals and quantiles equal their sequential counterparts."""

import random

import numpy as np
import pytest

from evenhand.operators import ordered, sizing
from evenhand.plans import catalog
from tests.compare import assert_matches_definition, assert_rows
from tests.samples import make_df

VALUES_BY_TYPE = {
    "int": [-(2**31), -65_537, -65_536, -1, 0, 7, 65_535, 65_536, 2**31 - 1],
    "bigint": [-(2**63), 0, *range(2**62, 2**62 + 40), 2**63 - 1],
    "double": [-1e300, -0.0, 0.0, 0.0, 0.0, 5e-324, *(i / 7 for i in range(-20, 20))],
}


@pytest.fixture(autouse=True)
def many_ranges(monkeypatch):
    monkeypatch.setattr(ordered, "MAX_RANGE_ROWS", 5)


def sample(data_type):
    rng = random.Random(data_type)
    keys = ["a", "a", "b", None]
    return [
        (rng.choice(keys), rng.choice(VALUES_BY_TYPE[data_type]), rng.randrange(1, 5))
        for _ in range(300)
    ]


@pytest.mark.parametrize("kind", VALUES_BY_TYPE)
@pytest.mark.parametrize("descending, combine", [(False, sum), (True, min)])
def test_running_totals(spark, kind, descending, combine):
    rows = sample(kind)
    expected = []
    for key, value in {row[:2] for row in rows}:
        key_rows = [(x, n) for k, x, n in rows if k == key]
        current = combine(n for x, n in key_rows if x == value)
        cumulative = combine(
            n for x, n in key_rows if (x >= value if descending else x <= value)
        )
        expected.append(
            (key, value, current, cumulative, combine(n for _, n in key_rows))
        )
    df = make_df(spark, rows, f"key string, x {kind}, n bigint")
    result = ordered.running_totals(
        df, ["key"], "x", ["n"], descending=descending, combine=combine.__name__
    )
    assert_rows(result.select("key", "x", "n", "n_through", "n_total"), expected)


@pytest.mark.parametrize("kind, parts", [("int", 4), ("double", 3), ("double", 1000)])
def test_exact_quantiles(spark, kind, parts):
    rows = [row for row in sample(kind) if abs(row[1]) < 1e100] + [("alone", 3, 1)]
    expected = []
    for key in {row[0] for row in rows}:
        values = [float(x) for k, x, n in rows if k == key for _ in range(n)]
        quantiles = enumerate(np.quantile(values, np.linspace(0, 1, parts + 1)))
        expected += [(key, len(values), step, quantile) for step, quantile in quantiles]
    df = make_df(spark, rows, f"key string, x {kind}, n bigint")
    assert_rows(ordered.exact_quantiles(df, ["key"], "x", parts), expected)


@pytest.mark.parametrize(
    "job",
    [
        "raw_score_percentiles",
        "top_share_parity",
        "roc_curve",
        "cross_group_auc",
        "score_distribution_distance",
    ],
)
def test_results_match_reference_without_broadcast(spark, awkward, monkeypatch, job):
    monkeypatch.setattr(sizing, "BROADCAST_ROWS", 0)
    assert_matches_definition(
        catalog.discover_jobs()[job](spark, awkward), job, awkward
    )


@pytest.mark.parametrize(
    "job", ["score_quartiles", "score_box", "score_density", "agency_gap_tests"]
)
def test_results_match_reference_when_counts_span_partitions(
    spark, awkward, settings, job
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert_matches_definition(
        catalog.discover_jobs()[job](spark, awkward), job, awkward
    )
