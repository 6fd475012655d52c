import math
import re

import numpy as np
import pytest

from evenhand.llm import jobs, neighbours
from evenhand.llm.hnsw import HnswGraph
from tests.compare import assert_rows
from tests.llm.corpus import (
    make_df,
    get_physical_plan,
    load_rows,
    with_conflicting_columns,
)

SCHEMA = "vec_id long, embedding array<float>"


def reference_neighbours(vectors, query_ids, k=20):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    for query_id in query_ids:
        scores = (matrix * vectors[query_id]).sum(axis=1)
        order = [
            idx for idx in np.lexsort((ids, -scores))[: k + 1] if ids[idx] != query_id
        ]
        yield from (
            (query_id, rank, ids[i], scores[i]) for rank, i in enumerate(order[:k], 1)
        )


def compute_recall(actual, expected):
    expected_scores = {(row[0], row[2]): row[3] for row in expected}
    hits = [row for row in actual if (row.query_id, row.vec_id) in expected_scores]
    assert all(
        math.isclose(row.score, expected_scores[row.query_id, row.vec_id])
        for row in hits
    )
    return len(hits) / len(expected_scores)


@pytest.mark.parametrize("shape", ["even", "uneven lengths", "clusters", "near copies"])
def test_hnsw_recall_exceeds_95_percent(shape):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 64))
    if shape == "uneven lengths":
        vectors *= rng.lognormal(0, 0.7, (3000, 1))
    elif shape == "clusters":
        vectors = vectors[rng.integers(30, size=3000)] + 0.1 * vectors
    elif shape == "near copies":
        vectors[::3] = vectors[1] + 0.001 * vectors[::3]
    queries = vectors[::29]
    actual = HnswGraph.build(vectors, 16, 96).search(queries, 256)[:, :20]
    expected = np.argsort(-queries @ vectors.T, axis=1)[:, :20]
    assert np.mean([np.isin(e, a).mean() for e, a in zip(expected, actual)]) > 0.95


@pytest.mark.parametrize("dimensions", [64, 384])
def test_calibrated_beam_width_exceeds_90_percent_recall_on_full_shard(dimensions):
    vectors = np.random.default_rng(3).normal(size=(2**14 + 128, dimensions))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    sample, held_out, indexed = np.split(vectors, [64, 128])
    graph = HnswGraph.build(indexed, 16, 48)
    actual = graph.search(held_out, graph.beam_for(sample, 20, 0.95))[:, :20]
    expected = np.argsort(-held_out @ indexed.T, axis=1)[:, :20]
    assert np.mean([np.isin(e, a).mean() for e, a in zip(expected, actual)]) > 0.9


def test_index_stores_one_row_per_shard_and_is_not_shuffled_by_search(
    spark, monkeypatch
):
    df = make_df(
        spark,
        enumerate(np.random.default_rng(4).normal(size=(500, 8)).tolist()),
        SCHEMA,
    )
    index = neighbours.build_index(df, shard_rows=100)
    assert index.count() == len(index.inputFiles()) == 5
    monkeypatch.setattr(neighbours, "scratch_table", lambda results: results)
    input_plan = get_physical_plan(neighbours.search(index, df)).partition(
        "MapInArrow"
    )[2]
    assert "FileScan" in input_plan and not re.search("Exchange|Generate", input_plan)


def test_job_recall_exceeds_95_percent_on_sample_data(spark, medium):
    vectors = {
        row["vec_id"]: row["embedding"] for row in load_rows(medium, "embeddings")
    }
    expected = list(
        reference_neighbours(vectors, [key for key in vectors if key % 20 == 0])
    )
    actual = jobs.nearest_neighbours(spark, medium).collect()
    assert len(actual) == len(expected) and compute_recall(actual, expected) > 0.95


def test_merging_shards_and_blocks_breaks_ties_by_smaller_id(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 50)
    matrix = np.random.default_rng(2).normal(size=(3000, 48)).astype(np.float32)
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    df = make_df(spark, vectors.items(), SCHEMA)
    index = neighbours.build_index(df, shard_rows=1000)
    queries = df.filter("vec_id % 20 = 0")
    result = neighbours.search(index, queries, target_recall=0.9)
    actual = result.collect()

    expected = list(reference_neighbours(vectors, range(0, 3000, 20)))
    ground_truth = neighbours.exact_search(index, queries)
    recall = compute_recall(actual, expected)
    assert_rows(ground_truth, expected)
    assert recall > 0.9 and neighbours.recall(result, ground_truth) == pytest.approx(
        recall
    )
    assert [row.vec_id for row in sorted(actual) if row.query_id == 0] == list(
        range(3, 61, 3)
    )


def test_invalid_vectors_are_excluded(spark):
    rows = [
        (0, [1, 0]),
        (1, [2, 0]),
        (1, [2, 0]),
        (2, [-1, 5]),
        (3, [1, 1, 1]),
        (4, [0, 0, 3]),
    ]
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [-math.inf, 1]]
    rows += [*enumerate(invalid_vectors, 10), (None, [9, 9]), (5, [7])]
    df = with_conflicting_columns(make_df(spark, rows, SCHEMA), "id vector shard score")
    expected = [(0, 1, 1, 2.0), (0, 2, 2, -1.0), (1, 1, 0, 2.0), (1, 2, 2, -2.0)]
    expected += [(2, 1, 0, -1.0), (2, 2, 1, -2.0), (3, 1, 4, 3.0), (4, 1, 3, 3.0)]
    assert_rows(neighbours.search(neighbours.build_index(df), df), expected)


def test_empty_input_returns_no_rows(spark):
    empty_df = make_df(spark, [], SCHEMA)
    assert neighbours.search(neighbours.build_index(empty_df), empty_df).collect() == []
