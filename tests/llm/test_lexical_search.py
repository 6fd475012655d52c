"""Tests for BM25 search against a brute-force Python integer reference. All text is synthetic."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from evenhand.llm import jobs, lexical_search
from evenhand.llm.lexical_search import Bm25, ImpactTile, QueryTile, search
from tests.compare import assert_rows, connect_duckdb
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    make_random_text,
    with_conflicting_columns,
)

DOCS = "doc_id long, text string"
ITEMS = "item_id long, text string"


def count_terms(text):
    terms = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return Counter(term.encode().lower() for term in terms)


def reference_bm25(docs, items, k=20, k1=12, b=25):
    doc_tfs = [(doc_id, tf) for doc_id, text in docs if (tf := count_terms(text))]
    n_docs = len(doc_tfs)
    n_terms = sum(tf.total() for _, tf in doc_tfs)
    doc_freq = Counter(term for _, tf in doc_tfs for term in tf)
    idf = {
        t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
        for t, n in doc_freq.items()
    }
    for item_id, text in set(items):
        query_tf, candidates = count_terms(text), []
        for doc_id, tf in doc_tfs:
            length_norm = 100 - b + b * tf.total() * n_docs // n_terms
            score = sum(
                query_tf[t]
                * idf[t]
                * (10**9 * tf[t] // (1000 * tf[t] + k1 * length_norm))
                for t in query_tf.keys() & tf.keys()
            )
            if score > 0 and doc_id is not None:
                candidates.append((-score, doc_id))
        for rank, (score, doc_id) in enumerate(sorted(candidates)[:k], 1):
            yield item_id, rank, doc_id, -score


def test_search_handles_edge_case_rows_and_conflicting_columns(spark):
    texts = [*EDGE_CASE_TEXTS, "ONE one_two, Àéİ;漢字", make_random_text(1, 100_000)]
    docs = [*enumerate(texts), (3, "one"), (None, "one more"), (-(2**63), "twice")]
    items = [*enumerate(texts), (3, "one"), (3, "the same"), (None, "twice")]
    extra_cols = "id n terms counts damping query score rank lot"
    tables = (
        with_conflicting_columns(make_df(spark, *table), extra_cols)
        for table in ((docs, DOCS), (items, ITEMS))
    )
    assert_rows(search(*tables), reference_bm25(docs, items))


def test_ties_break_by_smaller_id_across_tiles_and_tasks(spark):
    docs = [(i * 7919 % 3001, "a copy" if i % 3 else f"other {i}") for i in range(3001)]
    items = [(0, "copy"), (1, "other copy 9")]
    result = search(make_df(spark, docs, DOCS), make_df(spark, items, ITEMS), k=5)
    assert_rows(result, reference_bm25(docs, items, k=5))


def test_search_matches_reference_with_custom_block_size_and_bm25_params(
    spark, monkeypatch
):
    monkeypatch.setattr(lexical_search, "BLOCK_QUERIES", 70)
    docs = [(i, make_random_text(i, 1 + i % 60, vocabulary=400)) for i in range(1200)]
    items = [(i, make_random_text(-i, i % 12, vocabulary=500)) for i in range(150)]
    result = search(
        make_df(spark, docs, DOCS), make_df(spark, items, ITEMS), 3, Bm25(9, 100)
    )
    assert_rows(result, reference_bm25(docs, items, k=3, k1=9, b=100))


def test_scores_beyond_double_precision_are_exact():
    counts = np.arange(1, 5001, dtype=np.int32)
    row = {"id": [1], "terms": [counts - 1], "counts": [counts], "damping": [1201]}
    coefficients = {term: 1_234_567_891 + term for term in range(5000)}
    score = QueryTile([coefficients]).scores(ImpactTile(pa.record_batch(row))).item()
    impacts = [10**9 * tf // (1000 * tf + 1201) for tf in counts.tolist()]
    assert (
        score == sum(coefficients[term] * impacts[term] for term in range(5000)) > 2**62
    )


@pytest.mark.parametrize(
    "docs, items", [([], [(1, "a")]), ([(1, "a")], []), ([(1, "a")], [(1, "")])]
)
def test_empty_input_returns_no_rows(spark, docs, items):
    result = search(make_df(spark, docs, DOCS), make_df(spark, items, ITEMS))
    assert (result.columns, result.collect()) == (
        ["item_id", "rank", "doc_id", "score"],
        [],
    )


def test_job_matches_reference_sql(spark, medium):
    result = jobs.ranked_documents(spark, medium)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert_rows(
        result,
        connect_duckdb(medium).sql(jobs.reference_sql("ranked_documents")).fetchall(),
    )
