import random

import numpy as np
import pytest

from evenhand.llm import jobs
from evenhand.llm.fm_index import FMIndex, Passages, WaveletTree
from evenhand.llm.substrings import remove_repeats
from tests.compare import assert_rows, connect_duckdb
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    collect_sorted,
    make_random_text,
    with_conflicting_columns,
)


def reference_substring_dedup(rows, window):
    tokenized_docs = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_doc_by_ngram = {}
    for doc_id, words in sorted(row for row in tokenized_docs if row[0] is not None):
        for start in range(len(words) - window + 1):
            first_doc_by_ngram.setdefault(tuple(words[start : start + window]), doc_id)
    for doc_id, words in tokenized_docs:
        removed_positions = set()
        for start in range(len(words) - window + 1):
            if (
                doc_id is not None
                and first_doc_by_ngram[tuple(words[start : start + window])] < doc_id
            ):
                removed_positions.update(range(start, start + window))
        kept_text = b" ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), kept_text.decode()


def test_wavelet_tree_ranks_all_symbols_with_size_near_entropy():
    rng = np.random.default_rng(1)
    symbols = np.unique(rng.zipf(1.5, 5000), return_inverse=True)[1]
    tree = WaveletTree(symbols)
    alphabet = np.arange(symbols.max() + 1)
    positions = rng.integers(0, 5001, (3, len(alphabet)))
    expected = [
        [(symbols[:pos] == s).sum() for s, pos in zip(alphabet, row)]
        for row in positions
    ]
    assert tree.rank(alphabet, positions).tolist() == expected
    probs = np.bincount(symbols) / len(symbols)
    assert (
        tree.n_bits / len(symbols)
        < -(probs * np.log2(probs)).sum() + 1
        < np.log2(len(alphabet))
    )


@pytest.mark.parametrize("threshold", [1, 5])
def test_matching_statistics_equal_naive_search_of_earlier_documents(threshold):
    rng = random.Random(threshold)
    texts = [bytes(rng.choices([1, 2, 3], k=rng.randint(1, 20))) for _ in range(150)]
    doc_ids = np.array([rng.randrange(40) for _ in texts])
    offsets = np.cumsum([0, *map(len, texts)])
    passages = Passages(
        np.array(list(b"".join(texts))), offsets[:-1], offsets[1:], doc_ids
    )
    match_lengths = FMIndex(passages).matching_statistics(passages, threshold)
    for text, doc_id, actual in zip(texts, doc_ids, match_lengths):
        earlier_text = b"\0".join(
            other for other, other_id in zip(texts, doc_ids) if other_id < doc_id
        )
        for pos in range(len(text)):
            longest = max(
                n for n in range(len(text) - pos + 1) if text[pos:][:n] in earlier_text
            )
            assert actual[pos] == longest or actual[pos] <= longest < threshold


def test_job_matches_reference_sql(spark, medium):
    expected = (
        connect_duckdb(medium).sql(jobs.reference_sql("repeated_passages")).fetchall()
    )
    assert_rows(jobs.repeated_passages(spark, medium), expected)


@pytest.mark.parametrize("window, shard_words", [(13, 3000), (1, 2**19)])
def test_frequent_passages_and_edge_case_rows_match_reference(
    spark, window, shard_words
):
    footer = make_random_text(0, 20)
    short_passage = make_random_text(1, 12)
    rows = [
        (
            i,
            f"{make_random_text(i, 9, 3)} {short_passage} {make_random_text(-i, 9)} {footer}",
        )
        for i in range(10, 400)
    ]
    rows += [(1000 + i, make_random_text(i, 200, 2)) for i in range(30)]
    rows += [(5, "la " * 30_000), (6, "la " * 20_000)]
    rows += [(-1, make_random_text(7, 20_000)), (7, make_random_text(7, 25_000))]
    rows += [(3, footer), (3, footer), (3, f"also {footer}"), (None, footer)]
    rows += [
        (4, footer),
        (4, make_random_text(4, 20)),
        *enumerate(EDGE_CASE_TEXTS, 2000),
    ]
    docs = with_conflicting_columns(
        make_df(spark, rows, "doc_id long, text string"), "id key cuts n_words route"
    )
    result = remove_repeats(docs, window, shard_words=shard_words)
    assert_rows(
        result.select("doc_id", "n_words", "n_removed", "kept_text", "cuts"),
        [(*row, "decoy") for row in reference_substring_dedup(rows, window)],
    )


def test_merges_intervals_and_keeps_repeats_shorter_than_window(spark):
    long_text = make_random_text(1, 60)
    short_text = make_random_text(2, 12)
    rows = collect_sorted(
        remove_repeats(
            make_documents(
                spark, [f"{long_text} 1 {short_text}", f"2 {long_text} 3 {short_text}"]
            )
        )
    )
    assert [[tuple(interval) for interval in row.removed] for row in rows] == [
        [],
        [(1, 61)],
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents(spark, [])).collect() == []
