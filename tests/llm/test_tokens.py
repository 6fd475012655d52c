"""Test encoding, decoding and token counting against the ``tokenizers`` library."""

import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from evenhand.llm import bpe, jobs, token_counts
from evenhand.llm.token_counts import count_tokens
from evenhand.llm.vocabulary import get_default_tokenizer_path, load_vocabulary
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    make_random_text,
    load_rows,
    with_conflicting_columns,
)

PATHOLOGICAL_TEXTS = [
    "a<|endoftext|>b  <|endoftext|> <|endoftext| it's I'LL  \n\n x",
    "-" * 10_001 + "=" * 333 + "a" * 100_000 + " " * 1000 + "0" * 1001,
    make_random_text(1, 30_000).replace(" ", ""),
    "x\u1c89y \u088f \U00010940 \U0001e5f1 ²½",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_default_tokenizer_path())


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return bpe.Encoder(vocabulary)


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@settings(max_examples=500, deadline=None, database=None)
@given(st.text() | st.text("aet' \n.-0é", max_size=200))
def test_encode_matches_reference(library, encoder, text):
    assert encoder.encode(text.encode()).tolist() == encode_text(library, text)


def test_encode_matches_reference_for_concatenated_vocabulary(
    library, vocabulary, encoder
):
    shuffled_tokens = random.Random(3).sample(
        vocabulary.spellings, len(vocabulary.spellings)
    )
    text = b"".join(shuffled_tokens).decode(errors="ignore")
    for variant in (text, text.replace(" ", "")):
        assert encoder.encode(variant.encode()).tolist() == encode_text(
            library, variant
        )


def test_decode_matches_reference_for_invalid_utf8(library, vocabulary):
    ids = np.random.default_rng(4).integers(0, 400, 20_000, dtype=np.int32)
    assert bpe.Decoder(vocabulary).decode(ids) == library.decode(ids.tolist())


def test_round_trips_edge_case_rows(spark, library):
    docs = with_conflicting_columns(
        make_documents(spark, EDGE_CASE_TEXTS + PATHOLOGICAL_TEXTS),
        "token_ids decoded ids",
    )
    rows = bpe.decode(bpe.encode(docs)).collect() + bpe.round_trip(docs).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS + PATHOLOGICAL_TEXTS)
    for row in rows:
        assert (row.token_ids, row.decoded) == (
            encode_text(library, row.text),
            row.text or "",
        )


def test_decode_skips_null_and_unknown_ids(spark):
    df = make_df(spark, [(None,), ([64, None, -1, 10**6, 65],)], "token_ids array<int>")
    assert_rows(bpe.decode(df).select("decoded"), [("",), ("ab",)])


@pytest.mark.parametrize("n_common", [0, 8])
def test_counts_tokens_per_row_for_edge_cases(spark, library, n_common):
    rows = [
        (i % 3 or None, text)
        for i, text in enumerate(EDGE_CASE_TEXTS * 2 + PATHOLOGICAL_TEXTS)
    ]
    docs = with_conflicting_columns(
        make_df(spark, rows, "doc_id long, text string"), "row id n_tokens summary"
    )
    expected = [
        (i, len((text or "").encode()), len(encode_text(library, text)))
        for i, text in rows
    ]
    assert_rows(count_tokens(docs, n_common=n_common), expected)


def test_does_not_shuffle_long_pre_tokens_shared_across_documents(
    spark, library, monkeypatch
):
    scratch_tables = []
    original_scratch_table = token_counts.scratch_table

    def scratch_table_spy(df):
        scratch_tables.append(original_scratch_table(df))
        return scratch_tables[-1]

    monkeypatch.setattr(token_counts, "scratch_table", scratch_table_spy)
    texts = [
        f"{'=' * 5000} {'é' * 32} {'😀' * 31} {make_random_text(i, 1)}"
        for i in range(6)
    ]
    expected = [
        (i, len(text.encode()), len(encode_text(library, text)))
        for i, text in enumerate(texts)
    ]
    assert_rows(count_tokens(make_documents(spark, texts)), expected)
    assert [len(row.rare) for row in scratch_tables[-1].collect()] == [1] * 6


def test_count_and_round_trip_jobs_match_reference_on_sample_data(
    spark, small, library
):
    texts = {row["doc_id"]: row["text"] for row in load_rows(small)}
    docs = [
        (doc_id, text, encode_text(library, text)) for doc_id, text in texts.items()
    ]
    assert_rows(
        jobs.token_counts(spark, small),
        [
            (doc_id, len(text.encode()), len(ids), len(ids) > 512)
            for doc_id, text, ids in docs
        ],
    )
    assert_rows(
        jobs.token_round_trip(spark, small),
        [
            (doc_id, len(ids), digest(",".join(map(str, ids))), digest(text))
            for doc_id, text, ids in docs
        ],
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = make_documents(spark, [])
    assert (
        count_tokens(empty_df).collect()
        == bpe.decode(bpe.encode(empty_df)).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
