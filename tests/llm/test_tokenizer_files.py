"""Test each tokenizer file format against its reference library."""

import base64
import os
import random
from functools import cache
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import AddedToken, Tokenizer, models, pre_tokenizers

from evenhand.llm import bpe
from evenhand.llm.piece_counters import load_piece_counter
from evenhand.llm.token_counts import count_tokens
from evenhand.llm.vocabulary import load_vocabulary
from tests.compare import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, load_rows

RANK_FILES = ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
OTHER_FILES = ["word_bpe_49k.json", "piece_bpe_32k.model"]

# Pre-tokenization regex for byte-level BPE.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

FRAGMENTS = [
    *" \n\t▁aA0é😀",
    "é",
    "the",
    "'s",
    " " * 17,
    "<s>",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def library(name):
    """Return the reference library's encode function (text to token IDs) for a tokenizer file."""
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=tokenizer_path(name)).encode
    if name.endswith(".json"):
        tokenizer = Tokenizer.from_file(tokenizer_path(name))
        return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    lines = map(bytes.split, Path(tokenizer_path(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode


@cache
def counter(name):
    return load_piece_counter(tokenizer_path(name))


@pytest.mark.parametrize("name", RANK_FILES)
def test_rank_file_round_trips_concatenated_vocabulary(name):
    vocabulary = load_vocabulary(tokenizer_path(name))
    encoder = bpe.Encoder(vocabulary)
    decoder = bpe.Decoder(vocabulary)
    shuffled_tokens = random.Random(5).sample(
        vocabulary.spellings, len(vocabulary.spellings)
    )
    text = b"".join(shuffled_tokens).decode(errors="ignore") + "<|endoftext|>"
    for variant in (text, text.replace(" ", "")):
        ids = encoder.encode(variant.encode())
        assert (ids.tolist(), decoder.decode(ids)) == (library(name)(variant), variant)


@pytest.mark.parametrize("name", OTHER_FILES)
@settings(max_examples=400, deadline=None, database=None)
@given(text=st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_counts_per_pre_token_sum_to_total_token_count(name, text):
    pre_tokenize, count_pieces = counter(name)
    assert sum(map(count_pieces, pre_tokenize(text.encode()))) == len(
        library(name)(text)
    )


@pytest.mark.parametrize("name", OTHER_FILES)
def test_document_token_counts_match_reference(spark, small, name):
    texts = [
        *EDGE_CASE_TEXTS,
        "".join(FRAGMENTS),
        *(row["text"] for row in load_rows(small)),
    ]
    counts = count_tokens(
        make_documents(spark, texts), tokenizer_path(name), n_common=500
    )
    expected = [
        (doc_id, len(library(name)(text or ""))) for doc_id, text in enumerate(texts)
    ]
    assert_rows(counts.select("doc_id", "n_tokens"), expected)


@pytest.mark.parametrize("first_byte, merged", [(1, b"ab"), (0, b"abc")])
def test_rejects_rank_file_with_missing_byte_or_merge(tmp_path, first_byte, merged):
    tokens = [*(bytes([byte]) for byte in range(first_byte, 256)), merged]
    lines = (
        b"%s %d\n" % (base64.b64encode(token), rank)
        for rank, token in enumerate(tokens)
    )
    (tmp_path / "broken.tiktoken").write_bytes(b"".join(lines))
    with pytest.raises(ValueError):
        load_vocabulary(str(tmp_path / "broken.tiktoken"))


@pytest.mark.parametrize(
    "pre_tokenizer, added",
    [
        (None, []),
        (pre_tokenizers.Metaspace(prepend_scheme="first"), []),
        (pre_tokenizers.Whitespace(), [AddedToken("<mask>", lstrip=True)]),
    ],
)
def test_rejects_position_dependent_tokenizer(tmp_path, pre_tokenizer, added):
    tokenizer = Tokenizer(models.BPE({"a": 0}, []))
    tokenizer.pre_tokenizer = pre_tokenizer
    tokenizer.add_special_tokens(added)
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    with pytest.raises(ValueError, match="wherever it stands"):
        load_piece_counter(str(tmp_path / "tokenizer.json"))
