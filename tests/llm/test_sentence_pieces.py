"""Compare encoding and decoding with the SentencePiece library. All text is synthetic."""

import hashlib
import os
import time

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from evenhand.llm import jobs, sentence_pieces
from evenhand.llm.piece_model import DEFAULT_FILE, load_piece_model
from evenhand.llm.sentence_pieces import PieceDecoder, PieceEncoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    collect_sorted,
    get_physical_plan,
    make_random_text,
    load_rows,
    with_conflicting_columns,
)

REFERENCE_TOKENIZER = SentencePieceProcessor(
    model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
)
MODEL = load_piece_model()
ENCODER = PieceEncoder(MODEL)
DECODER = PieceDecoder(MODEL)

FRAGMENTS = [
    " ",
    "  ",
    "▁",
    "\n",
    "\r",
    "\t",
    "\0",
    "<s>",
    "</s>",
    "<unk>",
    "<0x41>",
    "😀",
    "𐍈",
]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS)
    | st.sampled_from(sorted(MODEL.ids))
    | st.text(max_size=3)
).map("".join)

USER_DEFINED = ["<|user|>", "<|user|>▁says", "<|", "Ｆｕ"]
UNNORMALIZED_TEXTS = ["Ｆｕｌｌ ﬁ", "e\u0301"]


def write_modified_model(tmp_path, change) -> str:
    model = ModelProto.FromString(REFERENCE_TOKENIZER.serialized_model_proto())
    change(model)
    path = tmp_path / "altered.model"
    path.write_bytes(model.SerializeToString())
    return str(path)


@settings(max_examples=1500, deadline=None, database=None)
@given(TEXTS)
def test_encode_matches_reference(text):
    assert ENCODER.encode(text.encode()).tolist() == REFERENCE_TOKENIZER.encode(text)


@settings(max_examples=1000, deadline=None, database=None)
@example([197, 1, 131])
@given(
    st.lists(
        st.integers(0, 275)
        | st.integers(0, 31_999)
        | st.sampled_from([0, 1, 2, 28_705])
    )
)
def test_decode_matches_reference(ids):
    assert DECODER.decode(np.array(ids, np.intc)) == (
        REFERENCE_TOKENIZER.decode(ids) or ""
    )


def test_encode_matches_reference_for_all_pieces_and_tied_scores():
    runs = [
        (c * n).join(affixes)
        for c in " -=a"
        for n in range(70)
        for affixes in ("ab", "\n.")
    ]
    for text in [*MODEL.ids, *runs]:
        assert ENCODER.encode(text.encode()).tolist() == REFERENCE_TOKENIZER.encode(
            text
        )


def test_replaces_invalid_utf8_bytes_individually():
    # Deliberately corrupted text.
    for data in (b"a\xff\xfeb", b"\xe2\x96", b"x\xed\xa0\x80 \xf0\x9f\x98y"):
        assert ENCODER.encode(data).tolist() == REFERENCE_TOKENIZER.encode(data)


def test_encodes_very_long_word_in_linear_time():
    text = make_random_text(1, 60_000).replace(" ", "") + " " * 100_000 + "ab" * 100_000
    start_time = time.perf_counter()
    assert ENCODER.encode(text.encode()).tolist() == REFERENCE_TOKENIZER.encode(text)
    assert time.perf_counter() - start_time < 30


def test_full_segment_cache_does_not_change_ids(monkeypatch):
    monkeypatch.setattr(sentence_pieces, "REMEMBERED_SEGMENTS", 8)
    text = make_random_text(2, 500, vocabulary=40)
    assert ENCODER.encode(text.encode()).tolist() == REFERENCE_TOKENIZER.encode(text)


def test_supports_scores_out_of_merge_order(tmp_path):
    def scramble_scores(model):
        model.normalizer_spec.add_dummy_prefix = False
        for piece_id, entry in enumerate(model.pieces):
            entry.score = -(piece_id * 7 % 11)
            if entry.piece == "e":
                entry.piece = "e▁t"

    path = write_modified_model(tmp_path, scramble_scores)
    model = load_piece_model(path)
    reference = SentencePieceProcessor(model_file=path)
    text = (
        " the  theatre there "
        + " ".join(list(MODEL.ids)[::7])
        + "".join(list(MODEL.ids)[::5])
    )
    ids = PieceEncoder(model).encode(text.encode())
    assert ids.tolist() == reference.encode(text)
    assert PieceDecoder(model).decode(ids) == reference.decode(ids.tolist())


def with_user_defined_pieces(model):
    for piece in USER_DEFINED:
        model.pieces.add(piece=piece, type=ModelProto.SentencePiece.USER_DEFINED)
    for piece in ("▁▁", "ing", "7"):
        model.pieces[REFERENCE_TOKENIZER.piece_to_id(piece)].type = (
            ModelProto.SentencePiece.USER_DEFINED
        )


def without_byte_fallback(model):
    model.trainer_spec.byte_fallback = False
    del model.pieces[MODEL.byte_ids[0] : MODEL.byte_ids[-1] + 1]


def with_trimmed_spaces(model):
    model.normalizer_spec.remove_extra_whitespaces = True


def with_trailing_spaces(model):
    model.trainer_spec.treat_whitespace_as_suffix = True
    for entry in model.pieces:
        entry.piece = entry.piece.lstrip("▁").ljust(len(entry.piece), "▁")


def with_folded_characters(model):
    serialized_normalizer = SentencePieceNormalizer(
        rule_name="nmt_nfkc_cf"
    ).serialized_model_proto()
    charsmap = ModelProto.FromString(
        serialized_normalizer
    ).normalizer_spec.precompiled_charsmap
    model.normalizer_spec.precompiled_charsmap = charsmap


def with_several_changes(model):
    model.normalizer_spec.add_dummy_prefix = False
    with_user_defined_pieces(model)
    without_byte_fallback(model)
    with_trimmed_spaces(model)
    with_folded_characters(model)


@pytest.mark.parametrize(
    "change",
    [
        with_user_defined_pieces,
        without_byte_fallback,
        with_trimmed_spaces,
        with_trailing_spaces,
        with_folded_characters,
        with_several_changes,
    ],
)
def test_bpe_model_variants_match_reference(tmp_path, change):
    path = write_modified_model(tmp_path, change)
    model = load_piece_model(path)
    reference = SentencePieceProcessor(model_file=path)
    encoder = PieceEncoder(model, add_eos=True)
    decoder = PieceDecoder(model)
    special_ids = [0, 1, 2, reference.piece_to_id("▁"), *model.fixed_ids.values()]

    @settings(max_examples=400, deadline=None, database=None)
    @given(
        st.lists(
            TEXTS | st.sampled_from([*USER_DEFINED, *UNNORMALIZED_TEXTS]), max_size=6
        ).map("".join),
        st.lists(st.sampled_from(special_ids) | st.integers(0, len(reference) - 1)),
    )
    def assert_matches_reference(text, ids):
        assert encoder.encode(text.encode()).tolist() == reference.encode(
            text, add_eos=True
        )
        assert decoder.decode(np.array(ids, np.intc)) == (reference.decode(ids) or "")

    assert_matches_reference()


def test_executors_use_custom_model_with_normalization(spark, tmp_path):
    path = write_modified_model(tmp_path, with_several_changes)
    reference = SentencePieceProcessor(model_file=path)
    texts = [*EDGE_CASE_TEXTS, " Ａ  <|user|>𐍈𐍈"]
    result = sentence_pieces.round_trip(make_documents(spark, texts), path)
    for row, text in zip(collect_sorted(result), texts, strict=True):
        assert row.token_ids == reference.encode(text or "")
        assert row.decoded == (reference.decode(row.token_ids) or "")


def test_rejects_non_bpe_model(tmp_path):
    path = write_modified_model(
        tmp_path, lambda model: setattr(model.trainer_spec, "model_type", 1)
    )
    with pytest.raises(ValueError, match="not of the BPE type"):
        load_piece_model(path)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    texts = [*EDGE_CASE_TEXTS, make_random_text(3, 200_000)]
    docs = with_conflicting_columns(
        make_documents(spark, texts), "token_ids decoded record"
    )
    two_step_result = sentence_pieces.decode(sentence_pieces.encode(docs, add_bos=True))
    for result in (two_step_result, sentence_pieces.round_trip(docs, add_bos=True)):
        assert result.columns == docs.columns
        for row, text in zip(collect_sorted(result), texts, strict=True):
            assert row.token_ids == REFERENCE_TOKENIZER.encode(text or "", add_bos=True)
            assert (row.decoded, row.record) == (
                REFERENCE_TOKENIZER.decode(row.token_ids),
                "decoy",
            )


def test_decode_skips_null_and_unknown_ids(spark):
    valid_ids = REFERENCE_TOKENIZER.encode("two words")
    rows = [(0, None), (1, []), (2, [-1, None, *valid_ids, 32_000])]
    decoded = sentence_pieces.decode(
        make_df(spark, rows, "doc_id long, token_ids array<int>")
    )
    assert [row.decoded for row in collect_sorted(decoded)] == ["", "", "two words"]


def test_empty_input_returns_no_rows(spark):
    assert sentence_pieces.round_trip(make_documents(spark, [])).collect() == []


def test_job_matches_reference_without_shuffle(spark, medium):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for doc in load_rows(medium):
        ids = REFERENCE_TOKENIZER.encode(doc["text"] or "", add_eos=True)
        serialized_ids = " ".join(map(str, ids))
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                digest(serialized_ids),
                digest(REFERENCE_TOKENIZER.decode(ids)),
            )
        )
    result = jobs.piece_round_trip(spark, medium)
    assert "Exchange" not in get_physical_plan(result)
    assert list(map(tuple, collect_sorted(result))) == sorted(expected)
