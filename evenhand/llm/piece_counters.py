"""Pre-tokenization and per-pre-token piece counting for each supported tokenizer format."""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

from tokenizers import Tokenizer

from evenhand.llm.bpe import Encoder
from evenhand.llm.vocabulary import (
    compile_alternation,
    get_default_tokenizer_path,
    is_byte_bpe,
    load_vocabulary,
)

# SentencePiece's whitespace marker. Each pre-token includes its leading spaces.
SPACE = "▁"
SPACED_WORD = re.compile(f"{SPACE}+[^{SPACE}]*")

# Sentinel pre-token for all added tokens. No other text normalises to this value.
ADDED_TOKEN = ""


class PieceCounter(NamedTuple):
    """Token counter for UTF-8 text: sum ``count`` over the pre-tokens returned by ``split``."""

    split: Callable[[bytes], list[str]]
    count: Callable[[str], int]


def load_piece_counter(path: str | None = None) -> PieceCounter:
    """Load a counter from a Hugging Face ``.json``, ``.tiktoken`` or SentencePiece ``.model`` file.

    Raises ``ValueError`` if the tokenization of a pre-token would depend on the surrounding text.
    """
    path = str(path or get_default_tokenizer_path())
    if is_byte_bpe(path):
        return _load_bpe_counter(path)
    return (
        _load_sentencepiece_counter(path)
        if path.endswith(".model")
        else _load_tokenizers_counter(path)
    )


def _load_bpe_counter(path: str) -> PieceCounter:
    vocabulary = load_vocabulary(path)
    encoder = Encoder(vocabulary)
    return PieceCounter(
        vocabulary.pre_tokenizer.split, lambda word: len(encoder.pieces(word))
    )


def _load_sentencepiece_counter(path: str) -> PieceCounter:
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = map(model.id_to_piece, range(model.get_piece_size()))
    if model.normalize("a") != f"{SPACE}a" or any(
        SPACE in p.lstrip(SPACE) for p in pieces
    ):
        raise ValueError(
            "the model must open each text with a space, and keep pieces within words"
        )

    def split(text: bytes) -> list[str]:
        return SPACED_WORD.findall(model.normalize(text.decode(errors="replace")))

    def count(pre_token: str) -> int:
        # The model restores the leading space as its dummy prefix, unless the input is empty.
        return 1 if pre_token == SPACE else len(model.encode(pre_token[1:]))

    return PieceCounter(split, count)


def _load_tokenizers_counter(path: str) -> PieceCounter:
    """Load a counter for any other ``tokenizers`` file, using the library's own pipeline."""
    tokenizer = Tokenizer.from_file(path)
    if not _has_independent_words(tokenizer):
        raise ValueError(
            "the tokenizer must split words, and treat each alike wherever it stands"
        )
    added_token_re = compile_alternation(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )

    def pre_tokenize(segment: str) -> list[str]:
        if tokenizer.normalizer is not None:
            segment = tokenizer.normalizer.normalize_str(segment)
        return [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(segment)]

    def split(text: bytes) -> list[str]:
        pre_tokens = []
        for i, segment in enumerate(
            added_token_re.split(text.decode(errors="replace"))
        ):
            pre_tokens += [ADDED_TOKEN] if i % 2 else pre_tokenize(segment)
        return pre_tokens

    def count(pre_token: str) -> int:
        return (
            1 if pre_token == ADDED_TOKEN else len(tokenizer.model.tokenize(pre_token))
        )

    return PieceCounter(split, count)


def _has_independent_words(tokenizer: Tokenizer) -> bool:
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return not (
        tokenizer.pre_tokenizer is None
        or getattr(tokenizer.model, "dropout", None)
        or '"prepend_scheme":"first"' in tokenizer.to_str()
        or any(
            token.single_word or token.lstrip or token.rstrip for token in added_tokens
        )
        or any(
            token.normalized and tokenizer.normalizer is not None
            for token in added_tokens
        )
    )
