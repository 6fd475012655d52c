"""Byte-level BPE encoding by backtracking, and decoding from an offset table.

A token sequence is a valid BPE encoding if and only if every adjacent pair is *compatible*:
encoding just the pair's bytes returns the same two tokens. The encoder therefore never applies
merges. It tries tokens from longest to shortest until one is compatible with the previous token,
and backtracks if none is. Each prefix has one valid encoding, so a dead-end position is never
revisited and the running time is linear in the length of the text.

Neither encoding nor decoding shuffles. The vocabulary, whose size is fixed by the tokenizer file,
is broadcast, so each worker reuses it and its caches across tasks.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenhand.llm.batches import broadcast_with_code, map_texts, iter_slices
from evenhand.llm.expressions import quoted_col, text_or_empty, with_struct_fields
from evenhand.llm.vocabulary import N_BYTES, Vocabulary, load_vocabulary

# Per-worker cache limits: pair compatibility results, encoded pre-tokens and pre-token length.
PAIR_TABLE_ENTRIES = 2**17
CACHED_PRE_TOKENS = 2**18
CACHED_LENGTH = 32


def encode(
    docs: DataFrame, tokenizer: str | None = None, text_col: str = "text"
) -> DataFrame:
    """Add ``token_ids``, matching the reference library's output for the ``tokenizer`` file.

    No tokens are inserted, truncated or padded, and a special token's string maps to its id. Null
    or empty text gives an empty array. Each row is encoded independently and in full, so duplicates
    are preserved and empty input gives empty output. Other columns pass through, but an existing
    ``token_ids`` column is replaced.
    """
    encoder = broadcast_with_code(
        docs.sparkSession, Encoder(load_vocabulary(tokenizer))
    )
    ids = map_texts(
        text_or_empty(text_col), lambda text: encoder.value.encode(text), "array<int>"
    )
    return docs.withColumn("token_ids", ids)


def decode(
    docs: DataFrame, tokenizer: str | None = None, ids_col: str = "token_ids"
) -> DataFrame:
    """Add ``decoded``, the text decoded from the token ids, including special tokens.

    Null and unknown ids are skipped, a null array gives an empty string, and invalid UTF-8 becomes
    U+FFFD. Other columns pass through, but an existing ``decoded`` column is replaced.
    """
    decoder = Decoder(load_vocabulary(tokenizer))

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_slices(batch):
                texts = [
                    decoder.decode(row.values.drop_null().to_numpy())
                    for row in batch[chunk]
                ]
                yield pa.array(texts, pa.string())

    ids = F.coalesce(quoted_col(ids_col), F.array())
    return docs.withColumn("decoded", F.arrow_udf(decode_batches, "string")(ids))


def round_trip(
    docs: DataFrame, tokenizer: str | None = None, text_col: str = "text"
) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` in one UDF, using one worker instead of two."""
    vocabulary = load_vocabulary(tokenizer)
    codec = broadcast_with_code(
        docs.sparkSession, (Encoder(vocabulary), Decoder(vocabulary))
    )

    def encode_decode(text: bytes) -> tuple[np.ndarray, str]:
        encoder, decoder = codec.value
        ids = encoder.encode(text)
        return ids, decoder.decode(ids)

    result = map_texts(
        text_or_empty(text_col), encode_decode, "token_ids array<int>, decoded string"
    )
    return with_struct_fields(docs, result)


class Encoder:
    """BPE encoder. Tokens are represented internally by rank; earlier merges have lower ranks."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._split = vocabulary.pre_tokenizer.split
        self._ids = vocabulary.ids
        self._specials = vocabulary.specials
        self._halves = [None] * N_BYTES + vocabulary.merges
        self._merged = {
            pair: rank for rank, pair in enumerate(vocabulary.merges, N_BYTES)
        }
        self._sizes = [len(token_bytes) for token_bytes in vocabulary.spellings]

        ranks = {vocabulary.spellings[rank]: rank for rank in self._reachable_ranks()}
        self._shorter = [
            _longest_prefix_rank(token_bytes, ranks)
            for token_bytes in vocabulary.spellings
        ]
        # Match on reversed input, so matches ending at a byte are the tokens that start there.
        self._matcher = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token_bytes, rank in ranks.items():
            self._matcher.add_word(token_bytes[::-1].decode("latin-1"), rank)
        self._matcher.make_automaton()

    def encode(self, text: bytes) -> np.ndarray:
        """Encode a complete UTF-8 text as token ids."""
        return np.frombuffer(
            b"".join(map(self._known.__getitem__, self._split(text))), np.intc
        )

    def pieces(self, pre_token: str) -> tuple[int, ...]:
        """Encode a single pre-token as token ids."""
        if pre_token in self._specials:
            return (self._specials[pre_token],)
        longest = self._longest_tokens(pre_token.encode())
        sizes = self._sizes
        prefix_ranks = self._shorter
        is_compatible = self._pair_table
        tokens, dead_ends = [], set()
        pos, token = 0, longest[0]
        while True:
            end = pos + sizes[token]
            if end not in dead_ends and (
                not tokens or is_compatible(tokens[-1], token)
            ):
                tokens.append(token)
                if end == len(longest):
                    return tuple(map(self._ids.__getitem__, tokens))
                pos, token = end, longest[end]
                continue
            while prefix_ranks[token] is None:
                dead_ends.add(pos)
                token = tokens.pop()
                pos -= sizes[token]
            token = prefix_ranks[token]

    @cached_property
    def _known(self) -> _PieceCache:
        return _PieceCache(self.pieces)

    @cached_property
    def _pair_table(self) -> Callable[[int, int], bool]:
        """LRU-cached compatibility check. A precomputed table would have billions of entries."""
        return lru_cache(PAIR_TABLE_ENTRIES)(self._compatible)

    def _longest_tokens(self, data: bytes) -> list[int]:
        """Return the longest token starting at each byte. The matcher reports the longest first."""
        longest = []
        for end, token in self._matcher.iter(data[::-1].decode("latin-1")):
            if end == len(longest):
                longest.append(token)
        return longest[::-1]

    def _compatible(self, left: int, right: int, before: float = math.inf) -> bool:
        """Return True if no merge with rank below ``before`` would cross the token boundary.

        Undoes both tokens' merges in reverse order, checking at each step whether the two pieces at
        the boundary would have merged earlier. Merges of equal rank apply left to right.
        """
        while self._merged.get((left, right), math.inf) >= before:
            if max(left, right) < N_BYTES:
                return True
            if left > right:
                before, left = left, self._halves[left][1]
            else:
                before, right = right + 1, self._halves[right][0]
        return False

    def _reachable_ranks(self) -> set[int]:
        """Return the ranks BPE can produce. Earlier merges can make a token unreachable."""
        reachable = set(range(N_BYTES))
        for (left, right), rank in self._merged.items():
            if {left, right} <= reachable and self._compatible(
                left, right, before=rank
            ):
                reachable.add(rank)
        return reachable


class Decoder:
    """BPE decoder backed by a single buffer of all token bytes and an offset table."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        bytes_by_id = dict(zip(vocabulary.ids, vocabulary.spellings))
        bytes_by_id |= {
            token: special.encode() for special, token in vocabulary.specials.items()
        }
        token_bytes = [
            bytes_by_id.get(token, b"") for token in range(max(bytes_by_id) + 1)
        ]
        self._buffer = np.frombuffer(b"".join(token_bytes), np.uint8)
        self._offsets = np.cumsum([0, *map(len, token_bytes)])

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text, skipping unknown ids."""
        ids = ids[(ids >= 0) & (ids < len(self._offsets) - 1)]
        ends = self._offsets[ids + 1]
        sizes = ends - self._offsets[ids]
        shifts = np.repeat(ends - np.cumsum(sizes), sizes)
        return (
            self._buffer[shifts + np.arange(len(shifts))]
            .tobytes()
            .decode(errors="replace")
        )


class _PieceCache(dict):
    """Two-generation cache of packed token ids for recently seen short pre-tokens.

    When the cache fills, its entries move to the old generation. They are evicted unless accessed
    before it fills again.
    """

    def __init__(self, encode_func: Callable[[str], tuple[int, ...]]) -> None:
        super().__init__()
        self._pieces, self._set_aside = encode_func, {}

    def __missing__(self, pre_token: str) -> bytes:
        ids = (
            self._set_aside.pop(pre_token, None)
            or array("i", self._pieces(pre_token)).tobytes()
        )
        if len(self) >= CACHED_PRE_TOKENS:
            self._set_aside = dict(self)
            self.clear()
        if len(pre_token) <= CACHED_LENGTH:
            self[pre_token] = ids
        return ids


def _longest_prefix_rank(token_bytes: bytes, ranks: dict[bytes, int]) -> int | None:
    prefixes = (token_bytes[:size] for size in range(len(token_bytes) - 1, 0, -1))
    return next((ranks[prefix] for prefix in prefixes if prefix in ranks), None)
