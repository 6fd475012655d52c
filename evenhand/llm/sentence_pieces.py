"""Backtracking SentencePiece encoder and matching decoder.

The model defines its encoding by BPE merges: start from characters and repeatedly merge the
adjacent pair that forms the highest-scoring piece. Two tokens are *compatible* if running BPE on
their concatenation returns the same two tokens. The first merge to cross a token boundary in a
longer text would also cross it in that pair, so a token sequence is the text's encoding if and only
if all adjacent pairs are compatible. This holds for any scores, including ties, which a merge-rank
table cannot represent.

The encoder therefore picks the longest token compatible with the previous one and backtracks if
there is none. Each prefix has only one valid encoding, so failed positions are recorded in a
bitfield and never revisited, which makes the running time linear in the text length.

Before encoding, the text is normalised if the model requires it, and user-defined pieces such as
chat markers are split out using leftmost-longest matching.

No shuffle is needed. The model is broadcast, as its size depends only on the model file.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Callable, Collection, Iterator
from functools import cached_property, lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenhand.llm.batches import broadcast_with_code, map_texts, iter_slices
from evenhand.llm.expressions import quoted_col, text_or_empty, with_struct_fields
from evenhand.llm.piece_model import SPACE_MARK, PieceModel, load_piece_model

# Per-worker cache limits: token-pair compatibility results, encoded segments and segment length.
CACHED_PAIRS = 2**18
REMEMBERED_SEGMENTS = 2**20
CACHED_LENGTH = 32

# Matches the surrogates that the ``surrogateescape`` handler emits for invalid UTF-8 bytes.
INVALID_BYTE = re.compile(r"[\udc80-\udcff]")


def encode(
    docs: DataFrame,
    model: str | None = None,
    text_col: str = "text",
    add_bos: bool = False,
    add_eos: bool = False,
) -> DataFrame:
    """Add ``token_ids``, matching the ``sentencepiece`` library's output for the ``model`` file.

    Null or empty text yields only the requested BOS and EOS ids. Literal BOS and EOS strings in
    the input are treated as ordinary text. Rows are encoded independently and without truncation,
    so duplicates are preserved and empty input produces empty output. An existing ``token_ids``
    column is replaced; other columns pass through.
    """
    encoder = PieceEncoder(load_piece_model(model), add_bos, add_eos)
    encoder_bc = broadcast_with_code(docs.sparkSession, encoder)
    ids = map_texts(
        text_or_empty(text_col),
        lambda text: encoder_bc.value.encode(text),
        "array<int>",
    )
    return docs.withColumn("token_ids", ids)


def decode(
    docs: DataFrame, model: str | None = None, ids_col: str = "token_ids"
) -> DataFrame:
    """Add ``decoded``, matching the text that the ``sentencepiece`` library decodes from the ids.

    Null and out-of-range ids are skipped, a null array yields an empty string, and each invalid
    UTF-8 byte becomes U+FFFD. Rows are processed independently, as in :func:`encode`. An existing
    ``decoded`` column is replaced; other columns pass through.
    """
    decoder_bc = broadcast_with_code(
        docs.sparkSession, PieceDecoder(load_piece_model(model))
    )

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch):
                non_null_ids = (
                    row.values.drop_null().to_numpy() for row in batch[row_slice]
                )
                yield pa.array(map(decoder_bc.value.decode, non_null_ids), pa.string())

    ids = F.coalesce(quoted_col(ids_col), F.array())
    return docs.withColumn("decoded", F.arrow_udf(decode_batches, "string")(ids))


def round_trip(
    docs: DataFrame,
    model: str | None = None,
    text_col: str = "text",
    add_bos: bool = False,
    add_eos: bool = False,
) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode` in one Python worker instead of two."""
    piece_model = load_piece_model(model)
    codec = PieceEncoder(piece_model, add_bos, add_eos), PieceDecoder(piece_model)
    codec_bc = broadcast_with_code(docs.sparkSession, codec)

    def encode_decode(text: bytes) -> tuple[np.ndarray, str]:
        encoder, decoder = codec_bc.value
        ids = encoder.encode(text)
        return ids, decoder.decode(ids)

    result = map_texts(
        text_or_empty(text_col), encode_decode, "token_ids array<int>, decoded string"
    )
    return with_struct_fields(docs, result)


def merge(text: str, scores: dict[str, float]) -> list[str]:
    """Apply the model's BPE merges. Takes quadratic time, so is only used on one or two tokens."""
    symbols, neg_inf = list(text), -math.inf
    pair_scores = [scores.get(left + right, neg_inf) for left, right in pairwise(text)]
    while pair_scores and (best_score := max(pair_scores)) > neg_inf:
        i = pair_scores.index(best_score)
        symbols[i] += symbols.pop(i + 1)
        del pair_scores[i]
        if i > 0:
            pair_scores[i - 1] = scores.get(symbols[i - 1] + symbols[i], neg_inf)
        if i < len(pair_scores):
            pair_scores[i] = scores.get(symbols[i] + symbols[i + 1], neg_inf)
    return symbols


class PieceEncoder:
    """Encodes text as ids. Its *tokens* are single characters and pieces reachable by merging."""

    def __init__(
        self, model: PieceModel, add_bos: bool = False, add_eos: bool = False
    ) -> None:
        if (add_bos and model.bos_id < 0) or (add_eos and model.eos_id < 0):
            raise ValueError(
                "the model has no id for the beginning or end that is to be marked"
            )
        self._model = model
        self._head = _pack_ids([model.bos_id] if add_bos else [])
        self._tail = _pack_ids([model.eos_id] if add_eos else [])
        self._segments = _segment_pattern(model.ids)
        user_pieces = sorted(model.fixed_ids, key=len, reverse=True)
        self._fixed = (
            re.compile(f"({'|'.join(map(re.escape, user_pieces))})")
            if user_pieces
            else None
        )

        self._alphabet = set(" ".join(model.ids))
        reachable = {
            piece for piece in model.ids if len(merge(piece, model.scores)) == 1
        }
        self._tokens = sorted(reachable | self._alphabet)
        self._sizes = list(map(len, self._tokens))
        self._ids = list(map(self._ids_of_token, self._tokens))

        indices = {token: index for index, token in enumerate(self._tokens)}
        # For each token, the tokens that are its prefixes (including itself), longest first.
        self._choices = [
            tuple(
                indices[token[:n]]
                for n in range(len(token), 0, -1)
                if token[:n] in indices
            )
            for token in self._tokens
        ]
        # Matches ending at a position in the reversed text are the tokens that start there.
        self._matcher = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, index in indices.items():
            self._matcher.add_word(token[::-1], index)
        self._matcher.make_automaton()

    def encode(self, text: bytes) -> np.ndarray:
        """Encode a complete UTF-8 text as token ids."""
        model = self._model
        normalised = self._normalised(text).replace(SPACE_MARK, " ")
        parts = self._fixed.split(normalised) if self._fixed else [normalised]
        parts[::2] = map(self._ids_of_stretch, parts[::2])
        parts[1::2] = (_pack_ids([model.fixed_ids[piece]]) for piece in parts[1::2])
        ids = np.frombuffer(b"".join([self._head, *parts, self._tail]), np.intc)
        if model.byte_ids:
            return ids
        return ids[(ids != model.unk_id) | (np.diff(ids, prepend=-1) != 0)]

    def _normalised(self, text: bytes) -> str:
        if not text:
            return ""
        if self._model.rewrite:
            return _decode_utf8(self._model.rewrite(text))
        return self._model.opening + _decode_utf8(text)

    def _ids_of_stretch(self, text: str) -> bytes:
        return b"".join(map(self._remembered.__getitem__, self._segments.findall(text)))

    @cached_property
    def _remembered(self) -> _SegmentCache:
        return _SegmentCache(self._ids_of_segment)

    @cached_property
    def _compatible(self) -> Callable[[int, int], bool]:
        tokens, scores = self._tokens, self._model.scores

        @lru_cache(CACHED_PAIRS)
        def is_compatible(left: int, right: int) -> bool:
            return merge(tokens[left] + tokens[right], scores) == [
                tokens[left],
                tokens[right],
            ]

        return is_compatible

    def _ids_of_token(self, token: str) -> bytes:
        if token in self._model.ids:
            return _pack_ids([self._model.ids[token]])
        if not self._model.byte_ids:
            return _pack_ids([self._model.unk_id])
        return _pack_ids([self._model.byte_ids[byte] for byte in token.encode()])

    def _ids_of_segment(self, segment: str) -> bytes:
        if segment[0] not in self._alphabet:
            return self._ids_of_token(segment)
        return b"".join(map(self._ids.__getitem__, self._backtrack(segment)))

    def _backtrack(self, segment: str) -> list[int]:
        """Find the unique compatible token sequence. Positions count the remaining characters."""
        # The longest match at each position is reported first, so reverse to keep it in the dict.
        longest_matches = dict(reversed(list(self._matcher.iter(segment[::-1]))))
        sizes = self._sizes
        candidates = self._choices
        is_compatible = self._compatible
        tokens, pos = [], len(segment)
        failed = bytearray(pos // 8 + 1)
        while pos:
            for token in candidates[longest_matches[pos - 1]]:
                next_pos = pos - sizes[token]
                if failed[next_pos >> 3] >> (next_pos & 7) & 1:
                    continue
                if not tokens or is_compatible(tokens[-1], token):
                    tokens.append(token)
                    pos = next_pos
                    break
            else:
                failed[pos >> 3] |= 1 << (pos & 7)
                pos += sizes[tokens.pop()]
        return tokens


class PieceDecoder:
    """Decodes ids to text by gathering their surface forms into a single buffer."""

    def __init__(self, model: PieceModel) -> None:
        self._surfaces = pa.array(model.surfaces, pa.large_binary())
        self._is_mark = np.array([not surface for surface in model.surfaces])
        pieces = model.ids | model.fixed_ids if model.opening or model.trims else {}
        self._openers = {
            piece_id for piece, piece_id in pieces.items() if piece[0] == " "
        }
        # Ids that produce no output at the start of a text.
        self._is_blank = self._is_mark.copy()
        if model.trims and " " in pieces:
            self._is_blank[pieces[" "]] = True

    def decode(self, ids: np.ndarray) -> str:
        """Decode the valid ids and strip the leading space added during encoding."""
        ids = ids[(ids >= 0) & (ids < len(self._surfaces))]
        is_blank = self._is_blank[ids]
        if is_blank.all():
            return ""
        ids = ids[is_blank.argmin() :]
        # Control tokens such as EOS produce no text, but a multi-byte character cannot span one.
        text = "".join(
            map(self._spelled, np.split(ids, np.flatnonzero(self._is_mark[ids])))
        )
        return text[1:] if ids[0] in self._openers else text

    def _spelled(self, ids: np.ndarray) -> str:
        _, _, data_buffer = self._surfaces.take(ids).buffers()
        return _decode_utf8(data_buffer.to_pybytes())


class _SegmentCache(dict):
    """Cache of token ids for short segments.

    When full, it evicts the newest half, since common segments tend to be inserted first.
    """

    def __init__(self, encode_segment: Callable[[str], bytes]) -> None:
        super().__init__()
        self._encode_segment = encode_segment

    def __missing__(self, segment: str) -> bytes:
        ids = self._encode_segment(segment)
        if len(self) >= REMEMBERED_SEGMENTS:
            for _ in range(len(self) // 2):
                self.popitem()
        if len(segment) <= CACHED_LENGTH:
            self[segment] = ids
        return ids


def _segment_pattern(pieces: Collection[str]) -> re.Pattern:
    """Build a regex that splits text into segments that can be encoded independently.

    Text is split only at boundaries that no piece can span. Characters that co-occur in a piece
    belong to the same group, such as a script or punctuation. A segment is a run from one group or
    a single character, plus any leading spaces that its pieces may include.
    """
    bodies = [piece.lstrip(" ") for piece in pieces]
    if any(" " in body for body in bodies):
        bodies = list(pieces)
    char_groups: dict[str, frozenset[str]] = {}
    for body in bodies:
        if len(body) > 1 and not char_groups.get(body[0], frozenset()).issuperset(body):
            group = frozenset(body).union(
                *(char_groups.get(character, ()) for character in body)
            )
            char_groups.update(dict.fromkeys(group, group))

    def to_char_class(characters: Collection[str]) -> str:
        return f"[{''.join(map(re.escape, sorted(characters)))}]"

    runs = [
        f"{to_char_class(group)}+"
        for group in sorted(set(char_groups.values()), key=len)[::-1]
    ]
    single_char = to_char_class(set("".join(bodies)))
    return re.compile(f" *(?:{'|'.join([*runs, single_char])})| +|.", re.DOTALL)


def _pack_ids(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


def _decode_utf8(data: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with U+FFFD as ``sentencepiece`` does."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return INVALID_BYTE.sub("�", data.decode(errors="surrogateescape"))
