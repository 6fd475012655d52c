"""Load a SentencePiece BPE model from a ``.model`` file."""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

DEFAULT_FILE = "piece_bpe_32k.model"

# SentencePiece escapes spaces with this marker, so a literal marker in the input is also a space.
SPACE_MARK = "▁"


@dataclass(frozen=True)
class PieceModel:
    """Vocabulary and settings for encoding and decoding. Pieces are stored with plain spaces.

    Attributes:
        ids, scores: The id and score of each normal piece. Adjacent symbols merge when their
            concatenation is a piece, highest score first, with ties broken by leftmost position.
        fixed_ids: The ids of user-defined pieces, which are never split or merged.
        byte_ids: The 256 byte-fallback ids, used to encode out-of-vocabulary characters. If
            empty, each run of such characters is encoded as a single ``unk_id``.
        surfaces: The decoded bytes for each id.
        opening: The dummy prefix, prepended so that the first word is tokenized like the rest.
        trims: Whether the model strips leading spaces.
        rewrite: The full normalisation function, if the model modifies characters or whitespace.
        bos_id, eos_id: The beginning- and end-of-sequence token ids; negative if undefined.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    fixed_ids: dict[str, int]
    byte_ids: list[int]
    surfaces: list[bytes]
    opening: str
    trims: bool
    rewrite: Callable[[bytes], bytes] | None
    unk_id: int
    bos_id: int
    eos_id: int


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load a model, defaulting to :data:`DEFAULT_FILE` in the ``TOKENIZER_DIR`` directory.

    Raises ``ValueError`` listing the unsupported features if BPE merges alone cannot reproduce it.
    """
    from sentencepiece.sentencepiece_model_pb2 import ModelProto

    model_path = Path(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
    model = ModelProto.FromString(model_path.read_bytes())
    if unsupported := _unsupported_features(model):
        raise ValueError(
            f"{model_path} cannot be used: it {', and '.join(unsupported)}"
        )

    ids = {}
    scores = {}
    fixed_ids = {}
    byte_ids = {}
    surfaces = []
    for piece_id, entry in enumerate(model.pieces):
        piece = entry.piece.replace(SPACE_MARK, " ")
        surface = b""
        if entry.type == entry.NORMAL:
            ids[piece], scores[piece], surface = piece_id, entry.score, piece.encode()
        elif entry.type == entry.USER_DEFINED:
            fixed_ids[piece], surface = piece_id, piece.encode()
        elif entry.type == entry.BYTE:
            byte = int(entry.piece.strip("<>"), 16)
            byte_ids[byte], surface = piece_id, bytes([byte])
        elif entry.type == entry.UNKNOWN:
            surface = model.trainer_spec.unk_surface.encode()
        surfaces.append(surface)
    return PieceModel(
        ids=ids,
        scores=scores,
        fixed_ids=fixed_ids,
        byte_ids=[byte_ids[byte] for byte in sorted(byte_ids)],
        surfaces=surfaces,
        opening=" " if model.normalizer_spec.add_dummy_prefix else "",
        trims=model.normalizer_spec.remove_extra_whitespaces,
        rewrite=(
            _Normaliser(model.SerializeToString())
            if _needs_normalisation(model)
            else None
        ),
        unk_id=model.trainer_spec.unk_id,
        bos_id=model.trainer_spec.bos_id,
        eos_id=model.trainer_spec.eos_id,
    )


class _Normaliser:
    """Normalise text with the model's precompiled character map, using ``sentencepiece``."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self._library = SentencePieceProcessor(model_proto=model)

    def __call__(self, text: bytes) -> bytes:
        return self._library.normalize(text)


def _needs_normalisation(model) -> bool:
    return bool(
        model.normalizer_spec.precompiled_charsmap
        or model.normalizer_spec.remove_extra_whitespaces
        or model.trainer_spec.treat_whitespace_as_suffix
    )


def _unsupported_features(model) -> list[str]:
    checks = {
        "is not of the BPE type": model.trainer_spec.model_type
        != model.trainer_spec.BPE,
        "rewrites decoded text": model.denormalizer_spec.precompiled_charsmap,
        "does not mark its spaces": not model.normalizer_spec.escape_whitespaces,
        "has unused pieces": any(entry.type == entry.UNUSED for entry in model.pieces),
    }
    return [reason for reason, applies in checks.items() if applies]
