"""Load a byte-level BPE vocabulary from a ``tokenizers`` or ``tiktoken`` file."""

from __future__ import annotations

import json
import math
import os
import re
from base64 import b64decode
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from pathlib import Path

from tokenizers.pre_tokenizers import ByteLevel

DEFAULT_FILE = "byte_bpe_50k.json"
N_BYTES = 256
PLANE_SIZE = 0x10000
N_PLANES = 17
NON_BMP_PATTERN = re.compile(r"[\U00010000-\U0010ffff]")

# Vocabulary files map these bytes to themselves, and all others to code points starting at 256.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def get_default_tokenizer_path() -> str:
    """Return the path of the default vocabulary file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


@dataclass(frozen=True)
class PreTokenizer:
    """Splits text into special tokens and the words, numbers and other spans merges cannot cross.

    ``basic`` is equivalent to ``full`` for text within the Basic Multilingual Plane (BMP). Its
    character classes compile to bitmaps, which match several times faster.
    """

    special: re.Pattern
    basic: re.Pattern
    full: re.Pattern

    def split(self, data: bytes) -> list[str]:
        """Split UTF-8 text into pre-tokens that concatenate back to the decoded text."""
        text = data.decode(errors="replace")
        pattern = self.full if NON_BMP_PATTERN.search(text) else self.basic
        pre_tokens = []
        for index, part in enumerate(self.special.split(text)):
            pre_tokens += [part] if index % 2 else pattern.findall(part)
        return pre_tokens


@dataclass(frozen=True)
class Vocabulary:
    """BPE tokens indexed by *rank*: the 256 single bytes, then the result of each merge in order.

    Attributes:
        spellings, ids: The token bytes and the file's token id for each rank.
        merges: The pair of ranks that each merge combines.
        specials: The id of each special token.
    """

    spellings: list[bytes]
    ids: list[int]
    merges: list[tuple[int, int]]
    specials: dict[str, int]
    pre_tokenizer: PreTokenizer


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a ``.json`` or ``.tiktoken`` file. Raise ``ValueError`` unless :func:`is_byte_bpe`.

    A ``.tiktoken`` file contains only ranks. It is loaded with no special tokens and the byte-level
    split pattern, so it must not have been trained with a different pattern.
    """
    path = str(path or get_default_tokenizer_path())
    if not is_byte_bpe(path):
        raise ValueError(
            "only byte-level BPE without normalisation or affixes is supported"
        )
    content = Path(path).read_text("utf-8")
    return (
        _from_merges(json.loads(content))
        if path.endswith(".json")
        else _from_ranks(content)
    )


def is_byte_bpe(path: str) -> bool:
    """Return whether a file defines byte-level BPE without normalisation, affixes or dropout."""
    if not path.endswith(".json"):
        return path.endswith(".tiktoken")
    config = json.loads(Path(path).read_text("utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and not any(model.get(option) for option in model_options)
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    )


def compile_alternation(strings: Iterable[str]) -> re.Pattern:
    """Compile a regex that captures the longest match among ``strings``, or nothing if empty."""
    longest_first = "|".join(map(re.escape, sorted(strings, key=len, reverse=True)))
    return re.compile(f"({longest_first or '(?!)'})")


def _from_merges(config: dict) -> Vocabulary:
    unprintable = [byte for byte in range(N_BYTES) if byte not in PRINTABLE_BYTES]
    alphabet = [
        chr(N_BYTES + unprintable.index(b) if b in unprintable else b)
        for b in range(N_BYTES)
    ]
    ranks = {token: rank for rank, token in enumerate(alphabet)}
    token_bytes = [bytes([byte]) for byte in range(N_BYTES)]
    merges = []
    for merge in config["model"]["merges"]:
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        if left not in ranks or right not in ranks or left + right in ranks:
            raise ValueError("each merge must make a new token out of two earlier ones")
        ranks[left + right] = len(token_bytes)
        merges.append((ranks[left], ranks[right]))
        token_bytes.append(token_bytes[ranks[left]] + token_bytes[ranks[right]])
    ids = [config["model"]["vocab"][token] for token in ranks]
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    return Vocabulary(
        token_bytes, ids, merges, special_tokens, _build_pre_tokenizer(special_tokens)
    )


def _from_ranks(content: str) -> Vocabulary:
    ids = {
        b64decode(token): int(rank)
        for token, rank in map(str.split, content.splitlines())
    }
    token_bytes = [bytes([byte]) for byte in range(N_BYTES)]
    if not ids.keys() >= set(token_bytes):
        raise ValueError("each single byte must be a token")
    token_bytes += sorted((token for token in ids if len(token) > 1), key=ids.get)
    ranks = {token: rank for rank, token in enumerate(token_bytes)}
    merges = [_find_last_merge(token, ranks) for token in token_bytes[N_BYTES:]]
    return Vocabulary(
        token_bytes,
        list(map(ids.get, token_bytes)),
        merges,
        {},
        _build_pre_tokenizer([]),
    )


def _find_last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[int, int]:
    """Return the two ranks that merge into ``token``, by replaying earlier merges on its bytes."""
    parts = [bytes([byte]) for byte in token]
    while len(parts) > 2:
        pair_ranks = [
            ranks.get(left + right, math.inf) for left, right in pairwise(parts)
        ]
        if min(pair_ranks) > ranks[token]:
            raise ValueError("each token must be a merge of two earlier ones")
        index = pair_ranks.index(min(pair_ranks))
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return ranks[parts[0]], ranks[parts[1]]


def _build_pre_tokenizer(special_tokens: Iterable[str]) -> PreTokenizer:
    return PreTokenizer(
        compile_alternation(special_tokens),
        _compile_split_pattern(PLANE_SIZE),
        _compile_split_pattern(N_PLANES * PLANE_SIZE),
    )


def _compile_split_pattern(limit: int) -> re.Pattern:
    """Compile the byte-level split pattern for text whose code points are all below ``limit``."""
    letter, number, space = (
        "".join(
            f"\\U{low:08x}-\\U{high:08x}"
            for low, high in _get_char_class_ranges(sample)
            if high < limit
        )
        for sample in "a1\t"
    )
    return re.compile(
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
        f"|[{space}]+(?![^{space}])|[{space}]+"
    )


@cache
def _get_char_class_ranges(sample: str) -> list[tuple[int, int]]:
    """Return the code point ranges that ``tokenizers`` keeps in one pre-token with ``sample``.

    Regex engines follow different Unicode versions and disagree on thousands of letters. Deriving
    the character classes from the library ensures that the split matches its own.
    """
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    return [
        (low, high)
        for low, high in _get_code_point_ranges()
        if len(split(sample + chr(low))) == 1
    ]


@cache
def _get_code_point_ranges() -> list[tuple[int, int]]:
    """Return all non-surrogate code points as inclusive ranges, each within one character class."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    blocks = [range(0x80, 0xD800), range(0xE000, PLANE_SIZE)]
    blocks += [
        range(plane * PLANE_SIZE, (plane + 1) * PLANE_SIZE)
        for plane in range(1, N_PLANES)
    ]
    ranges = [(code, code) for code in range(0x80)]
    for block in blocks:
        pre_tokens = split("".join(map(chr, block)))
        ranges += [(block[start], block[end - 1]) for _, (start, end) in pre_tokens]
    return ranges
