"""A compressed FM-index over the passages of one shard, with vectorised batch search.

Based on Ferragina and Manzini, *Opportunistic Data Structures with Applications* (2000), and
Grossi, Gupta and Vitter, *High-Order Entropy-Compressed Text Indexes* (2003).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

SEPARATOR = 0


class Passages(NamedTuple):
    """Passage ``i`` is ``symbols[starts[i]:ends[i]]``, from the document ``owners[i]``.

    Symbols are dense integer ids starting at 1, with no unused values.
    """

    symbols: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray


class BitVector:
    """Packed bit vector with a cumulative popcount per 64-bit word for rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.concatenate([bits, np.zeros(64 - len(bits) % 64, bool)])
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        popcounts = np.bitwise_count(self._words)
        self._ones_before = np.cumsum(popcounts, dtype=np.int64) - popcounts

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        words = positions >> 6
        mask = ~(-1 << (positions & 63))
        return self._ones_before[words] + np.bitwise_count(
            self._words[words] & mask.view("u8")
        )


class WaveletTree:
    """Wavelet tree that stores a sequence in less than its entropy plus two bits per symbol.

    Each node splits its symbol range by frequency rather than at the midpoint, so common symbols
    get short paths. A node's id is the first symbol of its right half, and 0 marks a leaf.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        counts = np.bincount(symbols, minlength=2)
        self.smaller = np.concatenate([[0], np.cumsum(counts)])
        self._offsets = np.zeros(len(counts), np.int64)
        self._children = np.zeros((len(counts), 2), np.int64)

        low, high = np.array([0]), np.array([len(counts)])
        nodes = self._root = self._halve(low, high)
        levels, self.n_bits = [], 0
        while len(nodes):
            sizes = self.smaller[high] - self.smaller[low]
            self._offsets[nodes] = self.n_bits + np.cumsum(sizes) - sizes
            goes_right = symbols >= np.repeat(nodes, sizes)
            levels.append(goes_right)
            self.n_bits += len(symbols)

            low = np.concatenate([low, nodes])
            high = np.concatenate([nodes, high])
            inner = high - low > 1
            children = np.where(inner, self._halve(low, high), 0)
            self._children[nodes] = children.reshape(2, -1).T
            symbols = np.concatenate(
                [symbols.compress(~goes_right), symbols.compress(goes_right)]
            )
            symbols = symbols[np.repeat(inner, self.smaller[high] - self.smaller[low])]
            low = low[inner]
            high = high[inner]
            nodes = children[inner]
        self._bits = BitVector(np.concatenate(levels))
        self._ones_before = self._bits.rank(self._offsets)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``symbols[i]`` before each of ``positions[:, i]``."""
        ranks = np.empty_like(positions)
        active_columns = np.arange(len(symbols))
        nodes = np.repeat(self._root, len(symbols))
        while len(nodes):
            ones = (
                self._bits.rank(self._offsets[nodes] + positions)
                - self._ones_before[nodes]
            )
            goes_right = symbols >= nodes
            positions = np.where(goes_right, ones, positions - ones)
            nodes = self._children.take(2 * nodes + goes_right)
            if not nodes.all():
                leaves = np.flatnonzero(nodes == 0)
                inner = np.flatnonzero(nodes)
                ranks[:, active_columns[leaves]] = positions.take(leaves, axis=1)
                active_columns = active_columns[inner]
                symbols = symbols[inner]
                nodes = nodes[inner]
                positions = positions.take(inner, axis=1)
        return ranks

    def _halve(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the pivot symbol that splits each range most evenly by frequency."""
        doubled_midpoints = self.smaller[:-1] + self.smaller[1:]
        pivots = np.searchsorted(
            doubled_midpoints, self.smaller[low] + self.smaller[high]
        )
        return np.clip(pivots, low + 1, high - 1)


class RangeMinimum:
    """Bottom-up segment tree for range minimum queries."""

    def __init__(self, values: np.ndarray) -> None:
        self._levels = [values]
        while len(values) > 1:
            values = np.minimum(values[:-1:2], values[1::2])
            self._levels.append(values)

    def any_below(
        self, low: np.ndarray, high: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return whether each half-open range contains a value below its limit."""
        found = np.zeros(len(limits), bool)
        rows = np.arange(len(limits))
        for level in self._levels:
            active = np.flatnonzero((low < high) & ~found[rows])
            rows = rows[active]
            low = low[active]
            high = high[active]
            found[rows] = np.minimum(level[low], level[high - 1]) < limits[rows]
            low, high = (low + 1) >> 1, high >> 1
        return found


class FMIndex:
    """Index for checking whether a symbol sequence occurs in a passage of an earlier document.

    Stores the Burrows-Wheeler transform as a wavelet tree, and the document ids in suffix order.
    Neither the passages nor the suffix array are kept. Passages must be contiguous in their buffer.
    """

    def __init__(self, passages: Passages) -> None:
        sizes = passages.ends - passages.starts
        text = np.insert(passages.symbols, passages.ends, SEPARATOR)
        suffix_array = _build_suffix_array(text, depth=sizes.max() + 1)
        self._size = len(text)
        self._transform = WaveletTree(text[suffix_array - 1])
        self._owners = RangeMinimum(np.repeat(passages.owners, sizes + 1)[suffix_array])

    def matching_statistics(self, passages: Passages, threshold: int) -> np.ndarray:
        """Return the longest match length in any earlier document, per passage and start position.

        Lengths of ``threshold`` or more are exact; shorter ones may be underestimated. Each
        backward search step extends every passage's match by one symbol to the left. If a match
        cannot be extended, the search restarts with its end position one symbol earlier.
        """
        sizes = passages.ends - passages.starts
        lengths = np.zeros((len(sizes), sizes.max()), np.int32)
        full_range = np.array([[0], [self._size]])
        rows = np.flatnonzero(sizes >= threshold)
        ends = sizes[rows]
        positions = sizes[rows] - 1
        ranges = full_range.repeat(len(rows), axis=1)
        while len(rows):
            symbols = passages.symbols[passages.starts[rows] + positions]
            ranges = self._transform.smaller[symbols] + self._transform.rank(
                symbols, ranges
            )
            found = self._owners.any_below(*ranges, passages.owners[rows])
            lengths[rows, positions] = np.maximum(
                lengths[rows, positions], found * (ends - positions)
            )

            ends = np.where(found, ends, ends - 1)
            positions = np.where(found, positions, ends) - 1
            active = np.flatnonzero((positions >= 0) & (ends >= threshold))
            ranges = np.where(found, ranges, full_range).take(active, axis=1)
            rows = rows[active]
            ends = ends[active]
            positions = positions[active]
        return lengths


def _build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Sort the suffixes by at least their first ``depth`` symbols, using prefix doubling."""
    ranks, prefix_length = text.astype(np.int64), 1
    while True:
        keys = ranks * len(text) + np.roll(ranks, -prefix_length)
        order = np.argsort(keys)
        prefix_length *= 2
        if prefix_length >= depth:
            return order
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=keys[order[0]]) != 0)
