"""Hierarchical navigable small-world (HNSW) graph for inner-product search within one shard.

Based on Malkov and Yashunin, *Efficient and Robust Approximate Nearest Neighbor Search Using
Hierarchical Navigable Small World Graphs* (2018). Insertions and searches are batched, so each step
is a few vectorized operations. Because shard size is bounded, a new node finds its candidates among
earlier nodes with a matrix product, which is exact and cheaper than a graph traversal.
"""

from __future__ import annotations

import math
from functools import cached_property

import numpy as np

NO_NODE = -1

# Insertions or searches per batch, and the number of nodes a search expands per step.
BATCH_SIZE = 128
STRIDE = 8

# Beam width tuning: the initial width as a multiple of k, and the growth factor per attempt.
INITIAL_BEAM = 3
BEAM_GROWTH = 1.4


class HnswGraph:
    """HNSW graph stored as a flat array: node ``i`` links to ``links[offsets[i]:offsets[i + 1]]``.

    A node has ``2 * degree`` slots for the base layer, followed by ``degree`` for each upper layer
    it belongs to. Nodes are in random order and each layer is a prefix of the layer below, so
    node 0 is the entry point of every search. The last base-layer slots connect all nodes in a
    ring, so every node is reachable with a wide enough beam.
    """

    def __init__(
        self, vectors: np.ndarray, offsets: np.ndarray, links: np.ndarray, degree: int
    ) -> None:
        self.vectors = vectors
        self.offsets = offsets
        self.links = links
        self.degree = degree
        self._top_layer = offsets[1] // degree - 2

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam_width: int) -> HnswGraph:
        """Build a graph from randomly ordered vectors, using ``beam_width`` candidates per node."""
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] >= degree:
            layer_sizes.append(layer_sizes[-1] // degree)
        nodes = np.arange(len(vectors))
        n_layers = sum(nodes < size for size in layer_sizes)
        offsets = np.concatenate([[0], np.cumsum((n_layers + 1) * degree)])
        graph = cls(vectors, offsets, np.full(offsets[-1], NO_NODE, np.int32), degree)
        points = _stereographic_projection(vectors)
        for layer, size in enumerate(layer_sizes):
            links = _link_layer(
                points[:size], degree, beam_width, graph._capacity(layer)
            )
            graph.links[graph._slots(nodes[:size], layer)] = links
        graph.links[graph._slots(nodes, 0)[:, -1]] = np.roll(nodes, -1)
        return graph

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return the top ``beam_width`` hits per query, best first, padded with ``NO_NODE``."""
        scaled_queries = (queries / np.abs(queries).max(axis=1, keepdims=True)).astype(
            np.float32
        )
        entry_points = np.zeros((len(queries), 1), np.int32)
        for layer in range(self._top_layer, 0, -1):
            entry_points = self._explore(scaled_queries, entry_points, layer, STRIDE)
        return self._explore(scaled_queries, entry_points, 0, max(beam_width, STRIDE))[
            :, :beam_width
        ]

    def nearest(self, queries: np.ndarray, k: int, beam_width: int) -> list[np.ndarray]:
        """Return the approximate top ``k`` nodes for each query, rescored in full precision."""
        candidates = self.search(queries, beam_width)
        scores = np.stack(
            [self.vectors[nodes] @ query for nodes, query in zip(candidates, queries)]
        )
        scores[candidates == NO_NODE] = -np.inf
        is_top_k = _top_k_mask(scores, k) & (candidates != NO_NODE)
        return [nodes[mask] for nodes, mask in zip(candidates, is_top_k)]

    def true_nearest(self, queries: np.ndarray, k: int) -> list[np.ndarray]:
        """Return the exact top ``k`` nodes for each query by brute force."""
        return list(map(np.flatnonzero, _top_k_mask(queries @ self.vectors.T, k)))

    def beam_for(self, queries: np.ndarray, k: int, target_recall: float) -> int:
        """Find a beam width that reaches the target recall@k on an evenly spaced query sample."""
        sample = queries[:: math.ceil(len(queries) / BATCH_SIZE)]
        ground_truth = _top_k_mask(sample @ self.vectors.T, k)
        beam_width = INITIAL_BEAM * k
        while beam_width < len(self.vectors):
            hits = np.take_along_axis(
                ground_truth, self.search(sample, beam_width), axis=1
            ).sum(axis=1)
            if np.minimum(hits, k).mean() >= target_recall * k:
                break
            beam_width = math.ceil(beam_width * BEAM_GROWTH)
        return beam_width

    @cached_property
    def _rough_vectors(self) -> np.ndarray:
        """Scaled float32 vectors, which are precise enough for traversal and halve memory reads."""
        return (self.vectors / np.abs(self.vectors).max()).astype(np.float32)

    def _explore(
        self, queries: np.ndarray, entry_points: np.ndarray, layer: int, beam_width: int
    ) -> np.ndarray:
        """Run a best-first beam search on one layer until every node in each beam is expanded."""
        nodes = np.full((len(queries), beam_width), NO_NODE, np.int32)
        scores, frontier_scores = np.full((2, *nodes.shape), -np.inf, np.float32)
        # Each query has its own slice of visited flags, the first of which is for ``NO_NODE``.
        flags_per_query = len(self.vectors) + 1
        visited = np.zeros(len(queries) * flags_per_query, bool)
        visited[::flags_per_query] = True
        rows = np.arange(len(queries))
        candidates = entry_points
        while len(rows):
            candidates = np.sort(candidates, axis=1)
            flag_idx = candidates + (rows * flags_per_query + 1)[:, None]
            is_duplicate = visited.take(flag_idx)
            is_duplicate[:, 1:] |= candidates[:, 1:] == candidates[:, :-1]
            visited[flag_idx] = True
            new_scores = _inner_products(
                self._rough_vectors.take(candidates, axis=0), queries[rows]
            )
            new_scores[is_duplicate], candidates[is_duplicate] = -np.inf, NO_NODE

            all_scores = np.hstack([scores[rows], new_scores])
            top_idx = (
                _top_k_indices(all_scores, beam_width)
                + all_scores.shape[1] * np.arange(len(rows))[:, None]
            )
            scores[rows] = all_scores.take(top_idx)
            nodes[rows] = np.hstack([nodes[rows], candidates]).take(top_idx)
            frontier_scores[rows] = np.hstack([frontier_scores[rows], new_scores]).take(
                top_idx
            )

            rows = rows[frontier_scores[rows].max(axis=1) > -np.inf]
            expand_idx = rows[:, None], _top_k_indices(frontier_scores[rows], STRIDE)
            frontier_scores[expand_idx] = -np.inf
            candidates = self.links.take(
                self._slots(np.maximum(nodes[expand_idx], 0), layer)
            )
            candidates = candidates.reshape(len(rows), STRIDE * self._capacity(layer))
        return np.take_along_axis(nodes, np.argsort(-scores, axis=1), axis=1)

    def _capacity(self, layer: int) -> int:
        return self.degree if layer else 2 * self.degree

    def _slots(self, nodes: np.ndarray, layer: int) -> np.ndarray:
        layer_offset = (layer + 1) * self.degree if layer else 0
        return (
            self.offsets[nodes][..., None]
            + layer_offset
            + np.arange(self._capacity(layer))
        )


def _link_layer(
    points: np.ndarray, degree: int, beam_width: int, capacity: int
) -> np.ndarray:
    """Link each node to earlier nodes, add reverse links, and prune to ``capacity`` per node."""
    batches = np.array_split(
        np.arange(len(points)), math.ceil(len(points) / BATCH_SIZE)
    )
    batch_neighbours = [
        _select_diverse_neighbours(
            points, batch, _nearest_predecessors(points, batch, beam_width), degree
        )
        for batch in batches
    ]
    neighbours = np.vstack(batch_neighbours)
    later = np.nonzero(neighbours != NO_NODE)[0]
    earlier = neighbours[neighbours != NO_NODE]
    sources = np.concatenate([later, earlier])
    targets = np.concatenate([earlier, later])
    targets = np.append(targets[np.argsort(sources, kind="stable")], NO_NODE)
    counts = np.bincount(sources, minlength=len(points))
    offsets = np.cumsum(counts) - counts

    # Group the highest-degree nodes into small batches so that they do not widen every batch.
    links = np.full((len(points), capacity), NO_NODE)
    pending = np.argsort(-counts, kind="stable")
    while len(pending):
        slots = np.arange(max(counts[pending[0]], capacity))
        nodes, pending = np.split(
            pending, [math.ceil(BATCH_SIZE * capacity / len(slots))]
        )
        candidates = targets[
            np.where(slots < counts[nodes, None], offsets[nodes, None] + slots, -1)
        ]
        needs_pruning = len(slots) > capacity
        links[nodes] = (
            _select_diverse_neighbours(points, nodes, candidates, capacity)
            if needs_pruning
            else candidates
        )
    return links


def _nearest_predecessors(points: np.ndarray, nodes: np.ndarray, k: int) -> np.ndarray:
    """Return the ``k`` nearest earlier nodes for each node in a contiguous range."""
    scores = points[nodes] @ points[: nodes[-1] + 1].T
    scores[:, nodes[0] :][nodes[:, None] <= nodes] = -np.inf
    nearest = _top_k_indices(scores, min(k, scores.shape[1]))
    return np.where(nearest < nodes[:, None], nearest, NO_NODE)


def _select_diverse_neighbours(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, k: int
) -> np.ndarray:
    """Select the nearest candidates, preferring those closer to the node than to any selected."""
    candidate_points = points.take(candidates, axis=0)
    rows = np.arange(len(nodes))
    similarity = _inner_products(candidate_points, points[nodes])
    # Similarity lies in [-1, 1], so a penalty of 3 ranks a candidate below all unpenalized ones.
    scores = np.where(candidates == NO_NODE, -np.inf, similarity)
    selected = np.full((len(nodes), k), NO_NODE)
    for slot in range(k):
        best_idx = rows, scores.argmax(axis=1)
        selected[:, slot] = np.where(
            scores[best_idx] > -np.inf, candidates[best_idx], NO_NODE
        )
        scores[best_idx] = -np.inf
        is_redundant = (
            _inner_products(candidate_points, candidate_points[best_idx]) > similarity
        )
        scores = np.where(is_redundant, np.minimum(scores, similarity - 3), scores)
    return selected


def _stereographic_projection(vectors: np.ndarray) -> np.ndarray:
    """Project vectors stereographically onto the unit sphere for neighbour selection.

    With raw inner products, every node in a tight cluster would link to its few highest-norm
    vectors, leaving the rest unreachable. On a sphere the inner product corresponds to a true
    distance, and the highest-norm vectors, where searches converge, cluster around one pole.
    """
    sq_norms = np.square(vectors).sum(axis=1, keepdims=True)
    median_sq_norm = np.median(sq_norms)
    return np.hstack(
        [2 * np.sqrt(median_sq_norm) * vectors, sq_norms - median_sq_norm]
    ) / (sq_norms + median_sq_norm)


def _inner_products(matrices: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute the inner products of each vector with the rows of its corresponding matrix."""
    return (matrices @ vectors[:, :, None])[:, :, 0]


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the top ``k`` scores per row, including ties within rounding error."""
    k = min(k, scores.shape[1])
    kth_score = np.partition(scores, -k)[:, [-k]]
    return scores >= kth_score - 1e-12 * np.abs(kth_score)


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    return np.argpartition(scores, -k, axis=1)[:, -k:]
