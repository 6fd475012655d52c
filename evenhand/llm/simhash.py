"""Near-duplicate detection using SimHash with pigeonring filtering.

Each 64-bit fingerprint is split into a ring of segments. Two fingerprints within Hamming distance
``d`` differ in at most ``d`` segments, so they share a bucket keyed by some combination of the
rest. Within a bucket, a candidate pair must pass the pigeonring test (Qin and Xiao, 2018) before
its full Hamming distance is computed: the ring must contain a chain of consecutive segments in
which every prefix stays within its proportional share of ``d``. Neither filter has false negatives.

Only distinct fingerprints are compared, and each task returns a spanning forest of its matches
instead of every pair. Large buckets are split into slices, which are compared pairwise in *tiles*.
That would be quadratic for a hot bucket, so its slices are first searched independently, which
connects nearly all of a large near-duplicate cluster. The bucket is then partitioned by ``d + 1``
interleaved bit masks. Any matching pair agrees on at least one mask, while different clusters
rarely do. In each sub-bucket, only fingerprints outside the largest connected component are
compared with the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from evenhand.functions.expressions import unique_column_name
from evenhand.llm.batches import map_texts
from evenhand.llm.components import component_roots
from evenhand.llm.expressions import row_key, text_or_empty
from evenhand.operators.sizing import (
    lookup_join,
    get_shuffle_partitions,
    repartition_by_hash,
)
from evenhand.sources.storage import scratch_table

BITS = 64
SEED = 42

# Larger buckets are split into slices of about this many fingerprints; a tile holds two slices.
SLICE_ROWS = 512

# Buckets with more slices are hot. Their first pass need not find every match, so it uses smaller
# slices.
MAX_SLICES = 16
HOT_BUCKET_SPLITS = 8


@dataclass(frozen=True)
class SimHash:
    """Settings for fingerprinting texts and matching near-duplicates.

    Attributes:
        shingle_words: Number of words per shingle. A shorter text forms a single shingle.
        max_distance: Maximum Hamming distance (inclusive) at which two fingerprints match.
        key_segments: Number of segments per bucket key. Higher values give more buckets per
            fingerprint but fewer collisions; the default gives 35 keys of 27 bits. Does not affect
            results.
        chain_length: Number of segments in a pigeonring chain. Does not affect results.
    """

    shingle_words: int = 4
    max_distance: int = 4
    key_segments: int = 3
    chain_length: int = 4

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.key_segments, self.chain_length) < 1:
            raise ValueError("shingles, keys and chains need a length of at least 1")
        if not 0 <= self.max_distance <= BITS - self.key_segments:
            raise ValueError(
                f"the distance must lie between 0 and {BITS - self.key_segments}"
            )

    def fingerprint(self, text: bytes) -> int:
        """Return the bits set in more than half of the shingle hashes, as a signed integer."""
        words = text.lower().split()
        width = min(self.shingle_words, len(words))
        shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
        votes = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.int32)
        )
        return int(np.packbits(votes > len(hashes) // 2).view(np.int64)[0])

    def segment_masks(self) -> np.ndarray:
        """Return a bit mask for each ring segment."""
        count = self.max_distance + self.key_segments
        bounds = [BITS * segment // count for segment in range(count + 1)]
        return np.array(
            [(1 << end) - (1 << start) for start, end in pairwise(bounds)], np.uint64
        )

    def key_masks(self) -> np.ndarray:
        """Return a bit mask for each combination of segments used as a bucket key."""
        segment_combinations = np.array(
            list(combinations(self.segment_masks(), self.key_segments))
        )
        return np.bitwise_or.reduce(segment_combinations, axis=1)

    def comb_masks(self) -> np.ndarray:
        """Return ``max_distance + 1`` disjoint masks of evenly spaced bits."""
        count = self.max_distance + 1
        masks = [
            sum(1 << bit for bit in range(offset, BITS, count))
            for offset in range(count)
        ]
        return np.array(masks, np.uint64)

    def has_viable_chain(self, differences: np.ndarray) -> np.ndarray:
        """Apply the pigeonring test to the XOR of each fingerprint pair."""
        ring = np.bitwise_count(self.segment_masks()[:, None] & differences)
        chain_distances = np.zeros_like(ring)
        viable = np.ones(ring.shape, bool)
        for length in range(1, min(self.chain_length, len(ring)) + 1):
            chain_distances += np.roll(ring, 1 - length, axis=0)
            viable &= chain_distances <= length * self.max_distance // len(ring)
        return viable.any(axis=0)


def near_duplicate_groups(
    docs: DataFrame,
    simhash: SimHash = SimHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``(id_col, fingerprint, component_id)`` for every row, ignoring other columns.

    ``component_id`` is the smallest id in the row's connected component, including its own. Only
    ASCII letters are lowercased. Null or blank text has fingerprint 0 and is matched as usual.
    Duplicate rows are preserved. Rows with a null id are matched too, but cannot supply the
    component id. Empty input produces empty output.
    """
    return _assign_groups(docs, simhash, id_col, text_col).select(
        F.col("key.id").alias(id_col),
        "fingerprint",
        F.col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    simhash: SimHash = SimHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate group, with all its columns.

    Null ids sort last, and ties are broken by text hash. If several rows share both id and text,
    an arbitrary one is kept.
    """
    key = unique_column_name("key", docs)
    canonical = (
        _assign_groups(docs, simhash, id_col, text_col)
        .select(F.col("first").alias(key))
        .distinct()
    )
    # Match the other side's key type exactly so the join reuses the deduplication shuffle.
    join_key = row_key(id_col, text_col).cast(canonical.schema[key].dataType)
    deduplicated = docs.withColumn(key, join_key).dropDuplicates([key])
    return deduplicated.join(canonical, key, "left_semi").drop(key)


def spanning_edges(fingerprints: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Return ``fingerprint`` pairs that span the connected components of the match graph."""
    distinct = repartition_by_hash(
        fingerprints.select("fingerprint").distinct(), ["fingerprint"]
    )
    keyed = distinct.withColumn("mask", _explode_masks(simhash.key_masks()))
    entries = keyed.selectExpr(
        "xxhash64(mask, fingerprint & mask) AS bucket", "fingerprint"
    )
    bucket_sizes = entries.groupBy("bucket").agg(
        _n_slices(F.count("*")).alias("slices")
    )
    large_buckets = scratch_table(bucket_sizes.filter("slices > 1"))
    n_slices = F.coalesce("slices", F.lit(1))
    is_hot = n_slices > MAX_SLICES
    n_large, n_hot = large_buckets.agg(F.count("*"), F.count_if(is_hot)).first()

    sliced = lookup_join(entries, large_buckets, ["bucket"], "left", n_large)
    slice_id = _assign_slice(
        F.when(is_hot, HOT_BUCKET_SPLITS * n_slices).otherwise(n_slices)
    )
    paired_slices = F.when(is_hot, F.array(slice_id)).otherwise(
        F.sequence(F.lit(0), n_slices - 1)
    )
    edges = _link_tiles(_tiles(sliced, slice_id, paired_slices), simhash)
    if not n_hot:
        return edges
    roots = component_roots(edges)
    hot_entries = scratch_table(
        _with_roots(sliced.filter(is_hot).drop("slices"), roots)
    )
    masked = hot_entries.withColumn("mask", _explode_masks(simhash.comb_masks()))
    sub_buckets = masked.withColumn(
        "bucket", F.expr("xxhash64(bucket, mask, fingerprint & mask)")
    )
    return roots.union(_link_tiles(_outsider_tiles(sub_buckets.drop("mask")), simhash))


def _assign_groups(
    docs: DataFrame, simhash: SimHash, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and its group's canonical key (``first``)."""
    fingerprint = map_texts(text_or_empty(text_col), simhash.fingerprint, "long").alias(
        "fingerprint"
    )
    fingerprints = scratch_table(
        docs.select(row_key(id_col, text_col).alias("key"), fingerprint)
    )
    clustered = _with_roots(
        fingerprints, component_roots(spanning_edges(fingerprints, simhash))
    )

    canonical_key = F.min(F.struct(F.col("key.id").isNull(), "key")).key
    groups = clustered.groupBy("root").agg(
        canonical_key.alias("first"), F.count("*").alias("n")
    )
    groups = scratch_table(groups.filter("n > 1").drop("n"))
    joined = lookup_join(clustered, groups, ["root"], "left", groups.count())
    return joined.withColumn("first", F.coalesce("first", "key"))


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add each fingerprint's component ``root``, defaulting to the fingerprint itself."""
    lookup = roots.toDF("fingerprint", "root")
    joined = lookup_join(df, lookup, ["fingerprint"], "left", roots.count())
    return joined.withColumn("root", F.coalesce("root", "fingerprint"))


def _explode_masks(masks: np.ndarray) -> Column:
    return F.explode(F.lit(masks.view(np.int64).tolist()).cast("array<long>"))


def _n_slices(n_rows: Column) -> Column:
    return F.ceil(n_rows / SLICE_ROWS)


def _assign_slice(n_slices: Column) -> Column:
    """Assign a slice by hash, including the bucket so fingerprints group differently in each."""
    return F.pmod(F.xxhash64("bucket", "fingerprint"), n_slices)


def _tiles(entries: DataFrame, own: Column, paired_slices: Column) -> DataFrame:
    """Return ``(tile, fingerprint, probes)`` for each slice paired with an entry's ``own`` slice.

    The lower-numbered slice is the probe side.
    """
    paired = entries.withColumn("other", F.explode(paired_slices))
    tile = F.xxhash64("bucket", F.least(own, "other"), F.greatest(own, "other"))
    return paired.select(
        tile.alias("tile"), "fingerprint", (own <= F.col("other")).alias("probes")
    )


def _outsider_tiles(entries: DataFrame) -> DataFrame:
    """Build tiles comparing entries outside a bucket's largest component with the whole bucket.

    Slices outside that component are numbered first. Each is paired with itself and every later
    slice.
    """
    components = entries.groupBy("bucket", "root").agg(F.count("*").alias("n"))
    buckets = components.groupBy("bucket").agg(
        F.max(F.struct("n", "root")).root.alias("largest"),
        _n_slices(F.max("n")).alias("inside"),
        _n_slices(F.sum("n") - F.max("n")).alias("outside"),
    )
    n_inside = F.col("inside")
    n_outside = F.col("outside")
    is_outside = F.col("root") != F.col("largest")
    slice_id = F.when(is_outside, _assign_slice(n_outside)).otherwise(
        n_outside + _assign_slice(n_inside)
    )
    n_paired_slices = F.when(is_outside, n_outside + n_inside).otherwise(n_outside)
    joined = lookup_join(entries, buckets.filter(n_outside > 0), ["bucket"])
    return _tiles(joined, slice_id, F.sequence(F.lit(0), n_paired_slices - 1))


def _link_tiles(tiles: DataFrame, simhash: SimHash) -> DataFrame:
    """Match each probe fingerprint against the rest of its ``tile`` and return spanning edges."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in _regroup_by_tile(batches):
            yield pa.record_batch(
                _spanning_forest(*columns, simhash), ["node", "other"]
            )

    partitioned = tiles.repartition(get_shuffle_partitions(tiles.sparkSession), "tile")
    ordered = partitioned.sortWithinPartitions("tile", F.desc("probes"))
    return ordered.mapInArrow(find_edges, "node long, other long")


def _regroup_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Regroup batches sorted by tile so that no tile spans a batch boundary."""
    pending = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [pending, [values.cast(pa.int64()).to_numpy() for values in batch.columns]]
        )
        last_tile_start = np.searchsorted(rows[0], rows[0, -1])
        pending = rows[:, last_tile_start:]
        yield rows[:, :last_tile_start]
    yield pending


def _spanning_forest(
    tiles: np.ndarray, fingerprints: np.ndarray, is_probe: np.ndarray, simhash: SimHash
) -> list[np.ndarray]:
    """Build a spanning forest by comparing each probe row with every later row in its tile."""
    distinct, nodes = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(distinct))
    tile_ends = np.searchsorted(tiles, tiles, side="right")
    rows, offset = np.flatnonzero(is_probe), 1
    while len(rows := rows[rows + offset < tile_ends[rows]]):
        differences = (fingerprints[rows] ^ fingerprints[rows + offset]).view(np.uint64)
        viable = simhash.has_viable_chain(differences)
        matched = rows[viable][
            np.bitwise_count(differences[viable]) <= simhash.max_distance
        ]
        roots = _union_sets(roots, nodes[matched], nodes[matched + offset])
        offset += 1
    children = np.flatnonzero(roots != np.arange(len(roots)))
    return [distinct[children], distinct[roots[children]]]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each pair's sets, compressing paths so every ``roots`` entry points to its root."""
    while not np.array_equal(a := roots[left], b := roots[right]):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
