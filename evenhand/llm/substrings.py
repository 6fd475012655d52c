"""Exact substring deduplication across documents, using one FM-index per shard.

Querying every shard with every document would take quadratic time, so text is partitioned by
content, such that identical word windows are co-located:

1. Each window's *route* (its partition key) is the minimum hash of the short n-grams inside it.
   Consecutive windows with the same route form a *passage*. A route that occurs in only one
   document cannot contain a duplicate.
2. Passages with shared routes are shuffled to their route's shard. The shard indexes them, computes
   each one's matching statistics, and emits the matches that are at least one window long.
3. A route too large for one shard is salted across several. Its unmatched windows are retried in
   another pass, each keyed by its own hash, until no route is too large.

Hashes are only used for partitioning. Matches are found by comparing words, so the result is exact.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from evenhand.functions.expressions import unique_column_name
from evenhand.llm.batches import iter_slices
from evenhand.llm.expressions import quoted_col, text_or_empty, with_struct_fields
from evenhand.llm.fm_index import FMIndex, Passages
from evenhand.operators.sizing import lookup_join, get_shuffle_partitions
from evenhand.sources.storage import scratch_table

# Approximate maximum fraction of a shard's words that a single route may contribute.
ROUTE_SHARE = 1 / 16

# Run one task per shard, capped at this multiple of the shuffle partition count.
MAX_WAVES = 8

# Odd multiplier of the rolling hash that combines word hashes into an n-gram hash.
ROLLING_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

LOADS_SCHEMA = pa.schema(
    {"route": pa.int64(), "id": pa.int64(), "words": pa.int64(), "common": pa.bool_()}
)
# ``version`` distinguishes texts that share an id; ``starts`` lists a passage's start offsets.
OCCURRENCE_FIELDS = {
    "id": pa.int64(),
    "version": pa.int32(),
    "starts": pa.list_(pa.int32()),
}
PASSAGES_SCHEMA = pa.schema(
    {"route": pa.int64(), **OCCURRENCE_FIELDS, "text": pa.binary()}
)
MATCHES_SCHEMA = pa.schema(
    {
        **OCCURRENCE_FIELDS,
        "offset": pa.int32(),
        "length": pa.int32(),
        "open": pa.binary(),
    }
)
DEDUPED_TEXT_SCHEMA = pa.schema(
    {
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
        "kept_text": pa.binary(),
    }
)


def remove_repeats(
    docs: DataFrame,
    window: int = 13,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_words: int = 2**19,
) -> DataFrame:
    """Remove every span of ``window`` words that also occurs in a document with a smaller id.

    Adds ``n_words``, ``n_removed``, ``removed`` (disjoint word intervals, zero-based, end
    exclusive) and ``kept_text`` (the remaining words, joined by single spaces). Existing columns
    with these names are replaced, and others pass through. Duplicates are detected in the original
    input, not in the text left after removal.

    Null text has no words. Ids must be integers. A document is never matched against itself or
    another row with the same id, so duplicate rows get identical results. Rows with a null id are
    excluded from matching. Empty input produces empty output.

    Args:
        shard_words: Number of words per index. Bounds memory use and does not affect the result.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    text = text_or_empty(text_col)
    doc_id = quoted_col(id_col).cast("long")
    texts = docs.select(
        doc_id.alias("id"),
        F.hash(text).alias("version"),
        text.cast("binary").alias("text"),
    )
    intervals = _repeated_intervals(texts.where("id IS NOT NULL"), window, shard_words)

    join_key = unique_column_name("key", docs)
    intervals_col = unique_column_name("cuts", docs)
    intervals_agg = F.collect_list(F.struct("version", "start", "end")).alias(
        intervals_col
    )
    doc_intervals = intervals.groupBy(F.col("id").alias(join_key)).agg(intervals_agg)
    joined = docs.join(doc_intervals, doc_id == F.col(join_key), "left")
    remove_udf = F.arrow_udf(
        _remove_intervals_in_batches, from_arrow_schema(DEDUPED_TEXT_SCHEMA)
    )
    deduped = remove_udf(
        text.cast("binary"), F.hash(text), F.coalesce(intervals_col, F.array())
    )
    result = with_struct_fields(joined, deduped).drop(join_key, intervals_col)
    return result.withColumn("kept_text", F.col("kept_text").cast("string"))


def _repeated_intervals(texts: DataFrame, window: int, shard_words: int) -> DataFrame:
    """Return ``(id, version, start, end)`` intervals covering all duplicates; they may overlap."""
    loads = scratch_table(_shared_routes(texts, window))
    routes = loads.groupBy("id").agg(F.collect_list("route").alias("routes"))
    extract = partial(_passages_on_routes, window=window)
    passages = texts.join(routes, "id").mapInArrow(
        extract, from_arrow_schema(PASSAGES_SCHEMA)
    )
    matched = []
    while True:
        results = scratch_table(_search_passages(passages, loads, window, shard_words))
        occurrences = results.withColumn("start", F.explode("starts"))
        occurrences = occurrences.withColumn("start", F.col("start") + F.col("offset"))
        matched.append(occurrences.where("open IS NULL"))
        unresolved = occurrences.where("open IS NOT NULL")
        if unresolved.isEmpty():
            intervals = reduce(DataFrame.union, matched)
            return intervals.selectExpr(
                "id", "version", "start", "start + length AS end"
            )
        windows = unresolved.groupBy("id", "version", F.col("open").alias("text"))
        passages = windows.agg(F.collect_set("start").alias("starts"))
        passages = scratch_table(passages.withColumn("route", F.xxhash64("text")))
        loads = passages.select("route", "id", F.lit(window).alias("words")).distinct()


def _shared_routes(texts: DataFrame, window: int) -> DataFrame:
    """Return ``(route, id, words)``: per-document word counts for routes found in multiple rows.

    Two rows are enough to show that a route is shared. Each task flags any further rows as
    ``common``, and those are partitioned by id, so a hot route does not overload one reducer.
    """
    loads = texts.mapInArrow(
        partial(_route_loads, window=window), from_arrow_schema(LOADS_SCHEMA)
    )
    route_window = Window.partitionBy("route", F.when(F.col("common"), F.col("id")))
    counted = loads.withColumn("n", F.count("*").over(route_window))
    return counted.where("common OR n > 1").select("route", "id", "words")


def _search_passages(
    passages: DataFrame, loads: DataFrame, window: int, shard_words: int
) -> DataFrame:
    """Partition passages into bounded-size shards, salting skewed routes, and search each shard."""
    max_route_words = max(shard_words * ROUTE_SHARE, 4 * window)
    n_salts = F.ceil(F.sum("words") / max_route_words).alias("salts")
    skewed_routes = loads.groupBy("route").agg(n_salts).where("salts > 1")
    n_shards = math.ceil((loads.agg(F.sum("words")).first()[0] or 0) / shard_words)
    n_shards = max(n_shards, 2 * get_shuffle_partitions(passages.sparkSession))

    salt = F.pmod(F.xxhash64("id"), F.col("salts"))
    sharded = lookup_join(passages, skewed_routes, ["route"], "left").select(
        F.pmod(F.xxhash64("route", salt), F.lit(n_shards)).cast("int").alias("shard"),
        F.col("salts").isNotNull().alias("salted"),
        *OCCURRENCE_FIELDS,
        "text",
    )

    def search(shard: pa.Table) -> pa.Table:
        return _search_shard(shard.combine_chunks(), window)

    # Hash partitioning would give a few tasks several times their share of these large groups.
    n_tasks = min(n_shards, MAX_WAVES * get_shuffle_partitions(passages.sparkSession))
    shards = sharded.repartitionById(n_tasks, "shard").groupBy("shard")
    return shards.applyInArrow(search, from_arrow_schema(MATCHES_SCHEMA))


def _split_passages(
    words: list[bytes], window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each passage's route, start and end. Every window belongs to exactly one passage."""
    n_windows = len(words) - window + 1
    ngram_size = max(window // 2, 1)
    if n_windows < 1:
        return (np.empty(0, np.int64),) * 3
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    shifted = (
        hashes[shift : len(words) - ngram_size + 1 + shift]
        for shift in range(ngram_size)
    )
    ngram_hashes = reduce(lambda acc, x: acc * ROLLING_HASH_BASE + x, shifted).view(
        np.int64
    )
    ngrams_per_window = window - ngram_size + 1
    routes = reduce(
        np.minimum, (ngram_hashes[i : i + n_windows] for i in range(ngrams_per_window))
    )

    # Only repetitive text keeps the same route for more than ``ngrams_per_window`` windows.
    positions = np.arange(n_windows)
    boundaries = np.concatenate([[0], positions[1:] * (routes[1:] != routes[:-1])])
    starts = np.flatnonzero(
        (positions - np.maximum.accumulate(boundaries)) % ngrams_per_window == 0
    )
    return routes[starts], starts, np.append(starts[1:], n_windows) + window - 1


def _route_loads(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield word counts per route and document.

    The ``common`` flag carries over between slices, so a hot route has two unflagged rows per task.
    """
    common_routes = np.empty(0, np.int64)
    for batch in batches:
        for chunk in iter_slices(batch["text"]):
            splits = [
                _split_passages(text.split(), window)
                for text in batch["text"][chunk].to_pylist()
            ]
            routes, starts, ends = map(np.concatenate, zip(*splits))
            ids = np.repeat(
                batch["id"][chunk].to_numpy(), [len(split[0]) for split in splits]
            )
            order = np.argsort(routes, kind="stable")
            routes = routes[order]
            ids = ids[order]
            sizes = (ends - starts)[order]

            is_first = np.ones(len(routes), bool)
            is_first[1:] = (routes[1:] != routes[:-1]) | (ids[1:] != ids[:-1])
            first_idx = np.flatnonzero(is_first)
            routes = routes[first_idx]
            ids = ids[first_idx]
            n_words = np.add.reduceat(sizes, first_idx)
            is_common = np.isin(routes, common_routes)
            is_common[2:] |= routes[2:] == routes[:-2]
            common_routes = np.unique(routes[is_common])
            yield pa.record_batch(
                [routes, ids, n_words, is_common], schema=LOADS_SCHEMA
            )


def _passages_on_routes(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield each document's distinct passages that have a shared route."""
    for batch in batches:
        for chunk in iter_slices(batch["text"]):
            rows_by_doc = {}
            for row in batch[chunk].to_pylist():
                words, shared_routes = row["text"].split(), set(row["routes"])
                doc_key, passage_starts = (row["id"], row["version"]), defaultdict(list)
                splits = (values.tolist() for values in _split_passages(words, window))
                for route, start, end in zip(*splits):
                    if route in shared_routes:
                        passage_starts[route, b" ".join(words[start:end])].append(start)
                rows_by_doc[doc_key] = [
                    (route, *doc_key, starts, text)
                    for (route, text), starts in passage_starts.items()
                ]
            rows = list(chain.from_iterable(rows_by_doc.values()))
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, pa.struct(PASSAGES_SCHEMA))
            )


def _search_shard(shard: pa.Table, window: int) -> pa.Table:
    """Return a shard's matched intervals, plus its unresolved windows in the ``open`` column."""
    texts = shard["text"].chunk(0).dictionary_encode()
    words = pc.split_pattern(texts.dictionary, b" ")
    symbols = words.values.dictionary_encode().indices.to_numpy() + 1
    bounds = words.offsets.to_numpy().astype(np.int64)
    text_idx = texts.indices.to_numpy()
    doc_ranks = np.unique(shard["id"].to_numpy(), return_inverse=True)[1]
    doc_ranks = doc_ranks.astype(np.min_scalar_type(len(doc_ranks)))
    min_doc_ranks = np.full(len(words), len(doc_ranks), doc_ranks.dtype)
    np.minimum.at(min_doc_ranks, text_idx, doc_ranks)

    index = FMIndex(Passages(symbols, bounds[:-1], bounds[1:], min_doc_ranks))
    # All copies of a passage after the first have the same statistics, so query only one of them.
    dedup_keys = 2 * text_idx + (doc_ranks > min_doc_ranks[text_idx])
    _, query_idx, inverse_idx = np.unique(
        dedup_keys, return_index=True, return_inverse=True
    )
    starts = bounds[text_idx]
    ends = bounds[text_idx + 1]
    queries = Passages(
        symbols, starts[query_idx], ends[query_idx], doc_ranks[query_idx]
    )
    lengths = index.matching_statistics(queries, window)[inverse_idx]

    def build_results(
        rows: np.ndarray, offsets: np.ndarray, unresolved: pa.Array
    ) -> pa.Table:
        occurrences = shard.select(list(OCCURRENCE_FIELDS)).take(rows).columns
        columns = [*occurrences, offsets, lengths[rows, offsets], unresolved]
        return pa.table(columns, MATCHES_SCHEMA.names).cast(MATCHES_SCHEMA)

    # Skip a match that is one word shorter than the previous match, as it is only a suffix of it.
    rows, offsets = np.nonzero((lengths >= window) & (np.diff(lengths, prepend=0) >= 0))
    matched = build_results(rows, offsets, pa.nulls(len(rows)))

    in_bounds = np.arange(lengths.shape[1]) + window <= (ends - starts)[:, None]
    rows, offsets = np.nonzero(
        in_bounds & (lengths < window) & shard["salted"].to_numpy()[:, None]
    )
    window_words = (
        words.values.take(starts[rows] + offsets + k) for k in range(window)
    )
    unresolved = pc.binary_join_element_wise(
        *window_words, pa.scalar(b" ", words.values.type)
    )
    return pa.concat_tables([matched, build_results(rows, offsets, unresolved)])


def _remove_intervals_in_batches(
    batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for texts, versions, cuts in batches:
        for chunk in iter_slices(texts):
            rows = map(
                _remove_intervals,
                texts[chunk].to_pylist(),
                versions[chunk].to_pylist(),
                cuts[chunk],
            )
            yield pa.array(list(rows), pa.struct(DEDUPED_TEXT_SCHEMA))


def _remove_intervals(
    text: bytes, version: int, cuts: pa.ListScalar
) -> tuple[int, int, list, bytes]:
    words = text.split()
    versions, starts, ends = (field.to_numpy() for field in cuts.values.flatten())
    n_starts = np.bincount(starts[versions == version], minlength=len(words) + 1)
    n_ends = np.bincount(ends[versions == version], minlength=len(words) + 1)
    bounds = np.flatnonzero(
        np.diff(np.cumsum(n_starts - n_ends) > 0, prepend=False)
    ).tolist()
    kept_words = []
    for start, end in zip([0, *bounds[1::2]], [*bounds[::2], len(words)]):
        kept_words += words[start:end]
    return (
        len(words),
        len(words) - len(kept_words),
        list(zip(bounds[::2], bounds[1::2])),
        b" ".join(kept_words),
    )
