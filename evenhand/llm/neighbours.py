"""Approximate nearest neighbour search by inner product, using one HNSW graph per shard.

Every valid row is indexed. Rows are hash-partitioned by id, so shards are balanced regardless of
the vector distribution, and identical vectors in a shard share a node. The index is a materialised
table with one row of flat arrays per shard. Searching never shuffles it: queries are broadcast in
size-bounded blocks, each shard is searched by the task that reads it, and Spark merges the results.

A row is excluded, as both query and candidate, if its id is null or its vector is null, empty, all
zeros or contains a null or non-finite component. Only vectors of the same dimension are compared.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from evenhand.llm.batches import bounded_blocks
from evenhand.llm.expressions import quoted_col
from evenhand.llm.hnsw import BATCH_SIZE, HnswGraph
from evenhand.sources.storage import scratch_table

# CSR layout: node i has row i of the vectors, and the links and ids between offsets i and i + 1.
INDEX_SCHEMA = pa.schema(
    {
        "dimensions": pa.int32(),
        "shard": pa.int32(),
        "degree": pa.int32(),
        "vectors": pa.list_(pa.float64()),
        "link_offsets": pa.list_(pa.int64()),
        "links": pa.list_(pa.int32()),
        "id_offsets": pa.list_(pa.int64()),
        "ids": pa.list_(pa.int64()),
    }
)
QUERIES_SCHEMA = pa.schema({"id": pa.int64(), "vector": pa.list_(pa.float64())})
RESULTS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

# Size limits for a query block, in rows and in total vector components.
BLOCK_ROWS, BLOCK_COMPONENTS = 2**16, 2**22

# Minimum shard size when creating extra shards to use all available cores.
MIN_SHARD_ROWS = 2**10

# A generator returns candidate nodes per query. A strategy builds one for a graph and query block.
CandidateGenerator = Callable[[np.ndarray], list[np.ndarray]]
SearchStrategy = Callable[[HnswGraph, np.ndarray], CandidateGenerator]


def build_index(
    embeddings: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    degree: int = 16,
    beam: int = 48,
    shard_rows: int = 2**14,
) -> DataFrame:
    """Build each shard's graph in a separate task and store it as an :data:`INDEX_SCHEMA` row.

    Rows are deduplicated, other columns are ignored, and an empty input produces an empty index.
    The result is deterministic for a given number of cores.

    Args:
        degree: Number of links created for a new node in each layer. Must be at least 2.
        beam: Number of candidates considered when selecting those links.
        shard_rows: Approximate maximum rows per shard. Each task holds a full shard in memory.
    """
    if degree < 2 or beam < 1:
        raise ValueError(
            "a graph needs a degree of at least 2 and a beam of at least 1"
        )
    n_rows = embeddings.count()
    n_cores = embeddings.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        math.ceil(n_rows / shard_rows), min(n_cores, n_rows // MIN_SHARD_ROWS), 1
    )
    vectors_df = _valid_vectors(embeddings, id_col, vector_col).distinct()
    shard = F.pmod(F.xxhash64("id"), F.lit(n_shards)).cast("int")
    sharded_df = vectors_df.withColumns(
        {"dimensions": F.size("vector"), "shard": shard}
    )

    def build_shard(table: pa.Table) -> pa.Table:
        return _index_shard(table, degree, beam)

    shards = sharded_df.repartitionById(n_shards, "shard").groupBy(
        "shard", "dimensions"
    )
    return scratch_table(
        shards.applyInArrow(build_shard, from_arrow_schema(INDEX_SCHEMA))
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    target_recall: float = 0.95,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours as ``(query_id, rank, vec_id, score)``.

    The required beam width depends on the data, so each shard evaluates a sample of each query
    block against brute-force search and widens its beam until it reaches ``target_recall``.

    Rows with the same id as the query are excluded. Scores are exact double-precision inner
    products, with ties broken by the smaller id. Queries are deduplicated by id, keeping the
    lexicographically smallest vector. Returns no rows if the index or the queries are empty.
    """

    def hnsw_strategy(
        graph: HnswGraph, query_vectors: np.ndarray
    ) -> CandidateGenerator:
        beam = graph.beam_for(query_vectors, k + 1, target_recall)
        return lambda batch: graph.nearest(batch, k + 1, beam)

    return _find_nearest(
        index, _valid_vectors(queries, id_col, vector_col), k, hnsw_strategy
    )


def exact_search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Run an exact version of :func:`search` that scores each query against every vector."""

    def brute_force_strategy(graph: HnswGraph, _: np.ndarray) -> CandidateGenerator:
        return lambda batch: graph.true_nearest(batch, k + 1)

    return _find_nearest(
        index, _valid_vectors(queries, id_col, vector_col), k, brute_force_strategy
    )


def recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of :func:`exact_search` rows in ``results``, or 1 if there are none."""
    hits_df = results.select("query_id", "vec_id", F.lit(1.0).alias("hit"))
    joined_df = ground_truth.join(hits_df, ["query_id", "vec_id"], "left").fillna(
        {"hit": 0.0}
    )
    return joined_df.agg(F.coalesce(F.avg("hit"), F.lit(1.0))).first()[0]


def _valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vector = quoted_col(vector_col).cast("array<double>")
    is_finite = F.forall(vector, lambda component: F.abs(component) < math.inf)
    is_nonzero = F.exists(vector, lambda component: component != 0)
    valid_df = df.where(quoted_col(id_col).isNotNull() & is_finite & is_nonzero)
    return valid_df.select(
        quoted_col(id_col).cast("long").alias("id"), vector.alias("vector")
    )


def _find_nearest(
    index: DataFrame, queries: DataFrame, k: int, strategy: SearchStrategy
) -> DataFrame:
    """Search the index one query block at a time, materialising the top ``k`` rows per query."""
    deduped_df = queries.groupBy("id").agg(F.min("vector").alias("vector"))
    blocks = bounded_blocks(
        deduped_df, lambda row: len(row.vector), BLOCK_ROWS, BLOCK_COMPONENTS
    )
    results = [
        _top_k(index.sparkSession.createDataFrame(RESULTS_SCHEMA.empty_table()), k)
    ]
    for block in blocks:
        query_block = pa.table(list(zip(*block)), QUERIES_SCHEMA)
        results.append(
            scratch_table(_top_k(_search_shards(index, query_block, k, strategy), k))
        )
    return reduce(DataFrame.union, results)


def _search_shards(
    index: DataFrame, block: pa.Table, k: int, strategy: SearchStrategy
) -> DataFrame:
    broadcast_block = index.sparkSession.sparkContext.broadcast(block)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dims = pc.list_value_length(broadcast_block.value["vector"])
        for batch in batches:
            for shard in batch.to_struct_array():
                if len(
                    queries := broadcast_block.value.filter(
                        pc.equal(dims, shard["dimensions"])
                    )
                ):
                    yield from _shard_top_k(shard, queries, k, strategy)

    return index.select(*INDEX_SCHEMA.names).mapInArrow(
        search_partition, from_arrow_schema(RESULTS_SCHEMA)
    )


def _top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked_df = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked_df.where(F.col("rank") <= k)


def _to_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(table.num_rows, -1)
    )


def _index_shard(table: pa.Table, degree: int, beam: int) -> pa.Table:
    unique_vectors, inverse_indices = np.unique(
        _to_matrix(table), axis=0, return_inverse=True
    )
    insertion_order = np.random.default_rng(len(unique_vectors)).permutation(
        len(unique_vectors)
    )
    graph = HnswGraph.build(unique_vectors[insertion_order], degree, beam)

    ids = table["id"].to_numpy()
    nodes = np.argsort(insertion_order)[inverse_indices]
    sort_order = np.lexsort((ids, nodes))
    id_offsets = np.searchsorted(nodes[sort_order], np.arange(len(unique_vectors) + 1))
    flat_arrays = (
        graph.vectors.ravel(),
        graph.offsets,
        graph.links,
        id_offsets,
        ids[sort_order],
    )
    list_arrays = (
        pa.ListArray.from_arrays([0, len(values)], values) for values in flat_arrays
    )
    columns = [table["dimensions"][:1], table["shard"][:1], [degree], *list_arrays]
    return pa.table(columns, INDEX_SCHEMA.names).cast(INDEX_SCHEMA)


def _shard_top_k(
    shard: pa.StructScalar, block: pa.Table, k: int, strategy: SearchStrategy
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` rows per query from the candidate nodes of a single shard."""
    vectors, offsets, links, id_offsets, ids = (
        shard[n].values.to_numpy() for n in INDEX_SCHEMA.names[3:]
    )
    query_ids = block["id"].to_numpy()
    queries = _to_matrix(block)
    graph = HnswGraph(
        vectors.reshape(-1, queries.shape[1]), offsets, links, shard["degree"].as_py()
    )

    def rank_candidates(
        query_id: int, query: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        # Sum sequentially so that identical vectors get identical scores in every shard.
        scores = np.cumsum(graph.vectors[nodes] * query, axis=1)[:, -1]
        # A node's ids are sorted, so only the first k are needed, plus one in case of a self-match.
        positions = id_offsets[nodes][:, None] + np.arange(k + 1)
        in_bounds = positions < id_offsets[nodes + 1][:, None]
        candidate_ids = ids[positions[in_bounds]]
        scores = np.repeat(scores, in_bounds.sum(axis=1))
        order = np.lexsort((candidate_ids, -scores))
        order = order[np.sort(np.unique(candidate_ids[order], return_index=True)[1])]
        top_indices = order[candidate_ids[order] != query_id][:k]
        return (
            np.full(len(top_indices), query_id),
            candidate_ids[top_indices],
            scores[top_indices],
        )

    generate_candidates = strategy(graph, queries[np.argsort(query_ids)])
    for start in range(0, len(queries), BATCH_SIZE):
        batch = queries[start : start + BATCH_SIZE]
        results = map(
            rank_candidates, query_ids[start:], batch, generate_candidates(batch)
        )
        yield pa.record_batch(list(map(np.concatenate, zip(*results))), RESULTS_SCHEMA)
