"""Ranked lexical search: exact integer BM25 using tiled dense matrix multiplication.

A score is the sum over terms of the query's *coefficient* (IDF weight times query term frequency)
times the document's *impact* (saturated term frequency), so scoring many queries against many
documents is a matrix product. Queries are split into tiles that have columns only for their own
terms, which keeps the matrices dense enough for BLAS. Doubles represent integers exactly below
2^53, and tiles are sized so that no partial sum reaches that limit, in any BLAS summation order.

Documents are never shuffled. They are scanned once per query block, and their counts of that
block's terms are written to a scratch table. Each task then emits only its top k for each query.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from evenhand.llm.batches import bounded_blocks, broadcast_with_code, iter_slices
from evenhand.llm.expressions import quoted_col, text_or_empty
from evenhand.sources.storage import scratch_table

# Translation table that lowercases A-Z and replaces non-alphanumeric ASCII with spaces.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

# A tile sums 2^11 products of an impact below 2^20 and a limb below 2^22, so it stays below 2^53.
TILE_TERM_BITS, IMPACT_BITS = 11, 20
LIMB_BITS = 53 - TILE_TERM_BITS - IMPACT_BITS
TILE_QUERIES, TILE_DOCUMENTS = 64, 512

# Query blocks are broadcast, so a block is flushed at this many queries or bytes of query text.
BLOCK_QUERIES, BLOCK_BYTES = 2**15, 2**23

# Number of tasks whose top-k results are combined in each intermediate merge.
MERGED_TASKS = 1024

MATCHES_SCHEMA = "query long, item_id long, doc_id long, score long"


class Bm25(NamedTuple):
    """BM25 parameters as integers: ``k1`` in tenths and ``b`` in percent."""

    k1_tenths: int = 12
    b_percent: int = 25


def search(
    docs: DataFrame,
    items: DataFrame,
    k: int = 20,
    bm25: Bm25 = Bm25(),
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Return each item's top ``k`` documents scoring above 0 as ``(item_id, rank, doc_id, score)``.

    A term is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Let
    ``N`` be the document count, ``L`` the total term count, ``df`` a term's document frequency, and
    ``tf`` its frequency in a document of ``n`` terms. Each occurrence of the term in the item adds
    the following to the score, rounding down::

        floor(1000 ln((2N + 2) / (2df + 1))) * (10^9 tf div (1000 tf + k1_tenths * m))
        where m = 100 - b_percent + b_percent * n * N div L

    Ties are broken by ascending id; ids are integers. Texts are never truncated. A null or empty
    text has no terms: such a document is excluded from ``N``, and such an item produces no rows.
    If either input is empty, so is the result. Duplicate documents are scored separately, and a
    document with a null id counts in the statistics but is not returned. Items are deduplicated
    by id and text, and are ranked even if the id is null. No other columns are read.
    """
    if k < 1 or bm25.k1_tenths < 0 or not 0 <= bm25.b_percent <= 100:
        raise ValueError(
            "k must be positive, k1 not negative, and b from 0 to 100 percent"
        )
    corpus = _select_texts(docs, id_col, text_col)
    queries = _select_texts(items, item_id_col, item_text_col)
    matches = [docs.sparkSession.createDataFrame([], MATCHES_SCHEMA).limit(0)]
    query_offset = 0
    for block in bounded_blocks(
        queries.distinct(), _text_size, BLOCK_QUERIES, BLOCK_BYTES
    ):
        matches.append(_search_block(corpus, block, query_offset, k, bm25))
        query_offset += len(block)
    merge_group = F.floor(F.spark_partition_id() / MERGED_TASKS)
    merged = _top_k(
        reduce(DataFrame.union, matches).withColumn("lot", merge_group), k, "lot"
    )
    return _top_k(merged, k).select("item_id", "rank", "doc_id", "score")


class QueryTile:
    """Coefficients for a small batch of queries, restricted to the terms they contain."""

    def __init__(self, coefficients: Sequence[dict[int, int]]) -> None:
        self.n_queries = len(coefficients)
        entries = [
            (row, *pair)
            for row, query in enumerate(coefficients)
            for pair in query.items()
        ]
        self._rows, terms, self._values = np.array(entries, np.int64).reshape(-1, 3).T
        self._terms, self._columns = np.unique(terms, return_inverse=True)

    def scores(self, impacts: ImpactTile) -> np.ndarray:
        """Compute the exact score matrix, with one row per query and one column per document."""
        total = np.zeros((self.n_queries, len(impacts.doc_ids)), np.int64)
        for start in range(0, len(self._terms), 2**TILE_TERM_BITS):
            terms = self._terms[start : start + 2**TILE_TERM_BITS]
            mask = (self._columns >= start) & (self._columns < start + len(terms))
            coefficients = np.zeros((self.n_queries, len(terms)), np.int64)
            coefficients[self._rows[mask], self._columns[mask] - start] = self._values[
                mask
            ]
            impact_matrix = impacts.dense(terms)
            # A term that a query repeats thousands of times needs more than one limb.
            for shift in range(0, int(coefficients.max()).bit_length(), LIMB_BITS):
                limb = (coefficients >> shift) & (2**LIMB_BITS - 1)
                total += (limb.astype(np.float64) @ impact_matrix).astype(
                    np.int64
                ) << shift
        return total


class ImpactTile:
    """Impacts for a batch of documents, sorted by term to build a dense matrix for any term set."""

    def __init__(self, term_counts: pa.RecordBatch) -> None:
        self.doc_ids = term_counts["id"].to_numpy()
        terms, counts = (
            term_counts[name].flatten().to_numpy() for name in ("terms", "counts")
        )
        order = np.argsort(terms)
        self._terms = terms[order].astype(np.int64)
        counts = counts[order].astype(np.int64)
        sizes = pc.list_value_length(term_counts["terms"]).to_numpy()
        self._docs = np.repeat(np.arange(len(sizes)), sizes)[order]
        damping = term_counts["damping"].to_numpy()[self._docs]
        self._impacts = 10**9 * counts // (1000 * counts + damping)

    def dense(self, terms: np.ndarray) -> np.ndarray:
        """Build the impact matrix for ``terms``: one row per term and one column per document."""
        starts, ends = (
            np.searchsorted(self._terms, terms, side) for side in ("left", "right")
        )
        sizes = ends - starts
        indices = np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
        matrix = np.zeros((len(terms), len(self.doc_ids)))
        rows = np.repeat(np.arange(len(terms)), sizes)
        matrix[rows, self._docs[indices]] = self._impacts[indices]
        return matrix


class TopKAccumulator:
    """Running top ``k`` documents for each query in a tile. A score of 0 marks an empty slot."""

    def __init__(self, n_queries: int, k: int) -> None:
        self.scores, self.doc_ids = np.zeros((2, n_queries, k), np.int64)

    def offer(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        """Merge in a tile. Scores tied with the k-th best stay candidates, since ids break ties."""
        n_queries, k = self.scores.shape
        threshold = np.partition(np.hstack([self.scores, scores]), -k)[:, [-k]]
        rows, columns = np.nonzero(scores >= np.maximum(threshold, 1))
        query = np.concatenate([np.repeat(np.arange(n_queries), k), rows])
        score = np.concatenate([self.scores.ravel(), scores[rows, columns]])
        doc_id = np.concatenate([self.doc_ids.ravel(), doc_ids[columns]])
        order = np.lexsort((doc_id, -score, query))
        top_k = order[
            np.searchsorted(query[order], np.arange(n_queries))[:, None] + np.arange(k)
        ]
        self.scores, self.doc_ids = score[top_k], doc_id[top_k]


def _select_texts(table: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = text_or_empty(text_col).cast("binary")
    return table.select(quoted_col(id_col).cast("long").alias("id"), text.alias("text"))


def _text_size(query: Row) -> int:
    return len(query.text)


def _search_block(
    corpus: DataFrame, block: list[Row], first: int, k: int, bm25: Bm25
) -> DataFrame:
    """Return each task's top ``k`` :data:`MATCHES_SCHEMA` rows per query in a block.

    Queries are numbered from ``first``.
    """
    term_ids: dict[bytes, int] = {}
    query_term_counts = [
        Counter(
            term_ids.setdefault(term, len(term_ids)) for term in _tokenize(query.text)
        )
        for query in block
    ]
    doc_terms = scratch_table(_count_terms(corpus, list(term_ids)).filter("n > 0"))
    n_docs, n_terms = doc_terms.agg(
        F.count("*"), F.coalesce(F.sum("n"), F.lit(1))
    ).first()
    doc_freqs = (
        doc_terms.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    idf_weights = {
        term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq + 1)))
        for term, doc_freq in zip(*doc_freqs.to_pydict().values())
    }
    coefficients = [
        {
            term: n * idf_weights[term]
            for term, n in query.items()
            if idf_weights.get(term)
        }
        for query in query_term_counts
    ]
    # Use decimal because document length times corpus size can overflow 64 bits.
    relative_length = (
        f"cast(n AS decimal(38, 0)) * {bm25.b_percent * n_docs}L div {n_terms}L"
    )
    damping = F.expr(f"{bm25.k1_tenths} * ({100 - bm25.b_percent} + {relative_length})")
    candidates = doc_terms.filter("id IS NOT NULL").withColumn("damping", damping)
    return _local_top_k_matches(
        candidates, coefficients, [query.id for query in block], first, k
    )


def _tokenize(text: bytes) -> list[bytes]:
    return bytes(text).translate(TERM_BYTES).split()


def _count_terms(corpus: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """Return each document's length ``n``, its in-vocabulary ``terms`` and their ``counts``."""
    vocab_broadcast = corpus.sparkSession.sparkContext.broadcast(
        pa.array(vocabulary, pa.binary())
    )

    def count_batch(docs: pa.RecordBatch) -> pa.RecordBatch:
        normalised = pa.array(
            [text.translate(TERM_BYTES) for text in docs["text"].to_pylist()]
        )
        word_lists = pc.split_pattern(normalised, b" ")
        words = word_lists.flatten()
        doc_rows = pc.list_parent_indices(word_lists).to_numpy()
        lengths = np.bincount(
            doc_rows[pc.binary_length(words).to_numpy() > 0], minlength=len(docs)
        )
        term_ids = pc.index_in(words, vocab_broadcast.value).fill_null(-1).to_numpy()
        in_vocab = term_ids >= 0
        pairs, counts = np.unique(
            doc_rows[in_vocab] << 32 | term_ids[in_vocab], return_counts=True
        )
        offsets = np.searchsorted(pairs >> 32, np.arange(len(docs) + 1)).astype(
            np.int32
        )
        lists = (
            pa.ListArray.from_arrays(offsets, v.astype(np.int32))
            for v in (pairs, counts)
        )
        return pa.record_batch(
            [docs["id"], lengths, *lists], ["id", "n", "terms", "counts"]
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            count_batch(docs[chunk])
            for docs in batches
            for chunk in iter_slices(docs["text"])
        )

    return corpus.mapInArrow(
        count_partition, "id long, n long, terms array<int>, counts array<int>"
    )


def _local_top_k_matches(
    doc_terms: DataFrame,
    coefficients: list[dict[int, int]],
    item_ids: list,
    first: int,
    k: int,
) -> DataFrame:
    starts = range(0, len(coefficients), TILE_QUERIES)
    query_tiles = [
        QueryTile(coefficients[start : start + TILE_QUERIES]) for start in starts
    ]
    broadcast = broadcast_with_code(
        doc_terms.sparkSession, (query_tiles, pa.array(item_ids, pa.int64()))
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles, ids = broadcast.value
        accumulators = [TopKAccumulator(tile.n_queries, k) for tile in tiles]
        for docs in batches:
            for start in range(0, len(docs), TILE_DOCUMENTS):
                impacts = ImpactTile(docs.slice(start, TILE_DOCUMENTS))
                for tile, acc in zip(tiles, accumulators):
                    acc.offer(tile.scores(impacts), impacts.doc_ids)
        scores = np.vstack([acc.scores for acc in accumulators])
        doc_ids = np.vstack([acc.doc_ids for acc in accumulators])
        rows, slots = np.nonzero(scores)
        matches = [
            first + rows,
            ids.take(rows),
            doc_ids[rows, slots],
            scores[rows, slots],
        ]
        yield pa.record_batch(matches, ["query", "item_id", "doc_id", "score"])

    return doc_terms.mapInArrow(score_partition, MATCHES_SCHEMA)


def _top_k(matches: DataFrame, k: int, *within: str) -> DataFrame:
    window = Window.partitionBy("query", *within).orderBy(F.desc("score"), "doc_id")
    return matches.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= k
    )
