"""Count the tokens in a corpus without encoding it.

Merges never cross a pre-token boundary, so a text's token count is the sum, over its distinct
pre-tokens, of frequency times subword count. Subword counts are computed once per distinct
pre-token in the corpus and joined to each document's frequencies.

That join is as skewed as word frequencies are. The most common pre-tokens therefore use a map-side
join against a fixed-size lookup table, and only the long tail is shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenhand.llm.batches import map_texts
from evenhand.llm.expressions import quoted_col, text_or_empty
from evenhand.llm.piece_counters import PieceCounter, load_piece_counter
from evenhand.sources.storage import scratch_table

# A task flushes its partial counts once it holds this many distinct pre-tokens.
MAX_COUNTER_ENTRIES = 2**18

# The lookup table keys longer pre-tokens by a prefixed digest, which cannot collide with a real
# pre-token. This keeps even very long common pre-tokens out of the shuffle.
MAX_UNHASHED_LENGTH = 32
DIGEST_PREFIX = "#"


def count_tokens(
    docs: DataFrame,
    tokenizer: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    n_common: int = 2**18,
) -> DataFrame:
    """Return ``(id_col, n_bytes, n_tokens)`` per row, matching the tokenizer library's counts.

    No tokens are added, and there is no truncation or padding. A special token's string counts as
    one token for a ``.json`` file and as ordinary text for other formats. Null or empty text has 0
    bytes and 0 tokens. Rows with null or duplicate ids are counted individually, empty input
    produces empty output, and other columns are ignored.

    Args:
        tokenizer: Path to a ``.json``, ``.tiktoken`` or SentencePiece ``.model`` file.
        n_common: Maximum number of pre-tokens sent to every task. Does not affect the result.
    """
    counter = load_piece_counter(tokenizer)
    texts = docs.select(
        quoted_col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    subword_counts = scratch_table(_count_subwords(texts, counter))
    doc_counts = scratch_table(
        _compute_pre_token_frequencies(
            texts, counter, _collect_common_pre_tokens(subword_counts, n_common)
        )
    )

    rare_freqs = doc_counts.select(
        "row", F.explode("rare").alias("pre_token", "frequency")
    )
    rare_tokens = F.sum(F.col("frequency") * F.col("n_pieces")).alias("rare_tokens")
    rare_totals = (
        rare_freqs.join(subword_counts, "pre_token").groupBy("row").agg(rare_tokens)
    )
    n_tokens = F.col("common_tokens") + F.coalesce("rare_tokens", F.lit(0))
    return doc_counts.join(rare_totals, "row", "left").select(
        F.col("id").alias(id_col), "n_bytes", n_tokens.alias("n_tokens")
    )


def _count_subwords(texts: DataFrame, counter: PieceCounter) -> DataFrame:
    """Return ``(pre_token, n_documents, n_pieces)`` for each distinct pre-token in the corpus."""
    split, count = counter

    def to_record_batch(freqs: Counter) -> pa.RecordBatch:
        columns = [
            pa.array(list(freqs), pa.string()),
            pa.array(list(freqs.values()), pa.int64()),
        ]
        return pa.record_batch(columns, ["pre_token", "n"])

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_freqs = Counter()
        for batch in batches:
            for text in batch["text"]:
                doc_freqs.update(set(split(text.as_py())))
                if len(doc_freqs) >= MAX_COUNTER_ENTRIES:
                    yield to_record_batch(doc_freqs)
                    doc_freqs.clear()
        yield to_record_batch(doc_freqs)

    def count_pieces(pre_token: bytes) -> int:
        return count(pre_token.decode())

    encoded = texts.select(F.col("text").cast("binary"))
    partial_counts = encoded.mapInArrow(
        count_doc_frequencies, "pre_token string, n long"
    )
    pre_tokens = partial_counts.groupBy("pre_token").agg(
        F.sum("n").alias("n_documents")
    )
    return pre_tokens.withColumn(
        "n_pieces", map_texts(F.col("pre_token"), count_pieces, "long")
    )


def _collect_common_pre_tokens(
    subword_counts: DataFrame, n_common: int
) -> dict[str, int]:
    """Collect subword counts for up to ``n_common`` pre-tokens with the highest document frequency.

    Long pre-tokens are keyed by digest. The cutoff comes from a histogram of a few hundred bins,
    because a top-k would send every task's top ``n_common`` rows to a single task.
    """
    binned = subword_counts.filter("n_documents > 1").withColumn(
        "bin", F.floor(8 * F.log2("n_documents"))
    )
    histogram = sorted(binned.groupBy("bin").count().collect(), reverse=True)
    running_totals = accumulate(size for _, size in histogram)
    top_bins = [
        row.bin for row, total in zip(histogram, running_totals) if total <= n_common
    ]
    digest = F.concat(F.lit(DIGEST_PREFIX), F.sha2("pre_token", 256))
    key = F.when(F.length("pre_token") > MAX_UNHASHED_LENGTH, digest).otherwise(
        F.col("pre_token")
    )
    top = (
        binned.filter(F.col("bin").isin(top_bins))
        .select(key.alias("key"), "n_pieces")
        .toArrow()
    )
    return dict(zip(top["key"].to_pylist(), top["n_pieces"].to_pylist()))


def _hash_pre_token(pre_token: str) -> str:
    return DIGEST_PREFIX + sha256(pre_token.encode()).hexdigest()


def _compute_pre_token_frequencies(
    texts: DataFrame, counter: PieceCounter, common: dict[str, int]
) -> DataFrame:
    """Return each row's token count from common pre-tokens and its rare pre-token frequencies.

    The generated row ids are stable only after the result is materialised.
    """
    split = counter.split

    def summarise(text: bytes) -> tuple[int, list[tuple[str, int]]]:
        common_tokens, rare_freqs = 0, []
        for pre_token, frequency in Counter(split(text)).items():
            key = (
                _hash_pre_token(pre_token)
                if len(pre_token) > MAX_UNHASHED_LENGTH
                else pre_token
            )
            if (n_pieces := common.get(key)) is not None:
                common_tokens += frequency * n_pieces
            else:
                rare_freqs.append((pre_token, frequency))
        return common_tokens, rare_freqs

    summary = map_texts(
        F.col("text"), summarise, "common_tokens long, rare map<string, int>"
    )
    return texts.withColumn("summary", summary).select(
        F.monotonically_increasing_id().alias("row"),
        "id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        "summary.*",
    )
