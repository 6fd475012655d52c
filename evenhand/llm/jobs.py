"""Predefined corpus jobs. Each takes a session and a data directory, and returns a per-row report.

The jobs run the operators with production settings and output texts and token ids as digests, so
two runs over a corpus can be compared without storing another copy of it.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.llm import (
    bpe,
    html_text,
    lexical_search,
    licenses,
    mixing,
    neighbours,
    pii,
    quality,
    sentence_pieces,
    simhash,
)
from evenhand.llm.expressions import text_or_empty, word_count
from evenhand.llm.id_digests import digest_ids
from evenhand.llm.prefix_trie import Trie, build_trie
from evenhand.llm.substrings import remove_repeats
from evenhand.llm.token_counts import count_tokens
from evenhand.sources.tables import read_raw_table

# PII types that are reported regardless of context.
BASE_KINDS = ["email", "ip", "card", "phone"]

# Licence names whose mentions are counted separately.
BASE_NAMES = ["mit license", "apache license", "general public license"]

# Maximum number of tokens that fit in one training sequence.
SEQUENCE_TOKENS = 512

# Source weights at the start, middle and end of training. Their means are 3, 1 and 2: the first
# schedule decays, the second ramps up at the end, and the third peaks in the middle.
SCHEDULES = [(4, 3, 2), (0.5, 0.5, 2.5), (1.5, 2.5, 1.5)]

# Embeddings whose id is a multiple of this value are used as queries.
QUERY_SPACING = 20


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document, as counts and as ``kind:start:end`` lists."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    return pii.find_spans(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents over the sequence length limit."""
    counts = count_tokens(_read_documents(spark, data_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the curriculum, ordered by first use."""
    docs = _read_documents(spark, data_dir, "source")
    doc_sizes = docs.select(
        "doc_id", "source", word_count(text_or_empty("text")).alias("size")
    )
    plan = mixing.plan_mix(
        doc_sizes, mixing.assign_schedules_round_robin(docs, SCHEDULES)
    )
    return plan.select(
        *"doc_id size source_size target taken source".split(),
        F.array_min("positions").alias("first_position"),
        F.array_max("positions").alias("last_position"),
    ).orderBy(F.asc_nulls_last("first_position"), "doc_id")


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences each document names or quotes, with ``label:start:end`` word offsets."""
    templates = licenses.builtin_templates()
    base_indices = [
        i for i, (_, text) in enumerate(templates) if text.lower() in BASE_NAMES
    ]
    mentions = F.filter("spans", lambda span: span.template.isin(base_indices))
    spans = F.transform(
        "spans", lambda span: F.concat_ws(":", span.label, span.start, span.end)
    )
    return licenses.scan_licenses(_read_documents(spark, data_dir), templates).select(
        "doc_id",
        "n_words",
        F.size(mentions).cast("long").alias("n_base"),
        F.array_min(mentions.start).alias("first_word"),
        F.array_max(mentions.start).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(mentions.label)), ",").alias(
            "base_labels"
        ),
        F.array_join(F.array_sort(F.array_union("labels", mentions.label)), ",").alias(
            "labels"
        ),
        "score",
        "best_label",
        F.array_join(spans, ",").alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word sequences that occur in an earlier document, and summarise what remains."""
    return remove_repeats(_read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report length, repetition and boilerplate metrics, and whether each document is kept."""
    return quality.evaluate_quality(_read_documents(spark, data_dir, "source")).select(
        *"doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split(),
        *"kept n_removed_lines n_removed_words".split(),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and visible text of each web page."""
    pages = html_text.extract_text(read_raw_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return pages.select("page_id", "url", "title", "text", n_chars)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the top 20 neighbours of every twentieth embedding, by inner product."""
    embeddings = read_raw_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_SPACING == 0)
    return neighbours.search(neighbours.build_index(embeddings), queries)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and decoded text."""
    return round_trip_digests(_read_documents(spark, data_dir))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece ids (with EOS appended) and decoded text."""
    return _digests(
        sentence_pieces.round_trip(_read_documents(spark, data_dir), add_eos=True), " "
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents for each benchmark item, ranked by BM25."""
    items = read_raw_table(spark, data_dir, "benchmark")
    return lexical_search.search(_read_documents(spark, data_dir), items)


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each distinct conversation prefix and the number of words saved by sharing it."""
    return trie_report(build_trie(read_raw_table(spark, data_dir, "conversations")))


def trie_report(trie: Trie) -> DataFrame:
    """Return each node's statistics, with a digest of the ids of the conversations ending there."""
    end_digests = digest_ids(trie.ends, "node", "conv_id")
    return trie.nodes.join(end_digests.hint("merge"), "node", "left").select(
        *"conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens".split(),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def round_trip_digests(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Round-trip BPE and return ``(doc_id, n_tokens, ids_sha256, decoded_sha256, *extra_cols)``."""
    return _digests(bpe.round_trip(docs), ",", *extra_cols)


def reference_sql(job: str) -> str:
    """Load a job's reference DuckDB query. Only jobs that can be expressed in SQL have one."""
    return files(__package__).joinpath("sql", f"{job}.sql").read_text("utf-8")


def _digests(encoded: DataFrame, separator: str, *extra_cols: str) -> DataFrame:
    decimal_ids = F.array_join(F.col("token_ids").cast("array<string>"), separator)
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(decimal_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        *extra_cols,
    )


def _read_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return read_raw_table(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_cols
    )
