"""Preprocess raw documents into token ids in training order.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve their input columns and keep ``n_chars`` in sync with the text.

No stage truncates long texts, and empty input produces empty output. Extra columns may have any
names: the last stage ignores them, and the others pass them through.
"""

from __future__ import annotations

import argparse
import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.llm import jobs, mixing, pii, quality, simhash
from evenhand.llm.expressions import row_key, text_or_empty, word_count
from evenhand.session import build_session
from evenhand.sources.staging import stage_once
from evenhand.sources.storage import scratch_table, get_shared_root
from evenhand.sources.tables import read_raw_table

# Mixing preserves the document columns, so training positions are stored in a separate table. Its
# path is kept in the ``doc_id`` metadata, which survives Parquet and any select, filter or shuffle.
POSITIONS = "training_positions"


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and drop documents that are short, repetitive or lose too much text.

    Null or empty text counts as too short. A null source is treated as a separate source, null ids
    are allowed, and duplicate rows are kept or dropped together.
    """
    passed_df = quality.evaluate_quality(_with_original_row(docs)).filter("kept")
    cleaned_df = passed_df.withColumn(
        "original", F.col("original").withField("text", F.col("text"))
    )
    return _with_recomputed_length(cleaned_df.select("original.*"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact or near duplicates.

    All null and blank texts form one group. Null ids sort last, and identical rows collapse to one.
    """
    return simhash.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with placeholder tags.

    All rows are kept, including duplicates and rows with null ids. Null or empty text is unchanged.
    """
    return _with_recomputed_length(pii.redact(docs))


def mix_sources(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Return one row per document occurrence in the curriculum, range-sorted by training position.

    Positions are written under ``folder``, which defaults to the shared root. Ties are broken by id.
    Texts with no words are excluded, and a null source is treated as a separate source. Rows with
    the same id (including null) and text are scheduled separately, but one arbitrary row supplies
    the column values for all of them.
    """
    keyed_df = _with_original_row(docs).withColumn("key", _document_key(docs))
    size = word_count(text_or_empty("text")).alias("size")
    sizes_df = scratch_table(keyed_df.select("key", "source", size))
    plan_df = mixing.plan_mix(
        sizes_df,
        mixing.assign_schedules_round_robin(sizes_df, jobs.SCHEDULES),
        id_col="key",
    )
    positions_df = plan_df.select(
        "key", F.posexplode("positions").alias("use", "position")
    )
    path = f"{folder or get_shared_root(spark)}/{POSITIONS}-{uuid.uuid4().hex}"
    positions_df.write.parquet(path)

    deduped_df = keyed_df.select("key", "original").dropDuplicates(["key"])
    joined_df = deduped_df.join(spark.read.parquet(path).hint("merge"), "key")
    mixed_df = joined_df.orderBy("position", "key").select("original.*")
    return mixed_df.withMetadata("doc_id", {POSITIONS: path})


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``training_index``, token ids, and digests of the ids and decoded text.

    Sort by the index to get training order. It is zero-based, and null for rows that were never
    mixed. Rows with the same id and text are encoded once. Null or empty text has no tokens.
    """
    keyed_df = docs.select(_document_key(docs).alias("key"), "text")
    deduped_df = keyed_df.groupBy("key").agg(
        F.first("text").alias("text"), F.count("*").alias("n_uses")
    )
    indexed_df = deduped_df.join(_training_indices(docs).hint("merge"), "key", "left")
    extra_cols = ("indices", "n_uses", "token_ids")
    encoded_df = jobs.round_trip_digests(
        indexed_df.withColumn("doc_id", F.col("key.id")), *extra_cols
    )
    indices = F.transform(
        F.sequence(F.lit(1), "n_uses"), lambda _, i: F.get("indices", i)
    )
    training_index = F.explode(indices).alias("training_index")
    return encoded_df.select(
        *encoded_df.drop(*extra_cols).columns, training_index, "token_ids"
    )


PIPELINE_STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", mask_personal_data),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet under the shared root.

    If ``output_dir`` is set, results are written there by stage name and outlive the application.
    A rerun with the same directory reuses completed stages without validating them, so use a new
    directory when the corpus changes.
    """
    docs = read_raw_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        if output_dir:
            stage = partial(stage, folder=output_dir) if stage is mix_sources else stage
            docs = stage_once(
                spark, partial(stage, spark, docs, sf_dir), f"{output_dir}/{name}"
            )
        else:
            docs = scratch_table(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline and print the output row and token counts."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="folder to store in, or to resume from"
    )
    parser.add_argument("--local-cores", type=int, help="run on this many local cores")
    args = parser.parse_args(argv)
    encoded_df = run(build_session(args.local_cores), args.data, args.output)
    n_rows, n_tokens = encoded_df.agg(F.count("*"), F.sum("n_tokens")).first()
    print(f"{n_rows} rows with {n_tokens or 0} tokens in {args.output}")


def _document_key(docs: DataFrame) -> Column:
    """Build the join key, cast to its exact stored type so joins can reuse the text shuffle."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return row_key("doc_id", "text").cast(f"struct<id: {id_type}, content: bigint>")


def _training_indices(docs: DataFrame) -> DataFrame:
    """Return ``(key, indices)``: each document's training indices among the rows of ``docs``."""
    counts_df = docs.groupBy(_document_key(docs).alias("key")).count()
    if (path := docs.schema["doc_id"].metadata.get(POSITIONS)) is None:
        return counts_df.limit(0).select("key", F.array("count").alias("indices"))
    positions_df = docs.sparkSession.read.parquet(path).join(
        counts_df.hint("merge"), "key"
    )
    indexed_df = mixing.with_training_index(positions_df.filter("use < count"), "key")
    indices = F.sort_array(F.collect_list("training_index"))
    return indexed_df.groupBy("key").agg(indices.alias("indices"))


def _with_original_row(docs: DataFrame) -> DataFrame:
    """Copy the input row into a struct so columns added by operators cannot overwrite it."""
    return docs.select("doc_id", "text", "source", F.struct("*").alias("original"))


def _with_recomputed_length(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    main()
