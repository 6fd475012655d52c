"""Streaming ingestion of CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from evenhand.functions.counts import sum_counts
from evenhand.functions.expressions import named_exprs
from evenhand.sources.exports import ingest_summary, parse_exports
from evenhand.streaming.live import LiveTable, Sink


def ingest_exports(exports: DataFrame, sender_col: str, sink: Sink) -> LiveTable:
    """Append each file's valid records to a typed table and quarantine its malformed lines.

    Output is partitioned into ``section=records``, ``section=quarantine`` and ``section=files``
    under ``<sink.folder>/exports``. Spark's file sink commits all three atomically per batch, and
    the query is stateless. Read the parent directory so that the commit log is respected, then
    filter with ``select_valid_records`` or ``select_quarantined_records``.

    The result is ``(sender, n_files, n_empty_files, n_records, n_malformed)``, aggregated from the
    persisted data.
    """
    path = f"{sink.folder}/exports"
    parsed_df = parse_exports(exports, keep=[sender_col])

    def read_summary() -> DataFrame:
        stored_df = exports.sparkSession.read.schema(parsed_df.schema).parquet(path)
        return (
            ingest_summary(stored_df, keep=[sender_col])
            .groupBy(sender_col)
            .agg(
                *named_exprs(
                    n_files="count(*)",
                    n_empty_files="count_if(n_records + n_malformed = 0)",
                ),
                *sum_counts(["n_records", "n_malformed"]),
            )
        )

    writer = (
        parsed_df.writeStream.format("parquet")
        .partitionBy("section")
        .option("path", path)
    )
    return LiveTable(sink.start(writer), read_summary)
