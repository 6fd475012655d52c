"""Jobs that ingest the agencies' CSV exports and generic CSV files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from evenhand.sources import csv, exports, ordinary_csv, staging
from evenhand.sources.sinks import write_table
from evenhand.sources.storage import make_unique_path
from evenhand.sources.table_sets import TableSet
from evenhand.sources.tables import read_table


def scan_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the exports as CSV files and read their well-formed records as typed rows."""
    landing_path = f"{output_dir or make_unique_path(spark, 'scan_csv')}/landed"
    landed_exports = exports.land_exports(
        spark, lambda: _read_exports(spark, data_dir), landing_path
    )
    return exports.read_landed(spark, landed_exports).select(
        *exports.RECORD_SCHEMA.names
    )


def stage_once(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the exports once as a typed table, and count valid and malformed records per file.

    A rerun uses the staged table without reading the source. An interrupted run starts over.
    """
    staging_path = f"{output_dir or make_unique_path(spark, 'stage_once')}/staged"
    staged_df = staging.stage_once(
        spark,
        lambda: exports.parse_exports(_read_exports(spark, data_dir)),
        staging_path,
        ["section"],
    )
    return exports.ingest_summary(staged_df).withColumnRenamed("n_records", "n_staged")


def csv_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine each malformed line with its location and reason, so the sender can fix it."""
    rejected_df = exports.select_quarantined_records(
        exports.parse_exports(_read_exports(spark, data_dir))
    )
    return write_table(
        rejected_df,
        output_dir or make_unique_path(spark, "csv_quarantine"),
        "quarantine",
    )


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export column's type from all its values; one unparsable value makes it text."""
    return csv.infer_types(
        exports.parse_export_fields(_read_exports(spark, data_dir)),
        exports.RECORD_SCHEMA.names,
    )


def load_csv_files(
    spark: SparkSession,
    csv_path: str,
    output_dir: str,
    options: Mapping[str, str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load a generic CSV file or directory into a typed table and return the written rows.

    The schema is inferred by :func:`evenhand.sources.ordinary_csv.read_files`. A :class:`TableSet`
    is written to ``output_dir``, replacing any existing one, with ``records`` and a ``quarantine``
    of lines with the wrong field count. With ``strict``, such lines raise ``ValueError`` instead.
    """
    result = ordinary_csv.read_files(spark, csv_path, options)
    if strict and result.n_malformed:
        file = result.malformed.first().file
        raise ValueError(
            f"{result.n_malformed} records do not fit their header, as in {file}"
        )
    with TableSet(spark, output_dir).rewrite() as transaction:
        transaction.add(records=result.records, quarantine=result.malformed)
    return transaction.stored()["records"]


def _read_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_files")
