"""Parse the agencies' CSV exports from a table with one downloaded file per row, in ``content``.

A file's first line is its header. Each later non-empty line is a record, and lines end in LF or
CRLF. All functions support both batch and streaming DataFrames, except those that write data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from evenhand.functions.expressions import named_exprs
from evenhand.sources import csv
from evenhand.sources.staging import Source, resolve_source, write_once

# The fields of an export in file order. Both score columns are named decile_score in the header.
RECORD_SCHEMA = (
    StructType()
    .add("id", "integer")
    .add("name", "string")
    .add("screening_date", "string")
    .add("sex", "string")
    .add("age", "integer")
    .add("race", "string")
    .add("juv_fel_count", "integer")
    .add("decile_score", "integer")
    .add("juv_misd_count", "integer")
    .add("juv_other_count", "integer")
    .add("priors_count", "integer")
    .add("c_charge_degree", "string")
    .add("c_charge_desc", "string")
    .add("decile_score_1", "integer")
    .add("score_text", "string")
    .add("two_year_recid", "integer")
)

# A landed record is the original line prefixed with its lineage columns.
LINEAGE_SCHEMA = StructType().add("file_id", "long").add("line_no", "integer")
LANDED_SCHEMA = StructType([*LINEAGE_SCHEMA, *RECORD_SCHEMA])
LANDED_HEADER = ",".join(name.removesuffix("_1") for name in LANDED_SCHEMA.names)


def parse_export_fields(exports_df: DataFrame) -> DataFrame:
    """Parse every record into string fields, like :func:`evenhand.sources.csv.read_fields`."""
    records_df = _lines(exports_df).filter("line_no > 1")
    return csv.with_parsed_fields(records_df, "line", RECORD_SCHEMA.names)


def parse_exports(exports_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each file once into rows for three tables, identified by ``section``.

    ``files`` has one row per file, regardless of content. ``records`` has the typed valid records.
    ``quarantine`` has each malformed ``line`` with its ``reason``. Writing the result partitioned
    by ``section`` stores all three in a single pass and a single commit.
    """
    parsed_df = csv.with_parsed_fields(
        _lines(exports_df, keep), "line", RECORD_SCHEMA.names
    )
    validated_df = parsed_df.withColumn(
        "reason", F.when(F.expr("line_no > 1"), csv.malformed_reason(RECORD_SCHEMA))
    )
    section = """CASE WHEN line_no = 1 THEN 'files'
                      WHEN reason IS NULL THEN 'records' ELSE 'quarantine' END"""
    return validated_df.select(
        *named_exprs(section=section),
        "file_id",
        *keep,
        "line_no",
        "reason",
        *named_exprs(line="if(reason IS NULL, NULL, line)"),
        *csv.cast_columns(RECORD_SCHEMA),
    )


def select_valid_records(sections_df: DataFrame) -> DataFrame:
    """Select the typed valid records and their lineage from the output of :func:`parse_exports`."""
    return sections_df.filter("section = 'records'").select(*LANDED_SCHEMA.names)


def select_quarantined_records(sections_df: DataFrame) -> DataFrame:
    """Select ``(file_id, line_no, reason, line)`` for malformed rows from :func:`parse_exports`."""
    return sections_df.filter("section = 'quarantine'").select(
        *LINEAGE_SCHEMA.names, "reason", "line"
    )


def ingest_summary(sections_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Aggregate :func:`parse_exports` output into ``(file_id, *keep, n_records, n_malformed)``."""
    return sections_df.groupBy("file_id", *keep).agg(
        *named_exprs(
            n_records="count_if(section = 'records')",
            n_malformed="count_if(section = 'quarantine')",
        )
    )


def land_exports(spark: SparkSession, source: Source, target: str) -> str:
    """Land the export records as CSV files, unless already landed, and return their directory.

    One file per export would mean billions of small files at scale. Instead, each task writes one
    large file with a header, prefixing each original line with its ``file_id`` and ``line_no``.
    """

    def write(path: str) -> None:
        records_df = _lines(resolve_source(source)).filter("line_no > 1")
        # The lower 33 bits of the ID are the row index within the partition, and so within its file.
        is_first_row = F.monotonically_increasing_id() % 2**33 == 0
        header = F.when(is_first_row, f"{LANDED_HEADER}\r\n").otherwise("")
        landed_df = records_df.select(
            F.concat(header, F.concat_ws(",", *LINEAGE_SCHEMA.names, "line"))
        )
        landed_df.write.option("maxRecordsPerFile", 0).text(path, lineSep="\r\n")

    return write_once(spark, target, write)


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Read the valid landed records, typed, with their lineage columns."""
    return csv.scan_csv(spark, path, LANDED_SCHEMA)


def read_and_validate_landed(spark: SparkSession, path: str) -> DataFrame:
    """Read and cast all landed records, with the ``reason`` and raw ``line`` for malformed ones."""
    validated_df = csv.read_and_validate_csv(spark, path, LANDED_SCHEMA)
    return validated_df.withColumn(
        "line", F.split("line", ",", len(LINEAGE_SCHEMA) + 1)[len(LINEAGE_SCHEMA)]
    )


def _lines(exports_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode each file into non-empty lines numbered from 1. Line 1 is always present, as null.

    When the scan has fewer partitions than there are cores, one large file could cause a straggler
    task, so the lines are repartitioned before parsing. Larger inputs are not shuffled.
    """
    content = r"replace(coalesce(content, ''), '\r\n', '\n')"
    exploded_lines = F.expr(rf"posexplode(split({content}, '\n')) AS (place, text)")
    lines_df = (
        exports_df.select("file_id", *keep, exploded_lines)
        .filter("place = 0 OR text != ''")
        .select(
            "file_id",
            *keep,
            *named_exprs(line_no="place + 1", line="if(place = 0, NULL, text)"),
        )
    )
    n_cores = exports_df.sparkSession.sparkContext.defaultParallelism
    if exports_df.isStreaming or exports_df.rdd.getNumPartitions() >= n_cores:
        return lines_df
    return lines_df.repartition(n_cores, "file_id", "line_no")
