"""Readers and declared schemas for the input tables.

A table is the Parquet file or directory ``<data_dir>/<name>.parquet``. Timestamps have no time zone
and represent UTC, so date arithmetic on them does not depend on the session time zone.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from evenhand.session import temporary_settings
from evenhand.sources.drift import (
    group_files_by_drift,
    has_schema_drift,
    has_nanoseconds,
    read_converted,
    widen_schema,
)
from evenhand.sources.files import MissingColumnsError
from evenhand.sources.footers import (
    find_missing_columns,
    check_columns,
    parse_partition_columns,
    read_footer_columns,
)
from evenhand.sources.guards import with_sentinel_defaults, raise_on_sentinels
from evenhand.sources.storage import Folder, literal_path

_COHORT_TYPE = "array<struct<race: string, sex: string, c_charge_degree: string>>"

SCHEMAS = {
    "screenings": """
        screening_id bigint, person_id bigint, agency_id bigint,
        screened_at timestamp_ntz, filed_at timestamp_ntz, sex string, age int, race string,
        juv_fel_count int, juv_misd_count int, juv_other_count int, priors_count int,
        c_charge_degree string, c_charge_desc string,
        raw_score double, decile_score int, score_text string, two_year_recid int
    """,
    "export_files": """
        file_id bigint, agency_id bigint, file_name string, fetched_at timestamp_ntz, content string
    """,
    "predictions": """
        prediction_id bigint, screening_id bigint, model_name string, scored_at timestamp_ntz,
        probability double, pred int
    """,
    "outcome_reports": """
        report_id bigint, screening_id bigint, reported_at timestamp_ntz, filed_at timestamp_ntz,
        expunged boolean, two_year_recid int
    """,
    "score_edits": """
        edit_id bigint, screening_id bigint, edited_at timestamp_ntz, old_score int, new_score int
    """,
    "agencies": "agency_id bigint, agency_name string, district string, local_threshold int",
    "audit_specs": f"""
        spec_name string, threshold int, positive_label int,
        privileged {_COHORT_TYPE}, unprivileged {_COHORT_TYPE}
    """,
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files: Sequence[str] | None = None,
    needs: Sequence[str] = (),
) -> DataFrame:
    """Read a table, or a subset of its files from :func:`list_table_files`, with its declared schema.

    Every file's footer is checked, so a column missing from any file is never read as nulls. A
    missing column in ``needs`` raises ``MissingColumnsError`` immediately; any other fails the job
    that evaluates it. Both errors name the file and the column. Files that store a column as a
    different type are converted losslessly; see :mod:`evenhand.sources.drift`.
    """
    root = table_path(data_dir, name)
    paths = [root] if files is None else map(literal_path, files)
    df = (
        _make_file_reader(spark, root, files or ())
        .schema(SCHEMAS[name])
        .parquet(*paths)
    )
    footer_columns = read_footer_columns(spark, df.inputFiles())
    error_cols = check_columns(df, f"{name}.parquet", needs, footer_columns)
    if any(drift_groups := group_files_by_drift(df.schema, footer_columns)):
        df = read_converted(
            _make_file_reader(spark, root, footer_columns), df.schema, drift_groups
        )
    return df.withColumns(error_cols) if error_cols else df


def list_table_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Return ``(file, n_bytes, stamp)`` for each file of a table, without opening the files.

    ``stamp`` combines the file's size and modification time.
    """
    files_df = spark.read.load(table_path(data_dir, name), "binaryFile")
    stamp_expr = "concat(length, ' bytes at ', unix_millis(modificationTime)) AS stamp"
    return files_df.selectExpr(
        "_metadata.file_path AS file", "length AS n_bytes", stamp_expr
    )


def read_raw_table(
    spark: SparkSession, data_dir: str, name: str, needs: Sequence[str] = ()
) -> DataFrame:
    """Read a table with its files' own schema, checking that each file has the columns in ``needs``.

    Falls back to the declared schema, if there is one, when the files disagree on the type of a
    required column or contain nanosecond timestamps. If ``needs`` is empty, no files are checked.
    """
    if not needs:
        return spark.read.parquet(table_path(data_dir, name))
    df = _read_with_file_schema(spark, table_path(data_dir, name))
    footer_columns = read_footer_columns(spark, df.inputFiles())
    if name in SCHEMAS and (
        has_nanoseconds(footer_columns) or has_schema_drift(footer_columns, needs)
    ):
        return read_table(spark, data_dir, name, needs=needs)
    check_columns(df, f"{name}.parquet", needs, footer_columns)
    return df


def read_parquet(spark: SparkSession, path: str, needs: Sequence[str]) -> DataFrame:
    """Read any Parquet table, checking that each file has the columns in ``needs``.

    If the files store a required column as different numeric types, the widest type is used.
    Nanosecond timestamps are converted, and are never rounded.
    """
    df = _read_with_file_schema(spark, path)
    footer_columns = read_footer_columns(spark, df.inputFiles())
    check_columns(df, PurePosixPath(path).name, needs, footer_columns)
    if not (has_nanoseconds(footer_columns) or has_schema_drift(footer_columns, needs)):
        return df
    schema = widen_schema(df.schema, footer_columns)
    return read_converted(
        _make_file_reader(spark, path, footer_columns),
        schema,
        group_files_by_drift(schema, footer_columns),
    )


def validate_table_schemas(spark: SparkSession, data_dir: str) -> None:
    """Raise ``MissingColumnsError`` if any file of any table lacks a declared column."""
    for name, schema in SCHEMAS.items():
        if Folder(spark, data_dir).has(f"{name}.parquet"):
            read_table(spark, data_dir, name, needs=StructType.fromDDL(schema).names)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = 10_000,
    needs: Sequence[str] = (),
    guards: Sequence[str] = (),
) -> DataFrame:
    """Read a table as a stream that picks up files as they are added to its directory.

    Files that exist when the stream starts are validated as in :func:`read_table`. To validate
    later files, pass a :class:`NewFileValidator` to the stream's sink, or list columns in ``guards``
    so that the scan itself fails if they are missing; see :mod:`evenhand.sources.guards`.
    """
    path = table_path(data_dir, name)
    existing_df = spark.read.schema(SCHEMAS[name]).parquet(path)
    error_cols = check_columns(existing_df, f"{name}.parquet", [*needs, *guards])
    if Folder(spark, path).is_single_file():
        # A file stream requires a directory or a glob, so match a single file with a glob.
        path = f"{data_dir}/{{{name}.parquet}}"
    schema = (
        with_sentinel_defaults(existing_df.schema, guards) if guards else SCHEMAS[name]
    )
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return raise_on_sentinels(reader.parquet(path)).withColumns(error_cols)


class NewFileValidator:
    """Validates the files added to tables since the previous call.

    Args:
        needs: Maps each table name to the columns required in all of its files.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, **needs: Sequence[str]
    ) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._needs = needs
        self._passed: set[str] = set()

    def __call__(self) -> None:
        """Raise ``MissingColumnsError`` if a new file lacks a required column."""
        for name, required_columns in self._needs.items():
            df = self._spark.read.schema(SCHEMAS[name]).parquet(
                table_path(self._data_dir, name)
            )
            new_files = [file for file in df.inputFiles() if file not in self._passed]
            footer_columns = read_footer_columns(self._spark, new_files)
            if missing_by_file := find_missing_columns(
                footer_columns, f"{name}.parquet", required_columns
            ):
                raise MissingColumnsError(missing_by_file)
            self._passed.update(new_files)


def _read_with_file_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet with the files' own schema, treating nanosecond timestamps as longs.

    Spark would otherwise reject the whole table over one nanosecond column, even an unused one.
    """
    with temporary_settings(spark, {"spark.sql.legacy.parquet.nanosAsLong": "true"}):
        return spark.read.parquet(path)


def _make_file_reader(
    spark: SparkSession, root: str, files: Iterable[str]
) -> DataFrameReader:
    """Return a reader for individual files of a table that preserves their partition columns."""
    table_dir = PurePosixPath(root).name
    is_partitioned = any(parse_partition_columns(file, table_dir) for file in files)
    return spark.read.option("basePath", root) if is_partitioned else spark.read
