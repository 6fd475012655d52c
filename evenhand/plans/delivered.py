"""Audit of screenings delivered as multiple Parquet files, some of which may be missing columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from evenhand.functions.counts import COHORT_COUNTS, cohort_count_aggregates, sum_counts
from evenhand.functions.expressions import named_exprs
from evenhand.functions.metrics import ERROR_GAPS, FORMULAS
from evenhand.operators.cases import with_standard_columns
from evenhand.operators.fairness import compute_metric_rows
from evenhand.plans.screenings import AUDIT_COLUMNS, SPEC
from evenhand.sources.drift import group_files_by_drift, read_converted
from evenhand.sources.files import MissingColumnsError, list_files, relative_file_path
from evenhand.sources.footers import Footers, read_footer_columns
from evenhand.sources.storage import checkpoint, literal_path, store_with_metrics
from evenhand.sources.table_sets import TableSet

# Label of the total row that aggregates all accepted deliveries.
OVERALL_LABEL = "all"

# Input columns for the metrics. Columns stored with other types are converted on read.
METRIC_INPUT_SCHEMA = (
    StructType()
    .add("race", "string")
    .add("decile_score", "long")
    .add("two_year_recid", "long")
)


def audit_deliveries(
    spark: SparkSession,
    source: str,
    output_dir: str,
    required_cols: Sequence[str] = AUDIT_COLUMNS,
    set_aside: bool = False,
) -> DataFrame:
    """Return ``(delivery, n_rows, missing, fpr_gap_pp, fnr_gap_pp)`` per delivery and for ``all``.

    A delivery is a file or directory directly under ``source``, read recursively. Its name is its
    base name without ``.parquet`` or a leading ``key=``. Every file must contain ``required_cols``
    and the metric input columns, in any order. Otherwise ``MissingColumnsError`` is raised with
    the file and column names before any metrics are computed or output is written.

    With ``set_aside``, the entire delivery containing such a file is rejected instead: its row has
    the ``missing`` columns and null gaps, and it is excluded from ``all``. The result is written as
    ``deliveries``, in one :class:`TableSet` with ``refused_files`` and the eight ``metrics`` of the
    accepted deliveries. Rows are scanned once and aggregated to counts per file.
    """
    footers = read_footer_columns(spark, list_files(spark, source))
    expected_cols = sorted({*required_cols, *SPEC.role_cols})
    missing_cols = {
        f: [c for c in expected_cols if c.lower() not in names]
        for f, names in footers.items()
    }
    if not set_aside and (
        invalid_files := {file: names for file, names in missing_cols.items() if names}
    ):
        raise MissingColumnsError(invalid_files)

    rel_path = relative_file_path(spark, source)
    files = _build_file_inventory(spark, missing_cols)
    file_counts = _count_rows_by_file(spark, source, footers).unionByName(
        files, allowMissingColumns=True
    )
    missing_cols_sql = (
        "array_join(array_sort(array_distinct(flatten(collect_set(missing)))), ',')"
    )
    sum_exprs = sum_counts(["n_rows", *COHORT_COUNTS])
    missing_exprs = named_exprs(missing=f"nullif({missing_cols_sql}, '')")
    counts = file_counts.groupBy(_delivery_name_expr(rel_path)).agg(
        *sum_exprs, *missing_exprs
    )
    counts, observed_metrics = store_with_metrics(
        counts, checkpoint, clashes=f"any(delivery = '{OVERALL_LABEL}')"
    )
    if observed_metrics["clashes"]:
        raise ValueError(
            f"the name {OVERALL_LABEL!r} is that of the pooled row; rename that delivery"
        )
    accepted_totals = counts.filter("missing IS NULL").agg(
        F.lit(OVERALL_LABEL).alias("delivery"), *sum_exprs
    )
    gap_exprs = named_exprs(
        **{gap: f"if(missing IS NULL, {FORMULAS[gap]}, NULL)" for gap in ERROR_GAPS}
    )
    summary = counts.unionByName(accepted_totals, allowMissingColumns=True)
    rejected_files = files.filter("size(missing) > 0")

    with TableSet(spark, output_dir).rewrite() as transaction:
        transaction.add(
            deliveries=summary.select("delivery", "n_rows", "missing", *gap_exprs),
            refused_files=rejected_files.select(
                _delivery_name_expr(rel_path), rel_path.alias("file"), "missing"
            ),
            metrics=compute_metric_rows(accepted_totals),
        )
    return transaction.stored()["deliveries"]


def _delivery_name_expr(name: Column) -> Column:
    """Derive the delivery name from a relative path, or the file name for a single-file source."""
    first_segment = F.nullif(F.substring_index(name, "/", 1), F.lit(""))
    raw_name = F.coalesce(first_segment, F.substring_index("file", "/", -1))
    return F.regexp_replace(raw_name, r"^[^=]*=|\.parquet$", "").alias("delivery")


def _build_file_inventory(
    spark: SparkSession, missing_cols: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return ``(file, missing)`` for every file, including files with no rows."""
    schema = pa.schema({"file": pa.string(), "missing": pa.list_(pa.string())})
    return spark.createDataFrame(
        pa.table([list(missing_cols), list(missing_cols.values())], schema)
    )


def _count_rows_by_file(
    spark: SparkSession, source: str, footers: Footers
) -> DataFrame:
    readable_files = {file: columns for file, columns in footers.items() if columns}
    reader = spark.read.option("recursiveFileLookup", True)
    file_exprs = named_exprs(file="_metadata.file_path")
    if any(drift_groups := group_files_by_drift(METRIC_INPUT_SCHEMA, readable_files)):
        df = read_converted(reader, METRIC_INPUT_SCHEMA, drift_groups, *file_exprs)
    else:
        paths = (
            [source]
            if len(readable_files) == len(footers)
            else map(literal_path, readable_files)
        )
        df = reader.schema(METRIC_INPUT_SCHEMA).parquet(*paths).select("*", *file_exprs)
    standard_df = with_standard_columns(df, SPEC)
    return standard_df.groupBy("file").agg(
        *named_exprs(n_rows="count(*)"), *cohort_count_aggregates()
    )
