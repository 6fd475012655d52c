"""Jobs that run the full audit and write the results as a set of tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from evenhand.functions.expressions import text
from evenhand.operators import (
    distributions,
    fairness,
    groups,
    prepare,
    profile,
    validation,
)
from evenhand.operators.cases import aggregate_to_weighted_rows
from evenhand.plans.screenings import (
    AUDIT_COLUMNS,
    RACES,
    SEXES,
    SPEC,
    read_all_screenings,
    build_working_table,
)
from evenhand.sources import exports, ordinary_csv, table_sets
from evenhand.sources.staging import Source
from evenhand.sources.storage import (
    checkpoint,
    make_unique_path,
    store_with_metrics,
    scratch_table,
)
from evenhand.sources.table_sets import PendingTableSet, TableSet
from evenhand.sources.tables import read_table

# All possible (race, sex, label, prediction) combinations. Null represents any other value.
CELL_COMBINATIONS = list(product(RACES, (*SEXES, None), (0, 1, None), (0, 1)))
CELL_COUNTS_SCHEMA = pa.schema(
    {
        "race": pa.string(),
        "sex": pa.string(),
        "two_year_recid": pa.int32(),
        "predicted_high_risk": pa.int32(),
        "n_cases": pa.int64(),
    }
)
COUNT_SPEC = replace(SPEC, id_col=None, weight_col="n_cases")
CELL_SPEC = replace(COUNT_SPEC, score_col=None, pred_col="predicted_high_risk")


def audit_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run the full audit, from raw exports to output tables, and return the eight metrics.

    ``output_dir`` receives the landed CSV files, which are reused on reruns, and one
    :class:`TableSet`: ``quarantine``, with every malformed or invalid record and its rejection
    reason; the five chart tables; ``score_histogram`` and ``score_box``; ``profile``,
    ``group_scorecard``, ``metrics`` and ``verdicts``; and ``manifest``, which lists the others.

    With ``strict``, an invalid record raises ``InvalidDataError``, and the table set then contains
    only ``quarantine``.
    """
    output_dir = output_dir or make_unique_path(spark, "audit")
    landed = exports.land_exports(
        spark,
        lambda: read_table(spark, data_dir, "export_files"),
        f"{output_dir}/landed",
    )
    return audit_records(
        exports.read_and_validate_landed(spark, landed), output_dir, strict
    )


def write_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the audit's five chart tables and list each table with its size.

    The tables atomically replace any previous report. Read them with :class:`TableSet`.
    """
    score_counts, cell_counts = _aggregate_score_and_cell_counts(
        build_working_table(read_all_screenings(spark, data_dir, AUDIT_COLUMNS))
    )
    violin = {
        "score_distribution": lambda: distributions.score_violin(
            score_counts, COUNT_SPEC
        )
    }
    output_path = output_dir or make_unique_path(spark, "report")
    return table_sets.write_report(
        violin | _build_outcome_charts(cell_counts), output_path
    )


def audit_csv_files(
    spark: SparkSession,
    csv_path: str,
    output_dir: str,
    options: Mapping[str, str] | None = None,
    *,
    strict: bool = False,
    keep_invalid: bool = False,
    more_columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write the same tables as :func:`audit_end_to_end` for a directory of plain CSV files.

    Returns the audited records with ``predicted_high_risk``. Raises ``MissingColumnsError`` before
    anything is written if a file is missing a required column.

    Args:
        options: Spark CSV reader options, such as ``sep``.
        keep_invalid: Whether to audit parseable records even if they fail validation.
        more_columns: Names and types of columns to return in addition to the audit columns.
    """
    schema = StructType([exports.RECORD_SCHEMA[name] for name in AUDIT_COLUMNS])
    for name, data_type in (more_columns or {}).items():
        schema.add(name, data_type)
    records = scratch_table(
        ordinary_csv.read_and_validate_files(spark, csv_path, schema, options)
    )
    audit_records(records, output_dir, strict, keep_invalid)
    audited = (
        _with_rejection_reason(records, keep_invalid)
        .filter("reason IS NULL")
        .select(*schema.names)
    )
    return prepare.threshold_score(audited, SPEC, "predicted_high_risk")


def audit_records(
    records: DataFrame,
    output_dir: str,
    strict: bool = False,
    keep_invalid: bool = False,
) -> DataFrame:
    """Audit typed records, where a non-null ``reason`` marks a record that failed to parse.

    Records are read and validated once into a scratch table that keeps only the audit columns,
    plus the full record for rejected rows. The quarantine and a small table of counts are built
    from it, and all other tables are derived from those counts.
    """
    rejected_record = F.expr("if(reason IS NULL, NULL, struct(*)) AS rejected")
    parsed, violations = store_with_metrics(
        _with_rejection_reason(records, keep_invalid).select(
            *AUDIT_COLUMNS, rejected_record
        ),
        scratch_table,
        **{
            reason: f"count_if(rejected.reason = '{reason}')"
            for reason in validation.rejection_conditions(SPEC)
        },
    )
    should_fail = strict and any(violations.values())
    with TableSet(records.sparkSession, output_dir).rewrite() as pending:
        pending.add(
            quarantine=parsed.filter("rejected IS NOT NULL").select("rejected.*")
        )
        if not should_fail:
            _add_results(
                pending, build_working_table(parsed.filter("rejected.reason IS NULL"))
            )
            pending.add_manifest()
    if should_fail:
        raise validation.InvalidDataError(violations)
    return pending.stored()["metrics"]


def _with_rejection_reason(records: DataFrame, keep_invalid: bool) -> DataFrame:
    """Return audited-group records and all ``malformed`` ones, with a ``reason`` if rejected."""
    in_scope = records.filter(F.col("reason").isNotNull() | F.col("race").isin(*RACES))
    invalid_reason = F.lit(None) if keep_invalid else validation.rejection_reason(SPEC)
    return in_scope.withColumns(
        {
            "malformed": F.expr("reason IS NOT NULL"),
            "reason": F.coalesce("reason", invalid_reason),
        }
    )


def _add_results(pending: PendingTableSet, table: DataFrame) -> None:
    score_counts, cell_counts = _aggregate_score_and_cell_counts(table)
    pending.add(
        **_build_outcome_charts(cell_counts),
        metrics=lambda: fairness.fairness_report(cell_counts, CELL_SPEC),
        verdicts=lambda: fairness.acceptance_check(cell_counts, CELL_SPEC),
        score_histogram=lambda: distributions.score_histogram(score_counts, COUNT_SPEC),
        profile=lambda: profile.dataset_profile(
            score_counts, COUNT_SPEC, n_cols=len(table.columns)
        ),
        group_scorecard=lambda: groups.group_scorecard(score_counts, COUNT_SPEC),
    )
    box, violin = distributions.box_and_violin(score_counts, COUNT_SPEC)
    pending.add(score_box=box, score_distribution=violin)


def _aggregate_score_and_cell_counts(table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Count a working table's cases by score and by :data:`CELL_COMBINATIONS` in a single scan.

    There are at most 36 cells, so they fit in one partition and queries on them need no shuffle.
    """

    def build_count_sql(cell: tuple) -> str:
        literals = ("NULL" if value is None else text(str(value)) for value in cell)
        predicates = (
            f"string({name}) <=> {value}"
            for name, value in zip(CELL_COUNTS_SCHEMA.names, literals)
        )
        return f"sum(if({' AND '.join(predicates)}, n_cases, 0))"

    valid_label = F.expr("if(two_year_recid IN (0, 1), two_year_recid, NULL)")
    score_counts, _ = aggregate_to_weighted_rows(
        table.withColumn("two_year_recid", valid_label),
        SPEC,
        CELL_COUNTS_SCHEMA.names[:-1],
    )
    score_counts, metrics = store_with_metrics(
        score_counts,
        checkpoint,
        sizes=f"array({', '.join(map(build_count_sql, CELL_COMBINATIONS))})",
    )
    rows = [
        dict(zip(CELL_COUNTS_SCHEMA.names, (*cell, n)))
        for cell, n in zip(CELL_COMBINATIONS, metrics["sizes"])
        if n
    ]
    cell_counts = table.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, CELL_COUNTS_SCHEMA)
    )
    return score_counts, cell_counts.coalesce(1)


def _build_outcome_charts(cell_counts: DataFrame) -> dict[str, Source]:
    return {
        "outcome_by_race": lambda: groups.crosstab_pct(
            cell_counts, CELL_SPEC, ["race"]
        ),
        "outcome_by_sex": lambda: groups.crosstab_pct(cell_counts, CELL_SPEC, ["sex"]),
        "actual_vs_predicted": lambda: groups.actual_vs_predicted(
            cell_counts, CELL_SPEC
        ),
        "confusion_pct": lambda: groups.confusion_matrix(cell_counts, CELL_SPEC),
    }
