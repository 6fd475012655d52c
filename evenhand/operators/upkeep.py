"""Persisted tables that are updated incrementally with each delivery.

A delivery is a named set of rows split into batches, for example by filing year. Each batch is one
atomic commit, identified by the delivery name and batch value. Committed batches are skipped, so
an interrupted call can be retried safely.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.functions.counts import CONFUSION_CELLS, sum_counts
from evenhand.functions.expressions import named_exprs, period_start, quoted
from evenhand.operators.cases import deduplicate_cases, group_counts
from evenhand.operators.revisions import report_fact_exprs
from evenhand.operators.sizing import broadcast_if_small, lookup_join
from evenhand.sources.storage import checkpoint, scratch_table
from evenhand.sources.versioned import VersionedTable
from evenhand.spec import AuditSpec


class CaseTable:
    """A table with one row per case, updated by late-arriving outcomes, corrections and erasures.

    Report batches are appended to ``<path>/unmatched_reports`` and take effect immediately through
    merge-on-read. :meth:`compact` merges them into ``<path>/cases`` and retains the reports whose
    case has not arrived. An erased case is kept as a tombstone with only its id, so that neither a
    later report nor a redelivery can restore it.
    """

    def __init__(self, spark: SparkSession, spec: AuditSpec, path: str) -> None:
        self._spec = spec
        self._cases = VersionedTable(spark, f"{path}/cases")
        self._reports = VersionedTable(spark, f"{path}/unmatched_reports")

    def insert(self, df: DataFrame, delivery: str) -> None:
        """Deduplicate a delivery and append the cases that are not already in the table."""
        if delivery in self._cases.batches:
            return
        key = self._spec.id_col
        cases = deduplicate_cases(df, self._spec, self._spec.role_cols)
        if self._cases.batches:
            cases = cases.join(self._cases.read().select(key), key, "left_anti")
        metadata_defaults = named_exprs(
            report_id="bigint(NULL)",
            reported_at="cast(NULL AS timestamp_ntz)",
            erased="false",
        )
        self._cases.append(cases.select("*", *metadata_defaults), delivery)

    def apply(self, reports: DataFrame, delivery: str, batch: Column) -> None:
        """Commit each new batch of a delivery, writing at most one row per report."""
        distinct_reports = scratch_table(reports.distinct().withColumn("batch", batch))
        for batch_name, batch_df in _iter_pending_batches(
            distinct_reports, delivery, self._reports
        ):
            self._reports.append(batch_df, batch_name)

    def compact(self) -> None:
        """Merge all reports into the cases in a single rewrite, unless nothing has changed.

        The merge is idempotent, so an interruption between the two commits is safe.
        """
        if self._is_compact():
            return
        self._cases.commit(self._merged(), f"compaction {len(self._cases.batches)}")
        key = self._spec.id_col
        reports = self._reports.read()
        joined_df = reports.select(key).distinct().join(self._cases.read(), key, "left")
        unmatched_reports = lookup_join(
            reports, joined_df.filter("erased IS NULL").select(key), [key]
        )
        self._reports.commit(
            unmatched_reports.select(*reports.columns), self._cases.batches[-1]
        )

    def read(self) -> DataFrame:
        """Return the current cases, each with the ``report_id`` that set its label, if any."""
        current_cases = self._cases.read() if self._is_compact() else self._merged()
        columns = (self._spec.id_col, *self._spec.role_cols, "report_id")
        return current_cases.filter("NOT erased").select(*columns)

    def _is_compact(self) -> bool:
        return (
            not self._reports.batches
            or self._reports.batches[-1:] == self._cases.batches[-1:]
        )

    def _merged(self) -> DataFrame:
        key = self._spec.id_col
        reports = self._reports.read()
        aggregates = {
            f"new_{name}": f"max({expr})"
            for name, expr in report_fact_exprs(self._spec).items()
        }
        changes = broadcast_if_small(
            reports.groupBy(key).agg(*named_exprs(**aggregates)), reports.count()
        )
        joined_df = self._cases.read().join(changes, key, "left")

        is_newer = """new_finding IS NOT NULL AND (report_id IS NULL
            OR (new_finding.reported_at, new_finding.report_id) > (reported_at, report_id))"""
        column_exprs = {column: quoted(column) for column in self._spec.role_cols}
        for column, source_field in (
            (self._spec.label_col, "label"),
            ("report_id", "report_id"),
            ("reported_at", "reported_at"),
        ):
            stored_type = joined_df.schema[column].dataType.simpleString()
            new_value = f"cast(new_finding.{source_field} AS {stored_type})"
            column_exprs[column] = f"if({is_newer}, {new_value}, {quoted(column)})"
        is_erased = "(erased OR new_erased IS TRUE)"
        masked_exprs = {
            column: f"if({is_erased}, NULL, {expr})"
            for column, expr in column_exprs.items()
        }
        return joined_df.select(key, *named_exprs(**masked_exprs, erased=is_erased))


class MonthlyCounts:
    """Persisted confusion counts per unit, group and month, updated incrementally by batch."""

    COUNTS = ("n", *CONFUSION_CELLS)

    def __init__(
        self,
        spark: SparkSession,
        spec: AuditSpec,
        path: str,
        time_col: str,
        by: Sequence[str] = (),
    ) -> None:
        self._spec = spec
        self._time_col = time_col
        self._by = by
        self._keys = [*by, "grp", "month_start"]
        self._table = VersionedTable(spark, f"{path}/monthly_counts")

    def add(self, df: DataFrame, delivery: str, batch: Column) -> None:
        """Aggregate a delivery in a single scan and upsert each new batch into the totals."""
        month_exprs = named_exprs(month_start=period_start(self._time_col, "month"))
        counts = group_counts(
            df, self._spec, [batch.alias("batch"), *self._by, *month_exprs]
        )
        counts = checkpoint(counts.select(*self._keys, *self.COUNTS, "batch"))
        for batch_name, batch_df in _iter_pending_batches(
            counts, delivery, self._table
        ):
            combined_df = (
                self._table.read().unionByName(batch_df)
                if self._table.batches
                else batch_df
            )
            self._table.commit(
                combined_df.groupBy(*self._keys).agg(*sum_counts(self.COUNTS)),
                batch_name,
            )
        if not self._table.batches:
            self._table.commit(counts.drop("batch"), delivery)

    def read(self) -> DataFrame:
        """Return ``(*by, grp, month_start, n, tp, fp, tn, fn)`` over all committed batches."""
        return self._table.read()


def _iter_pending_batches(
    df: DataFrame, delivery: str, table: VersionedTable
) -> Iterator[tuple[str, DataFrame]]:
    """Yield the name and rows of each ``batch`` not yet committed to ``table``."""
    for (batch,) in df.select("batch").distinct().orderBy("batch").collect():
        if (batch_name := f"{delivery}/{batch}") not in table.batches:
            yield batch_name, df.filter(F.col("batch").eqNullSafe(batch)).drop("batch")
