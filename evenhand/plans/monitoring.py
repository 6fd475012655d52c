"""Incremental batch and streaming jobs that keep stored tables up to date.

Each job processes the available data and then stops. Rerun it with the same ``output_dir`` to
resume. Pass a trigger interval as ``every``, such as ``"5 minutes"``, to keep a streaming job
running instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.operators.prepare import filter_groups
from evenhand.operators.upkeep import CaseTable, MonthlyCounts
from evenhand.plans.screenings import RACES, SPEC, read_audited_stream
from evenhand.sources.deliveries import deliveries
from evenhand.sources.storage import make_unique_path
from evenhand.sources.tables import NewFileValidator, stream_table
from evenhand.streaming import ingest, monitors, pairing
from evenhand.streaming.live import Sink

# Columns required in every input file of each source.
CASE_COLUMNS = [SPEC.id_col, *SPEC.role_cols]
REPORT_COLUMNS = [SPEC.id_col, SPEC.label_col, "report_id", "reported_at", "expunged"]
PREDICTION_COLUMNS = [SPEC.id_col, "prediction_id", "model_name", "scored_at", "pred"]
EXPORT_COLUMNS = ["file_id", "agency_id", "content"]


def apply_outcome_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each year's late outcomes, corrections and deletions into the stored screenings."""
    output_path = output_dir or make_unique_path(spark, "outcome_reports")
    table = CaseTable(spark, SPEC, output_path)
    for name, screenings in deliveries(
        spark, data_dir, "screenings", output_path, CASE_COLUMNS
    ):
        table.insert(screenings, name)
    required_cols = [*REPORT_COLUMNS, "filed_at"]
    for name, reports in deliveries(
        spark, data_dir, "outcome_reports", output_path, required_cols
    ):
        table.apply(reports, name, batch=F.year("filed_at"))
    table.compact()
    current = table.read()
    return current.select(
        "screening_id", "race", "decile_score", "two_year_recid", "report_id"
    )


def incremental_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored monthly confusion counts, batched by filing year."""
    output_path = output_dir or make_unique_path(spark, "incremental_audit")
    counts = MonthlyCounts(spark, SPEC, output_path, "screened_at", by=["agency_id"])
    required_cols = [*SPEC.role_cols, "agency_id", "screened_at", "filed_at"]
    for name, screenings in deliveries(
        spark, data_dir, "screenings", output_path, required_cols
    ):
        counts.add(
            filter_groups(screenings, "race", RACES), name, batch=F.year("filed_at")
        )
    return counts.read()


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest each new export exactly once, and count files and records per agency."""
    exports = stream_table(spark, data_dir, "export_files", guards=EXPORT_COLUMNS)
    sink = _create_sink(spark, data_dir, output_dir, every)
    return ingest.ingest_exports(exports, "agency_id", sink).final()


def stream_fairness_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the fairness metrics from a stream that may contain duplicate screenings."""
    sink = _create_sink(spark, data_dir, output_dir, every, screenings=CASE_COLUMNS)
    return monitors.live_fairness_report(
        read_audited_stream(spark, data_dir), SPEC, sink
    ).final()


def stream_windowed_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Monitor each group's selection rate and mean score in sliding four-week windows."""
    ts_cols = ["screened_at", "filed_at"]
    sink = _create_sink(
        spark, data_dir, output_dir, every, screenings=[*SPEC.role_cols, *ts_cols]
    )
    return monitors.windowed_rates(
        read_audited_stream(spark, data_dir), SPEC, *ts_cols, sink
    ).final()


def stream_parity_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Emit one alert per run of consecutive quarters in which an agency violates parity."""
    key_cols = ["agency_id", "screened_at"]
    sink = _create_sink(
        spark, data_dir, output_dir, every, screenings=[*SPEC.role_cols, *key_cols]
    )
    return monitors.parity_alerts(
        read_audited_stream(spark, data_dir), SPEC, *key_cols, sink
    ).final()


def stream_attach_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Join the screening and prediction streams and count the decisions that disagree."""
    required_cols = {
        "screenings": [*CASE_COLUMNS, "screened_at"],
        "predictions": PREDICTION_COLUMNS,
    }
    sink = _create_sink(spark, data_dir, output_dir, every, **required_cols)
    streams = read_audited_stream(spark, data_dir), stream_table(
        spark, data_dir, "predictions"
    )
    return pairing.live_prediction_pairs(*streams, SPEC, "screened_at", sink).final()


def stream_delayed_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each group's confusion counts as outcomes arrive, possibly years after scoring."""
    required_cols = {"screenings": CASE_COLUMNS, "outcome_reports": REPORT_COLUMNS}
    sink = _create_sink(spark, data_dir, output_dir, every, **required_cols)
    streams = read_audited_stream(spark, data_dir), stream_table(
        spark, data_dir, "outcome_reports"
    )
    return pairing.live_confusion_counts(*streams, SPEC, sink).final()


def _create_sink(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    every: str | None,
    **needs: list[str],
) -> Sink:
    output_path = output_dir or make_unique_path(spark, "stream")
    return Sink(
        output_path, every, before_batch=NewFileValidator(spark, data_dir, **needs)
    )
