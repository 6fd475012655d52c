"""Streaming jobs match their batch definitions regardless of arrival order or restarts."""

from datetime import date, datetime, timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from evenhand.plans import monitoring
from evenhand.plans.screenings import SPEC, read_audited_stream
from evenhand.sources.exports import select_quarantined_records, select_valid_records
from evenhand.sources.tables import NewFileValidator, stream_table
from evenhand.streaming import monitors, pairing
from evenhand.streaming.live import Sink
from tests.compare import assert_matches_definition, assert_rows
from tests.faults import stop_after_marker, stop_before_marker
from tests.samples import (
    START,
    P,
    U,
    make_arrow_table,
    make_edge_case_tables,
    append_to_tables,
    make_outcome_report,
    make_screening,
)

STREAMED_TABLES = ("screenings", "predictions", "outcome_reports", "export_files")


def append_sample_batch(folder, batch_index):
    tables = make_edge_case_tables()
    return append_to_tables(
        folder, **{name: tables[name][batch_index::3] for name in STREAMED_TABLES}
    )


@pytest.mark.parametrize(
    "job",
    [
        monitoring.stream_fairness_report,
        monitoring.stream_windowed_rates,
        monitoring.stream_parity_alerts,
        monitoring.stream_attach_predictions,
        monitoring.stream_delayed_outcomes,
    ],
)
def test_processes_rows_exactly_once_across_restarts(spark, awkward, tmp_path, job):
    output_dir = str(tmp_path / "output")
    data_dir = append_sample_batch(tmp_path / "data", 0)
    assert_matches_definition(job(spark, data_dir, output_dir), job.__name__, data_dir)

    append_sample_batch(tmp_path / "data", 1)
    for inject_fault in (stop_before_marker, stop_after_marker):
        with inject_fault("_commit.json"), pytest.raises(
            StreamingQueryException, match="stopped at"
        ):
            job(spark, data_dir, output_dir)

    append_sample_batch(tmp_path / "data", 2)
    result = job(spark, data_dir, output_dir)
    assert_matches_definition(result, job.__name__, awkward)

    if job is monitoring.stream_attach_predictions:
        pair_counts_df = (
            spark.read.parquet(f"{output_dir}/pairs")
            .groupBy("model_name", "grp")
            .count()
        )
        assert_rows(
            pair_counts_df, result.select("model_name", "grp", "n_pairs").collect()
        )


def test_export_ingestion_is_idempotent_on_batch_replay(spark, awkward, tmp_path):
    output_dir = tmp_path / "output"
    for batch_index in range(3):
        data_dir = append_sample_batch(tmp_path / "data", batch_index)
        result = monitoring.stream_csv_ingest(spark, data_dir, str(output_dir))
        # Delete the batch's checkpoint commit so the next run replays it.
        for commit_file in (output_dir / "progress" / "commits").glob(
            f"*{batch_index}*"
        ):
            commit_file.unlink()
    assert_matches_definition(result, "stream_csv_ingest", awkward)

    exports_df = spark.read.parquet(str(output_dir / "exports"))
    assert_matches_definition(
        select_quarantined_records(exports_df), "csv_quarantine", awkward
    )
    assert_matches_definition(
        select_valid_records(exports_df).drop("file_id", "line_no"), "scan_csv", awkward
    )


def test_late_rows_merge_and_retract_alerts_in_running_query(spark, tmp_path):
    ids = count()

    def make_rows(month, race, score, n=5):
        screened_at = datetime(2021, month, 1)
        return [
            make_screening(next(ids), race, score=score, screened_at=screened_at)
            for _ in range(n)
        ]

    def process_batch(rows):
        append_to_tables(tmp_path / "data", screenings=rows)
        monitor.query.processAllAvailable()
        return monitor.read().drop("agency_id")

    stream = read_audited_stream(
        spark, append_to_tables(tmp_path / "data", screenings=[])
    )
    sink = Sink(str(tmp_path / "output"), every="100 milliseconds")
    monitor = monitors.parity_alerts(stream, SPEC, "agency_id", "screened_at", sink)
    try:
        q1_start = date(2021, 1, 1)
        q3_start = date(2021, 7, 1)
        q1_and_q3_rows = (
            make_rows(1, U, 9)
            + make_rows(1, P, 1)
            + make_rows(7, U, 9)
            + make_rows(7, P, 1)
        )
        assert_rows(
            process_batch(q1_and_q3_rows),
            [(q1_start, 1, 10, 1.0), (q3_start, 1, 10, 1.0)],
        )
        assert_rows(
            process_batch(make_rows(4, U, 1) + make_rows(4, P, 9)),
            [(q1_start, 3, 30, 1.0)],
        )
        # The first quarter's gap drops to exactly the threshold, which is not a breach.
        assert_rows(
            process_batch(make_rows(1, P, 9, n=45)), [(date(2021, 4, 1), 2, 20, 1.0)]
        )
    finally:
        monitor.query.stop()


def test_new_file_with_missing_column_fails_running_query(spark, tmp_path):
    data_dir = append_to_tables(tmp_path / "data", screenings=[make_screening(1)])
    validator = NewFileValidator(spark, data_dir, screenings=SPEC.role_cols)
    sink = Sink(
        str(tmp_path / "output"), every="100 milliseconds", before_batch=validator
    )
    monitor = monitors.live_fairness_report(
        read_audited_stream(spark, data_dir), SPEC, sink
    )
    try:
        monitor.query.processAllAvailable()
        rows_before = monitor.read().collect()
        unscored_table = make_arrow_table(
            "screenings", [make_screening(2)]
        ).drop_columns("decile_score")
        pq.write_table(unscored_table, tmp_path / "late.parquet")
        (tmp_path / "late.parquet").rename(
            f"{data_dir}/screenings.parquet/late.parquet"
        )
        with pytest.raises(
            StreamingQueryException, match="late.parquet lacks .*: decile_score"
        ):
            monitor.query.awaitTermination(120)
        assert_rows(monitor.read(), rows_before)
    finally:
        monitor.query.stop()


def test_correction_reclassifies_screening_and_erasure_removes_it(spark, tmp_path):
    def process_batch(screenings=(), reports=()):
        data_dir = append_to_tables(
            tmp_path / "data", screenings=screenings, outcome_reports=reports
        )
        return monitoring.stream_delayed_outcomes(
            spark, data_dir, str(tmp_path / "output")
        )

    assert_rows(process_batch(reports=[make_outcome_report(1, 7, label=1, day=2)]), [])
    assert_rows(
        process_batch([make_screening(7, label=None, score=9)]), [(U, 1, 0, 0, 0, 0)]
    )
    assert_rows(
        process_batch(reports=[make_outcome_report(2, 7, label=0, day=3)]),
        [(U, 0, 1, 0, 0, 0)],
    )
    assert_rows(
        process_batch(reports=[make_outcome_report(3, 7, erase=True, day=1)]), []
    )


@pytest.mark.parametrize("feed", ["outcome_reports", "predictions"])
def test_state_lookups_per_batch_do_not_grow_with_history(
    spark, tmp_path, settings, feed
):
    settings("spark.sql.shuffle.partitions", "1")
    for day in range(20):
        # Each day's late rows reference one of the oldest screenings and one of the newest.
        late_id_pairs = list(enumerate([day, 640 * day + 100], 2 * day))
        base_prediction = {"model_name": "a", "scored_at": START, "pred": 1}
        data_dir = append_to_tables(
            tmp_path / "data",
            screenings=[make_screening(640 * day + offset) for offset in range(640)],
            outcome_reports=[
                make_outcome_report(key, case_id, label=1)
                for key, case_id in late_id_pairs
            ],
            predictions=[
                base_prediction | {"prediction_id": key, "screening_id": case_id}
                for key, case_id in late_id_pairs
            ],
        )
    streams = [stream_table(spark, data_dir, name, 1) for name in ("screenings", feed)]
    if feed == "predictions":
        monitor = pairing.live_prediction_pairs(
            *streams, SPEC, "screened_at", Sink(str(tmp_path))
        )
        assert_rows(monitor.final(), [("a", U, 40, 40, 40)])
    else:
        monitor = pairing.live_confusion_counts(*streams, SPEC, Sink(str(tmp_path)))
        assert_rows(monitor.final(), [(U, 0, 0, 20 * 640 - 40, 40, 0)])
    lookups = [
        sum(
            operator.customMetrics["rocksdbGetCount"]
            for operator in batch.stateOperators
        )
        for batch in monitor.query.recentProgress
    ]
    assert len(lookups) == 20 and 0 < sum(lookups[-5:]) <= 1.1 * sum(lookups[1:6])


def test_restart_with_more_salts_joins_existing_state(spark, tmp_path, settings):
    settings("spark.sql.shuffle.partitions", "1")
    base_prediction = {
        "screening_id": 7,
        "model_name": "a",
        "scored_at": START,
        "pred": 1,
    }
    late_predictions = [base_prediction | {"prediction_id": key} for key in range(20)]
    for num_salts, screenings, predictions in (
        (1, [make_screening(7)], []),
        (16, [], late_predictions),
    ):
        data_dir = append_to_tables(
            tmp_path / "data", screenings=screenings, predictions=predictions
        )
        streams = [
            stream_table(spark, data_dir, name)
            for name in ("screenings", "predictions")
        ]
        sink = Sink(str(tmp_path / "output"))
        monitor = pairing.live_prediction_pairs(
            *streams, SPEC, "screened_at", sink, salts=num_salts
        )
        result = monitor.final()
    assert_rows(result, [("a", U, 20, 20, 20)])


def test_stream_join_uses_one_state_lookup_and_one_write_per_row(spark, tmp_path):
    base_prediction = {"model_name": "a", "scored_at": START, "pred": 1}
    data_dir = append_to_tables(
        tmp_path / "data",
        screenings=[make_screening(key) for key in range(500)],
        predictions=[
            base_prediction | {"prediction_id": key, "screening_id": key}
            for key in range(500)
        ],
    )
    streams = [
        stream_table(spark, data_dir, name) for name in ("screenings", "predictions")
    ]
    monitor = pairing.live_prediction_pairs(
        *streams, SPEC, "screened_at", Sink(str(tmp_path))
    )
    assert_rows(monitor.final(), [("a", U, 500, 500, 500)])
    (batch,) = monitor.query.recentProgress
    for metric in ("rocksdbGetCount", "rocksdbPutCount"):
        assert (
            sum(operator.customMetrics[metric] for operator in batch.stateOperators)
            == 1000
        )


def test_stream_join_handles_late_rows_on_either_side_and_interrupted_writes(
    spark, tmp_path
):
    def make_predictions(screening_id, screened_at):
        day = timedelta(days=1)
        microsecond = timedelta(microseconds=1)
        base_prediction = {
            "screening_id": screening_id,
            "model_name": f"m{screening_id}",
            "pred": 1,
        }
        return [
            base_prediction | {"prediction_id": key, "scored_at": screened_at + delay}
            for key, delay in enumerate(
                [-microsecond, timedelta(), day, day + microsecond], 10 * screening_id
            )
        ]

    def process_batch(**tables):
        data_dir = append_to_tables(tmp_path / "data", **tables)
        return monitoring.stream_attach_predictions(
            spark, data_dir, str(tmp_path / "output")
        )

    early_time = datetime(1969, 12, 31, 23, 59)
    late_time = datetime(2031, 6, 1)
    process_batch(
        screenings=[make_screening(1, screened_at=early_time)],
        predictions=make_predictions(2, late_time),
    )
    screenings = [
        make_screening(1, screened_at=early_time),
        make_screening(2, score=9, screened_at=late_time),
    ]
    with stop_before_marker("1-to-1"), pytest.raises(
        StreamingQueryException, match="stopped at"
    ):
        process_batch(
            screenings=screenings, predictions=make_predictions(1, early_time)
        )
    with stop_after_marker("1-to-1"), pytest.raises(
        StreamingQueryException, match="stopped at"
    ):
        process_batch()
    result = process_batch(
        screenings=screenings,
        predictions=make_predictions(1, early_time) + make_predictions(2, late_time),
    )
    assert_rows(result, [("m1", U, 2, 2, 2), ("m2", U, 2, 2, 0)])
    pairs_df = spark.read.parquet(str(tmp_path / "output" / "pairs"))
    assert_rows(
        pairs_df.select("screening_id", "prediction_id"),
        [(1, 11), (1, 12), (2, 21), (2, 22)],
    )


def test_empty_sources_produce_no_pairs(spark, tmp_path):
    for name in ("screenings", "predictions"):
        (tmp_path / f"{name}.parquet").mkdir()
    assert_rows(monitoring.stream_attach_predictions(spark, str(tmp_path)), [])


def test_empty_source_produces_empty_report_and_preserves_session_config(
    spark, tmp_path
):
    (tmp_path / "screenings.parquet").mkdir()
    conf_before = spark.conf.getAll
    report_df = monitoring.stream_fairness_report(spark, str(tmp_path))
    assert_rows(report_df, [(0, 0, None, None, None, None, None)])
    assert spark.conf.getAll == conf_before
