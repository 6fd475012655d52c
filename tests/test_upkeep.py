"""Tests for incrementally updated tables: late rows, reruns, crash recovery and batch replays."""

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from evenhand.operators.upkeep import CaseTable, MonthlyCounts
from evenhand.plans import monitoring
from evenhand.plans.screenings import SPEC, read_all_screenings, read_audited_screenings
from evenhand.sources import deliveries
from evenhand.sources.files import MissingColumnsError
from evenhand.sources.tables import read_table
from evenhand.sources.versioned import VersionedTable
from tests.compare import assert_matches_definition, assert_rows
from tests.faults import Stop, get_file_mtimes, stop_before_marker
from tests.samples import (
    U,
    make_arrow_table,
    make_edge_case_tables,
    append_to_tables,
    make_outcome_report,
    make_screening,
)

JOBS = [monitoring.apply_outcome_reports, monitoring.incremental_audit]


@pytest.mark.parametrize("job, commits", [(JOBS[0], 2), (JOBS[0], 5), (JOBS[1], 2)])
def test_interrupted_run_resumes_after_new_data_arrives(
    spark, tmp_path, monkeypatch, job, commits
):
    tables = make_edge_case_tables()
    output_dir = tmp_path / "output"
    feeds = {name: tables[name] for name in ("screenings", "outcome_reports")}
    data_dir = append_to_tables(
        tmp_path / "data", **{name: rows[::2] for name, rows in feeds.items()}
    )
    with stop_before_marker("_commit.json", after=commits), pytest.raises(Stop):
        job(spark, data_dir, str(output_dir))
    append_to_tables(
        tmp_path / "data", **{name: rows[1::2] for name, rows in feeds.items()}
    )
    assert_matches_definition(
        job(spark, data_dir, str(output_dir)), job.__name__, data_dir
    )

    # With no new data, a rerun must not read any input rows or write any files.
    mtimes_before = get_file_mtimes(output_dir)
    monkeypatch.delattr(deliveries, "read_table")
    assert_matches_definition(
        job(spark, data_dir, str(output_dir)), job.__name__, data_dir
    )
    assert get_file_mtimes(output_dir) == mtimes_before


def test_equal_sized_batches_in_same_year_accumulate(spark, tmp_path):
    totals = []
    for folder, size in (("my data", 3), ("my data", 3), ("elsewhere", 2)):
        data_dir = append_to_tables(
            tmp_path / folder, screenings=[make_screening(1)] * size
        )
        totals.append(
            monitoring.incremental_audit(spark, data_dir, str(tmp_path)).first().n
        )
    assert totals == [3, 6, 8]


def test_resumes_from_moved_or_copied_data_dir_without_double_counting(spark, tmp_path):
    def get_audit_total(data_dir):
        return (
            monitoring.incremental_audit(spark, str(data_dir), str(tmp_path / "output"))
            .first()
            .n
        )

    for _ in range(2):
        append_to_tables(tmp_path / "first", screenings=[make_screening(1)] * 3)
    with stop_before_marker("_commit.json"), pytest.raises(Stop):
        get_audit_total(tmp_path / "first")
    moved_dir = (tmp_path / "first").rename(tmp_path / "moved")
    copied_dir = shutil.copytree(moved_dir, tmp_path / "deeper" / "copy")
    assert [get_audit_total(moved_dir), get_audit_total(copied_dir)] == [6, 6]
    assert (
        get_audit_total(append_to_tables(copied_dir, screenings=[make_screening(2)]))
        == get_audit_total(moved_dir)
        == 7
    )


def test_file_with_missing_column_can_be_fixed_and_retried(spark, tmp_path):
    data_dir = append_to_tables(tmp_path / "data", screenings=[])
    file = next(tmp_path.rglob("part-0.parquet"))
    arrow_table = make_arrow_table("screenings", [make_screening(1)])
    pq.write_table(arrow_table.drop_columns("decile_score"), file)
    with pytest.raises(MissingColumnsError):
        monitoring.incremental_audit(spark, data_dir, str(tmp_path))
    pq.write_table(arrow_table, file)
    assert monitoring.incremental_audit(spark, data_dir, str(tmp_path)).first().n == 1


def test_allows_special_characters_in_file_name_but_rejects_changed_content(
    spark, tmp_path
):
    data_dir = append_to_tables(tmp_path / "data", screenings=[make_screening(1)])
    file = next(tmp_path.rglob("part-0.parquet"))
    file = file.rename(file.with_name("week [1] 100%.parquet"))
    assert monitoring.incremental_audit(spark, data_dir, str(tmp_path)).first().n == 1
    file.write_bytes(file.read_bytes())
    assert monitoring.incremental_audit(spark, data_dir, str(tmp_path)).first().n == 1
    pq.write_table(make_arrow_table("screenings", [make_screening(2)]), file)
    with pytest.raises(ValueError, match="has changed"):
        monitoring.incremental_audit(spark, data_dir, str(tmp_path))


def test_late_screenings_join_unmatched_reports_and_erasures_are_permanent(
    spark, tmp_path
):
    def process_batch(**tables):
        data_dir = append_to_tables(tmp_path / "data", **tables)
        return monitoring.apply_outcome_reports(spark, data_dir, str(tmp_path))

    def read_output(name):
        return VersionedTable(spark, str(tmp_path / name)).read()

    initial_df = process_batch(
        screenings=[make_screening(1)],
        outcome_reports=[make_outcome_report(7, 2, label=1)],
    )
    assert_rows(initial_df, [(1, U, 3, 0, None)])
    assert_rows(read_output("unmatched_reports").select("report_id"), [(7,)])
    assert_rows(
        process_batch(outcome_reports=[make_outcome_report(8, 1, erase=True)]), []
    )
    assert_rows(read_output("cases"), [(1, None, None, None, None, None, True)])
    assert_rows(
        process_batch(screenings=[make_screening(1), make_screening(2)]),
        [(2, U, 3, 1, 7)],
    )
    assert read_output("unmatched_reports").isEmpty()


def test_applies_out_of_order_and_duplicate_reports_without_rewriting_cases(
    spark, tmp_path
):
    reports = [
        make_outcome_report(1, 1, label=1, day=5, year=2021),
        make_outcome_report(2, 1, label=0, day=4, year=2022),
        make_outcome_report(3, 2, label=1, year=2021),
        make_outcome_report(4, 2, erase=True, year=2022),
    ]
    screenings = [make_screening(1), make_screening(2), make_screening(3, label=9)]
    data_dir = append_to_tables(
        tmp_path / "data", screenings=screenings, outcome_reports=reports
    )
    reports_df = read_table(spark, data_dir, "outcome_reports")
    table = CaseTable(spark, SPEC, str(tmp_path))
    table.insert(read_all_screenings(spark, data_dir), "first")
    mtimes_before = get_file_mtimes(tmp_path / "cases")
    for batch_id, year in enumerate([2022, 2021, 2022]):
        table.apply(
            reports_df.filter(f"year(filed_at) = {year}"), str(batch_id), F.lit(year)
        )

    assert get_file_mtimes(tmp_path / "cases") == mtimes_before
    assert (
        VersionedTable(spark, str(tmp_path / "unmatched_reports")).read().count() == 6
    )
    expected = [(1, U, 1, 3, 1), (3, U, 9, 3, None)]
    assert_rows(table.read(), expected)
    table.compact()
    assert_rows(table.read(), expected)
    assert len(list((tmp_path / "cases").iterdir())) == 2


def test_replayed_batch_is_counted_once(spark, small, tmp_path):
    counts = MonthlyCounts(spark, SPEC, str(tmp_path), "screened_at", by=["agency_id"])
    for _ in range(2):
        counts.add(read_audited_screenings(spark, small), "monday", F.lit(7))
    assert_matches_definition(counts.read(), "incremental_audit", small)
