"""Rerun and crash recovery tests for staging, stored reports and versioned tables."""

import os
import shutil
from itertools import permutations
from pathlib import Path
from unittest.mock import Mock

import pytest

from evenhand.operators.validation import InvalidDataError
from evenhand.plans import ingest, preparation, report
from evenhand.plans.screenings import read_all_screenings
from evenhand.sources import sinks, staging, storage, table_sets
from evenhand.sources.digests import compute_file_digests
from evenhand.sources.table_sets import TableSet
from evenhand.sources.versioned import VersionedTable
from tests.compare import assert_matches_definition, assert_rows
from tests.faults import Stop, get_file_mtimes, stop_before_marker
from tests.samples import (
    HEADER,
    append_to_tables,
    make_export_file,
    make_df,
    load,
    record,
)


def test_scratch_paths_use_configured_checkpoint_dir():
    session = Mock(**{"conf.get.return_value": "hdfs://shared/checkpoints/"})
    assert storage.make_unique_path(session, "job").startswith(
        "hdfs://shared/checkpoints/job-"
    )


def test_cluster_session_requires_checkpoint_dir():
    context = Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    session = Mock(sparkContext=context, **{"conf.get.return_value": None})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_root(session)


def test_local_session_creates_checkpoint_dir_when_unset():
    context = Mock(
        master="local[2]", **{"getCheckpointDir.side_effect": [None, "file:/made"]}
    )
    session = Mock(sparkContext=context, **{"conf.get.return_value": None})
    assert storage.get_shared_root(session) == "file:/made"
    assert Path(context.setCheckpointDir.call_args.args[0]).is_dir()


@pytest.mark.parametrize("job", [ingest.stage_once, ingest.scan_csv])
def test_completed_staging_is_reused_without_source(spark, small, tmp_path, job):
    first_run_rows = job(spark, small, str(tmp_path)).collect()
    mtimes_before = get_file_mtimes(tmp_path)
    assert_rows(job(spark, str(tmp_path / "gone"), str(tmp_path)), first_run_rows)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_interrupted_staging_is_rebuilt(spark, small, awkward, tmp_path):
    with stop_before_marker(staging.COMPLETE_MARKER), pytest.raises(Stop):
        ingest.stage_once(spark, awkward, str(tmp_path))
    assert_matches_definition(
        ingest.stage_once(spark, small, str(tmp_path)), "stage_once", small
    )


def test_empty_target_dir_is_not_treated_as_staged(spark, tmp_path):
    assert staging.stage_once(spark, spark.range(3), str(tmp_path)).count() == 3


def test_missing_staged_file_raises(spark, tmp_path):
    staging.stage_once(spark, spark.range(3), str(tmp_path))
    next(tmp_path.rglob("*.parquet")).unlink()
    with pytest.raises(OSError, match="files have changed"):
        staging.stage_once(spark, spark.range(3), str(tmp_path))


@pytest.mark.parametrize("job", [ingest.stage_once, ingest.scan_csv])
def test_rejects_modified_file_with_same_size_and_mtime(spark, small, tmp_path, job):
    job(spark, small, str(tmp_path))
    file = max(
        tmp_path.glob("*/data-*/**/part-*"), key=lambda path: path.stat().st_size
    )
    file_stat = file.stat()
    content = bytearray(file.read_bytes())
    # Corrupt one byte and delete the CRC file so the file system's own checksum cannot detect it.
    content[len(content) // 2] ^= 1
    file.write_bytes(content)
    file.with_name(f".{file.name}.crc").unlink()
    os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    with pytest.raises(OSError, match=f"files have changed: [^,]*{file.name}$"):
        job(spark, small, str(tmp_path))


def test_rejects_staged_file_with_swapped_lines(spark, small, tmp_path):
    ingest.scan_csv(spark, small, str(tmp_path))
    file = max(tmp_path.glob("*/data-*/part-*"), key=lambda path: path.stat().st_size)
    header, first, second, rest = file.read_bytes().split(b"\n", 3)
    file.write_bytes(b"\n".join([header, second, first, rest]))
    file.with_name(f".{file.name}.crc").unlink()
    with pytest.raises(OSError, match=f"files have changed: {file.name}$"):
        ingest.scan_csv(spark, small, str(tmp_path))


def test_digest_depends_on_line_order_but_not_input_splits(spark, tmp_path, settings):
    for index, lines in enumerate(permutations(["one", "", "the third line", "four"])):
        (tmp_path / f"{index}.txt").write_text("\n".join(lines) + "\n")
    unsplit_digests = dict(compute_file_digests(spark, [str(tmp_path)]).collect())
    assert len(set(unsplit_digests.values())) == 24

    settings("spark.sql.files.openCostInBytes", "0")
    settings("spark.sql.files.maxPartitionBytes", "7")
    assert (
        dict(compute_file_digests(spark, [str(tmp_path)]).collect()) == unsplit_digests
    )


def test_staging_allows_new_path_and_split_size_but_rejects_extra_files(
    spark, tmp_path, settings
):
    staging.stage_once(spark, spark.range(20_000), str(tmp_path / "here"))
    copied_dir = shutil.copytree(tmp_path / "here", tmp_path / "over" / "there")
    settings("spark.sql.files.maxPartitionBytes", "5000")
    assert staging.stage_once(spark, spark.range(0), str(copied_dir)).count() == 20_000
    file = next(copied_dir.rglob("*.parquet"))
    shutil.copy(file, file.with_name("again.parquet"))
    with pytest.raises(OSError, match="files have changed: again.parquet$"):
        staging.stage_once(spark, spark.range(0), str(copied_dir))


def test_report_tables_are_replaced_atomically(spark, tmp_path):
    def write_tables(**row_counts):
        tables = {
            name: lambda n=n: spark.range(int(n)) for name, n in row_counts.items()
        }
        return table_sets.write_report(tables, str(tmp_path), "json")

    def get_row_counts():
        return {name: df.count() for name, df in table_set.read().items()}

    table_set = TableSet(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table_set.read()
    assert_rows(write_tables(a=1, b=0, c=1), [("a", 1), ("b", 0), ("c", 1)])
    first_snapshot = table_set.read()
    with pytest.raises(ValueError):
        write_tables(a=2, b="fails")
    with stop_before_marker("_commit.json"), pytest.raises(Stop):
        write_tables(a=3, b=3)
    assert get_row_counts() == {"a": 1, "b": 0, "c": 1}

    write_tables(a=4, b=4)
    assert get_row_counts() == {"a": 4, "b": 4}
    assert first_snapshot["a"].count() == 1 and len(table_set.superseded()) == 3
    assert spark.read.json(f"{table_set.location()}/b").count() == 4


def test_audit_writes_all_tables_and_manifest_after_strict_mode_failure(
    spark, awkward, tmp_path
):
    def read_output(name):
        return TableSet(spark, str(tmp_path)).read()[name]

    with pytest.raises(InvalidDataError):
        report.audit_end_to_end(spark, awkward, str(tmp_path), strict=True)
    assert TableSet(spark, str(tmp_path)).read().keys() == {"quarantine"}

    # Simulate the partial file left by a crash in the middle of a write.
    partial_file = (
        tmp_path / "tables" / "v0000000002-stopped" / "metrics" / "part-0.parquet"
    )
    partial_file.parent.mkdir(parents=True)
    partial_file.write_text("PAR1")
    metrics_df = report.audit_end_to_end(spark, str(tmp_path / "gone"), str(tmp_path))
    assert_matches_definition(metrics_df, "audit_end_to_end", awkward)

    row_counts = dict(read_output("manifest").collect())
    assert row_counts == {name: read_output(name).count() for name in row_counts}
    assert row_counts.keys() == {
        "outcome_by_race",
        "outcome_by_sex",
        "actual_vs_predicted",
        "confusion_pct",
        "score_distribution",
        "score_histogram",
        "score_box",
        "verdicts",
        "profile",
        "group_scorecard",
        "metrics",
        "quarantine",
    }
    assert dict(read_output("quarantine").groupBy("reason").count().collect()) == {
        "field_count": 14,
        "bad_integer": 12,
        "bad_label": 4,
        "bad_sex": 2,
        "missing_feature": 2,
    }
    malformed_df = read_output("quarantine").filter("malformed")
    lines_df = malformed_df.select("file_id", "line_no", "reason", "line")
    assert_matches_definition(lines_df, "csv_quarantine", awkward)
    assert_rows(read_output("profile").drop("predicted_pct"), [(20, 15, 2, -4, 9)])


def test_strict_mode_tolerates_malformed_lines_and_unaudited_groups(spark, tmp_path):
    content = "\n".join([HEADER, record(), record(age="old"), record("Other", sex="?")])
    data_dir = append_to_tables(tmp_path, export_files=[make_export_file(1, content)])
    assert report.audit_end_to_end(spark, data_dir, strict=True).count() == 8


@pytest.mark.parametrize("job", [report.write_report, preparation.prepare_audit_table])
def test_rerun_overwrites_tables_and_preserves_other_files(
    spark, awkward, small, tmp_path, job
):
    (tmp_path / "notes.txt").write_text("mine")
    job(spark, awkward, str(tmp_path))
    assert_matches_definition(job(spark, small, str(tmp_path)), job.__name__, small)
    assert (tmp_path / "notes.txt").read_text() == "mine"


@pytest.mark.parametrize("format", ["parquet", "csv", "json", "orc"])
def test_tables_round_trip_in_every_format(spark, tmp_path, format):
    rows = [(' Nørd, "A"\nB ', 0.1), (None, None), ("", 1 / 3)]
    df = make_df(spark, rows, "name string, share double")
    assert_rows(sinks.write_table(df, str(tmp_path), "shares", format), rows)


@pytest.mark.parametrize("name", ["", "..", "a/b"])
def test_rejects_path_traversal_in_table_name(spark, tmp_path, name):
    with pytest.raises(ValueError, match="plain word"):
        sinks.write_table(spark.range(1), str(tmp_path), name)


def test_writes_one_partition_per_distinct_value(spark, awkward, tmp_path):
    slices = sinks.write_slices(
        read_all_screenings(spark, awkward), "race", str(tmp_path)
    )
    rows = load(awkward)
    races = {row["race"] for row in rows}
    assert len(list(tmp_path.glob("slices/*=*"))) == len(races)
    for race in races:
        expected = [(row["screening_id"], race) for row in rows if row["race"] == race]
        assert_rows(
            sinks.read_slice(slices, "race", race).select("screening_id", "race"),
            expected,
        )


def test_commit_overwrites_rows_and_append_adds_rows(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.commit(spark.range(1), "first")
    table.append(spark.range(1, 2), "more")
    reopened = VersionedTable(spark, str(tmp_path))
    assert_rows(reopened.read(), [(0,), (1,)])
    reopened.commit(spark.range(5, 6), "anew")
    assert reopened.batches == ["first", "more", "anew"]
    assert_rows(reopened.read(), [(5,)])
    assert_rows(spark.read.parquet(*reopened.superseded()), [(0,), (1,)])


def test_retains_versions_from_previous_runs(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).commit(spark.range(1), "earlier run")
    mtimes_before = get_file_mtimes(tmp_path)
    table = VersionedTable(spark, str(tmp_path))
    for size in (3, 2, 0):
        table.commit(spark.range(size), str(size))
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    assert len(list(tmp_path.iterdir())) == 3
    assert table.read().isEmpty()
