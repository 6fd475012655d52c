"""Tests that a column missing from any Parquet file is never silently read as null."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from evenhand.plans import catalog, parity
from evenhand.plans.delivered import audit_deliveries
from evenhand.plans.screenings import read_all_screenings
from evenhand.sources import files, footers
from evenhand.sources.files import MissingColumnsError
from evenhand.sources.table_sets import TableSet
from tests.compare import assert_matches_definition, assert_rows
from tests.samples import P, U, make_arrow_table, load, make_screening

BIASED_ROWS = [
    make_screening(n, (U, P)[n % 2], label=n // 2, score=(9, 1)[n % 2])
    for n in range(4)
]
FAIR_ROWS = [make_screening(5, U, 0, 1), make_screening(6, P, 0, 1)]


def write(path, rows, without=(), step=1):
    table = make_arrow_table("screenings", rows).drop_columns(list(without))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table.select(table.column_names[::step]), path)


@pytest.fixture(params=["here", "on executors"])
def opened_anywhere(request, monkeypatch):
    if request.param == "on executors":
        monkeypatch.setattr(files, "FEW_FILES", 0)
        monkeypatch.delattr(files, "_HadoopFile")


@pytest.mark.parametrize("unscored", range(3))
def test_error_names_file_and_missing_column_regardless_of_file_order(
    spark, tmp_path, opened_anywhere, unscored
):
    for i in range(3):
        dropped_cols = ["decile_score"] if i == unscored else []
        write(
            tmp_path / "screenings.parquet" / f"week {i} 100%.parquet",
            BIASED_ROWS,
            dropped_cols,
        )
    error_pattern = (
        f"week {unscored} 100%.parquet lacks required columns: decile_score$"
    )
    for job in (
        "fairness_report",
        "prepare_audit_table",
        "feature_frame",
        "write_report",
    ):
        with pytest.raises(MissingColumnsError, match=error_pattern):
            catalog.discover_jobs()[job](spark, str(tmp_path))


@pytest.mark.parametrize("column", ["decile_score", "race", "two_year_recid"])
def test_missing_column_fails_only_jobs_that_use_it(spark, tmp_path, column):
    write(tmp_path / "screenings.parquet" / "a.parquet", BIASED_ROWS)
    write(tmp_path / "screenings.parquet" / "b.parquet", FAIR_ROWS, [column])
    for job in ("group_scorecard", "score_quartiles", "threshold_sweep"):
        with pytest.raises(
            Exception, match=f"b.parquet lacks required columns: {column}"
        ):
            catalog.discover_jobs()[job](spark, str(tmp_path)).collect()
    assert (
        read_all_screenings(spark, str(tmp_path)).drop(column).distinct().count() == 6
    )


def test_validation_accepts_null_reordered_uppercase_and_partition_columns(
    spark, small, tmp_path
):
    rows = load(small)
    table_dir = tmp_path / "decile_score=1" / "screenings.parquet"
    for race in (U, P):
        partition_rows = [row for row in rows if row["race"] == race]
        write(
            table_dir / f"race={race}" / "a.parquet", partition_rows, ["race"], step=-1
        )
    null_scores = make_arrow_table(
        "screenings", [make_screening(0, score=None)]
    ).drop_columns("race")
    (table_dir / "race=Other").mkdir()
    uppercase_table = null_scores.rename_columns(
        [name.upper() for name in null_scores.column_names]
    )
    pq.write_table(uppercase_table, table_dir / "race=Other" / "a.parquet")
    for job in ("fairness_report", "incremental_audit"):
        assert_matches_definition(
            catalog.discover_jobs()[job](spark, str(table_dir.parent)), job, small
        )

    write(table_dir / "race=Other" / "b.parquet", [], ["race", "decile_score"])
    with pytest.raises(
        MissingColumnsError, match="b.parquet lacks required columns: decile_score"
    ):
        parity.fairness_report(spark, str(table_dir.parent))


def test_reads_footers_of_files_only_spark_can_open(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "FEW_FILES", 0)
    monkeypatch.setattr(files, "ARROW_SCHEMES", {"file": "unknown"})
    pq.write_table(pa.table({"A": [1], "b": [2]}), tmp_path / "a.parquet")
    columns_by_file = footers.read_footer_columns(
        spark, files.list_files(spark, str(tmp_path))
    )
    assert list(columns_by_file.values()) == [{"a": "bigint", "b": "bigint"}]


def test_deliveries_with_missing_columns_raise_or_are_excluded(
    spark, tmp_path, opened_anywhere
):
    input_dir = tmp_path / "in [1]"
    output_dir = tmp_path / "out"
    write(
        input_dir / "a+b 1.parquet",
        BIASED_ROWS + BIASED_ROWS[:1],
        ["raw_score"],
        step=-1,
    )
    write(
        input_dir / "week=2" / "deep" / "er" / "rows",
        FAIR_ROWS + [make_screening(7, "Other")],
    )
    write(input_dir / "third" / "a.parquet", BIASED_ROWS)
    write(input_dir / "third" / "b.parquet", FAIR_ROWS, ["score_text", "race"])
    write(input_dir / "third" / "more" / "c.parquet", [], ["age"])
    write(input_dir / "void" / "a.parquet", [])
    with pytest.raises(
        MissingColumnsError, match="b.parquet lacks [a-z ]*: race, score_text"
    ):
        audit_deliveries(spark, f"{tmp_path}/in \\[1\\]", str(output_dir))
    assert not output_dir.exists()

    result_df = audit_deliveries(
        spark, f"{tmp_path}/in \\[1\\]", str(output_dir), set_aside=True
    )
    expected = [
        ("a+b 1", 5, None, 100.0, -100.0),
        ("2", 3, None, 0.0, None),
        ("third", 6, "age,race,score_text", None, None),
        ("void", 0, None, None, None),
        ("all", 8, None, 200 / 3, -100.0),
    ]
    assert_rows(result_df, expected)
    output_tables = TableSet(spark, str(output_dir)).read()
    rejected = {
        "third/b.parquet": ["race", "score_text"],
        "third/more/c.parquet": ["age"],
    }
    assert_rows(
        output_tables["refused_files"],
        [("third", *entry) for entry in rejected.items()],
    )
    metrics = dict(output_tables["metrics"].collect())
    assert len(metrics) == 8 and metrics["equal_opportunity_difference"] == 1


def test_truncated_file_is_reported_as_missing_all_columns(spark, tmp_path):
    write(tmp_path / "in" / "whole.parquet", FAIR_ROWS, ["sex"])
    # Simulate a file truncated by an interrupted upload.
    (tmp_path / "in" / "cut.parquet").write_text("PAR1")
    result_df = audit_deliveries(
        spark, str(tmp_path / "in"), str(tmp_path), ["age"], set_aside=True
    )
    truncated_row = ("cut", 0, "age,decile_score,race,two_year_recid", None, None)
    assert_rows(
        result_df,
        [truncated_row, ("whole", 2, None, 0.0, None), ("all", 2, None, 0.0, None)],
    )
