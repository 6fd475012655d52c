"""CLI tests that use the shared test SparkSession. All CSV records are synthetic."""

import re

import pytest

from evenhand import cli
from evenhand.plans import catalog
from evenhand.sources.table_sets import TableSet
from tests.compare import assert_matches_definition
from tests.samples import HEADER, P, U, record


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _cores: spark)


def test_list_describes_every_job(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == catalog.discover_jobs().keys()


def test_run_writes_result(spark, small, tmp_path):
    cli.main(["run", "group_scorecard", "--data", small, "--output", str(tmp_path)])
    output_df = spark.read.parquet(str(tmp_path / "group_scorecard"))
    assert_matches_definition(output_df, "group_scorecard", small)


@pytest.mark.parametrize(
    "job, message",
    [("group_size", "does not take --strict"), ("label_fairness_audit", "bad_label")],
)
def test_validation_error_prints_message_and_exits_nonzero(small, capsys, job, message):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["run", job, "--data", small, "--strict"])
    assert message in capsys.readouterr().err


def test_run_rejects_missing_columns_but_allows_empty_table_directory(
    spark, tmp_path, capsys
):
    (tmp_path / "screenings.parquet").mkdir()
    spark.range(1).toDF("agency_id").write.parquet(str(tmp_path / "agencies.parquet"))
    with pytest.raises(SystemExit):
        cli.main(["run", "fairness_rollup", "--data", str(tmp_path)])
    error_pattern = (
        r"agencies.parquet/part-\S+ lacks required columns: agency_name, district"
    )
    assert re.search(error_pattern, capsys.readouterr().err)


def test_report_accepts_columns_groups_threshold_and_positive_label(tmp_path, capsys):
    csv_path = tmp_path / "loans.csv"
    csv_path.write_text("zone,repaid,points\nn,1,0.9\nn,0,0.1\ns,1,0.2\ne,0,0.4\n")
    spec_args = (
        "--group zone --label repaid --score points --threshold 0.5 --positive-label 0"
    )
    cohort_args = "--privileged n --unprivileged s e"
    cli.main(
        [
            "report",
            str(csv_path),
            "--format",
            "csv",
            *spec_args.split(),
            *cohort_args.split(),
        ]
    )
    assert "|disparate_impact_predictions|2.0|" in capsys.readouterr().out.replace(
        " ", ""
    )


def test_audit_csv_handles_extra_columns(spark, tmp_path):
    lines = [
        record(U, "0", "9"),
        record(U, "1", "8"),
        record(P, "0", "1"),
        record(P, "1", "8"),
    ]
    csv_path = tmp_path / "scores.csv"
    malformed_line = record(age="unknown") + ",x"
    extended_lines = (f"{line},x" for line in lines)
    csv_path.write_text(
        "\n".join([f"{HEADER},reason", *extended_lines, malformed_line])
    )
    cli.main(["audit-csv", str(csv_path), "--output", str(tmp_path)])
    output_tables = TableSet(spark, str(tmp_path)).read()
    assert dict(output_tables["metrics"].collect())["fpr_gap_pp"] == 100
    assert output_tables["quarantine"].first().line == malformed_line


def test_load_csv_output_can_be_listed_and_audited(spark, tmp_path, capsys):
    csv_path = tmp_path / "scores.csv"
    output_dir = str(tmp_path / "loaded")
    csv_path.write_text(
        "\n".join([HEADER, record(U, "0", "9"), record(P, "0", "NULL")])
    )
    cli.main(["load-csv", str(csv_path), "--output", output_dir])
    cli.main(["tables", output_dir])
    records_path = f"{TableSet(spark, output_dir).location()}/records"
    assert records_path in capsys.readouterr().out
    cli.main(["audit-files", records_path, "--output", str(tmp_path / "audit")])
    assert "|all|2|NULL|100.0|NULL|" in capsys.readouterr().out.replace(" ", "")
