"""Tests for reading CSV files and exports. All records, including corrupted ones, are synthetic."""

import random

import pytest
from pyspark.sql.types import StructType

from evenhand.plans import catalog, ingest, report
from evenhand.sources import csv
from evenhand.sources.table_sets import TableSet
from tests.compare import assert_rows
from tests.samples import HEADER, P, U, append_to_tables, make_export_file, record


def test_parses_duplicate_column_names_quotes_and_null_markers(spark, tmp_path):
    header = "score,note,Score,score_1,it's \\n"
    (tmp_path / "a.csv").write_bytes(
        f'\ufeff{header}\r\n1,"say ""hi"", go",N/A,x,1\r\n'.encode()
    )
    (tmp_path / "b.csv").write_text(f'{header}\n\n2, a\\b ,"7","N/A",2.5e0\ntoo,short')
    df = csv.scan_csv(spark, str(tmp_path))
    assert df.dtypes == [
        ("score", "bigint"),
        ("note", "string"),
        ("Score_1", "bigint"),
        ("score_1_1", "string"),
        ("it's \\n", "double"),
    ]
    assert_rows(df, [(1, 'say "hi", go', None, "x", 1.0), (2, " a\\b ", 7, None, 2.5)])


def test_malformed_records_are_tagged_with_rejection_reason(spark, tmp_path):
    lines = [
        "n,day",
        "1,2021-01-04",
        "1.0,2021-01-04",
        "2,someday",
        "3",
        "4,2021-01-04,extra",
    ]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    schema = StructType.fromDDL("n int, day date")
    assert_rows(
        csv.read_and_validate_csv(spark, str(tmp_path), schema).select(
            "reason", "line"
        ),
        zip(
            [None, "bad_integer", "bad_value", "field_count", "field_count"],
            [None, *lines[2:]],
        ),
    )
    # count() allows every column to be pruned, but must still exclude malformed records.
    assert csv.scan_csv(spark, str(tmp_path), schema).count() == 1


def test_schema_inference_fails_without_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("")
    with pytest.raises(ValueError, match="no header"):
        csv.scan_csv(spark, str(tmp_path))


def test_arbitrary_text_round_trips_through_export_files(spark, tmp_path):
    rng = random.Random(3)
    tokens = [
        "a",
        " ",
        ",",
        '"',
        "\\",
        "N/A",
        "é",
        "\t",
        "#",
        "'",
        "\0",
        "\u2028",
        "\uffff",
        "😀",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(3000)]
    texts.append("long, " * 50_000)

    def encode_field(text):
        skip_quoting = rng.random() < 0.5 and not set(text) & set('",')
        return text if skip_quoting else '"' + text.replace('"', '""') + '"'

    lines = [
        record(name=encode_field(text), charge=encode_field(text)) for text in texts
    ]
    data_dir = append_to_tables(
        tmp_path, export_files=[make_export_file(1, "\n".join([HEADER, *lines]))]
    )
    expected = [(None, None) if text in ("", "N/A") else (text, text) for text in texts]
    assert_rows(
        ingest.scan_csv(spark, data_dir).select("name", "c_charge_desc"), expected
    )
    assert ingest.csv_quarantine(spark, data_dir).isEmpty()


def test_bom_is_not_stripped_from_data_lines(spark, tmp_path):
    content = "\n".join([HEADER, *["\ufeff" + record()] * 20])
    quarantine_df = ingest.csv_quarantine(
        spark, append_to_tables(tmp_path, export_files=[make_export_file(1, content)])
    )
    assert_rows(quarantine_df.select("reason"), [("bad_integer",)] * 20)


@pytest.mark.parametrize(
    "stray, dtype",
    [
        ("+" + "9" * 20, "integer"),
        ("-1.5e-3", "double"),
        (" 3", "string"),
        ("NaN", "string"),
    ],
)
def test_single_value_in_any_file_determines_inferred_type(
    spark, tmp_path, stray, dtype
):
    files = [
        make_export_file(1, f"{HEADER}\n{record()}"),
        make_export_file(2, f"{HEADER}\n{record(age=stray)}"),
    ]
    types_df = ingest.infer_csv_types(
        spark, append_to_tables(tmp_path, export_files=files)
    )
    assert types_df.filter("column_name = 'age'").first().dtype == dtype


def test_jobs_handle_line_with_a_million_fields(spark, tmp_path):
    commas = "," * (2**20 + 5)
    content = "\n".join([HEADER, commas, record(charge=f'"{commas}"')])
    data_dir = append_to_tables(
        tmp_path / "data", export_files=[make_export_file(1, content)]
    )

    def run_job(job, *args):
        return catalog.discover_jobs()[job](spark, data_dir, *args)

    assert_rows(run_job("csv_quarantine"), [(1, 2, "field_count", commas)])
    assert_rows(run_job("scan_csv").select("c_charge_desc"), [(commas,)])
    assert_rows(run_job("stage_once"), [(1, 1, 1)])
    assert_rows(run_job("stream_csv_ingest"), [(1, 1, 0, 1, 1)])
    assert run_job("infer_csv_types").filter("is_numeric").count() == 9
    assert run_job("audit_end_to_end", str(tmp_path)).count() == 8
    quarantine_df = TableSet(spark, str(tmp_path)).read()["quarantine"]
    assert_rows(quarantine_df.select("reason", "line"), [("field_count", commas)])


def test_csv_audit_resolves_columns_by_name_and_rejects_missing_columns(
    spark, tmp_path
):
    def write_csv(name, lines, line_ending, step=1):
        text = "".join(
            ";".join(line.split(",")[::step]) + line_ending for line in lines
        )
        (tmp_path / "in" / name).write_bytes(text.encode())

    def run_audit(output_dir):
        paths = (str(tmp_path / "in"), str(output_dir))
        extra_cols = {"c_charge_desc": "string"}
        records_df = report.audit_csv_files(
            spark, *paths, {"sep": ";"}, more_columns=extra_cols
        )
        return records_df.select(
            "race", "decile_score", "c_charge_desc", "predicted_high_risk"
        )

    (tmp_path / "in").mkdir()
    header = HEADER.replace("decile_score,score_text", "review,score_text")
    write_csv(
        "a [1].csv",
        ["\ufeff" + header, record(U, score="7.0", charge='"a\r\nb\n;"')],
        "\r\n",
    )
    write_csv(
        "b.csv",
        [header, record(P, score="NULL", charge='"NA"'), "cut,short"],
        "\n",
        step=-1,
    )
    assert_rows(
        run_audit(tmp_path / "out"), [(U, 7, "a\r\nb\n;", 1), (P, None, None, 0)]
    )
    verdicts_df = (
        TableSet(spark, str(tmp_path / "out"))
        .read()["verdicts"]
        .filter("basis = 'labels'")
    )
    assert_rows(verdicts_df.select("ratio_ok", "difference_ok"), [(True, True)])

    write_csv("c.csv", [header.replace("priors_count", "priors")], "\n")
    with pytest.raises(ValueError, match="c.csv lacks required columns: priors_count"):
        run_audit(tmp_path / "never")
    assert not (tmp_path / "never").exists()
