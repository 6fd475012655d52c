"""Each CSV file is parsed using its own header. All records, valid or malformed, are synthetic."""

import csv as plain_csv
import gzip
import io
import math
import random

import pytest
from pyspark.sql.types import StructType

from evenhand.plans.ingest import load_csv_files
from evenhand.sources import csv, files, headers, ordinary_csv
from evenhand.sources.files import MissingColumnsError
from evenhand.sources.table_sets import TableSet
from tests.compare import assert_rows

SCHEMA = StructType().add("age", "long").add("score", "long")
# Files are opened on the driver through Arrow, on executors, or through Spark's own connector.
HEADER_READ_SETTINGS = [
    ("FEW_FILES", 32),
    ("FEW_FILES", 0),
    ("ARROW_SCHEMES", {"file": "unknown"}),
]
READERS = {
    "strict": csv.scan_csv,
    "strict with a schema": lambda spark, path: csv.scan_csv(spark, path, SCHEMA),
    "ordinary": lambda spark, path: ordinary_csv.read_files(spark, path).records,
    "ordinary with a schema": (
        lambda spark, path: ordinary_csv.read_and_validate_files(
            spark, path, SCHEMA
        ).drop("reason", "line")
    ),
}


@pytest.mark.parametrize("setting, value", HEADER_READ_SETTINGS)
@pytest.mark.parametrize("reader", READERS)
def test_aligns_columns_by_name_and_skips_header_rows(
    spark, tmp_path, monkeypatch, reader, setting, value
):
    monkeypatch.setattr(files, setting, value)
    (tmp_path / "a.csv").write_text("age,score\n30,1\n")
    (tmp_path / "b [2].csv").write_bytes('﻿"Score",age\r\n2,40\r\n3,50'.encode())
    (tmp_path / "empty.csv").write_text("")
    (tmp_path / "later").mkdir()
    (tmp_path / "later" / "c.csv.gz").write_bytes(gzip.compress(b"\nscore,age\n4,60\n"))
    (tmp_path / "later" / "only a header.csv").write_text("score,age")
    df = READERS[reader](spark, str(tmp_path))
    assert df.dtypes == [("age", "bigint"), ("score", "bigint")]
    assert_rows(df, [(30, 1), (40, 2), (50, 3), (60, 4)])


@pytest.mark.parametrize("name", ["a.csv", "c.csv"])
@pytest.mark.parametrize("reader", READERS)
def test_missing_column_error_includes_file_name(spark, tmp_path, reader, name):
    (tmp_path / "b.csv").write_text("age,score\n30,1\n")
    (tmp_path / name).write_text("age\n40\n")
    with pytest.raises(
        MissingColumnsError, match=f"{name} lacks required columns: score$"
    ):
        READERS[reader](spark, str(tmp_path))


def test_header_read_consumes_only_start_of_file():
    class TrackingBytesIO(io.BytesIO):
        def close(self):
            self.n_read = self.tell()

    stream = TrackingBytesIO(b"a,b\n" + b"1,2\n" * 10**6)
    header = headers._read_first_record(stream, "big.csv", "utf-8", multi_line=True)
    assert header == ("a,b\n", ["a", "b"])
    assert stream.n_read <= 2**16


def test_schema_inference_uses_values_from_all_files(spark, tmp_path):
    columns = {
        "whole": ("+7", str(-(2**63)), "bigint", 7, -(2**63)),
        "too big": ("1", str(2**63), "double", 1.0, 2.0**63),
        "a.b": ("1", "-.5E1", "double", 1.0, -5.0),
        "endless": ("-inf", "Infinity", "double", -math.inf, math.inf),
        "gaps": ('"NA"', "3", "bigint", None, 3),
        "_unparsed": ("1", " 2", "string", "1", " 2"),
        "_metadata": ("1", "1f", "string", "1", "1f"),
        "two\nlines": ("007", "x", "string", "007", "x"),
        "void": ("#N/A N/A", '""', "string", None, None),
    }
    for file_index, step in enumerate((1, -1)):
        names = list(columns)[::step]
        lines = (
            [f'"{name}"' for name in names],
            [columns[name][file_index] for name in names],
        )
        (tmp_path / f"{file_index}.csv").write_text("\n".join(map(",".join, lines)))
    df = ordinary_csv.read_files(spark, str(tmp_path)).records
    assert df.dtypes == [(name, column[2]) for name, column in columns.items()]
    assert_rows(df, list(zip(*columns.values()))[3:])


def test_random_text_round_trips_across_csv_dialects(spark, tmp_path):
    rng, expected, null_values = random.Random(5), [], ("", "NA", "#NA")
    fragments = [
        "a",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r\n",
        "\r",
        "NA",
        "é",
        "\t",
        "#",
        "'",
        "😀",
    ]
    for file_index, ending in enumerate(["\n", "\r\n"] * 2):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(5))) for _ in range(1000)
        ]
        file_rows = [
            {"n": n, "x": text, "y": text[::-1]} for n, text in enumerate(texts)
        ]
        with open(
            tmp_path / f"{file_index}.csv", "w", encoding="utf-8", newline=""
        ) as file:
            writer = plain_csv.DictWriter(
                file, rng.sample("nxy", 3), lineterminator=ending
            )
            writer.writeheader()
            writer.writerows(file_rows)
        expected += [
            [None if value in null_values else value for value in row.values()]
            for row in file_rows
        ]
    assert_rows(
        ordinary_csv.read_files(spark, str(tmp_path)).records.select(*"nxy"), expected
    )


def test_load_overwrites_previous_output_and_quarantines_malformed_records(
    spark, tmp_path
):
    source = tmp_path / "a.csv"
    output = str(tmp_path / "out")
    source.write_text("old\n1\n")
    load_csv_files(spark, str(source), output)
    source.write_bytes("n;N;;n\n1;2.5;é;4\ntoo;short\n".encode("latin-1"))
    options = {"sep": ";", "encoding": "ISO-8859-1"}
    with pytest.raises(ValueError, match="1 records do not fit their header.*a.csv"):
        load_csv_files(spark, str(source), output, options, strict=True)
    assert TableSet(spark, output).read()["records"].columns == ["old"]

    loaded = load_csv_files(spark, str(source), output, options)
    stored = TableSet(spark, output).read()
    assert (
        loaded.columns == stored["records"].columns == ["n", "N_1", "unnamed_2", "n_2"]
    )
    assert_rows(stored["records"], [(1, 2.5, "é", 4)])
    assert_rows(stored["quarantine"].select("line"), [("too;short",)])
