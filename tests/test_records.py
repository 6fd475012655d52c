"""Large CSV files are read in parallel across arbitrary split boundaries. All data is synthetic."""

import csv
import io
import random

import pytest

from evenhand.sources import headers, ordinary_csv, records
from tests.compare import assert_rows

FRAGMENTS = [
    "a",
    "é",
    " ",
    ",",
    ";",
    '"',
    '""',
    "\n",
    "\r\n",
    "\n\n",
    "\\",
    "\uffff",
    "\ufffe1",
]


@pytest.fixture
def tiny_splits(monkeypatch, settings):
    monkeypatch.setattr(headers, "LARGE_FILE_BYTES", 100)
    settings("spark.sql.files.maxPartitionBytes", "257")


@pytest.mark.parametrize("sep, ending", [(",", "\n"), (";", "\r\n")])
def test_rows_round_trip_through_large_and_small_files(
    spark, tmp_path, tiny_splits, sep, ending
):
    rng = random.Random(1)
    notes = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 8))) for _ in range(200)]
    # One field spans several splits and contains lines that resemble records and the header.
    notes[50:50] = [f"x{sep}1\n" * 200 + f"note{sep}id\n", "\ufeffmarked"]
    rows = [(note, row_id) for row_id, note in enumerate(notes)]
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=sep, lineterminator=ending).writerows(
        [("note", "id"), *rows]
    )
    (tmp_path / "a.csv").write_bytes(
        f"\ufeff{ending}{buffer.getvalue()}{ending}".encode()
    )
    (tmp_path / "b.csv").write_text(f"id{sep}note\n-1{sep}small\n")

    options = {"sep": sep}
    layouts = headers.read_layouts(spark, str(tmp_path), options)
    assert [layout.large for layout in layouts] == [True, False]
    loaded = ordinary_csv.read_files(spark, str(tmp_path), options)
    assert loaded.n_malformed == 0
    assert_rows(loaded.records, [*rows, ("small", -1)])


def test_split_read_matches_unsplit_on_stray_quotes_and_malformed_rows(
    spark, tmp_path, tiny_splits, monkeypatch
):
    lines = [
        "1,5'10\"",
        '2,"two\nlines"',
        '3,"shut"on',
        "4",
        '5,"a\nb",surplus',
        '6,""',
        "",
    ]
    (tmp_path / "a.csv").write_text(
        "\n".join(["id,note", *lines * 12, '8,"never\nclosed'])
    )
    split = ordinary_csv.read_files(spark, str(tmp_path))
    monkeypatch.setattr(headers, "LARGE_FILE_BYTES", 2**20)
    unsplit = ordinary_csv.read_files(spark, str(tmp_path))
    assert split.n_malformed == unsplit.n_malformed == 24
    assert_rows(split.records, unsplit.records.collect())
    assert_rows(split.malformed, unsplit.malformed.collect())


def test_oversized_record_from_unclosed_quote_raises_with_file_name(
    spark, tmp_path, tiny_splits, monkeypatch
):
    monkeypatch.setattr(records, "MAX_RECORD_BYTES", 500)
    (tmp_path / "open quote.csv").write_text(
        'id,note\n1,fine\n2,"open\n' + "3,lost\n" * 100
    )
    with pytest.raises(ValueError, match="record 3 of .*open quote.csv has 708 bytes"):
        ordinary_csv.read_files(spark, str(tmp_path))
