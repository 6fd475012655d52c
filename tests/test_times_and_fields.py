"""Tests for reading files with different timestamp encodings or missing nested fields."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from evenhand.sources.files import MissingColumnsError
from evenhand.sources.tables import read_raw_table, read_parquet, read_table
from tests.compare import assert_rows

# This time falls in a daylight saving gap, so it does not exist in the session time zone.
TIMESTAMP = datetime(2021, 3, 14, 2, 30, 0, 123456)


def write(data_dir, table, file, columns, **options):
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(pa.table(columns), table_dir / f"{file}.parquet", **options)


def select_filing_times(table):
    return table.selectExpr("string(filed_at)")


def test_all_timestamp_encodings_read_as_same_value(spark, tmp_path):
    timestamp_strings = [
        str(TIMESTAMP),
        "2021-03-14T02:30:00.123456000Z",
        "2021-03-14 04:30:00.123456+02:00",
    ]
    timestamp_types = [
        pa.timestamp(unit, zone) for unit in ("ns", "us") for zone in (None, "UTC")
    ]
    arrays = [pa.array([TIMESTAMP, None], dtype) for dtype in timestamp_types] + [
        pa.array(timestamp_strings),
        pa.nulls(1),
    ]
    for index, times in enumerate(arrays):
        write(tmp_path, "screenings", index, {"filed_at": times})
    int96_columns = {"filed_at": pa.array([TIMESTAMP])}
    write(
        tmp_path,
        "screenings",
        "old",
        int96_columns,
        use_deprecated_int96_timestamps=True,
    )
    times = select_filing_times(read_table(spark, str(tmp_path), "screenings"))
    assert_rows(times, [(str(TIMESTAMP),)] * 8 + [(None,)] * 5)


def test_reads_table_with_only_nanosecond_timestamps(spark, tmp_path):
    before_epoch = pa.array([-1000], pa.timestamp("ns"))
    write(tmp_path, "screenings", "a", {"filed_at": before_epoch, "age": [30]})
    raw_df = read_raw_table(spark, str(tmp_path), "screenings", ["age"])
    assert_rows(select_filing_times(raw_df), [("1969-12-31 23:59:59.999999",)])


@pytest.mark.parametrize("units", [("ns", "us"), ("us", "ns")])
def test_reads_mixed_timestamp_units_without_declared_schema(spark, tmp_path, units):
    for index, unit in enumerate(units):
        times = pa.array([TIMESTAMP], pa.timestamp(unit))
        write(tmp_path, "own", index, {"filed_at": times, "age": [30]})
    df = read_parquet(spark, f"{tmp_path}/own.parquet", ["age"])
    assert_rows(select_filing_times(df), [(str(TIMESTAMP),)] * 2)


@pytest.mark.parametrize(
    "times",
    [
        pa.array([1001], pa.timestamp("ns")),
        pa.array(["2021-03-14 02:30:00.1234567"]),
        pa.array(["2021"]),
        pa.array(["2021-02-30"]),
        pa.array([1615689000]),
    ],
)
def test_rejects_sub_microsecond_ambiguous_or_invalid_timestamps(
    spark, tmp_path, times
):
    write(tmp_path, "screenings", "vague", {"filed_at": times})
    with pytest.raises(Exception, match="vague.parquet holds a value of filed_at"):
        select_filing_times(read_table(spark, str(tmp_path), "screenings")).collect()


@pytest.mark.parametrize("incomplete", "ac")
def test_rejects_missing_cohort_field_regardless_of_file_order(
    spark, tmp_path, incomplete
):
    entry = {"RACE": "Asian", "c_charge_degree": "F"}
    for file, cohort in (("b", [entry | {"sex": "Male"}]), (incomplete, [entry])):
        write(
            tmp_path, "audit_specs", file, {"spec_name": [file], "privileged": [cohort]}
        )
    message = rf"{incomplete}.parquet lacks required columns: privileged\.sex"
    with pytest.raises(MissingColumnsError, match=f"{message}$"):
        read_table(spark, str(tmp_path), "audit_specs", needs=["privileged"])
    with pytest.raises(MissingColumnsError, match="columns: unprivileged$"):
        read_table(spark, str(tmp_path), "audit_specs", needs=["unprivileged"])

    specs_df = read_table(spark, str(tmp_path), "audit_specs")
    assert_rows(specs_df.select("spec_name"), [("b",), (incomplete,)])
    with pytest.raises(Exception, match=message):
        specs_df.select("privileged").collect()


def test_validates_nested_fields_at_any_depth(spark, tmp_path):
    for file, field_names in (("a", ["low", "high"]), ("b", ["low"])):
        value_type = pa.struct(
            {"limits": pa.struct(dict.fromkeys(field_names, pa.int32()))}
        )
        write(
            tmp_path,
            "own",
            file,
            {"bands": pa.nulls(1, pa.map_(pa.string(), value_type))},
        )
    with pytest.raises(
        MissingColumnsError, match=r"b.parquet lacks .*: bands\.limits\.high$"
    ):
        read_parquet(spark, f"{tmp_path}/own.parquet", ["bands"])
