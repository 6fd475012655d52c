"""Schema drift tests: files with mixed column types match a single-file audit or are rejected."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from evenhand.plans import catalog, parity
from evenhand.plans.delivered import audit_deliveries
from evenhand.sources.files import MissingColumnsError
from evenhand.sources.tables import read_parquet, read_table
from tests.compare import assert_matches_definition, assert_rows
from tests.samples import P, U, make_arrow_table, load, make_screening

DICTIONARY_TYPE = pa.dictionary(pa.int8(), pa.string())

# Column type overrides that simulate five producers writing the same rows.
SCHEMA_VARIANTS = [
    {},
    {
        "decile_score": pa.int64(),
        "two_year_recid": pa.float64(),
        "race": DICTIONARY_TYPE,
    },
    {
        "decile_score": pa.float32(),
        "two_year_recid": pa.int8(),
        "race": pa.large_string(),
    },
    {"decile_score": pa.string(), "screening_id": pa.uint64(), "agency_id": pa.int32()},
    {"decile_score": pa.decimal128(12, 2), "age": pa.int16(), "person_id": pa.string()},
]


def write(path, rows, without=(), **overrides):
    """Write screenings to Parquet. Each override casts a column or replaces it with an array."""
    table = make_arrow_table("screenings", rows).drop_columns(list(without))
    for name in overrides.keys() & table.column_names:
        override = overrides[name]
        values = (
            table[name].cast(override)
            if isinstance(override, pa.DataType)
            else override
        )
        table = table.set_column(table.column_names.index(name), name, values)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path)


@pytest.mark.parametrize(
    "job", ["fairness_report", "prepare_audit_table", "incremental_audit"]
)
def test_schema_drift_does_not_change_audit_results(spark, small, tmp_path, job):
    rows = load(small)
    for i, types in enumerate(SCHEMA_VARIANTS):
        file_rows = rows[i :: len(SCHEMA_VARIANTS)]
        write(tmp_path / "screenings.parquet" / f"[{i}].parquet", file_rows, **types)
    assert_matches_definition(
        catalog.discover_jobs()[job](spark, str(tmp_path)), job, small
    )


def test_partition_discovery_and_column_validation_work_with_schema_drift(
    spark, small, tmp_path
):
    table_dir = tmp_path / "screenings.parquet"
    for race, types in zip((U, P), SCHEMA_VARIANTS):
        partition_rows = [row for row in load(small) if row["race"] == race]
        write(
            table_dir / f"race={race}" / "a.parquet", partition_rows, ["race"], **types
        )
    report_df = parity.fairness_report(spark, str(tmp_path))
    assert_matches_definition(report_df, "fairness_report", small)

    write(
        table_dir / "race=Other" / "b.parquet",
        [],
        ["race", "decile_score"],
        **SCHEMA_VARIANTS[1],
    )
    with pytest.raises(
        MissingColumnsError, match="b.parquet lacks required columns: decile_score"
    ):
        parity.fairness_report(spark, str(tmp_path))


def test_casts_nans_booleans_and_null_type_columns_to_declared_schema(spark, tmp_path):
    write(
        tmp_path / "screenings.parquet",
        [make_screening(i) for i in range(3)],
        decile_score=pa.array([7.0, math.nan, None]),
        two_year_recid=pa.array([True, False, None]),
        race=pa.nulls(3),
        sex=pa.array([math.nan] * 3),
    )
    screenings_df = read_table(spark, str(tmp_path), "screenings")
    result_df = screenings_df.select("decile_score", "two_year_recid", "race", "sex")
    assert [dtype for _, dtype in result_df.dtypes] == [
        "int",
        "int",
        "string",
        "string",
    ]
    assert_rows(result_df, [(7, 1, None, None), (None, 0, None, None), (None,) * 4])


@pytest.mark.parametrize(
    "column, value",
    [
        ("decile_score", 4.5),
        ("decile_score", 2**40),
        ("two_year_recid", "yes"),
        ("race", 2),
    ],
)
def test_unsafe_cast_fails_only_jobs_that_use_the_column(
    spark, tmp_path, column, value
):
    table_dir = tmp_path / "screenings.parquet"
    write(table_dir / "a.parquet", [make_screening(1)])
    write(table_dir / "b 1.parquet", [make_screening(2)], **{column: pa.array([value])})
    with pytest.raises(
        Exception, match=f"b 1.parquet holds a value of {column} .*: {value}"
    ):
        parity.fairness_report(spark, str(tmp_path)).collect()
    assert (
        read_table(spark, str(tmp_path), "screenings").drop(column).distinct().count()
        == 2
    )


def test_deliveries_with_different_column_types_are_combined(spark, tmp_path):
    rows = [
        make_screening(n, (U, P)[n % 2], label=n // 2, score=(9, 1)[n % 2])
        for n in range(4)
    ]
    for i, types in enumerate(SCHEMA_VARIANTS):
        write(tmp_path / "in" / f"{i}.parquet", rows, **types)
    expected = [(str(i), 4, None, 100.0, -100.0) for i in range(len(SCHEMA_VARIANTS))]
    result_df = audit_deliveries(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert_rows(result_df, [*expected, ("all", 20, None, 100.0, -100.0)])


def test_widens_types_when_no_schema_is_declared(spark, tmp_path):
    partitions = {
        "x": {"score": [3], "label": [True]},
        "y": {"score": [4.5], "label": [0]},
    }
    for group, columns in partitions.items():
        (tmp_path / f"group={group}").mkdir()
        pq.write_table(pa.table(columns), tmp_path / f"group={group}" / "a.parquet")
    df = read_parquet(spark, str(tmp_path), ["score", "label", "group"])
    assert df.dtypes == [("score", "double"), ("label", "bigint"), ("group", "string")]
    assert_rows(df, [(3.0, 1, "x"), (4.5, 0, "y")])
