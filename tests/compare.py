"""Helpers for order-insensitive row comparison and running the reference SQL definitions."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from evenhand.plans import catalog

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def assert_rows(
    actual: DataFrame | Iterable, expected: Iterable, tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, comparing floats within ``tolerance``."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows = list(map(tuple, rows))
    expected_rows = list(map(tuple, expected))
    float_indices = {
        i
        for row in actual_rows
        for i, value in enumerate(row)
        if isinstance(value, float)
    }
    for row_list in (actual_rows, expected_rows):
        row_list.sort(key=lambda row: _sort_key(row, float_indices))
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}: {actual_rows[:5]} / {expected_rows[:5]}"
    for left, right in zip(actual_rows, expected_rows):
        rows_match = all(
            _values_equal(a, b, tolerance) for a, b in zip(left, right, strict=True)
        )
        assert rows_match, f"{left} is not {right}"


def assert_matches_definition(
    result: DataFrame, job: str, data_dir: Path | str
) -> None:
    """Assert that a job's result matches the schema and rows of its SQL definition."""
    expected = connect_duckdb(data_dir).sql(catalog.definitions()[job])
    types = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result.dtypes == list(zip(expected.columns, types))
    assert_rows(result, expected.fetchall())


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.read_parquet(str(files)).create_view(table_path.stem)
    return connection


def _sort_key(row: tuple, float_indices: set[int]) -> tuple:
    """Build a sort key with non-float columns first, so rounding errors cannot reorder rows."""
    exact_values = [str(value) for i, value in enumerate(row) if i not in float_indices]
    floats = (row[i] for i in sorted(float_indices))
    return exact_values, [
        (str(x), 0) if x is None or math.isnan(x) else ("", x) for x in floats
    ]


def _values_equal(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, (float, int)):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right
