"""Validate the columns of every Parquet file in a table using footer metadata.

Spark silently reads a missing column as nulls. In an audit a null score flags nobody, so one such
file can make a biased score look fair. This module reads only footers, never rows, which
distinguishes an all-null column from a missing one. Nested fields are validated too: a cohort
missing its ``sex`` field would silently include both sexes.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from evenhand.sources.files import MissingColumnsError, group_files

PARTITION_DIR_PATTERN = re.compile(r"/([^/=]+)=[^/]*(?=/)")

# Maps Arrow primitive types to Spark types. Parquet stores a null-typed column as integers.
ARROW_TO_SPARK_TYPES = {
    "bool": "boolean",
    **dict.fromkeys(("null", "int8", "int16", "int32", "uint8", "uint16"), "int"),
    **dict.fromkeys(("int64", "uint32"), "bigint"),
    "uint64": "decimal(20,0)",
    "float": "float",
    "double": "double",
    **dict.fromkeys(("string", "large_string", "string_view"), "string"),
}

# Type name for the nanosecond timestamps that pandas writes, which Spark can read only as numbers.
NANOSECONDS = "nanoseconds"

# Maps each file to its lowercase column names and types. The type is ``None`` for other timestamps,
# nested columns and nested fields, which are keyed by dotted path.
Footers = Mapping[str, Mapping[str, str | None]]


def read_footer_columns(spark: SparkSession, files: Sequence[str]) -> Footers:
    """Read each file's columns from its footer. Truncated or non-Parquet files have no columns."""
    footers = {}
    for columns_json, file_group in group_files(spark, files, _describe_footer).items():
        footers |= dict.fromkeys(file_group, json.loads(columns_json))
    return footers


def parse_partition_columns(file: str, table_dir_name: str) -> set[str]:
    """Return a file's partition columns from ``name=value`` directories below the table's own."""
    relative_path = unquote(file).rpartition(f"/{table_dir_name}")[2]
    return set(PARTITION_DIR_PATTERN.findall(relative_path.lower()))


def find_missing_columns(
    footers: Footers, table_dir_name: str, expected_cols: Sequence[str]
) -> dict[str, list[str]]:
    """Map each file that lacks expected columns to those columns, matching case-insensitively."""
    missing_by_file = {}
    for file, columns in footers.items():
        present_cols = columns.keys() | parse_partition_columns(file, table_dir_name)
        if missing := [
            name for name in expected_cols if name.lower() not in present_cols
        ]:
            missing_by_file[file] = missing
    return missing_by_file


def check_columns(
    df: DataFrame,
    table_dir_name: str,
    required_cols: Sequence[str],
    footers: Footers | None = None,
) -> dict[str, Column]:
    """Validate a freshly read table's files and return an error expression per incomplete column.

    Raises :class:`MissingColumnsError` if any file lacks one of ``required_cols``. Any other
    missing column maps to an expression that raises the same message when evaluated, so only jobs
    that use the column fail. Pass ``footers`` to reuse footers that were already read.
    """
    footers = footers or read_footer_columns(df.sparkSession, df.inputFiles())
    root_by_path = {
        path: f.name
        for f in df.schema
        for path in _iter_spark_field_paths(f.name, f.dataType)
    }
    expected_cols = list(dict.fromkeys([*df.columns, *required_cols, *root_by_path]))
    missing_by_file = find_missing_columns(footers, table_dir_name, expected_cols)

    def filter_missing(columns: Sequence[str]) -> dict[str, list[str]]:
        filtered = {
            file: [
                n
                for n in missing
                if root_by_path.get(n, n) in columns
                and root_by_path.get(n) not in missing
            ]
            for file, missing in missing_by_file.items()
        }
        return {file: missing for file, missing in filtered.items() if missing}

    if missing_required := filter_missing(required_cols):
        raise MissingColumnsError(missing_required)
    return {
        field.name: F.raise_error(str(MissingColumnsError(files))).cast(field.dataType)
        for field in df.schema
        if (files := filter_missing([field.name]))
    }


def _describe_footer(opened: BinaryIO, _file: str) -> str:
    try:
        parquet_schema = pq.read_metadata(opened).schema
        arrow_schema = parquet_schema.to_arrow_schema()
    except pa.ArrowInvalid:
        parquet_schema = arrow_schema = []
    types = {
        path: None
        for field in arrow_schema
        for path in _iter_arrow_field_paths(field.name, field.type)
    }
    types |= {field.name: _to_spark_type(field.type) for field in arrow_schema}
    # Arrow also reports Spark's own INT96 timestamps as nanoseconds.
    types |= {
        leaf.path: None for leaf in parquet_schema if leaf.physical_type == "INT96"
    }
    return json.dumps(
        {name.lower(): dtype for name, dtype in types.items()}, sort_keys=True
    )


def _iter_arrow_field_paths(path: str, dtype: pa.DataType) -> Iterator[str]:
    """Yield the dotted paths of a column's nested fields, recursing into lists and map values."""
    if pa.types.is_struct(dtype):
        for field in dtype:
            yield f"{path}.{field.name}"
            yield from _iter_arrow_field_paths(f"{path}.{field.name}", field.type)
    elif dtype.num_fields:
        element_type = (
            dtype.item_type if pa.types.is_map(dtype) else dtype.field(0).type
        )
        yield from _iter_arrow_field_paths(path, element_type)


def _iter_spark_field_paths(path: str, dtype: DataType) -> Iterator[str]:
    """Yield nested field paths like :func:`_iter_arrow_field_paths`, but for a Spark type."""
    if isinstance(dtype, StructType):
        for field in dtype:
            yield f"{path}.{field.name}"
            yield from _iter_spark_field_paths(f"{path}.{field.name}", field.dataType)
    elif isinstance(dtype, ArrayType | MapType):
        element_type = (
            dtype.valueType if isinstance(dtype, MapType) else dtype.elementType
        )
        yield from _iter_spark_field_paths(path, element_type)


def _to_spark_type(dtype: pa.DataType) -> str | None:
    if pa.types.is_dictionary(dtype):
        dtype = dtype.value_type
    if pa.types.is_decimal(dtype):
        return f"decimal({dtype.precision},{dtype.scale})"
    if pa.types.is_timestamp(dtype) and dtype.unit == "ns":
        return NANOSECONDS
    return ARROW_TO_SPARK_TYPES.get(str(dtype))
