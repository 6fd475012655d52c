"""Read tables with schema drift, where files store the same column in different types.

Producers use different tools. One writes 64-bit integers, another writes nullable integers as
doubles, and a third writes a label as a boolean. Spark reads all files with one schema and fails
on such a table. This module groups files by how they differ from the declared types, scans each
group with its stored types, and casts the values.

Casts never round or silently produce nulls. A score of 4.5 in an integer column fails any job that
evaluates the column, with the file name in the error. Files without drift use a regular scan with
predicate pushdown, and nothing is shuffled.

Timestamps may be stored in nanoseconds or as ISO strings. Strings with a time zone are converted to
UTC, and those without are assumed to be UTC. Plain numbers are rejected, as their unit is unknown.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType, StructField, StructType

from evenhand.functions.expressions import quoted
from evenhand.sources.files import input_file_path
from evenhand.sources.footers import NANOSECONDS, Footers
from evenhand.sources.storage import literal_path

TIMESTAMP_TYPE = "timestamp_ntz"

# A timestamp string must start with a full date and have at most microsecond precision.
EXACT_TIMESTAMP_PATTERN = r"\A\s*\d{4}-\d\d-\d\d(?!.*\.\d{6}0*[1-9])"
ZONED_TIMESTAMP_PATTERN = r":[\d.]+\s*[A-Za-z+-]"

# Maps each supported target type to the stored types that Spark can read without an explicit cast.
COMPATIBLE_TYPES = {
    "boolean": {"boolean"},
    "int": {"int"},
    "bigint": {"int", "bigint"},
    "double": {"int", "float", "double"},
    "string": {"string"},
    TIMESTAMP_TYPE: set(),
}

WHOLE = {"boolean", "int", "bigint"}
FRACTIONAL = {"float", "double"}

# The name and stored type of each column in a file that needs a cast.
SchemaDrift = tuple[tuple[str, str], ...]


def has_schema_drift(footers: Footers, column_names: Sequence[str]) -> bool:
    """Return whether any of the given columns differs in type or presence across files."""
    return any(
        len({columns.get(name.lower()) for columns in footers.values()}) > 1
        for name in column_names
    )


def has_nanoseconds(footers: Footers) -> bool:
    """Return whether any file has nanosecond timestamps, which Spark cannot read natively."""
    return any(NANOSECONDS in columns.values() for columns in footers.values())


def widen_schema(schema: StructType, footers: Footers) -> StructType:
    """Widen the columns of one file's schema whose numeric type varies across files.

    A column that any file stores in nanoseconds becomes a timestamp.
    """

    def widen_field(field: StructField) -> StructField:
        name = field.name.lower()
        stored_types = {
            columns[name] for columns in footers.values() if name in columns
        }
        if NANOSECONDS in stored_types:
            return StructField(field.name, DataType.fromDDL(TIMESTAMP_TYPE))
        if len(stored_types) < 2 or not stored_types <= WHOLE | FRACTIONAL:
            return field
        return StructField(
            field.name, DoubleType() if stored_types & FRACTIONAL else LongType()
        )

    return StructType(list(map(widen_field, schema)))


def group_files_by_drift(
    schema: StructType, footers: Footers
) -> dict[SchemaDrift, list[str]]:
    """Group files by schema drift. The key is empty for files compatible with ``schema``."""
    compatible_types = {
        name: COMPATIBLE_TYPES[dtype]
        for name, dtype in _get_column_types(schema).items()
        if dtype in COMPATIBLE_TYPES
    }
    files_by_drift = defaultdict(list)
    for file, columns in footers.items():
        stored_types = ((name, columns.get(name.lower())) for name in compatible_types)
        drift = tuple(
            (name, dtype)
            for name, dtype in stored_types
            if dtype and dtype not in compatible_types[name]
        )
        files_by_drift[drift].append(file)
    return dict(files_by_drift)


def read_converted(
    reader: DataFrameReader,
    schema: StructType,
    files_by_drift: Mapping[SchemaDrift, Sequence[str]],
    *extra_cols: Column,
) -> DataFrame:
    """Read all file groups cast to ``schema``, also selecting ``extra_cols`` from each scan."""
    target_types = _get_column_types(schema)

    def read_group(drift: SchemaDrift) -> DataFrame:
        stored_types = target_types | dict(drift)
        drifted_fields = {
            name: StructField(name, _get_scan_type(dtype)) for name, dtype in drift
        }
        group_reader = reader.schema(
            StructType([drifted_fields.get(field.name, field) for field in schema])
        )
        cast_cols = (
            _cast_or_raise(name, stored_types[name], dtype)
            for name, dtype in target_types.items()
        )
        return group_reader.parquet(*map(literal_path, files_by_drift[drift])).select(
            *cast_cols, *extra_cols
        )

    return reduce(DataFrame.union, map(read_group, files_by_drift))


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}


def _get_scan_type(stored_type: str) -> DataType:
    return LongType() if stored_type == NANOSECONDS else DataType.fromDDL(stored_type)


def _cast_to_timestamp(value: Column, stored_type: str) -> Column:
    """Cast a value to a UTC timestamp, or to null if it cannot be converted exactly."""

    def from_epoch_micros(micros: Column) -> Column:
        return F.timestamp_add(
            "MICROSECOND", micros, F.lit("1970-01-01").cast(TIMESTAMP_TYPE)
        )

    if stored_type == NANOSECONDS:
        return F.when(
            value % 1000 == 0,
            from_epoch_micros(F.call_function("div", value, F.lit(1000))),
        )
    if stored_type != "string":
        return F.lit(None).cast(TIMESTAMP_TYPE)
    utc_timestamp = from_epoch_micros(F.unix_micros(value.try_cast("timestamp")))
    parsed = F.when(value.rlike(ZONED_TIMESTAMP_PATTERN), utc_timestamp).otherwise(
        value.try_cast(TIMESTAMP_TYPE)
    )
    return F.when(value.rlike(EXACT_TIMESTAMP_PATTERN), parsed)


def _cast_or_raise(name: str, stored_type: str, target_type: str) -> Column:
    value = F.col(quoted(name))
    if stored_type == target_type:
        return value
    if stored_type in FRACTIONAL and target_type != "double":
        # Tools without nullable integers write missing values as NaN.
        value = F.when(~F.isnan(value), value)
    result = (
        _cast_to_timestamp(value, stored_type)
        if target_type == TIMESTAMP_TYPE
        else value.try_cast(target_type)
    )
    if target_type == TIMESTAMP_TYPE or stored_type == "string":
        is_valid = result.isNotNull()
    elif target_type == "string" or stored_type == NANOSECONDS:
        # A numeric code in place of a string label would match no group and be silently dropped.
        is_valid = F.lit(False)
    else:
        is_valid = result.try_cast(stored_type) == value
    message_parts = F.lit(
        f" holds a value of {name} that is no {target_type}: "
    ), value.cast("string")
    error = F.raise_error(F.concat(input_file_path(), *message_parts))
    return F.when(value.isNull() | is_valid, result).otherwise(error).alias(name)
