"""Helpers to unpivot columns into rows and add placeholder rows for missing groups."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.functions.expressions import named_exprs, quoted, text


def explode_rows(
    df: DataFrame, keep: Sequence[str], row_exprs: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Explode each row into one row per mapping of output column to SQL expression."""
    structs = (
        "struct("
        + ", ".join(f"{formula} AS {name}" for name, formula in row.items())
        + ")"
        for row in row_exprs
    )
    return df.select(*keep, F.expr(f"inline(array({', '.join(structs)}))"))


def unpivot_attributes(
    df: DataFrame, attributes: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot attributes into ``(*keep, attribute, grp)``, casting their values to strings."""
    if len(attributes) == 1:
        # Unlike unpivot, a projection preserves the input partitioning.
        (attribute,) = attributes
        return df.select(
            *keep,
            *named_exprs(attribute=text(attribute), grp=f"string({quoted(attribute)})"),
        )
    values = [F.expr(f"string({name}) AS {name}") for name in map(quoted, attributes)]
    return df.unpivot(list(keep), values, "attribute", "grp")


def expand_grouping_sets(
    df: DataFrame,
    columns: Sequence[str],
    subsets: Iterable[Iterable[str]],
    keep: Sequence[str],
) -> DataFrame:
    """Return ``(subset, *columns, *keep)`` per row and subset, nulling columns outside the subset.

    ``subset`` is a bitmask over ``columns``. Grouping the result emulates grouping sets, but the
    generated code does not grow with their number and so stays small enough for the JVM to compile.
    """
    masks = ", ".join(
        f"{sum(1 << columns.index(c) for c in subset)}L" for subset in subsets
    )
    masked_exprs = {
        column: f"if(getbit(subset, {bit}) = 1, {quoted(column)}, NULL)"
        for bit, column in enumerate(columns)
    }
    exploded_df = df.withColumn("subset", F.expr(f"explode(array({masks}))"))
    return exploded_df.select("subset", *named_exprs(**masked_exprs), *keep)


def literal_rows(spark: SparkSession, column: str, values: Iterable[Any]) -> DataFrame:
    """Create a single-column DataFrame from literal values."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(column)
    )


def with_placeholder_rows(
    df: DataFrame, column: str, values: Iterable[Any]
) -> DataFrame:
    """Append an otherwise null row per value, so grouping by ``column`` includes every value."""
    placeholders_df = literal_rows(df.sparkSession, column, values)
    return df.unionByName(placeholders_df, allowMissingColumns=True)
