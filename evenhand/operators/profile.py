"""Data profiling: table shape, column types and distinct group values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from evenhand.functions.counts import sum_counts, count_aggregates
from evenhand.functions.expressions import any_of, named_exprs
from evenhand.functions.metrics import metric_columns
from evenhand.functions.reshape import unpivot_attributes, literal_rows
from evenhand.operators.cases import with_standard_columns
from evenhand.spec import AuditSpec


def dataset_profile(
    df: DataFrame, spec: AuditSpec, n_cols: int | None = None
) -> DataFrame:
    """Return one summary row: ``(n_rows, n_cols, n_groups, min_score, max_score, predicted_pct)``.

    Pass ``n_cols`` when ``df`` is a pre-aggregated version of a wider table.
    """
    per_group = (
        with_standard_columns(df, spec)
        .groupBy("grp")
        .agg(*count_aggregates(), *named_exprs(low="min(score)", high="max(score)"))
    )
    overall = per_group.agg(
        *sum_counts(["n", "flagged"]),
        *named_exprs(
            n_groups="count(grp)", min_score="min(low)", max_score="max(high)"
        ),
    )
    return overall.select(
        *named_exprs(n_rows="n", n_cols=str(n_cols or len(df.columns))),
        "n_groups",
        "min_score",
        "max_score",
        *metric_columns("predicted_pct"),
    )


def distinct_groups(
    df: DataFrame, audited_values: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return ``(attribute, grp, n, audited)`` for each distinct attribute value, including null.

    ``audited_values`` maps each attribute to the values that the audit recognises.
    """
    is_audited = any_of(
        (F.col("attribute") == attribute) & F.col("grp").isin(*values)
        for attribute, values in audited_values.items()
    )
    return (
        unpivot_attributes(df, list(audited_values))
        .groupBy("attribute", "grp")
        .agg(*named_exprs(n="count(*)"))
        .withColumn("audited", is_audited.eqNullSafe(True))
    )


def schema_types(df: DataFrame) -> DataFrame:
    """Return ``(dtype, is_numeric)`` for each distinct column type, reading only the schema."""
    types = {field.dataType.simpleString(): field.dataType for field in df.schema}
    numeric_types = [
        name for name, data_type in types.items() if isinstance(data_type, NumericType)
    ]
    types_df = literal_rows(df.sparkSession, "dtype", types)
    return types_df.withColumn("is_numeric", F.col("dtype").isin(numeric_types))
