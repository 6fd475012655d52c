"""Small general-purpose expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenhand.spec import Selector


def quoted(name: str) -> str:
    """Quote and escape a column name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that none of the DataFrames uses, ignoring case."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def double(value: float) -> str:
    """Return a SQL double literal; a bare ``0.1`` would be parsed as a decimal."""
    return f"double('{float(value)!r}')"


def text(value: str) -> str:
    """Return an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def named_exprs(**formulas: str) -> list[Column]:
    """Build one column per SQL expression, aliased to its keyword."""
    return [
        F.expr(f"{formula} AS {quoted(name)}") for name, formula in formulas.items()
    ]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; true when there are none."""
    return reduce(operator.and_, list(conditions) or [F.lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false when there are none."""
    return reduce(operator.or_, list(conditions) or [F.lit(False)])


def matches(selector: Selector) -> Column:
    """Build a predicate for rows that match all column values of at least one selector entry."""
    return any_of(
        all_of(F.expr(quoted(column)) == value for column, value in alternative.items())
        for alternative in selector
    )


def is_finite(value: str) -> str:
    """Return a SQL predicate for finite values. Spark sorts NaN above infinity, so it fails too."""
    return f"abs(double({value})) < double('inf')"


def bucketize(column: str, upper_bounds: Mapping[str, float], above: str) -> Column:
    """Label each value with the first bucket whose inclusive upper bound covers it; keep nulls."""
    value = F.col(column)
    bucket_expr = F.when(value.isNull(), None)
    for name, bound in upper_bounds.items():
        bucket_expr = bucket_expr.when(value <= bound, name)
    return bucket_expr.otherwise(above)


def period_start(time_col: str, period: str) -> str:
    """Return SQL for the first day of a timestamp's ``month``, ``quarter`` or ``year``."""
    return f"trunc(date({quoted(time_col)}), '{period}')"


def month_number(date_expr: str) -> str:
    """Return SQL for a sequential month index, so that months can be subtracted."""
    return f"(year({date_expr}) * 12 + month({date_expr}))"


def normal_two_sided_tail(z: str) -> str:
    """Return SQL for the two-sided p-value of ``z`` under the standard normal distribution.

    Spark SQL has no error function, so this calls the one in Commons Math, which Spark ships.
    """
    erf = "org.apache.commons.math3.special.Erf"
    return f"double(java_method('{erf}', 'erfc', abs({z}) / sqrt(2)))"
