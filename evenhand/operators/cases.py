"""Standardise the columns of a scored table and aggregate it to counts.

:func:`with_standard_columns` adds the seven columns that the operators use:

``grp``, ``label``
    the protected attribute and the observed outcome
``score``, ``pred``
    the score (NaN becomes null) and the 0/1 prediction
``weight``
    the number of cases the row represents
``in_u``, ``in_p``
    whether the row is in the unprivileged or the privileged cohort

The input may already have columns with these names. Unless such a column is mapped to the role of
the same name, referencing it in an audit, as a grouping key or otherwise, raises ``ValueError``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenhand.functions.counts import cohort_count_aggregates, count_aggregates
from evenhand.functions.expressions import double, matches, named_exprs, quoted
from evenhand.spec import AuditSpec


def prediction_expr(spec: AuditSpec) -> Column:
    """Return the prediction column if configured, otherwise ``score >= threshold`` as 0 or 1."""
    if spec.pred_col:
        return F.expr(quoted(spec.pred_col))
    return F.expr(f"if({_score(spec)} >= {double(spec.threshold)}, 1, 0)")


def with_standard_columns(df: DataFrame, spec: AuditSpec) -> DataFrame:
    """Add the standard columns to ``df``."""
    return df.withColumns(
        {
            "grp": F.expr(quoted(spec.group_col)),
            "label": F.expr(quoted(spec.label_col)),
            "score": F.expr(_score(spec)),
            "pred": prediction_expr(spec),
            "weight": F.expr(_weight_sql(spec)),
            "in_u": matches(spec.unprivileged),
            "in_p": matches(spec.privileged),
        }
    )


def filter_cohort_rows(df: DataFrame, spec: AuditSpec) -> DataFrame:
    """Return rows in either cohort, with standard columns. The filter is pushed down to the scan."""
    if not (spec.privileged and spec.unprivileged):
        raise ValueError(
            "comparing cohorts needs a privileged and an unprivileged selector"
        )
    return with_standard_columns(df, spec).filter("in_u OR in_p")


def deduplicate_cases(
    df: DataFrame, spec: AuditSpec, columns: Sequence[str]
) -> DataFrame:
    """Return distinct rows of the case ID and ``columns``, deduplicating before the shuffle."""
    if spec.id_col is None:
        raise ValueError("counting each case once needs id_col")
    return df.select(*dict.fromkeys((spec.id_col, *columns))).distinct()


def group_counts(
    df: DataFrame, spec: AuditSpec, by: Sequence[str | Column] = ()
) -> DataFrame:
    """Compute the seven standard counts for each group within each value of ``by``."""
    spec.require_readable(*by)
    return with_standard_columns(df, spec).groupBy(*by, "grp").agg(*count_aggregates())


def cohort_counts(
    df: DataFrame, spec: AuditSpec, by: Sequence[str | Column] = ()
) -> DataFrame:
    """Compute both cohorts' counts in one row per value of ``by``, or one row if ``by`` is empty."""
    spec.require_readable(*by)
    return (
        filter_cohort_rows(df, spec)
        .groupBy(*by)
        .agg(*cohort_count_aggregates(spec.positive_label))
    )


def aggregate_to_weighted_rows(
    df: DataFrame, spec: AuditSpec, keep: Sequence[str] = ()
) -> tuple[DataFrame, AuditSpec]:
    """Aggregate to one weighted row per combination of the role columns and ``keep``.

    Operators give the same results on the returned table and spec as on the originals, so many
    results can be computed from a single scan.
    """
    grouping_cols = dict.fromkeys((*spec.role_cols, *keep))
    weighted_df = df.groupBy(*map(quoted, grouping_cols)).agg(
        *named_exprs(n_cases=f"sum({_weight_sql(spec)})")
    )
    return weighted_df, replace(spec, id_col=None, weight_col="n_cases")


def _score(spec: AuditSpec) -> str:
    if spec.score_col is None:
        return "double(NULL)"
    score = quoted(spec.score_col)
    return f"if(isnan({score}), NULL, {score})"


def _weight_sql(spec: AuditSpec) -> str:
    return f"bigint({quoted(spec.weight_col)})" if spec.weight_col else "1L"
