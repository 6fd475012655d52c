"""Survival analysis of the time to a person's next case, accounting for right censoring."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evenhand.functions.expressions import named_exprs, quoted
from evenhand.operators.cases import deduplicate_cases, with_standard_columns
from evenhand.spec import AuditSpec


def time_to_return(
    df: DataFrame,
    spec: AuditSpec,
    groups: Sequence[Any],
    person_col: str,
    time_col: str,
) -> DataFrame:
    """Compute :func:`survival_curves` for the time to a person's next case, per group and prediction.

    Each distinct case in ``groups`` with a non-null person and time starts a spell (an observation
    period). The spell ends with a return on the first later day on which the person has a case in
    any group, or is censored on the latest date across all cases.

    Cases are aggregated by day before the window sort, so the date range bounds the partition
    size even for the most frequent person.
    """
    spec.require_readable(person_col, time_col)
    valid_rows = with_standard_columns(df.dropna(subset=[person_col, time_col]), spec)
    cases = deduplicate_cases(valid_rows, spec, [person_col, time_col, "grp", "pred"])
    day = F.expr(f"unix_date(date({quoted(time_col)}))")
    daily_counts = cases.groupBy(
        F.when(F.col("grp").isin(*groups), F.col("grp")).alias("grp"),
        day.alias("day"),
        *named_exprs(person=quoted(person_col), flagged="pred <=> 1"),
    ).agg(*named_exprs(n="count(*)"))

    person_window = Window.partitionBy("person").orderBy(F.desc("day"))
    next_day = F.min("day").over(
        person_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    end_day = F.coalesce("next_day", valid_rows.agg(F.max(day)).scalar())
    spells = (
        daily_counts.withColumn("next_day", next_day)
        .filter("grp IS NOT NULL")
        .withColumns(
            {"days": end_day - F.col("day"), "returned": F.col("next_day").isNotNull()}
        )
    )
    return survival_curves(spells, ["grp", "flagged"])


def survival_curves(spells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``(*keys, days, n_at_risk, n_returned, n_censored, not_returned_pct)`` per duration.

    Each row of ``spells`` represents ``n`` spells lasting ``days`` whole days, which either ended
    in a return (``returned``) or were censored. The percentage is the product-limit estimate of
    Kaplan and Meier (1958).
    """
    duration_counts = spells.groupBy(*keys, "days").agg(
        *named_exprs(
            n_returned="sum(if(returned, n, 0))", n_censored="sum(if(returned, 0, n))"
        )
    )
    curve_window = Window.partitionBy(*keys)
    at_risk = F.expr("sum(n_returned + n_censored)").over(
        curve_window.orderBy(F.desc("days"))
    )
    survival_prob = F.product(F.expr("1 - n_returned / n_at_risk")).over(
        curve_window.orderBy("days")
    )
    return duration_counts.select(
        *keys, "days", at_risk.alias("n_at_risk"), "n_returned", "n_censored"
    ).withColumn("not_returned_pct", 100 * survival_prob)
