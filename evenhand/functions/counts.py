"""The seven counts that every rate and fairness metric is computed from.

Counts are additive, so they are partially aggregated before any shuffle and can be rolled up to a
coarser grain. Suffix ``_u`` marks the unprivileged cohort and ``_p`` the privileged one.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column

from evenhand.functions.expressions import named_exprs

CONFUSION_CELLS = ("tp", "fp", "tn", "fn")
COUNTS = ("n", "positives", "flagged", *CONFUSION_CELLS)
COHORT_COUNTS = tuple(count + side for side in ("_u", "_p") for count in COUNTS)

HAS_BINARY_LABEL = "label IN (0, 1)"

CONFUSION_CELL_EXPR = """
    CASE WHEN label = 1 AND pred = 1 THEN 'tp' WHEN label = 0 AND pred = 1 THEN 'fp'
         WHEN label = 0 AND pred = 0 THEN 'tn' WHEN label = 1 AND pred = 0 THEN 'fn' END
"""


def count_where(condition: str = "true") -> str:
    """Return SQL for the weighted count of rows matching the condition; 0 on empty input."""
    return f"coalesce(sum(if({condition}, weight, 0)), 0)"


def count_conditions(positive: int | str = 1) -> dict[str, str]:
    """Return the SQL predicate for each of :data:`COUNTS`.

    ``positive`` is the positive class, or a column that holds it. A label or decision other than
    0 or 1 is counted in ``n`` but excluded from the confusion matrix.
    """
    negative = f"1 - {positive}"
    return {
        "n": "true",
        "positives": f"label = {positive}",
        "flagged": f"pred = {positive}",
        "tp": f"label = {positive} AND pred = {positive}",
        "fp": f"label = {negative} AND pred = {positive}",
        "tn": f"label = {negative} AND pred = {negative}",
        "fn": f"label = {positive} AND pred = {negative}",
    }


def count_aggregates(
    suffix: str = "", within: str = "true", positive: int | str = 1
) -> list[Column]:
    """Build aggregates for :data:`COUNTS` over the rows matching ``within``."""
    conditions = count_conditions(positive).items()
    return named_exprs(
        **{
            name + suffix: count_where(f"({within}) AND {condition}")
            for name, condition in conditions
        }
    )


def cohort_count_aggregates(
    positive: int | str = 1, within: str = "true"
) -> list[Column]:
    """Build aggregates for :data:`COHORT_COUNTS`, with one set of columns per cohort."""
    return [
        *count_aggregates("_u", f"in_u AND ({within})", positive),
        *count_aggregates("_p", f"in_p AND ({within})", positive),
    ]


def sum_counts(count_cols: Iterable[str]) -> list[Column]:
    """Build aggregates that sum each count column and keep its name; 0 on empty input."""
    return named_exprs(**{name: f"coalesce(sum({name}), 0)" for name in count_cols})
