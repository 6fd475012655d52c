"""Rates, between-cohort metrics and acceptance limits, as SQL expressions over counts.

Division by zero returns null. Names ending in ``_pct`` are percentages and names ending in ``_pp``
are percentage points; the rest are plain ratios or differences.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column

from evenhand.functions.expressions import double, named_exprs

# Acceptance limits: the four-fifths rule, its reciprocal, and the maximum absolute difference.
MIN_RATIO = 0.8
MAX_RATIO = 1.25
MAX_DIFFERENCE = 0.1

# Round to this precision before checking limits, because 0.8 - 0.7 exceeds 0.1 in floating point.
LIMIT_DECIMALS = 12


def base_rate(side: str = "") -> str:
    """Return SQL for the proportion of cases with a positive label."""
    return f"try_divide(positives{side}, n{side})"


def selection_rate(side: str = "") -> str:
    """Return SQL for the proportion of cases with a positive decision."""
    return f"try_divide(flagged{side}, n{side})"


def tpr(side: str = "") -> str:
    """Return SQL for the true positive rate."""
    return f"try_divide(tp{side}, tp{side} + fn{side})"


def fpr(side: str = "") -> str:
    """Return SQL for the false positive rate."""
    return f"try_divide(fp{side}, fp{side} + tn{side})"


def fnr(side: str = "") -> str:
    """Return SQL for the false negative rate."""
    return f"try_divide(fn{side}, tp{side} + fn{side})"


def rate_difference(rate: Callable[[str], str]) -> str:
    """Return SQL for the unprivileged cohort's rate minus the privileged cohort's."""
    return f"({rate('_u')} - {rate('_p')})"


def rate_ratio(rate: Callable[[str], str]) -> str:
    """Return SQL for the unprivileged cohort's rate divided by the privileged cohort's."""
    return f"try_divide({rate('_u')}, {rate('_p')})"


GROUP_RATES = {
    "actual_pct": f"100 * {base_rate()}",
    "predicted_pct": f"100 * {selection_rate()}",
    "fpr_pct": f"100 * {fpr()}",
    "fnr_pct": f"100 * {fnr()}",
}

LABEL_METRICS = {
    "disparate_impact_labels": rate_ratio(base_rate),
    "statistical_parity_difference": rate_difference(base_rate),
    "mean_difference": rate_difference(base_rate),
}

CLASSIFIER_METRICS = {
    "disparate_impact_predictions": rate_ratio(selection_rate),
    "equal_opportunity_difference": rate_difference(tpr),
    "average_odds_difference": f"({rate_difference(tpr)} + {rate_difference(fpr)}) / 2",
}

ERROR_GAPS = {
    "fpr_gap_pp": f"100 * {rate_difference(fpr)}",
    "fnr_gap_pp": f"100 * {rate_difference(fnr)}",
}

FAIRNESS_METRICS = LABEL_METRICS | CLASSIFIER_METRICS | ERROR_GAPS

_N_CORRECT = "(tp_u + tn_u + tp_p + tn_p)"
_N_INCORRECT = "(fp_u + fn_u + fp_p + fn_p)"

FORMULAS = (
    GROUP_RATES
    | FAIRNESS_METRICS
    | {"accuracy_pct": f"100 * try_divide({_N_CORRECT}, {_N_CORRECT} + {_N_INCORRECT})"}
)


def metric_columns(*names: str) -> list[Column]:
    """Return the named :data:`FORMULAS` as columns over a table of counts."""
    return named_exprs(**{name: FORMULAS[name] for name in names})


def ratio_is_acceptable(value: str, upper: float | None = None) -> str:
    """Return SQL checking that a ratio is above :data:`MIN_RATIO` and below ``upper``, if set."""
    rounded = f"round({value}, {LIMIT_DECIMALS})"
    below_upper = "true" if upper is None else f"{rounded} < {double(upper)}"
    return f"({rounded} > {double(MIN_RATIO)} AND {below_upper})"


def difference_is_acceptable(value: str) -> str:
    """Return SQL checking that the absolute difference is at most :data:`MAX_DIFFERENCE`."""
    return f"(abs(round({value}, {LIMIT_DECIMALS})) <= {double(MAX_DIFFERENCE)})"


def proportions_within_limit(
    count_u: str, total_u: str, count_p: str, total_p: str, limit: float
) -> str:
    """Return SQL checking that two proportions differ by at most ``limit``, using exact integers."""
    a, m, b, n = (
        f"cast({count} AS decimal(16))"
        for count in (count_u, total_u, count_p, total_p)
    )
    numerator, denominator = Fraction(str(limit)).as_integer_ratio()
    return f"(abs({a} * {n} - {b} * {m}) * {denominator} <= {m} * {n} * {numerator})"
