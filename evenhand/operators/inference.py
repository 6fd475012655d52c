"""Significance tests and shrinkage estimates for gaps across many units, including small ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenhand.functions.expressions import double, named_exprs, normal_two_sided_tail
from evenhand.functions.metrics import rate_difference, selection_rate
from evenhand.learning.newton import ConvergenceError
from evenhand.operators.cases import cohort_counts
from evenhand.operators.ordered import running_totals
from evenhand.sources.storage import checkpoint
from evenhand.spec import AuditSpec

# Lower bound on p-values. The normal approximation is unreliable farther into the tail.
MIN_P_VALUE = 1e-9

MAX_ITERATIONS = 100
TOLERANCE = 1e-12


def gap_tests(df: DataFrame, spec: AuditSpec, unit_col: str) -> DataFrame:
    """Run a two-proportion z-test on each unit's false positive rate gap, with FDR correction.

    Returns ``(unit, n_u, n_p, fpr_gap_pp, z, p_value, q_value)``. A unit is tested only if its
    actual negatives include both cohorts and both predicted classes.
    """
    gap = rate_difference(selection_rate)
    pooled_rate = "(flagged_u + flagged_p) / (n_u + n_p)"
    tests_df = (
        _count_negatives_by_unit(df, spec, unit_col)
        .filter("flagged_u + flagged_p BETWEEN 1 AND n_u + n_p - 1")
        .select(
            unit_col,
            "n_u",
            "n_p",
            *named_exprs(
                fpr_gap_pp=f"100 * {gap}",
                z=f"{gap} / sqrt({pooled_rate} * (1 - {pooled_rate}) * (1 / n_u + 1 / n_p))",
            ),
        )
    )
    p_value = f"greatest({normal_two_sided_tail('z')}, {double(MIN_P_VALUE)})"
    return with_q_values(tests_df.withColumn("p_value", F.expr(p_value)))


def with_q_values(tests_df: DataFrame) -> DataFrame:
    """Add ``q_value``, the Benjamini-Hochberg (1995) adjusted ``p_value``."""
    tests_df = checkpoint(tests_df)
    ranked_df = running_totals(tests_df.withColumn("n", F.lit(1)), [], "p_value", ["n"])
    scaled_df = checkpoint(
        ranked_df.selectExpr("p_value", "p_value * n_total / n_through AS q")
    )
    running_min_df = running_totals(
        scaled_df, [], "p_value", ["q"], descending=True, combine="min"
    )
    adjusted_df = running_min_df.selectExpr("p_value", "q_through AS q_value")
    return tests_df.join(adjusted_df, "p_value").select(*tests_df.columns, "q_value")


def shrunken_gaps(df: DataFrame, spec: AuditSpec, unit_col: str) -> DataFrame:
    """Estimate each unit's false positive rate gap with partial pooling.

    Returns ``(unit, gap, shrunken_gap, pooled_gap, tau2)``, where ``tau2`` is the Paule-Mandel
    (1982) estimate of the between-unit variance. The larger a unit's sampling variance relative to
    ``tau2``, the more its gap shrinks toward the pooled gap.
    """
    smoothed_rates = {
        suffix: f"((flagged{suffix} + 1) / (n{suffix} + 2))" for suffix in ("_u", "_p")
    }
    variance = " + ".join(
        f"{rate} * (1 - {rate}) / (n{suffix} + 2)"
        for suffix, rate in smoothed_rates.items()
    )
    gaps_df = checkpoint(
        _count_negatives_by_unit(df, spec, unit_col).select(
            unit_col,
            *named_exprs(
                gap=f"{smoothed_rates['_u']} - {smoothed_rates['_p']}",
                variance=variance,
            ),
        )
    )
    tau2, pooled_gap = map(double, _estimate_between_unit_variance(gaps_df))
    return gaps_df.select(
        unit_col,
        "gap",
        *named_exprs(
            shrunken_gap=f"{pooled_gap} + (gap - {pooled_gap}) * {tau2} / ({tau2} + variance)",
            pooled_gap=pooled_gap,
            tau2=tau2,
        ),
    )


def _count_negatives_by_unit(
    df: DataFrame, spec: AuditSpec, unit_col: str
) -> DataFrame:
    negatives_df = df.dropna(subset=[unit_col]).filter(
        F.col(spec.label_col) == 1 - spec.positive_label
    )
    return cohort_counts(negatives_df, spec, [unit_col]).filter("n_u > 0 AND n_p > 0")


def _estimate_between_unit_variance(gaps_df: DataFrame) -> tuple[float, float]:
    """Return the Paule-Mandel estimate of ``tau2`` and the corresponding weighted mean gap.

    Solves for the ``tau2`` at which the generalised Q statistic equals its degrees of freedom.
    ``1 / Q`` is concave and almost linear in ``tau2``, so Newton's method on it converges
    monotonically from 0 in a few iterations. Each iteration runs one aggregation over the units.
    """
    tau2, mean = 0.0, 0.0
    for _ in range(MAX_ITERATIONS):
        weight, deviation = (
            f"pow(variance + {double(tau2)}, -1)",
            f"(gap - {double(mean)})",
        )
        # Deviations are taken from the previous mean and then corrected for the shift in the mean.
        moments = (
            f"sum(pow({weight}, {a}) * pow({deviation}, {b}))"
            for a in (1, 2)
            for b in (0, 1, 2)
        )
        n_units, sum_w, sum_wd, sum_wd2, sum_w2, sum_w2d, sum_w2d2 = gaps_df.selectExpr(
            "count(*)", *moments
        ).first()
        if n_units == 0:
            return tau2, mean
        mean_shift = sum_wd / sum_w
        mean += mean_shift
        q_statistic = sum_wd2 - mean_shift * sum_wd
        dof = n_units - 1
        if dof == 0 or q_statistic <= dof * (1 + TOLERANCE):
            return tau2, mean
        neg_derivative = sum_w2d2 - 2 * mean_shift * sum_w2d + mean_shift**2 * sum_w2
        tau2 += q_statistic * (q_statistic - dof) / (dof * neg_derivative)
    raise ConvergenceError(
        f"the variance between units did not settle in {MAX_ITERATIONS} steps"
    )
