"""Exact, threshold-free score comparisons built on distributed running totals."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from itertools import product
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenhand.functions.counts import HAS_BINARY_LABEL, sum_counts
from evenhand.functions.expressions import is_finite, named_exprs, quoted
from evenhand.functions.reshape import explode_rows, with_placeholder_rows
from evenhand.operators.cases import (
    filter_cohort_rows,
    deduplicate_cases,
    with_standard_columns,
)
from evenhand.operators.distributions import select_labelled_scores
from evenhand.operators.ordered import running_totals
from evenhand.operators.sizing import lookup_join
from evenhand.sources.storage import scratch_table
from evenhand.spec import AuditSpec


def roc_curve(df: DataFrame, spec: AuditSpec) -> DataFrame:
    """Return ``(grp, cut_score, tp, fp, tpr, fpr)`` at every distinct score of each group."""
    rows = select_labelled_scores(df, spec).selectExpr(
        "grp", "score", "if(label = 1, n, 0) AS pos", "if(label = 0, n, 0) AS neg"
    )
    return running_totals(
        rows, ["grp"], "score", ["pos", "neg"], descending=True
    ).selectExpr(
        "grp",
        "score AS cut_score",
        "pos_through AS tp",
        "neg_through AS fp",
        "try_divide(pos_through, pos_total) AS tpr",
        "try_divide(neg_through, neg_total) AS fpr",
    )


def cross_group_auc(df: DataFrame, spec: AuditSpec, groups: Sequence[Any]) -> DataFrame:
    """Compute the cross-group AUC (Kallus and Zhou 2019).

    This is the probability that a positive from one group scores above a negative from another.
    Returns ``(positive_grp, negative_grp, n_positive, n_negative, auc)`` for each ordered pair of
    ``groups``, including each group with itself. Ties count as 0.5. Row pairs are counted from
    running totals, which avoids a cross join.
    """
    group_array = F.lit(list(groups))
    group_indices = range(len(groups))
    count_exprs = {
        f"{name}{idx}": f"if(place = {idx} AND label = {label}, n, 0)"
        for idx in group_indices
        for name, label in (("pos", 1), ("neg", 0))
    }
    rows = (
        select_labelled_scores(df, spec)
        .filter(F.col("grp").isin(*groups))
        .withColumn("place", F.array_position(group_array, F.col("grp")) - 1)
        .select("score", *named_exprs(**count_exprs))
    )
    pairs = list(product(group_indices, group_indices))
    concordance = {
        f"wins{a}_{b}": f"sum(pos{a} * (neg{b}_through - neg{b} / 2))" for a, b in pairs
    }
    totals = running_totals(rows, [], "score", list(count_exprs)).agg(
        *sum_counts(count_exprs), *named_exprs(**concordance)
    )
    result_exprs = (
        {
            "a": str(a),
            "b": str(b),
            "n_positive": f"pos{a}",
            "n_negative": f"neg{b}",
            "auc": f"try_divide(wins{a}_{b}, double(pos{a}) * neg{b})",
        }
        for a, b in pairs
    )
    return explode_rows(totals, [], result_exprs).select(
        F.get(group_array, "a").alias("positive_grp"),
        F.get(group_array, "b").alias("negative_grp"),
        "n_positive",
        "n_negative",
        "auc",
    )


def calibration_by_score(df: DataFrame, spec: AuditSpec) -> DataFrame:
    """Compute each cohort's observed rate at (``actual_pct``) and at or above (``ppv_pct``) each score."""
    count_exprs = {
        "n_u": "if(in_u, weight, 0)",
        "n_p": "if(in_p, weight, 0)",
        "pos_u": "if(in_u AND label = 1, weight, 0)",
        "pos_p": "if(in_p AND label = 1, weight, 0)",
    }
    rows = _filter_scored_cohorts(df, spec).select("score", *named_exprs(**count_exprs))
    return running_totals(
        rows, [], "score", list(count_exprs), descending=True
    ).selectExpr(
        f"score AS {quoted(spec.score_col)}",
        "n_u",
        "n_p",
        "100 * try_divide(pos_u, n_u) AS actual_pct_u",
        "100 * try_divide(pos_p, n_p) AS actual_pct_p",
        "100 * try_divide(pos_u_through, n_u_through) AS ppv_pct_u",
        "100 * try_divide(pos_p_through, n_p_through) AS ppv_pct_p",
    )


def score_distribution_distance(df: DataFrame, spec: AuditSpec) -> DataFrame:
    """Compare the cohorts' score distributions, returning ``(label, n_u, n_p, max_gap, area_gap)``.

    ``max_gap`` is the Kolmogorov-Smirnov distance and ``area_gap`` the Wasserstein distance.
    """
    rows = _filter_scored_cohorts(df, spec).selectExpr(
        "label", "score", "if(in_u, weight, 0) AS n_u", "if(in_p, weight, 0) AS n_p"
    )
    gap_template = "abs(try_divide({u}, n_u_total) - try_divide({p}, n_p_total))"
    cdf_gaps = running_totals(rows, ["label"], "score", ["n_u", "n_p"]).select(
        "*",
        *named_exprs(
            gap_at=gap_template.format(u="n_u_through", p="n_p_through"),
            gap_before=gap_template.format(
                u="n_u_through - n_u", p="n_p_through - n_p"
            ),
        ),
    )
    # The CDF gap is 0 at both ends, so summation by parts gives its integral without the next score.
    return (
        with_placeholder_rows(cdf_gaps, "label", [0, 1])
        .groupBy("label")
        .agg(
            *sum_counts(["n_u", "n_p"]),
            *named_exprs(
                max_gap="max(gap_at)", area_gap="sum(score * (gap_before - gap_at))"
            ),
        )
    )


def top_share_parity(
    df: DataFrame, spec: AuditSpec, by: Sequence[str], share: float = 0.1
) -> DataFrame:
    """Compare cohort selection rates in the top-scoring ``share`` of each non-null ``by`` key.

    The quota is rounded up, and ties are broken by the smaller id, which must be numeric. The
    cutoff score is found first, then the cutoff id among the cases tied at that score, so neither
    a large unit nor a large set of ties is sorted in a single task.
    """
    spec.require_readable(*by)
    if not 0 < share <= 1:
        raise ValueError("share must be above 0 and at most 1")
    numerator, denominator = Fraction(str(share)).as_integer_ratio()
    quota = f"(n_total * {numerator} + {denominator - 1}) div {denominator}"
    count_cols = ["n", "u", "p"]

    scored = with_standard_columns(df.dropna(subset=by), spec).filter(
        is_finite("score")
    )
    cases = scratch_table(
        deduplicate_cases(scored, spec, [*by, "score", "in_u", "in_p"]).select(
            *by,
            "score",
            *named_exprs(
                case_id=quoted(spec.id_col),
                n="1",
                u="if(in_u, 1, 0)",
                p="if(in_p, 1, 0)",
            ),
        )
    )
    cutoffs = running_totals(
        cases, by, "score", count_cols, descending=True, only=_contains_rank_sql(quota)
    ).select(
        *by,
        "score",
        *named_exprs(
            size="n_total",
            n_selected=quota,
            n_u="u_total",
            n_p="p_total",
            above_u="u_through - u",
            above_p="p_through - p",
            seats_left=f"{quota} - (n_through - n)",
        ),
    )
    tied = lookup_join(cases, cutoffs, [*by, "score"])
    cutoff_cases = running_totals(
        tied,
        cutoffs.columns,
        "case_id",
        count_cols,
        only=_contains_rank_sql("seats_left"),
    )
    selection_counts = cutoff_cases.select(
        *by,
        *named_exprs(
            n="size", n_selected="n_selected", cut_score="score", n_u="n_u", n_p="n_p"
        ),
        *named_exprs(
            selected_u="above_u + u_through", selected_p="above_p + p_through"
        ),
    )
    impact_ratio = (
        "try_divide(try_divide(selected_u, n_u), try_divide(selected_p, n_p))"
    )
    return selection_counts.withColumn("impact_ratio", F.expr(impact_ratio))


def _contains_rank_sql(rank: str) -> str:
    """Build a SQL predicate for whether a run of ``n`` cases contains the 1-based ``rank``."""
    return f"n_through - n < {rank} AND {rank} <= n_through"


def _filter_scored_cohorts(df: DataFrame, spec: AuditSpec) -> DataFrame:
    return filter_cohort_rows(df, spec).filter(
        f"{HAS_BINARY_LABEL} AND {is_finite('score')}"
    )
