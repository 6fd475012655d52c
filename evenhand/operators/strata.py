"""Stratified comparisons: conditional parity, matched cases and proxy feature detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenhand.functions.counts import cohort_count_aggregates, count_where, sum_counts
from evenhand.functions.expressions import named_exprs, quoted, text
from evenhand.functions.metrics import rate_difference, selection_rate
from evenhand.functions.reshape import (
    unpivot_attributes,
    explode_rows,
    with_placeholder_rows,
)
from evenhand.operators.cases import (
    cohort_counts,
    filter_cohort_rows,
    deduplicate_cases,
)
from evenhand.sources.storage import checkpoint
from evenhand.spec import AuditSpec

HAS_BOTH_COHORTS = "n_u > 0 AND n_p > 0"


def conditional_parity(
    df: DataFrame, spec: AuditSpec, controls: Sequence[str]
) -> DataFrame:
    """Return ``(control, n_strata, n_rows, pooled_gap_pp, within_gap_pp)`` per control and for ``all``.

    A stratum is a distinct value of the control, including null, that contains both cohorts. The
    pooled gap in flagged rates minus the within-strata gap is the part explained by cohort
    composition.
    """
    spec.require_readable(*controls)
    count_cols = ["n_u", "n_p", "flagged_u", "flagged_p"]
    grouping_sets = {control: [control] for control in controls} | {"all": controls}
    projections = (
        {"control": text(control)}
        | {
            quoted(name): quoted(name) if name in grouping_set else "NULL"
            for name in controls
        }
        for control, grouping_set in grouping_sets.items()
    )
    strata = (
        explode_rows(cohort_counts(df, spec, controls), count_cols, projections)
        .groupBy("control", *controls)
        .agg(*sum_counts(count_cols))
        .filter(HAS_BOTH_COHORTS)
    )
    gap = f"100 * {rate_difference(selection_rate)}"
    weighted_gap = f"sum((n_u + n_p) * {gap}) / sum(n_u + n_p)"
    return (
        with_placeholder_rows(strata, "control", grouping_sets)
        .groupBy("control")
        .agg(
            *named_exprs(n_strata="count(n_u)", within_gap_pp=weighted_gap),
            *sum_counts(count_cols),
        )
        .selectExpr(
            "control",
            "n_strata",
            "n_u + n_p AS n_rows",
            f"{gap} AS pooled_gap_pp",
            "within_gap_pp",
        )
    )


def matched_case_disagreement(
    df: DataFrame, spec: AuditSpec, match_on: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*by, n_pairs, n_u_only, n_p_only, mean_score_gap)`` over exactly matched pairs.

    A pair is one scored case from each cohort with equal, non-null ``by`` and ``match_on`` values.
    The metrics are products of counts per match key, so pairs are never materialised.
    """
    spec.require_readable(*match_on, *by)
    match_keys = [*by, *match_on]
    scored = filter_cohort_rows(df.dropna(subset=match_keys), spec).filter(
        "score IS NOT NULL"
    )
    cases = deduplicate_cases(
        scored, spec, [*match_keys, "in_u", "in_p", "label", "pred", "score", "weight"]
    )
    score_gap = "avg(score) FILTER (WHERE in_u) - avg(score) FILTER (WHERE in_p)"
    strata = cases.groupBy(*match_keys).agg(
        *cohort_count_aggregates(), *named_exprs(score_gap=score_gap)
    )
    return (
        strata.filter(HAS_BOTH_COHORTS)
        .groupBy(*by)
        .agg(
            *named_exprs(
                n_pairs="sum(n_u * n_p)",
                n_u_only="sum(flagged_u * (n_p - flagged_p))",
                n_p_only="sum((n_u - flagged_u) * flagged_p)",
                mean_score_gap="sum(score_gap * n_u * n_p) / sum(n_u * n_p)",
            )
        )
    )


def proxy_association(
    df: DataFrame, spec: AuditSpec, features: Sequence[str]
) -> DataFrame:
    """Measure the association between each feature and cohort membership.

    Returns ``(feature, n_values, mutual_information, cramers_v)``. Every distinct value is a
    category, including null. Mutual information is in nats. Both measures are null unless both
    cohorts are present.
    """
    spec.require_readable(*features)
    category_counts = checkpoint(
        unpivot_attributes(
            filter_cohort_rows(df, spec), features, keep=["in_u", "in_p", "weight"]
        )
        .groupBy(*named_exprs(feature="attribute", category="grp"))
        .agg(*named_exprs(n_u=count_where("in_u"), n_p=count_where("in_p")))
    )
    # One row per feature, so the broadcast size is bounded by the length of ``features``.
    cohort_shares = category_counts.groupBy("feature").agg(
        *named_exprs(
            share_u="if(sum(n_u) > 0 AND sum(n_p) > 0, sum(n_u) / sum(n_u + n_p), NULL)"
        )
    )
    contingency_cells = explode_rows(
        category_counts.join(F.broadcast(cohort_shares), "feature"),
        ["feature"],
        [
            {"seen": "n_u", "expected": "(n_u + n_p) * share_u"},
            {"seen": "n_p", "expected": "(n_u + n_p) * (1 - share_u)"},
        ],
    )
    return (
        with_placeholder_rows(contingency_cells, "feature", features)
        .groupBy("feature")
        .agg(
            *named_exprs(
                n_values="count(seen) div 2",
                mutual_information="sum(seen * ln(nullif(seen, 0) / expected)) / sum(seen)",
                cramers_v="sqrt(sum(pow(seen - expected, 2) / expected) / sum(seen))",
            )
        )
    )
