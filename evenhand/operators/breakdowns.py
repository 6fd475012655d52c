"""Fairness metrics broken down by organisation and by intersections of attributes.

Rows are first aggregated to counts at the finest grain. Coarser levels sum those counts; they never
average the metrics of finer levels.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evenhand.functions.counts import (
    COHORT_COUNTS,
    COUNTS,
    sum_counts,
    count_aggregates,
)
from evenhand.functions.expressions import named_exprs, quoted, text
from evenhand.functions.metrics import (
    FORMULAS,
    GROUP_RATES,
    metric_columns,
    ratio_is_acceptable,
)
from evenhand.functions.reshape import (
    unpivot_attributes,
    expand_grouping_sets,
    explode_rows,
    with_placeholder_rows,
)
from evenhand.operators.cases import cohort_counts, with_standard_columns
from evenhand.operators.sizing import get_shuffle_partitions, repartition_by_hash
from evenhand.sources.storage import checkpoint
from evenhand.spec import AuditSpec

# Number of salt values used to spread each attribute's pairwise self-join across partitions.
N_PAIR_SALTS = 32

# Gaps are rounded to this many decimals for ranking, with ties broken by subgroup name.
GAP_DECIMALS = 9


def fairness_rollup(
    df: DataFrame, spec: AuditSpec, units: DataFrame, unit_col: str, parent_col: str
) -> DataFrame:
    """Compute metrics per unit, per parent and overall, identified by the ``level`` column.

    ``units`` maps each ``unit_col`` to its ``parent_col``. The levels are named after those columns
    without a trailing ``_id``, plus ``all``. A null unit or parent forms its own group.
    """
    unit = quoted(unit_col)
    parent = quoted(parent_col)
    counts = cohort_counts(df, spec, [unit_col]).join(
        units.select(unit_col, parent_col), unit_col, "left"
    )
    levels = [
        {"level": "'all'", parent: "NULL", unit: "NULL"},
        {"level": text(parent_col.removesuffix("_id")), parent: parent, unit: "NULL"},
        {"level": text(unit_col.removesuffix("_id")), parent: parent, unit: unit},
    ]
    keys = ["level", parent_col, unit_col]
    gaps = metric_columns("disparate_impact_predictions", "fpr_gap_pp", "fnr_gap_pp")
    return (
        with_placeholder_rows(
            explode_rows(counts, COHORT_COUNTS, levels), "level", ["all"]
        )
        .groupBy(*keys)
        .agg(*sum_counts(COHORT_COUNTS))
        .select(*keys, "n_u", "n_p", *gaps)
    )


def intersectional_cube(
    df: DataFrame, spec: AuditSpec, dimensions: Sequence[str]
) -> DataFrame:
    """Compute size and outcome, selection and error rates for every subset of ``dimensions``.

    ``rolled_up`` is a bitmask of the omitted dimensions, with the first as the most significant
    bit. It distinguishes a subtotal from a null value.
    """
    spec.require_readable(*dimensions)
    return (
        with_standard_columns(df, spec)
        .groupBy(*dimensions)
        .agg(*count_aggregates())
        .cube(*dimensions)
        .agg(*named_exprs(rolled_up="int(grouping_id())"), *sum_counts(COUNTS))
        .select("rolled_up", *dimensions, "n", *metric_columns(*GROUP_RATES))
    )


def pairwise_group_gaps(
    df: DataFrame, spec: AuditSpec, attributes: Sequence[str], min_size: int = 30
) -> DataFrame:
    """Compare every ordered pair of an attribute's groups that have at least ``min_size`` rows.

    The self-join runs on aggregated group counts only, and every pair it forms is an output row.
    """
    spec.require_readable(*attributes)
    group_counts = checkpoint(
        unpivot_attributes(
            with_standard_columns(df, spec),
            attributes,
            keep=["label", "pred", "weight"],
        )
        .filter("grp IS NOT NULL")
        .groupBy("attribute", "grp")
        .agg(*count_aggregates(positive=spec.positive_label))
        .filter(f"n >= {int(min_size)}")
    )

    def build_join_side(suffix: str, salt: str) -> DataFrame:
        renamed = {name + suffix: name for name in ("grp", *COUNTS)}
        return group_counts.select("attribute", *named_exprs(**renamed, salt=salt))

    unprivileged = build_join_side("_u", f"pmod(hash(grp), {N_PAIR_SALTS})")
    privileged = build_join_side("_p", f"explode(sequence(0, {N_PAIR_SALTS - 1}))")
    return (
        unprivileged.repartition(
            get_shuffle_partitions(df.sparkSession), "attribute", "salt"
        )
        .join(privileged, ["attribute", "salt"])
        .filter("grp_u != grp_p")
        .select(
            "attribute",
            "grp_u",
            "grp_p",
            "n_u",
            "n_p",
            *metric_columns("disparate_impact_predictions"),
            *named_exprs(
                acceptable=ratio_is_acceptable(FORMULAS["disparate_impact_predictions"])
            ),
            *metric_columns("fpr_gap_pp", "fnr_gap_pp"),
        )
    )


def worst_subgroups(
    df: DataFrame,
    spec: AuditSpec,
    attributes: Sequence[str],
    top: int = 50,
    max_conditions: int = 3,
    min_size: int = 30,
) -> DataFrame:
    """Return ``(place, subgroup, n_u, n_p, fpr_gap_pp)`` for the largest false positive rate gaps.

    A subgroup is defined by non-null values of up to ``max_conditions`` attributes and needs
    ``min_size`` negatives in each cohort. The search is exhaustive, with no heuristic pruning.
    """
    spec.require_readable(*attributes)
    count_cols = ["fp_u", "tn_u", "fp_p", "tn_p"]
    negatives = df.filter(F.col(spec.label_col) == 1 - spec.positive_label)
    base_counts = repartition_by_hash(
        cohort_counts(negatives, spec, attributes), attributes
    )
    grouping_sets = [
        subset
        for size in range(1, max_conditions + 1)
        for subset in combinations(attributes, size)
    ]
    n_non_null = " + ".join(
        f"int({name} IS NOT NULL)" for name in map(quoted, attributes)
    )
    conditions = (
        F.concat(F.lit(f"{name}="), F.col(name).cast("string")) for name in attributes
    )
    sort_order = [F.round("fpr_gap_pp", GAP_DECIMALS).desc(), "subgroup"]
    return (
        expand_grouping_sets(base_counts, attributes, grouping_sets, keep=count_cols)
        .filter(f"bit_count(subset) = {n_non_null}")
        .groupBy(*attributes)
        .agg(*sum_counts(count_cols))
        .select(
            F.concat_ws(" & ", *conditions).alias("subgroup"),
            *named_exprs(n_u="fp_u + tn_u", n_p="fp_p + tn_p"),
            *metric_columns("fpr_gap_pp"),
        )
        .filter(f"least(n_u, n_p) >= {int(min_size)}")
        .orderBy(*sort_order)
        .limit(top)
        .select(F.row_number().over(Window.orderBy(*sort_order)).alias("place"), "*")
    )
