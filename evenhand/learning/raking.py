"""Raking: reweight groups to common marginal distributions (Deming and Stephan 1940)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenhand.functions.expressions import all_of, double, named_exprs
from evenhand.learning.newton import ObjectiveEvaluation, maximise
from evenhand.operators.cases import group_counts
from evenhand.sources.storage import checkpoint
from evenhand.spec import AuditSpec

# A weight converging to zero shrinks by a factor of e per Newton step. This limit keeps it well
# above floating-point noise, where it could be mistaken for a converged solution.
MAX_STEPS = 30


def raked_selection_rates(
    df: DataFrame,
    spec: AuditSpec,
    groups: Sequence[Any],
    factors: Mapping[str, Sequence[Any]],
) -> DataFrame:
    """Return ``(grp, n, weighted_pct, effective_n)`` after raking each group to pooled marginals.

    ``factors`` maps each column to balance to its levels; rows with other values are dropped.
    A row's weight is a product of one positive multiplier per level. The last two columns are null
    for groups with no feasible weights. The weights are solved on the contingency table, whose
    size depends only on ``groups`` and ``factors``.
    """
    spec.require_readable(*factors)
    col_levels = {spec.group_col: groups, **factors}
    cell_id = F.lit(0)
    for name, levels in col_levels.items():
        cell_id = (
            cell_id * len(levels)
            + F.array_position(F.lit(list(levels)), F.col(name))
            - 1
        )
    valid_df = df.filter(
        all_of(F.col(name).isin(*levels) for name, levels in col_levels.items())
    )
    counts = group_counts(valid_df, spec, list(factors)).withColumn(
        spec.group_col, F.col("grp")
    )
    cells = checkpoint(counts.select("grp", "n", "flagged", cell_id.alias("cell")))

    cell_counts = dict(cells.select("cell", "n").collect())
    weights = _cell_weights(
        cell_counts, [len(levels) for levels in col_levels.values()]
    )
    entries = ", ".join(
        f"{cell}L, {double(weight)}" for cell, weight in weights.items()
    )
    weight_sql = f"try_element_at(map({entries}), cell)" if weights else "double(NULL)"
    return (
        cells.withColumn("w", F.expr(weight_sql))
        .groupBy("grp")
        .agg(
            *named_exprs(
                n="sum(n)",
                weighted_pct="100 * sum(w * flagged) / sum(w * n)",
                effective_n="pow(sum(w * n), 2) / sum(w * w * n)",
            )
        )
    )


def _cell_weights(
    cell_counts: Mapping[int, int], shape: Sequence[int]
) -> dict[int, float]:
    """Return raking weights by cell id, omitting groups with no feasible solution."""
    if not cell_counts:
        return {}
    cell_ids, n = np.array(sorted(cell_counts.items())).T
    group, *levels = np.unravel_index(cell_ids, shape)
    design = np.hstack(
        [np.eye(count)[level] for count, level in zip(shape[1:], levels)]
    )
    target = n @ design / n.sum()
    weights = {}
    for mask in (group == index for index in np.unique(group)):
        group_weights = _solve_raking_weights(
            design[mask], n[mask] / n[mask].sum(), target
        )
        if group_weights is not None:
            weights.update(zip(cell_ids[mask].tolist(), group_weights))
    return weights


def _solve_raking_weights(
    design: np.ndarray, shares: np.ndarray, target: np.ndarray
) -> np.ndarray | None:
    """Return product-form weights that match the ``target`` marginals, or None if infeasible."""
    # Level indicators are linearly dependent, so project onto the design matrix's row space.
    basis = np.linalg.svd(design)[2][: np.linalg.matrix_rank(design)].T
    x = design @ basis
    projected_target = target @ basis
    if not np.allclose(basis @ projected_target, target, rtol=0, atol=1e-13):
        return None

    def evaluate_dual(multipliers: np.ndarray) -> ObjectiveEvaluation:
        weighted = shares * np.exp(x @ multipliers)
        value = projected_target @ multipliers - weighted.sum()
        return ObjectiveEvaluation(
            value, projected_target - weighted @ x, (x.T * weighted) @ x
        )

    # At a solution the dual is below the relative entropy of putting all weight on one cell.
    upper_bound = -np.log(shares.min())
    with np.errstate(over="ignore", invalid="ignore"):
        multipliers = maximise(
            evaluate_dual, np.abs(x).max(axis=0), MAX_STEPS, upper_bound
        )
    return None if multipliers is None else np.exp(x @ multipliers)
