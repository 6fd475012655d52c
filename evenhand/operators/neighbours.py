"""Individual fairness measured by k-nearest-neighbour prediction consistency (Zemel et al. 2013).

The search is exact and avoids an all-pairs comparison. Records with identical features are
aggregated into one weighted point. A point with more than ``k`` cases is its own neighbourhood,
which resolves nearly every case in a large table. The remaining points query a grid index with an
expanding radius until they have ``k`` neighbours. A point unresolved at a given radius has few
others nearby, so only a bounded number of points ever search a dense region.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from evenhand.functions.counts import sum_counts
from evenhand.functions.expressions import double, named_exprs, quoted
from evenhand.operators.cases import deduplicate_cases, with_standard_columns
from evenhand.operators.sizing import lookup_join, repartition_by_hash
from evenhand.sources.storage import checkpoint
from evenhand.spec import AuditSpec

INITIAL_RADIUS = 2

# The radius grows faster with at most this many unresolved queries, since even comparing them with
# every point takes linear time.
SMALL_QUERY_COUNT = 32


def neighbour_consistency(df: DataFrame, spec: AuditSpec, k: int = 5) -> DataFrame:
    """Return ``(grp, n, consistency)``: the mean fraction of neighbours with the same prediction.

    A case's neighbours are all other cases, in any group, no farther away than the ``k``-th nearest
    by Euclidean distance over the integer ``spec.feature_cols``. Cases with a null feature are
    excluded.
    """
    if not all(
        isinstance(df.schema[name].dataType, IntegralType) for name in spec.feature_cols
    ):
        raise TypeError("the neighbour search needs whole-number features")
    coord_exprs = {
        f"x{index}": f"bigint({quoted(name)})"
        for index, name in enumerate(spec.feature_cols)
    }
    complete_df = with_standard_columns(df.dropna(subset=list(spec.feature_cols)), spec)
    point_counts_df = checkpoint(
        deduplicate_cases(complete_df, spec, [*spec.feature_cols, "grp", "pred"])
        .groupBy(*named_exprs(**coord_exprs), "grp")
        .agg(*named_exprs(n="count(*)", flagged="count_if(pred = 1)"))
    )
    # Subtract 1 because the neighbourhood counts include the case itself.
    matching_pairs = """double(flagged) * (near_flagged - 1)
                  + double(n - flagged) * (near - near_flagged - 1)"""
    return (
        point_counts_df.join(
            _compute_neighbourhoods(point_counts_df, list(coord_exprs), k),
            list(coord_exprs),
        )
        .groupBy("grp")
        .agg(
            *named_exprs(
                n="sum(n)",
                consistency=f"sum(try_divide({matching_pairs}, near - 1)) / sum(n)",
            )
        )
    )


def _compute_neighbourhoods(
    point_counts_df: DataFrame, coord_cols: Sequence[str], k: int
) -> DataFrame:
    """Return ``(*coord_cols, near, near_flagged)``: the neighbourhood counts for each point.

    The counts include the point's own cases.
    """
    points_df = point_counts_df.groupBy(*coord_cols).agg(
        *named_exprs(near="sum(n)", near_flagged="sum(flagged)")
    )
    points_df = checkpoint(points_df)
    n_cases = points_df.agg(*sum_counts(["near"])).first().near
    is_resolved = F.col("near") >= min(k + 1, n_cases)

    result_dfs, radius = [points_df], None
    while True:
        queries_df = result_dfs[-1].filter(~is_resolved).select(*coord_cols)
        n_queries = queries_df.count()
        if not n_queries:
            break
        growth_factor = 64 if n_queries <= SMALL_QUERY_COUNT else 4
        radius = radius * growth_factor if radius else INITIAL_RADIUS
        result_dfs.append(
            checkpoint(
                _search_within_radius(queries_df, n_queries, points_df, radius, k)
            )
        )
    return reduce(DataFrame.unionByName, result_dfs).filter(is_resolved)


def _search_within_radius(
    queries_df: DataFrame, n_queries: int, points_df: DataFrame, radius: int, k: int
) -> DataFrame:
    """Count cases within each query's ``k``-th neighbour distance, capped at ``radius``."""
    coord_cols = queries_df.columns
    cell_cols = [f"cell_{coord}" for coord in coord_cols]
    cell_width = 2 * radius

    # At this cell width, every point within the radius falls in one of two cells along each axis.
    corners_df = queries_df.withColumn(
        "corner", F.expr(f"explode(sequence(0, {2 ** len(coord_cols) - 1}))")
    )
    probe_cell_exprs = (
        f"floor(({coord} - {radius}) / {cell_width}) + getbit(corner, {bit})"
        for bit, coord in enumerate(coord_cols)
    )
    probes_df = corners_df.select(
        *coord_cols, *named_exprs(**dict(zip(cell_cols, probe_cell_exprs)))
    )
    indexed_points_df = repartition_by_hash(points_df, coord_cols).select(
        *named_exprs(
            **{
                cell: f"floor({coord} / {cell_width})"
                for coord, cell in zip(coord_cols, cell_cols)
            }
        ),
        *named_exprs(**{f"other_{coord}": coord for coord in coord_cols}),
        "near",
        "near_flagged",
    )
    squared_distance = " + ".join(
        f"double({c} - other_{c}) * ({c} - other_{c})" for c in coord_cols
    )
    distance_counts_df = (
        lookup_join(
            indexed_points_df,
            probes_df,
            cell_cols,
            lookup_rows=n_queries * 2 ** len(coord_cols),
        )
        .withColumn("squared", F.expr(squared_distance))
        .filter(f"squared <= {double(radius**2)}")
        .groupBy(*coord_cols, "squared")
        .agg(*sum_counts(["near", "near_flagged"]))
    )
    # Each task keeps only the k + 1 smallest distances per query, so an outlier does not shuffle
    # every point into one partition.
    distance_window = Window.partitionBy(*coord_cols).orderBy("squared")
    nearest_df = distance_counts_df.withColumn(
        "ring", F.row_number().over(distance_window)
    ).filter(f"ring <= {int(k) + 1}")
    return (
        nearest_df.withColumn(
            "closer", F.sum("near").over(distance_window) - F.col("near")
        )
        .filter(f"closer <= {int(k)}")
        .groupBy(*coord_cols)
        .agg(*sum_counts(["near", "near_flagged"]))
    )
