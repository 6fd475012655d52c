"""Rectangular segments over two attributes that separate false positives from true negatives.

An exhaustive search finds the best pair of splits, one per attribute, which a greedy tree can miss.
Each quadrant is then split once more at the threshold with the highest gain. After one aggregation,
all work runs on the grid of attribute values, and no window spans more than one of its axes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from evenhand.functions.counts import count_where, sum_counts
from evenhand.functions.expressions import named_exprs, quoted
from evenhand.functions.reshape import explode_rows
from evenhand.operators.cases import with_standard_columns
from evenhand.sources.storage import checkpoint
from evenhand.spec import AuditSpec


def error_segments(
    df: DataFrame, spec: AuditSpec, x_col: str, y_col: str, min_size: int = 30
) -> DataFrame:
    """Return ``(grp, segment, <x>_low, <x>_high, <y>_low, <y>_high, n, n_flagged)``.

    Each group has up to 8 segments, and every row labelled 0 with both attributes belongs to
    exactly one. The final splits require at least ``min_size`` rows per side to avoid overfitting.
    """
    spec.require_readable(x_col, y_col)
    cells = checkpoint(
        with_standard_columns(df.dropna(subset=[spec.group_col, x_col, y_col]), spec)
        .filter("label = 0")
        .groupBy("grp", *named_exprs(x=quoted(x_col), y=quoted(y_col)))
        .agg(*named_exprs(n=count_where(), flagged=count_where("pred = 1")))
    )
    quadrants = checkpoint(
        cells.join(_best_quadrant_split(cells), "grp").selectExpr(
            *cells.columns, "2 * int(x > x_cut) + int(y > y_cut) AS quadrant"
        )
    )
    bounds = {
        f"{column}_{suffix}": f"{agg_func}({axis})"
        for column, axis in ((x_col, "x"), (y_col, "y"))
        for suffix, agg_func in (("low", "min"), ("high", "max"))
    }
    segment = F.row_number().over(
        Window.partitionBy("grp").orderBy("quadrant", "beyond")
    )
    return (
        quadrants.join(
            _best_single_split(quadrants, min_size), ["grp", "quadrant"], "left"
        )
        .groupBy("grp", "quadrant", *named_exprs(beyond="if(along_x, x, y) > cut"))
        .agg(*named_exprs(**bounds, n="sum(n)", n_flagged="sum(flagged)"))
        .select("grp", segment.alias("segment"), *bounds, "n", "n_flagged")
    )


@dataclass(frozen=True)
class _RegionCounts:
    """Total and flagged row counts for a region of the grid."""

    n: Column
    flagged: Column

    @classmethod
    def of(cls, suffix: str = "") -> _RegionCounts:
        return cls(F.col(f"n{suffix}"), F.col(f"flagged{suffix}"))

    def columns(self, suffix: str) -> dict[str, Column]:
        return {f"n{suffix}": self.n, f"flagged{suffix}": self.flagged}

    def over(self, window: WindowSpec) -> _RegionCounts:
        return _RegionCounts(
            F.sum(self.n).over(window), F.sum(self.flagged).over(window)
        )

    def __sub__(self, other: _RegionCounts) -> _RegionCounts:
        return _RegionCounts(self.n - other.n, self.flagged - other.flagged)

    def loss(self) -> Column:
        """Return the impurity ``flagged * (1 - flagged / n)``; 0 for a pure or empty region."""
        return self.flagged * (1 - self.flagged / F.greatest(self.n, F.lit(1)))


def _best_quadrant_split(cells: DataFrame) -> DataFrame:
    """Return ``(grp, x_cut, y_cut)``, the thresholds that minimise loss, using 2D prefix sums."""
    by_group = Window.partitionBy("grp")
    rank_cols = {
        "place": F.rank().over(by_group.orderBy("x")),
        "last": F.count("*").over(by_group),
    }
    x_ranks = cells.select("grp", "x").distinct().withColumns(rank_cols)

    # Densify the grid, since every x is a candidate threshold for every y. Each cell expands to
    # cover the missing cells after it, and the first cell for each y also covers those before it.
    by_y = Window.partitionBy("grp", "y")
    by_y_ordered = by_y.orderBy("place")
    start = F.when(F.row_number().over(by_y_ordered) == 1, 1).otherwise(F.col("place"))
    stop = F.coalesce(F.lead("place").over(by_y_ordered) - 1, "last")
    grid = (
        cells.join(x_ranks, ["grp", "x"])
        .withColumn("span", F.sequence(start, stop))
        .withColumn("cut", F.explode("span"))
    )
    cell = _RegionCounts(
        F.expr("if(cut = place, n, 0)"), F.expr("if(cut = place, flagged, 0)")
    )
    grid = grid.withColumns(
        cell.over(by_y.orderBy("cut")).columns("_to_x")
        | cell.over(by_y).columns("_line")
    )

    x_prefix = _RegionCounts.of("_to_x")
    y_total = _RegionCounts.of("_line")
    by_x = Window.partitionBy("grp", "cut")
    left = x_prefix.over(by_x)
    total = y_total.over(by_x)
    lower_left = x_prefix.over(by_x.orderBy("y"))
    lower = y_total.over(by_x.orderBy("y"))
    lower_right = lower - lower_left
    quadrants = [lower_left, lower_right, left - lower_left, total - left - lower_right]
    return (
        grid.withColumn("loss", sum(quadrant.loss() for quadrant in quadrants))
        .groupBy("grp")
        .agg(*named_exprs(best="min(struct(loss, cut, y))"))
        .selectExpr("grp", "best.cut AS place", "best.y AS y_cut")
        .join(x_ranks, ["grp", "place"])
        .selectExpr("grp", "x AS x_cut", "y_cut")
    )


def _best_single_split(quadrants: DataFrame, min_size: int) -> DataFrame:
    """Return ``(grp, quadrant, along_x, cut)``, the best positive-gain split, if there is one."""
    axes = [{"along_x": "true", "cut": "x"}, {"along_x": "false", "cut": "y"}]
    by_axis = Window.partitionBy("grp", "quadrant", "along_x")
    below = _RegionCounts.of().over(by_axis.orderBy("cut"))
    total = _RegionCounts.of().over(by_axis)
    above = total - below
    return (
        explode_rows(quadrants, ["grp", "quadrant", "n", "flagged"], axes)
        .groupBy("grp", "quadrant", "along_x", "cut")
        .agg(*sum_counts(["n", "flagged"]))
        .withColumns(
            {
                "gain": total.loss() - below.loss() - above.loss(),
                "size": F.least(below.n, above.n),
            }
        )
        .filter(f"gain > 0 AND size >= {int(min_size)}")
        .groupBy("grp", "quadrant")
        .agg(*named_exprs(best="max(struct(gain, along_x, cut))"))
        .select("grp", "quadrant", "best.along_x", "best.cut")
    )
