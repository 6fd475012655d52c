"""Score distribution statistics per group and label, used for violin and box plots.

Rows with a null group, an unknown label or a missing or non-finite score are excluded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from evenhand.functions.counts import HAS_BINARY_LABEL
from evenhand.functions.expressions import double, is_finite, named_exprs
from evenhand.functions.reshape import with_placeholder_rows
from evenhand.operators.cases import filter_cohort_rows, with_standard_columns
from evenhand.operators.ordered import (
    RangeAggregates,
    exact_quantiles,
    quantile_columns,
)
from evenhand.operators.sizing import lookup_join
from evenhand.sources.storage import checkpoint
from evenhand.spec import AuditSpec

CURVE_KEYS = ["grp", "label"]
QUARTILES = {"q1": 1, "median": 2, "q3": 3}
BOX_COLUMNS = [*CURVE_KEYS, *QUARTILES, "whisker_low", "whisker_high", "n_outliers"]

# A curve needs at least two distinct scores to have a positive bandwidth.
HAS_DENSITY = "low < high AND h > 0"

# Tukey's fences lie this many interquartile ranges beyond the quartiles.
WHISKER_IQR_MULTIPLIER = 1.5

# Densities below this are reported as 0 because they lose precision near underflow.
MIN_DENSITY = 1e-300

# At this resolution, replacing scores with their bin mean gives a kernel term at z bandwidths a
# relative error of at most z^2 / 32768, which is under 0.3% for any non-negligible term.
BINS_PER_BANDWIDTH = 64


def select_labelled_scores(
    df: DataFrame, spec: AuditSpec, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*by, grp, label, score, n)`` for rows with a group, binary label and finite score."""
    spec.require_readable(*by)
    return (
        with_standard_columns(df, spec)
        .filter(f"grp IS NOT NULL AND {HAS_BINARY_LABEL} AND {is_finite('score')}")
        .select(*by, *CURVE_KEYS, "score", *named_exprs(n="weight"))
    )


def score_histogram(df: DataFrame, spec: AuditSpec, bin_width: float = 1) -> DataFrame:
    """Return ``(grp, label, bin_start, n, at_or_above_threshold)`` for each non-empty bin."""
    scores_df = select_labelled_scores(df, spec)
    score_type = scores_df.schema["score"].dataType
    has_integer_bins = isinstance(score_type, IntegralType) and isinstance(
        bin_width, int
    )
    bin_start = F.expr(f"floor(score / {double(bin_width)}) * {double(bin_width)}")
    return (
        scores_df.groupBy(
            *CURVE_KEYS,
            bin_start.cast(score_type if has_integer_bins else "double").alias(
                "bin_start"
            ),
        )
        .agg(*named_exprs(n="sum(n)"))
        .withColumn(
            "at_or_above_threshold", F.expr(f"bin_start >= {double(spec.threshold)}")
        )
    )


def score_quartiles(df: DataFrame, spec: AuditSpec) -> DataFrame:
    """Return exact, linearly interpolated quartiles as ``(grp, label, n, q1, median, q3)``."""
    return _compute_quartiles(select_labelled_scores(df, spec))


def score_box(df: DataFrame, spec: AuditSpec) -> DataFrame:
    """Compute quartiles, whiskers (the extreme scores within Tukey's fences) and outlier counts."""
    return _summarise_curves(_ScoreCounts(df, spec)).select(*BOX_COLUMNS)


def score_percentiles(df: DataFrame, spec: AuditSpec) -> DataFrame:
    """Compute each cohort's exact percentiles from 0 to 100, regardless of label.

    Returns ``(percentile, score_u, score_p)``.
    """
    scores_df = filter_cohort_rows(df, spec).filter(is_finite("score"))
    weighted_df = scores_df.selectExpr("in_u IS TRUE AS in_u", "score", "weight AS n")
    percentiles_df = with_placeholder_rows(
        exact_quantiles(weighted_df, ["in_u"], "score", 100), "step", range(101)
    )
    return percentiles_df.groupBy(*named_exprs(percentile="int(step)")).agg(
        *named_exprs(
            score_u="max(quantile) FILTER (WHERE in_u)",
            score_p="max(quantile) FILTER (WHERE NOT in_u)",
        )
    )


def score_density(
    df: DataFrame, spec: AuditSpec, gridsize: int = 100, cut: float = 2
) -> DataFrame:
    """Return an exact Gaussian kernel density estimate as ``(grp, label, grid_index, x, density)``.

    The bandwidth follows Scott's rule, and the grid extends ``cut`` bandwidths beyond the extreme
    scores. A curve needs at least two distinct scores. Cost scales with the number of distinct
    scores times the grid size, so prefer :func:`approx_score_density` for a continuous score.
    """
    counts = _ScoreCounts(df, spec)
    means_df = counts.rows.groupBy(*CURVE_KEYS).agg(
        *named_exprs(mean="sum(double(score) * n) / sum(n)")
    )
    kde_params_df = (
        counts.beside(means_df)
        .groupBy(*CURVE_KEYS)
        .agg(*_kde_aggregates(_centred_stddev_sql("mean")))
    )
    return _sum_kernels(counts.beside(kde_params_df.filter(HAS_DENSITY)), gridsize, cut)


def score_violin(
    df: DataFrame, spec: AuditSpec, gridsize: int = 100, cut: float = 2
) -> DataFrame:
    """Compute :func:`score_density` with each curve's :func:`score_quartiles` in a single scan."""
    counts = _ScoreCounts(df, spec)
    return _compute_violin(counts, _summarise_curves(counts), gridsize, cut)


def box_and_violin(
    df: DataFrame, spec: AuditSpec, gridsize: int = 100, cut: float = 2
) -> tuple[DataFrame, DataFrame]:
    """Compute :func:`score_box` and :func:`score_violin` from one scan and one summary per curve."""
    counts = _ScoreCounts(df, spec)
    summary_df = checkpoint(_summarise_curves(counts))
    return summary_df.select(*BOX_COLUMNS), _compute_violin(
        counts, summary_df, gridsize, cut
    )


def approx_score_density(
    df: DataFrame, spec: AuditSpec, gridsize: int = 100, cut: float = 2
) -> DataFrame:
    """Approximate :func:`score_density` to within 1% of each curve's peak.

    Uses two scans and avoids a large shuffle.
    """
    _require_unweighted(spec)
    scores_df = select_labelled_scores(df, spec)
    kde_params_df = (
        scores_df.groupBy(*CURVE_KEYS)
        .agg(*_kde_aggregates("stddev_samp(score)"))
        .filter(HAS_DENSITY)
    )
    bins_df = (
        lookup_join(scores_df, kde_params_df, CURVE_KEYS)
        .groupBy(
            *kde_params_df.columns,
            *named_exprs(bin=f"floor((score - low) / h * {BINS_PER_BANDWIDTH})"),
        )
        .agg(*named_exprs(score="low + avg(score - low)", n="count(*)"))
    )
    return _sum_kernels(bins_df, gridsize, cut)


def approx_score_quartiles(
    df: DataFrame, spec: AuditSpec, by: Sequence[str] = (), accuracy: int = 2_500
) -> DataFrame:
    """Compute approximate quartiles along with the exact count, minimum and maximum.

    The quartiles have a relative rank error of at most ``1 / accuracy``.
    """
    _require_unweighted(spec)
    summary_df = (
        select_labelled_scores(df, spec, by)
        .groupBy(*by, *CURVE_KEYS)
        .agg(
            *named_exprs(
                n="count(*)",
                min_score="min(score)",
                max_score="max(score)",
                q=f"percentile_approx(score, array(0.25, 0.5, 0.75), {int(accuracy)})",
            )
        )
    )
    quartile_cols = named_exprs(q1="q[0]", median="q[1]", q3="q[2]")
    return summary_df.select(
        *by, *CURVE_KEYS, "n", "min_score", *quartile_cols, "max_score"
    )


class _ScoreCounts:
    """Weighted score counts per curve, checkpointed for reuse.

    An upper bound on the number of curves is collected during the checkpoint to size lookup joins.
    """

    def __init__(self, df: DataFrame, spec: AuditSpec) -> None:
        range_aggs = RangeAggregates.of(
            select_labelled_scores(df, spec), CURVE_KEYS, "score", ["n"]
        )
        self.tallies, self._max_curves = range_aggs.stored()
        self.rows = self.tallies.values

    def beside(self, stats_df: DataFrame) -> DataFrame:
        """Join the score counts to ``stats_df``, which has one row per curve."""
        return lookup_join(
            self.rows, stats_df, CURVE_KEYS, lookup_rows=self._max_curves
        )


def _compute_quartiles(counts: DataFrame | RangeAggregates) -> DataFrame:
    return quantile_columns(counts, CURVE_KEYS, "score", 4, QUARTILES)


def _summarise_curves(counts: _ScoreCounts) -> DataFrame:
    """Compute :data:`BOX_COLUMNS` and :func:`_kde_aggregates` for each curve."""
    within_fences = f"score BETWEEN q1 - {WHISKER_IQR_MULTIPLIER} * (q3 - q1) AND q3 + {WHISKER_IQR_MULTIPLIER} * (q3 - q1)"
    box_aggs = named_exprs(
        whisker_low=f"min(score) FILTER (WHERE {within_fences})",
        whisker_high=f"max(score) FILTER (WHERE {within_fences})",
        n_outliers=f"sum(if({within_fences}, 0, n))",
    )
    grouped = counts.beside(_compute_quartiles(counts.tallies).drop("n")).groupBy(
        *CURVE_KEYS, *QUARTILES
    )
    return grouped.agg(*box_aggs, *_kde_aggregates(_centred_stddev_sql("median")))


def _compute_violin(
    counts: _ScoreCounts, summary_df: DataFrame, gridsize: int, cut: float
) -> DataFrame:
    points_df = counts.beside(summary_df.filter(HAS_DENSITY))
    density_df = _sum_kernels(points_df, gridsize, cut, "size", *QUARTILES)
    return density_df.selectExpr(
        *CURVE_KEYS, "grid_index", "x", "density", "size AS n", *QUARTILES
    )


def _centred_stddev_sql(centre: str) -> str:
    """Build SQL for the weighted sample standard deviation, using deviations from ``centre``.

    Avoids catastrophic cancellation because ``centre`` is within one standard deviation of the mean.
    """
    deviation = f"(score - {centre})"
    sum_of_squares = (
        f"sum(n * pow({deviation}, 2)) - pow(sum(n * {deviation}), 2) / sum(n)"
    )
    return f"sqrt(try_divide({sum_of_squares}, sum(n) - 1))"


def _kde_aggregates(stddev_sql: str) -> list[Column]:
    """Build aggregates for a curve's sample size, minimum, maximum and bandwidth ``h``."""
    return named_exprs(
        size="sum(n)",
        low="double(min(score))",
        high="double(max(score))",
        h=f"{stddev_sql} * pow(sum(n), -0.2D)",
    )


def _sum_kernels(
    points_df: DataFrame, gridsize: int, cut: float, *keep: str
) -> DataFrame:
    """Sum weighted Gaussian kernels over the grid. Each row must have its curve's KDE parameters."""
    if gridsize < 2:
        raise ValueError("a density grid needs at least two points")
    margin = f"{double(cut)} * h"
    x = f"low - {margin} + (high - low + 2 * {margin}) * grid_index / {gridsize - 1}"
    kernel = "n * exp(-pow((x - score) / h, 2) / 2) / (size * h * sqrt(2 * pi()))"
    return (
        points_df.withColumn(
            "grid_index", F.expr(f"explode(sequence(0, {gridsize - 1}))")
        )
        .withColumn("x", F.expr(x))
        .groupBy(*CURVE_KEYS, "grid_index", "x", *keep)
        .agg(
            *named_exprs(
                density=f"if(sum({kernel}) < {double(MIN_DENSITY)}, 0, sum({kernel}))"
            )
        )
    )


def _require_unweighted(spec: AuditSpec) -> None:
    if spec.weight_col:
        raise ValueError(
            "sketches take one row per case; use the exact operator on weighted rows"
        )
