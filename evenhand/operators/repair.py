"""Repair of audit inputs: inconsistently recorded protected attributes and biased scores."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evenhand.functions.expressions import is_finite, named_exprs, quoted, text
from evenhand.operators.cases import filter_cohort_rows
from evenhand.operators.ordered import running_totals
from evenhand.operators.prepare import recode
from evenhand.operators.ranking import cross_group_auc
from evenhand.operators.sizing import lookup_join
from evenhand.sources.storage import scratch_table
from evenhand.spec import AuditSpec

NON_LETTER_PATTERN = "[^A-Za-z]"

# Score-by-rank lookups use blocks of this many consecutive ranks, each sorted by a single task.
RANKS_PER_BLOCK = 2**16


def reconcile_groups(
    cases: DataFrame, spec: AuditSpec, person_col: str, canonical_values: Sequence[str]
) -> DataFrame:
    """Add ``cleaned_<group>``, ``resolved_<group>`` and ``conflict``. Expects one row per case.

    The cleaned value is the entry of ``canonical_values`` with the same ASCII letters, ignoring
    case. The resolved value is the person's most frequent cleaned value, falling back to the
    case's own if there is no unique mode or the person is null. ``conflict`` marks persons with
    more than one distinct cleaned value.
    """
    cleaned_col = f"cleaned_{spec.group_col}"
    resolved_col = f"resolved_{spec.group_col}"
    normalised = F.lower(
        F.regexp_replace(quoted(spec.group_col), NON_LETTER_PATTERN, "")
    )
    canonical_map = {
        re.sub(NON_LETTER_PATTERN, "", value).lower(): value
        for value in canonical_values
    }
    rows = recode(
        cases.withColumn(cleaned_col, normalised),
        cleaned_col,
        canonical_map,
        cleaned_col,
    )

    counts_sql = ", ".join(
        f"count_if({quoted(cleaned_col)} = {text(value)})" for value in canonical_values
    )
    values_sql = ", ".join(map(text, canonical_values))
    mode_sql = f"array({values_sql})[array_position(votes, array_max(votes)) - 1]"
    n_modes_sql = "size(filter(votes, count -> count > 0 AND count = array_max(votes)))"
    resolution_exprs = named_exprs(
        majority=f"if({n_modes_sql} = 1, {mode_sql}, NULL)",
        conflict="size(array_remove(votes, 0L)) > 1",
    )
    # Persons whose cases all agree need no reconciliation; dropping them keeps the lookup small.
    persons = (
        rows.dropna(subset=[person_col])
        .groupBy(person_col)
        .agg(*named_exprs(votes=f"array({counts_sql})", n="count(*)"))
        .filter("array_max(votes) BETWEEN 1 AND n - 1")
        .select(person_col, F.struct(*resolution_exprs).alias("person_verdict"))
    )
    return lookup_join(rows, persons, [person_col], "left").select(
        *map(quoted, rows.columns),
        F.coalesce("person_verdict.majority", quoted(cleaned_col)).alias(resolved_col),
        *named_exprs(conflict="person_verdict.conflict IS TRUE"),
    )


def repair_scores(cases: DataFrame, spec: AuditSpec) -> DataFrame:
    """Map both cohorts to a common score distribution, preserving rank order within each.

    Expects one row per case. Returns the cases in either cohort that have a finite score, with
    the standard columns, ``rank_share`` (ties count as 0.5) and ``repaired_score``. The repaired
    score is the mean of the score and the other cohort's score at the same quantile (Feldman et
    al. 2015), or the original score if the other cohort is empty. Scores are not binned, and no
    cohort is sorted in a single task.
    """
    rows = filter_cohort_rows(cases, spec).filter(is_finite("score"))
    rows = rows.withColumn("in_u", F.expr("in_u IS TRUE"))
    counts = rows.selectExpr("in_u", "score", "weight AS n")
    ranked = scratch_table(running_totals(counts, ["in_u"], "score", ["n"]))
    n_scores, n_u, n_p = ranked.selectExpr(
        "count(*)", "sum(if(in_u, n, 0))", "sum(if(in_u, 0, n))"
    ).first()

    # The target rank is ceil(rank_share * other cohort's size), in exact integer arithmetic.
    numerator = (
        f"cast(2 * n_through - n AS decimal(18)) * if(in_u, {n_p or 0}, {n_u or 0})"
    )
    target_ranks = ranked.selectExpr(
        "in_u",
        "score",
        "(n_through - n / 2) / n_total AS rank_share",
        "NOT in_u AS among_u",
        f"({numerator} + 2 * n_total - 1) div (2 * n_total) AS rank",
    )
    mapping = _with_score_at_rank(target_ranks, ranked).selectExpr(
        "in_u",
        "score",
        "rank_share",
        "(score + coalesce(at_rank, score)) / 2 AS repaired_score",
    )
    return lookup_join(rows, mapping, ["in_u", "score"], lookup_rows=n_scores)


def score_summary(df: DataFrame, spec: AuditSpec) -> DataFrame:
    """Return ``(mean_score_u, mean_score_p, auc)``, with the AUC pooled over both cohorts."""
    rows = (
        filter_cohort_rows(df, spec)
        .filter(is_finite("score"))
        .withColumn("everyone", F.lit(True))
    )
    pooled_spec = AuditSpec(
        "everyone", label_col="label", score_col="score", weight_col="weight"
    )
    auc_df = cross_group_auc(rows, pooled_spec, [True]).select("auc")
    mean_template = (
        "try_divide(sum(if({0}, score * weight, 0)), sum(if({0}, weight, 0)))"
    )
    means = named_exprs(
        mean_score_u=mean_template.format("in_u"),
        mean_score_p=mean_template.format("in_p"),
    )
    return rows.agg(*means).withColumn("auc", auc_df.scalar())


def _with_score_at_rank(target_ranks: DataFrame, ranked: DataFrame) -> DataFrame:
    """Add ``at_rank``: the score at ``rank`` in the cohort selected by ``among_u``."""
    blocks = f"sequence((n_through - n + 1) div {RANKS_PER_BLOCK}, n_through div {RANKS_PER_BLOCK})"
    candidates = ranked.selectExpr(
        "in_u AS among_u",
        "n_through AS rank",
        "score AS offer",
        f"explode({blocks}) AS block",
    )
    targets = target_ranks.withColumn("block", F.expr(f"rank div {RANKS_PER_BLOCK}"))
    rank_desc_window = Window.partitionBy("among_u", "block").orderBy(F.desc("rank"))
    combined = targets.unionByName(candidates, allowMissingColumns=True)
    return combined.withColumn("at_rank", F.min("offer").over(rank_desc_window)).filter(
        "offer IS NULL"
    )
