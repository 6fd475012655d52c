"""Person-level audits and stratified sampling of cases for manual review."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evenhand.functions.counts import (
    CONFUSION_CELL_EXPR,
    COUNTS,
    count_conditions,
    sum_counts,
    count_aggregates,
)
from evenhand.functions.expressions import named_exprs, quoted
from evenhand.functions.metrics import metric_columns
from evenhand.functions.reshape import explode_rows
from evenhand.operators.cases import deduplicate_cases, with_standard_columns
from evenhand.spec import AuditSpec

# 2^14 registers give a standard error of 0.8%, so a 5% error would be six standard errors.
HLL_LG_CONFIG_K = 14


def first_visit_audit(
    df: DataFrame,
    spec: AuditSpec,
    groups: Sequence[Any],
    person_col: str,
    time_col: str,
) -> DataFrame:
    """Compute rates for each of ``groups``, split by each person's ``first`` and ``later`` cases.

    A person's cases are ordered across all groups by time, nulls last, and then by id, before
    cases outside ``groups`` are dropped. Counts and the earliest case are partially aggregated
    per person before the shuffle, so a person with many cases does not become a hot key.
    """
    spec.require_readable(person_col, time_col)
    group_array = F.lit(list(groups))
    group_indices = range(len(groups))
    rows = with_standard_columns(df.dropna(subset=[person_col]), spec)
    rows = rows.withColumn("place", F.array_position(group_array, F.col("grp")) - 1)
    time_sql = quoted(time_col)
    earliest = f"min(struct({time_sql} IS NULL, {time_sql}, {quoted(spec.id_col)}, place, label, pred))"
    count_aggs = (
        agg
        for idx in group_indices
        for agg in count_aggregates(str(idx), f"place = {idx}")
    )
    persons = (
        deduplicate_cases(
            rows, spec, [person_col, time_col, "place", "label", "pred", "weight"]
        )
        .groupBy(person_col)
        .agg(*named_exprs(earliest=earliest), *count_aggs)
        .select("*", "earliest.place", "earliest.label", "earliest.pred")
    )

    visit_exprs = []
    for idx in group_indices:
        conditions = count_conditions().items()
        first = {
            name: f"if(place = {idx} AND {condition}, 1L, 0L)"
            for name, condition in conditions
        }
        later = {name: f"{name}{idx} - {first[name]}" for name in COUNTS}
        visit_exprs.append({"place": str(idx), "visit": "'first'"} | first)
        visit_exprs.append({"place": str(idx), "visit": "'later'"} | later)
    return (
        explode_rows(persons, [], visit_exprs)
        .filter("n > 0")
        .groupBy(F.get(group_array, "place").alias("grp"), "visit")
        .agg(*sum_counts(COUNTS), *named_exprs(n_persons="count(*)"))
        .select(
            "grp",
            "visit",
            "n",
            "n_persons",
            *metric_columns("predicted_pct", "fpr_pct", "fnr_pct"),
        )
    )


def approx_distinct_persons(
    df: DataFrame, spec: AuditSpec, person_col: str, unit_col: str
) -> DataFrame:
    """Estimate distinct and wrongly flagged persons per group, for each unit and at level ``all``.

    The overall estimates merge the per-unit HyperLogLog sketches, so a person who appears in
    several units is counted once and no person ids are shuffled.
    """
    spec.require_readable(person_col, unit_col)
    person = quoted(person_col)
    unit = quoted(unit_col)
    lg_k = HLL_LG_CONFIG_K
    sketches = (
        with_standard_columns(df.dropna(subset=[person_col]), spec)
        .groupBy(unit_col, "grp")
        .agg(
            *named_exprs(
                n_rows="sum(weight)",
                seen=f"hll_sketch_agg({person}, {lg_k})",
                wronged=f"hll_sketch_agg(if(label = 0 AND pred = 1, {person}, NULL), {lg_k})",
            )
        )
    )
    levels = explode_rows(
        sketches,
        ["grp", "n_rows", "seen", "wronged"],
        [{"overall": "false", unit: unit}, {"overall": "true", unit: "NULL"}],
    )
    level = F.when(F.col("overall"), "all").otherwise(unit_col.removesuffix("_id"))
    return levels.groupBy(level.alias("level"), unit_col, "grp").agg(
        *named_exprs(
            n_rows="sum(n_rows)",
            n_persons="least(sum(n_rows), hll_sketch_estimate(hll_union_agg(seen)))",
            n_wrongly_flagged="hll_sketch_estimate(hll_union_agg(wronged))",
        )
    )


def review_sample(
    df: DataFrame, spec: AuditSpec, by: Sequence[str] = (), size: int = 5, seed: int = 0
) -> DataFrame:
    """Sample ``size`` cases from each non-null combination of ``by``, group and confusion cell.

    The cases with the lowest id hashes are selected, so the sample is deterministic across reruns,
    task retries and row orders. Spark keeps only each task's top ``size`` rows per stratum before
    the shuffle, so a large stratum is never shuffled in full to one task.
    """
    spec.require_readable(*by)
    stratum_cols = [*by, "grp", "cell"]
    rows = (
        with_standard_columns(df, spec)
        .withColumn("cell", F.expr(CONFUSION_CELL_EXPR))
        .dropna(subset=stratum_cols)
    )
    cases = deduplicate_cases(rows, spec, stratum_cols)
    id_hash = F.xxhash64(spec.id_col, F.lit(seed))
    sample_window = Window.partitionBy(*stratum_cols).orderBy(id_hash, spec.id_col)
    sampled = cases.withColumn("draw", F.row_number().over(sample_window)).filter(
        f"draw <= {int(size)}"
    )
    stratum_sizes = cases.groupBy(*stratum_cols).agg(
        *named_exprs(stratum_size="count(*)")
    )
    return sampled.join(stratum_sizes, stratum_cols).select(
        spec.id_col, *stratum_cols, "stratum_size"
    )
