"""Batch evaluation of a table of audit specs in a single scan."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenhand.functions.counts import cohort_count_aggregates
from evenhand.functions.expressions import named_exprs, quoted
from evenhand.functions.metrics import CLASSIFIER_METRICS, metric_columns
from evenhand.functions.reshape import explode_rows
from evenhand.operators.cases import with_standard_columns
from evenhand.spec import AuditSpec


def audit_spec_batch(df: DataFrame, spec: AuditSpec, requests: DataFrame) -> DataFrame:
    """Run every audit in ``requests`` using the label and score columns from ``spec``.

    A request has a unique ``spec_name``, a ``threshold``, a ``positive_label`` and two selectors,
    ``privileged`` and ``unprivileged``: arrays of structs whose fields are columns of ``df``. A
    null field is a wildcard. A request whose cohorts could overlap is marked ``rejected`` and has
    no metrics.

    The table is pre-aggregated first. Each aggregated row is then exploded into the selector
    entries that would match it, which turns wildcard matching into an equi-join.
    """
    attributes = requests.schema["privileged"].dataType.elementType.names
    requests = requests.withColumn("rejected", _cohorts_overlap(attributes))
    cohort_exprs = [
        {"in_u": "true", "in_p": "false", "entry": "unprivileged"},
        {"in_u": "false", "in_p": "true", "entry": "privileged"},
    ]
    request_cols = ["spec_name", "rejected", "threshold", "positive_label"]
    selectors = explode_rows(
        requests.filter("NOT rejected"), request_cols, cohort_exprs
    )
    entries = selectors.withColumn("entry", F.explode("entry"))

    aggregated = (
        with_standard_columns(df, spec)
        .groupBy(*attributes, "label", "score")
        .agg(*named_exprs(weight="sum(weight)"))
        .withColumn("entry", F.explode(_matching_entries(attributes)))
    )
    # Deduplicate so a row matching several entries of one selector counts once in that cohort.
    members = aggregated.join(entries, "entry").drop("entry").distinct()
    return (
        members.withColumn("pred", F.expr("if(score >= threshold, 1, 0)"))
        .unionByName(requests.select("spec_name", "rejected"), allowMissingColumns=True)
        .groupBy("spec_name", "rejected")
        .agg(*cohort_count_aggregates("positive_label"))
        .select(
            "spec_name",
            "rejected",
            *named_exprs(n_u="if(rejected, NULL, n_u)", n_p="if(rejected, NULL, n_p)"),
            *metric_columns("statistical_parity_difference", *CLASSIFIER_METRICS),
        )
    )


def _cohorts_overlap(attributes: Sequence[str]) -> Column:
    """Check whether a privileged and an unprivileged entry agree on every field that both set."""
    fields_agree = " AND ".join(
        f"(a.{name} = b.{name}) IS NOT FALSE" for name in map(quoted, attributes)
    )
    entries_overlap = f"a IS NOT NULL AND b IS NOT NULL AND {fields_agree}"
    return F.expr(
        f"exists(privileged, a -> exists(unprivileged, b -> {entries_overlap})) IS TRUE"
    )


def _matching_entries(attributes: Sequence[str]) -> Column:
    """Build an array of all selector entries matching a row: each field is the row's value or null."""
    choices = ((name, f"NULL AS {name}") for name in map(quoted, attributes))
    entries = (f"struct({', '.join(fields)})" for fields in product(*choices))
    return F.expr(f"array_distinct(array({', '.join(entries)}))")
