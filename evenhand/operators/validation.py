"""Data quality checks for audit input, and the impact of excluding invalid rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenhand.functions.counts import HAS_BINARY_LABEL, count_where, count_aggregates
from evenhand.functions.expressions import any_of, named_exprs, quoted, text
from evenhand.operators.cases import with_standard_columns
from evenhand.sources.storage import checkpoint, store_with_metrics
from evenhand.spec import AuditSpec

RULES = {
    "null_group": "grp IS NULL",
    "null_label": "label IS NULL",
    "non_binary_label": "label NOT IN (0, 1)",
    "null_pred": "pred IS NULL",
    "non_binary_pred": "pred NOT IN (0, 1)",
    "null_score": "score IS NULL",
    "null_feature": "lacks_feature",
}

# A missing score still has a defined prediction, so it never fails a strict audit.
TOLERATED_RULES = ("null_score",)


class InvalidDataError(ValueError):
    """Raised on invalid rows in a strict audit. ``violations`` maps failed rules to row counts."""

    def __init__(self, violations: Mapping[str, int]) -> None:
        self.violations = {
            rule: count for rule, count in sorted(violations.items()) if count
        }
        summary = ", ".join(
            f"{rule} ({count})" for rule, count in self.violations.items()
        )
        super().__init__(f"the table is unfit for an audit: {summary}")


def validate_dataset(df: DataFrame, spec: AuditSpec, strict: bool = False) -> DataFrame:
    """Return ``(rule, n_violations)`` for each of :data:`RULES`; a row may violate several.

    With ``strict``, raises :class:`InvalidDataError` on any violation except a missing score.
    """
    feature_violations = [
        _has_missing_feature(spec),
        *_invalid_category_conditions(spec).values(),
    ]
    standard_df = with_standard_columns(
        df.withColumn("lacks_feature", any_of(feature_violations)), spec
    )
    counts = standard_df.agg(
        *named_exprs(
            **{rule: count_where(condition) for rule, condition in RULES.items()}
        )
    )
    if strict:
        fatal_rule_exprs = {
            rule: f"max({rule})" for rule in RULES if rule not in TOLERATED_RULES
        }
        counts, violations = store_with_metrics(counts, checkpoint, **fatal_rule_exprs)
        if any(violations.values()):
            raise InvalidDataError(violations)
    return counts.unpivot([], list(RULES), "rule", "n_violations")


def rejection_conditions(spec: AuditSpec) -> dict[str, Column]:
    """Map each reason for rejecting a row to its condition, in order of precedence."""
    binary_cols = {"bad_label": spec.label_col, "bad_pred": spec.pred_col}
    conditions = {
        reason: F.expr(f"({quoted(column)} IN (0, 1)) IS NOT TRUE")
        for reason, column in binary_cols.items()
        if column
    }
    return (
        conditions
        | _invalid_category_conditions(spec)
        | {"missing_feature": _has_missing_feature(spec)}
    )


def rejection_reason(spec: AuditSpec) -> Column:
    """Return the first matching reason in :func:`rejection_conditions`, or null for a valid row."""
    return F.coalesce(
        *(
            F.when(condition, reason)
            for reason, condition in rejection_conditions(spec).items()
        )
    )


def validate_and_aggregate(
    df: DataFrame, spec: AuditSpec, aggregates: Sequence[Column], strict: bool = False
) -> DataFrame:
    """Validate and aggregate in one scan, returning one row of ``aggregates`` and ``n_invalid``.

    ``df`` must have the standard columns, and the aggregates should count only rows
    ``WHERE rejection IS NULL``. With ``strict``, the result is computed eagerly and
    :class:`InvalidDataError` is raised if any row was rejected.
    """
    reasons = list(rejection_conditions(spec))
    reason_counts = ", ".join(
        count_where(f"rejection = {text(reason)}") for reason in reasons
    )
    counts = df.withColumn("rejection", rejection_reason(spec)).agg(
        *aggregates,
        *named_exprs(
            n_invalid=count_where("rejection IS NOT NULL"),
            per_reason=f"array({reason_counts})",
        ),
    )
    if strict:
        counts, observed_metrics = store_with_metrics(
            counts, checkpoint, per_reason="max(per_reason)"
        )
        if any(observed_metrics["per_reason"]):
            raise InvalidDataError(dict(zip(reasons, observed_metrics["per_reason"])))
    return counts.drop("per_reason")


def exclusion_funnel(
    df: DataFrame, spec: AuditSpec, by: Sequence[str] = ()
) -> DataFrame:
    """Count all rows by status: outside the cohorts, rejected (by first reason), or valid.

    Rows outside the cohorts are reported under the group ``not_audited``.
    """
    spec.require_readable(*by)
    unaudited_status = f"other_{spec.group_col}"
    statuses = [unaudited_status, *rejection_conditions(spec), "valid"]
    standard_df = with_standard_columns(
        df.withColumn("rejection", rejection_reason(spec)), spec
    )
    is_audited = F.expr("in_u OR in_p")
    status = F.when(is_audited, F.expr("coalesce(rejection, 'valid')")).otherwise(
        unaudited_status
    )
    weight = F.col("weight")
    return standard_df.groupBy(
        *by,
        F.when(is_audited, F.expr("string(grp)")).otherwise("not_audited").alias("grp"),
    ).agg(
        F.sum(weight).alias("n"),
        *(
            F.sum(F.when(status == name, weight).otherwise(0)).alias(f"n_{name}")
            for name in statuses
        ),
        *named_exprs(
            n_valid_unscored=count_where(
                "(in_u OR in_p) AND rejection IS NULL AND score IS NULL"
            )
        ),
    )


def missing_label_bounds(df: DataFrame, spec: AuditSpec) -> DataFrame:
    """Compute bounds on each group's error rates over all possible values of the unknown labels."""
    is_unlabelled = f"({HAS_BINARY_LABEL}) IS NOT TRUE"
    counts = (
        with_standard_columns(df, spec)
        .groupBy("grp")
        .agg(
            *count_aggregates(),
            *named_exprs(
                unknown_flagged=count_where(f"{is_unlabelled} AND pred = 1"),
                unknown_unflagged=count_where(f"{is_unlabelled} AND pred = 0"),
            ),
        )
    )
    return counts.selectExpr(
        "grp",
        "unknown_flagged",
        "unknown_unflagged",
        "100 * try_divide(fp, fp + tn + unknown_unflagged) AS fpr_low_pct",
        "100 * try_divide(fp + unknown_flagged, fp + tn + unknown_flagged) AS fpr_high_pct",
        "100 * try_divide(fn, fn + tp + unknown_flagged) AS fnr_low_pct",
        "100 * try_divide(fn + unknown_unflagged, fn + tp + unknown_unflagged) AS fnr_high_pct",
    )


def _has_missing_feature(spec: AuditSpec) -> Column:
    conditions = (
        f"{name} IS NULL OR isnan({name})" for name in map(quoted, spec.feature_cols)
    )
    return F.expr(" OR ".join(conditions) or "false")


def _invalid_category_conditions(spec: AuditSpec) -> dict[str, Column]:
    return {
        f"bad_{column}": ~F.col(column).isin(*allowed).eqNullSafe(True)
        for column, allowed in spec.category_cols.items()
    }
