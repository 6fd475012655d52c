"""Decompose the gap in mean score using a surrogate model of an unpublished scoring formula.

The surrogate is additive: ``features`` maps each feature to its SQL model terms.
Cases have a boolean ``held_out`` column, as for the classifiers.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import DataFrame

from evenhand.functions.expressions import is_finite, named_exprs, text
from evenhand.functions.reshape import explode_rows
from evenhand.learning.linear import LinearModel
from evenhand.operators.cases import filter_cohort_rows
from evenhand.spec import AuditSpec

Features = Mapping[str, Sequence[str]]


def fit_surrogate(cases: DataFrame, spec: AuditSpec, features: Features) -> LinearModel:
    """Fit a linear model of the score on the rows that are not held out.

    Includes a cohort indicator so that a direct cohort effect is not attributed to a feature.
    """
    terms = [*chain.from_iterable(features.values()), "in_u IS TRUE"]
    return LinearModel.fit(
        _scored_rows(cases, spec).filter("NOT held_out"), terms, "score", "gaussian"
    )


def attribute_gap(
    cases: DataFrame, spec: AuditSpec, features: Features, model: LinearModel
) -> DataFrame:
    """Return ``(feature, contribution, share_pct, score_gap, held_out_r2)`` for each feature.

    A feature's contribution is the difference in its mean effect between cohorts (Oaxaca 1973;
    Blinder 1973). An ``unexplained`` row holds the residual, so contributions sum to ``score_gap``.
    ``held_out_r2`` indicates their reliability: it is the fraction of held-out score variance
    explained by the surrogate model.
    """

    def gap_sql(expr: str) -> str:
        return f"avg({expr}) FILTER (WHERE in_u) - avg({expr}) FILTER (WHERE in_p)"

    gaps = {
        f"part{i}": gap_sql(model.formula(terms))
        for i, terms in enumerate(features.values())
    }
    summary = _scored_rows(cases, spec).agg(
        *named_exprs(
            **gaps,
            score_gap=gap_sql("score"),
            error=f"avg(pow(score - {model.formula()}, 2)) FILTER (WHERE held_out)",
            variance="var_pop(score) FILTER (WHERE held_out)",
        )
    )
    contributions = dict(zip(features, gaps)) | {
        "unexplained": " - ".join(["score_gap", *gaps])
    }
    rows = (
        {
            "feature": text(feature),
            "contribution": contribution,
            "share_pct": f"100 * try_divide({contribution}, score_gap)",
            "score_gap": "score_gap",
            "held_out_r2": "1 - try_divide(error, variance)",
        }
        for feature, contribution in contributions.items()
    )
    return explode_rows(summary, [], rows)


def _scored_rows(cases: DataFrame, spec: AuditSpec) -> DataFrame:
    return filter_cohort_rows(cases, spec).filter(is_finite("score"))
