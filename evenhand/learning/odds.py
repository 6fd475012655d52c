"""Adjusted odds ratios from an exact, unpenalised logistic regression."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenhand.functions.counts import count_where, sum_counts
from evenhand.functions.expressions import double, named_exprs, text
from evenhand.functions.reshape import explode_rows
from evenhand.learning.newton import ObjectiveEvaluation, maximise
from evenhand.operators.cases import with_standard_columns
from evenhand.sources.storage import checkpoint
from evenhand.spec import AuditSpec

MAX_STEPS = 50


def adjusted_odds_ratios(
    df: DataFrame, spec: AuditSpec, terms: Mapping[str, str]
) -> DataFrame:
    """Return ``(term, odds_ratio, n)``: the odds ratio of being flagged per unit of each term.

    ``terms`` maps names to non-null numeric or boolean SQL expressions, and ``intercept`` is added.
    All ratios are null when the likelihood has no unique finite maximum, e.g. with a constant term
    or separation. Each Newton step runs one aggregation over the distinct term values.
    """
    terms = {"intercept": "1", **terms}
    features = {
        f"x{index}": f"double({formula})"
        for index, formula in enumerate(terms.values())
    }
    patterns = checkpoint(
        with_standard_columns(df, spec)
        .groupBy(*named_exprs(**features))
        .agg(*named_exprs(n=count_where(), flagged=count_where("pred = 1")))
    )
    n, *feature_bounds = patterns.agg(
        *sum_counts(["n"]), *named_exprs(**{x: f"max(abs({x}))" for x in features})
    ).first()
    coefficients = (
        maximise(
            partial(_evaluate_likelihood, patterns), np.array(feature_bounds), MAX_STEPS
        )
        if n
        else None
    )

    log_odds_ratios = (
        ["double(NULL)"] * len(terms)
        if coefficients is None
        else map(double, coefficients)
    )
    row_exprs = (
        {"term": text(term), "odds_ratio": f"exp({log_odds_ratio})", "n": "n"}
        for term, log_odds_ratio in zip(terms, log_odds_ratios)
    )
    return explode_rows(patterns.agg(*sum_counts(["n"])), [], row_exprs)


def _evaluate_likelihood(
    patterns: DataFrame, coefficients: np.ndarray
) -> ObjectiveEvaluation:
    n_features = len(coefficients)
    upper_indices = np.triu_indices(n_features)
    # Passing coefficients as an array keeps them out of the generated code, so it compiles once.
    values = ", ".join(map(double, coefficients))
    features = ", ".join(f"x{i}" for i in range(n_features))
    products = f"zip_with(array({values}), array({features}), (value, x) -> value * x)"
    predictor = f"aggregate({products}, 0D, (total, product) -> total + product)"
    # Compute both probabilities directly, since 1 - p loses precision when p is close to 1.
    p_positive = "1 / (1 + exp(-eta))"
    p_negative = "1 / (1 + exp(eta))"
    residuals_df = patterns.withColumn("eta", F.expr(predictor)).selectExpr(
        "*",
        f"flagged * {p_negative} - (n - flagged) * {p_positive} AS residual",
        f"n * {p_positive} * {p_negative} AS variance",
    )
    [(log_likelihood, *sums)] = residuals_df.selectExpr(
        "sum(flagged * eta - n * greatest(eta, 0) - n * log1p(exp(-abs(eta))))",
        *(f"sum(residual * x{i})" for i in range(n_features)),
        *(f"sum(variance * x{i} * x{j})" for i, j in zip(*upper_indices)),
    ).collect()
    curvature = np.zeros((n_features, n_features))
    curvature[upper_indices] = curvature.T[upper_indices] = sums[n_features:]
    return ObjectiveEvaluation(log_likelihood, np.array(sums[:n_features]), curvature)
