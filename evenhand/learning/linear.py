"""A linear or logistic model: fitted by MLlib, stored as a readable table, scored as plain SQL."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.functions.expressions import double, named_exprs
from evenhand.functions.reshape import with_placeholder_rows
from evenhand.learning.newton import ConvergenceError
from evenhand.sources.storage import checkpoint, store_with_metrics

INTERCEPT = "1"

# L2 penalty per family: just enough to avoid a singular fit with constant or collinear terms.
RIDGE = {"binomial": 1e-4, "gaussian": 1e-6}

# Weight per family of a neutral pseudo-observation that allows fitting single-class or empty input.
NEUTRAL_WEIGHT = {"binomial": 1.0, "gaussian": 1e-9}

# Log-odds are clipped to this magnitude so a probability is never exactly 0 or 1.
MAX_LOG_ODDS = 15

MAX_ITERATIONS = 100


@dataclass(frozen=True)
class LinearModel:
    """Model coefficients keyed by term, where each term is a non-null SQL expression."""

    coefficients: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        terms: Sequence[str],
        target: str,
        family: str,
        offset: str | None = None,
    ) -> LinearModel:
        """Fit the SQL expression ``target``: boolean for ``binomial``, numeric for ``gaussian``.

        ``offset`` is a term whose coefficient is fixed at 1. Rows with identical term values are
        aggregated first, so the fit iterates over covariate patterns rather than rows. Raises
        ``ConvergenceError`` if the fit does not converge within :data:`MAX_ITERATIONS`.
        """
        features = {f"x{index}": f"double({term})" for index, term in enumerate(terms)}
        patterns_df = train_df.groupBy(
            *named_exprs(**features, offset=f"double({offset or 0})")
        ).agg(*named_exprs(n="double(count(*))", mean=f"avg(double({target}))"))
        padded_df = with_placeholder_rows(patterns_df, "mean", [0.5]).fillna(
            NEUTRAL_WEIGHT[family], "n"
        )
        checkpointed_df, has_nonzero = store_with_metrics(
            padded_df.fillna(0), checkpoint, **{x: f"any({x} != 0)" for x in features}
        )
        # All-zero features are not regularised and can prevent convergence.
        active_cols = [x for x in features if has_nonzero[x]] or list(features)
        assembler = VectorAssembler(inputCols=active_cols, outputCol="features")
        regression = GeneralizedLinearRegression(
            family=family, labelCol="mean", weightCol="n", offsetCol="offset"
        )
        regression.setRegParam(RIDGE[family]).setMaxIter(MAX_ITERATIONS + 1)
        model = regression.fit(assembler.transform(checkpointed_df))
        if model.summary.numIterations > MAX_ITERATIONS:
            raise ConvergenceError(
                f"the fit has not settled after {MAX_ITERATIONS} iterations"
            )
        coefficients_by_col = dict(zip(active_cols, model.coefficients.tolist()))
        slopes = {
            term: coefficients_by_col.get(x, 0.0) for term, x in zip(terms, features)
        }
        return cls(
            {INTERCEPT: model.intercept} | slopes | ({offset: 1.0} if offset else {})
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> LinearModel:
        """Load a model from :meth:`to_table` output. Terms run as SQL, so only load trusted tables."""
        return cls(dict(table.select("term", "coefficient").collect()))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return ``(term, coefficient)`` with one row per term."""
        terms, values = zip(*self.coefficients.items())
        return spark.createDataFrame(
            pa.table({"term": terms, "coefficient": values})
        ).coalesce(1)

    def formula(self, terms: Iterable[str] | None = None) -> str:
        """Return SQL for the linear predictor over the given terms, or all terms by default."""
        selected_terms = sorted(self.coefficients if terms is None else terms)
        products = (
            f"{double(self.coefficients[term])} * double({term})"
            for term in selected_terms
        )
        return f"({' + '.join(products)})"

    def probability(self) -> Column:
        """Return a binomial model's predicted probability, strictly between 0 and 1."""
        log_odds = f"least(greatest({self.formula()}, -{MAX_LOG_ODDS}), {MAX_LOG_ODDS})"
        return F.expr(f"1 / (1 + exp(-{log_odds}))")
