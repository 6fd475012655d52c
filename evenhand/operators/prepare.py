"""Row-level preparation: projections, filters, recoding and tagging. None require a shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from evenhand.functions.counts import CONFUSION_CELL_EXPR
from evenhand.functions.expressions import matches, named_exprs
from evenhand.operators.cases import prediction_expr, with_standard_columns
from evenhand.spec import AuditSpec


def require_columns(df: DataFrame, cols: Iterable[str]) -> None:
    """Raise ``ValueError`` listing any of ``cols`` that are missing from ``df``."""
    present = set(df.columns)
    missing = [column for column in cols if column not in present]
    if missing:
        raise ValueError(f"the table lacks required columns: {', '.join(missing)}")


def project_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Select ``cols`` in the given order."""
    require_columns(df, cols)
    return df.select(*cols)


def filter_groups(df: DataFrame, col: str, values: Sequence[Any]) -> DataFrame:
    """Keep rows where ``col`` exactly matches one of ``values``; nulls are dropped."""
    return df.filter(F.col(col).isin(*values))


def slice_group(df: DataFrame, col: str, value: Any) -> DataFrame:
    """Filter to a single group. ``None`` selects the rows where ``col`` is null."""
    return df.filter(F.col(col).eqNullSafe(value))


def keep_original(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Copy each column to ``<name>_original`` to preserve its values before recoding."""
    return df.withColumns({f"{column}_original": F.col(column) for column in cols})


def recode(
    df: DataFrame, col: str, mapping: Mapping[Any, Any], output_col: str
) -> DataFrame:
    """Map the values of ``col`` using ``mapping``. Unmapped values become null."""
    source = F.col(col)
    branches = [F.when(source == key, value) for key, value in mapping.items()]
    return df.withColumn(output_col, F.coalesce(*branches, F.lit(None)))


def encode_binary(
    df: DataFrame, col: str, one_value: Any, zero_value: Any, output_col: str
) -> DataFrame:
    """Encode two categories as 1 and 0, and anything else as null."""
    return recode(df, col, {one_value: 1, zero_value: 0}, output_col)


def cast_label(df: DataFrame, col: str, output_col: str) -> DataFrame:
    """Add the label cast to an integer; values that cannot be cast become null."""
    return df.withColumn(output_col, F.col(col).try_cast("int"))


def threshold_score(
    df: DataFrame, spec: AuditSpec, output_col: str = "pred"
) -> DataFrame:
    """Add the prediction: 1 if the score is at least the threshold, else 0 (including null and NaN)."""
    return df.withColumn(output_col, prediction_expr(spec))


def tag_cohorts(df: DataFrame, spec: AuditSpec) -> DataFrame:
    """Add ``cohort``: ``privileged``, ``unprivileged``, or null for a row in neither."""
    cohort = F.when(matches(spec.privileged), "privileged")
    return df.withColumn(
        "cohort", cohort.when(matches(spec.unprivileged), "unprivileged")
    )


def confusion_cell(
    df: DataFrame, spec: AuditSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*keep, grp, label, pred, cell)``; ``cell`` is ``tp``, ``fp``, ``tn``, ``fn`` or null."""
    spec.require_readable(*keep)
    return with_standard_columns(df, spec).select(
        *keep, "grp", "label", "pred", *named_exprs(cell=CONFUSION_CELL_EXPR)
    )


def feature_frame(
    df: DataFrame,
    spec: AuditSpec,
    encodings: Mapping[str, tuple[Any, Any]],
    pred_col: str = "pred",
) -> DataFrame:
    """Build the numeric feature table: id, encoded attributes, features, label and prediction.

    ``encodings`` maps each attribute to the values encoded as 1 and 0 in ``<name>_binary``.
    Raises ``TypeError`` if a feature or the label is not numeric.
    """
    numeric_cols = [*spec.feature_cols, spec.label_col]
    require_columns(df, [*encodings, *numeric_cols])
    non_numeric = [
        name
        for name in numeric_cols
        if not isinstance(df.schema[name].dataType, NumericType)
    ]
    if non_numeric:
        raise TypeError(f"feature columns must be numeric: {', '.join(non_numeric)}")

    for column, (one_value, zero_value) in encodings.items():
        df = encode_binary(df, column, one_value, zero_value, f"{column}_binary")
    id_cols = [spec.id_col] if spec.id_col else []
    encoded_cols = [f"{column}_binary" for column in encodings]
    return threshold_score(df, spec, pred_col).select(
        *id_cols, *encoded_cols, *numeric_cols, pred_col
    )
