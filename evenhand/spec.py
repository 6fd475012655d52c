"""Audit configuration: column roles and the two cohorts to compare."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import product
from typing import Any

Selector = Sequence[Mapping[str, Any]]


@dataclass(frozen=True)
class AuditSpec:
    """Maps the columns of a scored table to their roles in an audit.

    Attributes:
        group_col: Protected attribute used as the grouping key of per-group tables.
        label_col: Observed outcome, 0 or 1. Any other value is treated as unknown.
        score_col: Model score; higher values mean label 1 is more likely.
        pred_col: Precomputed 0/1 prediction. If omitted, a row is flagged when its score is at
            least ``threshold``; rows with a missing score are not flagged.
        threshold: Minimum score at which a row is flagged.
        positive_label: Positive class for between-cohort metrics, applied to both labels and
            predictions. Per-group tables and score curves always use label 1.
        privileged, unprivileged: Cohort selectors. Each is a list of clauses combined with OR,
            and each clause maps columns to values that must all match exactly. Differences are
            unprivileged minus privileged, and ratios are unprivileged over privileged.
        feature_cols: Numeric columns required for a row to be valid.
        category_cols: Categorical columns mapped to their allowed values.
        id_col: Case identifier; rows with the same ID are duplicates.
        weight_col: Number of cases each row represents in a pre-aggregated table.
    """

    group_col: str
    label_col: str
    score_col: str | None = None
    pred_col: str | None = None
    threshold: float = 5
    positive_label: int = 1
    privileged: Selector = ()
    unprivileged: Selector = ()
    feature_cols: Sequence[str] = ()
    category_cols: Mapping[str, Sequence[Any]] = field(default_factory=dict)
    id_col: str | None = None
    weight_col: str | None = None

    def __post_init__(self) -> None:
        if self.score_col is None and self.pred_col is None:
            raise ValueError("an audit needs score_col or pred_col")
        if self.positive_label not in (0, 1):
            raise ValueError(
                f"positive_label must be 0 or 1, not {self.positive_label!r}"
            )
        if self.id_col and self.weight_col:
            raise ValueError(
                "a row is either one identified case or a count of cases, not both"
            )
        for clause in (*self.privileged, *self.unprivileged):
            if not isinstance(clause, Mapping) or None in clause.values():
                raise ValueError(
                    f"a selector maps columns to non-null values, not {clause!r}"
                )
        for left, right in product(self.privileged, self.unprivileged):
            if all(
                left[column] == right[column] for column in left.keys() & right.keys()
            ):
                raise ValueError(
                    f"cohort selectors {left} and {right} can match the same row"
                )
        self.require_readable(
            *self.role_cols, *self.feature_cols, self.id_col, self.weight_col
        )

    def require_readable(self, *columns: object) -> None:
        """Raise ``ValueError`` if a column name is reserved by the operators for another role."""
        reserved_cols = {
            "grp": self.group_col,
            "label": self.label_col,
            "score": self.score_col,
            "pred": self.pred_col,
            "weight": self.weight_col,
            "in_u": None,
            "in_p": None,
        }
        for name in columns:
            if isinstance(name, str) and reserved_cols.get(name.lower(), name) != name:
                raise ValueError(
                    f"the audit uses the name {name!r} itself; rename that column"
                )

    @property
    def cohort_cols(self) -> list[str]:
        """Columns that determine cohort membership."""
        clauses = (*self.privileged, *self.unprivileged)
        return list(dict.fromkeys(column for clause in clauses for column in clause))

    @property
    def role_cols(self) -> list[str]:
        """Input columns used to compute all counts and rates."""
        columns = (
            self.group_col,
            self.label_col,
            self.score_col,
            self.pred_col,
            *self.cohort_cols,
        )
        return list(dict.fromkeys(column for column in columns if column))
