"""Plain-Python helpers for brute-force reference implementations."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np

from tests.samples import P, U, load


def load_audited_rows(data_dir, distinct: bool = False) -> list[dict]:
    """Load the screenings for the two audited groups, optionally deduplicated by ID."""
    rows = [row for row in load(data_dir) if row["race"] in (U, P)]
    return (
        list({row["screening_id"]: row for row in rows}.values()) if distinct else rows
    )


def flagged(row: dict) -> int:
    """Return the published decision: 1 if the decile score is at least 5, otherwise 0."""
    return int(row["decile_score"] is not None and row["decile_score"] >= 5)


def has_finite_score(row: dict) -> bool:
    """Return whether the raw score is non-null and finite."""
    return row["raw_score"] is not None and math.isfinite(row["raw_score"])


def group_rows(rows, *keys: str) -> dict[tuple, list]:
    """Group rows by the tuple of their values for ``keys``."""
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return dict(groups)


def area_under_curve(scores, labels) -> float:
    """Compute ROC AUC: the share of correctly ranked positive-negative pairs; ties count half."""
    scores = np.asarray(scores, dtype=float)
    labels = np.asarray(labels, dtype=bool)
    return float((np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2)
