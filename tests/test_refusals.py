"""Jobs fail on missing columns, column name collisions and fits that do not converge."""

from dataclasses import replace

import numpy as np
import pytest

from evenhand import AuditSpec
from evenhand.learning import linear
from evenhand.learning.newton import ConvergenceError, ObjectiveEvaluation, maximise
from evenhand.operators import breakdowns, fairness, groups, strata
from evenhand.plans import catalog
from evenhand.plans.screenings import read_all_screenings
from evenhand.sources.files import MissingColumnsError
from tests.compare import assert_matches_definition, assert_rows
from tests.samples import make_df

SPEC = AuditSpec(
    "zone", "sick", "score", privileged=[{"zone": 1}], unprivileged=[{"zone": 2}]
)


def test_job_reports_missing_required_column(spark, small, tmp_path):
    unscored_df = read_all_screenings(spark, small).drop("decile_score")
    unscored_df.write.parquet(str(tmp_path / "screenings.parquet"))
    for job in ("fairness_report", "incremental_audit", "stream_fairness_report"):
        with pytest.raises(
            MissingColumnsError, match="lacks required columns: decile_score"
        ):
            catalog.discover_jobs()[job](spark, str(tmp_path))
    groups_df = catalog.discover_jobs()["distinct_groups"](spark, str(tmp_path))
    assert_matches_definition(groups_df, "distinct_groups", small)


@pytest.mark.parametrize("name", ["weight", "Label"])
def test_column_with_reserved_role_name_raises_only_when_referenced(spark, name):
    schema = f"zone int, sick int, score int, {name} int"
    df = make_df(spark, [(1, 0, 7, 80), (2, 1, 3, 60)], schema)
    assert_rows(groups.base_rate(df, SPEC), [(1, 0.0), (2, 100.0)])
    assert groups.crosstab_pct(df, SPEC, ["score"]).count() == 4
    for operator in (
        groups.crosstab_pct,
        fairness.acceptance_check,
        breakdowns.intersectional_cube,
        strata.conditional_parity,
    ):
        with pytest.raises(ValueError, match=name):
            operator(df, SPEC, [name])
    with pytest.raises(ValueError, match=name):
        replace(SPEC, group_col=name)


def test_maximise_distinguishes_iteration_limit_from_no_solution():
    def make_objective(target):
        return lambda x: ObjectiveEvaluation(
            (target * x - np.exp(x))[0], target - np.exp(x), np.exp([x])
        )

    scale = np.ones(1)
    assert maximise(make_objective(1e-3), scale, 30) == pytest.approx(np.log([1e-3]))
    assert maximise(make_objective(0), scale, 30) is None
    with pytest.raises(ConvergenceError):
        maximise(make_objective(1e-3), scale, 3)


def test_fit_raises_at_max_iterations(spark, small, monkeypatch):
    monkeypatch.setattr(linear, "MAX_ITERATIONS", 1)
    df = read_all_screenings(spark, small).dropna()
    with pytest.raises(ConvergenceError):
        linear.LinearModel.fit(df, ["priors_count"], "two_year_recid = 1", "binomial")
