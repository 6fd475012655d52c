"""Tests that bucketed latest predictions give the same results and join without a shuffle."""

import pytest

from evenhand.plans import predictions
from tests.compare import assert_matches_definition, assert_rows
from tests.faults import get_file_mtimes
from tests.plans import get_final_plan
from tests.samples import START, append_to_tables, make_screening

JOBS = [
    predictions.attach_predictions,
    predictions.validate_dataset,
    predictions.model_fairness_comparison,
    predictions.model_calibration,
    predictions.model_decision_flips,
    predictions.model_coverage,
]


@pytest.mark.parametrize("data_dir", ["awkward", "empty"], indirect=True)
def test_jobs_reuse_bucketed_table(spark, data_dir, tmp_path):
    JOBS[0](spark, data_dir, store_dir=str(tmp_path / "my store"))
    initial_mtimes = get_file_mtimes(tmp_path)
    for job in JOBS:
        result_df = job(spark, data_dir, store_dir=str(tmp_path / "my store"))
        assert_matches_definition(result_df, job.__name__, data_dir)
    assert get_file_mtimes(tmp_path) == initial_mtimes
    assert spark.catalog.listTables() == []


def test_bucketed_join_side_has_no_sort_or_shuffle(spark, small, tmp_path, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    for job in JOBS:
        lines = get_final_plan(job(spark, small, store_dir=str(tmp_path))).splitlines()
        join_idx = max(i for i, line in enumerate(lines) if "Join" in line)
        indent = lines[join_idx].index("- ") + 2
        right_idx = next(
            i
            for i in range(join_idx + 1, len(lines))
            if lines[i][indent:].startswith("+-")
        )
        bucketed_plan = "\n".join(lines[right_idx:])
        assert "Bucketed: true" in bucketed_plan
        assert "Exchange" not in bucketed_plan and "Sort" not in bucketed_plan


def test_new_predictions_rebuild_bucketed_table(spark, tmp_path):
    data_dir = append_to_tables(tmp_path / "data", screenings=[make_screening(1)])
    for i, model in enumerate("ba"):
        prediction = {
            "prediction_id": i,
            "screening_id": 1,
            "model_name": model,
            "scored_at": START,
        }
        append_to_tables(tmp_path / "data", predictions=[prediction])
        joined_df = predictions.attach_predictions(spark, data_dir, str(tmp_path))
        assert_rows(joined_df.select("model_name"), [(model,)])
