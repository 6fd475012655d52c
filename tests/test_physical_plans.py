"""Physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from evenhand.operators import fairness, ordered, sizing
from evenhand.plans import catalog
from evenhand.plans.screenings import SPEC, read_all_screenings
from tests.compare import assert_rows
from tests.plans import count_jobs, get_final_plan
from tests.samples import P, U, append_to_tables, make_screening

SINGLE_SCAN_JOBS = [
    "fairness_report",
    "classifier_fairness_audit",
    "crosstab_pct",
    "threshold_sweep",
    "fairness_rollup",
    "intersectional_cube",
    "conditional_parity",
    "matched_case_disagreement",
    "audit_spec_batch",
    "calibration_by_decile",
    "review_sample",
    "first_screening_audit",
    "score_quartiles",
    "model_coverage",
    "audit_as_of",
]


def get_executed_plan(spark, data_dir, job):
    return get_final_plan(catalog.discover_jobs()[job](spark, data_dir))


@pytest.fixture(autouse=True)
def untruncated_plans(settings):
    settings("spark.sql.maxMetadataStringLength", "1000")


@pytest.mark.parametrize("job", SINGLE_SCAN_JOBS)
def test_screenings_are_scanned_once_without_python_udfs_or_cross_joins(
    spark, small, job
):
    plan = get_executed_plan(spark, small, job)
    assert plan.count("screenings.parquet") == 1
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "job", ["pairwise_group_gaps", "proxy_association", "score_box", "roc_curve"]
)
def test_reused_counts_are_read_from_checkpoint(spark, small, job):
    plan = get_executed_plan(spark, small, job)
    assert "screenings.parquet" not in plan
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


def test_report_prunes_columns_pushes_down_filter_and_shuffles_once(spark, small):
    plan = get_executed_plan(spark, small, "fairness_report")
    assert "ReadSchema: struct<race:string,decile_score:int,two_year_recid:int>" in plan
    assert re.search(r"PushedFilters: \[[^]]*Caucasian", plan)
    assert plan.count("Exchange") == 1


def test_quartiles_plan_has_four_exchanges(spark, small):
    assert get_executed_plan(spark, small, "score_quartiles").count("+- Exchange") == 4


@pytest.mark.parametrize(
    "job, limit",
    [
        ("score_box", 8),
        ("score_density", 8),
        ("write_report", 18),
        ("audit_end_to_end", 35),
    ],
)
def test_spark_job_count_stays_within_limit(spark, small, job, limit):
    assert (
        count_jobs(spark, lambda: catalog.discover_jobs()[job](spark, small)) <= limit
    )


@pytest.mark.parametrize("audit", [fairness.label_audit, fairness.classifier_audit])
def test_strict_audit_reads_each_row_once(spark, tmp_path, audit):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = read_all_screenings(
        spark,
        append_to_tables(
            tmp_path, screenings=[make_screening(1, U), make_screening(2, P)]
        ),
    )
    strict_result = audit(df.mapInArrow(count_rows, df.schema), SPEC, strict=True)
    assert_rows(strict_result, audit(df, SPEC).collect())
    assert rows_read.value == 2


def test_screening_deduplication_uses_hash_aggregate(spark, small):
    plan = get_executed_plan(spark, small, "attach_predictions").splitlines()
    aggregates = [line for line in plan if "Aggregate" in line and "race#" in line]
    assert aggregates and all("HashAggregate" in line for line in aggregates)


def test_roc_curve_windows_are_partitioned_by_score_range(spark, small, monkeypatch):
    monkeypatch.setattr(ordered, "MIN_RANGE_ROWS", 100)
    plan = get_executed_plan(spark, small, "roc_curve")
    score_sorts = [
        line for line in plan.splitlines() if "Sort [" in line and "score#" in line
    ]
    assert score_sorts and all("value_range" in line for line in score_sorts)


def test_review_sample_applies_group_limit_before_shuffle(spark, small):
    assert re.search(
        "WindowGroupLimit .* Partial", get_executed_plan(spark, small, "review_sample")
    )


def test_slice_read_uses_partition_pruning(spark, small):
    plan = get_executed_plan(spark, small, "slice_group")
    assert re.search(r"PartitionFilters: \[[^]]*slice_key", plan)


def test_salted_join_distributes_skewed_key_across_partitions(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    joined_df = sizing.salted_join(skewed_df, spark.range(2000).toDF("key"), ["key"])
    rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(row.id for row in rows) == [
        i for i in range(3000) if i < 2000 or i % 3 == 0
    ]
    assert len({row.task for row in rows if row.key == 0}) > 1


@pytest.mark.parametrize(
    "job", ["approx_score_density", "learn_group_proxy", "apply_outcome_reports"]
)
def test_salted_join_matches_broadcast_join(spark, awkward, monkeypatch, job):
    broadcast_result = catalog.discover_jobs()[job](spark, awkward).collect()
    monkeypatch.setattr(sizing, "BROADCAST_ROWS", 0)
    assert_rows(catalog.discover_jobs()[job](spark, awkward), broadcast_result)
