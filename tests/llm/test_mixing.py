from collections import defaultdict
from itertools import accumulate, cycle

import pytest
from pyspark.sql import functions as F

from evenhand.llm import jobs, mixing
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    collect_sorted,
    make_random_text,
    load_rows,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, source string, size long"
SCHEDULE_SCHEMA = "source string, schedule array<double>"


def reference_targets(sizes):
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([3, 1, 2]))
    )
    targets = {}
    while True:
        remaining = 1.5 * sum(sizes.values()) - sum(targets.values())
        uncapped_weights = {
            name: w for name, w in weights.items() if name not in targets
        }
        shares = {
            name: remaining * w / sum(uncapped_weights.values())
            for name, w in uncapped_weights.items()
        }
        capped = {
            name: 2 * sizes[name]
            for name, share in shares.items()
            if share > 2 * sizes[name]
        }
        if not capped:
            return targets | shares
        targets |= capped


def assert_targets_are_met(rows):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    sizes = {
        name: sum(row.size or 0 for row in group) for name, group in by_source.items()
    }
    for name, target in reference_targets(sizes).items():
        group = by_source[name]
        assert all(
            (r.source_size, r.target) == (sizes[name], pytest.approx(target))
            for r in group
        )
        assert all(
            row.taken in {k * (row.size or 0) for k in range(3)} for row in group
        )
        assert (
            abs(sum(row.taken for row in group) - target)
            <= max(r.size or 0 for r in group) / 2
        )


def test_job_meets_source_targets_on_sample_data(spark, medium):
    rows = jobs.source_mix(spark, medium).collect()
    sizes = {
        row["doc_id"]: len(row["text"].encode().split()) for row in load_rows(medium)
    }
    assert {row.doc_id: row.size for row in rows} == sizes
    assert_targets_are_met(rows)


def test_mix_of_edge_case_rows_is_independent_of_partitioning(spark, settings):
    sources = ["hot"] * 5 + [None, "", "Z", "\uffff", "😀"]
    rows = [(i, sources[i % 10], 1 + i % 17) for i in range(400)]
    rows += [(7, "hot", 9)] * 3 + [
        (None, "Z", 5),
        (500, "void", 0),
        (501, "void", None),
    ]
    docs = with_conflicting_columns(
        make_df(spark, rows, SCHEMA), "row key draw stretch target rates"
    )

    def build_plan():
        schedules = mixing.assign_schedules_round_robin(docs, jobs.SCHEDULES)
        return mixing.plan_mix(docs, schedules).drop("positions")

    baseline = build_plan().collect()
    assert len(baseline) == len(rows) and {row.key for row in baseline} == {"decoy"}
    assert_targets_are_met(baseline)
    settings("spark.sql.shuffle.partitions", "9")
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert_rows(build_plan(), baseline)


def test_training_order_follows_schedules_after_parquet_round_trip(
    spark, settings, tmp_path
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = make_df(
        spark, [(i, "early" if i % 2 else "late", 10) for i in range(2000)], SCHEMA
    )
    schedules = make_df(
        spark, [("early", [1, 1, 0]), ("late", [0, 0, 1])], SCHEDULE_SCHEMA
    )
    path = str(tmp_path / "order")
    mixing.training_order(mixing.plan_mix(docs, schedules, budget=1)).write.parquet(
        path
    )
    rows = (
        mixing.with_training_index(spark.read.parquet(path))
        .orderBy("training_index")
        .collect()
    )
    assert [row.training_index for row in rows] == list(range(2000))

    quarters = [rows[start : start + 500] for start in range(0, 2000, 500)]
    late_counts = [sum(row.source == "late" for row in quarter) for quarter in quarters]
    assert late_counts == pytest.approx([0, 0, 125, 375], abs=1)
    end_offsets = accumulate(row.size for row in rows)
    assert [row.position for row in rows] == pytest.approx(
        [end - 5 for end in end_offsets], abs=10
    )


def test_training_index_covers_all_rows_of_unmaterialized_input(spark):
    payload = F.concat(
        *(F.sha2(F.concat_ws(" ", "id", F.lit(part)), 512) for part in range(8))
    )
    order_df = spark.range(10_000).withColumns(
        {"text": payload, "position": -F.col("id")}
    )
    indexed_rows = mixing.with_training_index(order_df, "id").collect()
    assert [row.id + row.training_index for row in indexed_rows] == [9_999] * 10_000


def test_training_index_is_correct_after_select_filter_and_repartition(
    spark, settings, tmp_path
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(i, float(i * 37 % 100)) for i in range(1000)]
    order_df = with_conflicting_columns(
        make_df(spark, rows, "doc_id long, position double"), "row training_index"
    )
    order_df.write.parquet(str(tmp_path / "order"))
    stored_df = spark.read.parquet(str(tmp_path / "order"))
    transformed_df = (
        stored_df.select("row", "position", "doc_id")
        .filter("doc_id % 3 > 0")
        .repartition(7)
    )
    filtered_rows = sorted((position, i) for i, position in rows if i % 3)
    expected = [("decoy", *row, index) for index, row in enumerate(filtered_rows)]
    assert_rows(mixing.with_training_index(transformed_df), expected)


def test_job_assigns_zero_size_and_does_not_sample_null_or_blank_texts(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, make_random_text(1, 100_000)]
    docs = make_documents(spark, texts).withColumn(
        "source", F.when(F.col("doc_id") % 2 == 0, "even")
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = collect_sorted(jobs.source_mix(spark, str(tmp_path)))
    assert [row.size for row in rows] == [
        len((text or "").encode().split()) for text in texts
    ]
    assert [(row.taken, row.first_position) for row in rows[:3]] == [(0, None)] * 3
    assert_targets_are_met(rows)


def test_unscheduled_source_is_not_sampled_and_others_are_capped(spark):
    docs = make_df(spark, [(1, "known", 10), (2, "unknown", 90)], SCHEMA)
    plan = mixing.plan_mix(docs, make_df(spark, [("known", [1, 1])], SCHEDULE_SCHEMA))
    assert_rows(plan.select("doc_id", "target", "taken"), [(1, 20.0, 20), (2, 0.0, 0)])


@pytest.mark.parametrize("schedule", [[1], [1, -1], [1, None], [1, 1, 1], None])
def test_invalid_schedule_raises(spark, schedule):
    schedules = make_df(spark, [("a", [1, 1]), ("b", schedule)], SCHEDULE_SCHEMA)
    with pytest.raises(ValueError):
        mixing.plan_mix(make_df(spark, [], SCHEMA), schedules)


def test_empty_input_returns_no_rows(spark):
    docs = make_df(spark, [], SCHEMA)
    assert (
        mixing.plan_mix(
            docs, mixing.assign_schedules_round_robin(docs, jobs.SCHEDULES)
        ).collect()
        == []
    )
