"""Join two streams whose matching rows may be years apart and arrive out of order.

Seen IDs are kept in Spark's RocksDB state store and looked up by key or hash bucket, so a
micro-batch needs at most one lookup per row, regardless of history size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenhand.functions.counts import CONFUSION_CELLS, sum_counts, count_aggregates
from evenhand.functions.expressions import named_exprs, quoted
from evenhand.operators.cases import with_standard_columns
from evenhand.operators.revisions import build_case_facts
from evenhand.operators.sizing import salted_join, get_shuffle_partitions
from evenhand.spec import AuditSpec
from evenhand.streaming.history import BatchHistory
from evenhand.streaming.keyed import deduplicate_stream, emit_max_changelog
from evenhand.streaming.live import (
    STATE_STORE_SETTINGS,
    LiveTable,
    Sink,
    maintain_live_table,
    query_settings,
)

# Tombstone for the verdict column. It sorts after every encoded finding, so erasure is permanent.
ERASED = "erased"

STATE_BLOCKS_PER_TASK = 64


def live_prediction_pairs(
    cases: DataFrame,
    predictions: DataFrame,
    spec: AuditSpec,
    time_col: str,
    sink: Sink,
    within_hours: int = 24,
    salts: int = 4,
) -> LiveTable:
    """Join cases to the binary predictions made up to ``within_hours`` after them.

    Predictions contain the case ID, ``prediction_id``, ``model_name``, ``scored_at`` and ``pred``.
    Both inputs are deduplicated. Matched pairs are appended to ``<sink.folder>/pairs``, and the
    result is ``(model_name, grp, n_pairs, n_flagged, n_disagree)``.

    Both inputs are persisted in ``<sink.folder>/arrivals``, and each batch is joined with itself
    and with earlier rows from nearby dates. A native stream-stream join would need several state
    lookups and writes per row. Salting spreads a hot key's predictions across ``salts`` tasks.
    """
    spark, join_key = cases.sparkSession, spec.id_col
    cases_df = with_standard_columns(cases.dropna(subset=[time_col]), spec).select(
        join_key, "grp", *named_exprs(case_time=quoted(time_col), current="pred")
    )
    predictions_df = predictions.filter("pred IN (0, 1)").select(
        join_key, "prediction_id", "model_name", "scored_at", "pred"
    )
    events_df = (
        deduplicate_stream(cases_df, join_key)
        .unionByName(
            deduplicate_stream(predictions_df, "prediction_id"),
            allowMissingColumns=True,
        )
        .withColumn(
            "day", F.expr("unix_date(coalesce(date(case_time), date(scored_at)))")
        )
    )
    history = BatchHistory(spark, f"{sink.folder}/arrivals", events_df.schema)
    # The date of a timezone-aware timestamp can shift by up to two days with the session time zone.
    margin_days = math.ceil(within_hours / 24) + 2
    in_window = f"scored_at BETWEEN case_time AND case_time + INTERVAL {int(within_hours)} HOURS"
    agg_exprs = {
        "n_pairs": "count(*)",
        "n_flagged": "count_if(pred = 1)",
        "n_disagree": "count_if(pred != current)",
    }

    def join_events(prediction_events: DataFrame, case_events: DataFrame) -> DataFrame:
        left_df = prediction_events.filter("scored_at IS NOT NULL").select(
            predictions_df.columns
        )
        right_df = case_events.filter("case_time IS NOT NULL").select(cases_df.columns)
        return salted_join(left_df, right_df, [join_key], n_salts=salts).filter(
            in_window
        )

    def update_pairs(
        batch_df: DataFrame, batch_id: int, stored_df: DataFrame | None
    ) -> DataFrame:
        new_df = history.add(batch_df, batch_id)
        if batch_id > 0:
            history_df = history.before(batch_id, new_df, margin_days)
            pairs_df = join_events(new_df, new_df.union(history_df)).union(
                join_events(history_df, new_df)
            )
        else:
            pairs_df = join_events(new_df, new_df)
        # Overwrite the batch's partition so that replays are idempotent.
        path = f"{sink.folder}/pairs/batch={batch_id}"
        pairs_df.write.parquet(path, mode="overwrite")
        written_df = spark.read.schema(pairs_df.schema).parquet(path)
        delta_df = written_df.groupBy("model_name", "grp").agg(
            *named_exprs(**agg_exprs)
        )
        return _merge_counts(stored_df, delta_df, ["model_name", "grp"])

    with query_settings(spark, STATE_STORE_SETTINGS):
        return maintain_live_table(events_df, sink, update_pairs, "append")


def live_confusion_counts(
    cases: DataFrame,
    reports: DataFrame,
    spec: AuditSpec,
    sink: Sink,
    n_blocks: int | None = None,
) -> LiveTable:
    """Maintain ``(grp, tp, fp, tn, fn, n_unknown)`` as outcomes and erasures are reported.

    Each case is counted once, using its latest reported label or falling back to its original one.
    Erased cases are excluded. Each batch retracts the previous contributions of updated cases and
    adds their new ones, so a correction reclassifies a case without double counting it.

    Case state is hashed into ``n_blocks`` blocks, and a batch rewrites only the affected ones. This
    number is fixed on a sink's first run, so allow about one block per thousand expected cases.
    """
    facts_df = build_case_facts(cases, reports, spec)
    # Encode each finding as a string that sorts by report time, then ID, and ends with the label.
    micros = (
        "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', finding.reported_at)"
    )
    finding = f"concat({_to_sortable_hex(micros)}, {_to_sortable_hex('finding.report_id')}, int(finding.label))"
    encoded_cols = named_exprs(
        own="coalesce(to_json(own), '')",
        verdict=f"coalesce(if(erased, '{ERASED}', {finding}), '')",
    )
    spark = cases.sparkSession
    block_count = sink.fixed(
        spark,
        "blocks",
        n_blocks or STATE_BLOCKS_PER_TASK * get_shuffle_partitions(spark),
    )
    changelog_df = emit_max_changelog(
        facts_df.select(spec.id_col, *encoded_cols), spec.id_col, block_count
    )

    def update_counts(
        batch_df: DataFrame, _: int, stored_df: DataFrame | None
    ) -> DataFrame:
        label = "if(verdict = '', own.label, int(right(verdict, 1)))"
        delta_df = (
            batch_df.filter(f"own != '' AND verdict != '{ERASED}'")
            .withColumn("own", F.from_json("own", facts_df.schema["own"].dataType))
            .select("own.grp", "own.pred", "weight", *named_exprs(label=label))
            .groupBy("grp")
            .agg(*count_aggregates())
            .selectExpr("grp", *CONFUSION_CELLS, "n - tp - fp - tn - fn AS n_unknown")
        )
        return _merge_counts(stored_df, delta_df, ["grp"]).filter(
            "tp + fp + tn + fn + n_unknown > 0"
        )

    with query_settings(spark, STATE_STORE_SETTINGS):
        return maintain_live_table(changelog_df, sink, update_counts, "append")


def _to_sortable_hex(expr: str) -> str:
    """Build SQL that encodes a signed 64-bit integer as 16 hex digits, preserving sort order."""
    return f"lpad(hex(bigint({expr}) ^ shiftleft(1L, 63)), 16, '0')"


def _merge_counts(
    stored_df: DataFrame | None, delta_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    if stored_df is None:
        return delta_df
    count_cols = [column for column in delta_df.columns if column not in keys]
    return stored_df.unionByName(delta_df).groupBy(*keys).agg(*sum_counts(count_cols))
