"""Batch history returns each earlier row for the requested days once, scanning few directories."""

from pathlib import PurePosixPath

from evenhand.streaming import history
from tests.compare import assert_rows
from tests.faults import get_file_mtimes
from tests.samples import make_df

SCHEMA = "id int, day int"


def test_compaction_and_replay_preserve_each_row_exactly_once(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(history, "FAN_IN", 2)
    batches = [make_df(spark, [(batch_id, 0)], SCHEMA) for batch_id in range(8)]
    batch_history = history.BatchHistory(spark, str(tmp_path), batches[0].schema)
    batch_history.add(batches[0], 0)
    for batch_id, batch in enumerate(batches[1:], 1):
        batch_history.add(batch, batch_id)
        mtimes = get_file_mtimes(tmp_path)
        assert_rows(batch_history.add(batch, batch_id), [(batch_id, 0)])
        assert get_file_mtimes(tmp_path) == mtimes

        history_df = batch_history.before(batch_id, batch, 0)
        assert_rows(history_df, [(earlier_id, 0) for earlier_id in range(batch_id)])
        scanned_dirs = {PurePosixPath(file).parent for file in history_df.inputFiles()}
        assert len(scanned_dirs) == batch_id.bit_count()


def test_lookup_with_late_row_excludes_intervening_days(spark, tmp_path):
    df = make_df(spark, [(0, day) for day in range(-10, 1010)], SCHEMA)
    batch_history = history.BatchHistory(spark, str(tmp_path), df.schema)
    batch_history.add(df, 0)
    batch = make_df(spark, [(1, -1), (2, 1000), (3, None)], SCHEMA)
    result = batch_history.before(1, batch, 1).select("day")
    assert_rows(result, [(day,) for day in (-2, -1, 0, 999, 1000, 1001)])
    assert_rows(batch_history.before(1, batch.filter("day IS NULL"), 1), [])
