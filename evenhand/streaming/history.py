"""Micro-batch history persisted as Parquet for joins with later batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from evenhand.functions.expressions import any_of
from evenhand.sources.storage import Folder

# Compact this many directories with equal batch counts into one, so reads span few directories.
FAN_IN = 16

# Maximum number of date ranges in a batch's filter. Each covers about a month where possible.
MAX_SPANS = 64


class BatchHistory:
    """Stores batches numbered consecutively from 0, each with an integer ``day`` column.

    Files are immutable and sorted by day to enable data skipping.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._folder = Folder(spark, path)

    def add(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch idempotently and return its persisted rows."""
        current_range = range(batch_id, batch_id + 1)
        if self._folder.has(_marker_name(current_range)):
            # A replayed batch must still be evaluated to update the query's state store.
            batch.write.format("noop").mode("append").save()
        else:
            self._write(batch, current_range)
        for latest_range in _split_batch_ranges(batch_id + 1)[:1]:
            if not self._folder.has(_marker_name(latest_range)):
                subranges = [
                    r for r in _split_batch_ranges(batch_id) if r.start in latest_range
                ]
                self._write(self._read([current_range, *subranges]), latest_range)
        return self._read([current_range])

    def before(self, batch_id: int, near: DataFrame, days: int) -> DataFrame:
        """Return a superset of the earlier batches' rows within ``days`` of any row in ``near``."""
        bucket = F.expr(f"pmod(day div 32, {MAX_SPANS})")
        bounds = near.groupBy(bucket).agg(F.min("day"), F.max("day")).dropna().collect()
        in_range = any_of(
            F.col("day").between(start - days, end + days) for _, start, end in bounds
        )
        return self._read(_split_batch_ranges(batch_id)).filter(in_range)

    def _write(self, df: DataFrame, batch_range: range) -> None:
        attempt_dir = self._folder.reserve(_marker_name(batch_range))
        df.sortWithinPartitions("day").write.parquet(f"{self._path}/{attempt_dir}")
        self._folder.write_marker(_marker_name(batch_range), attempt_dir)

    def _read(self, batch_ranges: Sequence[range]) -> DataFrame:
        paths = [
            f"{self._path}/{self._folder.read_marker(_marker_name(r))}"
            for r in batch_ranges
        ]
        return self._spark.read.schema(self._schema).parquet(*paths)


def _split_batch_ranges(n_batches: int) -> list[range]:
    """Split batch IDs into the fewest ranges whose sizes are powers of ``FAN_IN``, latest first."""
    batch_ranges, size, end = [], 1, n_batches
    while end > 0:
        while end % (size * FAN_IN) == 0:
            size *= FAN_IN
        batch_ranges.append(range(end - size, end))
        end -= size
    return batch_ranges


def _marker_name(batch_range: range) -> str:
    """Return the name of the marker file that points to a batch range's committed directory."""
    return f"batches-{batch_range[0]}-to-{batch_range[-1]}"
