"""Write a stream to a persisted table with exactly-once semantics across restarts."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from evenhand.session import temporary_settings
from evenhand.sources.storage import Folder
from evenhand.sources.versioned import VersionedTable

# Takes a micro-batch, its ID and the stored table (initially None), and returns the updated table.
UpdateFn = Callable[[DataFrame, int, DataFrame | None], DataFrame]

# Use RocksDB because per-case state outgrows the JVM heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count for progress reports would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Prevents queries that start concurrently from restoring each other's settings.
_SETTINGS_LOCK = Lock()


@dataclass(frozen=True)
class Sink:
    """Output location, checkpoint location and trigger interval for a streaming job.

    Restarting with the same ``folder`` resumes from the checkpoint. If ``every`` is set, e.g. to
    ``"5 minutes"``, the job triggers at that interval; otherwise it stops once it has caught up.

    State keyed by unit and period is small, and each partition writes files on every batch, so it
    uses ``summary_partitions`` instead of the session's setting. This is fixed on the first run.

    ``before_batch`` is called before each update of a maintained table. If it raises, the job
    stops without persisting any of that batch.
    """

    folder: str
    every: str | None = None
    summary_partitions: int = 8
    before_batch: Callable[[], None] | None = None

    def fixed(self, spark: SparkSession, name: str, initial_value: int) -> int:
        """Return an immutable state setting, persisting ``initial_value`` on the first run."""
        folder = Folder(spark, f"{self.folder}/settings")
        if not folder.has(name):
            folder.write_marker(name, str(initial_value))
        return int(folder.read_marker(name))

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query with this sink's trigger and checkpoint location."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{self.folder}/progress"
        )


@dataclass(frozen=True)
class LiveTable:
    """A streaming query and a function that reads its result as of the last completed batch."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def final(self) -> DataFrame:
        """Wait for the query to terminate and return its result. Raise if the query failed."""
        self.query.awaitTermination()
        return self.read()


def maintain_live_table(
    stream: DataFrame,
    sink: Sink,
    update_fn: UpdateFn,
    output_mode: str,
    columns: Sequence[str] = ("*",),
) -> LiveTable:
    """Maintain the table ``<sink.folder>/result`` by applying ``update_fn`` to each micro-batch.

    The updated table and batch ID are committed atomically, so a batch replayed after a restart
    is not applied twice. Reading the result selects ``columns``.
    """
    spark = stream.sparkSession
    table = VersionedTable(spark, f"{sink.folder}/result", remember=1)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if sink.before_batch:
            sink.before_batch()
        if str(batch_id) in table.batches:
            # A replayed batch must still be evaluated to update the query's state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            stored_df = table.read() if table.batches else None
            table.commit(update_fn(batch_df, batch_id, stored_df), str(batch_id))

    def read_result() -> DataFrame:
        if table.batches:
            return table.read().select(*columns)
        return update_fn(spark.createDataFrame([], stream.schema), -1, None).select(
            *columns
        )

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return LiveTable(sink.start(writer), read_result)


@contextmanager
def query_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply session settings while a query starts. The query retains its own copy."""
    with _SETTINGS_LOCK, temporary_settings(spark, settings):
        yield
