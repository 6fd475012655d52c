"""Sets of related tables, such as those of a report, that are replaced in one atomic commit.

Overwriting tables individually would leave new metrics next to stale charts if a run failed
partway. Instead, each run writes all its tables to a new directory and only then adds a small
commit file that lists them. Readers use the latest committed directory. Assumes a single writer.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from concurrent.futures import Executor, Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from evenhand.functions.counts import sum_counts
from evenhand.functions.expressions import text
from evenhand.functions.reshape import explode_rows, with_placeholder_rows
from evenhand.sources.sinks import read_written_table, write_table
from evenhand.sources.staging import Source, resolve_source
from evenhand.sources.storage import Folder, store_with_metrics
from evenhand.sources.versioned import COMMIT_FILE, read_latest_commit

# Report tables are small, so their write jobs are submitted concurrently.
CONCURRENT_WRITES = 8


class PendingTableSet:
    """An uncommitted table set that is not yet visible to readers."""

    def __init__(
        self, spark: SparkSession, folder: str, format: str, pool: Executor
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._format = format
        self._pool = pool
        self._writes: dict[str, Future[tuple[DataFrame, dict]]] = {}

    def add(self, **tables: Source) -> None:
        """Write each table asynchronously under its name. Callable sources also run in the pool."""

        def write(name: str) -> tuple[DataFrame, dict]:
            store = partial(
                write_table, output_dir=self._folder, name=name, format=self._format
            )
            return store_with_metrics(
                resolve_source(tables[name]), store, n_rows="count(*)"
            )

        if duplicates := tables.keys() & self._writes.keys():
            raise ValueError(f"the set already has a table called {min(duplicates)}")
        for name in tables:
            thread_target = inheritable_thread_target(self._spark)(write)
            self._writes[name] = self._pool.submit(thread_target, name)

    def add_manifest(self) -> None:
        """Add a ``manifest`` of ``(name, n_rows)`` for the tables so far, using write metrics."""
        row_counts = {
            name: future.result()[1]["n_rows"] for name, future in self._writes.items()
        }
        rows = (
            {"name": text(name), "n_rows": f"{count}L"}
            for name, count in row_counts.items()
        )
        self.add(manifest=explode_rows(self._spark.range(1, numPartitions=1), [], rows))

    def stored(self) -> dict[str, DataFrame]:
        """Wait for all pending writes and return the written tables."""
        return {name: future.result()[0] for name, future in self._writes.items()}


class TableSet:
    """A job's versioned output tables, stored in ``<output_dir>/tables``."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._spark = spark
        self._path = f"{output_dir}/tables"
        self._folder = Folder(spark, self._path)

    @contextmanager
    def rewrite(self, format: str = "parquet") -> Iterator[PendingTableSet]:
        """Yield a pending table set that replaces the current one only if nothing fails."""
        version_number = (read_latest_commit(self._folder) or {"number": 0})[
            "number"
        ] + 1
        version_dir = self._folder.reserve(f"v{version_number:010d}")
        with ThreadPoolExecutor(CONCURRENT_WRITES) as pool:
            pending = PendingTableSet(
                self._spark, f"{self._path}/{version_dir}", format, pool
            )
            yield pending
        schemas = {name: df.schema.jsonValue() for name, df in pending.stored().items()}
        commit = {
            "number": version_number,
            "folder": version_dir,
            "format": format,
            "schemas": schemas,
        }
        self._folder.write_marker(f"{version_dir}/{COMMIT_FILE}", json.dumps(commit))

    def read(self) -> dict[str, DataFrame]:
        """Read all tables from the latest commit. They remain readable during later writes."""
        commit = self._current()
        folder = f"{self._path}/{commit['folder']}"
        format = commit["format"]
        return {
            name: read_written_table(
                self._spark, f"{folder}/{name}", format, StructType.fromJson(schema)
            )
            for name, schema in commit["schemas"].items()
        }

    def location(self) -> str:
        """Return the latest committed directory (one subdirectory per table) for external tools."""
        return f"{self._path}/{self._current()['folder']}"

    def superseded(self) -> list[str]:
        """List the directories of earlier and interrupted runs, for a retention job to purge."""
        current_dir = self._current()["folder"]
        return [
            f"{self._path}/{name}"
            for name in self._folder.names()
            if name != current_dir
        ]

    def _current(self) -> dict:
        if (commit := read_latest_commit(self._folder)) is None:
            raise FileNotFoundError(f"no run has finished writing to {self._path}")
        return commit


def build_manifest(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``(name, n_rows)`` for each table, including empty ones."""
    tagged_dfs = (
        df.selectExpr(f"{text(name)} AS name", "1 AS n_rows")
        for name, df in tables.items()
    )
    combined_df = with_placeholder_rows(
        reduce(DataFrame.union, tagged_dfs), "name", tables
    )
    return combined_df.groupBy("name").agg(*sum_counts(["n_rows"]))


def write_report(
    tables: Mapping[str, Source], output_dir: str, format: str = "parquet"
) -> DataFrame:
    """Write the tables as a :class:`TableSet` and return the manifest of the written tables."""
    with TableSet(SparkSession.active(), output_dir).rewrite(format) as pending:
        pending.add(**tables)
    return build_manifest(pending.stored())
