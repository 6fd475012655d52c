"""A Parquet table with atomic batch commits.

Plain Parquet cannot be overwritten safely during a read or when a job may fail mid-write. Each
commit therefore writes its data to a new directory, then adds a small manifest listing the table's
current directories and applied batches. Directories without a manifest are ignored.
Assumes a single writer.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from evenhand.sources.storage import Folder

COMMIT_FILE = "_commit.json"


@dataclass(frozen=True)
class _Commit:
    number: int = 0
    schema: dict | None = None
    batches: list[str] = field(default_factory=list)
    folders: list[str] = field(default_factory=list)


class VersionedTable:
    """A persisted table that commits atomically and tracks applied batches.

    Args:
        remember: Number of most recent batch IDs to retain. Defaults to all.
    """

    def __init__(
        self, spark: SparkSession, path: str, remember: int | None = None
    ) -> None:
        self._spark = spark
        self._path = path
        self._remember = remember
        self._folder = Folder(spark, path)
        self._current = _Commit(**read_latest_commit(self._folder) or {})

    @property
    def batches(self) -> list[str]:
        """IDs of the applied batches, oldest first."""
        return list(self._current.batches)

    def read(self) -> DataFrame:
        """Read the current committed snapshot."""
        if self._current.schema is None:
            raise FileNotFoundError(f"nothing has been committed to {self._path}")
        paths = [f"{self._path}/{folder}" for folder in self._current.folders]
        return self._spark.read.schema(
            StructType.fromJson(self._current.schema)
        ).parquet(*paths)

    def commit(self, df: DataFrame, batch_id: str) -> None:
        """Overwrite the table with ``df`` and record ``batch_id`` as applied.

        Versions written by this instance are deleted once they are two commits old. Versions from
        earlier runs are retained; :meth:`superseded` lists them.
        """
        self._write(df, batch_id, kept=[])

    def append(self, df: DataFrame, batch_id: str) -> None:
        """Append ``df`` without rewriting existing data and record ``batch_id`` as applied."""
        self._write(df, batch_id, kept=self._current.folders)

    def superseded(self) -> list[str]:
        """List unreferenced version directories for a retention job to purge."""
        unreferenced = sorted(set(self._folder.names()) - set(self._current.folders))
        return [f"{self._path}/{version}" for version in unreferenced]

    def _write(self, df: DataFrame, batch_id: str, kept: list[str]) -> None:
        previous = self._current
        version = self._folder.reserve(f"v{previous.number + 1:010d}")
        df.write.parquet(f"{self._path}/{version}")
        batch_ids = [*previous.batches, batch_id]
        current = _Commit(
            number=previous.number + 1,
            schema=df.schema.jsonValue(),
            batches=batch_ids[-self._remember :] if self._remember else batch_ids,
            folders=[*kept, version],
        )
        self._folder.write_marker(
            f"{version}/{COMMIT_FILE}", json.dumps(asdict(current))
        )
        self._current = current
        self._folder.release_all_but({*current.folders, *previous.folders})


def read_latest_commit(folder: Folder) -> dict | None:
    """Return the manifest of the latest committed version, or None if there are no commits."""
    for version in reversed(folder.names()):
        if folder.has(f"{version}/{COMMIT_FILE}"):
            return json.loads(folder.read_marker(f"{version}/{COMMIT_FILE}"))
    return None
