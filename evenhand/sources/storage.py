"""Shared scratch storage and small marker files on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession

from evenhand.functions.expressions import named_exprs
from evenhand.session import temporary_settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared directory that all executors can access and that survives executor loss.

    On a cluster, set it with ``spark.checkpoint.dir``. Only a local session may leave it unset.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that the whole cluster shares"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="evenhand-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a path under the shared directory that is unique across runs."""
    return f"{get_shared_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize an aggregate in the shared directory and return it with truncated lineage."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_root(df.sparkSession))
    return df.checkpoint()


def scratch_table(df: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, for row-level data: Parquet is smaller and allows column pruning.

    The table is kept until the application exits. Upstream shuffle files are never read again, so
    shuffle cleanup is enabled to free their disk space immediately.
    """
    spark = df.sparkSession
    root = get_shared_root(spark)
    path = f"{root}/{Folder(spark, root).reserve('scratch', until_exit=True)}/rows"
    with temporary_settings(spark, {SHUFFLE_CLEANUP_SETTING: "true"}):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def store_with_metrics(
    df: DataFrame, store: Callable[[DataFrame], DataFrame], /, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Store ``df`` and return it with SQL aggregates observed during the write, with no extra job."""
    observation = Observation()
    return store(df.observe(observation, *named_exprs(**aggregates))), observation.get


def literal_path(uri: str) -> str:
    """Decode a file URI reported by Spark and escape its glob characters."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri))


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


class Folder:
    """A directory on a Hadoop-compatible file system, for operations the DataFrame API lacks."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs, self._root = resolve_hadoop_path(spark, path)
        self._made_here: set[str] = set()

    def address(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._root).toString()

    def depth(self) -> int:
        """Return the directory's depth below the file system root."""
        return self._fs.makeQualified(self._root).depth()

    def is_single_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._fs.isFile(self._root)

    def has(self, name: str) -> bool:
        """Return whether a file or directory exists at this relative path."""
        return self._fs.exists(self._child(name))

    def names(self, subdir: str = ".") -> list[str]:
        """List the sorted entry names of this directory or ``subdir``; empty if it does not exist."""
        if not self.has(subdir):
            return []
        entries = self._fs.listStatus(self._child(subdir))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_marker(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_marker(self, name: str, text: str = "") -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        target = self._child(name)
        temp_path = self._hadoop_path(target.getParent(), f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_path, target):
            raise OSError(f"could not create {target}")

    def reserve(self, prefix: str, until_exit: bool = False) -> str:
        """Return a unique subdirectory name owned by this instance.

        With ``until_exit``, the subdirectory is deleted when the application exits.
        """
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._made_here.add(name)
        if until_exit:
            self._fs.mkdirs(self._child(name))
            self._fs.deleteOnExit(self._child(name))
        return name

    def release_all_but(self, in_use: set[str]) -> None:
        """Delete the subdirectories reserved by this instance, except those still in use."""
        for name in self._made_here - in_use:
            self._fs.delete(self._child(name), True)
        self._made_here &= in_use

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)
