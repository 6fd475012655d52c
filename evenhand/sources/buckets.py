"""Stage a table bucketed by its join key so that later joins avoid shuffling it."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from evenhand.functions.expressions import quoted, text
from evenhand.sources.staging import Source, resolve_source, write_once
from evenhand.sources.storage import Folder

LAYOUT_FILE = "_buckets.json"


def stage_bucketed(
    spark: SparkSession, source: Source, target: str, key: str, n_buckets: int
) -> DataFrame:
    """Write ``source`` to ``target`` once, with one file per bucket, and return the staged table.

    Joins and aggregations on ``key`` do not shuffle the result. A shuffle hash join hint also
    avoids the sort, so choose enough buckets for each to fit in a task's memory. The bucket spec
    is stored with the data, so later applications can reuse the staged copy.
    """

    def write(path: str) -> None:
        df = resolve_source(source)
        folder = Folder(spark, path)
        writer = (
            df.repartition(n_buckets, quoted(key))
            .write.bucketBy(n_buckets, key)
            .sortBy(key)
        )
        with _temporary_catalog_table(spark) as table:
            writer.saveAsTable(table, "parquet", path=folder.address())
        layout = {
            "columns": df.schema.toNullable().toDDL(),
            "key": key,
            "buckets": n_buckets,
        }
        folder.write_marker(LAYOUT_FILE, json.dumps(layout))

    folder = Folder(spark, write_once(spark, target, write))
    layout = json.loads(folder.read_marker(LAYOUT_FILE))
    with _temporary_catalog_table(spark) as table:
        spark.sql(f"""CREATE TABLE {table} ({layout["columns"]}) USING parquet
                CLUSTERED BY ({quoted(layout["key"])}) INTO {layout["buckets"]} BUCKETS
                LOCATION {text(folder.address())}""")
        return spark.table(table).hint("shuffle_hash")


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only for catalog tables. The table is external, so its files are kept.
    """
    name = f"evenhand_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
