"""Compute a digest of each group's full list of ids in bounded memory."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenhand.llm.expressions import quoted_col

# Ids are sorted and serialized in parallel, in ranges of 2^12 values.
RANGE_BITS = 12
BATCH_ROWS = 10_000


def digest_ids(df: DataFrame, group_col: str, id_col: str) -> DataFrame:
    """Return ``(group_col, sha256)``, hashing each group's distinct, ascending, comma-joined ids.

    Hashing is sequential, so only that final step processes a whole group. It streams over
    pre-serialized chunks without holding the group in memory.
    """
    group_key = F.to_json(F.array(quoted_col(group_col)))
    member_id = quoted_col(id_col).cast("long")
    serialized_ids = F.array_join(
        F.sort_array(F.collect_set(member_id)).cast("array<string>"), ","
    )
    chunks = (
        df.filter(member_id.isNotNull())
        .groupBy(
            group_key.alias("group"), F.shiftright(member_id, RANGE_BITS).alias("range")
        )
        .agg(serialized_ids.cast("binary").alias("ids"))
    )
    sorted_chunks = chunks.repartition("group").sortWithinPartitions("group", "range")
    parsed_key = F.from_json(
        "group", f"array<{df.schema[group_col].dataType.simpleString()}>"
    )
    digests = sorted_chunks.mapInArrow(_digest_batches, "group string, sha256 string")
    return digests.select(parsed_key[0].alias(group_col), "sha256")


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for b in batches
        for row in zip(b["group"].to_pylist(), b["ids"].to_pylist())
    )
    digests = (
        (group_key, _digest(chunks))
        for group_key, chunks in groupby(rows, itemgetter(0))
    )
    while output_rows := list(islice(digests, BATCH_ROWS)):
        yield pa.record_batch(list(zip(*output_rows)), ["group", "sha256"])


def _digest(chunks: Iterator[tuple[str, bytes]]) -> str:
    hasher = hashlib.sha256(next(chunks)[1])
    for _, ids in chunks:
        hasher.update(b"," + ids)
    return hasher.hexdigest()
