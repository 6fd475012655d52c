"""Helpers for applying Python functions to Arrow batches of text in bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Approximate number of bytes or ids converted to Python objects at once, regardless of batch size.
SLICE_LENGTH = 2**21


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Slice a batch of texts (bytes or lists of ids) into chunks without splitting any text."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(texts.type) else pc.binary_length
    )
    sizes = length_func(texts).to_numpy()
    chunk_ids = (np.cumsum(sizes) - sizes) // SLICE_LENGTH
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def map_texts(
    text: Column, function: Callable[[bytes], Any], result_type: str
) -> Column:
    """Apply ``function`` to the UTF-8 bytes of each text. Texts must not be null."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in iter_slices(texts):
                yield pa.array(
                    list(map(function, texts[chunk].to_pylist())), arrow_type
                )

    return F.arrow_udf(map_batches, spark_type)(text.cast("binary"))


def bounded_blocks(
    queries: DataFrame, row_size: Callable[[Row], int], max_rows: int, max_size: int
) -> Iterator[list[Row]]:
    """Yield query rows in blocks small enough to broadcast, fetching one partition at a time.

    A block exceeds ``max_size`` only if it is a single row.
    """
    block, block_size = [], 0
    for row in queries.toLocalIterator():
        if block and (len(block) == max_rows or block_size + row_size(row) > max_size):
            yield block
            block, block_size = [], 0
        block.append(row)
        block_size += row_size(row)
    if block:
        yield block


def broadcast_with_code(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object from this subpackage together with its class definition.

    By default, Spark would pickle the class by reference only.
    """
    return spark.sparkContext.broadcast(_PickleWrapper(value))


class _PickleWrapper:
    """Wrapper that serialises a value with cloudpickle and unpickles as that value."""

    def __init__(self, value: Any) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self._value),)
