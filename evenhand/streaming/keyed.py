"""Keyed stateful streaming operators, with map-side aggregation to mitigate key skew."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


def pre_aggregate_max(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group each Arrow batch by ``keys`` and take the maximum of every other column.

    Spark's stateful operators lack partial aggregation and would shuffle every row of a hot key.
    """
    columns = df.columns
    max_aggs = [(name, "max") for name in columns if name not in keys]
    agg_cols = [name if name in keys else f"{name}_max" for name in columns]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            aggregated = (
                pa.table(batch)
                .group_by(list(keys), use_threads=False)
                .aggregate(max_aggs)
            )
            yield from aggregated.select(agg_cols).rename_columns(columns).to_batches()

    return df.mapInArrow(aggregate_batches, df.schema.toNullable())


def deduplicate_stream(df: DataFrame, key: str) -> DataFrame:
    """Emit one row per ``key`` in its first batch, dropping duplicates however late they arrive."""
    return pre_aggregate_max(df, df.columns).dropDuplicates([key])


def emit_max_changelog(df: DataFrame, key: str, n_blocks: int) -> DataFrame:
    """Emit a changelog of the running maximum of each string column per ``key``.

    For each key in a batch, the previous maxima are retracted with ``weight`` -1 and the new ones
    are emitted with +1. Values must not be null.

    Keys are hashed into ``n_blocks`` state entries; this number must not change for the lifetime
    of the query. Each entry is an Arrow table merged with vectorized operations, so the cost is
    independent of key spacing. A batch reads only the state entries for its own keys.
    """
    value_cols = [name for name in df.columns if name != key]
    values_ddl = ", ".join(f"{name} string" for name in value_cols)

    def update_state(
        _block: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        def aggregate_max(*tables: pa.Table) -> pa.Table:
            groups = pa.concat_tables(tables).group_by(key, use_threads=False)
            maxima = groups.aggregate([(name, "max") for name in value_cols])
            return pa.table(
                {key: maxima[key]}
                | {name: maxima[f"{name}_max"] for name in value_cols}
            )

        incoming = stored = schema.empty_table()
        for pdf in pdf_iter:
            incoming = aggregate_max(
                incoming, pa.Table.from_pandas(pdf, schema, False, nthreads=1)
            )
        if state.exists:
            stored = pa.ipc.open_stream(bytes(state.get[0])).read_all()
        in_batch = pc.is_in(stored[key], incoming[key].combine_chunks())
        before = stored.filter(in_batch)
        after = aggregate_max(before, incoming)

        state_buffer = pa.BufferOutputStream()
        with pa.ipc.new_stream(state_buffer, schema) as writer:
            unchanged = stored.filter(pc.invert(in_batch))
            writer.write_table(pa.concat_tables([unchanged, after]).combine_chunks())
        state.update((state_buffer.getvalue().to_pybytes(),))
        weights = pa.array(np.repeat([-1, 1], [len(before), len(after)]))
        changelog = (
            pa.concat_tables([before, after])
            .select(value_cols)
            .append_column("weight", weights)
        )
        yield changelog.to_pandas(use_threads=False)

    aggregated_df = pre_aggregate_max(df.select(key, *value_cols), [key])
    schema = to_arrow_schema(aggregated_df.schema)
    bucketed_df = aggregated_df.withColumn(
        "block", F.pmod(F.xxhash64(key), F.lit(n_blocks))
    )
    return bucketed_df.groupBy("block").applyInPandasWithState(
        update_state,
        outputStructType=f"{values_ddl}, weight long",
        stateStructType="maxima binary",
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
