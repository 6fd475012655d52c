"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import io
import random
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Twice the SAME",
    "Twice the SAME",
    "\ufeffnul\0 no\xa0break \x1c\x85 ÀÉİ 😀 漢字\u2028end\r\n",
]


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a two-partition DataFrame from rows and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).repartition(2)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, enumerate(texts), "doc_id long, text string")


def load_rows(data_dir: str, table: str = "documents") -> list[dict]:
    """Read a table from a sample dataset without using Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def with_conflicting_columns(docs: DataFrame, names: str) -> DataFrame:
    """Add columns that collide with operator internals, and a map column that needs quoting."""
    conflicting_cols = {name: F.lit("decoy") for name in names.split()}
    return docs.withColumns(
        conflicting_cols | {"a.b c": F.create_map(F.lit("k"), F.lit(1))}
    )


def collect_sorted(df: DataFrame) -> list:
    """Collect the rows and sort them by ``doc_id``."""
    return sorted(df.collect(), key=lambda row: row.doc_id)


def make_random_text(seed: int, n_words: int, vocabulary: int = 50_000) -> str:
    """Generate a string of ``n_words`` random lowercase words."""
    rng = random.Random(seed)
    to_letters = str.maketrans("0123456789", "abcdefghij")
    return " ".join(str(rng.randrange(vocabulary)) for _ in range(n_words)).translate(
        to_letters
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()
