"""Helpers for inspecting a DataFrame's final physical plan and Spark job count."""

from __future__ import annotations

import io
import uuid
from collections.abc import Callable
from contextlib import redirect_stdout

from pyspark.sql import DataFrame, SparkSession


def get_final_plan(df: DataFrame) -> str:
    """Collect the DataFrame and return its final adaptive query execution (AQE) plan as text."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("\n+- == Initial Plan ==")[0]


def count_jobs(spark: SparkSession, build_df: Callable[[], DataFrame]) -> int:
    """Return the number of Spark jobs triggered by building and collecting a DataFrame."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        build_df().collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))
