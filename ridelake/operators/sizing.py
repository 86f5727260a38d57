"""Size estimates from the planner, used to choose between plans without running a job."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from ridelake.session import session_setting


def estimated_bytes(df: DataFrame) -> int:
    """Spark's size estimate for the optimized plan (file sizes scaled by projections)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def tasks_for(df: DataFrame, bytes_per_task: int = 4 * 1024 * 1024) -> int:
    """Tasks over which to group the rows of ``df``, so that a task's share stays the same however large the input.

    A row takes many times its size on disk once it is grouped in memory, hence the small share. Where Spark
    knows no size, its own number of shuffle partitions holds.
    """
    spark, size = df.sparkSession, estimated_bytes(df)
    if size >= 1 << 50:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, -(-size // bytes_per_task))


def small_scans(spark: SparkSession, bytes_per_task: int = 16 * 1024 * 1024) -> AbstractContextManager[None]:
    """Give the scans that run inside at most so many bytes of files per task.

    Stored trips take about a thirtieth of the room that sorting them takes, so a task with Spark's usual
    128 MB would spill most of its rows. A smaller share that the session sets stays.
    """
    usual = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return session_setting(spark, "spark.sql.files.maxPartitionBytes", str(min(usual, bytes_per_task)))


def distribute_for_partitioned_write(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Bring the rows of a partition folder together, but split a hot one over several tasks.

    Adaptive execution sizes the tasks, and so the files, by
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` (64 MB unless the session sets it).
    """
    return df.hint("rebalance", *partition_cols)
