"""Checks around loads: freshness grading, load validation, load metrics, table profiles."""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from ridelake.operators.filters import _ts


def check_freshness(df: DataFrame, ts: str, now, warn_hours: float = 24, error_hours: float = 48,
                    source: str | None = None) -> DataFrame:
    """One status row: the newest ``ts``, its age in hours at ``now``, and pass/warn/error.

    An age of exactly ``warn_hours`` passes; ``now`` is an argument so runs repeat.
    """
    newest = df.agg(F.max(ts).cast("timestamp_ntz").alias("max_loaded_at"))
    age = ((F.unix_micros(_ts(now).cast("timestamp")) - F.unix_micros(F.col("max_loaded_at").cast("timestamp")))
           .cast("double") / F.lit(3600.0 * 1e6))
    out = newest.withColumn("age_hours", age).withColumn(
        "status", F.when(F.col("age_hours") > error_hours, "error")
        .when(F.col("age_hours") > warn_hours, "warn").otherwise("pass"))
    if source is not None:
        out = out.select(F.lit(source).alias("source"), "max_loaded_at", "age_hours", "status")
    return out


def validate_load(df: DataFrame, expected_rows: int, null_cols: Sequence[str], ts: str) -> DataFrame:
    """Row count against the expected count, NULL counts and the time range, in one aggregate."""
    aggs = [F.count(F.lit(1)).alias("row_count")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in null_cols]
    aggs += [F.min(ts).alias("min_pickup"), F.max(ts).alias("max_pickup")]
    stats = df.agg(*aggs)
    return stats.select(
        "row_count", F.lit(expected_rows).cast("bigint").alias("expected_rows"),
        (F.col("row_count") == F.lit(expected_rows)).alias("count_matches"),
        *[F.col(f"null_{c}") for c in null_cols], "min_pickup", "max_pickup")


METRICS_SCHEMA = StructType([
    StructField("table_name", StringType()), StructField("rows_loaded", LongType()),
    StructField("started_at", TimestampType()), StructField("finished_at", TimestampType()),
    StructField("duration_seconds", DoubleType()),
])


def write_with_metrics(spark: SparkSession, df: DataFrame, write, table_name: str,
                       metrics_path: str) -> DataFrame:
    """Run ``write(observed_df)``, counting rows as they are written, and append a metrics row.

    The count comes from an ``Observation`` on the written DataFrame, so the
    data is scanned once.
    """
    obs = Observation(f"load_{table_name}".replace(".", "_"))
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    started = dt.datetime.now(dt.timezone.utc)
    t0 = time.monotonic()
    write(observed)
    elapsed = time.monotonic() - t0
    finished = started + dt.timedelta(seconds=elapsed)
    rows = obs.get["rows"]
    row = (table_name, int(rows), started, finished, float(elapsed))
    spark.createDataFrame([row], METRICS_SCHEMA).write.mode("append").parquet(metrics_path)
    return spark.read.parquet(metrics_path)


def partition_stats(df: DataFrame, partition_col: str) -> DataFrame:
    """Rows per partition value, largest first, then by value."""
    return (df.groupBy(partition_col).agg(F.count(F.lit(1)).alias("row_count"))
            .orderBy(F.col("row_count").desc(), F.col(partition_col).asc()))


def file_stats(df: DataFrame) -> DataFrame:
    """File count, rows, total and mean size of the files behind a file-based DataFrame.

    Sizes come from the scan's ``_metadata`` column; rows per file are counted in
    the same pass.
    """
    per_file = (df.select(F.col("_metadata.file_path").alias("file_path"),
                          F.col("_metadata.file_size").alias("file_size"))
                .groupBy("file_path").agg(F.count(F.lit(1)).alias("rows"), F.max("file_size").alias("size")))
    return per_file.agg(
        F.count(F.lit(1)).cast("bigint").alias("file_count"),
        F.sum("rows").cast("bigint").alias("total_rows"),
        F.sum("size").cast("bigint").alias("total_bytes"),
        (F.sum("size") / F.count(F.lit(1))).cast("double").alias("mean_file_bytes"),
    )


def rows_per_file(df: DataFrame) -> DataFrame:
    return (df.select(F.col("_metadata.file_path").alias("file_path"))
            .groupBy("file_path").agg(F.count(F.lit(1)).alias("rows")))


DESCRIBE_SCHEMA = StructType([
    StructField("column_name", StringType()), StructField("position", IntegerType()),
    StructField("data_type", StringType()), StructField("row_count", LongType()),
])


def describe_table(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Column names, positions (from 1) and Spark type names, with the table's row count."""
    n = df.count()
    rows = [(f.name, i + 1, f.dataType.simpleString(), n) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, DESCRIBE_SCHEMA)


def quarantine_invalid(df: DataFrame, casts: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose casts all succeed and rejects with a reason.

    ``casts`` maps column to target type; a non-NULL value whose cast fails is bad.
    """
    failed = [F.when(F.col(c).isNotNull() & F.col(c).try_cast(t).isNull(), F.lit(c)) for c, t in casts.items()]
    reason = F.concat_ws(",", *failed)
    tagged = df.withColumn("__reason", reason)
    good = tagged.where(F.col("__reason") == "").select(
        *[F.col(c).try_cast(casts[c]).alias(c) if c in casts else F.col(c) for c in df.columns])
    bad = tagged.where(F.col("__reason") != "").withColumn(
        "reason", F.concat(F.lit("bad_cast:"), F.col("__reason"))).drop("__reason")
    return good, bad

