"""Alerts for pickup zones with far more trips in an hour than is usual there at that time of day."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.session import run_dir
from ridelake.sinks.paths import partition_values, read_parquet_if_exists
from ridelake.sinks.tables import overwrite_partitions, replace_partitions
from ridelake.streaming import windows as W
from ridelake.streaming.jobs import green_events, message_log, run_stream
from ridelake.streaming.sinks import BATCH, WINDOW_DATE, read_result, windowed_sink
from ridelake.streaming.source import read_message_stream

ALERTS_DDL = "window_start timestamp, window_end timestamp, pulocationid int, num_trips bigint, usual_trips double"
DAY = 86_400
USUAL_DAYS = 7


def surges(counts: DataFrame, first_event: int, min_trips: int = 3, factor: float = 2.0) -> DataFrame:
    """Windows with at least ``min_trips`` trips and more than ``factor`` times the usual ones.

    Usual is a zone's mean for the same time of day over the seven days before, days without trips
    counting as zero. Windows that start less than seven days after ``first_event`` (microseconds)
    have no such past and give no alert.
    """
    start = F.unix_seconds("window_start")
    week = Window.partitionBy("pulocationid", start % DAY).orderBy(F.floor(start / DAY)).rangeBetween(-USUAL_DAYS, -1)
    usual = F.coalesce(F.sum("num_trips").over(week), F.lit(0)) / USUAL_DAYS
    return (counts.withColumn("usual_trips", usual)
            .where((F.col("num_trips") >= min_trips) & (F.col("num_trips") > factor * F.col("usual_trips"))
                   & (F.unix_micros("window_start") >= first_event + USUAL_DAYS * DAY * 1_000_000)))


def _day(micros: int) -> dt.date:
    return dt.date(1970, 1, 1) + dt.timedelta(days=micros // (DAY * 1_000_000))


def surge_sink(base: str, min_trips: int = 3, factor: float = 2.0) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that keeps alerts under ``<base>/alerts``, one row per window and zone.

    A trip changes the count of its own windows and what is usual on the seven days after. A batch
    therefore makes the alerts of these days anew from the stored counts, which adds, revises or withdraws
    alerts however late its trips are. An event earlier than all before it opens further days to alerts.
    A replayed batch leaves the same tables.
    """
    counts_path, firsts_path, alerts_path = f"{base}/counts", f"{base}/firsts", f"{base}/alerts"
    add_counts = windowed_sink(counts_path, W.sliding_zone_counts)

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        try:
            first = batch.agg(F.unix_micros(F.min("event_time"))).first()[0]
            if first is None:
                return
            add_counts(batch, batch_id)
        finally:
            batch.unpersist()
        overwrite_partitions(spark.range(1).select(F.lit(first).alias("first"), F.lit(int(batch_id)).alias(BATCH)), firsts_path, [BATCH])
        before = spark.read.parquet(firsts_path).where(F.col(BATCH) != int(batch_id)).agg(F.min("first")).first()[0]

        mine = spark.read.parquet(counts_path).where(F.col(BATCH) == int(batch_id))
        touched = {r[0] for r in mine.select(WINDOW_DATE).distinct().collect()}
        stale = {day + dt.timedelta(days=k) for day in touched for k in range(USUAL_DAYS + 1)}
        stored = {dt.date.fromisoformat(v) for v in partition_values(spark, counts_path, WINDOW_DATE)}
        if before is not None and first < before:
            later = dt.timedelta(days=USUAL_DAYS)
            stale |= {day for day in stored if _day(first) + later <= day <= _day(before) + later}
        stale &= stored
        needed = {day - dt.timedelta(days=k) for day in stale for k in range(USUAL_DAYS + 1)} & stored

        earliest = first if before is None else min(first, before)
        found = surges(read_result(spark, counts_path, sorted(needed)), earliest, min_trips, factor)
        fresh = run_dir(spark, "fresh_alerts")
        found.withColumn(WINDOW_DATE, F.to_date("window_start")).where(F.col(WINDOW_DATE).isin(sorted(stale))).write.parquet(fresh)
        replace_partitions(spark.read.parquet(fresh), alerts_path, WINDOW_DATE, [str(day) for day in stale])
    return run


def read_alerts(spark: SparkSession, base: str) -> DataFrame:
    """The alerts as they stand; none before the first batch."""
    stored = read_parquet_if_exists(spark, f"{base}/alerts", f"{ALERTS_DDL}, {WINDOW_DATE} date")
    return spark.createDataFrame([], ALERTS_DDL) if stored is None else stored.drop(WINDOW_DATE)


def zone_surge_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    base = run_dir(spark, "surge_alerts")
    run_stream(spark, green_events(read_message_stream(spark, message_log(root))), surge_sink(base), f"{base}/checkpoint")
    return read_alerts(spark, base)
