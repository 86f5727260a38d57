"""Replay-safe sinks for streamed results, driven by ``foreachBatch``.

Late messages must revise stored results whatever their delay, which Spark's
watermarked state would drop. Counts and sums of windows are therefore stored per
batch and added up on reading: a batch reads nothing but its own events, and a
replayed batch replaces what it wrote before. Sessions can merge, so they keep an
event store, from which only those that a batch can reach are made anew.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators.lookups import checked_broadcast
from ridelake.session import run_dir
from ridelake.sinks.paths import path_exists, read_parquet_if_exists, remove_own_dir
from ridelake.sinks.tables import overwrite_partitions, replace_partitions
from ridelake.streaming.windows import _seconds, zone_sessions

EVENT_DATE = "event_date"
BATCH = "batch_id"
SESSION_DAYS = "session_days"


def store_batch(batch: DataFrame, batch_id: int, events_path: str, ts: str = "event_time") -> list[dt.date]:
    """Write one micro-batch to the event store, replacing any earlier attempt of the same batch.

    Returns the event dates it touched (a handful of values).
    """
    out = batch.withColumn(EVENT_DATE, F.to_date(ts)).withColumn(BATCH, F.lit(int(batch_id)))
    overwrite_partitions(out, events_path, [EVENT_DATE, BATCH])
    if not path_exists(batch.sparkSession, events_path):
        return []  # nothing stored yet: every batch so far was empty
    stored = batch.sparkSession.read.schema(out.schema).parquet(events_path).where(F.col(BATCH) == int(batch_id))
    return [r[0] for r in stored.select(EVENT_DATE).distinct().collect() if r[0] is not None]


def read_events(spark: SparkSession, events_path: str, dates: list[dt.date] | None = None) -> DataFrame:
    ev = spark.read.parquet(events_path)
    if dates is not None:
        ev = ev.where(F.col(EVENT_DATE).isin(dates))
    return ev.drop(BATCH)


# Columns that are added up over batches; all others identify a window.
SUMS = ("num_trips", "total_tips", "total_revenue")
WINDOW_DATE = "window_date"


def windowed_sink(result_path: str, compute: Callable[[DataFrame], DataFrame]):
    """A ``foreachBatch`` function that stores what each batch adds to its windows."""
    def run(batch: DataFrame, batch_id: int) -> None:
        part = compute(batch).withColumn(WINDOW_DATE, F.to_date("window_start")).withColumn(BATCH, F.lit(int(batch_id)))
        overwrite_partitions(part, result_path, [WINDOW_DATE, BATCH])
    return run


def read_result(spark: SparkSession, result_path: str, days: list[dt.date] | None = None) -> DataFrame:
    """The windows of all batches so far, or those that start on some days, their parts added up."""
    parts = spark.read.parquet(result_path).drop(BATCH)
    if days is not None:
        parts = parts.where(F.col(WINDOW_DATE).isin(days))
    columns = [c for c in parts.columns if c != WINDOW_DATE]
    keys = [c for c in columns if c not in SUMS]
    return parts.groupBy(WINDOW_DATE, *keys).agg(*[F.sum(c).alias(c) for c in columns if c in SUMS]).select(*columns)


def refresh_sessions(spark: SparkSession, events_path: str, sessions_path: str, batch_events: DataFrame,
                     gap: str = "5 minutes", zone: str = "PULocationID", ts: str = "event_time") -> None:
    """Recompute exactly the sessions a batch can change, per zone, and swap them in.

    For each zone in the batch, the range to recompute spans the batch's events
    and every stored session within one gap of them; outside that range every
    neighbouring event is more than a gap away, so sessions there are final.
    Sessions are stored by their first and last day, and only those are opened
    whose days the batch can reach.
    """
    gap_us = _seconds(gap) * 1_000_000
    touched = (batch_events.groupBy(F.col(zone).alias("pulocationid"))
               .agg(F.unix_micros(F.min(ts)).alias("lo"), F.unix_micros(F.max(ts)).alias("hi")))
    old = read_parquet_if_exists(spark, sessions_path)
    if old is not None:
        reach = touched.agg(F.to_date(F.timestamp_micros(F.min("lo") - gap_us)).cast("string"),
                            F.to_date(F.timestamp_micros(F.max("hi") + gap_us)).cast("string")).first()
        old = old.where((F.substring(SESSION_DAYS, 1, 10) <= reach[1]) & (F.substring(SESSION_DAYS, 12, 10) >= reach[0]))
    ranges = touched
    if old is not None:
        s = old.select("pulocationid", F.unix_micros("window_start").alias("s_lo"),
                       (F.unix_micros("window_end") - F.lit(gap_us)).alias("s_hi"))
        hit = (s.join(checked_broadcast(touched), s["pulocationid"].eqNullSafe(touched["pulocationid"]))
               .where((F.col("s_lo") <= F.col("hi") + gap_us) & (F.col("s_hi") >= F.col("lo") - gap_us))
               .select(s["pulocationid"], F.col("s_lo").alias("lo"), F.col("s_hi").alias("hi")))
        ranges = touched.unionByName(hit).groupBy("pulocationid").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    bounds = ranges.agg(F.min("lo"), F.max("hi")).first()
    first_day = (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=bounds[0])).date()
    last_day = (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=bounds[1])).date()
    days = [first_day + dt.timedelta(days=i) for i in range((last_day - first_day).days + 1)]
    r = checked_broadcast(ranges.select(F.col("pulocationid").alias("__z"), "lo", "hi"))
    ev = read_events(spark, events_path, days)
    t = F.unix_micros(F.col(ts))
    in_range = (ev.join(r, ev[zone].eqNullSafe(r["__z"]))
                .where((t >= F.col("lo")) & (t <= F.col("hi"))).drop("__z", "lo", "hi"))
    fresh = zone_sessions(in_range, gap, ts, zone)
    fresh = fresh.withColumn(SESSION_DAYS, F.concat_ws("_", F.to_date("window_start"), F.to_date("window_end")))
    if old is None:
        overwrite_partitions(fresh, sessions_path, [SESSION_DAYS])
        return
    o = old.withColumn("__s", F.unix_micros("window_start"))
    replaced = (o.join(r, o["pulocationid"].eqNullSafe(r["__z"]))
                .where((F.col("__s") >= F.col("lo")) & (F.col("__s") <= F.col("hi")))
                .select(o["pulocationid"], "window_start", SESSION_DAYS))
    days = fresh.select(SESSION_DAYS).unionByName(replaced.select(SESSION_DAYS)).distinct()
    kept = (old.join(days, SESSION_DAYS, "left_semi")
            .join(replaced, [old["pulocationid"].eqNullSafe(replaced["pulocationid"]),
                             old["window_start"] == replaced["window_start"]], "left_anti"))
    staged = f"{sessions_path}__staged"
    replaced_days = [r[0] for r in days.collect()]  # days of stored sessions that the batch reaches
    kept.unionByName(fresh).write.mode("overwrite").parquet(staged)
    replace_partitions(spark.read.schema(old.schema).parquet(staged), sessions_path, SESSION_DAYS, replaced_days)
    remove_own_dir(spark, staged)


def sessions_sink(events_path: str, sessions_path: str, gap: str = "5 minutes"):
    """A ``foreachBatch`` function for zone sessions with late events revising stored sessions."""
    def run(batch: DataFrame, batch_id: int) -> None:
        if not store_batch(batch, batch_id, events_path):
            return
        spark = batch.sparkSession
        mine = spark.read.parquet(events_path).where(F.col(BATCH) == int(batch_id))
        refresh_sessions(spark, events_path, sessions_path, mine)
    return run


def start_run(spark: SparkSession, table_path: str, ddl: str, checkpoint: str) -> None:
    """Empty a table that batches are written to, unless ``checkpoint`` says that its run goes on."""
    if path_exists(spark, table_path) and not path_exists(spark, checkpoint):
        spark.createDataFrame([], f"{ddl}, {BATCH} int").write.mode("overwrite").partitionBy(BATCH).parquet(table_path)


def append_sink(table_path: str, rejects_path: str | None = None,
                rows: Callable[[DataFrame], DataFrame] | None = None,
                rejects: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function appending decoded rows (and rejects) under the batch id.

    Each batch writes its own ``batch_id`` folder, so a replayed batch replaces
    its earlier attempt instead of adding rows twice.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            good = rows(batch) if rows else batch
            overwrite_partitions(good.withColumn(BATCH, F.lit(int(batch_id))), table_path, [BATCH])
            if rejects_path and rejects:
                overwrite_partitions(rejects(batch).withColumn(BATCH, F.lit(int(batch_id))), rejects_path, [BATCH])
        finally:
            batch.unpersist()
    return run


def upsert_sink(table_path: str, keys: list[str], partition_col: str, partition_expr):
    """A ``foreachBatch`` function keeping one row per key in a partitioned table.

    Each batch's rows replace stored rows with the same key; only the
    partitions the batch touches are rewritten (staged, then swapped in by
    dynamic partition overwrite), so replaying a batch leaves the same table.
    Keys must not change partition (e.g. partition by the window's date).
    A batch without rows leaves a folder without files, so the table is read with the batch's schema.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.withColumn(partition_col, partition_expr)
        schema = new.schema
        old = read_parquet_if_exists(spark, table_path, schema)
        if old is not None:
            touched = new.select(partition_col).distinct()
            kept = (old.join(checked_broadcast(touched), partition_col, "left_semi")
                    .join(new.select(*keys), [old[k].eqNullSafe(new[k]) for k in keys], "left_anti"))
            new = kept.unionByName(new)
        staged = f"{table_path}__staged_{int(batch_id)}"
        new.write.mode("overwrite").parquet(staged)
        overwrite_partitions(spark.read.schema(schema).parquet(staged), table_path, [partition_col])
        remove_own_dir(spark, staged)
    return run


def once_sink(table_path: str, key: str, ts: str):
    """A ``foreachBatch`` function that keeps one row per ``key`` over the whole life of a stream.

    Rows with one key have one ``ts``, so a batch looks for its keys only on the days of its own rows.
    A replayed batch does not see its earlier attempt and replaces it.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.dropDuplicates([key]).withColumn(EVENT_DATE, F.to_date(ts))
        schema = rows.withColumn(BATCH, F.lit(int(batch_id))).schema
        if path_exists(spark, table_path):
            days = [r[0] for r in rows.select(EVENT_DATE).distinct().collect()]
            stored = spark.read.schema(schema).parquet(table_path).where(F.col(EVENT_DATE).isin(days) & (F.col(BATCH) != int(batch_id)))
            rows = rows.join(stored.select(key), key, "left_anti")
        staged = run_dir(spark, "new_rows")
        rows.write.parquet(staged)
        overwrite_partitions(spark.read.schema(rows.schema).parquet(staged).withColumn(BATCH, F.lit(int(batch_id))), table_path, [EVENT_DATE, BATCH])
        remove_own_dir(spark, staged)
    return run
