"""Streaming jobs over ride messages, and the reports read from their result tables.

Each job reads the message stream from its earliest position, decodes it,
and feeds a ``foreachBatch`` sink. Runs stop once the source is idle
(``availableNow``); a long-running deployment passes ``trigger='10 seconds'``,
which also sets how often progress is checkpointed. A restart with the same
checkpoint resumes after the last committed batch and ignores start options.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.plans.store import TripStore
from ridelake.session import run_dir
from ridelake.sinks.paths import read_parquet_if_exists
from ridelake.sinks.tables import ensure_database
from ridelake.sources import tables as T
from ridelake.streaming import messages as M
from ridelake.streaming import windows as W
from ridelake.streaming.sinks import (BATCH, EVENT_DATE, SESSION_DAYS, append_sink, once_sink, read_result, sessions_sink,
                                      start_run, upsert_sink, windowed_sink)
from ridelake.streaming.source import read_message_stream, spool_message_log, with_event_time

WATERMARK_DELAY = "5 seconds"
CHECKPOINT_EVERY = "10 seconds"


def run_stream(spark: SparkSession, stream: DataFrame, sink: Callable, checkpoint: str,
               trigger: str = "availableNow", max_batches: int | None = None) -> None:
    """Start a ``foreachBatch`` query and wait for it.

    ``availableNow`` stops once the source is idle. ``max_batches`` stops a query that runs every 10
    seconds after that many batches, or sooner if no messages are left (used to interrupt a run).
    """
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if max_batches is not None:
        done = {"n": 0}

        def counted(batch, batch_id):
            sink(batch, batch_id)
            done["n"] += 1

        q = writer.foreachBatch(counted).trigger(processingTime=CHECKPOINT_EVERY).start()
        while q.isActive and done["n"] < max_batches and not (q.lastProgress and q.lastProgress["numInputRows"] == 0):
            q.awaitTermination(0.2)
        q.stop()
        return
    if trigger == "availableNow":
        q = writer.trigger(availableNow=True).start()
    else:
        q = writer.trigger(processingTime=trigger).start()
    q.awaitTermination()


def green_events(stream: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Decodable green ride events with event time and a watermark declared."""
    return with_event_time(M.decodable(M.decode_green_rides(stream)), "lpep_pickup_datetime", delay)


def message_log(root: str) -> str:
    """The stored message log as a pattern, because a stream takes a single file only that way."""
    path = T.table_path(root, T.MESSAGES)
    return f"{path[:-1]}[{path[-1]}]"


def _segments(spark: SparkSession, root: str, name: str, batches: int = 4) -> tuple[str, int]:
    """A folder for a job that needs several batches, with the message log cut into segments, and the files of a batch.

    A large segment has several files, so that a batch takes its share of all files and the number of batches stays.
    """
    base = run_dir(spark, name)
    spool_message_log(T.messages(spark, root), f"{base}/log", batches)
    files = len(spark.read.schema(M.MESSAGE_SCHEMA).parquet(f"{base}/log/segment-*").inputFiles())
    return base, max(1, -(-files // batches))


# Consumed rides and rejects ---------------------------------------------------------------

def consume_rides(spark: SparkSession, log: str, base: str, files_per_batch: int | None = None) -> tuple[str, str]:
    """Append decodable rides to a table and rejects to a quarantine table.

    A new run empties both before its first batch; a run that goes on from its checkpoint keeps them.
    """
    table, rejects, checkpoint = f"{base}/rides", f"{base}/rejects", f"{base}/ckpt_rides"
    start_run(spark, table, M.RIDES_TABLE_DDL, checkpoint)
    start_run(spark, rejects, M.REJECTS_DDL, checkpoint)
    stream = M.decode_green_rides(read_message_stream(spark, log, files_per_batch))
    run_stream(spark, stream, append_sink(table, rejects, M.rides_table_rows, M.rejected), checkpoint)
    return table, rejects


def read_batches(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """A table written batch by batch, read with its known schema (empty if no batch wrote rows)."""
    return spark.read.schema(f"{ddl}, {BATCH} int").parquet(path).drop(BATCH)


def stream_rides_to_table_job(spark: SparkSession, root: str) -> DataFrame:
    table, _ = consume_rides(spark, message_log(root), run_dir(spark, "rides_stream"))
    return read_batches(spark, table, M.RIDES_TABLE_DDL)


def quarantine_bad_messages_job(spark: SparkSession, root: str) -> DataFrame:
    _, rejects = consume_rides(spark, message_log(root), run_dir(spark, "rides_quarantine"))
    return read_batches(spark, rejects, M.REJECTS_DDL)


def long_trip_count(rides: DataFrame, above: float = 5.0) -> DataFrame:
    return rides.where(F.col("trip_distance") > above).agg(F.count(F.lit(1)).alias("trip_count"))


def unified_rides(spark: SparkSession, log: str, base: str, files_per_batch: int | None = None) -> DataFrame:
    """Each ride of both topics once, however often and in whatever order its message was sent."""
    table, checkpoint = f"{base}/unified", f"{base}/ckpt_unified"
    start_run(spark, table, M.UNIFIED_RIDES_DDL, checkpoint)
    stream = M.decode_all_rides(read_message_stream(spark, log, files_per_batch))
    run_stream(spark, stream, once_sink(table, "ride", "pickup_datetime"), checkpoint)
    return spark.read.schema(f"{M.UNIFIED_RIDES_DDL}, {EVENT_DATE} date, {BATCH} int").parquet(table).drop(EVENT_DATE, BATCH)


def unified_ride_table_job(spark: SparkSession, root: str) -> DataFrame:
    return unified_rides(spark, message_log(root), run_dir(spark, "unified_rides"))


# Window results ---------------------------------------------------------------------------

def windowed_job(spark: SparkSession, root: str, name: str, compute: Callable[[DataFrame], DataFrame],
                 events: Callable[[DataFrame], DataFrame] = green_events) -> DataFrame:
    base = run_dir(spark, name)
    run_stream(spark, events(read_message_stream(spark, message_log(root))), windowed_sink(f"{base}/result", compute), f"{base}/ckpt")
    return read_result(spark, f"{base}/result")


def tumbling_zone_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return windowed_job(spark, root, "zone_counts_5min", lambda ev: W.tumbling_zone_counts(ev, "5 minutes"))


def hourly_tip_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return windowed_job(spark, root, "tips_hourly", lambda ev: W.tumbling_tip_totals(ev, "1 hour"))


def sliding_zone_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return windowed_job(spark, root, "zone_counts_sliding", lambda ev: W.sliding_zone_counts(ev, "1 hour", "15 minutes"))


def zone_sessions_job(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    base = run_dir(spark, "zone_sessions")
    stream = green_events(read_message_stream(spark, message_log(root), files_per_batch))
    run_stream(spark, stream, sessions_sink(f"{base}/events", f"{base}/sessions"), f"{base}/ckpt")
    return spark.read.parquet(f"{base}/sessions").drop(SESSION_DAYS)


def epoch_events(stream: DataFrame) -> DataFrame:
    return M.decode_epoch_rides(stream).where(F.col("event_time").isNotNull())


def hourly_zone_revenue_epoch_job(spark: SparkSession, root: str) -> DataFrame:
    return windowed_job(spark, root, "zone_revenue_epoch", W.hourly_zone_revenue, epoch_events)


# Restart from a checkpoint ----------------------------------------------------------------

def stream_restart_resume_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the zone-count stream for two batches, stop, restart from the checkpoint to the end."""
    base, files = _segments(spark, root, "zone_counts_restart")
    log, sink, ckpt = f"{base}/log/segment-*", windowed_sink(f"{base}/result", W.tumbling_zone_counts), f"{base}/ckpt"
    run_stream(spark, green_events(read_message_stream(spark, log, files)), sink, ckpt, max_batches=2)
    # The restart asks for the newest files first; the checkpoint's file log decides what is new.
    again = green_events(spark.readStream.schema(M.MESSAGE_SCHEMA).option("maxFilesPerTrigger", files)
                         .option("latestFirst", "true").parquet(log))
    run_stream(spark, again, sink, ckpt)
    return read_result(spark, f"{base}/result")


# Late-event policies ----------------------------------------------------------------------

def late_event_policy_job(spark: SparkSession, root: str, size: str = "1 hour",
                          delay: str = WATERMARK_DELAY) -> DataFrame:
    """Hourly zone counts under both policies, side by side.

    ``drop``: Spark's watermark; events behind it when they arrive are ignored
    and each batch upserts the counts it changed. ``revise``: every event
    counts and late ones revise stored rows (sums per batch).
    """
    base, files = _segments(spark, root, "late_policy")
    # drop: stateful aggregation in update mode, upserted by window and zone.
    dropped = f"{base}/drop"
    agg = (green_events(read_message_stream(spark, f"{base}/log/segment-*", files), delay)
           .groupBy(F.window("event_time", size).alias("w"), F.col("PULocationID").alias("pulocationid"))
           .agg(F.count(F.lit(1)).alias("num_trips"))
           .select(F.col("w.start").alias("window_start"), "pulocationid", "num_trips"))

    upsert = upsert_sink(dropped, ["window_start", "pulocationid"], "window_date", F.to_date("window_start"))

    writer = agg.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", f"{base}/ckpt_drop")
    writer.trigger(availableNow=True).start().awaitTermination()
    revise_stream = green_events(read_message_stream(spark, f"{base}/log/segment-*", files))
    run_stream(spark, revise_stream,
               windowed_sink(f"{base}/revise", lambda ev: W.tumbling_zone_counts(ev, size)),
               f"{base}/ckpt_revise")
    d = read_parquet_if_exists(spark, dropped, agg.schema)
    r = read_result(spark, f"{base}/revise").withColumn("policy", F.lit("revise"))
    if d is None:
        return r.select("policy", "window_start", "pulocationid", "num_trips")
    d = d.drop("window_date").withColumn("policy", F.lit("drop"))
    cols = ["policy", "window_start", "pulocationid", "num_trips"]
    return d.select(*cols).unionByName(r.select(*cols))


# Database round trip ----------------------------------------------------------------------

def upsert_catalog_table(spark: SparkSession, rows: DataFrame, table: str, keys: list[str],
                         batch_rows: int = 10_000) -> None:
    """Replace rows with the same key and insert the rest, in files of at most ``batch_rows``."""
    if spark.catalog.tableExists(table):
        old = spark.table(table)
        merged = old.join(rows.select(*keys), [old[k].eqNullSafe(rows[k]) for k in keys], "left_anti") \
            .unionByName(rows.select(*old.columns))
        staged = f"{table}__staged"
        merged.write.mode("overwrite").format("parquet").saveAsTable(staged)
        spark.table(staged).write.mode("overwrite").option("maxRecordsPerFile", batch_rows) \
            .format("parquet").saveAsTable(table)
        spark.sql(f"DROP TABLE IF EXISTS {staged}")
    else:
        rows.write.option("maxRecordsPerFile", batch_rows).format("parquet").saveAsTable(table)


def zone_counts_via_database_job(spark: SparkSession, root: str, database: str = "rides_db") -> DataFrame:
    """Write the zone-window counts to a keyed catalog table twice and read them back by SQL."""
    counts = tumbling_zone_counts_job(spark, root)
    ensure_database(spark, database, f"{run_dir(spark, 'rides_db')}/{database}.db")
    table = f"{database}.zone_window_counts"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    upsert_catalog_table(spark, counts, table, ["window_start", "pulocationid"])
    upsert_catalog_table(spark, counts, table, ["window_start", "pulocationid"])
    return spark.sql(f"SELECT window_start, pulocationid, num_trips FROM {table}")


# Reports on the result tables -------------------------------------------------------------

def windows_by_hour(counts: DataFrame, k: int = 5) -> DataFrame:
    return counts.orderBy(F.hour("window_start").asc(), F.col("window_start").asc(),
                          F.col("pulocationid").asc_nulls_last()).limit(k)


def peak_hours(counts: DataFrame) -> DataFrame:
    return (counts.groupBy(F.hour("window_start").alias("hour"))
            .agg(F.sum("num_trips").cast("bigint").alias("total_trips"))
            .orderBy(F.col("total_trips").desc(), F.col("hour").asc()))


def busiest_slots(counts: DataFrame, k: int = 10) -> DataFrame:
    return counts.orderBy(F.col("num_trips").desc(), F.col("window_start").asc(),
                          F.col("pulocationid").asc_nulls_last()).limit(k)


def longest_session(sessions: DataFrame) -> DataFrame:
    return (sessions.select("pulocationid", "num_trips", "window_start", "window_end")
            .orderBy(F.col("num_trips").desc(), F.col("window_start").asc(),
                     F.col("pulocationid").asc_nulls_last()).limit(1))


def best_tip_hour(tips: DataFrame, k: int = 1) -> DataFrame:
    return tips.orderBy(F.col("total_tips").desc(), F.col("window_start").asc()).limit(k)


def stored_stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The result table of a stream over the message log, stored by the first question that needs it."""
    jobs = {"rides": stream_rides_to_table_job, "zone_counts": tumbling_zone_counts_job,
            "sessions": zone_sessions_job, "tips": hourly_tip_totals_job}
    return TripStore(spark, root).table(f"stream_{name}", lambda: jobs[name](spark, root))


def long_trip_count_job(spark: SparkSession, root: str) -> DataFrame:
    return long_trip_count(stored_stream(spark, root, "rides"))


def windows_by_hour_job(spark: SparkSession, root: str) -> DataFrame:
    return windows_by_hour(stored_stream(spark, root, "zone_counts"))


def peak_hours_job(spark: SparkSession, root: str) -> DataFrame:
    return peak_hours(stored_stream(spark, root, "zone_counts"))


def busiest_slots_job(spark: SparkSession, root: str) -> DataFrame:
    return busiest_slots(stored_stream(spark, root, "zone_counts"))


def longest_session_job(spark: SparkSession, root: str) -> DataFrame:
    return longest_session(stored_stream(spark, root, "sessions"))


def best_tip_hour_job(spark: SparkSession, root: str) -> DataFrame:
    return best_tip_hour(stored_stream(spark, root, "tips"))


# Publishing -------------------------------------------------------------------------------

def publish_rides(trips: DataFrame, out_path: str | None = None, file: str = "green_tripdata_2024-10.csv",
                  file_col: str = "source_file", kafka_options: dict | None = None) -> None:
    """Publish one month of green trips as unkeyed UTF-8 JSON messages.

    With ``kafka_options`` (``kafka.bootstrap.servers``, ``topic``) the key/value
    rows go to a Kafka topic; otherwise they are written as Parquet to ``out_path``.
    """
    msgs = M.encode_json(M.fill_ride_defaults(trips.where(F.col(file_col) == file)))
    if kafka_options:
        msgs.write.format("kafka").options(**kafka_options).save()
    else:
        msgs.write.mode("overwrite").parquet(out_path)


def publish_rides_job(spark: SparkSession, root: str) -> DataFrame:
    path = f"{run_dir(spark, 'published_rides')}/messages"
    publish_rides(T.green(spark, root), path)
    return M.decode_json(spark.read.parquet(path))
