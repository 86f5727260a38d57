"""The ride table made anew from an archived message log and the live log that overlaps it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.sinks.paths import path_exists, read_parquet_if_exists
from ridelake.streaming import messages as M
from ridelake.streaming.jobs import run_stream
from ridelake.streaming.sinks import EVENT_DATE, upsert_sink
from ridelake.streaming.source import read_message_stream

MESSAGE = ["partition", "offset"]
MESSAGE_RIDES_DDL = f"partition int, offset bigint, {M.RIDES_TABLE_DDL}"


def ride_per_message_sink(table_path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that stores the ride of each decodable message once, by partition and offset.

    Messages that the table holds already, from whatever log or attempt, are left out. Only the days of
    new rides are written, so a log that is read again changes nothing.
    """
    upsert = upsert_sink(table_path, MESSAGE, EVENT_DATE, F.to_date("lpep_pickup_datetime"))

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rides = M.decodable(M.decode_green_rides(batch)).select(*MESSAGE, *M.RIDE_COLUMNS).dropDuplicates(MESSAGE)
        if path_exists(spark, table_path):
            days = [r[0] for r in rides.select(F.to_date("lpep_pickup_datetime")).distinct().collect()]
            rides = rides.join(read_rides(spark, table_path, days).select(*MESSAGE), MESSAGE, "left_anti")
        upsert(rides, batch_id)
    return run


def read_rides(spark: SparkSession, table_path: str, days: list | None = None) -> DataFrame:
    """The stored rides with their messages' partition and offset, or those picked up on some days."""
    stored = read_parquet_if_exists(spark, table_path, f"{MESSAGE_RIDES_DDL}, {EVENT_DATE} date")
    if stored is None:
        return spark.createDataFrame([], MESSAGE_RIDES_DDL)
    return (stored if days is None else stored.where(F.col(EVENT_DATE).isin(days))).drop(EVENT_DATE)


def replay_archive(archive: DataFrame, table_path: str) -> None:
    """Take all messages of an archived log into the table, in one batch."""
    ride_per_message_sink(table_path)(archive, 0)


def follow_live_log(spark: SparkSession, log: str, table_path: str, checkpoint: str, files_per_batch: int | None = None, max_batches: int | None = None) -> None:
    """Stream the live log into the same table until it is idle; a restart goes on from ``checkpoint``."""
    run_stream(spark, read_message_stream(spark, log, files_per_batch), ride_per_message_sink(table_path), checkpoint, max_batches=max_batches)
