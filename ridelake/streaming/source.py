"""Stream sources for ride messages.

In production the messages come from a Kafka topic (``format('kafka')``), whose
records already have the message shape. Where no broker is available, a stored
message log is streamed file by file, with the seen-file log in the checkpoint
playing the part of committed offsets. A log can be cut into segments in append
order, where a job needs several batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.session import ensure_utc
from ridelake.streaming.messages import MESSAGE_SCHEMA


def spool_message_log(messages: DataFrame, log_dir: str, segments: int = 4) -> list[str]:
    """Write messages as ``segments`` Parquet segments in broker append order.

    Segment boundaries are approximate quantiles of the append time (one pass),
    and each segment is written by its own job so file times follow append
    order. Returns the segment folders.
    """
    ordered = messages.select(*[F.col(f.name).cast(f.dataType) for f in MESSAGE_SCHEMA.fields])
    epoch = F.unix_micros(F.col("timestamp"))
    bounds = []
    if segments > 1:
        qs = [i / segments for i in range(1, segments)]
        bounds = ordered.select(epoch.alias("e")).approxQuantile("e", qs, 0.001)
    edges = [None] + sorted(set(bounds)) + [None]
    paths = []
    for i in range(len(edges) - 1):
        lo, hi = edges[i], edges[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (epoch >= F.lit(int(lo)))
        if hi is not None:
            cond = cond & (epoch < F.lit(int(hi)))
        path = f"{log_dir}/segment-{i:05d}"
        ordered.where(cond).write.mode("overwrite").parquet(path)
        paths.append(path)
    return paths


def read_message_stream(spark: SparkSession, log_dir: str | None = None, files_per_batch: int | None = None,
                        kafka_options: dict | None = None) -> DataFrame:
    """A streaming DataFrame of messages: from Kafka when options are given, else from the files that ``log_dir`` names.

    With Kafka, ``startingOffsets`` (earliest or latest) applies to the first run
    only; a restart resumes from the offsets in its checkpoint.

    Unless ``files_per_batch`` is given, all waiting files form one batch, which Spark spreads over its
    tasks. Late trips fall on days long stored, so many small batches would each work through the same
    stored days again.
    """
    ensure_utc(spark)
    if kafka_options:
        reader = spark.readStream.format("kafka")
        for k, v in kafka_options.items():
            reader = reader.option(k, v)
        return reader.load().select(*[F.col(f.name) for f in MESSAGE_SCHEMA.fields])
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(log_dir)


def with_event_time(df: DataFrame, col: str, delay: str = "5 seconds", parse=None) -> DataFrame:
    """Add ``event_time`` (an instant, UTC) from ``col`` and declare a watermark ``delay`` behind
    the largest event time seen. ``parse`` turns the column into a timestamp (default: cast)."""
    t = parse(F.col(col)) if parse else F.col(col).cast("timestamp")
    return df.withColumn("event_time", t.cast("timestamp")).withWatermark("event_time", delay)
