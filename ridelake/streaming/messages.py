"""Ride messages: JSON encoding for publishing, and decoding with a reason for every reject.

Messages have the broker record shape: topic, partition, offset, timestamp
(append time), key, value (UTF-8 JSON bytes).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

from ridelake.functions.time import TEXT_TIME_FORMAT, parse_epoch_or_text, parse_timestamp

GREEN_TOPIC = "green-rides"
EPOCH_TOPIC = "rides-epoch"

MESSAGE_SCHEMA = StructType([
    StructField("topic", StringType()), StructField("partition", IntegerType()),
    StructField("offset", LongType()), StructField("timestamp", TimestampType()),
    StructField("key", BinaryType()), StructField("value", BinaryType()),
])

# Fields of the two kinds of ride messages. Producers send numbers as numbers or as text, so
# every field is read as text and cast afterwards.
GREEN_RIDE_JSON = ("lpep_pickup_datetime string, lpep_dropoff_datetime string, PULocationID string, DOLocationID string, "
                   "passenger_count string, trip_distance string, tip_amount string, total_amount string")
EPOCH_RIDE_JSON = "PULocationID string, DOLocationID string, trip_distance string, total_amount string, tpep_pickup_datetime string"

JSON_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}

# Columns of the consumed-ride table and of the quarantine table.
RIDES_TABLE_DDL = ("lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, PULocationID int, "
                   "DOLocationID int, passenger_count int, trip_distance double, tip_amount double, "
                   "total_amount double")
REJECTS_DDL = "partition int, offset bigint, value string, reason string"

RIDE_COLUMNS = ["lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID", "DOLocationID",
                "passenger_count", "trip_distance", "tip_amount", "total_amount"]


def _parsed(df: DataFrame, schema: str) -> DataFrame:
    """Adds the text, its fields, and whether it is one valid JSON value and nothing else.

    The JSON reader stops at the end of a value; inside brackets it must read on, so
    trailing text shows.
    """
    text = F.col("value").cast("string")
    alone = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", JSON_OPTIONS)
    return (df.withColumn("__text", text).withColumn("__j", F.from_json(text, schema, JSON_OPTIONS))
            .withColumn("__valid", F.coalesce(F.size(alone) == 1, F.lit(False))))


def _number(c: Column) -> Column:
    return c.try_cast("double")


def _whole(c: Column) -> Column:
    """A whole number; NULL for NaN and beyond the range of int."""
    return _number(c).try_cast("int")


def _zero_if_missing(c: Column) -> Column:
    return F.coalesce(F.nanvl(c, F.lit(0.0)), F.lit(0.0))


def decode_green_rides(messages: DataFrame) -> DataFrame:
    """Green ride messages with their decoded fields, an event time and a reject reason.

    ``reason`` is NULL for a decodable message, 'malformed_json' when the value
    does not parse (a bare NaN counts as a number), else 'bad_timestamp' when
    the pickup is absent or not exactly 'yyyy-MM-dd HH:mm:ss'. ``event_time`` is
    the pickup read as UTC. Works on batch and streaming DataFrames.
    """
    p = _parsed(messages.where(F.col("topic") == GREEN_TOPIC), GREEN_RIDE_JSON)
    j = F.col("__j")
    pickup_text = j["lpep_pickup_datetime"]
    pickup = parse_timestamp(pickup_text)
    reason = (F.when(~F.col("__valid"), F.lit("malformed_json"))
              .when(pickup.isNull(), F.lit("bad_timestamp")))
    return p.select(
        "partition", "offset", "timestamp", F.col("__text").alias("value_text"), reason.alias("reason"),
        pickup.alias("lpep_pickup_datetime"),
        parse_timestamp(j["lpep_dropoff_datetime"], exact=False).alias("lpep_dropoff_datetime"),
        _whole(j["PULocationID"]).alias("PULocationID"),
        _whole(j["DOLocationID"]).alias("DOLocationID"),
        _zero_if_missing(_number(j["passenger_count"])).try_cast("int").alias("passenger_count"),
        _number(j["trip_distance"]).alias("trip_distance"),
        _number(j["tip_amount"]).alias("tip_amount"),
        _number(j["total_amount"]).alias("total_amount"),
        pickup.cast("timestamp").alias("event_time"),
    )


def decodable(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNull())


def rides_table_rows(decoded: DataFrame) -> DataFrame:
    """The consumed-ride table's columns, for decodable messages only."""
    return decodable(decoded).select(*RIDE_COLUMNS)


def rejected(decoded: DataFrame) -> DataFrame:
    """Undecodable messages with the text as sent and the reason."""
    return (decoded.where(F.col("reason").isNotNull())
            .select("partition", "offset", F.col("value_text").alias("value"), "reason"))


def decode_epoch_rides(messages: DataFrame) -> DataFrame:
    """Epoch-stamped ride messages that parse, with their event time (NULL if neither form works)."""
    p = _parsed(messages.where(F.col("topic") == EPOCH_TOPIC), EPOCH_RIDE_JSON)
    j = F.col("__j")
    return p.where("__valid").select(
        "partition", "offset",
        _whole(j["PULocationID"]).alias("PULocationID"),
        _whole(j["DOLocationID"]).alias("DOLocationID"),
        _number(j["trip_distance"]).alias("trip_distance"),
        _number(j["total_amount"]).alias("total_amount"),
        parse_epoch_or_text(j["tpep_pickup_datetime"]).alias("event_time"),
    )


UNIFIED_RIDES_DDL = "topic string, pickup_datetime timestamp_ntz, PULocationID int, DOLocationID int, trip_distance double, total_amount double"


def decode_all_rides(messages: DataFrame) -> DataFrame:
    """Rides of both topics in one form, with ``ride``, a hash that messages of one ride share.

    Messages that are not valid JSON or have no readable pickup are left out.
    """
    p = _parsed(messages.where(F.col("topic").isin(GREEN_TOPIC, EPOCH_TOPIC)), f"lpep_pickup_datetime string, {EPOCH_RIDE_JSON}")
    j = F.col("__j")
    pickup = (F.when(F.col("topic") == GREEN_TOPIC, parse_timestamp(j["lpep_pickup_datetime"]))
              .otherwise(parse_epoch_or_text(j["tpep_pickup_datetime"]).cast("timestamp_ntz")))
    return p.where("__valid").select(
        "topic", pickup.alias("pickup_datetime"), *[_whole(j[c]).alias(c) for c in ("PULocationID", "DOLocationID")],
        *[_number(j[c]).alias(c) for c in ("trip_distance", "total_amount")],
        F.sha2(F.concat("topic", F.lit("\n"), "value"), 256).alias("ride")).where(F.col("pickup_datetime").isNotNull())


# Publishing -------------------------------------------------------------------------------

def fill_ride_defaults(trips: DataFrame) -> DataFrame:
    """Eight message fields from green trips: NULL or NaN numbers become 0, integers are
    truncated toward zero, times become 'yyyy-MM-dd HH:mm:ss' text."""
    def as_int(c: str) -> Column:
        return F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)).cast("int")

    def as_num(c: str) -> Column:
        return _zero_if_missing(F.col(c).cast("double"))

    return trips.select(
        F.date_format("lpep_pickup_datetime", TEXT_TIME_FORMAT).alias("lpep_pickup_datetime"),
        F.date_format("lpep_dropoff_datetime", TEXT_TIME_FORMAT).alias("lpep_dropoff_datetime"),
        as_int("PULocationID").alias("PULocationID"),
        as_int("DOLocationID").alias("DOLocationID"),
        as_int("passenger_count").alias("passenger_count"),
        as_num("trip_distance").alias("trip_distance"),
        as_num("tip_amount").alias("tip_amount"),
        as_num("total_amount").alias("total_amount"),
    )


def encode_json(df: DataFrame) -> DataFrame:
    """Each row as an unkeyed message: key NULL, value the row's UTF-8 JSON."""
    return df.select(F.lit(None).cast("binary").alias("key"),
                     F.to_json(F.struct(*df.columns)).cast("binary").alias("value"))


PUBLISHED_RIDE_JSON = StructType([
    StructField("lpep_pickup_datetime", StringType()), StructField("lpep_dropoff_datetime", StringType()),
    StructField("PULocationID", IntegerType()), StructField("DOLocationID", IntegerType()),
    StructField("passenger_count", IntegerType()), StructField("trip_distance", DoubleType()),
    StructField("tip_amount", DoubleType()), StructField("total_amount", DoubleType()),
])


def decode_json(messages: DataFrame, schema: StructType = PUBLISHED_RIDE_JSON) -> DataFrame:
    """Message values (JSON bytes) to typed columns."""
    return messages.select(F.from_json(F.col("value").cast("string"), schema).alias("m")).select("m.*")

