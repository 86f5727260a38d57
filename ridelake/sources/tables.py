"""Named trip tables stored as Parquet under one root folder: ``{root}/{name}.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.session import ensure_utc

YELLOW = "yellow_trips"
GREEN = "green_trips"
FHV = "fhv_trips"
ZONES = "taxi_zones"
PAYMENTS = "payment_types"
MESSAGES = "ride_messages"
API_PAGES = "api_ride_pages"

# Declared columns of each table, in file order. Reading with a declared schema
# skips the schema-inference job; a column that a file lacks reads as NULL.
TABLE_SCHEMAS = {
    YELLOW: ("VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
             "passenger_count bigint, trip_distance double, RatecodeID bigint, store_and_fwd_flag string, "
             "PULocationID bigint, DOLocationID bigint, payment_type bigint, fare_amount double, extra double, "
             "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
             "total_amount double, congestion_surcharge double, source_file string"),
    GREEN: ("VendorID bigint, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
            "store_and_fwd_flag string, RatecodeID bigint, PULocationID bigint, DOLocationID bigint, "
            "passenger_count bigint, trip_distance double, fare_amount double, extra double, mta_tax double, "
            "tip_amount double, tolls_amount double, ehail_fee double, improvement_surcharge double, "
            "total_amount double, payment_type bigint, trip_type bigint, congestion_surcharge double, "
            "source_file string"),
    FHV: ("dispatching_base_num string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
          "PUlocationID int, DOlocationID int, sr_flag int, affiliated_base_number string, source_file string"),
    ZONES: "LocationID int, Borough string, Zone string, service_zone string",
    PAYMENTS: "payment_type int, description string",
    MESSAGES: "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary",
    API_PAGES: "page bigint, body string",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, declared: bool = True) -> DataFrame:
    """A table by name; known tables are read with their declared schema."""
    ensure_utc(spark)
    reader = spark.read.schema(TABLE_SCHEMAS[name]) if declared and name in TABLE_SCHEMAS else spark.read
    return reader.parquet(table_path(root, name))


def yellow(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, YELLOW)


def green(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, GREEN)


def fhv(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FHV)


def zones(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ZONES)


def payments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PAYMENTS)


def messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, MESSAGES)


def api_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, API_PAGES)
