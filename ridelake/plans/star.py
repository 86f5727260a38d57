"""The trip star schema: staging, cleaning, the trip fact, dimensions and the revenue mart.

Everything from raw files to the mart is one Catalyst plan unless a layer is
written out. It shuffles twice: once to keep one row per trip key (partially
aggregated before the shuffle) and once for the mart's aggregate. The zone and
payment lookups are broadcast behind a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.casts import MONEY, ansi_enabled, safe_cast, strict_cast, to_money
from ridelake.functions.codes import VENDOR_NAMES, decode_codes
from ridelake.functions.hashing import surrogate_key
from ridelake.functions.time import minutes_between, month_of
from ridelake.operators.aggregates import mean_of
from ridelake.operators.filters import filter_interval
from ridelake.operators.lookups import join_roles, join_with_default
from ridelake.operators.ordering import dedup_first, timestamp_order_key

GREEN_MONEY = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
               "improvement_surcharge", "total_amount"]
YELLOW_MONEY = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                "improvement_surcharge", "total_amount"]
TRIP_KEY = ["vendor_id", "pickup_datetime", "pickup_location_id", "service_type"]
UNKNOWN_ZONE = "Unknown Zone"

# The trip fact's declared contract: 27 columns, names and Spark types, in order.
FACT_CONTRACT = [
    ("trip_id", "string"), ("vendor_id", "int"), ("service_type", "string"),
    ("rate_code_id", "int"), ("pickup_location_id", "int"), ("pickup_borough", "string"),
    ("pickup_zone", "string"), ("dropoff_location_id", "int"), ("dropoff_borough", "string"),
    ("dropoff_zone", "string"), ("pickup_datetime", "timestamp_ntz"),
    ("dropoff_datetime", "timestamp_ntz"), ("store_and_fwd_flag", "string"),
    ("passenger_count", "int"), ("trip_distance", MONEY), ("trip_type", "int"),
    ("trip_duration_minutes", "bigint"), ("fare_amount", MONEY), ("extra", MONEY),
    ("mta_tax", MONEY), ("tip_amount", MONEY), ("tolls_amount", MONEY), ("ehail_fee", MONEY),
    ("improvement_surcharge", MONEY), ("total_amount", MONEY), ("payment_type", "int"),
    ("payment_type_description", "string"),
]


def stage_green(raw: DataFrame, window: tuple | None = None) -> DataFrame:
    """Rename and type raw green trips; drop rows without a vendor.

    Rate code, trip type and payment type use safe casts (NULL when they do not
    fit); the other integer casts are strict and fail the job.
    """
    src = raw.where(F.col("VendorID").isNotNull())
    if window:
        src = filter_interval(src, "lpep_pickup_datetime", *window)
    ansi = ansi_enabled()
    return src.select(
        strict_cast("VendorID", "int", ansi).alias("vendor_id"),
        safe_cast("RatecodeID", "int").alias("rate_code_id"),
        strict_cast("PULocationID", "int", ansi).alias("pickup_location_id"),
        strict_cast("DOLocationID", "int", ansi).alias("dropoff_location_id"),
        F.col("lpep_pickup_datetime").cast("timestamp_ntz").alias("pickup_datetime"),
        F.col("lpep_dropoff_datetime").cast("timestamp_ntz").alias("dropoff_datetime"),
        F.col("store_and_fwd_flag").cast("string").alias("store_and_fwd_flag"),
        strict_cast("passenger_count", "int", ansi).alias("passenger_count"),
        to_money("trip_distance").alias("trip_distance"),
        safe_cast("trip_type", "int").alias("trip_type"),
        *[to_money(c).alias(c) for c in GREEN_MONEY],
        safe_cast("payment_type", "int").alias("payment_type"),
    )


def stage_yellow(raw: DataFrame, window: tuple | None = None) -> DataFrame:
    """Rename and type raw yellow trips with strict casts; drop rows without a vendor."""
    src = raw.where(F.col("VendorID").isNotNull())
    if window:
        src = filter_interval(src, "tpep_pickup_datetime", *window)
    ansi = ansi_enabled()
    return src.select(
        strict_cast("VendorID", "int", ansi).alias("vendor_id"),
        strict_cast("RatecodeID", "int", ansi).alias("rate_code_id"),
        strict_cast("PULocationID", "int", ansi).alias("pickup_location_id"),
        strict_cast("DOLocationID", "int", ansi).alias("dropoff_location_id"),
        F.col("tpep_pickup_datetime").cast("timestamp_ntz").alias("pickup_datetime"),
        F.col("tpep_dropoff_datetime").cast("timestamp_ntz").alias("dropoff_datetime"),
        F.col("store_and_fwd_flag").cast("string").alias("store_and_fwd_flag"),
        strict_cast("passenger_count", "int", ansi).alias("passenger_count"),
        to_money("trip_distance").alias("trip_distance"),
        *[to_money(c).alias(c) for c in YELLOW_MONEY],
        strict_cast("payment_type", "int", ansi).alias("payment_type"),
    )


def stage_fhv(raw: DataFrame, window: tuple | None = None) -> DataFrame:
    """For-hire trips: seven columns; drop rows without a dispatching base."""
    src = raw.where(F.col("dispatching_base_num").isNotNull())
    if window:
        src = filter_interval(src, "pickup_datetime", *window)
    ansi = ansi_enabled()
    return src.select(
        F.col("dispatching_base_num").cast("string"),
        F.col("pickup_datetime").cast("timestamp_ntz"),
        F.col("dropoff_datetime").cast("timestamp_ntz"),
        strict_cast("PUlocationID", "int", ansi).alias("pickup_location_id"),
        strict_cast("DOlocationID", "int", ansi).alias("dropoff_location_id"),
        safe_cast("sr_flag", "int").alias("sr_flag"),
        F.col("affiliated_base_number").cast("string"),
    )


UNION_COLUMNS = ["vendor_id", "rate_code_id", "pickup_location_id", "dropoff_location_id",
                 "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
                 "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax", "tip_amount",
                 "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount",
                 "payment_type", "service_type"]


def union_trips(green_staged: DataFrame, yellow_staged: DataFrame) -> DataFrame:
    """Bag union of both services, tagged; yellow gets trip type 1 and e-hail fee 0."""
    g = green_staged.withColumn("service_type", F.lit("Green"))
    y = yellow_staged.withColumns({
        "trip_type": F.lit(1).cast("int"),
        "ehail_fee": F.lit(0).cast(MONEY),
        "service_type": F.lit("Yellow"),
    })
    return g.select(*UNION_COLUMNS).unionByName(y.select(*UNION_COLUMNS))


CLEAN_COLUMNS = ["trip_id", "vendor_id", "service_type", "rate_code_id", "pickup_location_id",
                 "dropoff_location_id", "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag",
                 "passenger_count", "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax",
                 "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount",
                 "payment_type", "payment_type_description"]


def with_trip_id(trips: DataFrame) -> DataFrame:
    return trips.withColumn("trip_id", surrogate_key(TRIP_KEY))


def clean_trips(unioned: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per trip key (earliest dropoff, NULL last), a trip id and the payment name."""
    first = dedup_first(unioned, TRIP_KEY, timestamp_order_key("dropoff_datetime"))
    named = join_with_default(with_trip_id(first), payments, key="payment_type", dim_key="payment_type",
                              label="description", null_key=0, default="Unknown",
                              out="payment_type_description")
    return named.select(*CLEAN_COLUMNS)


def dim_zones(zones: DataFrame) -> DataFrame:
    """The zone lookup as a dimension; values unchanged."""
    return zones.select(
        F.col("LocationID").cast("int").alias("location_id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        F.col("service_zone").alias("service_zone"),
    )


def fact_trips(cleaned: DataFrame, zones_dim: DataFrame) -> DataFrame:
    """Cleaned trips with both zones (left joins, none dropped) and duration: 27 columns."""
    joined = join_roles(cleaned, zones_dim, "location_id",
                        {"pickup_location_id": "pickup", "dropoff_location_id": "dropoff"},
                        ["borough", "zone"], how="left")
    with_duration = joined.withColumn(
        "trip_duration_minutes", minutes_between("pickup_datetime", "dropoff_datetime"))
    return with_duration.select(*[F.col(n).cast(t).alias(n) for n, t in FACT_CONTRACT])


def dim_vendors(fact: DataFrame) -> DataFrame:
    """Vendor codes present in the fact, with their names where one is known."""
    return (fact.select("vendor_id").distinct()
            .withColumn("vendor_name", decode_codes("vendor_id", VENDOR_NAMES).cast("string")))


MART_SUMS = {
    "revenue_monthly_fare": "fare_amount",
    "revenue_monthly_extra": "extra",
    "revenue_monthly_mta_tax": "mta_tax",
    "revenue_monthly_tip_amount": "tip_amount",
    "revenue_monthly_tolls_amount": "tolls_amount",
    "revenue_monthly_ehail_fee": "ehail_fee",
    "revenue_monthly_improvement_surcharge": "improvement_surcharge",
    "revenue_monthly_total_amount": "total_amount",
}


def monthly_zone_revenue(fact: DataFrame) -> DataFrame:
    """Per pickup zone name, month and service: exact sums, trip count and means.

    Sums stay NULL over only NULLs; zones sharing a name form one group.
    """
    keyed = fact.select(
        F.coalesce(F.col("pickup_zone"), F.lit(UNKNOWN_ZONE)).alias("pickup_zone"),
        month_of("pickup_datetime").alias("revenue_month"),
        "service_type", "passenger_count", "trip_distance", *MART_SUMS.values(),
    )
    return keyed.groupBy("pickup_zone", "revenue_month", "service_type").agg(
        *[F.sum(src).cast("decimal(28,3)").alias(name) for name, src in MART_SUMS.items()],
        F.count(F.lit(1)).alias("total_monthly_trips"),
        mean_of("passenger_count").alias("avg_monthly_passenger_count"),
        mean_of(F.col("trip_distance").cast("double")).alias("avg_monthly_trip_distance"),
    )


def build_fact(green_raw: DataFrame, yellow_raw: DataFrame, payments: DataFrame,
               zones: DataFrame, window: tuple | None = None) -> DataFrame:
    """Raw trips to the 27-column fact in one plan."""
    unioned = union_trips(stage_green(green_raw, window), stage_yellow(yellow_raw, window))
    return fact_trips(clean_trips(unioned, payments), dim_zones(zones))
