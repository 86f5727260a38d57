"""Analytical questions over raw trip tables.

Every parameter the questions were asked with is an argument with that value as
its default. Date and month filters are written as ranges on the raw timestamp
so Parquet row-group statistics can skip data; each answer is a small aggregate
or a top-k, planned without a global sort.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.time import hours_between, month_of
from ridelake.operators.filters import filter_between, filter_days, filter_interval, filter_like
from ridelake.operators.lookups import checked_broadcast
from ridelake.operators.ordering import union_all
from ridelake.operators.percentiles import exact_percentiles
from ridelake.plans import star
from ridelake.sources import tables as T


def _month_bounds(year: int, month: int) -> tuple[dt.datetime, dt.datetime]:
    start = dt.datetime(year, month, 1)
    end = dt.datetime(year + (month == 12), month % 12 + 1, 1)
    return start, end


def short_trip_count(trips: DataFrame, year: int = 2024, month: int = 3, max_miles: float = 1.0,
                     ts: str = "lpep_pickup_datetime") -> DataFrame:
    """Trips picked up in a month with a distance of at most ``max_miles``."""
    start, end = _month_bounds(year, month)
    sel = filter_interval(trips, ts, start, end).where(F.col("trip_distance") <= max_miles)
    return sel.agg(F.count(F.lit(1)).alias("trip_count"))


def longest_trip_day(trips: DataFrame, below: float = 100.0,
                     ts: str = "lpep_pickup_datetime") -> DataFrame:
    """The pickup day whose longest trip under ``below`` miles is the longest; ties to the earliest day."""
    per_day = (trips.where(F.col("trip_distance") < below)
               .groupBy(F.to_date(ts).alias("pickup_day"))
               .agg(F.max("trip_distance").alias("max_distance")))
    return per_day.orderBy(F.col("max_distance").desc(), F.col("pickup_day").asc()).limit(1)


def top_pickup_zone_on_day(trips: DataFrame, zones: DataFrame, day="2024-03-18",
                           ts: str = "lpep_pickup_datetime") -> DataFrame:
    """Zone name with the largest total amount on a day (inner join to zones)."""
    z = checked_broadcast(zones.select(F.col("LocationID").alias("__id"), F.col("Zone").alias("zone")))
    sel = filter_days(trips, ts, day, day)
    joined = sel.join(z, sel["PULocationID"] == z["__id"], "inner")
    sums = joined.groupBy("zone").agg(F.sum("total_amount").alias("total_amount_sum"))
    return sums.orderBy(F.col("total_amount_sum").desc(), F.col("zone").asc_nulls_last()).limit(1)


def zone_id_of(zones: DataFrame, location_id: int) -> str | None:
    """The zone name of one location id (a single-row lookup)."""
    row = zones.where(F.col("LocationID") == location_id).select("Zone").first()
    return row[0] if row else None


def largest_tip_dropoff_zone(trips: DataFrame, zones: DataFrame, pickup_zone: str) -> DataFrame:
    """Dropoff zone of the largest tip among trips from every location named ``pickup_zone``."""
    pu = checked_broadcast(zones.select(F.col("LocationID").alias("__pu"), F.col("Zone").alias("__pu_zone")))
    do = checked_broadcast(zones.select(F.col("LocationID").alias("__do"), F.col("Zone").alias("dropoff_zone")))
    j = (trips.join(pu, trips["PULocationID"] == pu["__pu"], "inner")
         .where(F.col("__pu_zone") == pickup_zone)
         .join(do, F.col("DOLocationID") == do["__do"], "inner")
         .where(F.col("tip_amount").isNotNull()))
    return (j.select("dropoff_zone", "tip_amount")
            .orderBy(F.col("tip_amount").desc(), F.col("dropoff_zone").asc_nulls_last()).limit(1))


def rows_per_file(trips: DataFrame, pattern: str | None = "yellow_tripdata_2024%",
                  file_col: str = "source_file") -> DataFrame:
    """Rows per source file, optionally only files whose name matches a LIKE pattern."""
    sel = filter_like(trips, file_col, pattern) if pattern else trips
    return sel.groupBy(F.col(file_col).alias("filename")).agg(F.count(F.lit(1)).alias("row_count"))


def vendors_in_period(trips: DataFrame, lo="2024-03-01 00:00:00", hi="2024-03-15 00:00:00",
                      ts: str = "tpep_pickup_datetime", partition_col: str | None = None) -> DataFrame:
    """Distinct vendors with ``lo <= ts <= hi``; NULL vendor is one value."""
    return filter_between(trips, ts, lo, hi, partition_col).select("VendorID").distinct()


def vendor_trip_count(trips: DataFrame, vendor: int = 1, first="2024-06-01", last="2024-06-30",
                      ts: str = "tpep_pickup_datetime", partition_col: str | None = None) -> DataFrame:
    """One vendor's trips picked up on whole days from ``first`` to ``last``."""
    sel = filter_days(trips, ts, first, last, partition_col).where(F.col("VendorID") == vendor)
    return sel.agg(F.count(F.lit(1)).alias("trip_count"))


def most_common_bases(fhv: DataFrame, k: int = 3) -> list[str]:
    """The ``k`` most frequent dispatching bases (a small top-k brought to the driver)."""
    top = (fhv.where(F.col("dispatching_base_num").isNotNull())
           .groupBy("dispatching_base_num").count()
           .orderBy(F.col("count").desc(), F.col("dispatching_base_num").asc()).limit(k))
    return [r[0] for r in top.collect()]


def base_trip_count(fhv: DataFrame, bases: Sequence[str], first="2024-01-01",
                    last="2024-03-31") -> DataFrame:
    """For-hire trips of the listed bases (exact text) by dropoff date range."""
    sel = filter_days(fhv, "dropoff_datetime", first, last).where(
        F.col("dispatching_base_num").isin(list(bases)))
    return sel.agg(F.count(F.lit(1)).alias("trip_count"))


def zero_fare_count(trips: DataFrame) -> DataFrame:
    """Trips whose fare is exactly zero (negative zero included)."""
    return trips.where(F.col("fare_amount") == 0.0).agg(F.count(F.lit(1)).alias("trip_count"))


def distinct_pickup_locations(trips: DataFrame) -> DataFrame:
    """Exact number of distinct non-NULL pickup locations."""
    return (trips.select("PULocationID").where(F.col("PULocationID").isNotNull()).distinct()
            .agg(F.count(F.lit(1)).alias("location_count")))


def fhv_trip_count_year(staged_fhv: DataFrame, year: int = 2024) -> DataFrame:
    """Staged for-hire trips picked up in ``year``."""
    sel = filter_interval(staged_fhv, "pickup_datetime", dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1))
    return sel.agg(F.count(F.lit(1)).alias("trip_count"))


def trips_on_day(trips: DataFrame, day="2024-11-15", ts: str = "tpep_pickup_datetime") -> DataFrame:
    return filter_days(trips, ts, day, day).agg(F.count(F.lit(1)).alias("trip_count"))


def longest_trip_hours(trips: DataFrame, file: str = "yellow_tripdata_2024-11.csv",
                       start: str = "tpep_pickup_datetime", end: str = "tpep_dropoff_datetime",
                       file_col: str = "source_file") -> DataFrame:
    """Longest duration in hours within one file, rounded half up to one place."""
    sel = trips.where(F.col(file_col) == file)
    return sel.agg(F.round(F.max(hours_between(start, end)), 1).alias("longest_hours"))


def least_used_pickup_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Zone name with the fewest pickups; unmatched ids and NULL names form one NULL group.

    Counts are first taken per location id (a partial aggregate on the large
    side), then joined to the 265-row lookup and regrouped by name.
    """
    per_id = trips.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("n"))
    z = checked_broadcast(zones.select(F.col("LocationID").alias("__id"), F.col("Zone").alias("zone")))
    named = per_id.join(z, per_id["PULocationID"] == z["__id"], "left")
    counts = named.groupBy("zone").agg(F.sum("n").cast("bigint").alias("trip_count"))
    return counts.orderBy(F.col("trip_count").asc(), F.col("zone").asc_nulls_last()).limit(1)


# Jobs over a folder of tables.

def short_trip_count_job(spark: SparkSession, root: str) -> DataFrame:
    return short_trip_count(T.green(spark, root))


def longest_trip_day_job(spark: SparkSession, root: str) -> DataFrame:
    return longest_trip_day(T.green(spark, root))


def top_pickup_zone_on_day_job(spark: SparkSession, root: str) -> DataFrame:
    return top_pickup_zone_on_day(T.green(spark, root), T.zones(spark, root))


def largest_tip_dropoff_zone_job(spark: SparkSession, root: str, location_id: int = 75) -> DataFrame:
    zones = T.zones(spark, root)
    return largest_tip_dropoff_zone(T.green(spark, root), zones, zone_id_of(zones, location_id))


def rows_per_file_job(spark: SparkSession, root: str) -> DataFrame:
    return rows_per_file(T.yellow(spark, root))


def vendors_in_period_job(spark: SparkSession, root: str) -> DataFrame:
    return vendors_in_period(T.yellow(spark, root))


def vendor_trip_count_job(spark: SparkSession, root: str) -> DataFrame:
    return vendor_trip_count(T.yellow(spark, root))


def base_trip_count_job(spark: SparkSession, root: str) -> DataFrame:
    fhv = T.fhv(spark, root)
    return base_trip_count(fhv, most_common_bases(fhv, 3))


def zero_fare_count_job(spark: SparkSession, root: str) -> DataFrame:
    return zero_fare_count(T.yellow(spark, root))


def distinct_pickup_locations_job(spark: SparkSession, root: str) -> DataFrame:
    return distinct_pickup_locations(T.yellow(spark, root))


def fhv_trip_count_year_job(spark: SparkSession, root: str) -> DataFrame:
    return fhv_trip_count_year(star.stage_fhv(T.fhv(spark, root)))


def trips_on_day_job(spark: SparkSession, root: str) -> DataFrame:
    return trips_on_day(T.yellow(spark, root))


def longest_trip_hours_job(spark: SparkSession, root: str) -> DataFrame:
    return longest_trip_hours(T.yellow(spark, root))


def least_used_pickup_zone_job(spark: SparkSession, root: str) -> DataFrame:
    return least_used_pickup_zone(T.yellow(spark, root), T.zones(spark, root))


def fhv_base_monthly_counts(staged_fhv: DataFrame) -> DataFrame:
    """For-hire trips per base (trimmed, upper-cased) and pickup month.

    Partial aggregation before the shuffle keeps a base with a large share of
    the trips from concentrating rows in one task.
    """
    return (staged_fhv.groupBy(
        F.upper(F.trim(F.col("dispatching_base_num"))).alias("base"),
        F.trunc(F.to_date("pickup_datetime"), "month").alias("pickup_month"))
        .agg(F.count(F.lit(1)).alias("trips"),
             F.count_if(F.col("sr_flag") == 1).alias("shared_rides")))


def fhv_base_monthly_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return fhv_base_monthly_counts(star.stage_fhv(T.fhv(spark, root)))


def base_affiliation_mismatch(trips: DataFrame) -> DataFrame:
    """For-hire trips whose affiliated base is not the dispatching one, per dispatching base and pickup month.

    Bases are compared without outer spaces and in upper case; a missing base is no mismatch.
    """
    base, affiliated = (F.upper(F.trim(c)) for c in ("dispatching_base_num", "affiliated_base_number"))
    return (trips.where(base != affiliated).groupBy(base.alias("base"), month_of("pickup_datetime").alias("pickup_month"))
            .agg(F.count(F.lit(1)).alias("mismatched_trips")))


def base_affiliation_mismatch_job(spark: SparkSession, root: str) -> DataFrame:
    return base_affiliation_mismatch(T.fhv(spark, root))


def zone_travel_times(yellow: DataFrame, green: DataFrame, fhv: DataFrame) -> DataFrame:
    """Trips, exact median and 90th percentile of travel time in minutes for each pair of zones, over all services."""
    def times(trips, pickup, dropoff, start, end):
        micros = F.unix_micros(F.col(dropoff).cast("timestamp")) - F.unix_micros(F.col(pickup).cast("timestamp"))
        return trips.select(F.col(start).cast("int").alias("pickup_location_id"), F.col(end).cast("int").alias("dropoff_location_id"),
                            (micros / 60e6).alias("minutes")).where("pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL AND minutes >= 0")

    rows = union_all([times(yellow, "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID"),
                      times(green, "lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID", "DOLocationID"),
                      times(fhv, "pickup_datetime", "dropoff_datetime", "PUlocationID", "DOlocationID")])
    found = exact_percentiles(rows, ["pickup_location_id", "dropoff_location_id"], "minutes", [0.5, 0.9])
    return found.select("pickup_location_id", "dropoff_location_id", F.col("n").alias("trips"),
                        F.get("percentiles", F.lit(0)).alias("median_minutes"), F.get("percentiles", F.lit(1)).alias("p90_minutes"))


def zone_travel_times_job(spark: SparkSession, root: str) -> DataFrame:
    return zone_travel_times(T.yellow(spark, root), T.green(spark, root), T.fhv(spark, root))
