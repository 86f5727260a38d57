"""Loads into the stored trip fact: newer trips, a late file, a new column, and what a load misses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.functions.time import month_of
from ridelake.operators.filters import _ts
from ridelake.operators.lookups import checked_broadcast, join_roles
from ridelake.operators.sizing import tasks_for
from ridelake.plans import star, star_sql
from ridelake.plans.loads import star_fact
from ridelake.plans.star_schema import load_newer, months_of, rebuild_months
from ridelake.session import run_dir
from ridelake.sinks.monthly import MonthlyTable
from ridelake.sinks.tables import ensure_database
from ridelake.sources import tables as T

FACT_COLUMNS = [c for c, _ in star.FACT_CONTRACT]


def new_table(spark: SparkSession, purpose: str, ts: str = "pickup_datetime") -> MonthlyTable:
    """A table of this run's own, not stored yet."""
    base = run_dir(spark, purpose)
    ensure_database(spark, "trip_runs", f"{run_dir(spark, 'trip_runs')}/trip_runs.db")
    return MonthlyTable(spark, f"trip_runs.{purpose}_{base[-12:]}", f"{base}/{purpose}", ts)


def trip_fact_incremental_job(spark: SparkSession, root: str, first_cut: str = "2024-07-01") -> DataFrame:
    """First run on trips before ``first_cut``, second run on the trips after the fact's latest; returns the fact.

    The pickup is part of a trip's key, so the filter on it reaches the scan of the raw trips and never splits copies of a trip.
    """
    fact, trips = new_table(spark, "trip_fact_incremental"), star_fact(spark, root)
    load_newer(fact, trips.where(F.col("pickup_datetime") < _ts(first_cut)))
    load_newer(fact, trips)
    return fact.read().select(*FACT_COLUMNS)


def trip_fact_new_column_job(spark: SparkSession, root: str, cuts: tuple[str, str] = ("2024-01-01", "2024-07-01")) -> DataFrame:
    """Three loads, the later two with the pickup's service zone, which trips of the first load never get."""
    fact, trips = new_table(spark, "trip_fact_new_column"), star_fact(spark, root)
    zoned = join_roles(trips, star.dim_zones(T.zones(spark, root)), "location_id", {"pickup_location_id": "pickup"}, ["service_zone"])
    load_newer(fact, trips.where(F.col("pickup_datetime") < _ts(cuts[0])))
    load_newer(fact, zoned.where(F.col("pickup_datetime") < _ts(cuts[1])))
    load_newer(fact, zoned)
    return fact.read().select(*FACT_COLUMNS, "pickup_service_zone")


def touched_months(green: DataFrame, yellow: DataFrame) -> list:
    """Pickup months of the trips that have a vendor, whatever month their file is named after."""
    trips = (green.where("VendorID IS NOT NULL").select(F.col("lpep_pickup_datetime").alias("pickup"))
             .unionByName(yellow.where("VendorID IS NOT NULL").select(F.col("tpep_pickup_datetime").alias("pickup"))))
    return months_of(trips, "pickup")


def refresh_fact(spark: SparkSession, fact: MonthlyTable, root: str, file: str) -> list:
    """Bring the stored fact up to date with one arrived or corrected file; returns the months made anew."""
    months = touched_months(T.green(spark, root).where(F.col("source_file") == file), T.yellow(spark, root).where(F.col("source_file") == file))
    rebuild_months(fact, lambda test: star_fact(spark, root, test), months)
    return months


def fact_partition_refresh_job(spark: SparkSession, root: str, late_file: str = "yellow_tripdata_2024-03.csv") -> DataFrame:
    """The fact stored before ``late_file`` arrived, then refreshed in the months that the file touches."""
    others = F.col("source_file") != late_file
    fact = new_table(spark, "fact_refresh")
    fact.create(star.build_fact(T.green(spark, root).where(others), T.yellow(spark, root).where(others), T.payments(spark, root), T.zones(spark, root)))
    refresh_fact(spark, fact, root, late_file)
    return fact.read().select(*FACT_COLUMNS)


def incremental_load_gap(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Trips per service and pickup month that month-by-month loads of newer trips take in, and those they never do.

    A load takes every pickup later than all before it, so the fact's latest pickup before a month's
    load is the largest of the earlier months' files. That running maximum has one row per file month
    and is joined to the trips; no load is run. Few trips repeat, so their rows are brought together before
    they are grouped; grouping within each file first would hold nearly all of a file's trips in memory.
    """
    def trips(raw, service, pickup):
        return raw.where("VendorID IS NOT NULL").select(
            "VendorID", F.col(pickup).alias("pickup"), F.col("PULocationID").alias("location"), F.lit(service).alias("service_type"),
            F.regexp_extract("source_file", r"(\d{4}-\d{2})", 1).alias("file_month"))

    rows = trips(green, "Green", "lpep_pickup_datetime").unionByName(trips(yellow, "Yellow", "tpep_pickup_datetime"))
    earlier = Window.orderBy("file_month").rowsBetween(Window.unboundedPreceding, -1)
    latest = rows.groupBy("file_month").agg(F.max("pickup").alias("last")).select("file_month", F.max("last").over(earlier).alias("latest"))
    taken = F.col("latest").isNull() | (F.col("pickup") > F.col("latest"))
    key = ["VendorID", "pickup", "location", "service_type"]
    found = (rows.join(checked_broadcast(latest), "file_month").select(*key, taken.alias("taken"))
             .repartition(tasks_for(rows), *key).groupBy(*key).agg(F.max("taken").alias("loaded")))
    return (found.groupBy("service_type", month_of("pickup").alias("pickup_month"))
            .agg(F.count(F.lit(1)).alias("full_trips"), F.count_if("loaded").alias("loaded_trips"), F.count_if(~F.col("loaded")).alias("missed_trips")))


def incremental_load_gap_job(spark: SparkSession, root: str) -> DataFrame:
    return incremental_load_gap(T.green(spark, root), T.yellow(spark, root))


# Trips that month-by-month loads of newer trips take in, against all trips.
INCREMENTAL_LOAD_GAP_SQL = """
WITH r AS (
  SELECT VendorID AS v, lpep_pickup_datetime AS p, PULocationID AS l, 'Green' AS s, regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) AS m
  FROM green_trips WHERE VendorID IS NOT NULL
  UNION ALL
  SELECT VendorID, tpep_pickup_datetime, PULocationID, 'Yellow', regexp_extract(source_file, '(\\d{4}-\\d{2})', 1)
  FROM yellow_trips WHERE VendorID IS NOT NULL
), k AS (
  SELECT v, p, l, s, bool_or(coalesce(p > (SELECT max(e.p) FROM r e WHERE e.m < r.m), true)) AS loaded FROM r GROUP BY ALL
)
SELECT s AS service_type, CAST(date_trunc('month', p) AS DATE) AS pickup_month, count(*) AS full_trips,
       count(*) FILTER (WHERE loaded) AS loaded_trips, count(*) FILTER (WHERE NOT loaded) AS missed_trips
FROM k GROUP BY 1, 2
"""

# The fact with the pickup's service zone, which trips loaded before 2024 lack.
TRIP_FACT_NEW_COLUMN_SQL = f"""
SELECT f.*, CASE WHEN f.pickup_datetime >= TIMESTAMP '2024-01-01' THEN z.service_zone END AS pickup_service_zone
FROM ({star_sql.TRIP_FACT_SQL}) f LEFT JOIN taxi_zones z ON f.pickup_location_id = z.LocationID
"""
