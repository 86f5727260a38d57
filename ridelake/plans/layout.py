"""Table layout jobs: external, native, day-partitioned and clustered copies of the trips,
and the questions whose answers must be the same on every layout.

A day-partitioned table lets a filter on the pickup day skip whole folders;
sorting by vendor inside each day gives tight row-group statistics, so a
vendor filter also skips row groups within the chosen days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.plans import analytics
from ridelake.plans.store import TripStore
from ridelake.quality.loads import describe_table, file_stats, partition_stats, validate_load, \
    write_with_metrics, check_freshness
from ridelake.session import run_dir
from ridelake.sinks.tables import ensure_database, materialize_table, save_catalog_table, write_repartitioned
from ridelake.sources import tables as T

PICKUP = "tpep_pickup_datetime"
DAY = "pickup_date"


def build_layouts(spark: SparkSession, source_path: str, database: str, location: str) -> dict[str, str]:
    """Create the namespace and the four tables; returns {layout: table name}."""
    ensure_database(spark, database, location)
    names = {k: f"{database}.yellow_{k}" for k in ["external", "native", "partitioned", "partitioned_clustered"]}
    spark.sql(f"DROP TABLE IF EXISTS {names['external']}")
    spark.catalog.createTable(names["external"], path=source_path, source="parquet")
    src = spark.table(names["external"])
    save_catalog_table(src, names["native"])
    dated = src.withColumn(DAY, F.to_date(PICKUP))
    save_catalog_table(dated, names["partitioned"], partition_by=[DAY])
    save_catalog_table(dated, names["partitioned_clustered"], partition_by=[DAY], sort_by=["VendorID"])
    return names


def warehouse_layout_job(spark: SparkSession, root: str, database: str = "trips_layout") -> DataFrame:
    """Row counts of the external, native, partitioned and clustered tables."""
    base = run_dir(spark, "warehouse_layout")
    names = build_layouts(spark, T.table_path(root, T.YELLOW), database, f"{base}/{database}.db")
    parts = [spark.table(n).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(k).alias("table_name"), "row_count") for k, n in names.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def yellow_by_day(spark: SparkSession, root: str, clustered: bool) -> DataFrame:
    """The yellow trips partitioned by pickup day (and sorted by vendor), stored by the first job that needs them."""
    return TripStore(spark, root).table("yellow_by_day_and_vendor" if clustered else "yellow_by_day", lambda: T.yellow(spark, root).withColumn(DAY, F.to_date(PICKUP)),
                                        [DAY], ["VendorID"] if clustered else None)


def vendors_in_period_partitioned_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct vendors in the closed range, read from the day-partitioned table (pruned)."""
    return analytics.vendors_in_period(yellow_by_day(spark, root, False), partition_col=DAY)


def vendor_trip_count_clustered_job(spark: SparkSession, root: str) -> DataFrame:
    """One vendor's trips on whole days, from the partitioned and clustered table (pruned)."""
    return analytics.vendor_trip_count(yellow_by_day(spark, root, True), partition_col=DAY)


def partition_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows per daily partition of the pickup-partitioned yellow table, largest first."""
    return partition_stats(yellow_by_day(spark, root, False), DAY)


def repartition_trips_job(spark: SparkSession, root: str, n: int = 4) -> DataFrame:
    """Rewrite the yellow trips as ``n`` files of similar size and describe the folder."""
    path = f"{run_dir(spark, 'yellow_repartitioned')}/yellow"
    write_repartitioned(T.yellow(spark, root), path, n)
    return file_stats(spark.read.parquet(path))


def describe_table_job(spark: SparkSession, root: str) -> DataFrame:
    """The stored columns of the yellow trips, with the types that the files hold."""
    return describe_table(spark, T.read_table(spark, root, T.YELLOW, declared=False))


def validate_load_job(spark: SparkSession, root: str, expected_rows: int | None = None) -> DataFrame:
    """Load the yellow trips and validate the loaded table; the expected count defaults to the source's."""
    source = T.yellow(spark, root)
    loaded = materialize_table(source, f"{run_dir(spark, 'validated_load')}/yellow_tripdata")
    expected = source.count() if expected_rows is None else expected_rows
    return validate_load(loaded, expected, ["passenger_count", "trip_distance"], PICKUP)


def load_metrics_job(spark: SparkSession, root: str, metrics_path: str | None = None) -> DataFrame:
    """Load the yellow trips into a table and add the load's row to the metrics table at ``metrics_path``."""
    base = run_dir(spark, "load_metrics")
    target = f"{base}/yellow_tripdata"

    def write(df: DataFrame) -> None:
        df.write.mode("overwrite").option("maxRecordsPerFile", 100_000).parquet(target)

    return write_with_metrics(spark, T.yellow(spark, root), write, "yellow_tripdata", metrics_path or f"{base}/load_metrics")


FRESHNESS_SOURCES = [("green", T.GREEN, "lpep_pickup_datetime"),
                     ("yellow", T.YELLOW, "tpep_pickup_datetime"),
                     ("fhv", T.FHV, "pickup_datetime")]


def source_freshness_job(spark: SparkSession, root: str, now: str = "2025-01-01 00:00:00") -> DataFrame:
    """Grade each trip source by the age of its newest pickup at ``now``."""
    parts = [check_freshness(T.read_table(spark, root, table), ts, dt.datetime.fromisoformat(now), source=name)
             for name, table, ts in FRESHNESS_SOURCES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

