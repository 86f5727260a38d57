"""Loading jobs: replace-loads, idempotent monthly loads, backfills, Parquet conversion,
audited publishing, the interval pipeline and the incremental trip fact.

Targets are Parquet folders (or catalog tables) under the job's run folder.
Parquet tables accept no MERGE or DELETE, so every change is either an append
of new rows or a rewrite of only the partitions it touches, staged first so a
job never reads and overwrites the same files in one step.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.hashing import row_hash
from ridelake.functions.time import month_of
from ridelake.operators.filters import _ts, conform_columns, filter_interval
from ridelake.operators.lookups import checked_broadcast
from ridelake.operators.sizing import distribute_for_partitioned_write
from ridelake.operators.merge import merge_insert_only
from ridelake.operators.ordering import dedup_first, timestamp_order_key, union_all
from ridelake.plans import star
from ridelake.quality.checks import DataTest, run_checks
from ridelake.session import run_dir
from ridelake.sinks.paths import partition_values, read_parquet_if_exists, remove_own_dir
from ridelake.sinks.tables import ensure_database, overwrite_partitions, replace_partitions
from ridelake.sources import tables as T
from ridelake.sources.files import YELLOW_SCHEMA_DDL, period_file_name, select_periods

# Columns that identify a row for the monthly load, per service.
LOAD_HASH_COLUMNS = {
    "yellow": ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID",
               "DOLocationID", "fare_amount", "trip_distance"],
    "green": ["VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID",
              "DOLocationID", "fare_amount", "trip_distance"],
}
# Integer codes stored as text in the load target.
TEXT_CODES = ["VendorID", "RatecodeID", "PULocationID", "DOLocationID"]


# Replace-load ------------------------------------------------------------------------------

def load_yellow_trips(spark: SparkSession, source: DataFrame, table: str,
                      batch_rows: int = 100_000) -> DataFrame:
    """Load rows with the declared yellow schema into a catalog table, replacing it.

    Rows are written in files of at most ``batch_rows`` rows; no index column is added.
    """
    declared = [c.strip().split(" ")[0] for c in YELLOW_SCHEMA_DDL.split(",")]
    types = {c.strip().split(" ")[0]: c.strip().split(" ")[1] for c in YELLOW_SCHEMA_DDL.split(",")}
    cols = [F.col(c).cast(types[c]).alias(c) for c in declared]
    if "source_file" in source.columns:
        cols.append(F.col("source_file").cast("string"))
    typed = source.select(*cols)
    (typed.write.mode("overwrite").option("maxRecordsPerFile", batch_rows)
     .format("parquet").saveAsTable(table))
    return spark.table(table)


def load_yellow_trips_job(spark: SparkSession, root: str, database: str = "ingestion") -> DataFrame:
    ensure_database(spark, database, f"{run_dir(spark, 'ingestion_db')}/{database}.db")
    return load_yellow_trips(spark, T.yellow(spark, root), f"{database}.yellow_tripdata")


# Monthly idempotent load ------------------------------------------------------------------

def tag_load_rows(rows: DataFrame, service: str = "yellow", file_col: str = "source_file") -> DataFrame:
    """Add the load hash and file name; integer codes become text."""
    hashed = rows.withColumn("unique_row_id", row_hash(LOAD_HASH_COLUMNS[service], "", rows.schema))
    body = [c for c in rows.columns if c != file_col]
    return hashed.select(
        "unique_row_id", F.col(file_col).alias("filename"),
        *[F.col(c).cast("string").alias(c) if c in TEXT_CODES else F.col(c) for c in body])


PICKUP_MONTH = "pickup_month"
# Stands for a missing pickup time in the month partition column.
NO_PICKUP_MONTH = "1900-01-01"


def _with_pickup_month(rows: DataFrame, service: str) -> DataFrame:
    pickup = LOAD_HASH_COLUMNS[service][1]
    return rows.withColumn(PICKUP_MONTH, F.coalesce(month_of(pickup), F.lit(NO_PICKUP_MONTH).cast("date")))


def insert_unseen(spark: SparkSession, staged: DataFrame, target_path: str) -> DataFrame:
    """Append staged rows whose hash the target lacks; returns the target.

    The target is partitioned by pickup month. Equal hashes imply equal pickup
    times, hence equal months, so only the target months present in the staged
    rows are read (static partition pruning on a short list of months) instead
    of shuffling the hash of every row ever loaded.
    """
    target = read_parquet_if_exists(spark, target_path, staged.schema)
    if target is not None:
        months = [r[0] for r in staged.select(PICKUP_MONTH).distinct().collect()]
        target = target.where(F.col(PICKUP_MONTH).isin(months))
    new = merge_insert_only(target, staged, ["unique_row_id", PICKUP_MONTH])
    distribute_for_partitioned_write(new, [PICKUP_MONTH]).write.mode("append") \
        .partitionBy(PICKUP_MONTH).parquet(target_path)
    return spark.read.schema(staged.schema).parquet(target_path).drop(PICKUP_MONTH)


def load_period(spark: SparkSession, source: DataFrame, target_path: str, staging_path: str,
                service: str, year: int, month: int, file_col: str = "source_file") -> DataFrame:
    """The monthly load: stage one month file, tag it, insert rows with unseen hashes.

    The staging folder is replaced (emptied) before each copy; the target is
    created by the first append. A rerun adds nothing. Copies within one file
    are all inserted.
    """
    name = period_file_name(service, year, month)
    staged = _with_pickup_month(tag_load_rows(source.where(F.col(file_col) == name), service, file_col), service)
    staged.write.mode("overwrite").parquet(staging_path)
    return insert_unseen(spark, spark.read.parquet(staging_path), target_path)


def monthly_load_job(spark: SparkSession, root: str, service: str = "yellow", year: int = 2024,
                     month: int = 3) -> DataFrame:
    base = run_dir(spark, f"{service}_monthly_load")
    source = T.yellow(spark, root) if service == "yellow" else T.green(spark, root)
    return load_period(spark, source, f"{base}/{service}_tripdata", f"{base}/{service}_tripdata_staging",
                       service, year, month)


def backfill(spark: SparkSession, source: DataFrame, target_path: str, service: str,
             first: dt.date, last: dt.date, file_col: str = "source_file") -> DataFrame:
    """The monthly load over every month in a range, as one job.

    Equal to loading the months one at a time in order: a row is kept only from
    the earliest file (in period order) that holds its hash, with all copies in
    that file, and only if the target does not already hold the hash. The
    earliest file per hash is a grouped minimum (combined on each partition
    before the shuffle); a hash held by a huge number of copies is split by
    adaptive skew handling in the semi join.
    """
    rows = tag_load_rows(select_periods(source, service, first, last, file_col), service, file_col)
    period = F.regexp_extract(F.col("filename"), r"(\d{4}-\d{2})", 1)
    earliest = (rows.select("unique_row_id", period.alias("__p"))
                .groupBy("unique_row_id").agg(F.min("__p").alias("__p")))
    keep = (rows.withColumn("__p", period)
            .join(earliest, ["unique_row_id", "__p"], "left_semi").drop("__p"))
    return insert_unseen(spark, _with_pickup_month(keep, service), target_path)


def backfill_periods_job(spark: SparkSession, root: str, service: str = "yellow",
                         first: dt.date = dt.date(2023, 1, 1),
                         last: dt.date = dt.date(2024, 12, 1)) -> DataFrame:
    base = run_dir(spark, f"{service}_backfill")
    source = T.yellow(spark, root) if service == "yellow" else T.green(spark, root)
    return backfill(spark, source, f"{base}/{service}_tripdata", service, first, last)


# Conversion to a period-partitioned Parquet dataset ---------------------------------------

def convert_periods(spark: SparkSession, source: DataFrame, out_path: str,
                    file_col: str = "source_file") -> DataFrame:
    """Write each month file's rows to ``period=YYYY-MM``, skipping periods already present.

    The period comes from the file name, so stray pickups stay with their file.
    Returns the whole converted dataset.
    """
    done = partition_values(spark, out_path, "period")
    with_period = source.withColumn("period", F.regexp_extract(F.col(file_col), r"(\d{4}-\d{2})", 1))
    todo = with_period.where(~F.col("period").isin(done)) if done else with_period
    distribute_for_partitioned_write(todo, ["period"]).write.mode("append").partitionBy("period").parquet(out_path)
    schema = with_period.schema
    return spark.read.schema(schema).parquet(out_path)


def convert_periods_to_parquet_job(spark: SparkSession, root: str) -> DataFrame:
    return convert_periods(spark, T.yellow(spark, root), f"{run_dir(spark, 'yellow_parquet')}/yellow")


# Audited publishing -----------------------------------------------------------------------

def audit_then_publish(spark: SparkSession, source: DataFrame, target: str, base: str,
                       year: int, month: int, file_col: str = "source_file",
                       ts: str = "tpep_pickup_datetime", key: str = "VendorID") -> DataFrame:
    """Stage a month, check it, and replace that month in the target only if all checks pass.

    Checks: row_count > 0; null_keys (NULL vendor or pickup) = 0; the earliest
    pickup lies in the month. Before publishing, the target's copy of that month
    is saved to a backup folder. The staging folder is dropped afterwards.
    """
    name = period_file_name("yellow", year, month)
    period = f"{year:04d}-{month:02d}"
    staging = f"{base}/staging_{period}"
    staged_rows = source.where(F.col(file_col) == name).withColumn("period", F.lit(period))
    staged_rows.write.mode("overwrite").parquet(staging)
    staged = spark.read.parquet(staging)
    start = dt.datetime(year, month, 1)
    end = dt.datetime(year + (month == 12), month % 12 + 1, 1)
    stats = staged.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col(key).isNull() | F.col(ts).isNull()).alias("null_keys"),
        F.min(ts).alias("first_pickup"),
    )
    in_month = (F.col("first_pickup") >= _ts(start)) & (F.col("first_pickup") < _ts(end))
    checks = stats.select(
        F.inline(F.array(
            F.struct(F.lit("row_count").alias("check"), F.col("row_count").cast("bigint").alias("value"),
                     (F.col("row_count") > 0).alias("passed")),
            F.struct(F.lit("null_keys").alias("check"), F.col("null_keys").cast("bigint").alias("value"),
                     (F.col("null_keys") == 0).alias("passed")),
            F.struct(F.lit("first_pickup_in_month").alias("check"),
                     F.coalesce(in_month, F.lit(False)).cast("bigint").alias("value"),
                     F.coalesce(in_month, F.lit(False)).alias("passed")),
        )))
    rows = checks.collect()
    if all(r["passed"] for r in rows):
        if period in partition_values(spark, target, "period"):
            (spark.read.parquet(target).where(F.col("period") == period)
             .write.mode("overwrite").parquet(f"{base}/backup_{period}"))
        overwrite_partitions(staged, target, ["period"])
    remove_own_dir(spark, staging)
    return spark.createDataFrame(rows, "check string, value bigint, passed boolean")


def audit_then_publish_job(spark: SparkSession, root: str, year: int = 2024, month: int = 3) -> DataFrame:
    base = run_dir(spark, "audited_yellow")
    return audit_then_publish(spark, T.yellow(spark, root), f"{base}/target", base, year=year, month=month)


# Interval pipeline ------------------------------------------------------------------------

INTERVAL_COLUMNS = ["pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id",
                    "fare_amount", "payment_type", "taxi_type", "extracted_at"]
SERVICE_RENAMES = {
    "yellow": {"tpep_pickup_datetime": "pickup_datetime", "tpep_dropoff_datetime": "dropoff_datetime"},
    "green": {"lpep_pickup_datetime": "pickup_datetime", "lpep_dropoff_datetime": "dropoff_datetime"},
}


def conform_interval_trips(raw: DataFrame, service: str, extracted_at, file_col: str) -> DataFrame:
    """Service-specific trip columns to the eight shared ones, and the file that brought the trip."""
    renames = dict(SERVICE_RENAMES[service])
    renames.update({"PULocationID": "pickup_location_id", "DOLocationID": "dropoff_location_id"})
    kept = conform_columns(raw, renames, ["pickup_datetime", "dropoff_datetime", "pickup_location_id",
                                          "dropoff_location_id", "fare_amount", "payment_type", file_col])
    return kept.select(
        F.col("pickup_datetime").cast("timestamp_ntz"), F.col("dropoff_datetime").cast("timestamp_ntz"),
        F.col("pickup_location_id").cast("int"), F.col("dropoff_location_id").cast("int"),
        F.col("fare_amount").cast("double"), F.col("payment_type").cast("int"),
        F.lit(service).alias("taxi_type"), _ts(extracted_at).alias("extracted_at"), F.col(file_col).alias("source_file"))


INGEST_MONTH = "pickup_month"
INGEST_CHECKS = [DataTest("not_null", "pickup_datetime"), DataTest("not_null", "dropoff_datetime"), DataTest("not_null", "taxi_type"),
                 DataTest("non_negative", "fare_amount")]


def ingest_interval(spark: SparkSession, sources: dict[str, DataFrame], ingestion_path: str,
                    start: dt.date, end: dt.date, extracted_at, file_col: str = "source_file") -> DataFrame:
    """Append every service month from start's month through end's month, read whole.

    Returns the rows this run appended; each run has its own id, so two runs with one
    extraction time stay apart. The table is partitioned by pickup month and keeps each row's file,
    so that a window reads only its months and a file can be taken back. A range without rows
    appends nothing. Column checks are recorded beside the table (``<table>_column_checks``) and do
    not stop the load.
    """
    parts = []
    for service, rows in sources.items():
        chosen = select_periods(rows, service, start, end, file_col)
        parts.append(conform_interval_trips(chosen, service, extracted_at, file_col))
    run_value = f"run-{uuid.uuid4().hex}"
    batch = (union_all(parts).withColumn("__run", F.lit(run_value)).withColumn(INGEST_MONTH, month_of("pickup_datetime")))
    distribute_for_partitioned_write(batch, [INGEST_MONTH]).write.mode("append").partitionBy(INGEST_MONTH).parquet(ingestion_path)
    appended = (spark.read.schema(batch.schema).parquet(ingestion_path).where(F.col("__run") == run_value)
                .select(*INTERVAL_COLUMNS))
    checks = run_checks(appended, INGEST_CHECKS)
    checks.withColumn("run", F.lit(run_value)).write.mode("append").parquet(f"{ingestion_path}_column_checks")
    return appended


def _interval_sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {"yellow": T.yellow(spark, root), "green": T.green(spark, root)}


def interval_trip_ingest_job(spark: SparkSession, root: str, start: dt.date = dt.date(2023, 1, 1),
                             end: dt.date = dt.date(2024, 12, 31),
                             extracted_at: str = "2025-01-01 06:00:00") -> DataFrame:
    base = run_dir(spark, "interval_ingest")
    return ingest_interval(spark, _interval_sources(spark, root), f"{base}/trips", start, end, extracted_at)


STAGING_KEY = ["pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id", "fare_amount"]


def stage_interval_trips(ingested: DataFrame, payments: DataFrame, start=None, end=None) -> DataFrame:
    """One window of the staging table (or all of it): valid rows, one per trip key (latest extract), payment names.

    Of an ingestion table, only the months of the window are read.
    """
    window = ingested if start is None else filter_interval(ingested, "pickup_datetime", start, end)
    if start is not None and INGEST_MONTH in ingested.columns:
        window = window.where(F.col(INGEST_MONTH).between(month_of(_ts(start)), month_of(_ts(end))))
    valid = window.where(
        F.col("pickup_datetime").isNotNull() & F.col("dropoff_datetime").isNotNull()
        & F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull()
        & F.col("fare_amount").isNotNull() & (F.col("fare_amount") >= 0))
    latest = dedup_first(valid.select(*INTERVAL_COLUMNS), STAGING_KEY, -timestamp_order_key("extracted_at", nulls_last=False))
    names = checked_broadcast(payments.select(F.col("payment_type").alias("__pt"),
                                              F.col("description").alias("payment_type_name")))
    named = latest.join(names, latest["payment_type"] == names["__pt"], "left").drop("__pt")
    return named.select(*INTERVAL_COLUMNS, "payment_type_name")


def rebuild_window(spark: SparkSession, table_path: str, new_rows: DataFrame, ts: str, start, end,
                   partition_col: str = "pickup_month") -> DataFrame:
    """Delete a window's rows and insert the new ones, rewriting only the touched partitions.

    The table is partitioned by the month of ``ts``. Rows outside the window are left as they were,
    and a month that keeps no row is emptied.
    """
    first, last = str(start)[:7], str(end)[:7]
    months = [m for m in partition_values(spark, table_path, partition_col) if first <= m[:7] <= last]
    inside = (F.col(ts) >= _ts(start)) & (F.col(ts) < _ts(end))
    return _replace_rows(spark, table_path, new_rows, ts, inside, months, partition_col)


def rebuild_days(spark: SparkSession, table_path: str, new_rows: DataFrame, ts: str, days: Sequence[dt.date],
                 partition_col: str = "pickup_month") -> DataFrame:
    """Delete the rows of some days, which need not be neighbours, and insert the new ones; see ``rebuild_window``."""
    touched = {str(d.replace(day=1)) for d in days}
    months = [m for m in partition_values(spark, table_path, partition_col) if m in touched]
    return _replace_rows(spark, table_path, new_rows, ts, F.to_date(ts).isin(list(days)), months, partition_col)


def _replace_rows(spark: SparkSession, table_path: str, new_rows: DataFrame, ts: str, replaced: Column, months: Sequence[str],
                  partition_col: str) -> DataFrame:
    """Swap in the months anew: what they hold apart from the ``replaced`` rows, and the new rows."""
    new = new_rows.withColumn(partition_col, month_of(ts))
    old = read_parquet_if_exists(spark, table_path, new.schema)
    if old is not None:
        kept = old.where(F.col(partition_col).cast("string").isin(list(months))).where(~F.coalesce(replaced, F.lit(False)))
        new = kept.unionByName(new)
    staged_path = f"{table_path}__staged"
    new.write.mode("overwrite").parquet(staged_path)
    replace_partitions(spark.read.schema(new.schema).parquet(staged_path), table_path, partition_col, months)
    remove_own_dir(spark, staged_path)
    return spark.read.schema(new.schema).parquet(table_path)


def interval_trip_staging_job(spark: SparkSession, root: str, start: str = "2024-01-01",
                              end: str = "2025-01-01") -> DataFrame:
    """Ingest the whole range twice, then rebuild one window of the staging table."""
    base = run_dir(spark, "interval_pipeline")
    src = _interval_sources(spark, root)
    first, last = dt.date(2023, 1, 1), dt.date(2024, 12, 31)
    ingest_interval(spark, src, f"{base}/ingestion", first, last, "2025-01-01 06:00:00")
    ingest_interval(spark, src, f"{base}/ingestion", first, last, "2025-01-02 06:00:00")
    ingested = spark.read.parquet(f"{base}/ingestion")
    rows = stage_interval_trips(ingested, T.payments(spark, root), start, end)
    table = rebuild_window(spark, f"{base}/staging", rows, "pickup_datetime", start, end)
    return filter_interval(table, "pickup_datetime", start, end).drop("pickup_month")


def daily_report(staging: DataFrame, start, end) -> DataFrame:
    """Trips and fare total per pickup date, service and payment type in ``[start, end)``."""
    window = filter_interval(staging, "pickup_datetime", start, end)
    return (window.groupBy(F.to_date("pickup_datetime").alias("pickup_date"), "taxi_type", "payment_type")
            .agg(F.count(F.lit(1)).alias("trip_count"), F.sum("fare_amount").alias("fare_total")))


def daily_trip_report_job(spark: SparkSession, root: str, start: str = "2024-01-01",
                          end: str = "2025-01-01") -> DataFrame:
    """Rebuild one window of the daily report from the staged window.

    The report is partitioned by month; only months overlapping the window are
    rewritten, keeping their days outside the window.
    """
    staging = interval_trip_staging_job(spark, root, start, end)
    table = rebuild_window(spark, f"{run_dir(spark, 'daily_report')}/report", daily_report(staging, start, end),
                           "pickup_date", start, end, "report_month")
    return filter_interval(table, "pickup_date", start, end).drop("report_month")


# Trip fact from chosen raw trips -----------------------------------------------------------

def star_fact(spark: SparkSession, root: str, picked_up: Callable[[str], Column] | None = None) -> DataFrame:
    """The trip fact of all raw trips, or of those whose pickup column passes ``picked_up``."""
    green, yellow = T.green(spark, root), T.yellow(spark, root)
    if picked_up:
        green, yellow = green.where(picked_up("lpep_pickup_datetime")), yellow.where(picked_up("tpep_pickup_datetime"))
    return star.build_fact(green, yellow, T.payments(spark, root), T.zones(spark, root))
