"""Jobs on the interval pipeline's stored tables: taking a monthly file back, and checking a run."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators.ordering import union_all
from ridelake.plans.loads import (INGEST_CHECKS, INGEST_MONTH, STAGING_KEY, ingest_interval, rebuild_days, stage_interval_trips)
from ridelake.quality.checks import DataTest, ScalarCheck, check_scalar, run_checks
from ridelake.session import run_dir
from ridelake.sinks.paths import remove_own_dir
from ridelake.sinks.tables import replace_partitions
from ridelake.sources import tables as T

FIRST, LAST = dt.date(2023, 1, 1), dt.date(2024, 12, 31)


def withdraw_month(spark: SparkSession, ingestion_path: str, staging_path: str, payments: DataFrame, month: str) -> DataFrame:
    """Take back what the files of ``month`` (yyyy-MM) brought, and stage the days they touched from what remains.

    Returns the staging table. Days that only these files had end empty; others stay as stored. A month
    that was never ingested, or is withdrawn already, changes nothing.
    """
    ingested = spark.read.parquet(ingestion_path)
    named = F.regexp_extract("source_file", r"(\d{4}-\d{2})", 1) == month
    days = [r[0] for r in ingested.where(named).select(F.to_date("pickup_datetime")).distinct().collect() if r[0] is not None]
    if days:
        months = sorted({d.replace(day=1) for d in days})
        remaining = f"{ingestion_path}__remaining"
        ingested.where(F.col(INGEST_MONTH).isin(months) & ~named).write.mode("overwrite").parquet(remaining)
        kept = spark.read.schema(ingested.schema).parquet(remaining)
        replace_partitions(kept, ingestion_path, INGEST_MONTH, [str(m) for m in months])
        staged = stage_interval_trips(kept.where(F.to_date("pickup_datetime").isin(days)), payments)
        rebuild_days(spark, staging_path, staged, "pickup_datetime", days)
        remove_own_dir(spark, remaining)
    return spark.read.parquet(staging_path)


def withdrawn_month_rebuild_job(spark: SparkSession, root: str, month: str = "2024-03", extracted_at: str = "2025-01-01 06:00:00") -> DataFrame:
    """All yellow months ingested and staged, then one of them withdrawn; returns the staging table."""
    base, payments = run_dir(spark, "withdrawn_month"), T.payments(spark, root)
    ingest_interval(spark, {"yellow": T.yellow(spark, root)}, f"{base}/ingestion", FIRST, LAST, extracted_at)
    rebuild_days(spark, f"{base}/staging", stage_interval_trips(spark.read.parquet(f"{base}/ingestion"), payments), "pickup_datetime", [])
    return withdraw_month(spark, f"{base}/ingestion", f"{base}/staging", payments, month).drop("pickup_month")


CUSTOM_CHECKS = (
    ScalarCheck("staging:repeated_trips", f"SELECT count(*) FROM (SELECT 1 FROM {{staging}} GROUP BY {', '.join(STAGING_KEY)} HAVING count(*) > 1)", 0),
    ScalarCheck("lookup:row_count", "SELECT count(*) FROM {lookup}", 7),
)


def run_interval_checks(spark: SparkSession, tables: dict[str, DataFrame], column_checks: dict[str, Sequence[DataTest]],
                        custom: Sequence[ScalarCheck], report_path: str) -> DataFrame:
    """Run all checks, keep their report at ``report_path`` and return it: ``check, observed, expected, status``.

    ``column_checks`` names the tables that its checks run on. Every check is reported, whatever the
    others find. ``<report_path>_runs`` gets a row that says whether the run as a whole failed.
    """
    columns = [run_checks(tables[name], tests).select(
        F.concat(F.lit(f"{name}."), F.substring_index("test", ":", -1), F.lit(":"), F.substring_index("test", ":", 1)).alias("check"),
        F.col("failures").alias("observed"), F.lit(0).cast("bigint").alias("expected")) for name, tests in column_checks.items()]
    found = union_all([*columns, *[check_scalar(spark, check, tables) for check in custom]])
    status = F.when(F.col("observed") == F.col("expected"), "pass").otherwise("fail")
    found.withColumn("status", status).write.parquet(report_path)
    report = spark.read.parquet(report_path)
    (report.agg(F.count_if(F.col("status") == "fail").alias("failed_checks")).select("failed_checks", (F.col("failed_checks") > 0).alias("failed"))
     .write.parquet(f"{report_path}_runs"))
    return report


def interval_check_run_job(spark: SparkSession, root: str, custom: Sequence[ScalarCheck] = CUSTOM_CHECKS) -> DataFrame:
    """Check the ingested trips of all months, the payment lookup and the staging table made from them."""
    base, payments = run_dir(spark, "interval_checks"), T.payments(spark, root)
    ingested = ingest_interval(spark, {"yellow": T.yellow(spark, root), "green": T.green(spark, root)}, f"{base}/ingestion", FIRST, LAST, "2025-01-01 06:00:00")
    stage_interval_trips(ingested, payments).write.parquet(f"{base}/staging")
    tables = {"ingested": ingested, "lookup": payments, "staging": spark.read.parquet(f"{base}/staging")}
    lookup = [DataTest("not_null", "payment_type"), DataTest("not_null", "description"), DataTest("unique", "payment_type")]
    return run_interval_checks(spark, tables, {"ingested": INGEST_CHECKS, "lookup": lookup}, custom, f"{base}/report")


# Staging made from all yellow files but those of the withdrawn month.
WITHDRAWN_MONTH_REBUILD_SQL = """
SELECT tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime, CAST(PULocationID AS INTEGER) AS pickup_location_id,
       CAST(DOLocationID AS INTEGER) AS dropoff_location_id, fare_amount, CAST(any_value(y.payment_type) AS INTEGER) AS payment_type,
       'yellow' AS taxi_type, TIMESTAMP '2025-01-01 06:00:00' AS extracted_at, any_value(p.description) AS payment_type_name
FROM yellow_trips y LEFT JOIN payment_types p ON y.payment_type = p.payment_type
WHERE source_file <> 'yellow_tripdata_2024-03.csv' AND fare_amount >= 0 AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
  AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
"""

# What each check of the interval run finds.
INTERVAL_CHECK_RUN_SQL = """
WITH i AS (
  SELECT tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d, PULocationID AS a, DOLocationID AS b, fare_amount AS f FROM yellow_trips
  UNION ALL SELECT lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID, fare_amount FROM green_trips
), c AS (
  SELECT 'ingested.pickup_datetime:not_null' AS "check", count(*) FILTER (WHERE p IS NULL) AS observed, 0 AS expected FROM i
  UNION ALL SELECT 'ingested.dropoff_datetime:not_null', count(*) FILTER (WHERE d IS NULL), 0 FROM i
  UNION ALL SELECT 'ingested.taxi_type:not_null', 0, 0
  UNION ALL SELECT 'ingested.fare_amount:non_negative', count(*) FILTER (WHERE f < 0), 0 FROM i
  UNION ALL SELECT 'lookup.payment_type:not_null', count(*) FILTER (WHERE payment_type IS NULL), 0 FROM payment_types
  UNION ALL SELECT 'lookup.description:not_null', count(*) FILTER (WHERE description IS NULL), 0 FROM payment_types
  UNION ALL SELECT 'lookup.payment_type:unique', count(*) - count(DISTINCT payment_type), 0 FROM payment_types
  UNION ALL SELECT 'staging:repeated_trips', 0, 0
  UNION ALL SELECT 'lookup:row_count', count(*), 7 FROM payment_types
)
SELECT "check", CAST(observed AS BIGINT) AS observed, CAST(expected AS BIGINT) AS expected, CASE WHEN observed = expected THEN 'pass' ELSE 'fail' END AS status FROM c
"""
