"""Paged ride API jobs: ingest the landed pages into a rides table, and summarise it."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.session import run_dir
from ridelake.sources import tables as T
from ridelake.sources.paged_api import pages_until_end, records_from_pages, ride_summary, unreadable_pages

log = logging.getLogger(__name__)


def ingest_rides(pages: DataFrame, base: str) -> tuple[DataFrame, DataFrame]:
    """Replace the rides table with the records of all pages up to the first empty or missing one.

    Returns the stored rides and the stored list of pages that could not be read whole. The latter is also logged, as
    rides are missing until these pages are fetched again.
    """
    spark, pages = pages.sparkSession, pages_until_end(pages)
    records_from_pages(pages).write.mode("overwrite").parquet(f"{base}/rides")
    unreadable_pages(pages).write.mode("overwrite").parquet(f"{base}/unreadable_pages")
    unreadable = spark.read.parquet(f"{base}/unreadable_pages")
    count, first = unreadable.agg(F.count(F.lit(1)), F.min("page")).first()
    if count:
        log.warning("%d pages could not be read whole, the first of them page %d", count, first)
    return spark.read.parquet(f"{base}/rides"), unreadable


def api_rides_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest_rides(T.api_pages(spark, root), run_dir(spark, "api_rides"))[0]


def api_ride_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """First and last pickup, share paid by credit and total tips of the ingested rides."""
    return ride_summary(api_rides_ingest_job(spark, root))
