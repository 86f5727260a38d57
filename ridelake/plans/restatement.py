"""Published revenue after a monthly trip file was corrected: what changed, and by how much."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.plans import star
from ridelake.plans.fact_jobs import new_table
from ridelake.plans.star_schema import rebuild_months
from ridelake.session import run_dir
from ridelake.sinks.monthly import MonthlyTable

FIGURES = {"trips": "total_monthly_trips", "revenue": "revenue_monthly_total_amount"}


def publish_revenue(spark: SparkSession, trips: DataFrame) -> tuple[MonthlyTable, MonthlyTable]:
    """Store a trip fact, and the revenue mart made from it as stored."""
    fact, mart = new_table(spark, "published_fact"), new_table(spark, "published_revenue", "revenue_month")
    fact.create(trips)
    mart.create(star.monthly_zone_revenue(fact.read()))
    return fact, mart


def restate_revenue(fact: MonthlyTable, mart: MonthlyTable, trips: Callable[[Callable[[str], Column]], DataFrame], months: Sequence[dt.date]) -> DataFrame:
    """Bring fact and mart up to date in ``months`` and return the published figures that changed.

    ``months`` are those in which the old or the new version of the file has pickups. ``trips`` gives the
    fact of the trips as they are now whose pickup column passes a test. Other months are neither read nor written.

    One row per zone, month and service whose trips or revenue changed, with both figures before and
    after. They are NULL on the side where the mart has no such row. Running it again reports nothing.
    """
    published = f"{run_dir(mart.spark, 'revenue_before')}/mart"
    mart.read(months).write.parquet(published)
    before = mart.spark.read.parquet(published)
    rebuild_months(fact, trips, months)
    if months:
        mart.replace(star.monthly_zone_revenue(fact.read(months)), months)
    return changed_figures(before, mart.read(months))


def changed_figures(before: DataFrame, after: DataFrame) -> DataFrame:
    keys = ["pickup_zone", "revenue_month", "service_type"]

    def side(mart: DataFrame, name: str) -> DataFrame:
        return mart.select(*keys, *[F.col(c).alias(f"{figure}_{name}") for figure, c in FIGURES.items()])

    both = side(before, "before").unionByName(side(after, "after"), allowMissingColumns=True)
    columns = [f"{figure}_{name}" for figure in FIGURES for name in ("before", "after")]
    same = [F.col(f"{figure}_before").eqNullSafe(F.col(f"{figure}_after")) for figure in FIGURES]
    return both.groupBy(*keys).agg(*[F.max(c).alias(c) for c in columns]).where(~(same[0] & same[1]))
