"""Published revenue after a monthly file was corrected."""

import datetime as dt

from pyspark.sql import functions as F

from ridelake.plans import restatement, star
from ridelake.plans.fact_jobs import touched_months
from ridelake.plans.loads import star_fact
from ridelake.sources import tables as T
from tests.helpers import normalised


def test_correction_brings_the_mart_up_to_date_and_reports_changes_once(spark, sf0001):
    """The first version of one file had doubled totals and held a trip that is gone now."""
    green, yellow, file = T.green(spark, sf0001), T.yellow(spark, sf0001), F.col("source_file") == "yellow_tripdata_2024-05.csv"
    gone = yellow.where(file & F.col("VendorID").isNotNull()).limit(1).withColumn("tpep_pickup_datetime", F.lit("2031-07-04 12:00:00").cast("timestamp_ntz"))
    first = yellow.withColumn("total_amount", F.when(file, 2 * F.col("total_amount")).otherwise(F.col("total_amount"))).unionByName(gone)
    fact, mart = restatement.publish_revenue(spark, star.build_fact(green, first, T.payments(spark, sf0001), T.zones(spark, sf0001)))
    months = touched_months(green.where(file), first.where(file))
    assert dt.date(2031, 7, 1) in months

    changes = restatement.restate_revenue(fact, mart, lambda test: star_fact(spark, sf0001, test), months).collect()
    right = star.monthly_zone_revenue(star_fact(spark, sf0001))
    assert normalised(mart.read().select(*right.columns).collect()) == normalised(right.collect())
    withdrawn = [r for r in changes if r["revenue_month"] == dt.date(2031, 7, 1)]
    assert [(r["trips_before"], r["trips_after"], r["revenue_after"]) for r in withdrawn] == [(1, None, None)]
    assert len(changes) > 10 and all(r["service_type"] == "Yellow" for r in changes)

    assert restatement.restate_revenue(fact, mart, lambda test: star_fact(spark, sf0001, test), months).collect() == []
    assert restatement.restate_revenue(fact, mart, lambda test: star_fact(spark, sf0001, test), []).collect() == []
