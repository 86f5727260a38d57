"""Free cars and expected trips per zone and day."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ridelake.plans import demand
from ridelake.sources import tables as T
from tests.helpers import compare, duck, normalised


@pytest.mark.parametrize("job, sql", [(demand.zone_car_needs_job, demand.ZONE_CAR_NEEDS_SQL), (demand.zone_demand_forecast_job, demand.ZONE_DEMAND_FORECAST_SQL)],
                         ids=["cars", "forecast"])
def test_matches_expected_sql(spark, sf0001, job, sql):
    ok, msg = compare(job(spark, sf0001), duck(sf0001), sql)
    assert ok, msg


TRIP = "{0}_pickup_datetime timestamp_ntz, {0}_dropoff_datetime timestamp_ntz, PULocationID long, DOLocationID long, fare_amount double"


def test_cars_needed_equal_a_walk_through_each_day(spark):
    """Few zones and times, so that many events share an instant, an hour's edge or midnight."""
    rng, start = random.Random(5), dt.datetime(2024, 5, 1, 20)
    trips = []
    for _ in range(600):
        pickup = start + dt.timedelta(minutes=15 * rng.randrange(40))
        trips.append((pickup, pickup + dt.timedelta(minutes=15 * rng.randrange(-1, 12)), rng.choice([1, 1, 1, 2, 3]), rng.choice([1, 2, 3]), rng.choice([-5.0, 0.0, 8.0, 9.0])))
    days = defaultdict(list)
    for pickup, dropoff, a, b, fare in set(trips):
        if fare >= 0 and dropoff > pickup:
            days[a, pickup.date()].append((pickup, 1))
            days[b, dropoff.date()].append((dropoff, 0))
    expected = []
    for (zone, day), events in days.items():
        free = lowest = 0
        for _, out in sorted(events):  # dropoffs sort first
            free += 1 - 2 * out
            lowest = min(lowest, free)
        expected.append((zone, day, sum(out for _, out in events), sum(1 - out for _, out in events), -lowest))
    yellow = spark.createDataFrame(trips[:400], TRIP.format("tpep"))
    green = spark.createDataFrame(trips[300:], TRIP.format("lpep"))
    assert normalised(demand.zone_car_needs(yellow, green).collect()) == normalised(expected)
    assert demand.zone_car_needs(yellow.limit(0), green.limit(0)).collect() == []


def squared_errors(forecast):
    return forecast.agg(*[F.sum((F.col("actual_trips") - F.col(c)) ** 2) for c in ("predicted_trips", "naive_trips")]).first()


@pytest.mark.parametrize("month", [dt.date(2024, 12, 1), dt.date(2024, 6, 1), dt.date(2023, 9, 1)], ids=str)
def test_forecast_beats_last_week(spark, sf001, month):
    model, naive = squared_errors(demand.zone_demand_forecast_job(spark, sf001, month))
    assert model <= 0.75 * naive


def test_forecast_follows_weekdays(spark):
    """A zone that is busy on Saturdays only, and one without any trips."""
    saturdays = [dt.datetime(2024, 9, 7, 12) + dt.timedelta(weeks=w) for w in range(16)]
    yellow = spark.createDataFrame([(t, 7) for t in saturdays for _ in range(20)], "tpep_pickup_datetime timestamp_ntz, PULocationID long")
    zones = spark.createDataFrame([(7,), (8,)], "LocationID int")
    green = yellow.limit(0).withColumnRenamed("tpep_pickup_datetime", "lpep_pickup_datetime")
    rows = demand.zone_demand_forecast(yellow, green, zones, dt.date(2024, 12, 1)).collect()
    assert len(rows) == 62
    found = {(r["pickup_location_id"], r["day"].day): r["predicted_trips"] for r in rows}
    assert found[7, 7] > 15 and found[7, 8] < 1 and found[8, 7] == 0


def test_forecast_reads_nothing_of_its_month(spark, sf0001):
    yellow, green, zones, month = T.yellow(spark, sf0001), T.green(spark, sf0001), T.zones(spark, sf0001), dt.date(2024, 12, 1)
    before = F.col("tpep_pickup_datetime") < "2024-12-01"
    full, cut = [demand.zone_demand_forecast(y, green, zones, month).select("pickup_location_id", "day", "predicted_trips") for y in (yellow, yellow.where(before))]
    assert normalised(full.collect()) == normalised(cut.collect())
