"""Where cars are needed: the free cars a zone needs each morning, and the trips it can expect."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.operators.filters import filter_interval
from ridelake.operators.lookups import checked_broadcast
from ridelake.operators.ordering import union_all
from ridelake.operators.sizing import tasks_for
from ridelake.sources import tables as T


def zone_car_needs(yellow: DataFrame, green: DataFrame) -> DataFrame:
    """The fewest free cars with which a zone can start a day so that every pickup finds one.

    A pickup takes a car from its zone, a dropoff brings one; at the same instant, dropoffs come first.
    Repeated trips, refunds and trips that end before they start are left out.

    Free cars are followed from hour to hour in two steps, so that no task orders a zone's whole day:
    within each hour from its start, then over the hours, each of which carries its lowest point.

    Few trips repeat, so they are brought together before they are compared: a task that compared the trips
    of its files first would hold nearly all of them in memory.
    """
    def trips(raw, pickup, dropoff):
        return raw.select(F.col(pickup).alias("pickup"), F.col(dropoff).alias("dropoff"), "PULocationID", "DOLocationID", "fare_amount")

    rows = (union_all([trips(yellow, "tpep_pickup_datetime", "tpep_dropoff_datetime"), trips(green, "lpep_pickup_datetime", "lpep_dropoff_datetime")])
            .where("fare_amount >= 0 AND dropoff > pickup"))
    tasks = tasks_for(rows)
    rows = rows.repartition(tasks, "pickup", "dropoff", "PULocationID", "DOLocationID").distinct()

    def event(zone, at, out):
        return F.struct(F.col(zone).cast("int").alias("location_id"), F.col(at).alias("at"), F.lit(out).alias("out"), F.lit(1 - out).alias("back"))

    events = rows.select(F.inline(F.array(event("PULocationID", "pickup", 1), event("DOLocationID", "dropoff", 0))))
    moments = (events.withColumn("hour", F.date_trunc("hour", "at")).repartition(tasks, "location_id", "hour")
               .groupBy("location_id", "hour", "at").agg(F.sum("out").alias("pickups"), F.sum("back").alias("dropoffs")))

    in_hour = Window.partitionBy("location_id", "hour").orderBy("at")
    hours = (moments.withColumn("free", F.sum(F.col("dropoffs") - F.col("pickups")).over(in_hour))
             .groupBy("location_id", "hour").agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"), F.min("free").alias("lowest")))
    earlier = Window.partitionBy("location_id", "day").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(F.col("dropoffs") - F.col("pickups")).over(earlier), F.lit(0))
    return (hours.withColumn("day", F.to_date("hour")).withColumn("lowest", before + F.col("lowest"))
            .groupBy("location_id", "day")
            .agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"), F.greatest(F.lit(0), -F.min("lowest")).cast("bigint").alias("cars_needed")))


def zone_car_needs_job(spark: SparkSession, root: str) -> DataFrame:
    return zone_car_needs(T.yellow(spark, root), T.green(spark, root))


def zone_demand_forecast(yellow: DataFrame, green: DataFrame, zones: DataFrame, month: dt.date, weeks: int = 12, prior_weeks: float = 4) -> DataFrame:
    """Trips to expect in each zone on each day of ``month``, from the ``weeks`` before it alone.

    A zone's mean on a weekday rests on few days, so it is drawn towards the zone's mean over all days,
    as if that had been seen for ``prior_weeks`` more weeks. What came (``actual_trips``) and the same weekday
    of the last week before the month (``naive_trips``) stand beside the forecast, to judge it by.
    """
    first, last_week, end = month - dt.timedelta(weeks=weeks), month - dt.timedelta(days=7), (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1)

    def pickups(raw, ts):
        return filter_interval(raw, ts, first, end).select(F.col("PULocationID").cast("int").alias("pickup_location_id"), F.to_date(ts).alias("day"))

    counts = (union_all([pickups(yellow, "tpep_pickup_datetime"), pickups(green, "lpep_pickup_datetime")])
              .groupBy("pickup_location_id", "day").agg(F.count(F.lit(1)).alias("trips")))
    days = zones.select(F.col("LocationID").cast("int").alias("pickup_location_id"),
                        F.explode(F.sequence(F.lit(first), F.lit(end - dt.timedelta(days=1)))).alias("day"))
    trips = F.coalesce("trips", F.lit(0))
    past = F.when(F.col("day") < month, trips).otherwise(0)
    same_weekday = Window.partitionBy("pickup_location_id", F.dayofweek("day"))
    prior = F.sum(past).over(Window.partitionBy("pickup_location_id")) / (7 * weeks)
    return (days.join(counts, ["pickup_location_id", "day"], "left")
            .select("pickup_location_id", "day", trips.cast("bigint").alias("actual_trips"),
                    F.sum(F.when(F.col("day") >= last_week, past).otherwise(0)).over(same_weekday).cast("bigint").alias("naive_trips"),
                    ((F.sum(past).over(same_weekday) + prior_weeks * prior) / (weeks + prior_weeks)).alias("predicted_trips"))
            .where(F.col("day") >= month))


def zone_demand_forecast_job(spark: SparkSession, root: str, month: dt.date = dt.date(2024, 12, 1)) -> DataFrame:
    return zone_demand_forecast(T.yellow(spark, root), T.green(spark, root), T.zones(spark, root), month)


# Free cars followed through each zone's day, event by event.
ZONE_CAR_NEEDS_SQL = """
WITH t AS (
  SELECT tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d, PULocationID AS a, DOLocationID AS b, fare_amount AS f FROM yellow_trips
  UNION SELECT lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID, fare_amount FROM green_trips
), e AS (
  SELECT a AS z, p AS moment, -1 AS change FROM t WHERE f >= 0 AND d > p UNION ALL SELECT b, d, 1 FROM t WHERE f >= 0 AND d > p
), s AS (
  SELECT z, CAST(moment AS DATE) AS day, change, sum(change) OVER (PARTITION BY z, CAST(moment AS DATE) ORDER BY moment, change DESC ROWS UNBOUNDED PRECEDING) AS free FROM e
)
SELECT CAST(z AS INTEGER) AS location_id, day, count(*) FILTER (WHERE change < 0) AS pickups, count(*) FILTER (WHERE change > 0) AS dropoffs,
       CAST(greatest(0, -min(free)) AS BIGINT) AS cars_needed
FROM s GROUP BY 1, 2
"""

# The forecast of December 2024 from the twelve weeks before it.
ZONE_DEMAND_FORECAST_SQL = """
WITH t AS (
  SELECT PULocationID AS z, CAST(tpep_pickup_datetime AS DATE) AS day FROM yellow_trips
  UNION ALL SELECT PULocationID, CAST(lpep_pickup_datetime AS DATE) FROM green_trips
), past AS (SELECT * FROM t WHERE day >= DATE '2024-09-08' AND day < DATE '2024-12-01')
SELECT LocationID AS pickup_location_id, CAST(d AS DATE) AS day,
       (SELECT count(*) FROM t WHERE z = LocationID AND t.day = d) AS actual_trips,
       (SELECT count(*) FROM past WHERE z = LocationID AND past.day >= DATE '2024-11-24' AND dayofweek(past.day) = dayofweek(d)) AS naive_trips,
       ((SELECT count(*) FROM past WHERE z = LocationID AND dayofweek(past.day) = dayofweek(d))
        + 4 * (SELECT count(*) FROM past WHERE z = LocationID) / 84) / 16 AS predicted_trips
FROM taxi_zones, range(TIMESTAMP '2024-12-01', TIMESTAMP '2025-01-01', INTERVAL 1 DAY) r(d)
"""
