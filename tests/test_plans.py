"""The physical plans have the shape large inputs need."""

from ridelake.plans import analytics, star_jobs
from ridelake.sources import tables as T


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_broadcasts_lookups_and_runs_no_python(spark, sf0001):
    p = plan(star_jobs.trip_fact(spark, sf0001))
    assert "BroadcastHashJoin" in p
    assert "SortMergeJoin" not in p
    assert "EvalPython" not in p and "ArrowEvalPython" not in p


def test_day_filter_reaches_the_scan(spark, sf0001):
    p = plan(analytics.trips_on_day(T.yellow(spark, sf0001)))
    assert "PushedFilters" in p and "GreaterThanOrEqual(tpep_pickup_datetime" in p


def test_questions_read_only_their_columns(spark, sf0001):
    p = plan(analytics.zero_fare_count(T.yellow(spark, sf0001)))
    assert "ReadSchema: struct<fare_amount:double>" in p


def test_dedup_aggregates_before_the_shuffle(spark, sf0001):
    p = plan(star_jobs.cleaned_trips(spark, sf0001))
    assert p.count("SortAggregate") >= 2 or p.count("HashAggregate") >= 2
    assert "Window" not in p


def test_top_k_needs_no_global_sort(spark, sf0001):
    p = plan(analytics.longest_trip_day(T.green(spark, sf0001)))
    assert "TakeOrderedAndProject" in p
