import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from ridelake.plans import analytics, analytics_sql, star, star_jobs, star_sql
from ridelake.quality.checks import DataTest, DataTestFailure, assert_checks_pass, run_checks
from ridelake.quality.contract import ContractViolation, contract_differences, enforce_contract
from tests.helpers import compare, duck

STAR_CASES = [
    (star_jobs.staged_green, star_sql.STAGE_GREEN_SQL),
    (star_jobs.staged_yellow, star_sql.STAGE_YELLOW_SQL),
    (star_jobs.staged_fhv, star_sql.STAGE_FHV_SQL),
    (star_jobs.unioned_trips, star_sql.UNION_TRIPS_SQL),
    (star_jobs.cleaned_trips, star_sql.CLEAN_TRIPS_SQL),
    (star_jobs.trip_fact_build_job, star_sql.TRIP_FACT_SQL),
    (star_jobs.dim_vendors_job, star_sql.DIM_VENDORS_SQL),
    (star_jobs.monthly_zone_revenue_job, star_sql.MONTHLY_ZONE_REVENUE_SQL),
    (star_jobs.fact_data_tests_job, star_sql.FACT_DATA_TESTS_WITH_STATUS_SQL),
    (star_jobs.all_model_data_tests_job, star_sql.ALL_MODEL_DATA_TESTS_SQL),
    (star_jobs.fact_mart_reconciliation_job, star_sql.FACT_MART_RECONCILIATION_SQL),
    (star_jobs.zone_pair_trip_stats_job, star_sql.ZONE_PAIR_TRIP_STATS_SQL),
    (star_jobs.payment_mix_by_month_job, star_sql.PAYMENT_MIX_BY_MONTH_SQL),
    (star_jobs.top_revenue_zones_job, star_sql.TOP_REVENUE_ZONES_SQL),
    (star_jobs.monthly_trip_total_job, star_sql.MONTHLY_TRIP_TOTAL_SQL),
    (star_jobs.dim_zones_job, star_sql.DIM_ZONES_SQL),
    (star_jobs.vendor_monthly_kpis_job, star_sql.VENDOR_MONTHLY_KPIS_SQL),
    (star_jobs.hot_zone_hourly_profile_job, star_sql.HOT_ZONE_HOURLY_PROFILE_SQL),
]

ANALYTIC_CASES = [
    (analytics.short_trip_count_job, analytics_sql.SHORT_TRIP_COUNT_SQL),
    (analytics.longest_trip_day_job, analytics_sql.LONGEST_TRIP_DAY_SQL),
    (analytics.top_pickup_zone_on_day_job, analytics_sql.TOP_PICKUP_ZONE_ON_DAY_SQL),
    (analytics.largest_tip_dropoff_zone_job, analytics_sql.LARGEST_TIP_DROPOFF_ZONE_SQL),
    (analytics.rows_per_file_job, analytics_sql.ROWS_PER_FILE_SQL),
    (analytics.vendors_in_period_job, analytics_sql.VENDORS_IN_PERIOD_SQL),
    (analytics.vendor_trip_count_job, analytics_sql.VENDOR_TRIP_COUNT_SQL),
    (analytics.base_trip_count_job, analytics_sql.BASE_TRIP_COUNT_SQL),
    (analytics.zero_fare_count_job, analytics_sql.ZERO_FARE_COUNT_SQL),
    (analytics.distinct_pickup_locations_job, analytics_sql.DISTINCT_PICKUP_LOCATIONS_SQL),
    (analytics.fhv_trip_count_year_job, analytics_sql.FHV_TRIP_COUNT_YEAR_SQL),
    (analytics.trips_on_day_job, analytics_sql.TRIPS_ON_DAY_SQL),
    (analytics.longest_trip_hours_job, analytics_sql.LONGEST_TRIP_HOURS_SQL),
    (analytics.least_used_pickup_zone_job, analytics_sql.LEAST_USED_PICKUP_ZONE_SQL),
    (analytics.fhv_base_monthly_counts_job, analytics_sql.FHV_BASE_MONTHLY_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", STAR_CASES + ANALYTIC_CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_expected_sql(spark, sf001, job, sql):
    ok, msg = compare(job(spark, sf001), duck(sf001), sql)
    assert ok, msg


@pytest.mark.parametrize("job,sql", STAR_CASES[:4] + ANALYTIC_CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_odd_tables_match_expected_sql(spark, odd_dir, job, sql):
    """The small tables with NULLs, repeated rows and repeated keys."""
    ok, msg = compare(job(spark, odd_dir), duck(odd_dir), sql)
    assert ok, msg


def test_odd_tables_dedup_keeps_one_earliest_candidate(spark, odd_dir):
    """Where several rows tie on the earliest dropoff any one may be kept: check the
    determined columns against the expected-result SQL and that each kept row is a candidate."""
    cleaned = star_jobs.cleaned_trips(spark, odd_dir)
    determined = "trip_id, vendor_id, service_type, pickup_location_id, pickup_datetime, dropoff_datetime"
    ok, msg = compare(cleaned.selectExpr(*determined.split(", ")), duck(odd_dir),
                      f"SELECT {determined} FROM ({star_sql.CLEAN_TRIPS_SQL}) c")
    assert ok, msg
    cols = [c for c in star.UNION_COLUMNS if c != "payment_type"]  # NULL payment becomes 0 when cleaned
    unioned = star_jobs.unioned_trips(spark, odd_dir)
    kept = cleaned.select(*cols)
    assert kept.join(unioned, [kept[c].eqNullSafe(unioned[c]) for c in cols], "left_anti").count() == 0


def test_fact_counts_and_mart_law(spark, sf001):
    fact = star_jobs.trip_fact(spark, sf001)
    mart = star.monthly_zone_revenue(fact)
    f = fact.agg(F.count(F.lit(1)), F.sum("total_amount")).first()
    m = mart.agg(F.sum("total_monthly_trips"), F.sum("revenue_monthly_total_amount")).first()
    assert f[0] == m[0] and f[1] == m[1]
    assert fact.select("trip_id").distinct().count() == f[0]
    assert star_jobs.fact_mart_reconciliation(fact, mart).where(~F.col("matches")).count() == 0


def _trip(vendor, pickup, dropoff, loc=1, fare=10.0, ptype=1):
    return (vendor, pickup, dropoff, None, 1.0, 1, "N", loc, 2, ptype, fare, 0.0, 0.5, 1.0, 0.0, 0.3,
            fare + 1.8, 0.0, "yellow_tripdata_2024-01.csv")


YELLOW_DDL = ("VendorID long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
              "passenger_count long, trip_distance double, RatecodeID long, store_and_fwd_flag string, "
              "PULocationID long, DOLocationID long, payment_type long, fare_amount double, extra double, "
              "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
              "total_amount double, congestion_surcharge double, source_file string")


def test_dedup_keeps_earliest_dropoff_null_last(spark):
    p = dt.datetime(2024, 1, 1, 10, 0)
    rows = [_trip(1, p, None), _trip(1, p, dt.datetime(2024, 1, 1, 10, 9)),
            _trip(1, p, dt.datetime(2024, 1, 1, 10, 5)), _trip(None, p, p)]
    yellow = spark.createDataFrame(rows, YELLOW_DDL)
    green = spark.createDataFrame([], star_jobs.T.green(spark, _any_dir()).schema)
    payments = spark.createDataFrame([(1, "Credit card")], "payment_type int, description string")
    cleaned = star.clean_trips(star.union_trips(star.stage_green(green), star.stage_yellow(yellow)), payments)
    out = cleaned.collect()
    assert len(out) == 1 and out[0]["dropoff_datetime"] == dt.datetime(2024, 1, 1, 10, 5)
    assert out[0]["payment_type_description"] == "Credit card"


def _any_dir():
    import os
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_payment_default_and_null_sums(spark):
    p = dt.datetime(2024, 2, 1, 8, 0)
    yellow = spark.createDataFrame([_trip(2, p, p, ptype=None)], YELLOW_DDL)
    green_schema = star_jobs.T.green(spark, _any_dir()).schema
    g = spark.createDataFrame([(2, p, p, "N", 1, 1, 2, 1, 1.0, 5.0, 0.0, 0.5, 0.0, 0.0, None, 0.3, 5.8, 9, 1,
                                0.0, "green_tripdata_2024-02.csv")], green_schema)
    payments = spark.createDataFrame([(0, "Flex fare"), (1, "Credit card")], "payment_type int, description string")
    zones = spark.createDataFrame([(1, "B", "Z", "S")], "LocationID int, Borough string, Zone string, service_zone string")
    fact = star.build_fact(g, yellow, payments, zones)
    by_service = {r["service_type"]: r for r in fact.collect()}
    assert by_service["Yellow"]["payment_type"] == 0
    assert by_service["Yellow"]["payment_type_description"] == "Flex fare"
    assert by_service["Green"]["payment_type_description"] == "Unknown"
    mart = {r["service_type"]: r for r in star.monthly_zone_revenue(fact).collect()}
    assert mart["Green"]["revenue_monthly_ehail_fee"] is None
    assert mart["Yellow"]["revenue_monthly_ehail_fee"] == decimal.Decimal("0.000")
    assert mart["Yellow"]["avg_monthly_passenger_count"] is None


def test_contract_check_reports_differences(spark, sf0001):
    fact = star_jobs.trip_fact(spark, sf0001)
    assert contract_differences(spark, fact, star.FACT_CONTRACT).count() == 0
    broken = fact.drop("trip_type").withColumn("extra_col", F.lit(1)).withColumn("vendor_id", F.col("vendor_id").cast("string"))
    diffs = {r["column_name"]: (r["expected_type"], r["actual_type"]) for r in
             contract_differences(spark, broken, star.FACT_CONTRACT).collect()}
    assert diffs == {"trip_type": ("int", None), "extra_col": (None, "int"), "vendor_id": ("int", "string")}
    with pytest.raises(ContractViolation):
        enforce_contract(broken, star.FACT_CONTRACT)


def test_data_tests_find_planted_faults(spark):
    df = spark.createDataFrame([("a", "Green", 1), ("a", "Blue", None), (None, "Yellow", 3)],
                               "trip_id string, service_type string, loc int")
    zones = spark.createDataFrame([(1,)], "location_id int")
    res = {r["test"]: r["failures"] for r in run_checks(df, [
        DataTest("unique", "trip_id"), DataTest("not_null", "trip_id"),
        DataTest("accepted_values", "service_type", values=["Green", "Yellow"]),
        DataTest("relationships", "loc", parent=zones, parent_field="location_id")]).collect()}
    assert res == {"unique:trip_id": 1, "not_null:trip_id": 1, "accepted_values:service_type": 1,
                   "relationships:loc": 1}
    with pytest.raises(DataTestFailure):
        assert_checks_pass(run_checks(df, [DataTest("not_null", "trip_id")]))


def test_all_model_tests_has_34_passing(spark, sf0001):
    res = star_jobs.all_model_data_tests_job(spark, sf0001).collect()
    assert len(res) == 34
    assert all(r["status"] == "pass" for r in res)
