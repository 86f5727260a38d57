import json

from pyspark.sql import functions as F

from ridelake.plans import api_rides
from ridelake.session import run_dir
from ridelake.sources import tables as T
from ridelake.sources.paged_api import (find_last_page, pages_until_end, records_from_pages, ride_summary,
                                        scan_paged_json, snake_case)

# Ride records made up for the tests.
RECORD = {"vendor_name": "VTS", "Trip_Pickup_DateTime": "2009-06-01 10:00:00",
          "Trip_Dropoff_DateTime": "2009-06-01 10:10:00", "Passenger_Count": 1, "Trip_Distance": 1.2,
          "Start_Lon": -73.9, "Start_Lat": 40.7, "Rate_Code": None, "store_and_forward": None, "End_Lon": -73.8,
          "End_Lat": 40.8, "Payment_Type": "Credit", "Fare_Amt": 8.0, "surcharge": 0.0, "mta_tax": None,
          "Tip_Amt": 1.5, "Tolls_Amt": 0.0, "Total_Amt": 9.5}

PAGES = {n: [dict(RECORD, Tip_Amt=float(n))] * 3 for n in range(1, 6)}


def fetch_page(page):
    """A stand-in API: five pages of three records, then nothing."""
    return PAGES.get(page, [])


def test_snake_case():
    assert snake_case("Trip_Pickup_DateTime") == "trip_pickup_date_time"
    assert snake_case("Tip_Amt") == "tip_amt"
    assert snake_case("vendor_name") == "vendor_name"
    assert snake_case("PULocationID") == "pu_location_id"


def test_end_is_first_empty_or_missing_page(spark):
    body = json.dumps([RECORD])
    pages = spark.createDataFrame([(1, body), (2, body), (4, body), (5, "[]"), (6, body)], "page long, body string")
    assert sorted(r["page"] for r in pages_until_end(pages).collect()) == [1, 2]
    pages2 = spark.createDataFrame([(1, body), (2, " [ ] "), (3, body)], "page long, body string")
    assert [r["page"] for r in pages_until_end(pages2).collect()] == [1]
    pages3 = spark.createDataFrame([(2, body)], "page long, body string")
    assert pages_until_end(pages3).count() == 0


def test_records_drop_all_null_fields_and_keep_repeats(spark):
    body = json.dumps([RECORD, RECORD, dict(RECORD, Tip_Amt=None, Payment_Type="CASH")])
    recs = records_from_pages(spark.createDataFrame([(1, body)], "page long, body string"))
    assert "rate_code" not in recs.columns and "mta_tax" not in recs.columns
    assert recs.count() == 3
    s = ride_summary(recs).first()
    assert s["credit_card_pct"] == 66.67 and s["total_tips"] == 3.0


def test_ingest_from_landed_pages(spark, sf001):
    rides = api_rides.api_rides_ingest_job(spark, sf001)
    assert dict(rides.dtypes)["trip_pickup_date_time"] == "timestamp_ntz"
    pages = T.api_pages(spark, sf001)
    kept = pages_until_end(pages)
    expected = kept.select(F.size(F.from_json("body", "array<string>")).alias("n")).agg(F.sum("n")).first()[0]
    assert rides.count() == expected


def test_pages_that_cannot_be_read_are_listed(spark, caplog):
    body = json.dumps([RECORD])
    bodies = [body, body[:-9], f"{body} oops", "<html>busy</html>", None, json.dumps(RECORD), f" {body}\n", "[]"]
    pages = spark.createDataFrame(list(enumerate(bodies, 1)), "page long, body string")
    rides, unreadable = api_rides.ingest_rides(pages, run_dir(spark, "test_api"))
    assert {r["page"]: r["body_length"] for r in unreadable.collect()} == {n: bodies[n - 1] and len(bodies[n - 1]) for n in (2, 3, 4, 5, 6)}
    assert rides.count() >= 2 and "5 pages could not be read whole, the first of them page 2" in caplog.text


def test_find_last_page_by_doubling_and_bisecting():
    calls = []

    def fetch(n):
        calls.append(n)
        return [1] if n <= 37 else []

    assert find_last_page(fetch) == 37
    assert len(calls) < 20
    assert find_last_page(lambda n: []) == 0


def test_python_data_source_reads_pages_on_executors(spark):
    df = scan_paged_json(spark, "tests.test_api:fetch_page", pages_per_partition=2)
    assert sorted(r["page"] for r in df.collect()) == [1, 2, 3, 4, 5]
    assert df.rdd.getNumPartitions() == 3
    assert records_from_pages(df).count() == 15
