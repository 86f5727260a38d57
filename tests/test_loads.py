import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ridelake.operators.merge import (DuplicateKeyError, after_high_water, delete_insert, merge_insert_only,
                                      merge_upsert, replace_interval)
from ridelake.plans import fact_jobs, layout, loads, star
from ridelake.session import run_dir
from ridelake.sinks.tables import write_repartitioned
from ridelake.sources import tables as T
from ridelake.sources.files import scan_drifting_parquet
from tests.helpers import normalised


def bag(df, cols=None):
    return normalised((df.select(*cols) if cols else df).collect())


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_insert_only_keeps_copies_within_a_file(spark):
    src = spark.createDataFrame([("h1", 1), ("h1", 1), ("h2", 2)], "k string, v int")
    first = merge_insert_only(None, src, ["k"])
    assert first.count() == 3
    again = merge_insert_only(first, src, ["k"])
    assert again.count() == 0
    assert merge_insert_only(None, src, ["k"], dedup_source=True).count() == 2


def test_high_water_takes_only_strictly_newer(spark):
    target = spark.createDataFrame([(ts("2024-01-01 10:00:00"),)], "t timestamp_ntz")
    src = spark.createDataFrame([(ts("2024-01-01 09:00:00"),), (ts("2024-01-01 10:00:00"),),
                                 (ts("2024-01-01 11:00:00"),)], "t timestamp_ntz")
    assert [r[0].hour for r in after_high_water(src, target, "t").collect()] == [11]
    empty = target.limit(0)
    assert after_high_water(src, empty, "t").count() == 3
    assert after_high_water(src, None, "t").count() == 3


def test_upsert_replaces_and_adds_columns(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    src = spark.createDataFrame([(2, "B", 9), (3, "C", 8)], "id int, v string, extra int")
    out = {r["id"]: (r["v"], r["extra"]) for r in merge_upsert(target, src, ["id"]).collect()}
    assert out == {1: ("a", None), 2: ("B", 9), 3: ("C", 8)}
    with pytest.raises(DuplicateKeyError):
        merge_upsert(target, src.unionByName(src), ["id"])


def test_replace_interval_with_empty_source(spark):
    target = spark.createDataFrame([(ts("2024-01-01 00:00:00"), 1), (ts("2024-01-02 00:00:00"), 2), (None, 3)],
                                   "t timestamp_ntz, v int")
    empty = target.limit(0)
    out = sorted(r["v"] for r in replace_interval(target, empty, "t", "2024-01-02", "2024-01-03").collect())
    assert out == [1, 3]


def test_delete_insert_replaces_key_values(spark):
    target = spark.createDataFrame([("2024-01", 1), ("2024-02", 2)], "m string, v int")
    src = spark.createDataFrame([("2024-02", 20), ("2024-02", 21)], "m string, v int")
    assert sorted(r["v"] for r in delete_insert(target, src, "m").collect()) == [1, 20, 21]


def test_monthly_load_is_idempotent(spark, sf0001):
    base = run_dir(spark, "test_monthly")
    yellow = T.yellow(spark, sf0001)
    once = loads.load_period(spark, yellow, f"{base}/t", f"{base}/s", "yellow", 2024, 3)
    n = once.count()
    assert n == yellow.where(F.col("source_file") == "yellow_tripdata_2024-03.csv").count()
    twice = loads.load_period(spark, yellow, f"{base}/t", f"{base}/s", "yellow", 2024, 3)
    assert twice.count() == n
    assert dict(once.dtypes)["VendorID"] == "string" and dict(once.dtypes)["PULocationID"] == "string"


def test_backfill_equals_month_by_month(spark, sf0001):
    yellow = T.yellow(spark, sf0001)
    base = run_dir(spark, "test_backfill")
    one_job = loads.backfill(spark, yellow, f"{base}/all", "yellow", dt.date(2023, 1, 1), dt.date(2024, 12, 1))
    for y in (2023, 2024):
        for m in range(1, 13):
            stepwise = loads.load_period(spark, yellow, f"{base}/steps", f"{base}/stage", "yellow", y, m)
    assert bag(one_job) == bag(stepwise)
    rerun = loads.backfill(spark, yellow, f"{base}/all", "yellow", dt.date(2023, 1, 1), dt.date(2024, 12, 1))
    assert rerun.count() == one_job.count()


def test_convert_periods_skips_existing(spark, sf0001):
    yellow = T.yellow(spark, sf0001)
    out = f"{run_dir(spark, 'test_convert')}/ds"
    first = loads.convert_periods(spark, yellow.where(F.col("source_file") < "yellow_tripdata_2024"), out)
    n1 = first.count()
    second = loads.convert_periods(spark, yellow, out)
    assert second.count() == yellow.count() > n1
    third = loads.convert_periods(spark, yellow, out)
    assert third.count() == yellow.count()
    stray = third.where(F.col("period") != F.regexp_extract("source_file", r"(\d{4}-\d{2})", 1)).count()
    assert stray == 0


def test_audit_publishes_only_when_checks_pass(spark, sf0001):
    yellow = T.yellow(spark, sf0001)
    base = run_dir(spark, "test_audit")
    res = {r["check"]: r["passed"] for r in
           loads.audit_then_publish(spark, yellow, f"{base}/target", base, 2024, 3).collect()}
    assert res["row_count"] and res["first_pickup_in_month"]
    if all(res.values()):
        assert spark.read.parquet(f"{base}/target").count() > 0
    empty = {r["check"]: r["passed"] for r in
             loads.audit_then_publish(spark, yellow, f"{base}/target2", base, 1999, 1).collect()}
    assert not empty["row_count"]
    assert not os.path.exists(f"{base}/target2".replace("file:", ""))


def test_incremental_fact_equals_full_build(spark, sf0001):
    full = loads.star_fact(spark, sf0001)
    inc = fact_jobs.trip_fact_incremental_job(spark, sf0001)
    cols = [c for c, _ in star.FACT_CONTRACT]
    assert bag(inc, cols) == bag(full, cols)


def test_interval_pipeline_reruns_are_stable(spark, sf0001):
    a = loads.interval_trip_staging_job(spark, sf0001, "2024-03-01", "2024-04-01")
    b = loads.interval_trip_staging_job(spark, sf0001, "2024-03-01", "2024-04-01")
    assert bag(a) == bag(b)
    keys = ["pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id", "fare_amount"]
    assert a.select(*keys).distinct().count() == a.count()
    assert a.where(F.col("fare_amount") < 0).count() == 0
    report = loads.daily_report(a, "2024-03-01", "2024-04-01")
    assert report.agg(F.sum("trip_count")).first()[0] == a.count()


def test_drifting_files_align_and_widen(spark):
    base = tempfile.mkdtemp(prefix="drift-")
    spark.createDataFrame([(1, 2)], "a long, b long").write.parquet(f"{base}/f1")
    spark.createDataFrame([(1.5, 3)], "a double, b long").write.parquet(f"{base}/f2")
    spark.createDataFrame([(7,)], "b long").write.parquet(f"{base}/f3")
    df = scan_drifting_parquet(spark, [f"{base}/f*/*.parquet", f"{base}/missing/*.parquet"])
    assert dict(df.dtypes) == {"a": "double", "b": "bigint"}
    assert sorted((r["a"], r["b"]) for r in df.collect() if r["a"] is not None) == [(1.0, 2), (1.5, 3)]
    assert df.where(F.col("a").isNull()).count() == 1
    assert scan_drifting_parquet(spark, f"{base}/none/*.parquet") is None


def test_layout_questions_agree_on_every_layout(spark, sf0001):
    from ridelake.plans import analytics
    plain = T.yellow(spark, sf0001)
    by_day = layout.yellow_by_day(spark, sf0001, clustered=True)
    assert bag(analytics.vendors_in_period(plain)) == bag(analytics.vendors_in_period(by_day, partition_col="pickup_date"))
    assert bag(analytics.vendor_trip_count(plain)) == bag(analytics.vendor_trip_count(by_day, partition_col="pickup_date"))
    plan = analytics.vendor_trip_count(by_day, partition_col="pickup_date")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_date" in plan
    stats = layout.partition_stats_job(spark, sf0001)
    assert stats.agg(F.sum("row_count")).first()[0] == plain.count()


def test_repartition_writes_four_even_files(spark, sf0001):
    r = layout.repartition_trips_job(spark, sf0001).first()
    assert r["file_count"] == 4 and r["total_rows"] == T.yellow(spark, sf0001).count()


def test_rows_are_dealt_evenly_and_in_order(spark, tmp_path):
    """Rows in order show that no file's task fetched them from a shuffle."""
    path = str(tmp_path / "dealt")
    write_repartitioned(spark.range(0, 4003, 1, 3), path, 4)
    files = [[r[0] for r in spark.read.parquet(f).coalesce(1).collect()] for f in spark.read.parquet(path).inputFiles()]
    assert sorted(x for rows in files for x in rows) == list(range(4003))
    assert len(files) == 4 and all(abs(len(rows) - 1000) <= 3 for rows in files)
    assert all(sum(b < a for a, b in zip(rows, rows[1:])) <= 2 for rows in files)
    write_repartitioned(spark.range(0), path, 4)
    assert spark.read.parquet(path).count() == 0


def test_load_metrics_counts_while_writing(spark, sf0001):
    r = layout.load_metrics_job(spark, sf0001).first()
    assert r["rows_loaded"] == T.yellow(spark, sf0001).count()
    assert r["finished_at"] >= r["started_at"] and r["duration_seconds"] >= 0


def test_freshness_grades(spark):
    df = spark.createDataFrame([(ts("2024-12-30 00:00:00"),)], "t timestamp_ntz")
    from ridelake.quality.loads import check_freshness
    assert check_freshness(df, "t", ts("2024-12-31 00:00:00")).first()["status"] == "pass"
    assert check_freshness(df, "t", ts("2024-12-31 00:00:01")).first()["status"] == "warn"
    assert check_freshness(df, "t", ts("2025-01-01 00:00:01")).first()["status"] == "error"


def test_incremental_fact_equals_full_build_with_ties(spark, odd_dir):
    """The odd tables hold trip keys whose earliest dropoffs tie; both builds keep the same row."""
    full = loads.star_fact(spark, odd_dir)
    inc = fact_jobs.trip_fact_incremental_job(spark, odd_dir)
    cols = [c for c, _ in star.FACT_CONTRACT]
    assert bag(inc, cols) == bag(full, cols)
    assert bag(loads.star_fact(spark, odd_dir), cols) == bag(full, cols)
