"""Stored relations: the star schema, loads into its fact, and the interval pipeline's tables."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelake.operators.percentiles import exact_percentiles
from ridelake.operators.sizing import small_scans
from ridelake.plans import analytics, analytics_sql, fact_jobs, interval_jobs, loads, star, star_jobs, star_sql
from ridelake.plans.star_schema import StarSchema, build_star_schema, in_months, load_newer
from ridelake.quality.checks import ScalarCheck
from ridelake.quality.contract import ContractViolation
from ridelake.session import run_dir
from ridelake.sinks.monthly import MonthlyTable
from ridelake.sources import tables as T
from ridelake.streaming import jobs as streams
from ridelake.streaming import streams_sql
from tests.helpers import compare, duck, normalised


@pytest.mark.parametrize("job, sql", [
    (fact_jobs.trip_fact_incremental_job, star_sql.TRIP_FACT_SQL),
    (fact_jobs.trip_fact_new_column_job, fact_jobs.TRIP_FACT_NEW_COLUMN_SQL),
    (fact_jobs.fact_partition_refresh_job, star_sql.TRIP_FACT_SQL),
    (fact_jobs.incremental_load_gap_job, fact_jobs.INCREMENTAL_LOAD_GAP_SQL),
    (interval_jobs.withdrawn_month_rebuild_job, interval_jobs.WITHDRAWN_MONTH_REBUILD_SQL),
    (interval_jobs.interval_check_run_job, interval_jobs.INTERVAL_CHECK_RUN_SQL),
    (analytics.base_affiliation_mismatch_job, analytics_sql.BASE_AFFILIATION_MISMATCH_SQL),
    (analytics.zone_travel_times_job, analytics_sql.ZONE_TRAVEL_TIMES_SQL),
    (streams.unified_ride_table_job, streams_sql.UNIFIED_RIDE_TABLE_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_expected_sql(spark, sf0001, job, sql):
    ok, msg = compare(job(spark, sf0001), duck(sf0001), sql)
    assert ok, msg


def test_star_schema_is_stored_and_reports_read_it(spark, sf0001):
    schema = StarSchema(spark, sf0001)
    found = {r["relation"]: (r["kind"], r["row_count"]) for r in build_star_schema(schema).collect()}
    rows = {name: n for name, (_, n) in found.items()}
    assert len(found) == 11 and found["trip_fact"][0] == "incremental" and found["stage_green_trips"][0] == "view"
    assert rows["union_trips"] == rows["stage_green_trips"] + rows["stage_yellow_trips"]
    assert rows["trip_fact"] == rows["clean_trips"] and rows["dim_zones"] == rows["taxi_zones"]
    assert spark.table(schema.name("data_tests")).where("status <> 'pass'").count() == 0
    assert {r["relation"]: (r["kind"], r["row_count"]) for r in build_star_schema(StarSchema(spark, sf0001)).collect()} == found
    for report in (star_jobs.zone_pair_trip_stats_job, star_jobs.top_revenue_zones_job, star_jobs.dim_vendors_job, star_jobs.fact_mart_reconciliation_job):
        files = report(spark, sf0001).inputFiles()
        assert files and all(schema.database in f for f in files), report


def test_changed_raw_files_lead_to_a_new_store(spark, tmp_path):
    for name in ("yellow_trips", "taxi_zones"):
        spark.range(3).write.parquet(f"{tmp_path}/{name}.parquet")
    first = StarSchema(spark, str(tmp_path)).database
    assert StarSchema(spark, str(tmp_path)).database == first
    spark.range(1).write.mode("append").parquet(f"{tmp_path}/yellow_trips.parquet")
    assert StarSchema(spark, str(tmp_path)).database != first


def test_planted_faults_in_stored_relations_are_reported(spark, sf0001):
    schema = StarSchema(spark, sf0001, "test_faults")
    schema.mart()
    assert star_jobs.fact_contract_check_job(spark, sf0001, "test_faults").count() == 0
    trip = schema.fact().read().limit(1).withColumn("trip_id", F.lit("again"))
    schema.fact().append(trip.withColumn("surplus", F.lit(1)))
    wrong = star_jobs.fact_contract_check_job(spark, sf0001, "test_faults").collect()
    assert [tuple(r) for r in wrong] == [("surplus", None, "int")]
    stale = star_jobs.fact_mart_reconciliation_job(spark, sf0001, "test_faults").where("NOT matches").collect()
    assert len(stale) == 1 and stale[0]["fact_trips"] == stale[0]["mart_trips"] + 1


def test_a_wrong_fact_is_not_written(spark, sf0001, monkeypatch):
    monkeypatch.setattr(star, "fact_trips", lambda trips, zones: trips.drop("vendor_id"))
    schema = StarSchema(spark, sf0001, "test_refused")
    with pytest.raises(ContractViolation):
        schema.fact()
    assert not schema.monthly("trip_fact").exists()


def month_files(spark, table, months=None):
    rows = spark.read.parquet(table.path)
    rows = rows if months is None else rows.where(~F.col("month_part").isin(months))
    return {tuple(r) for r in rows.select("_metadata.file_path", "_metadata.file_modification_time").distinct().collect()}


def test_refresh_leaves_other_months_as_stored(spark, sf0001):
    fact, file = fact_jobs.new_table(spark, "test_refresh"), "yellow_tripdata_2024-03.csv"
    others = F.col("source_file") != file
    fact.create(star.build_fact(T.green(spark, sf0001), T.yellow(spark, sf0001).where(others), T.payments(spark, sf0001), T.zones(spark, sf0001)))
    before = {f: t for f, t in month_files(spark, fact)}
    months = fact_jobs.refresh_fact(spark, fact, sf0001, file)
    assert dt.date(2024, 3, 1) in months and len(months) < 20
    untouched = month_files(spark, fact, months)
    assert untouched and all(before[f] == t for f, t in untouched)
    rows = normalised(fact.read().collect())
    assert fact_jobs.refresh_fact(spark, fact, sf0001, "no_such_file.csv") == []
    fact_jobs.refresh_fact(spark, fact, sf0001, file)
    assert normalised(fact.read().collect()) == rows


def test_another_load_changes_nothing(spark, sf0001):
    fact, trips = fact_jobs.new_table(spark, "test_again"), loads.star_fact(spark, sf0001)
    load_newer(fact, trips)
    files = month_files(spark, fact)
    load_newer(fact, trips)
    assert fact.read().count() == trips.count() and files <= month_files(spark, fact)


def test_month_ranges(spark):
    times = ["2023-12-31 23:59:59", "2024-01-01 00:00:00", "2024-02-29 12:00:00", "2024-03-01 00:00:00", "2024-12-31 10:00:00"]
    df = spark.createDataFrame([(dt.datetime.fromisoformat(t),) for t in times], "t timestamp_ntz")
    found = df.where(in_months("t", [dt.date(2024, 12, 1), dt.date(2024, 1, 1), dt.date(2024, 2, 1)])).collect()
    assert [str(r["t"]) for r in found] == [times[1], times[2], times[4]]


def test_gap_equals_loads_run_one_by_one(spark):
    """A stray future pickup in January's file shuts out the later months."""
    def yellow(vendor, pickup, month):
        return vendor, dt.datetime.fromisoformat(pickup), f"yellow_tripdata_2024-{month}.csv"

    rows = [yellow(1, "2024-01-05", "01"), yellow(1, "2024-03-20", "01"), yellow(1, "2024-02-05", "02"), yellow(2, "2024-03-21", "02"),
            yellow(1, "2024-03-20", "03"), yellow(1, "2024-03-25", "03"), yellow(None, "2024-05-01", "01")]
    df = spark.createDataFrame(rows, "VendorID long, tpep_pickup_datetime timestamp_ntz, source_file string").withColumn("PULocationID", F.lit(1).cast("long"))
    loaded, latest = set(), None
    for month in ("01", "02", "03"):
        taken = {r[:2] for r in rows if r[0] and f"-{month}." in r[2] and (latest is None or r[1] > latest)}
        loaded |= taken
        latest = max([latest or dt.datetime.min, *[t for _, t in taken]])
    found = fact_jobs.incremental_load_gap(df.withColumnRenamed("tpep_pickup_datetime", "lpep_pickup_datetime").limit(0), df).collect()
    assert sum(r["loaded_trips"] for r in found) == len(loaded) == 4
    assert {str(r["pickup_month"]): r["missed_trips"] for r in found} == {"2024-01-01": 0, "2024-02-01": 1, "2024-03-01": 0}


def test_withdrawing_again_changes_nothing_and_empties_lonely_days(spark, sf0001):
    base, payments = run_dir(spark, "test_withdraw"), T.payments(spark, sf0001)
    lonely = T.yellow(spark, sf0001).where("source_file = 'yellow_tripdata_2024-03.csv'").limit(5).withColumn(
        "tpep_pickup_datetime", F.lit("2031-01-01 10:00:00").cast("timestamp_ntz"))
    source = {"yellow": T.yellow(spark, sf0001).unionByName(lonely)}
    loads.ingest_interval(spark, source, f"{base}/i", dt.date(2024, 1, 1), dt.date(2024, 4, 1), "2025-01-01 06:00:00")
    loads.rebuild_days(spark, f"{base}/s", loads.stage_interval_trips(spark.read.parquet(f"{base}/i"), payments), "pickup_datetime", [])
    on_lonely_day = F.to_date("pickup_datetime") == "2031-01-01"
    assert spark.read.parquet(f"{base}/s").where(on_lonely_day).count() > 0
    once = interval_jobs.withdraw_month(spark, f"{base}/i", f"{base}/s", payments, "2024-03")
    assert once.where(on_lonely_day).count() == 0
    rows = normalised(once.collect())
    for month in ("2024-03", "1999-01"):
        assert normalised(interval_jobs.withdraw_month(spark, f"{base}/i", f"{base}/s", payments, month).collect()) == rows


def test_every_check_is_reported_and_a_failure_marks_the_run(spark):
    lookup = spark.createDataFrame([(1, "a"), (1, None)], "payment_type int, description string")
    custom = [ScalarCheck("rows", "SELECT count(*) FROM {lookup}", 3), ScalarCheck("no answer", "SELECT payment_type FROM {lookup} WHERE payment_type > 9", 0),
              ScalarCheck("right", "SELECT max(payment_type) FROM {lookup}", 1)]
    path = f"{run_dir(spark, 'test_checks')}/report"
    column = [interval_jobs.DataTest("unique", "payment_type"), interval_jobs.DataTest("not_null", "payment_type")]
    found = {r["check"]: (r["observed"], r["status"]) for r in interval_jobs.run_interval_checks(spark, {"lookup": lookup}, {"lookup": column}, custom, path).collect()}
    assert found == {"lookup.payment_type:unique": (1, "fail"), "lookup.payment_type:not_null": (0, "pass"), "rows": (2, "fail"),
                     "no answer": (None, "fail"), "right": (1, "pass")}
    assert tuple(spark.read.parquet(f"{path}_runs").first()) == (3, True)


def test_percentiles_equal_numpy(spark):
    rng = np.random.default_rng(3)
    groups = {"hot": np.concatenate([rng.lognormal(3, 4, 20_000), -rng.lognormal(0, 1, 5_000)]), "ties": np.repeat([0.0, 1.5, 7.0], [50, 3, 47]),
              "one": np.array([4.25]), "close": 1e6 + rng.random(999), None: np.array([-1.0, 0.0])}
    df = spark.createDataFrame([(k, float(v)) for k, vs in groups.items() for v in vs] + [("one", None), ("none", None)], "k string, v double")
    shares = [0.0, 0.5, 0.9, 1.0]
    found = {r["k"]: (r["n"], r["percentiles"]) for r in exact_percentiles(df.repartition(8), ["k"], "v", shares).collect()}
    assert set(found) == set(groups)
    for k, values in groups.items():
        assert found[k][0] == len(values)
        assert found[k][1] == pytest.approx(np.quantile(values, shares), rel=1e-12), k
    assert exact_percentiles(df.where("v > 0"), [], "v", [0.5]).first()["n"] == df.where("v > 0").count()
    assert exact_percentiles(df.limit(0), [], "v", [0.5]).collect() == []


def test_trips_move_into_their_months_without_their_ids(spark, sf0001, monkeypatch):
    moved, create = [], MonthlyTable.create
    monkeypatch.setattr(MonthlyTable, "create", lambda table, rows, finish=None: (moved.append(rows.columns), create(table, rows, finish)))
    schema = StarSchema(spark, sf0001, "test_moved")
    fact, cleaned = schema.relation("trip_fact"), schema.relation("clean_trips")
    assert "vendor_id" in moved[0] and "trip_id" not in moved[0]
    assert fact.count() == cleaned.count() == fact.join(cleaned, ["trip_id", "pickup_datetime", "total_amount"]).count()


def test_stored_trips_are_sorted_in_small_tasks(spark, tmp_path):
    key, path = "spark.sql.files.maxPartitionBytes", str(tmp_path / "rows")
    before = spark.conf.get(key)
    spark.range(0, 1_000_000, 1, 1).select(F.rand(1)).write.parquet(path)
    with small_scans(spark, 1_000_000):
        assert spark.read.parquet(path).rdd.getNumPartitions() >= 7
        with small_scans(spark):
            assert spark.conf.get(key) == "1000000"
    assert spark.conf.get(key) == before


def test_columns_can_be_added_once_rows_are_placed_by_month(spark):
    table = fact_jobs.new_table(spark, "test_finish")
    rows = spark.createDataFrame([(dt.datetime(2024, 1, 5), 1), (dt.datetime(2024, 2, 5), 2), (None, 3)], "pickup_datetime timestamp_ntz, n int")
    table.create(rows, lambda placed: placed.withColumn("double", F.col("n") * 2))
    assert sorted((r["n"], r["double"]) for r in table.read().collect()) == [(1, 2), (2, 4), (3, 6)]
    assert [r["n"] for r in table.read([dt.date(2024, 2, 1)]).collect()] == [2]
    assert all(".zstd." in file for file in spark.table(table.name).inputFiles())
