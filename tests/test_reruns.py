"""Jobs run again on stored tables, and inputs without rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridelake.functions.time import parse_epoch_or_text
from ridelake.plans import loads
from ridelake.plans.fact_jobs import new_table
from ridelake.plans.star_schema import load_newer
from ridelake.session import run_dir
from ridelake.sinks.tables import write_partitioned
from ridelake.sources import tables as T
from ridelake.sources.files import _wider
from ridelake.streaming.messages import GREEN_TOPIC, MESSAGE_SCHEMA, decode_green_rides
from ridelake.streaming.sinks import refresh_sessions, store_batch


def trips(spark, *rows, extra=""):
    return spark.createDataFrame([(k, dt.datetime.fromisoformat(t), *more) for k, t, *more in rows],
                                 f"trip_id string, pickup_datetime timestamp_ntz{extra}")


def test_fact_keeps_a_column_added_later(spark):
    fact = new_table(spark, "test_fact")
    load_newer(fact, trips(spark, ("a", "2024-01-01"), ("b", "2024-02-01")))
    load_newer(fact, trips(spark, ("c", "2024-02-02", 9), extra=", toll int"))
    load_newer(fact, trips(spark, ("b", "2024-02-01", 1), ("d", "2024-02-03", 4), extra=", toll int"))
    assert {(r["trip_id"], r["toll"]) for r in fact.read().collect()} == {("a", None), ("b", None), ("c", 9), ("d", 4)}
    late = trips(spark, ("e", "2024-01-31", 5), ("c", "2024-02-02", 7), extra=", toll int")
    load_newer(fact, late, lookback=dt.timedelta(days=5))
    assert {(r["trip_id"], r["toll"]) for r in fact.read().collect()} == {("a", None), ("b", None), ("c", 7), ("d", 4), ("e", 5)}


def test_window_without_new_rows_is_emptied(spark):
    path = f"{run_dir(spark, 'test_window')}/t"
    loads.rebuild_window(spark, path, trips(spark, ("a", "2024-01-05"), ("b", "2024-02-05")), "pickup_datetime", "2024-01-01", "2024-03-01")
    nothing = trips(spark, ("x", "2024-01-01")).limit(0)
    found = loads.rebuild_window(spark, path, nothing, "pickup_datetime", "2024-01-01", "2024-02-01")
    assert [r["trip_id"] for r in found.collect()] == ["b"]
    assert loads.rebuild_window(spark, path, nothing, "pickup_datetime", "2024-02-01", "2024-03-01").count() == 0


def test_loads_accept_months_without_rows(spark, sf0001):
    base, source = run_dir(spark, "test_empty"), T.yellow(spark, sf0001)
    assert loads.load_period(spark, source, f"{base}/t", f"{base}/s", "yellow", 1999, 1).count() == 0
    assert loads.load_period(spark, source, f"{base}/t", f"{base}/s", "yellow", 2024, 3).count() > 0
    ingest = [loads.ingest_interval(spark, {"yellow": source}, f"{base}/i", dt.date(2024, m, 1), dt.date(2024, m, 28), "2025-01-01 06:00:00")
              for m in (3, 3)]
    assert ingest[0].count() == ingest[1].count() > 0
    assert loads.ingest_interval(spark, {"yellow": source}, f"{base}/i", dt.date(1999, 1, 1), dt.date(1999, 1, 1), "2025-01-01").count() == 0


def test_hot_month_is_written_by_several_tasks(spark):
    setting, path = "spark.sql.adaptive.advisoryPartitionSizeInBytes", f"{run_dir(spark, 'test_hot')}/t"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "256k")
    try:
        rows = spark.range(200_000).select(F.sha2(F.col("id").cast("string"), 256).alias("v"), F.lit("2024-01-01").cast("timestamp_ntz").alias("ts"))
        write_partitioned(rows.repartition(8), path, "ts")
    finally:
        spark.conf.set(setting, before)
    assert spark.read.parquet(path).select("_metadata.file_path").distinct().count() > 1


def test_session_that_merges_over_midnight_leaves_no_remains(spark):
    base = run_dir(spark, "test_sessions")

    def batch(number, *times):
        rows = spark.createDataFrame([(1, dt.datetime.fromisoformat(f"{t}+00:00")) for t in times], "PULocationID int, event_time timestamp")
        store_batch(rows, number, f"{base}/events")
        refresh_sessions(spark, f"{base}/events", f"{base}/sessions", rows)

    batch(0, "2025-10-01 23:57:00", "2025-10-02 00:03:00")
    assert spark.read.parquet(f"{base}/sessions").count() == 2
    batch(1, "2025-10-02 00:00:00")
    assert [r["num_trips"] for r in spark.read.parquet(f"{base}/sessions").collect()] == [3]


# Messages made up for the test: forms that producers send, and damaged ones.
@pytest.mark.parametrize("fields, reason, zone, tip", [
    ('"PULocationID": 75.0, "tip_amount": 1.5', None, 75, 1.5),
    ('"PULocationID": "75", "tip_amount": "1.5"', None, 75, 1.5),
    ('"PULocationID": NaN, "tip_amount": null', None, None, None),
    ('"PULocationID": 99999999999, "tip_amount": 2', None, None, 2.0),
    ("'PULocationID': 75", "malformed_json", None, None),
])
def test_ride_messages_by_form(spark, fields, reason, zone, tip):
    text = '{"lpep_pickup_datetime": "2025-10-01 10:00:00", ' + fields + "}"
    found = decode_green_rides(messages(spark, text)).first()
    assert found["reason"] == reason
    if reason is None:
        assert (found["PULocationID"], found["tip_amount"]) == (zone, tip)


def messages(spark, *texts):
    return spark.createDataFrame([(GREEN_TOPIC, 0, i, None, None, bytearray(t.encode())) for i, t in enumerate(texts)], MESSAGE_SCHEMA)


def test_rejected_messages(spark):
    # Made up for the test: valid JSON without a pickup, then damaged JSON.
    texts = ["[]", "5", "{}", "null", '{"lpep_pickup_datetime": "2025-10-01 10:00:00.5"}', "", '{"a": 1', '{"a": 1} b', '{"a": 1}, {"a": 2}']
    found = [r["reason"] for r in decode_green_rides(messages(spark, *texts)).orderBy("offset").collect()]
    assert found == ["bad_timestamp"] * 5 + ["malformed_json"] * 4


def test_epoch_numbers_in_any_form(spark):
    texts = ["1727740800000", "1727740800000.0", "1.7277408E12", "2024-10-01 00:00:00", "soon", "1E30"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = [r[0] for r in df.orderBy("i").select(F.unix_timestamp(parse_epoch_or_text("t"))).collect()]
    assert found == [1727740800] * 4 + [None, None]


def test_whole_numbers_widen_with_floats_to_double(spark):
    kinds = {f.name: f.dataType for f in spark.sql("select 1L a, cast(1 as float) b").schema}
    assert _wider(kinds["a"], kinds["b"]).simpleString() == _wider(kinds["b"], kinds["a"]).simpleString() == "double"
