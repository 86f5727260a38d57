import datetime as dt
import json
import time

from hypothesis import given
from pyspark.sql import functions as F

from ridelake.session import run_dir
from ridelake.sources import tables as T
from ridelake.sources.files import list_files
from ridelake.streaming import jobs as J
from ridelake.streaming import messages as M
from ridelake.streaming.sinks import once_sink, start_run
from ridelake.streaming.source import read_message_stream, spool_message_log
from tests.helpers import normalised

UTC = dt.timezone.utc


def message_rows(values, topic=M.GREEN_TOPIC):
    """Broker records around the given JSON texts (made up for the test)."""
    base = dt.datetime(2025, 11, 15, 10, 0, tzinfo=UTC)
    return [(topic, 0, i, base + dt.timedelta(seconds=i), None, v.encode("utf-8")) for i, v in enumerate(values)]


def ride(pickup, zone=1, **extra):
    d = {"lpep_pickup_datetime": pickup, "lpep_dropoff_datetime": "2025-10-01 01:00:00",
         "PULocationID": zone, "DOLocationID": 2, "passenger_count": 1, "trip_distance": 1.5,
         "tip_amount": 1.0, "total_amount": 10.0}
    d.update(extra)
    return json.dumps(d)


def test_decoding_reasons_and_defaults(spark):
    values = [ride("2025-10-01 00:00:00"),
              ride("2025-10-01 00:00:00").replace('"passenger_count": 1', '"passenger_count": NaN'),
              ride("2025-10-01 00:00:00", passenger_count=None),
              ride("2025-10-01 00:00:00.5"),
              '{"lpep_pickup_datetime": "2025-10-01 00:00:00", "PULocationID": 3',
              json.dumps({"PULocationID": 4})]
    msgs = spark.createDataFrame(message_rows(values), M.MESSAGE_SCHEMA)
    rows = M.decode_green_rides(msgs).orderBy("offset").collect()
    assert [r["reason"] for r in rows] == [None, None, None, "bad_timestamp", "malformed_json", "bad_timestamp"]
    assert [r["passenger_count"] for r in rows[:3]] == [1, 0, 0]
    assert rows[0]["event_time"] == dt.datetime(2025, 10, 1, 0, 0)
    rejected = {r["offset"]: r["value"] for r in M.rejected(M.decode_green_rides(msgs)).collect()}
    assert rejected[4] == values[4]


def brute_sessions(events, gap=300):
    by_zone = {}
    for z, t in events:
        by_zone.setdefault(z, []).append(t)
    out = set()
    for z, ts in by_zone.items():
        ts.sort()
        start, last, n = ts[0], ts[0], 1
        for t in ts[1:]:
            if t - last > gap:
                out.add((z, start, last + gap, n))
                start, n = t, 0
            last = t
            n += 1
        out.add((z, start, last + gap, n))
    return out


def test_publish_round_trip(spark, sf0001):
    out = J.publish_rides_job(spark, sf0001)
    src = T.green(spark, sf0001).where(F.col("source_file") == "green_tripdata_2024-10.csv")
    assert out.count() == src.count()
    assert out.where(F.col("passenger_count").isNull() | F.col("tip_amount").isNull()).count() == 0
    assert out.where(~F.col("lpep_pickup_datetime").rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")).count() == 0


def test_rides_and_rejects_cover_the_topic(spark, sf0001):
    base = run_dir(spark, "test_consume")
    spool_message_log(T.messages(spark, sf0001), f"{base}/log", 3)
    table, rejects = J.consume_rides(spark, f"{base}/log/segment-*", base)
    n_topic = T.messages(spark, sf0001).where(F.col("topic") == M.GREEN_TOPIC).count()
    rides = J.read_batches(spark, table, M.RIDES_TABLE_DDL)
    bad = J.read_batches(spark, rejects, M.REJECTS_DDL)
    assert rides.count() + bad.count() == n_topic


def test_database_round_trip_is_keyed(spark, sf0001):
    once = J.zone_counts_via_database_job(spark, sf0001)
    assert once.count() == once.select("window_start", "pulocationid").distinct().count()


def test_a_ride_is_stored_once_whatever_the_order_and_number_of_messages(spark):
    epoch = json.dumps({"PULocationID": 1, "tpep_pickup_datetime": 1759276800000, "trip_distance": 2})
    values = [ride("2025-10-01 00:00:00"), ride("2025-10-01 00:00:00"), ride("2025-10-02 00:00:00", zone=None), ride("soon"), "{"]
    green = spark.createDataFrame(message_rows(values), M.MESSAGE_SCHEMA)
    other = spark.createDataFrame(message_rows([epoch, epoch]), M.MESSAGE_SCHEMA).withColumn("topic", F.lit(M.EPOCH_TOPIC))
    results = []
    for order in [(green, other, green), (other, green, other)]:
        path = f"{run_dir(spark, 'test_once')}/rides"
        sink = once_sink(path, "ride", "pickup_datetime")
        for number, messages in enumerate([*order, order[2]]):
            sink(M.decode_all_rides(messages), min(number, 2))  # the last batch runs twice
        results.append(normalised(spark.read.parquet(path).select("topic", "pickup_datetime", "PULocationID").collect()))
    assert results[0] == results[1] and len(results[0]) == 3


def test_unified_rides_go_on_from_a_checkpoint_and_start_anew_without(spark, sf0001):
    base, other = run_dir(spark, "test_unified"), run_dir(spark, "test_unified_new")
    once = normalised(J.unified_rides(spark, J.message_log(sf0001), base).collect())
    assert once and normalised(J.unified_rides(spark, J.message_log(sf0001), base).collect()) == once
    start_run(spark, f"{base}/unified", M.UNIFIED_RIDES_DDL, f"{base}/ckpt_unified")
    assert spark.read.parquet(f"{base}/unified").count() == len(once)
    start_run(spark, f"{base}/unified", M.UNIFIED_RIDES_DDL, f"{other}/no_checkpoint")
    assert not list_files(spark, f"{base}/unified/*/*/*.parquet")


def test_waiting_files_form_one_batch(spark, sf0001):
    base, batches = run_dir(spark, "test_backlog"), []
    T.messages(spark, sf0001).repartition(10).write.parquet(f"{base}/log")
    J.run_stream(spark, read_message_stream(spark, f"{base}/log"), lambda batch, batch_id: batches.append(batch.count()), f"{base}/checkpoint")
    assert batches == [T.messages(spark, sf0001).count()]
