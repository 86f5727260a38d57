import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridelake.operators import lookups, sizing
from ridelake.operators.ordering import dedup_first, timestamp_order_key
from ridelake.session import run_dir
from ridelake.streaming.sinks import upsert_sink

BASE = dt.datetime(2024, 1, 1)

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]),                    # key
              st.one_of(st.none(), st.integers(0, 5)),              # minutes to the dropoff, or none
              st.integers(0, 3)),                                   # payload
    min_size=1, max_size=40)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows_strategy)
def test_dedup_first_keeps_one_earliest_row_per_key(spark, rows):
    data = [(k, None if m is None else BASE + dt.timedelta(minutes=m), v) for k, m, v in rows]
    df = spark.createDataFrame(data, "k string, t timestamp_ntz, v int")
    out = dedup_first(df, ["k"], timestamp_order_key("t")).collect()
    by_key = {}
    for k, t, v in data:
        by_key.setdefault(k, []).append((t, v))
    assert sorted(r["k"] or "" for r in out) == sorted(k or "" for k in by_key)
    for r in out:
        cands = by_key[r["k"]]
        times = [t for t, _ in cands if t is not None]
        best = min(times) if times else None
        assert r["t"] == best
        assert (r["t"], r["v"]) in cands
    again = dedup_first(df.repartition(3), ["k"], timestamp_order_key("t")).collect()
    assert sorted(map(tuple, out), key=str) == sorted(map(tuple, again), key=str)


def hinted(df):
    return "strategy=broadcast" in df._jdf.queryExecution().analyzed().toString()


def test_checked_broadcast_gives_no_hint_when_estimate_is_large(spark, monkeypatch):
    small = spark.range(10)
    assert hinted(lookups.checked_broadcast(small))
    monkeypatch.setattr(lookups, "estimated_bytes", lambda df: lookups.MAX_BROADCAST_BYTES + 1)
    assert not hinted(lookups.checked_broadcast(small))


def test_upsert_sink_replaces_keys_and_replays_cleanly(spark):
    path = f"{run_dir(spark, 'test_upsert')}/t"
    sink = upsert_sink(path, ["w", "z"], "d", F.to_date("w"))
    day = dt.datetime(2025, 10, 1, 10, 0)
    b0 = spark.createDataFrame([(day, 1, 5), (day, 2, 1)], "w timestamp, z int, n long")
    b1 = spark.createDataFrame([(day, 1, 7), (day + dt.timedelta(days=1), None, 3)], "w timestamp, z int, n long")
    sink(b0, 0)
    sink(b1, 1)
    sink(b1, 1)
    got = {(r["z"], r["n"]) for r in spark.read.parquet(path).collect()}
    assert got == {(1, 7), (2, 1), (None, 3)}


def test_upsert_sink_goes_on_after_a_first_batch_without_rows(spark):
    path = f"{run_dir(spark, 'test_upsert_empty')}/t"
    sink = upsert_sink(path, ["w", "z"], "d", F.to_date("w"))
    rows = spark.createDataFrame([(dt.datetime(2025, 10, 1, 10, 0), 1, 5)], "w timestamp, z int, n long")
    sink(rows.where("n < 0"), 0)
    sink(rows, 1)
    assert [(r["z"], r["n"]) for r in spark.read.parquet(path).collect()] == [(1, 5)]


def test_more_input_is_grouped_in_more_tasks(spark, monkeypatch):
    rows, few = spark.range(10), spark.sparkContext.defaultParallelism
    assert sizing.tasks_for(rows) == few
    monkeypatch.setattr(sizing, "estimated_bytes", lambda df: 1000 * few)
    assert sizing.tasks_for(rows, 100) == 10 * few
    monkeypatch.setattr(sizing, "estimated_bytes", lambda df: 1 << 62)
    assert sizing.tasks_for(rows) == int(spark.conf.get("spark.sql.shuffle.partitions"))
