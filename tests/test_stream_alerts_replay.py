"""Surge alerts and the ride table from two overlapping logs."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ridelake.session import run_dir
from ridelake.sources import tables as T
from ridelake.streaming import messages as M
from ridelake.streaming import replay, streams_sql, surges
from ridelake.streaming.source import spool_message_log
from tests.helpers import compare, duck, normalised


def test_alerts_match_expected_sql(spark, sf001):
    ok, msg = compare(surges.zone_surge_alerts_job(spark, sf001), duck(sf001), streams_sql.ZONE_SURGE_ALERTS_SQL)
    assert ok and not msg.startswith("0 "), msg


def trips(spark, rows):
    return spark.createDataFrame([(dt.datetime(2025, 3, day, hour, 20, tzinfo=dt.timezone.utc), zone) for day, hour, zone in rows], "event_time timestamp, PULocationID int")


def alerts(spark, base):
    found = surges.read_alerts(spark, base).withColumn("at", F.date_format("window_start", "dd HH:mm"))
    return {(r["at"], r["pulocationid"]): (r["num_trips"], round(r["usual_trips"], 3)) for r in found.collect()}


def test_late_trips_add_revise_and_withdraw_alerts(spark):
    base = run_dir(spark, "test_surges")
    sink = surges.surge_sink(base)
    assert alerts(spark, base) == {}
    sink(trips(spark, [(3, 0, 9)] + [(10, 8, 1)] * 3 + [(10, 8, None)] * 2), 0)
    assert alerts(spark, base) == {(f"10 {t}", 1): (3, 0.0) for t in ("07:30", "07:45", "08:00", "08:15")}
    sink(trips(spark, [(10, 8, 1), (10, 8, None)]), 1)
    assert alerts(spark, base)["10 08:00", 1] == (4, 0.0) and alerts(spark, base)["10 08:00", None] == (3, 0.0)
    late = trips(spark, [(5, 8, 1)] * 14)
    for _ in range(2):  # a replayed batch counts once
        sink(late, 2)
        assert set(alerts(spark, base)) == {(f"10 {t}", None) for t in ("07:30", "07:45", "08:00", "08:15")}
    sink(trips(spark, []), 3)
    # An earlier first event gives the fifth a week of past.
    sink(trips(spark, [(1, 0, 9)] + [(8, 8, 2)] * 3), 4)
    sink(trips(spark, [(9, 8, 2)] * 7), 5)
    found = alerts(spark, base)
    assert found["08 08:00", 2] == (3, 0.0) and found["09 08:00", 2] == (7, round(3 / 7, 3))


def test_an_earlier_first_event_opens_days_to_alerts(spark):
    base = run_dir(spark, "test_surges_first")
    sink = surges.surge_sink(base)
    sink(trips(spark, [(10, 8, 1)] * 3), 0)
    assert alerts(spark, base) == {}
    sink(trips(spark, [(1, 8, 5)]), 1)
    assert alerts(spark, base)["10 08:00", 1] == (3, 0.0)


@pytest.mark.parametrize("seed", [1, 2])
def test_alerts_do_not_depend_on_batches(spark, seed):
    rng = random.Random(seed)
    rows = [(rng.randrange(1, 25), rng.choice([8, 9, 23]), rng.choice([1, 1, 2, None])) for _ in range(250)]
    found = []
    for parts in (1, 3):
        base = run_dir(spark, "test_surge_batches")
        sink = surges.surge_sink(base)
        for i in range(parts):
            sink(trips(spark, rows[i::parts]), i)
        found.append(alerts(spark, base))
    assert found[0] and found[0] == found[1]


def test_both_logs_give_each_message_once_in_any_order(spark, sf0001):
    """The live log is stopped midway and goes on from its checkpoint; both logs are then read again."""
    log = T.messages(spark, sf0001).where(F.col("topic") == M.GREEN_TOPIC)
    micros = F.unix_micros("timestamp")
    middle = log.select(micros.alias("t")).approxQuantile("t", [0.3, 0.6], 0.001)
    archive, live = log.where(micros <= int(middle[1])), log.where(micros > int(middle[0]))
    expected = M.decodable(M.decode_green_rides(log)).select(*replay.MESSAGE, *M.RIDE_COLUMNS).distinct()
    want = normalised(expected.collect())
    base = run_dir(spark, "test_replay")
    spool_message_log(live, f"{base}/live", 3)
    first, second = f"{base}/archive_first", f"{base}/live_first"

    replay.replay_archive(archive, first)
    replay.follow_live_log(spark, f"{base}/live/segment-*", first, f"{base}/checkpoint", files_per_batch=1, max_batches=1)
    replay.follow_live_log(spark, f"{base}/live/segment-*", first, f"{base}/checkpoint", files_per_batch=1)
    assert normalised(replay.read_rides(spark, first).collect()) == want

    replay.follow_live_log(spark, f"{base}/live/segment-*", second, f"{base}/checkpoint_second")
    replay.replay_archive(archive, second)
    replay.replay_archive(archive, second)
    replay.follow_live_log(spark, f"{base}/live/segment-*", second, f"{base}/checkpoint_third")
    assert normalised(replay.read_rides(spark, second).collect()) == want
    assert replay.read_rides(spark, f"{base}/nothing").collect() == []
