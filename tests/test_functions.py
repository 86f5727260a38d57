import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from ridelake.functions import (day_of, decode_codes, hours_between, minutes_between, month_of,
                                parse_epoch_or_text, parse_timestamp, period_label, row_hash, safe_cast,
                                strict_cast, surrogate_key, to_money, VENDOR_NAMES)


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_minutes_between_counts_minute_boundaries(spark):
    df = spark.createDataFrame(
        [(ts("2024-01-01 10:00:59"), ts("2024-01-01 10:01:01")),
         (ts("2024-01-01 10:00:00"), ts("2024-01-01 10:00:59")),
         (ts("2024-01-01 10:05:00"), ts("2024-01-01 10:00:30")),
         (ts("2024-01-01 23:59:59"), ts("2024-01-02 00:00:00")),
         (ts("2024-01-01 10:00:00"), None)],
        "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(minutes_between("a", "b")).collect()]
    assert got == [1, 0, -5, 1, None]


def test_hours_between_whole_seconds(spark):
    df = spark.createDataFrame([(ts("2024-11-01 00:00:00"), ts("2024-11-04 18:36:00"))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert df.select(F.round(hours_between("a", "b"), 1)).first()[0] == 90.6


def test_day_and_month_are_dates(spark):
    df = spark.createDataFrame([(ts("2024-03-15 23:59:59"),)], "t timestamp_ntz")
    r = df.select(day_of("t").alias("d"), month_of("t").alias("m")).first()
    assert r["d"] == dt.date(2024, 3, 15) and r["m"] == dt.date(2024, 3, 1)


def test_safe_cast_gives_null_on_bad_text(spark):
    # Codes as they may arrive in text files: plain, with a fraction, empty and junk.
    df = spark.createDataFrame([("1",), ("1.0",), ("",), ("x",), (None,)], "c string")
    got = [r[0] for r in df.select(safe_cast(safe_cast("c", "double"), "int")).collect()]
    assert got == [1, 1, None, None, None]


def test_strict_cast_fails_on_overflow(spark):
    ok = spark.createDataFrame([(5,), (None,)], "c bigint").select(strict_cast("c", "int")).collect()
    assert [r[0] for r in ok] == [5, None]
    bad = spark.createDataFrame([(2 ** 40,)], "c bigint").select(strict_cast("c", "int"))
    with pytest.raises(Exception):
        bad.collect()


def test_to_money_rounds_half_up_to_three_places(spark):
    df = spark.createDataFrame([(2.0005,), (-1.25,), (None,), (10000000.0,)], "x double")
    got = [r[0] for r in df.select(to_money("x")).collect()]
    assert got == [decimal.Decimal("2.001"), decimal.Decimal("-1.250"), None, decimal.Decimal("10000000.000")]


def test_row_hash_separator_and_nulls(spark):
    df = spark.createDataFrame([(1, 23, 1e7), (12, 3, 1e7), (None, None, None)], "a long, b long, c double")
    plain = [r[0] for r in df.select(row_hash(["a", "b", "c"], "", df.schema)).collect()]
    sep = [r[0] for r in df.select(row_hash(["a", "b", "c"], "|", df.schema)).collect()]
    assert plain[0] == plain[1]  # no separator: (1, 23) and (12, 3) collide
    assert sep[0] != sep[1]
    empty = spark.createDataFrame([("", "", "")], "a string, b string, c string")
    assert plain[2] == empty.select(row_hash(["a", "b", "c"])).first()[0]
    # Doubles are hashed through their decimal text, never '1.0E7'.
    text = spark.createDataFrame([("1", "23", "10000000.000")], "a string, b string, c string")
    assert plain[0] == text.select(row_hash(["a", "b", "c"])).first()[0]


def test_surrogate_key_distinguishes_null_from_empty(spark):
    df = spark.createDataFrame([(None, "a"), ("", "a"), (None, "a")], "x string, y string")
    keys = [r[0] for r in df.select(surrogate_key(["x", "y"])).collect()]
    assert keys[0] == keys[2] and keys[0] != keys[1]


def test_decode_codes_unlisted_is_null(spark):
    df = spark.createDataFrame([(1,), (2,), (4,), (5,), (None,)], "v int")
    got = [r[0] for r in df.select(decode_codes("v", VENDOR_NAMES)).collect()]
    assert got == ["Creative Mobile Technologies", "VeriFone Inc.", "Unknown/Other", None, None]


def test_parse_timestamp_is_exact(spark):
    df = spark.createDataFrame([("2025-10-01 00:33:23",), ("2025-10-01 00:33:23.5",), ("2025-10-01",),
                                ("junk",), (None,), ("2025-13-01 00:00:00",)], "s string")
    got = [r[0] for r in df.select(parse_timestamp("s")).collect()]
    assert got == [dt.datetime(2025, 10, 1, 0, 33, 23), None, None, None, None, None]


def test_parse_epoch_or_text(spark):
    df = spark.createDataFrame([("1727740800000",), ("2024-10-01 00:00:00",), ("nope",)], "s string")
    got = [r[0] for r in df.select(parse_epoch_or_text("s")).collect()]
    assert got[0] == got[1] == dt.datetime(2024, 10, 1, 0, 0) and got[2] is None


def test_period_label_pads_month(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 9),)], "d date")
    assert df.select(period_label("yellow", "d")).first()[0] == "yellow_tripdata_2024-03.csv"


def test_quarantine_separates_bad_casts(spark):
    from ridelake.quality.loads import quarantine_invalid
    # Text rows made up for the test, one with a malformed number.
    df = spark.createDataFrame([("1", "2.5"), ("x", "3"), (None, "y")], "a string, b string")
    good, bad = quarantine_invalid(df, {"a": "int", "b": "double"})
    assert [tuple(r) for r in good.collect()] == [(1, 2.5)]
    assert sorted(r["reason"] for r in bad.collect()) == ["bad_cast:a", "bad_cast:b"]
