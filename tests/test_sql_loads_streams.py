"""Loads, layout, API, feature and stream jobs against their expected-result SQL at the smallest scale."""

import pytest
from ridelake.plans import layout
from ridelake.streaming import jobs as streams
from ridelake.streaming import streams_sql
from tests.helpers import compare, duck


def test_stream_expected_sql_on_odd_tables(spark, odd_dir):
    ok, msg = compare(streams.tumbling_zone_counts_job(spark, odd_dir), duck(odd_dir),
                      streams_sql.TUMBLING_ZONE_COUNTS_SQL)
    assert ok, msg
    ok, msg = compare(streams.zone_sessions_job(spark, odd_dir), duck(odd_dir), streams_sql.ZONE_SESSIONS_SQL)
    assert ok, msg
