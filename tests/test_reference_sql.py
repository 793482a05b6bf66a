"""Every table job against its reference SQL (DuckDB) on the small and the odd tables."""

import os

import pytest

from tests.oracle import assert_same_bag
from tributary.plans import cells, clickstream, movies, text, weblog_sql


def test_dashboard_series_is_in_time_order(spark, sf001):
    assert_same_bag(clickstream.clickstream_dashboard_series(spark, sf001), sf001,
                    weblog_sql.DASHBOARD_SERIES_SQL, ordered=True)


def test_tagged_rows_add_up(spark, sf001):
    tagged = clickstream.metrics_union_tagged(spark, sf001).count()
    parts = sum(f(spark, sf001).count() for f in (clickstream.active_sessions_per_second,
                                                  clickstream.ad_rate_per_second,
                                                  clickstream.request_rate_per_second,
                                                  clickstream.error_rate_per_second))
    assert tagged == parts
