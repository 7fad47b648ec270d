"""Tests that sketch estimates stay within their error bounds of the exact results."""

from __future__ import annotations

import itertools

import pytest

from channelbook.analytics import queries as analytics
from channelbook.quality import queries as quality
from channelbook.schemas import FEEDS
from tests.helpers import collect_rows, run_sql


@pytest.fixture(params=["large", "awkward"])
def data_dir(request, data_root, awkward_dir) -> str:
    return str(data_root / "sf0.1") if request.param == "large" else awkward_dir


def index_by_key(result, n_key_columns: int) -> dict[tuple, tuple]:
    rows = collect_rows(result)
    values_by_key = {row[:n_key_columns]: row[n_key_columns:] for row in rows}
    assert len(values_by_key) == len(rows)
    return values_by_key


def assert_counts_close(estimated: dict, exact: dict) -> None:
    assert estimated.keys() == exact.keys()
    for key, counts in exact.items():
        for estimate, count in zip(estimated[key], counts, strict=True):
            assert abs(estimate - count) <= (max(2, 0.05 * count) if count else 0), key


def test_campaign_reach(spark, data_dir):
    exact_sql = """SELECT utm_campaign_id, count(DISTINCT user_id), count(DISTINCT user_id) FILTER (event_type = 'purchase')
               FROM web_events SEMI JOIN ad_spend ON utm_campaign_id = campaign_id AND spend >= 0 GROUP BY ALL"""
    estimated = analytics.approx_campaign_reach(spark, data_dir)
    assert_counts_close(
        index_by_key(estimated, 1), index_by_key(run_sql(data_dir, exact_sql), 1)
    )


def test_rolling_reach(spark, data_dir):
    exact_sql = """
    WITH visits AS (SELECT DISTINCT timestamp::DATE AS date, utm_channel AS channel, user_id FROM web_events)
    SELECT d.date, d.channel, count(DISTINCT user_id) FILTER (v.date = d.date),
           count(DISTINCT user_id) FILTER (v.date > d.date - 7), count(DISTINCT user_id)
    FROM (SELECT DISTINCT date, channel FROM visits) d
    JOIN visits v ON v.channel IS NOT DISTINCT FROM d.channel AND v.date BETWEEN d.date - 27 AND d.date GROUP BY ALL"""
    assert_counts_close(
        index_by_key(analytics.approx_rolling_reach(spark, data_dir), 2),
        index_by_key(run_sql(data_dir, exact_sql), 2),
    )


def test_audience_overlap(spark, data_dir):
    exact_sql = """SELECT utm_channel, list(DISTINCT user_id) FROM web_events
               WHERE user_id IS NOT NULL AND utm_channel IS NOT NULL GROUP BY ALL"""
    audiences = {
        channel: set(users)
        for channel, users in collect_rows(run_sql(data_dir, exact_sql))
    }
    estimated = index_by_key(analytics.approx_audience_overlap(spark, data_dir), 2)
    assert estimated.keys() == set(itertools.combinations(sorted(audiences), 2))
    for (a, b), (approx_union, approx_intersection) in estimated.items():
        union = len(audiences[a] | audiences[b])
        intersection = len(audiences[a] & audiences[b])
        assert max(
            abs(approx_union - union), abs(approx_intersection - intersection)
        ) <= max(2, 0.05 * union)
        assert 0 <= approx_intersection <= approx_union


def test_column_profile(spark, data_dir):
    profile = index_by_key(quality.approx_column_profile(spark, data_dir), 2)
    assert profile.keys() == {
        (feed.name, column) for feed in FEEDS for column in feed.columns
    }
    for (name, column), (*metrics, estimate) in profile.items():
        exact_sql = f"SELECT count(*), count(*) - count({column}), count(DISTINCT {column}) FROM {name}"
        ((n_rows, n_nulls, n_distinct),) = collect_rows(run_sql(data_dir, exact_sql))
        assert metrics == [n_rows, n_nulls, n_nulls / n_rows]
        assert abs(estimate - n_distinct) <= 0.05 * n_distinct


def test_dominant_sources(spark, data_dir):
    exact_sql = " UNION ALL ".join(
        f"""SELECT '{column}', {column}::VARCHAR, count(*) FROM web_events WHERE {column} IS NOT NULL
            GROUP BY {column} HAVING count(*) > 0.002 * (SELECT count(*) FROM web_events)"""
        for column in ("user_id", "utm_campaign_id")
    )
    assert index_by_key(
        quality.approx_dominant_sources(spark, data_dir), 2
    ) == index_by_key(run_sql(data_dir, exact_sql), 2)


def test_order_value_quantiles(spark, data_dir):
    exact_sql = """SELECT utm_channel, list(revenue) FROM (SELECT DISTINCT * FROM web_events)
               WHERE event_type = 'purchase' AND revenue IS NOT NULL GROUP BY ALL"""
    orders = index_by_key(run_sql(data_dir, exact_sql), 1)
    estimated = index_by_key(quality.approx_order_value_quantiles(spark, data_dir), 1)
    assert estimated.keys() == orders.keys()
    for channel, (n, *quantiles) in estimated.items():
        (values,) = orders[channel]
        assert n == len(values) and quantiles == sorted(quantiles)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert quantile in values
            assert sum(value < quantile for value in values) / n <= probability + 0.005
            assert sum(value <= quantile for value in values) / n >= probability - 0.005
