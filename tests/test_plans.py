"""Tests for physical plan properties that matter at scale: pushdown, scan counts, shuffles and broadcasts."""

from __future__ import annotations

import re

import pytest

from channelbook.analytics.queries import rolling_roas
from channelbook.dataset import Dataset
from channelbook.marts import queries as marts
from channelbook.marts.performance import channel_performance_daily
from channelbook.quality.checks import (
    Completeness,
    ReferentialIntegrity,
    Uniqueness,
    ValueRange,
    run_checks,
)
from channelbook.schemas import CRM_SALES, WEB_EVENTS
from channelbook.session import BROADCAST_BYTES, configured
from channelbook.sources.lines import parse_lines
from tests.helpers import get_physical_plan


@pytest.fixture
def data(spark, awkward_dir):
    """Yield a dataset whose session prints untruncated plans and has automatic broadcast joins disabled."""
    with configured(
        spark,
        {
            "spark.sql.maxMetadataStringLength": 1000,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        yield Dataset(spark, awkward_dir)


def test_acquisition_mart_prunes_columns_and_pushes_down_purchase_filter(spark, data):
    plan = get_physical_plan(marts.customer_acquisition_cost(spark, data.folder))
    (event_scan,) = [line for line in plan.splitlines() if "web_events.parquet" in line]
    assert "EqualTo(event_type,purchase)" in event_scan
    assert event_scan.endswith(
        "struct<event_id:string,user_id:bigint,event_type:string,utm_channel:string>"
    )


def test_daily_mart_shuffles_each_input_once_after_partial_aggregation(data):
    plan = get_physical_plan(
        channel_performance_daily(data.raw("ad_spend"), data.raw("web_events"))
    )
    assert (
        plan.count("Exchange")
        == len(re.findall(r"Exchange.*\n.*partial_sum", plan))
        == 2
    )


def test_checks_on_same_table_share_one_scan(data):
    checks = [
        Uniqueness("spend", "campaign_id"),
        Completeness("spend", "clicks"),
        ValueRange("spend", "spend", 0),
    ]
    assert (
        get_physical_plan(run_checks({"spend": data.raw("ad_spend")}, checks)).count(
            "FileScan"
        )
        == 1
    )


def test_foreign_key_check_scans_each_table_once_without_join(data):
    check = ReferentialIntegrity(
        "web_events", "utm_campaign_id", "ad_spend", "campaign_id"
    )
    plan = get_physical_plan(run_checks(data.feeds(), [check]))
    assert plan.count("FileScan") == 2 and "Join" not in plan


@pytest.mark.parametrize(
    ("limit", "join"), [(10_000, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_campaigns_are_broadcast_only_within_size_limit(spark, data, limit, join):
    with configured(spark, {BROADCAST_BYTES: limit}):
        assert re.findall(
            r"\w+Join", get_physical_plan(marts.clean_web_events(spark, data.folder))
        ) == [join]


@pytest.mark.parametrize(
    ("feed", "parser", "calls"),
    [(WEB_EVENTS, "from_json", 1), (CRM_SALES, "regexp_extract", 2)],
)
def test_line_and_header_are_parsed_once_without_shuffle(
    spark, data, feed, parser, calls
):
    with configured(spark, {"spark.sql.debug.maxToStringFields": 1000}):
        plan = get_physical_plan(parse_lines(data.raw(feed.line_table), feed))
    assert plan.count(parser) == calls and "Exchange" not in plan


def test_campaigns_are_repartitioned_before_exploding_date_ranges(spark, data):
    plan = get_physical_plan(rolling_roas(spark, data.folder))
    assert re.search(
        r"Generate explode.*\n.*Exchange RoundRobinPartitioning.*REPARTITION_BY_NUM",
        plan,
    )
