"""Tests for cleaning, marts and report datasets, using a worked example and edge cases."""

from __future__ import annotations

import pytest

from channelbook.dataset import Dataset
from channelbook.marts import cleaning, performance, queries
from channelbook.marts.deal_history import deal_history, deals_as_of
from channelbook.quality import queries as quality
from tests.helpers import (
    assert_same_rows,
    at,
    day,
    deal_row,
    event_row,
    collect_rows,
    spend_row,
    table,
    write_dataset,
)


@pytest.fixture(scope="module")
def example(tmp_path_factory) -> str:
    spend = [
        spend_row("03-01", "GO-001", 60.0, impressions=600, clicks=None),
        spend_row("03-01", "GO-001", 60.0, impressions=600, clicks=6.0),
        spend_row("03-01", "GO-002", -10.0),
        spend_row("03-01", "FA-001", 40.0, "facebook_ads", 400, 4.0),
        spend_row("03-02", "TI-001", 30.0, "tiktok_ads", 300, None),
    ]
    events = [
        *[event_row("e1", "03-01 09:00", campaign="GO-001")] * 2,
        event_row("e2", "03-01 09:05", 1, "signup", "google_ads", "GO-002", 5.0),
        event_row("e3", "03-01 10:00", 1, "purchase", "google_ads", "GO-999", 20.0),
        event_row("e4", "03-01 11:00", 1, "purchase", "google_ads", "GO-001", 30.0),
        event_row("e5", "03-01 12:00", 1, "purchase", "facebook_ads", None, 50.0),
        event_row("e6", "03-02 08:00", 2, "purchase", "organic", None, 70.0),
        event_row("e7", "03-01 23:59:59", 3, "purchase", "google_ads", "GO-001", 10.0),
    ]
    deals = [
        deal_row("d1", 1, None, 100.0),
        deal_row("d1", 1, "03-01 12:00", 100.0),
        deal_row("d2", 2, "03-02 08:00", 70.0),
        deal_row("d3", 3, None, 10.0),
    ]
    feeds = {"ad_spend": spend, "web_events": events, "crm_sales": deals}
    return write_dataset(tmp_path_factory.mktemp("example"), feeds)


def test_quality_violations_are_counted_and_removed_by_cleaning(spark, example):
    warnings = quality.staging_checks(spark, example).orderBy("position")
    assert [row.n_violations for row in warnings.collect()] == [1, 2, 1, 1, 1, 1, 2]
    stages = [("Staging (raw)", 7, 0, 7), ("Marts (cleaned)", 5, 5, 0)]
    assert_same_rows(quality.quality_before_after(spark, example), stages)
    audit = [
        ("int_ad_spend", 5, 3, 2),
        ("int_web_events", 8, 7, 1),
        ("int_crm_sales", 4, 3, 1),
    ]
    assert_same_rows(queries.cleaning_audit(spark, example), audit)


def test_tags_of_campaigns_without_valid_spend_are_nulled(spark, example):
    tagged = queries.clean_web_events(spark, example).dropna(subset="utm_campaign_id")
    assert_same_rows(tagged.select("event_id"), [("e1",), ("e4",), ("e7",)])


def test_daily_mart_is_time_zone_independent(spark, example, as_if_huge):
    assert collect_rows(queries.channel_performance_daily(spark, example)) == [
        (day("03-01"), "facebook_ads", 40.0, 400, 4.0, 0, 0, 1, 50.0, 1.25),
        (day("03-01"), "google_ads", 60.0, 600, 6.0, 1, 1, 3, 60.0, 1.0),
        (day("03-02"), "organic", 0.0, 0, 0.0, 0, 0, 1, 70.0, None),
        (day("03-02"), "tiktok_ads", 30.0, 300, 0.0, 0, 0, 0, 0.0, 0.0),
    ]


def test_funnel_mart_counts_events_so_rates_can_exceed_one(spark, example):
    assert collect_rows(queries.funnel_conversion(spark, example)) == [
        ("facebook_ads", 0, 0, 1, None, None),
        ("google_ads", 1, 1, 3, 1.0, 3.0),
        ("organic", 0, 0, 1, None, None),
    ]


def test_acquisition_mart_counts_deal_value_once_per_purchase(spark, example):
    assert collect_rows(queries.customer_acquisition_cost(spark, example)) == [
        ("facebook_ads", 40.0, 1, 100.0, 40.0),
        ("google_ads", 60.0, 1, 200.0, 60.0),
        ("tiktok_ads", 30.0, 0, 0.0, None),
    ]


def test_rankings_are_sorted_with_null_costs_last(spark, example):
    assert collect_rows(
        queries.cac_ranking(spark, example).select("position", "channel", "cac_text")
    ) == [
        (1, "facebook_ads", "$40.00"),
        (2, "google_ads", "$60.00"),
        (3, "tiktok_ads", None),
    ]
    assert [
        row.overall_roas for row in queries.overall_roas(spark, example).collect()
    ] == [1.25, 1.0, 0.0]
    ranked_by_views = queries.funnel_ranking(spark, example).collect()
    assert [row.channel for row in ranked_by_views] == [
        "google_ads",
        "facebook_ads",
        "organic",
    ]


def test_clean_ad_spend_prefers_valid_row_over_negative_duplicate_and_keeps_zero_spend(
    spark,
):
    valid = [spend_row("03-01", spend=5.0), spend_row("03-02", spend=0.0)]
    invalid = [spend_row("03-01", spend=-5.0), spend_row("03-03", spend=None)]
    assert_same_rows(
        cleaning.clean_ad_spend(table(spark, "ad_spend", invalid + valid)), valid
    )


def test_spend_and_events_do_not_join_on_null_channel(spark):
    spend = table(spark, "ad_spend", [spend_row("03-01", channel=None)])
    events = table(spark, "web_events", [event_row("e1", "03-01 10:00", channel=None)])
    assert performance.channel_performance_daily(spend, events).count() == 2


def test_cleaning_is_idempotent(spark, awkward_dir):
    spend, events, deals = Dataset(spark, awkward_dir).cleaned().values()
    assert_same_rows(cleaning.clean_ad_spend(spend.repartition(5)), spend)
    assert_same_rows(cleaning.clean_web_events(events.repartition(5), spend), events)
    assert_same_rows(cleaning.clean_crm_sales(deals.repartition(5)), deals)


def test_deal_history_supports_point_in_time_queries(spark):
    open_deal = deal_row("d1")
    closed_deal = deal_row("d1", closed="03-02 10:00")
    updates = [
        (1, at("03-03 00:00"), *closed_deal, False),
        (2, at("03-05 00:00"), *closed_deal, True),
    ]
    history = deal_history(
        table(spark, "crm_sales", [open_deal]),
        table(spark, "crm_sales_updates", updates),
    )
    snapshots = [
        collect_rows(deals_as_of(history, at(as_of)))
        for as_of in ("03-02 23:59", "03-03 00:00", "03-05 00:00")
    ]
    assert snapshots == [[(*open_deal, True)], [(*closed_deal, False)], []]
