"""Tests that incremental loads produce the same tables regardless of batching, order, replay or interruption."""

from __future__ import annotations

import logging

import pytest

from channelbook.dataset import Dataset
from channelbook.marts import plain_sql as marts_sql
from channelbook.marts.cleaning import clean_web_events, valid_spend
from channelbook.operators.stacking import union_all
from channelbook.plain_sql import KNOWN_TAG
from channelbook.plans import late_tags, merges, plain_sql
from channelbook.plans.daily_update import publish_daily_mart, update_daily_mart
from channelbook.plans.deliveries import DeliveryCounts, append_deliveries
from channelbook.plans.refresh import (
    BUYERS,
    CUSTOMERS,
    WITHHELD_EVENTS,
    RefreshOptions,
    Transform,
    run_transform,
)
from channelbook.plans.update import update_warehouse
from channelbook.quality.summary import QualityGateError
from channelbook.schemas import (
    ACQUISITION_MART,
    AD_SPEND,
    DAILY_MART,
    FUNNEL_MART,
    MARTS,
)
from channelbook.session import configured
from tests.helpers import (
    Crash,
    assert_matches_sql,
    assert_same_rows,
    at,
    day,
    deal_row,
    event_row,
    failing_commits,
    recorded_scans,
    collect_rows,
    count_rows_on_disk,
    shuffles_of_writes,
    spend_row,
    table,
    write_dataset,
)


def assert_merge_recovers_and_is_idempotent(merge, target, updates) -> None:
    batches = list(merges.split_into_batches(updates, 3))
    merge(target, batches[2])
    with failing_commits(lambda name: True), pytest.raises(Crash):
        merge(target, batches[1])
    merge(target, batches[1])
    merge(target, batches[0])
    assert merge(target, updates) == merges.MergeCounts(0, 0, updates.count())


def test_spend_merge_is_order_independent(spark, awkward_dir, warehouse):
    data = Dataset(spark, awkward_dir)
    target = warehouse.table("spend")
    target.replace(data.spend(), "date")
    assert_merge_recovers_and_is_idempotent(
        merges.merge_spend, target, data.raw("ad_spend_updates")
    )
    assert_matches_sql(
        target.read().drop("exported_at"), awkward_dir, plain_sql.UPSERT_AD_SPEND
    )


def test_deal_merge_is_order_independent_and_preserves_deletes(
    spark, awkward_dir, warehouse
):
    data = Dataset(spark, awkward_dir)
    target = warehouse.table("deals")
    target.replace(data.deals(), key=["deal_id"])
    assert_merge_recovers_and_is_idempotent(
        merges.merge_deals, target, data.raw("crm_sales_updates")
    )
    assert_matches_sql(
        merges.filter_live_deals(target.read()).drop("exported_at"),
        awkward_dir,
        plain_sql.MERGE_CRM_UPDATES,
    )


def test_merge_returns_row_counts_and_rewrites_only_changed_partitions(
    spark, warehouse
):
    target = warehouse.table("spend")
    target.replace(
        table(spark, "ad_spend", [spend_row("03-01"), spend_row("03-02")]), "date"
    )
    unchanged_folder = target.folders()[0]
    amounts = [("03-01", -1.0), ("03-02", 1.0), ("03-02", 2.0), ("03-03", 3.0)]
    rows = [spend_row(date, spend=amount) for date, amount in amounts]
    updates = table(
        spark,
        "ad_spend_updates",
        [(n, at("03-04 08:00"), *row) for n, row in enumerate(rows)],
    )
    assert merges.merge_spend(target, updates) == merges.MergeCounts(
        inserted=1, replaced=1, ignored=2
    )
    assert unchanged_folder in target.folders()


def test_interrupted_or_replayed_delivery_creates_no_duplicates(spark, warehouse):
    existing = (*event_row("old", "03-01 10:00"), None)
    first_delivered = (*event_row("new", "01-01 10:00", user=1), at("03-02 09:00"))
    other = (*event_row("other", "03-03 08:00"), at("03-03 09:00"))
    duplicates = [
        (*event_row("new", "01-01 10:00", user=2), at("03-03 09:00")),
        (*existing[:-1], at("03-04 09:00")),
        first_delivered,
    ]
    deliveries = table(
        spark, "web_event_updates", [*duplicates, other, first_delivered]
    )
    target = warehouse.table("events")
    target.replace(table(spark, "web_event_updates", [existing]))
    (original_folder,) = target.folders()

    with failing_commits(lambda name: target.version() == 2), pytest.raises(Crash):
        append_deliveries(target, deliveries)
    expected_log = [
        DeliveryCounts(day("03-02"), 0, 2),
        DeliveryCounts(day("03-03"), 1, 1),
        DeliveryCounts(day("03-04"), 0, 1),
    ]
    assert append_deliveries(target, deliveries) == expected_log
    assert not any(delivery.added for delivery in append_deliveries(target, deliveries))
    assert_same_rows(target.read(), [existing, first_delivered, other])
    assert original_folder in target.folders()


def test_daily_mart_update_recovers_from_crash_at_each_commit(
    spark, awkward_dir, warehouse
):
    data = Dataset(spark, awkward_dir)
    updates = data.raw("ad_spend_updates"), data.raw("web_event_updates")
    publish_daily_mart(
        warehouse, data.spend(), clean_web_events(data.raw("web_events"), data.spend())
    )
    for failing_table in (DAILY_MART, "int_ad_spend", "int_web_events"):
        with failing_commits(failing_table.__eq__), pytest.raises(Crash):
            update_daily_mart(warehouse, *updates)
    update_daily_mart(warehouse, *updates)
    assert update_daily_mart(warehouse, *updates) == []
    assert_matches_sql(
        warehouse.read(DAILY_MART), awkward_dir, plain_sql.REFRESH_DAILY_MART
    )


def test_update_rewrites_only_affected_partitions_after_quality_gate_passes(
    spark, warehouse
):
    visit = event_row("e1", "03-01 10:00")
    publish_daily_mart(
        warehouse,
        table(spark, "ad_spend", [spend_row("03-01"), spend_row("03-02")]),
        table(spark, "web_events", [visit]),
    )
    mart = warehouse.table(DAILY_MART)
    original_folders = mart.folders()
    channel_update = table(
        spark,
        "ad_spend_updates",
        [(1, at("03-05 08:00"), *spend_row("03-02", channel="tiktok_ads"))],
    )

    null_id_events = table(
        spark,
        "web_event_updates",
        [(*event_row(None, "03-02 10:00"), at("03-05 08:00"))],
    )
    with pytest.raises(QualityGateError):
        update_daily_mart(warehouse, channel_update, null_id_events)
    assert mart.folders() == original_folders

    redelivered = table(spark, "web_event_updates", [(*visit, at("03-05 08:00"))])
    assert update_daily_mart(warehouse, channel_update, redelivered) == ["2026-03-02"]
    assert mart.folders()[0] == original_folders[0]
    expected = [(day("03-01"), "google_ads"), (day("03-02"), "tiktok_ads")]
    assert_same_rows(mart.read().select("date", "channel"), expected)


@pytest.mark.parametrize("is_adaptive", [True, False])
def test_update_handles_batch_with_only_new_partitions(spark, warehouse, is_adaptive):
    publish_daily_mart(
        warehouse,
        table(spark, "ad_spend", [spend_row("03-01")]),
        table(spark, "web_events", []),
    )
    spend = table(
        spark, "ad_spend_updates", [(1, at("03-03 08:00"), *spend_row("03-02"))]
    )
    events = table(
        spark,
        "web_event_updates",
        [(*event_row("e1", "03-02 10:00"), at("03-02 10:01"))],
    )
    with configured(spark, {"spark.sql.adaptive.enabled": is_adaptive}):
        assert update_daily_mart(warehouse, spend, events) == ["2026-03-02"]
    assert_same_rows(
        warehouse.read(DAILY_MART).select("date", "page_views"),
        [(day("03-01"), 0), (day("03-02"), 1)],
    )


def test_restated_spend_recounts_events_only_where_channel_spend_was_removed(
    spark, warehouse, caplog
):
    caplog.set_level(logging.INFO, "channelbook")
    spend = table(spark, "ad_spend", [spend_row("03-01"), spend_row("03-02")])
    events = [
        event_row("e1", "03-01 10:00", 1, "purchase", revenue=8.0),
        event_row("e2", "03-02 10:00", 1, "refund"),
    ]
    publish_daily_mart(warehouse, spend, table(spark, "web_events", events))
    restated = [spend_row("03-01", spend=4.0), spend_row("03-02", channel="tiktok_ads")]
    updates = table(
        spark,
        "ad_spend_updates",
        [(n, at("03-05 08:00"), *row) for n, row in enumerate(restated)],
    )
    update_daily_mart(warehouse, updates, table(spark, "web_event_updates", []))
    assert f"{DAILY_MART}: 2 days rewritten, events recounted on 1" in caplog.messages
    assert_same_rows(
        warehouse.read(DAILY_MART).select("date", "channel", "roas"),
        [
            (day("03-01"), "google_ads", 2.0),
            (day("03-02"), "google_ads", None),
            (day("03-02"), "tiktok_ads", 0.0),
        ],
    )


def test_restore_tags_is_idempotent_and_matches_full_recompute(
    spark, awkward_dir, warehouse
):
    data = Dataset(spark, awkward_dir)
    target = warehouse.table("events")
    late_spend = valid_spend(data.raw("ad_spend_updates"))
    late_tags.store_with_withheld_tags(target, data.events(), data.spend())
    unchanged_folder = target.folders()[0]
    late_tags.restore_tags(target, late_spend)
    late_tags.restore_tags(target, late_spend)
    expected = clean_web_events(
        data.raw("web_events"), union_all([data.spend(), late_spend])
    )
    assert_same_rows(target.read().drop(late_tags.WITHHELD_TAG), expected)
    assert unchanged_folder in target.folders()


def test_deal_merge_writes_only_updated_rows(spark, warehouse):
    target = warehouse.table("deals")
    target.replace(
        table(spark, "crm_sales", [deal_row(f"d{n}") for n in range(5000)]),
        key=["deal_id"],
    )
    updates = [
        (n, at("03-04 08:00"), *deal_row(f"d{50 * n}", value=1.0), False)
        for n in range(100)
    ]
    merges.merge_deals(target, table(spark, "crm_sales_updates", updates))
    assert count_rows_on_disk(warehouse.location, "deals") == 5100
    assert_same_rows(
        target.read().groupBy("deal_value").count(), [(1.0, 100), (100.0, 4900)]
    )


def test_warehouse_update_is_atomic_and_matches_full_rebuild(
    spark, awkward_dir, warehouse
):
    data = Dataset(spark, awkward_dir)
    spend, events, deals = data.updates()
    run_transform(warehouse, RefreshOptions(by_day=True), data.feeds())
    update_warehouse(
        warehouse,
        spend.filter("update_id > 99"),
        events.limit(0),
        deals.filter("update_id > 99"),
    )

    versions = {
        name: warehouse.table(name).version() for name in warehouse.table_names()
    }
    with failing_commits(ACQUISITION_MART.__eq__, just_after=True), pytest.raises(
        Crash
    ):
        update_warehouse(warehouse, spend, events, deals)
    assert versions == {
        name: warehouse.table(name).version() for name in warehouse.table_names()
    }

    update_warehouse(warehouse, spend, events, deals)
    rebuild_queries = {
        "int_web_events": f"SELECT * REPLACE ({KNOWN_TAG} AS utm_campaign_id) FROM once",
        "int_crm_sales": "FROM deals",
        DAILY_MART: marts_sql.DAILY_MART_BODY,
        FUNNEL_MART: marts_sql.FUNNEL_MART_BODY,
        ACQUISITION_MART: marts_sql.ACQUISITION_MART_BODY,
    }
    for name, query in rebuild_queries.items():
        assert_matches_sql(
            warehouse.read(name), awkward_dir, f"WITH {plain_sql.UPDATED} {query}"
        )
    stored_spend = warehouse.read(AD_SPEND.cleaned).select(AD_SPEND.columns)
    assert_matches_sql(
        stored_spend, awkward_dir, f"WITH {plain_sql.UPDATED} FROM spend"
    )


def test_update_is_rejected_on_quality_gate_failure_or_incomplete_refresh(
    spark, empty_dir, warehouse
):
    data = Dataset(spark, empty_dir)
    spend, events, _ = data.updates()
    valid_events = table(
        spark,
        "web_event_updates",
        [(*event_row("e", "03-02 10:00"), at("03-05 08:00"))],
    )
    null_id_deals = table(
        spark, "crm_sales_updates", [(1, at("03-05 08:00"), *deal_row(None), False)]
    )
    run_transform(warehouse, RefreshOptions(by_day=True), data.feeds())
    with pytest.raises(QualityGateError):
        update_warehouse(warehouse, spend, valid_events, null_id_deals)
    assert [collect_rows(mart) for mart in warehouse.read_together(MARTS)] == [
        [],
        [],
        [],
    ]
    with pytest.raises(ValueError, match="other marts"):
        update_daily_mart(warehouse, spend, events)
    run_transform(
        warehouse,
        RefreshOptions(by_day=True, stop_after="clean_ad_spend"),
        data.feeds(),
    )
    with pytest.raises(ValueError, match="stopped before it published"):
        update_warehouse(warehouse, *data.updates())


def test_restoring_tags_does_not_shuffle_entire_partition(spark, empty_dir, warehouse):
    data = Dataset(spark, empty_dir)
    events = [
        event_row(f"e{n}", "03-01 10:00", campaign="GO-1" if n < 5 else None)
        for n in range(2000)
    ]
    feeds = data.feeds() | {"web_events": table(spark, "web_events", events)}
    run_transform(warehouse, RefreshOptions(by_day=True), feeds)
    late_spend = table(
        spark, "ad_spend_updates", [(1, at("03-05 08:00"), *spend_row("03-01"))]
    )
    with configured(spark, {"spark.sql.adaptive.enabled": False}), shuffles_of_writes(
        "/int_web_events/"
    ) as shuffle_sizes:
        update_warehouse(warehouse, late_spend, *data.updates()[1:])
    assert_same_rows(warehouse.read("int_web_events"), events)
    assert max(shuffle_sizes) < 50


def test_partitioned_refresh_reuses_deduplicated_events_and_buyers(
    spark, warehouse, tmp_path
):
    unique_events = [
        event_row("e1", "03-01 10:00", 1, "purchase", campaign="GO-1"),
        event_row("e2", "03-01 10:00", 1, "purchase", campaign="GO-2"),
        event_row(None, "03-01 10:00", None, "purchase", channel=None, campaign="GO-2"),
    ]
    duplicates = [
        event_row("e1", "03-02 10:00", campaign="GO-2"),
        event_row("e2", "03-02 10:00", campaign="GO-1"),
        *unique_events,
    ]
    rows = {
        "ad_spend": [spend_row("03-01")],
        "web_events": duplicates + unique_events,
        "crm_sales": [
            deal_row("d1", closed="03-02 09:00"),
            deal_row("d2", None, "03-02 09:00"),
        ],
    }
    transform = Transform(
        warehouse,
        RefreshOptions(by_day=True),
        Dataset(spark, write_dataset(tmp_path, rows)).feeds(),
    )
    transform.clean_spend()
    transform.clean_deals()
    with recorded_scans(spark) as scans:
        transform.clean_events()
        transform.publish()
    assert_same_rows(warehouse.read(WITHHELD_EVENTS), unique_events[1:])
    assert_same_rows(warehouse.read(BUYERS), [(1, "google_ads", 2)])
    assert_same_rows(warehouse.read(CUSTOMERS), [("google_ads", 1, 200.0)])
    assert (scans.count("web_events"), scans.count("int_web_events")) == (5, 2)


def test_update_applies_restated_spend_and_restored_tags_once(
    spark, warehouse, tmp_path
):
    events = [
        event_row("e1", "03-01 10:00", campaign="GO-2"),
        event_row("e2", "03-01 11:00", None, channel=None),
    ]
    late_event = event_row("e3", "03-02 10:00")
    late_spend = [spend_row("03-01", "GO-2"), spend_row("03-01", spend=4.0)]
    rows = {
        "ad_spend": [spend_row("03-01"), spend_row("03-02")],
        "web_events": events,
        "ad_spend_updates": [
            (n, at("03-05 08:00"), *row) for n, row in enumerate(late_spend)
        ]
        * 2,
        "web_event_updates": [(*late_event, at("03-05 08:00"))] * 2,
    }
    data = Dataset(spark, write_dataset(tmp_path, rows))
    run_transform(warehouse, RefreshOptions(by_day=True), data.feeds())
    with recorded_scans(spark) as scans:
        update_warehouse(warehouse, *data.updates())
    assert_same_rows(warehouse.read("int_web_events"), [*events, late_event])
    assert_same_rows(
        warehouse.read(DAILY_MART).select("date", "channel", "spend", "page_views"),
        [
            (day("03-01"), "google_ads", 14.0, 1),
            (day("03-01"), None, 0.0, 1),
            (day("03-02"), "google_ads", 10.0, 1),
        ],
    )
    assert (scans.count("int_web_events"), scans.count("int_ad_spend")) == (5, 6)
