"""Batch jobs that run on a dataset directory. Each job reads back and returns its stored output.

``location`` is the warehouse to write to. It defaults to a new warehouse in the cluster's shared scratch directory.
"""

from __future__ import annotations

from contextlib import suppress
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelbook.dataset import Dataset
from channelbook.functions.events import FUNNEL_STAGES, event_channel
from channelbook.functions.money import money_sum, sum_or_zero
from channelbook.marts import deal_history as history
from channelbook.marts.cleaning import null_unknown_campaigns, valid_spend
from channelbook.operators.stacking import stack_tables, union_all
from channelbook.plans import daily_update, late_tags, merges
from channelbook.plans.deliveries import append_deliveries, select_new_events
from channelbook.plans.erasure import run_erasure
from channelbook.plans.refresh import (
    AUDIT_TABLE,
    RefreshOptions,
    Transform,
    run_backfill,
    run_full_refresh,
    run_transform,
)
from channelbook.plans.report import run_report
from channelbook.plans.staging import land_raw_files, stage_lines, stage_raw_files
from channelbook.plans.steps import run_steps
from channelbook.plans.update import update_warehouse
from channelbook.quality.checks import STALE_MESSAGE
from channelbook.quality.profiling import exact_column_profile
from channelbook.quality.suites import blocking_suite, freshness_suite
from channelbook.quality.summary import (
    BLOCKING_REPORT,
    QualityGateError,
    read_summary,
    flatten_summary,
)
from channelbook.schemas import (
    ACQUISITION_MART,
    AD_SPEND,
    CRM_SALES,
    DAILY_MART,
    FEEDS,
    FUNNEL_MART,
    MARTS,
    WEB_EVENTS,
    Feed,
)
from channelbook.session import materialize, new_scratch_path
from channelbook.sources.clients import open_as_client
from channelbook.sources.warehouse import Warehouse


def _create_raw_dir(spark: SparkSession, data_dir: str) -> str:
    """Write the dataset's feeds to a new raw directory as CSV and JSON Lines, and return its path."""
    raw_dir = new_scratch_path(spark, "raw")
    land_raw_files(spark, Dataset(spark, data_dir).feeds(), raw_dir)
    return raw_dir


def _load_feed(
    feed: Feed, spark: SparkSession, data_dir: str, location: str | None, strict: bool
) -> DataFrame:
    warehouse = Warehouse(spark, location)
    stage_lines(warehouse, feed, Dataset(spark, data_dir).raw(feed.line_table), strict)
    return warehouse.read(feed.staged)


def load_ad_spend(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Stage the spend CSV exports, quarantining malformed lines."""
    return _load_feed(AD_SPEND, spark, data_dir, location, strict)


def load_web_events(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Stage the JSON Lines event files, quarantining malformed lines."""
    return _load_feed(WEB_EVENTS, spark, data_dir, location, strict)


def load_crm_sales(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Stage the CRM CSV exports, quarantining malformed lines."""
    return _load_feed(CRM_SALES, spark, data_dir, location, strict)


def stage_raw_feeds(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Land the feeds as raw files, stage them, and return a profile of every staged column."""
    warehouse = Warehouse(spark, location)
    stage_raw_files(warehouse, _create_raw_dir(spark, data_dir))
    return stack_tables(
        {
            feed.staged: exact_column_profile(warehouse.read(feed.staged))
            for feed in FEEDS
        }
    )


def transform_warehouse(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build the cleaned tables and marts from the feeds, and return the row count audit."""
    warehouse = Warehouse(spark, location)
    run_transform(warehouse, feeds=Dataset(spark, data_dir).feeds())
    return warehouse.read(AUDIT_TABLE)


def elt_end_to_end(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Land the feeds as raw files, run a full refresh, and return the published daily mart."""
    warehouse = Warehouse(spark, location)
    run_full_refresh(warehouse, _create_raw_dir(spark, data_dir))
    return warehouse.read(DAILY_MART)


def elt_restart_after_stop(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Simulate failure recovery: stop a full refresh after its first cleaned table, then resume it.

    Return the published acquisition mart, which matches that of an uninterrupted run.
    """
    warehouse = Warehouse(spark, location)
    raw_dir = _create_raw_dir(spark, data_dir)
    run_full_refresh(warehouse, raw_dir, RefreshOptions(stop_after="clean_ad_spend"))
    run_full_refresh(warehouse, raw_dir)
    return warehouse.read(ACQUISITION_MART)


def backfill_from_raw_lines(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Backfill from the three raw archives, which include malformed lines, and return the published daily mart."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, location)
    run_backfill(warehouse, {feed.name: dataset.raw(feed.line_table) for feed in FEEDS})
    return warehouse.read(DAILY_MART)


def warehouse_report(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish the warehouse, build the report, and return the paid channels ranked by ROAS."""
    warehouse = Warehouse(spark, location)
    transform = Transform(warehouse, feeds=Dataset(spark, data_dir).feeds())
    run_steps(
        warehouse, [transform.warning_step(), *transform.steps()], transform.options
    )
    run_report(warehouse)
    return warehouse.read("overall_roas")


def append_new_events(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Store the events, append new events from later deliveries, and return the stored table."""
    dataset = Dataset(spark, data_dir)
    table = Warehouse(spark, location).table("received_web_events")
    table.replace(
        dataset.events().withColumn("received_at", F.lit(None).cast("timestamp_ntz"))
    )
    append_deliveries(table, dataset.raw("web_event_updates"))
    return table.read()


def upsert_ad_spend(
    spark: SparkSession, data_dir: str, location: str | None = None, n_batches: int = 2
) -> DataFrame:
    """Store the cleaned spend, upsert later exports in arrival order, and return the stored table."""
    dataset = Dataset(spark, data_dir)
    table = Warehouse(spark, location).table(AD_SPEND.cleaned)
    table.replace(dataset.spend(), partition_by="date")
    for batch in merges.split_into_batches(dataset.raw("ad_spend_updates"), n_batches):
        merges.merge_spend(table, batch)
    return table.read().select(*AD_SPEND.columns, "update_id")


def merge_crm_updates(
    spark: SparkSession, data_dir: str, location: str | None = None, n_batches: int = 2
) -> DataFrame:
    """Store the cleaned deals, merge later syncs in arrival order, and return the non-deleted deals."""
    dataset = Dataset(spark, data_dir)
    table = Warehouse(spark, location).table(merges.SYNCED_DEALS)
    table.replace(dataset.deals(), key=CRM_SALES.key)
    for batch in merges.split_into_batches(dataset.raw("crm_sales_updates"), n_batches):
        merges.merge_deals(table, batch)
    return merges.filter_live_deals(table.read()).select(
        *CRM_SALES.columns, "is_open_deal", "update_id"
    )


def deal_history(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Store every version of each deal with its validity period (SCD Type 2), and return the stored table."""
    dataset = Dataset(spark, data_dir)
    table = Warehouse(spark, location).table("deal_history")
    table.replace(
        history.deal_history(dataset.deals(), dataset.raw("crm_sales_updates"))
    )
    return table.read()


def refresh_daily_mart(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish the daily mart, update only the days affected by later deliveries, and return the stored mart."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, location)
    spend = dataset.spend()
    daily_update.publish_daily_mart(
        warehouse, spend, null_unknown_campaigns(dataset.events(), spend)
    )
    daily_update.update_daily_mart(
        warehouse, dataset.raw("ad_spend_updates"), dataset.raw("web_event_updates")
    )
    return warehouse.read(DAILY_MART)


def restore_late_campaign_tags(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Store the cleaned events, restore the tags of late-arriving campaigns, and return the updated events."""
    dataset = Dataset(spark, data_dir)
    table = Warehouse(spark, location).table(WEB_EVENTS.cleaned)
    late_tags.store_with_withheld_tags(table, dataset.events(), dataset.spend())
    late_tags.restore_tags(table, valid_spend(dataset.raw("ad_spend_updates")))
    return late_tags.read_restored_events(table)


def elt_incremental_update(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    second_run_from: datetime = datetime(2026, 5, 8),
) -> DataFrame:
    """Publish the warehouse, apply later deliveries in two runs, and return channel totals from all three marts."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, location)
    run_transform(warehouse, RefreshOptions(by_day=True), dataset.feeds())
    cutoff = F.lit(second_run_from.isoformat()).cast("timestamp_ntz")
    for is_second_run in (False, True):
        deliveries = zip(
            dataset.updates(),
            ("exported_at", "received_at", "exported_at"),
            strict=True,
        )
        update_warehouse(
            warehouse,
            *(
                df.filter((F.col(ts_col) >= cutoff) == is_second_run)
                for df, ts_col in deliveries
            ),
        )

    daily, funnel, acquisition = warehouse.read_together(MARTS)
    return (
        union_all([daily.select("channel", "spend", "revenue"), funnel, acquisition])
        .groupBy("channel")
        .agg(
            *(money_sum(name).alias(name) for name in ("spend", "revenue")),
            *(sum_or_zero(name).alias(name) for name in FUNNEL_STAGES),
            *(
                F.max(name).alias(name)
                for name in ("total_spend", "new_customers", "total_revenue", "cac")
            ),
        )
    )


def publish_for_sql_clients(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish the warehouse twice, and return the row counts per table and day as read by a plain SQL client."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, location)
    for _ in range(2):
        warehouse.replace_tables(dataset.staged())
        run_transform(warehouse)
    date_columns = {
        name: feed.dated_by for feed in FEEDS for name in (feed.staged, feed.cleaned)
    }
    date_columns |= dict.fromkeys(MARTS, "NULL") | {DAILY_MART: "date"}
    count_queries = [
        f"SELECT '{name}' AS table_name, CAST({column} AS date) AS date, count(*) AS n_rows FROM {name} GROUP BY 1, 2"
        for name, column in date_columns.items()
    ]
    return open_as_client(spark, warehouse.location).sql(
        " UNION ALL ".join(count_queries)
    )


def erase_users(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish the warehouse, erase every user who had a deal deleted, and return the remaining totals per channel."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, location)
    warehouse.replace_tables(dataset.staged())
    run_transform(warehouse)
    run_erasure(warehouse, dataset.raw("crm_sales_updates").filter("is_deleted"))

    daily, funnel, acquisition = warehouse.read_together(MARTS)
    event_counts = [
        warehouse.read(name).groupBy(event_channel()).agg(F.count("*").alias(column))
        for name, column in (
            (WEB_EVENTS.staged, "staged_events"),
            (WEB_EVENTS.cleaned, "events"),
        )
    ]
    return (
        union_all(
            [*event_counts, funnel, daily.select("channel", "revenue"), acquisition]
        )
        .groupBy("channel")
        .agg(
            *(
                sum_or_zero(name).alias(name)
                for name in ("staged_events", "events", "purchases")
            ),
            money_sum("revenue").alias("revenue"),
            F.max("new_customers").alias("new_customers"),
        )
    )


def freshness_gate(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    first_day: date = date(2026, 2, 2),
    as_of: date = date(2026, 5, 4),
    later_as_of: date = date(2026, 5, 11),
) -> DataFrame:
    """Run three refreshes: with the original feeds, with event updates, and with both event and spend updates.

    Stale spend blocks the second run from publishing. Return each run's freshness check results and published state.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, location)
    original, (spend_updates, event_updates, _) = dataset.feeds(), dataset.updates()
    events = original[WEB_EVENTS.name]
    with_events = original | {
        WEB_EVENTS.name: union_all(
            [events, materialize(select_new_events(events, event_updates))]
        )
    }
    fully_updated = with_events | {
        AD_SPEND.name: merges.with_spend_updates(dataset.spend(), spend_updates)
    }

    results = []
    for run, (feeds, day) in enumerate(
        [(original, as_of), (with_events, later_as_of), (fully_updated, later_as_of)], 1
    ):
        with suppress(QualityGateError):
            run_transform(
                warehouse,
                RefreshOptions(
                    blocking=blocking_suite() + freshness_suite(first_day, day)
                ),
                feeds,
            )
        funnel = warehouse.table(FUNNEL_MART)
        page_views = (
            funnel.read().agg(sum_or_zero("page_views")).first()[0]
            if funnel.exists()
            else None
        )
        checks = flatten_summary(read_summary(warehouse, BLOCKING_REPORT))
        results.append(
            checks.filter(F.col("check_name").startswith("freshness")).select(
                F.lit(run).alias("run"),
                "table_name",
                "n_violations",
                (~F.col("detail").startswith(STALE_MESSAGE)).alias("fresh"),
                F.col("check_passed").alias("passed"),
                "severity",
                (~F.col("check_passed") & (F.col("severity") == "fail")).alias("fatal"),
                (F.col("fatal_failures") == 0).alias("published"),
                F.lit(page_views).cast("long").alias("mart_page_views"),
            )
        )
    return union_all(results)
