"""Entry points that run each streaming job over all available input in a dataset directory and return its output.

``location`` is the target warehouse and defaults to a new one in the cluster's shared scratch directory. When rerun
with the same location, a job resumes from its checkpoint and reads only the new files in its source table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from channelbook.dataset import Dataset
from channelbook.operators.stacking import union_all
from channelbook.schemas import ACQUISITION_MART, DAILY_MART, WEB_EVENTS
from channelbook.sources.warehouse import Warehouse
from channelbook.streaming import aggregates, crm, ingest, monitor, visits


def stream_ingest_event_lines(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stage incoming JSON Lines events and return the loaded and rejected line counts for each file."""
    warehouse = Warehouse(spark, location)
    ingest.ingest_event_lines(
        Dataset(spark, data_dir).stream("web_event_lines"), warehouse
    ).awaitTermination()
    return ingest.ingested_files(warehouse)


def stream_clean_events(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Deduplicate the at-least-once event stream into the cleaned events table."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, location)
    ingest.clean_events(
        dataset.stream("web_events"), dataset.spend(), warehouse
    ).awaitTermination()
    return warehouse.read(WEB_EVENTS.cleaned)


def stream_channel_performance(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Incrementally update the daily mart from the event stream."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, location)
    aggregates.channel_performance(
        dataset.stream("web_events"), dataset.spend(), warehouse
    ).awaitTermination()
    return warehouse.read(DAILY_MART)


def stream_sliding_funnel(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Compute funnel metrics per channel over a one-hour window that slides every 15 minutes."""
    warehouse = Warehouse(spark, location)
    aggregates.sliding_funnel(
        Dataset(spark, data_dir).stream("web_events"), warehouse
    ).awaitTermination()
    return warehouse.read(aggregates.SLIDING_FUNNEL)


def stream_deals_from_purchases(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Update each buyer's running deal totals from the purchase stream."""
    warehouse = Warehouse(spark, location)
    aggregates.running_deals(
        Dataset(spark, data_dir).stream("web_events"), warehouse
    ).awaitTermination()
    return warehouse.read(aggregates.RUNNING_DEALS)


def stream_sessions(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Sessionize the event stream, merging sessions that a late event connects."""
    warehouse = Warehouse(spark, location)
    visits.track_sessions(
        Dataset(spark, data_dir).stream("web_events"), warehouse
    ).awaitTermination()
    return warehouse.read(visits.SESSIONS)


def stream_signup_conversions(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Match streaming signups to the first purchase that follows within a week."""
    warehouse = Warehouse(spark, location)
    visits.match_signups(
        Dataset(spark, data_dir).stream("web_events"), warehouse
    ).awaitTermination()
    return warehouse.read(visits.SIGNUP_CONVERSIONS)


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Report redeliveries, orphan campaigns and null user ids in the event update stream by arrival hour."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, location)
    all_spend = union_all([dataset.raw("ad_spend"), dataset.raw("ad_spend_updates")])
    monitor.monitor_quality(
        dataset.stream("web_event_updates"), all_spend, warehouse
    ).awaitTermination()
    return warehouse.read(monitor.HOURLY_QUALITY)


def stream_acquisition_cost(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Incrementally update the acquisition mart from the CRM update stream."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, location)
    events = dataset.events("user_id", "event_type", "utm_channel")
    crm_updates = dataset.stream("crm_sales_updates")
    crm.acquisition_cost(
        crm_updates, dataset.spend(), events, dataset.deals(), warehouse
    ).awaitTermination()
    return warehouse.read(ACQUISITION_MART)
