"""Cleaning, mart and report queries that read directly from a dataset directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelbook.dataset import Dataset
from channelbook.marts import acquisition, cleaning, performance, reports
from channelbook.marts.deal_history import deal_history, deals_as_of
from channelbook.operators import stacking
from channelbook.schemas import ACQUISITION_MART, DAILY_MART, FEEDS, FUNNEL_MART

# Event columns required by each mart; the rest are pruned before deduplication.
_DAILY_COLUMNS = ("timestamp", "event_type", "utm_channel", "revenue")
_FUNNEL_COLUMNS = ("event_type", "utm_channel")
_BUYER_COLUMNS = ("user_id", "event_type", "utm_channel")


def valid_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw spend rows with a non-negative amount."""
    return cleaning.valid_spend(Dataset(spark, data_dir).raw("ad_spend"))


def flag_open_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each raw deal as open or closed."""
    return cleaning.flag_open_deals(Dataset(spark, data_dir).raw("crm_sales"))


def closed_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned deals that have closed."""
    return cleaning.closed_deals(Dataset(spark, data_dir).deals())


def clean_ad_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one valid spend row per campaign and day."""
    return Dataset(spark, data_dir).spend()


def clean_web_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events and set unknown campaign IDs to null."""
    dataset = Dataset(spark, data_dir)
    return cleaning.clean_web_events(dataset.raw("web_events"), dataset.spend())


def clean_crm_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per deal, with open deals flagged."""
    return Dataset(spark, data_dir).deals()


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows before and after each cleaning step."""
    dataset = Dataset(spark, data_dir)
    return cleaning.audit_row_counts(
        {feed.cleaned: dataset.raw(feed.name) for feed in FEEDS},
        dataset.cleaned("utm_campaign_id"),
    )


def daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend, impressions and clicks by day and channel."""
    return performance.daily_spend(Dataset(spark, data_dir).spend())


def daily_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate funnel counts and purchase revenue by day and channel."""
    return performance.daily_events(Dataset(spark, data_dir).events(*_DAILY_COLUMNS))


def spend_events_full_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join daily spend and daily events on date and channel."""
    return performance.spend_events_full_join(
        daily_spend(spark, data_dir), daily_events(spark, data_dir)
    )


def channel_performance_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily mart: spend, revenue and return on ad spend (ROAS) by day and channel."""
    dataset = Dataset(spark, data_dir)
    mart = performance.channel_performance_daily(
        dataset.spend(), dataset.events(*_DAILY_COLUMNS)
    )
    return mart.orderBy("date", F.asc_nulls_last("channel"))


def funnel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the funnel mart: page views, signups, purchases and conversion rates by channel."""
    mart = performance.funnel_conversion(
        Dataset(spark, data_dir).events(*_FUNNEL_COLUMNS)
    )
    return mart.orderBy(F.asc_nulls_last("channel"))


def channel_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total spend per channel."""
    return acquisition.channel_spend(Dataset(spark, data_dir).spend())


def channel_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customer counts and matched deal value by purchase channel, including unpaid channels."""
    dataset = Dataset(spark, data_dir)
    return acquisition.channel_customers(
        dataset.deals(), acquisition.buyer_channels(dataset.events(*_BUYER_COLUMNS))
    )


def spend_customers_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join spend totals to customer totals on channel."""
    return acquisition.spend_customers_left_join(
        channel_spend(spark, data_dir), channel_customers(spark, data_dir)
    )


def customer_acquisition_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the acquisition mart: customer acquisition cost (CAC) by channel."""
    dataset = Dataset(spark, data_dir)
    mart = acquisition.customer_acquisition_cost(
        dataset.spend(), dataset.events(*_BUYER_COLUMNS), dataset.deals()
    )
    return mart.orderBy(F.asc_nulls_last("channel"))


def acquisition_cost_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2026, 5, 8)
) -> DataFrame:
    """Build the acquisition mart from the CRM deal snapshot at ``as_of`` to reproduce historical figures."""
    dataset = Dataset(spark, data_dir)
    deals = deals_as_of(
        deal_history(dataset.deals(), dataset.raw("crm_sales_updates")), as_of
    )
    return acquisition.customer_acquisition_cost(
        dataset.spend(), dataset.events(*_BUYER_COLUMNS), deals
    )


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each staging table and mart."""
    marts = {
        DAILY_MART: channel_performance_daily(spark, data_dir),
        FUNNEL_MART: funnel_conversion(spark, data_dir),
        ACQUISITION_MART: customer_acquisition_cost(spark, data_dir),
    }
    return stacking.table_row_counts(Dataset(spark, data_dir).staged() | marts)


def deal_purchase_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the joined deals and purchases that underlie the acquisition mart."""
    dataset = Dataset(spark, data_dir)
    return acquisition.deal_purchase_join(
        dataset.deals(), dataset.events("user_id", *_DAILY_COLUMNS)
    )


def deals_from_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive one deal per buyer from the raw purchase events."""
    return acquisition.deals_from_purchases(Dataset(spark, data_dir).raw("web_events"))


def paid_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the daily mart to paid channels."""
    return reports.paid_channels(channel_performance_daily(spark, data_dir))


def spend_vs_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total spend and revenue per paid channel."""
    return reports.spend_vs_revenue(channel_performance_daily(spark, data_dir))


def overall_roas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank paid channels by overall return on ad spend."""
    return reports.overall_roas(channel_performance_daily(spark, data_dir))


def funnel_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank channels by page views, with conversion rates as percentages."""
    return reports.funnel_ranking(
        performance.funnel_conversion(Dataset(spark, data_dir).events(*_FUNNEL_COLUMNS))
    )


def cac_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank channels by CAC, with amounts formatted for reporting."""
    return reports.cac_ranking(
        acquisition.with_cac(spend_customers_left_join(spark, data_dir))
    )
