"""Entry points that run the campaign, visitor and audience analyses on a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from channelbook.analytics import campaigns, confidence, reach, sessions, visitors
from channelbook.dataset import Dataset
from channelbook.marts.performance import channel_performance_daily

_CAMPAIGN_COLUMNS = ("timestamp", "event_type", "utm_campaign_id", "revenue")
_CHANNEL_COLUMNS = ("timestamp", "event_type", "utm_channel", "revenue")


def campaign_performance_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spend, conversions, revenue and ROAS per campaign and day."""
    dataset = Dataset(spark, data_dir)
    return campaigns.campaign_performance_daily(
        dataset.spend(), dataset.events(*_CAMPAIGN_COLUMNS)
    )


def campaign_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank campaigns within each channel by net return (revenue minus spend)."""
    dataset = Dataset(spark, data_dir)
    return campaigns.campaign_ranking(
        dataset.spend(), dataset.events("event_type", "utm_campaign_id", "revenue")
    )


def channel_performance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly, monthly and overall spend, revenue and ROAS, per channel and blended."""
    dataset = Dataset(spark, data_dir)
    return campaigns.channel_performance_rollup(
        channel_performance_daily(dataset.spend(), dataset.events(*_CHANNEL_COLUMNS))
    )


def rolling_roas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 7-day ROAS per campaign for every day from its first to its last spend date."""
    dataset = Dataset(spark, data_dir)
    return campaigns.rolling_roas(dataset.spend(), dataset.events(*_CAMPAIGN_COLUMNS))


def roas_confidence(
    spark: SparkSession, data_dir: str, n_resamples: int = 2000
) -> DataFrame:
    """Estimate each channel's ROAS confidence interval and probability of ranking first."""
    dataset = Dataset(spark, data_dir)
    events = dataset.events("user_id", "event_type", "utm_channel", "revenue")
    return confidence.roas_confidence(dataset.spend(), events, n_resamples)


def session_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions, bounces and converting sessions per day and entry channel."""
    return sessions.session_performance(
        Dataset(spark, data_dir).events("user_id", *_CHANNEL_COLUMNS)
    )


def user_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users at each ordered funnel stage (view, signup, purchase) by the channel of their first page view."""
    return visitors.user_funnel(Dataset(spark, data_dir).raw("web_events"))


def cohort_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payback on acquisition spend for weekly cohorts of first-time buyers."""
    dataset = Dataset(spark, data_dir)
    return visitors.cohort_payback(
        dataset.spend(), dataset.events("user_id", *_CHANNEL_COLUMNS)
    )


def approx_campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors and buyers per campaign."""
    dataset = Dataset(spark, data_dir)
    return reach.campaign_reach(dataset.spend(), dataset.raw("web_events"))


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 1-, 7- and 28-day distinct visitors per channel."""
    return reach.rolling_reach(Dataset(spark, data_dir).raw("web_events"))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the audience overlap for each pair of channels."""
    return reach.audience_overlap(Dataset(spark, data_dir).raw("web_events"))
