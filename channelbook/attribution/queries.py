"""Queries that run the attribution models on the events in a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from channelbook.attribution import coalitions, last_touch, markov, multi_touch, paths
from channelbook.dataset import Dataset

_JOURNEY_COLUMNS = ("timestamp", "user_id", "event_type", "revenue")


def _read_channel_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).events(*_JOURNEY_COLUMNS, "utm_channel")


def _read_spend_and_campaign_events(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    dataset = Dataset(spark, data_dir)
    return dataset.spend(), dataset.events(*_JOURNEY_COLUMNS, "utm_campaign_id")


def last_touch_cac(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer acquisition cost per channel, crediting each closed deal once."""
    data = Dataset(spark, data_dir)
    return last_touch.last_touch_cac(
        data.spend(), data.events("timestamp", "user_id", "utm_channel"), data.deals()
    )


def last_paid_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the buyer's last paid touch within a 7-day lookback window."""
    return last_touch.last_paid_touch_attribution(
        *_read_spend_and_campaign_events(spark, data_dir)
    )


def multi_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per channel under four rule-based attribution models."""
    return multi_touch.multi_touch_attribution(_read_channel_events(spark, data_dir))


def time_decay_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and ROAS per campaign using time-decay attribution."""
    return multi_touch.time_decay_attribution(
        *_read_spend_and_campaign_events(spark, data_dir)
    )


def conversion_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion rate of each distinct channel path."""
    return paths.conversion_paths(_read_channel_events(spark, data_dir))


def conversion_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days to conversion per channel, to help choose an attribution lookback window."""
    return paths.conversion_lag(_read_channel_events(spark, data_dir))


def markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute conversions to channels by their Markov chain removal effect."""
    return markov.markov_attribution(_read_channel_events(spark, data_dir))


def campaign_conversion_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each campaign eventually leads to a purchase."""
    return markov.campaign_conversion_chain(
        *_read_spend_and_campaign_events(spark, data_dir)
    )


def shapley_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the conversion rate to channels by their Shapley values."""
    return coalitions.shapley_attribution(_read_channel_events(spark, data_dir))


def logistic_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how each channel's presence in a journey affects the odds of a purchase."""
    return coalitions.logistic_attribution(_read_channel_events(spark, data_dir))
