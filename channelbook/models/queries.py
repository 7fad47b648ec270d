"""Queries that fit models on a dataset directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from channelbook.dataset import Dataset
from channelbook.models import clicks, media_mix, propensity, response

# By default, data on or after this date is held out from training for evaluation.
HOLDOUT_START = date(2026, 4, 20)


def impute_missing_clicks(
    spark: SparkSession, data_dir: str, train_before: date = HOLDOUT_START
) -> DataFrame:
    """Estimate clicks for each campaign and day, and impute missing values."""
    return clicks.impute_missing_clicks(Dataset(spark, data_dir).spend(), train_before)


def purchase_propensity(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Predict each known user's purchase probability for the two weeks starting at ``cutoff``."""
    return propensity.purchase_propensity(
        Dataset(spark, data_dir).events("timestamp", "user_id", "event_type"), cutoff
    )


def spend_response_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each channel's traffic response to daily campaign spend."""
    dataset = Dataset(spark, data_dir)
    return response.spend_response_curves(
        dataset.spend(), dataset.events("timestamp", "event_type", "utm_campaign_id")
    )


def media_mix_budget(
    spark: SparkSession, data_dir: str, carry_over_days: int = 28
) -> DataFrame:
    """Estimate each channel's incremental revenue with a confidence interval and propose its next four-week budget."""
    dataset = Dataset(spark, data_dir)
    events = dataset.events("timestamp", "event_type", "utm_campaign_id", "revenue")
    return media_mix.media_mix_budget(
        dataset.spend(), events, carry_over_days=carry_over_days
    )
