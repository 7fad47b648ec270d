"""Datasets for the channel report. Inputs are aggregated marts, so rankings sort only one row per channel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelbook.functions.events import FUNNEL_STAGES
from channelbook.functions.money import money_sum, rounded_ratio
from channelbook.functions.text import dollar_text
from channelbook.schemas import PAID_CHANNELS


def paid_channels(
    mart: DataFrame, channels: Sequence[str] = PAID_CHANNELS
) -> DataFrame:
    """Filter a mart to paid channels."""
    return mart.filter(F.col("channel").isin(list(channels)))


def spend_vs_revenue(
    daily_mart: DataFrame, channels: Sequence[str] = PAID_CHANNELS
) -> DataFrame:
    """Return total spend and revenue per paid channel, sorted by channel."""
    return (
        paid_channels(daily_mart, channels)
        .groupBy("channel")
        .agg(
            money_sum("spend").alias("total_spend"),
            money_sum("revenue").alias("total_revenue"),
        )
        .orderBy("channel")
    )


def overall_roas(
    daily_mart: DataFrame, channels: Sequence[str] = PAID_CHANNELS
) -> DataFrame:
    """Rank paid channels by descending ROAS, computed as a ratio of totals rather than a mean of daily ratios."""
    totals = spend_vs_revenue(daily_mart, channels)
    with_roas = totals.withColumn(
        "overall_roas", rounded_ratio("total_revenue", "total_spend", 3)
    )
    return _rank_channels(with_roas, F.desc_nulls_last("overall_roas"))


def funnel_ranking(funnel_mart: DataFrame) -> DataFrame:
    """Rank channels by descending page views, with conversion rates as percentages."""
    percentages = funnel_mart.select(
        "channel",
        *FUNNEL_STAGES,
        F.round(F.col("page_view_to_signup_rate") * 100, 2).alias("signup_percent"),
        F.round(F.col("signup_to_purchase_rate") * 100, 2).alias("purchase_percent"),
    )
    return _rank_channels(percentages, F.desc("page_views"))


def cac_ranking(acquisition_mart: DataFrame) -> DataFrame:
    """Rank channels by ascending CAC. Channels with no customers have a null CAC and rank last."""
    formatted = acquisition_mart.select(
        "channel",
        "total_spend",
        "new_customers",
        "cac",
        dollar_text("total_spend").alias("spend_text"),
        dollar_text("cac").alias("cac_text"),
    )
    return _rank_channels(formatted, F.asc_nulls_last("cac"))


def _rank_channels(channel_metrics: DataFrame, order_by: Column) -> DataFrame:
    return channel_metrics.withColumn(
        "position",
        F.row_number().over(Window.orderBy(order_by, F.asc_nulls_last("channel"))),
    )
