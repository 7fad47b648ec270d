"""The daily channel performance mart and the funnel mart. Inputs must already be deduplicated by key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelbook.functions.events import (
    FUNNEL_STAGES,
    event_channel,
    event_date,
    funnel_counts,
    purchase_revenue,
)
from channelbook.functions.money import money_sum, rounded_ratio

DAILY_KEY = ["date", "channel"]
SPEND_MEASURES = ["spend", "impressions", "clicks"]
EVENT_MEASURES = [*FUNNEL_STAGES, "revenue"]


def daily_spend(spend: DataFrame) -> DataFrame:
    """Sum spend, impressions and clicks per day and channel."""
    return spend.groupBy(DAILY_KEY).agg(
        money_sum("spend").alias("spend"),
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
    )


def daily_events(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate funnel counts, purchase revenue and ``extra_aggs`` per day and channel. Supports streaming input."""
    return events.groupBy(event_date(), event_channel()).agg(
        *funnel_counts(), purchase_revenue(), *extra_aggs
    )


def spend_events_full_join(
    spend_by_day: DataFrame, events_by_day: DataFrame
) -> DataFrame:
    """Full outer join spend and events on date and channel, filling missing measures with 0."""
    return spend_by_day.join(events_by_day, DAILY_KEY, "full").fillna(
        0, SPEND_MEASURES + EVENT_MEASURES
    )


def with_roas(daily: DataFrame) -> DataFrame:
    """Add the return on ad spend: 0 for spend without revenue, null for revenue without spend."""
    return daily.withColumn("roas", rounded_ratio("revenue", "spend", 3))


def channel_performance_daily(spend: DataFrame, events: DataFrame) -> DataFrame:
    """Compute spend, traffic, conversions, revenue and return on ad spend per day and channel.

    Both sides are pre-aggregated on the join key, so the join is one-to-one and reuses their partitioning.
    """
    return with_roas(spend_events_full_join(daily_spend(spend), daily_events(events)))


def funnel_conversion(events: DataFrame) -> DataFrame:
    """Compute funnel counts and the two conversion rates per channel.

    Counts events rather than distinct users and does not enforce stage order, so a rate can exceed 1.
    """
    return _with_conversion_rates(events.groupBy(event_channel()).agg(*funnel_counts()))


def funnel_from_totals(totals: DataFrame) -> DataFrame:
    """Build the funnel mart by rolling up counts from any finer grain, such as the output of `daily_events`."""
    return _with_conversion_rates(
        totals.groupBy("channel").agg(
            *[F.sum(stage).alias(stage) for stage in FUNNEL_STAGES]
        )
    )


def _with_conversion_rates(counts: DataFrame) -> DataFrame:
    return counts.withColumns(
        {
            "page_view_to_signup_rate": rounded_ratio("signups", "page_views", 4),
            "signup_to_purchase_rate": rounded_ratio("purchases", "signups", 4),
        }
    )
