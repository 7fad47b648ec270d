"""Last-touch attribution for deals and purchases.

Both models are as-of joins, implemented as a single pass over each user's timeline to avoid joining sales to events.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelbook.functions.events import EVENT_ORDER, has_user, is_purchase
from channelbook.functions.money import money_sum
from channelbook.marts.acquisition import channel_spend
from channelbook.marts.cleaning import closed_deals, null_unknown_campaigns
from channelbook.operators.ordered import NearestNonNull, with_running_aggregates
from channelbook.operators.stacking import union_all


def last_touch_cac(spend: DataFrame, events: DataFrame, deals: DataFrame) -> DataFrame:
    """Compute CAC per channel, attributing each closed deal once to its user's last event at or before the close.

    Deals with no matching event are grouped under a null channel, so total deal value is preserved.
    """
    touches = events.filter(has_user()).select(
        "user_id",
        "timestamp",
        F.lit(False).alias("is_deal"),
        F.col("event_id").alias("id"),
        "utm_channel",
    )
    deal_events = closed_deals(deals).select(
        "user_id",
        F.col("close_date").alias("timestamp"),
        F.lit(True).alias("is_deal"),
        F.col("deal_id").alias("id"),
        "deal_value",
    )
    last_touch = NearestNonNull(F.when(~F.col("is_deal"), F.struct("utm_channel")))
    timeline = with_running_aggregates(
        union_all([touches, deal_events]),
        "user_id",
        ["timestamp", "is_deal", "id"],
        {"visit": last_touch},
    )
    attributed = (
        timeline.filter("is_deal")
        .groupBy(F.col("visit.utm_channel").alias("channel"))
        .agg(
            F.count("*").alias("deals"),
            F.count_distinct("user_id").alias("customers"),
            money_sum("deal_value").alias("deal_value"),
        )
    )
    channel_totals = channel_spend(spend).join(attributed, "channel", "full").fillna(0)
    return channel_totals.withColumn("cac", F.try_divide("total_spend", "customers"))


def last_paid_touch_attribution(
    spend: DataFrame, events: DataFrame, lookback: timedelta = timedelta(days=7)
) -> DataFrame:
    """Attribute each purchase to the buyer's last touch from a known campaign within ``lookback``, if any.

    The purchase event itself can be that touch. Anonymous purchases have no history, so only their own campaign counts.
    """
    is_touch = F.isnotnull("utm_campaign_id")
    relevant_events = null_unknown_campaigns(
        events.filter(is_purchase() | (is_touch & has_user())), spend
    )
    current_touch = F.when(
        is_touch,
        F.struct(
            F.col("event_id").alias("touch_event_id"),
            F.col("utm_campaign_id").alias("campaign_id"),
            F.col("timestamp").alias("touched_at"),
        ),
    )
    timeline = with_running_aggregates(
        relevant_events,
        "user_id",
        EVENT_ORDER,
        {"latest": NearestNonNull(current_touch, inclusive=True)},
    )
    last_touch = F.when(has_user(), F.col("latest")).otherwise(current_touch)
    in_lookback_window = F.col("timestamp") - last_touch["touched_at"] <= F.lit(
        lookback
    )
    attributed = timeline.filter(is_purchase()).withColumn(
        "touch", F.when(in_lookback_window, last_touch)
    )
    return attributed.select("event_id", "user_id", "revenue", "touch.*")
