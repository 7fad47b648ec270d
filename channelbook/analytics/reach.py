"""Approximate distinct visitor counts using HyperLogLog and theta sketches.

Sketches are fixed-size, merge map-side and are unaffected by duplicates, so these functions accept raw events
and do not shuffle event IDs or user IDs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelbook.functions.events import (
    event_campaign,
    event_channel,
    event_date,
    has_user,
    is_purchase,
)
from channelbook.functions.sketches import SKETCH_BITS, distinct_sketch, merge_group
from channelbook.session import materialize


def campaign_reach(spend: DataFrame, events: DataFrame) -> DataFrame:
    """Estimate distinct visitors and buyers for each campaign that has both spend and events."""
    buyer_id = F.when(is_purchase(), F.col("user_id"))
    by_utm_campaign = (
        events.filter(F.isnotnull("utm_campaign_id"))
        .groupBy(event_campaign())
        .agg(
            F.hll_sketch_estimate(distinct_sketch("user_id")).alias("visitors"),
            F.hll_sketch_estimate(distinct_sketch(buyer_id)).alias("buyers"),
        )
    )
    return by_utm_campaign.join(spend.select("campaign_id").distinct(), "campaign_id")


def rolling_reach(
    events: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct users per day and channel for each trailing window length in ``window_days``.

    Daily distinct counts are not additive because users return, so daily sketches are merged instead.
    """
    daily_sketches = events.groupBy(event_date(), event_channel()).agg(
        distinct_sketch("user_id").alias("sketch")
    )
    window = Window.partitionBy("channel").orderBy(F.unix_date("date"))
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(window.rangeBetween(1 - days, 0))
        ).alias(f"users_{days}d")
        for days in window_days
    ]
    return daily_sketches.select("date", "channel", *estimates)


def audience_overlap(events: DataFrame) -> DataFrame:
    """Estimate the size of the audience union and intersection for each pair of channels.

    Builds one theta sketch per channel, since theta sketches support intersection. Channel names are paired
    before the sketches are joined in, so no task has to hold all sketches.
    """
    tagged_events = events.filter(has_user() & F.isnotnull("utm_channel"))
    channel_sketches = materialize(
        tagged_events.groupBy(event_channel(), merge_group(events.sparkSession))
        .agg(F.theta_sketch_agg("user_id", SKETCH_BITS).alias("sketch"))
        .groupBy("channel")
        .agg(F.theta_union_agg("sketch", SKETCH_BITS).alias("sketch"))
    )
    channels = channel_sketches.select("channel")
    pairs = (
        channels.toDF("channel_a")
        .join(channels.toDF("channel_b"), F.col("channel_a") < F.col("channel_b"))
        .join(channel_sketches.toDF("channel_a", "a").hint("merge"), "channel_a")
        .join(channel_sketches.toDF("channel_b", "b").hint("merge"), "channel_b")
    )
    union_size = F.theta_sketch_estimate(F.theta_union("a", "b", SKETCH_BITS))
    intersection_size = F.least(
        F.theta_sketch_estimate(F.theta_intersection("a", "b")), union_size
    )
    return pairs.select(
        "channel_a",
        "channel_b",
        union_size.alias("combined_users"),
        intersection_size.alias("shared_users"),
    )
