"""Audits of event campaign tags against cleaned spend.

Events are pre-aggregated by tag before joining to the spend table, to avoid skew from untagged traffic or a
dominant campaign. Input events must be deduplicated and still carry their raw tags.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelbook.functions.events import event_campaign, event_channel, event_date
from channelbook.functions.money import money_sum, sum_or_zero
from channelbook.marts.cleaning import known_campaigns
from channelbook.operators.fuzzy import nearest_within_one_edit
from channelbook.operators.stacking import union_all
from channelbook.session import materialize


def unattributed_paid_events(events: DataFrame, spend: DataFrame) -> DataFrame:
    """Count unattributed events for each channel with spend, split into untagged and orphaned events."""
    tag_counts = events.groupBy(event_channel(), event_campaign()).agg(
        F.count("*").alias("n")
    )
    is_untagged = F.isnull("campaign_id")
    channel_counts = (
        tag_counts.join(known_campaigns(spend), "campaign_id", "left")
        .groupBy("channel")
        .agg(
            F.sum("n").alias("events"),
            F.sum(F.when(is_untagged, F.col("n"))).alias("arrived_untagged"),
            F.sum(F.when(~is_untagged & F.isnull("is_known"), F.col("n"))).alias(
                "orphans_nulled"
            ),
        )
    )
    paid_channels = (
        spend.select("channel")
        .distinct()
        .join(channel_counts, "channel", "left")
        .fillna(0)
    )
    return paid_channels.withColumn(
        "unattributed", F.col("arrived_untagged") + F.col("orphans_nulled")
    )


def campaign_tag_audit(events: DataFrame, spend: DataFrame) -> DataFrame:
    """Report likely mistagged events and spend on zero-traffic days for each known campaign.

    An event is flagged if it came through a channel that the campaign never ran on, or on a day for which
    the campaign has no spend row.
    """
    tagged = events.filter(F.isnotnull("utm_campaign_id")).select(
        event_campaign(), event_date(), event_channel()
    )
    events_and_spend = union_all(
        [tagged, spend.select("campaign_id", "date", "channel", "spend")]
    )
    # Grouping sets match events to spend at two grains in one aggregation: campaign-day and campaign-channel.
    aggregates = events_and_spend.groupingSets(
        [("campaign_id", "date"), ("campaign_id", "channel")],
        "campaign_id",
        "date",
        "channel",
    ).agg(
        (F.grouping("date") == 0).alias("is_day"),
        F.count_if(F.isnull("spend")).alias("n"),
        F.max("spend").alias("day_spend"),
    )
    is_daily = F.col("is_day")
    event_count = F.col("n")
    has_spend = F.isnotnull("day_spend")
    has_spend_without_traffic = is_daily & (event_count == 0) & (F.col("day_spend") > 0)
    campaign_stats = aggregates.groupBy("campaign_id").agg(
        sum_or_zero(F.when(is_daily, event_count)).alias("events"),
        sum_or_zero(F.when(~is_daily & ~has_spend, event_count)).alias(
            "wrong_channel_events"
        ),
        sum_or_zero(F.when(is_daily & ~has_spend, event_count)).alias("off_day_events"),
        F.count_if(has_spend_without_traffic).alias("silent_days"),
        money_sum(F.when(has_spend_without_traffic, F.col("day_spend"))).alias(
            "silent_spend"
        ),
        F.bool_or(has_spend).alias("is_known"),
    )
    return campaign_stats.filter("is_known").drop("is_known")


def orphan_campaign_repair(events: DataFrame, spend: DataFrame) -> DataFrame:
    """Count the events for each unknown tag and suggest the intended campaign by fuzzy matching.

    Tags and campaign ids are trimmed and compared case-insensitively, with a maximum edit distance of one.
    """
    campaigns = spend.select("campaign_id").distinct()
    tags = (
        events.filter(F.isnotnull("utm_campaign_id"))
        .groupBy(event_campaign())
        .agg(F.count("*").alias("events"))
    )
    orphan_tags = materialize(tags.join(campaigns, "campaign_id", "left_anti"))
    matches = nearest_within_one_edit(
        orphan_tags, campaigns, "campaign_id", normalize=_normalize_tag
    )
    return orphan_tags.join(matches, "campaign_id", "left").select(
        F.col("campaign_id").alias("utm_campaign_id"),
        "events",
        F.coalesce("candidates", F.lit(0)).alias("candidates"),
        F.col("nearest").alias("suggested_campaign_id"),
        "distance",
    )


def _normalize_tag(tag: Column) -> Column:
    return F.translate(F.trim(tag), ascii_lowercase, ascii_uppercase)
