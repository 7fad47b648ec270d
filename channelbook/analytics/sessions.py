"""Sessionization of user events by inactivity gap.

Events are pre-aggregated into time buckets the length of the gap, since events in the same bucket always share
a session. The window that merges these spans then processes at most one row per bucket, even for high-volume users.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelbook.functions.events import (
    EVENT_ORDER,
    has_user,
    purchase_count,
    purchase_revenue,
)
from channelbook.functions.money import money_sum
from channelbook.functions.times import day_of, period_start

SESSION_GAP = timedelta(minutes=30)


def build_activity_spans(
    events: DataFrame, gap: timedelta, *extra_aggs: Column
) -> DataFrame:
    """Aggregate identified users' events into partial sessions, with the session columns plus ``extra_aggs``."""
    buckets = events.filter(has_user()).groupBy(
        "user_id", period_start("timestamp", gap).alias("period")
    )
    return buckets.agg(
        F.min("timestamp").alias("session_start"),
        F.max("timestamp").alias("session_end"),
        F.count("*").alias("events"),
        purchase_count(),
        purchase_revenue(),
        *extra_aggs,
    ).drop("period")


def merge_spans(spans: DataFrame, gap: timedelta, *extra_aggs: Column) -> DataFrame:
    """Merge each user's spans or existing sessions that overlap or are at most ``gap`` apart."""
    user_window = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    prev_max_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "follows_gap", F.col("session_start") - prev_max_end > F.lit(gap)
    )
    numbered = flagged.withColumn(
        "session", F.count_if("follows_gap").over(user_window)
    )
    return (
        numbered.groupBy("user_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("events").alias("events"),
            F.sum("purchases").alias("purchases"),
            money_sum("revenue").alias("revenue"),
            *extra_aggs,
        )
        .drop("session")
    )


def session_performance(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Count sessions, bounces (single-event sessions) and converting sessions by start date and entry channel."""
    spans = build_activity_spans(
        events, gap, F.min(F.struct(*EVENT_ORDER, "utm_channel")).alias("entry")
    )
    sessions = merge_spans(spans, gap, F.min("entry").alias("entry"))
    return sessions.groupBy(
        day_of("session_start").alias("date"),
        F.col("entry.utm_channel").alias("channel"),
    ).agg(
        F.count("*").alias("sessions"),
        F.count_if(F.col("events") == 1).alias("bounces"),
        F.count_if(F.col("purchases") > 0).alias("converting_sessions"),
        F.sum("events").alias("events"),
        money_sum("revenue").alias("revenue"),
    )
