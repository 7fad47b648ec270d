"""Column expressions for the web event feed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from channelbook.functions.money import money_sum
from channelbook.schemas import PAGE_VIEW, PURCHASE, SIGNUP

# Order a user's events by timestamp, with event_id as the tiebreaker.
EVENT_ORDER = ("timestamp", "event_id")

# Maps each funnel count column to the event type it counts.
FUNNEL_STAGES = {"page_views": PAGE_VIEW, "signups": SIGNUP, "purchases": PURCHASE}


def is_event_type(event_type: str) -> Column:
    return F.col("event_type") == event_type


def is_purchase() -> Column:
    return is_event_type(PURCHASE)


def has_user() -> Column:
    return F.isnotnull("user_id")


def event_date() -> Column:
    """Return the event date as ``date``. Timestamps are timezone-naive, so the session time zone has no effect."""
    return F.col("timestamp").cast("date").alias("date")


def event_channel() -> Column:
    """Alias ``utm_channel`` as ``channel`` to match the spend feed."""
    return F.col("utm_channel").alias("channel")


def event_campaign() -> Column:
    """Alias ``utm_campaign_id`` as ``campaign_id`` to match the spend feed."""
    return F.col("utm_campaign_id").alias("campaign_id")


def funnel_counts() -> list[Column]:
    """Return aggregate expressions that count ``page_views``, ``signups`` and ``purchases``."""
    return [
        F.count_if(is_event_type(event_type)).alias(name)
        for name, event_type in FUNNEL_STAGES.items()
    ]


def purchase_count() -> Column:
    """Count purchase events as ``purchases``."""
    return F.count_if(is_purchase()).alias("purchases")


def purchase_revenue() -> Column:
    """Sum ``revenue`` over purchase events. Amounts on other event types are not sales and are excluded."""
    return money_sum(F.when(is_purchase(), F.col("revenue"))).alias("revenue")


def rollup_measures() -> list[Column]:
    """Return aggregate expressions that roll up pre-aggregated funnel counts and revenue to a coarser grain."""
    return [
        *[F.sum(name).alias(name) for name in FUNNEL_STAGES],
        money_sum("revenue").alias("revenue"),
    ]
