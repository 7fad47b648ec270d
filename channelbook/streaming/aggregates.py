"""Stateful aggregations over the event stream.

Spark keeps the totals in state and emits those updated by each micro-batch, which are upserted into a stored table.
A late event therefore updates its own day or window, no matter how late it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from channelbook.functions.events import (
    EVENT_ORDER,
    FUNNEL_STAGES,
    event_channel,
    funnel_counts,
    has_user,
    is_purchase,
)
from channelbook.functions.money import money_sum, to_cents
from channelbook.marts import performance
from channelbook.plans.merges import upsert
from channelbook.schemas import DAILY_MART
from channelbook.session import create_local_df
from channelbook.sources.warehouse import Warehouse
from channelbook.streaming.runner import deduplicate_events, start_job

SLIDING_FUNNEL = "sliding_funnel"
RUNNING_DEALS = "running_deals"


def channel_performance(
    events: DataFrame,
    spend: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update the daily mart. On the first run it is seeded with the cleaned daily ``spend``."""
    mart = warehouse.table(DAILY_MART)
    key = performance.DAILY_KEY
    empty_events = create_local_df(warehouse.spark, [], events.schema)
    mart.open_for_stream(
        performance.channel_performance_daily(spend, empty_events),
        partition_by="trunc(date, 'month')",
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_spend = mart.read().select(*key, *performance.SPEND_MEASURES)
        updates = batch_df.join(daily_spend, key, "left").fillna(
            0, performance.SPEND_MEASURES
        )
        upsert(mart, performance.with_roas(updates), key, batch_id)

    totals = performance.daily_events(
        deduplicate_events(events, "timestamp", "event_type", "utm_channel", "revenue")
    )
    return start_job(totals, warehouse, DAILY_MART, upsert_batch, interval)


def sliding_funnel(
    events: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
) -> StreamingQuery:
    """Maintain funnel metrics per channel and sliding window in `SLIDING_FUNNEL`, to catch a broken checkout quickly."""
    totals = (
        deduplicate_events(events, "timestamp", "event_type", "utm_channel")
        .groupBy(
            F.window("timestamp", window_duration, slide_duration), event_channel()
        )
        .agg(*funnel_counts())
        .select(
            F.col("window.start").alias("window_start"),
            "channel",
            *FUNNEL_STAGES,
            F.try_divide("signups", "page_views").alias("signup_rate"),
            F.try_divide("purchases", "signups").alias("purchase_rate"),
        )
    )
    key = ["window_start", "channel"]
    partition_by = "trunc(to_date(window_start), 'week')"
    return _start_upsert_job(
        totals, warehouse, SLIDING_FUNNEL, key, partition_by, interval
    )


def running_deals(
    events: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain each buyer's purchase count, total value and latest channel in `RUNNING_DEALS`, for syncing to the CRM."""
    user_purchases = events.filter(is_purchase() & has_user())
    purchases = deduplicate_events(
        user_purchases, "timestamp", "user_id", "utm_channel", "revenue"
    )
    latest_purchase = F.max(F.struct(*EVENT_ORDER, "utm_channel"))
    totals = purchases.groupBy("user_id").agg(
        F.count("*").alias("purchases"),
        latest_purchase["timestamp"].alias("close_date"),
        to_cents(money_sum("revenue")).alias("deal_value"),
        latest_purchase["utm_channel"].alias("last_channel"),
    )
    return _start_upsert_job(
        totals, warehouse, RUNNING_DEALS, ["user_id"], None, interval
    )


def _start_upsert_job(
    totals: DataFrame,
    warehouse: Warehouse,
    name: str,
    key: list[str],
    partition_by: str | None,
    interval: str | None,
) -> StreamingQuery:
    table = warehouse.table(name)
    table.open_for_stream(totals.schema, partition_by, key)
    return start_job(totals, warehouse, name, table.append, interval)
