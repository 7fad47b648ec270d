"""Streaming sessionization and signup conversion jobs that handle out-of-order events.

Spark's session windows and stream-stream joins require a watermark, which would drop late events. These jobs store
their state in date-partitioned tables instead, and reprocess only the partitions that a batch can affect.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from channelbook.analytics.sessions import (
    SESSION_GAP,
    build_activity_spans,
    merge_spans,
)
from channelbook.analytics.visitors import signup_conversions
from channelbook.functions.events import has_user
from channelbook.functions.times import day_of
from channelbook.operators.joins import prefilter_by_keys
from channelbook.operators.stacking import union_all
from channelbook.plans.merges import upsert
from channelbook.schemas import PURCHASE, SIGNUP
from channelbook.session import cached, materialize
from channelbook.sources.warehouse import TOMBSTONE_COLUMN, Warehouse
from channelbook.streaming.runner import deduplicate_events, start_job

SESSIONS = "sessions"
SIGNUP_CONVERSIONS = "signup_conversions"

# Sessions are partitioned by start date, with a dedicated partition for the few long ones. An event can therefore
# affect only that partition and nearby dates, even though session length is unbounded.
_LONG_SESSION_HOURS = 6
_LONG_SESSION_PARTITION = "long"
_SESSION_PARTITION_EXPR = (
    f"if(session_end - session_start > INTERVAL {_LONG_SESSION_HOURS} HOURS, "
    f"'{_LONG_SESSION_PARTITION}', string(to_date(session_start)))"
)
_SESSION_KEY = ["user_id", "session_start", "session_end"]


def track_sessions(
    events: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    gap: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Maintain open and closed sessions in `SESSIONS`, replacing those that a late event extends or connects.

    Each batch merges sessions only for the users it contains, and writes only the sessions that changed.
    """
    deduplicated = deduplicate_events(
        events.filter(has_user()), "timestamp", "user_id", "event_type", "revenue"
    )
    table = warehouse.table(SESSIONS)
    table.open_for_stream(
        build_activity_spans(deduplicated, gap).schema,
        _SESSION_PARTITION_EXPR,
        _SESSION_KEY,
    )

    def process_batch(new_spans: DataFrame, batch_id: int) -> None:
        earliest_start = F.col("session_start") - F.lit(
            gap + timedelta(hours=_LONG_SESSION_HOURS)
        )
        days = F.explode(
            F.sequence(
                day_of(earliest_start), day_of(F.col("session_end") + F.lit(gap))
            )
        )
        partitions = {
            _LONG_SESSION_PARTITION,
            *(str(day) for (day,) in new_spans.select(days).distinct().collect()),
        }
        # Skip collecting the batch's user ids if none of the candidate partitions exist.
        lookup_spans = (
            new_spans.limit(0)
            if partitions.isdisjoint(table.partitions())
            else new_spans
        )
        existing = materialize(table.read_matching(lookup_spans, "user_id", partitions))
        spans = union_all([existing, new_spans.withColumn("is_changed", F.lit(True))])
        with cached(
            merge_spans(spans, gap, F.bool_or("is_changed").alias("is_changed"))
        ) as merged:
            tombstones = existing.join(merged, _SESSION_KEY, "left_anti").withColumn(
                TOMBSTONE_COLUMN, F.lit(True)
            )
            table.append(
                union_all([merged.filter("is_changed").drop("is_changed"), tombstones]),
                batch_id,
            )

    return start_job(
        deduplicated,
        warehouse,
        SESSIONS,
        process_batch,
        interval,
        lambda df: build_activity_spans(df, gap),
    )


def match_signups(
    events: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    within_days: int = 7,
) -> StreamingQuery:
    """Upsert each signup into `SIGNUP_CONVERSIONS` with its first purchase in the next ``within_days`` days, if any."""
    conversion_events = events.filter(
        has_user() & F.col("event_type").isin(SIGNUP, PURCHASE)
    )
    deduplicated = deduplicate_events(
        conversion_events,
        "timestamp",
        "user_id",
        "event_type",
        "utm_channel",
        "revenue",
    )
    history = warehouse.table("signups_and_purchases")
    conversions = warehouse.table(SIGNUP_CONVERSIONS)
    history.open_for_stream(deduplicated.schema, partition_by="to_date(timestamp)")
    conversions.open_for_stream(
        signup_conversions(history.read([]), within_days).schema,
        "to_date(signed_up_at)",
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        history.append(batch, batch_id)
        signup_days = _expand_days(history.partitions_of(batch), range(-within_days, 1))
        candidates = prefilter_by_keys(
            history.read(_expand_days(signup_days, range(within_days + 1))),
            batch,
            "user_id",
        )
        is_affected = day_of("signed_up_at").cast("string").isin(signup_days)
        with cached(
            signup_conversions(candidates, within_days).filter(is_affected)
        ) as updates:
            upsert(conversions, updates, ["signup_event_id"], batch_id)

    return start_job(
        deduplicated, warehouse, SIGNUP_CONVERSIONS, process_batch, interval
    )


def _expand_days(days: Iterable[str], offsets: range) -> list[str]:
    return sorted(
        {
            str(date.fromisoformat(day) + timedelta(days=offset))
            for day in days
            for offset in offsets
        }
    )
