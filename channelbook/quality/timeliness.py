"""Timeliness and completeness checks for the feeds."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelbook.functions.events import (
    event_channel,
    event_date,
    purchase_count,
    purchase_revenue,
)
from channelbook.functions.times import day_of, whole_units
from channelbook.marts.cleaning import is_valid_spend
from channelbook.operators.changes import filter_new_rows
from channelbook.operators.dedup import keep_first
from channelbook.schemas import AD_SPEND, EXPORT_VERSION_COLUMNS
from channelbook.session import materialize


def check_freshness(
    df: DataFrame, source_column: str, date_column: str, start_date: date, as_of: date
) -> DataFrame:
    """Check that each source has data for the day before ``as_of``, and count its rows dated out of range.

    The expected range is ``start_date`` through the day before ``as_of``. Rows dated later do not make a
    source fresh, and rows with a null date are neither in nor out of range.
    """
    row_date = day_of(date_column)
    source_stats = df.groupBy(F.col(source_column).alias("source")).agg(
        F.count("*").alias("n_rows"),
        F.count_if(row_date < F.lit(start_date)).alias("too_old"),
        F.count_if(row_date >= F.lit(as_of)).alias("too_new"),
        F.max(F.when(row_date < F.lit(as_of), row_date)).alias("latest_date"),
    )
    lag_days = F.datediff(F.lit(as_of), "latest_date")
    is_fresh = lag_days.eqNullSafe(1)
    is_in_range = F.col("too_old") + F.col("too_new") == 0
    return source_stats.withColumns(
        {"lag_days": lag_days, "fresh": is_fresh, "passed": is_fresh & is_in_range}
    )


def detect_traffic_outages(
    events: DataFrame,
    baseline_days: int = 14,
    min_baseline: float = 10,
    outage_ratio: float = 0.5,
) -> DataFrame:
    """Detect tracking outages by comparing each channel's daily event count with its trailing median.

    A channel is reported until ``baseline_days`` after its last event, so days with no events appear and count as 0
    in later baselines. A day ``is_outage`` if it falls below ``outage_ratio`` of a baseline >= ``min_baseline``.
    """
    counts = materialize(
        events.groupBy(event_date(), event_channel()).agg(F.count("*").alias("n"))
    )
    offset_counts = counts.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(baseline_days)))
    )
    daily_stats = offset_counts.groupBy(
        F.date_add("date", "age").alias("date"), "channel"
    ).agg(
        F.max(F.when(F.col("age") == 0, F.col("n")).otherwise(0)).alias("events"),
        F.sort_array(
            F.collect_list(F.when(F.col("age") > 0, F.col("n"))), asc=False
        ).alias("earlier"),
    )
    lower, upper = (
        F.zeroifnull(F.get("earlier", i))
        for i in (baseline_days // 2, (baseline_days - 1) // 2)
    )
    baseline = (lower + upper) / 2
    return daily_stats.filter(
        F.col("date") <= F.lit(counts.agg(F.max("date")).first()[0])
    ).select(
        "date",
        "channel",
        "events",
        baseline.alias("baseline"),
        F.try_divide("events", baseline).alias("ratio"),
        (
            (baseline >= min_baseline) & (F.col("events") < outage_ratio * baseline)
        ).alias("is_outage"),
    )


def spend_gaps(raw_spend: DataFrame) -> DataFrame:
    """Find the date gaps between each campaign's days with valid spend, so that they can be backfilled.

    ``invalid_days`` counts the days in a gap that were reported, but only with invalid amounts. The window input
    has one row per campaign and day, so partition size is bounded by the date range.
    """
    window = Window.partitionBy("campaign_id").orderBy("date")
    campaign_days = raw_spend.groupBy(*AD_SPEND.key).agg(
        F.bool_or(is_valid_spend()).alias("is_covered")
    )
    valid_days = campaign_days.withColumn(
        "days_reported", F.row_number().over(window)
    ).filter("is_covered")
    previous_date = F.lag("date").over(window)
    return valid_days.select(
        "campaign_id",
        F.date_add(previous_date, 1).alias("gap_start"),
        F.date_sub("date", 1).alias("gap_end"),
        (F.datediff("date", previous_date) - 1).cast("bigint").alias("missing_days"),
        (F.col("days_reported") - F.lag("days_reported").over(window) - 1)
        .cast("bigint")
        .alias("invalid_days"),
    ).filter(F.col("missing_days") > 0)


def spend_delivery_sla(
    raw_spend: DataFrame, updates: DataFrame, due_at: timedelta = timedelta(hours=8)
) -> DataFrame:
    """Report, by day and channel, whether each new campaign day was first exported by ``due_at`` the next day.

    Restatements of days that were already delivered are excluded.
    """
    key = list(AD_SPEND.key)
    first_exports = keep_first(
        updates.select(*key, *EXPORT_VERSION_COLUMNS, "channel"),
        key,
        EXPORT_VERSION_COLUMNS,
    )
    new_campaign_days = first_exports.join(
        raw_spend.select(key).distinct(), key, "left_anti"
    )
    deadline = F.date_add("date", 1).cast("timestamp_ntz") + F.lit(due_at)
    delay = F.greatest("exported_at", deadline) - deadline
    daily_stats = new_campaign_days.groupBy("date", "channel").agg(
        F.count("*").alias("campaigns"),
        F.count_if(F.col("exported_at") > deadline).alias("late"),
        whole_units(F.max(delay), timedelta(minutes=1)).alias("worst_delay_minutes"),
    )
    return daily_stats.withColumn("met", F.col("late") == 0)


def event_lateness(existing_events: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Aggregate new events and their revenue by how many days late they first arrived.

    ``cumulative_share`` shows how long a day's metrics stay provisional.
    """
    first_deliveries = keep_first(deliveries, ["event_id"], ["received_at"])
    new_events = filter_new_rows(first_deliveries, existing_events, "event_id")
    days_late = F.datediff(day_of("received_at"), day_of("timestamp")).alias(
        "days_late"
    )
    histogram = new_events.groupBy(days_late).agg(
        F.count("*").alias("events"), purchase_count(), purchase_revenue()
    )
    cumulative = Window.orderBy("days_late")
    unbounded = cumulative.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.withColumn(
        "cumulative_share",
        F.sum("events").over(cumulative) / F.sum("events").over(unbounded),
    )
