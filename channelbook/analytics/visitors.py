"""User-level analyses: ordered funnel, signup conversion and cohort payback."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelbook.functions.events import (
    EVENT_ORDER,
    event_channel,
    has_user,
    is_purchase,
    is_event_type,
)
from channelbook.functions.money import money_sum
from channelbook.functions.times import in_units, week_of
from channelbook.operators.joins import salted_join
from channelbook.operators.ordered import NearestNonNull, with_running_aggregates
from channelbook.operators.stacking import union_all
from channelbook.schemas import PAGE_VIEW, PURCHASE, SIGNUP
from channelbook.session import materialize


def user_funnel(events: DataFrame) -> DataFrame:
    """Count users at each ordered funnel stage (view, signup, purchase) by the channel of their first page view.

    Each stage takes a minimum, which is unaffected by duplicates, so the events need no deduplication.
    """
    user_events = events.filter(has_user())
    first_views = (
        user_events.filter(is_event_type(PAGE_VIEW))
        .groupBy("user_id")
        .agg(_first_event())
    )
    viewers = materialize(
        first_views.select(
            "user_id",
            F.col("first.utm_channel").alias("channel"),
            F.col("first.timestamp").alias("entered_at"),
        )
    )
    signups = _advance_funnel_stage(
        viewers, "entered_at", user_events.filter(is_event_type(SIGNUP)), "signed_up_at"
    )
    buyers = _advance_funnel_stage(
        signups,
        "signed_up_at",
        user_events.filter(is_event_type(PURCHASE)),
        "bought_at",
    )
    hours_to_purchase = in_units(
        F.col("bought_at") - F.col("entered_at"), timedelta(hours=1)
    )
    stages = [
        viewers.select("channel", "entered_at"),
        signups.select("channel", "signed_up_at"),
        buyers.select("channel", hours_to_purchase.alias("hours_to_purchase")),
    ]
    return (
        union_all(stages)
        .groupBy("channel")
        .agg(
            F.count("entered_at").alias("viewers"),
            F.count("signed_up_at").alias("signed_up"),
            F.count("hours_to_purchase").alias("bought"),
            F.avg("hours_to_purchase").alias("mean_hours_to_purchase"),
        )
    )


def signup_conversions(events: DataFrame, within_days: int = 7) -> DataFrame:
    """Match each identified user's signup to their first purchase 0 to ``within_days`` days later, if any."""
    funnel_events = events.filter(
        has_user() & (is_event_type(SIGNUP) | is_purchase())
    ).withColumn("is_purchase", is_purchase())
    purchase = F.struct(
        F.col("event_id").alias("purchase_event_id"),
        F.col("timestamp").alias("purchased_at"),
        "revenue",
    )
    next_purchase = NearestNonNull(F.when(is_purchase(), purchase), ahead=True)
    timeline = with_running_aggregates(
        funnel_events,
        "user_id",
        ["timestamp", "is_purchase", "event_id"],
        {"match": next_purchase},
    )
    in_conversion_window = F.col("match.purchased_at") - F.col("timestamp") <= F.lit(
        timedelta(days=within_days)
    )
    return (
        timeline.filter(~F.col("is_purchase"))
        .withColumn("match", F.when(in_conversion_window, F.col("match")))
        .select(
            F.col("event_id").alias("signup_event_id"),
            "user_id",
            F.col("timestamp").alias("signed_up_at"),
            event_channel(),
            "match.*",
        )
    )


def cohort_payback(spend: DataFrame, events: DataFrame) -> DataFrame:
    """Compute payback for each cohort (first-purchase week and channel) in every week it has purchases.

    ``payback`` reaches 1 when the cohort's cumulative revenue across all channels equals its acquisition
    channel's spend in the cohort week. Both windows process one row per week in each partition.
    """
    buyer_weeks = (
        events.filter(is_purchase() & has_user())
        .groupBy("user_id", week_of("timestamp").alias("week"))
        .agg(_first_event(), money_sum("revenue").alias("revenue"))
        .withColumn("first", F.min("first").over(Window.partitionBy("user_id")))
    )
    cohort_keys = ["cohort_week", "channel"]
    cohort_weeks = buyer_weeks.groupBy(
        week_of(F.col("first.timestamp")).alias("cohort_week"),
        F.col("first.utm_channel").alias("channel"),
        "week",
    ).agg(F.count("*").alias("buyers"), money_sum("revenue").alias("revenue"))
    costs = spend.groupBy(week_of("date").alias("cohort_week"), "channel").agg(
        money_sum("spend").alias("cohort_spend")
    )
    cumulative_window = Window.partitionBy(cohort_keys).orderBy("week")
    return (
        cohort_weeks.join(costs, cohort_keys, "left")
        .select(
            *cohort_keys,
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_number"),
            F.first("buyers").over(cumulative_window).alias("cohort_size"),
            "buyers",
            money_sum("revenue", cumulative_window).alias("cumulative_revenue"),
            F.coalesce("cohort_spend", F.lit(0.0)).alias("cohort_spend"),
        )
        .withColumn("payback", F.try_divide("cumulative_revenue", "cohort_spend"))
    )


def _first_event() -> Column:
    return F.min(F.struct(*EVENT_ORDER, "utm_channel")).alias("first")


def _advance_funnel_stage(
    users: DataFrame, start_col: str, stage_events: DataFrame, output_col: str
) -> DataFrame:
    """Return users with a stage event at or after ``start_col``, adding the earliest such time as ``output_col``."""
    event_times = stage_events.select("user_id", "timestamp").distinct()
    matched = salted_join(
        event_times, users, "user_id", identity=event_times.columns
    ).filter(F.col("timestamp") >= F.col(start_col))
    return matched.groupBy(users.columns).agg(F.min("timestamp").alias(output_col))
