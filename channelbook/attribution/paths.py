"""Conversion path and conversion lag analysis for user journeys."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelbook.attribution.journeys import JOURNEY_KEY, converts, with_journeys
from channelbook.functions.events import EVENT_ORDER
from channelbook.functions.money import money_sum
from channelbook.functions.times import whole_units
from channelbook.operators.ordered import SLICE

NO_CHANNEL = "(none)"
STEP_SEPARATOR = " > "


def conversion_paths(events: DataFrame) -> DataFrame:
    """Aggregate journeys, conversions and revenue by channel path, such as ``organic > direct``.

    Paths are never truncated. Consecutive duplicate steps are removed before collecting, and long journeys are
    concatenated per slice, so a task's memory use for a journey is bounded by the size of its path string.
    """
    labelled = events.withColumn(
        "step", F.coalesce("utm_channel", F.lit(NO_CHANNEL))
    ).drop("utm_channel")
    steps = with_journeys(labelled, following="step").filter(
        ~F.col("step").eqNullSafe(F.col("next_step"))
    )
    subpaths = steps.groupBy(*JOURNEY_KEY, "order_value", SLICE).agg(
        _concat_ordered_steps(*EVENT_ORDER).alias("step")
    )
    journeys = subpaths.groupBy(*JOURNEY_KEY, "order_value").agg(
        _concat_ordered_steps(SLICE).alias("path")
    )
    return journeys.groupBy("path").agg(
        F.count("*").alias("journeys"),
        F.count_if(converts()).alias("conversions"),
        (F.count_if(converts()) / F.count("*")).alias("conversion_rate"),
        money_sum(F.when(converts(), F.col("order_value"))).alias("revenue"),
    )


def conversion_lag(events: DataFrame) -> DataFrame:
    """Aggregate conversions and revenue by first-touch channel and whole days to conversion.

    ``cumulative_share`` is the fraction of a channel's conversions captured by a lookback window of that many days.
    """
    journeys = (
        with_journeys(events)
        .filter(converts())
        .groupBy(*JOURNEY_KEY, "purchased_at", "order_value")
        .agg(F.min(F.struct(*EVENT_ORDER, "utm_channel")).alias("first"))
    )
    lag_days = whole_units(
        F.col("purchased_at") - F.col("first.timestamp"), timedelta(days=1)
    ).cast("int")
    lags = journeys.groupBy(
        F.col("first.utm_channel").alias("channel"), lag_days.alias("lag_days")
    ).agg(F.count("*").alias("conversions"), money_sum("order_value").alias("revenue"))
    channel_window = Window.partitionBy("channel")
    share = F.sum("conversions").over(channel_window.orderBy("lag_days")) / F.sum(
        "conversions"
    ).over(channel_window)
    return lags.withColumn("cumulative_share", share)


def _concat_ordered_steps(*order_by: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(*order_by, "step")))["step"],
        STEP_SEPARATOR,
    )
