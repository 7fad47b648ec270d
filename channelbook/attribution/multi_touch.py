"""Multi-touch attribution models that split each purchase across its journey's events, including the purchase."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelbook.attribution.journeys import JOURNEY_KEY, converts, with_journeys
from channelbook.functions.events import (
    EVENT_ORDER,
    event_campaign,
    event_channel,
    is_purchase,
)
from channelbook.functions.money import money_sum
from channelbook.functions.times import in_units
from channelbook.operators.ordered import SLICE
from channelbook.session import materialize

# In the position-based model, the first and last touch each get this weight; middle touches split the remainder.
ENDPOINT_WEIGHT = 0.4


def multi_touch_attribution(events: DataFrame) -> DataFrame:
    """Compute revenue per channel under the first-touch, last-touch, linear and position-based models.

    Each journey is pre-aggregated to one row per channel before the journey-level window functions run.
    """
    journey_window = Window.partitionBy(*JOURNEY_KEY)
    journey_channels = (
        with_journeys(events)
        .filter(converts())
        .groupBy(*JOURNEY_KEY, "order_value", event_channel())
        .agg(
            F.count("*").alias("touches"),
            F.min(F.struct(*EVENT_ORDER)).alias("earliest"),
            F.count_if(is_purchase()).alias("last"),
        )
        .withColumns(
            {
                "length": F.sum("touches").over(journey_window),
                "first": (
                    F.col("earliest") == F.min("earliest").over(journey_window)
                ).cast("int"),
            }
        )
    )
    touches = F.col("touches")
    length = F.col("length")
    endpoints = F.col("first") + F.col("last")
    weight = ENDPOINT_WEIGHT * endpoints + (1 - 2 * ENDPOINT_WEIGHT) * F.try_divide(
        touches - endpoints, length - 2
    )
    shares = {
        "first_touch_revenue": F.col("first"),
        "last_touch_revenue": F.col("last"),
        "linear_revenue": touches / length,
        "position_revenue": F.when(length < 3, touches / length).otherwise(weight),
    }
    return journey_channels.groupBy("channel").agg(
        *[
            F.sum(share * F.col("order_value")).alias(name)
            for name, share in shares.items()
        ]
    )


def time_decay_attribution(
    spend: DataFrame, events: DataFrame, half_life: timedelta = timedelta(days=7)
) -> DataFrame:
    """Compute conversions, revenue and ROAS per campaign, halving each touch's weight every ``half_life``.

    Touches without a known campaign are credited to the null campaign, so every purchase is fully attributed.
    """
    half_lives = in_units(F.col("purchased_at") - F.col("timestamp"), half_life)
    slice_key = [*JOURNEY_KEY, SLICE]
    touches = materialize(
        with_journeys(events)
        .filter(converts())
        .groupBy(*slice_key, "order_value", event_campaign())
        .agg(F.sum(F.pow(0.5, half_lives)).alias("weight"))
    )
    # A journey can touch any number of campaigns, so aggregate and join back its total weight per slice to limit skew.
    total_weights = (
        touches.groupBy(slice_key)
        .agg(F.sum("weight").alias("total"))
        .withColumn("total", F.sum("total").over(Window.partitionBy(*JOURNEY_KEY)))
    )
    share = F.col("weight") / F.col("total")
    campaign_credits = (
        touches.join(total_weights, slice_key)
        .groupBy("campaign_id")
        .agg(
            F.sum(share).alias("conversions"),
            F.sum(share * F.col("order_value")).alias("revenue"),
        )
    )
    campaign_spend = spend.groupBy("campaign_id").agg(money_sum("spend").alias("spend"))
    return (
        campaign_credits.join(campaign_spend, "campaign_id", "left")
        .groupBy(
            F.when(F.isnotnull("spend"), F.col("campaign_id")).alias("campaign_id")
        )
        .agg(
            *[F.sum(name).alias(name) for name in ("conversions", "revenue")],
            money_sum("spend").alias("spend"),
        )
        .withColumn("roas", F.try_divide("revenue", "spend"))
    )
