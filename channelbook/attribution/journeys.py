"""Segmentation of each identified user's events into journeys.

A journey is a sequence of one user's events that ends with either a purchase (a conversion) or the user's
last event. Input events must be deduplicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelbook.functions.events import EVENT_ORDER, has_user, is_purchase
from channelbook.operators.ordered import NearestNonNull, with_running_aggregates

# A journey is keyed by its user and the purchase that ends it. Each user has at most one non-converting journey.
JOURNEY_KEY = ("user_id", "purchase_id")


def converts() -> Column:
    return F.isnotnull("purchase_id")


def with_journeys(events: DataFrame, following: str | None = None) -> DataFrame:
    """Return identified users' events, each annotated with the purchase that ends its journey.

    Adds ``purchase_id``, ``purchased_at`` and ``order_value`` (0 if revenue is null). If ``following`` names a
    column, also adds ``has_next`` and ``next_<name>``, that column's value at the journey's next event.
    """
    purchase = F.when(is_purchase(), F.struct("event_id", "timestamp", "revenue"))
    aggregates = {"_closing": NearestNonNull(purchase, ahead=True, inclusive=True)}
    journey_cols = {
        "purchase_id": F.col("_closing.event_id"),
        "purchased_at": F.col("_closing.timestamp"),
        "order_value": F.coalesce("_closing.revenue", F.lit(0.0)),
    }
    if following:
        aggregates["_next"] = NearestNonNull(F.struct(following), ahead=True)
        has_next = F.isnotnull("_next") & ~is_purchase().eqNullSafe(True)
        journey_cols |= {
            "has_next": has_next,
            f"next_{following}": F.when(has_next, F.col("_next")[following]),
        }
    return (
        with_running_aggregates(
            events.filter(has_user()), "user_id", EVENT_ORDER, aggregates
        )
        .withColumns(journey_cols)
        .drop(*aggregates)
    )


def count_journeys_by_channel_set(
    events: DataFrame, channels: Sequence[str]
) -> DataFrame:
    """Count ``journeys`` and ``conversions`` for each observed set of channels.

    The set is encoded in the ``touched`` bitmask: bit *i* represents ``channels[i]`` and the next bit represents
    all other channels, so the result has at most ``2 ** (len(channels) + 1)`` rows.
    """
    channel_to_bit = F.map_from_arrays(
        F.lit(list(channels)), F.lit([1 << index for index in range(len(channels))])
    )
    channel_bit = F.coalesce(
        F.try_element_at(channel_to_bit, F.col("utm_channel")),
        F.lit(1 << len(channels)),
    )
    journeys = (
        with_journeys(events)
        .groupBy(*JOURNEY_KEY)
        .agg(F.bit_or(channel_bit).alias("touched"))
    )
    return journeys.groupBy("touched").agg(
        F.count("*").alias("journeys"), F.count_if(converts()).alias("conversions")
    )
