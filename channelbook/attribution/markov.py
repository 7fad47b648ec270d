"""Attribution that models journeys as a first-order Markov chain over channels or campaigns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelbook.attribution.journeys import with_journeys
from channelbook.functions.events import is_purchase
from channelbook.marts.cleaning import null_unknown_campaigns
from channelbook.operators.chains import expected_rewards
from channelbook.operators.joins import salted_join
from channelbook.operators.stacking import union_all
from channelbook.session import materialize

# Goal key that cannot collide with any key produced by `_state_key`.
_CONVERSION = "conversion"


def campaign_conversion_chain(spend: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the probability that a touch from each campaign leads to a purchase after any number of transitions.

    Events without a known campaign are grouped into the null state.
    """
    states, transitions = _fit_chain(
        null_unknown_campaigns(events, spend), "utm_campaign_id"
    )
    state_values = expected_rewards(transitions, _conversion_rewards(states))
    probability = F.least(F.greatest("value", F.lit(0.0)), F.lit(1.0))
    return states.join(state_values, "state", "left").select(
        F.col("utm_campaign_id").alias("campaign_id"),
        "events",
        probability.alias("conversion_probability"),
    )


def markov_attribution(events: DataFrame) -> DataFrame:
    """Attribute conversions in proportion to each channel's removal effect (share of conversions lost without it).

    Removing a channel loses the paths that reach it and would later convert. The probability of reaching it is
    the expected visit count from the start divided by the expected visit count from the channel itself, so the
    chain is solved once rather than once per removed channel.
    """
    states, transitions = _fit_chain(events, "utm_channel")
    visit_rewards = states.select(
        F.col("state").alias("goal"), "state", F.lit(1.0).alias("value")
    )
    state_values = expected_rewards(
        transitions, union_all([visit_rewards, _conversion_rewards(states)])
    )
    state_metrics = state_values.groupBy("state").agg(
        F.max(F.when(F.col("goal") == F.col("state"), F.col("value"))).alias(
            "own_visits"
        ),
        F.greatest(
            F.max(F.when(F.col("goal") == _CONVERSION, F.col("value"))), F.lit(0.0)
        ).alias("converts"),
    )
    # The fitted chain reproduces the observed counts: across all journeys, a state's expected visits equal its
    # event count, and expected conversions equal the purchase count.
    lost_conversions = F.col("events") / F.col("own_visits") * F.col("converts")
    channels = states.join(state_metrics, "state").withColumn("lost", lost_conversions)
    total_conversions = states.agg(F.sum("purchases")).scalar()
    total_lost = channels.agg(F.sum("lost")).scalar()
    return channels.select(
        F.col("utm_channel").alias("channel"),
        F.try_divide("lost", total_conversions).alias("removal_effect"),
        (total_conversions * F.try_divide("lost", total_lost)).alias(
            "attributed_conversions"
        ),
    )


def _fit_chain(events: DataFrame, state_col: str) -> tuple[DataFrame, DataFrame]:
    """Return the states with their ``events`` and ``purchases`` counts, and the empirical transition probabilities."""
    next_state = F.when(F.col("has_next"), _state_key(f"next_{state_col}")).alias(
        "next_state"
    )
    transition_counts = materialize(
        with_journeys(events, following=state_col)
        .groupBy(state_col, next_state)
        .agg(F.count("*").alias("n"), F.count_if(is_purchase()).alias("purchases"))
    ).withColumn("state", _state_key(state_col))
    states = transition_counts.groupBy("state", state_col).agg(
        F.sum("n").alias("events"), F.sum("purchases").alias("purchases")
    )
    non_terminal_counts = transition_counts.filter(F.isnotnull("next_state")).select(
        "state", "next_state", "n"
    )
    transitions = salted_join(
        non_terminal_counts, states.select("state", "events"), "state"
    )
    return states, transitions.select(
        "state", "next_state", (F.col("n") / F.col("events")).alias("probability")
    )


def _conversion_rewards(states: DataFrame) -> DataFrame:
    conversion_rate = F.col("purchases") / F.col("events")
    return states.select(
        F.lit(_CONVERSION).alias("goal"), "state", conversion_rate.alias("value")
    )


def _state_key(state_col: str) -> Column:
    """Encode each value as a non-null key so that null is also a valid state."""
    return F.coalesce(F.concat(F.lit("="), state_col), F.lit("null"))
