"""Shapley and logistic regression attribution based on the unordered set of channels in each journey.

Both models need only journey and conversion counts per channel set. Spark aggregates events into that table,
whose size is bounded by the number of possible channel sets regardless of event volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import comb

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelbook.attribution.journeys import count_journeys_by_channel_set
from channelbook.functions.money import sum_or_zero
from channelbook.schemas import STANDARD_CHANNELS
from channelbook.session import create_local_df

OTHER_CHANNELS = "other"


def shapley_attribution(
    events: DataFrame, channels: Sequence[str] = STANDARD_CHANNELS
) -> DataFrame:
    """Allocate the overall conversion rate across ``channels`` and `OTHER_CHANNELS` using exact Shapley values.

    A coalition's value is the conversion rate of journeys that touch only channels in that coalition.
    """
    players = [*channels, OTHER_CHANNELS]
    n = len(players)
    empty_coalition = create_local_df(
        events.sparkSession,
        [(0, 0, 0)],
        "touched int, journeys bigint, conversions bigint",
    )
    coalition_mask = F.col("coalition")
    channel_mask = F.col("touched")
    coalitions = (
        count_journeys_by_channel_set(events, channels)
        .unionByName(empty_coalition)
        .withColumn("coalition", F.explode(F.sequence(F.lit(0), F.lit(2**n - 1))))
        .filter(coalition_mask.bitwiseAND(channel_mask) == channel_mask)
        .groupBy("coalition")
        .agg(
            F.try_divide(F.sum("conversions"), F.sum("journeys")).alias("worth"),
            F.sum(F.when(coalition_mask == channel_mask, F.col("journeys"))).alias(
                "journeys"
            ),
        )
    )
    # A marginal contribution is v(S + player) - v(S), so each coalition's value is added for members and subtracted
    # for non-members. In both cases the weight depends on the number of other players in the coalition.
    is_member = F.bit_get("coalition", "player") == 1
    weights = F.lit([1 / (n * comb(n - 1, n_others)) for n_others in range(n)])
    coalition_size = F.bit_count(coalition_mask)
    signed_weight = F.when(is_member, F.get(weights, coalition_size - 1)).otherwise(
        -F.get(weights, coalition_size)
    )
    return (
        coalitions.select("*", F.posexplode(F.lit(players)).alias("player", "channel"))
        .groupBy("channel")
        .agg(
            sum_or_zero(F.when(is_member, F.col("journeys"))).alias("journeys"),
            sum_or_zero(signed_weight * F.col("worth")).alias("shapley_value"),
        )
    )


def logistic_attribution(
    events: DataFrame, channels: Sequence[str] = STANDARD_CHANNELS
) -> DataFrame:
    """Estimate the purchase odds ratio for each channel's presence in a journey using logistic regression.

    The fit minimises total log loss plus an L2 penalty of half the sum of squared channel weights. Unless there
    are both converting and non-converting journeys, it has no solution and the odds ratios are null.
    """
    counts = np.array(
        sorted(count_journeys_by_channel_set(events, channels).collect()),
        dtype=np.int64,
    ).reshape(-1, 3)
    masks, journeys, conversions = counts.T
    features = np.column_stack(
        [*(masks >> bit & 1 for bit in range(len(channels))), np.ones_like(masks)]
    )
    feature_names = [*channels, "intercept"]
    odds_ratios = [None] * len(feature_names)
    if 0 < conversions.sum() < journeys.sum():
        odds_ratios = np.exp(_fit_logistic(features, journeys, conversions)).tolist()
    rows = zip(feature_names, (journeys @ features).tolist(), odds_ratios, strict=True)
    return create_local_df(
        events.sparkSession, rows, "feature string, journeys bigint, odds_ratio double"
    )


def _fit_logistic(
    features: np.ndarray, trials: np.ndarray, successes: np.ndarray
) -> np.ndarray:
    """Fit a logistic model to grouped outcomes by Newton's method. The last feature is the unpenalised intercept."""
    penalty = np.diag([1.0] * (features.shape[1] - 1) + [0.0])
    weights = np.zeros(features.shape[1])
    for _ in range(500):
        probs = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (trials * probs - successes) + penalty @ weights
        step = np.linalg.solve(
            (features.T * (trials * probs * (1 - probs))) @ features + penalty, gradient
        )
        # The Hessian is only accurate locally, so damp the step to change any log odds by at most 1.
        weights -= step / max(1.0, np.abs(features @ step).max())
        if np.abs(step).max() < 1e-10:
            break
    return weights
