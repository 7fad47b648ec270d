"""Bootstrap confidence intervals for channel ROAS, to separate real differences from noise due to large buyers."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelbook.functions.events import event_channel, is_purchase
from channelbook.functions.money import money_sum
from channelbook.session import materialize


def roas_confidence(
    spend: DataFrame,
    events: DataFrame,
    n_resamples: int = 2000,
    seed: int = 0,
    block_buyers: int = 20_000,
) -> DataFrame:
    """Return ``roas``, its 95% confidence interval and the probability of ranking first for each channel with spend.

    Each resample draws the original number of buyers with replacement, keeping all of a buyer's purchases together.
    Spend is held fixed. Each anonymous purchase counts as a separate buyer. Channels tied for first split the win.
    """
    costs = materialize(
        spend.groupBy("channel")
        .agg(_to_integer_cents("spend").alias("cost"))
        .filter(F.col("cost") > 0)
    )
    buyer_key = F.coalesce(
        F.concat(F.lit("user "), "user_id"), F.concat(F.lit("event "), "event_id")
    ).alias("buyer")
    purchases = events.filter(is_purchase())
    sales = materialize(
        purchases.groupBy(buyer_key, event_channel()).agg(
            _to_integer_cents("revenue").alias("cents")
        )
    )

    resampled_revenue = _bootstrap_revenue(sales, n_resamples, seed, block_buyers)
    resample_grid = costs.withColumn(
        "resample", F.explode(F.sequence(F.lit(0), F.lit(n_resamples - 1)))
    )
    resampled_roas = resample_grid.join(
        resampled_revenue, ["channel", "resample"], "left"
    ).withColumn("roas", _roas_from_cents())
    resample_window = Window.partitionBy("resample")
    ranked = resampled_roas.withColumn(
        "is_best", (F.col("roas") == F.max("roas").over(resample_window)).cast("int")
    )
    bootstrap_stats = (
        ranked.withColumn(
            "win", F.col("is_best") / F.sum("is_best").over(resample_window)
        )
        .groupBy("channel")
        .agg(
            F.expr("percentile_disc(0.025) WITHIN GROUP (ORDER BY roas)").alias(
                "roas_low"
            ),
            F.expr("percentile_disc(0.975) WITHIN GROUP (ORDER BY roas)").alias(
                "roas_high"
            ),
            F.round(F.avg("win"), 12).alias("chance_best"),
        )
    )
    observed = costs.join(
        sales.groupBy("channel").agg(F.sum("cents").alias("cents")), "channel", "left"
    )
    return observed.select("channel", _roas_from_cents().alias("roas")).join(
        bootstrap_stats, "channel"
    )


def _bootstrap_revenue(
    sales: DataFrame, n_resamples: int, seed: int, block_buyers: int
) -> DataFrame:
    """Return revenue in ``cents`` per channel and resample, sampling each hash block of buyers in a single task.

    Each resample's draws are allocated to blocks by recursive binomial splitting. Every task recomputes the splits
    leading to its block from shared seeds, so the draw counts across blocks sum exactly to the number of buyers.
    """
    n_blocks = max(1, math.ceil(sales.count() / block_buyers))
    sales = sales.withColumn("block", F.pmod(F.xxhash64("buyer"), F.lit(n_blocks)))
    block_sizes = dict(sales.groupBy("block").agg(F.count_distinct("buyer")).collect())
    offsets = np.cumsum([0, *(block_sizes.get(block, 0) for block in range(n_blocks))])

    def resample_block(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        block, low, high, n_draws = (
            key[0].as_py(),
            0,
            n_blocks,
            np.full(n_resamples, offsets[-1]),
        )
        while high - low > 1:
            mid = (low + high) // 2
            p_left = (offsets[mid] - offsets[low]) / (offsets[high] - offsets[low])
            n_left = np.random.default_rng([seed, low, high]).binomial(n_draws, p_left)
            low, high, n_draws = (
                (low, mid, n_left) if block < mid else (mid, high, n_draws - n_left)
            )

        table, rng = table.sort_by("buyer"), np.random.default_rng([seed, low, high])
        buyers, channels = (
            table[name].combine_chunks().dictionary_encode("encode")
            for name in ("buyer", "channel")
        )
        buyer_idx = buyers.indices.to_numpy()
        channel_idx = channels.indices.to_numpy()
        cents = table["cents"].to_numpy()
        n_buyers = len(buyers.dictionary)
        draw_counts = (
            np.bincount(rng.integers(n_buyers, size=n), minlength=n_buyers)
            for n in n_draws
        )
        totals = np.array(
            [
                np.bincount(channel_idx, cents * counts[buyer_idx])
                for counts in draw_counts
            ]
        )
        return pa.table({"channel": channels.dictionary, "totals": totals.T.tolist()})

    block_totals = sales.groupBy("block").applyInArrow(
        resample_block, "channel string, totals array<double>"
    )
    exploded = block_totals.select(
        "channel", F.posexplode("totals").alias("resample", "cents")
    )
    return exploded.groupBy("channel", "resample").agg(F.sum("cents").alias("cents"))


def _to_integer_cents(amount_col: str) -> Column:
    """Sum a column as whole cents, which add exactly in floating point, so reruns match and equal ROAS values tie."""
    return F.round(100 * money_sum(amount_col))


def _roas_from_cents() -> Column:
    return F.zeroifnull("cents") / F.col("cost")
