"""Spend and revenue metrics at grains not covered by the daily channel mart.

Inputs are cleaned spend and deduplicated events. Events are pre-aggregated by UTM campaign before being joined
to spend, so a high-volume campaign cannot skew the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelbook.functions.events import (
    event_campaign,
    event_date,
    funnel_counts,
    is_purchase,
    purchase_count,
    purchase_revenue,
    rollup_measures,
)
from channelbook.functions.money import money_sum, sum_or_zero, to_cents
from channelbook.functions.times import week_of
from channelbook.marts.cleaning import known_campaigns
from channelbook.marts.performance import EVENT_MEASURES, SPEND_MEASURES
from channelbook.operators.ordered import SLICE, RunningSum, with_running_aggregates
from channelbook.operators.stacking import union_all
from channelbook.session import materialize, get_shuffle_partitions

_CAMPAIGN_DAY = ["date", "campaign_id"]


def campaign_performance_daily(spend: DataFrame, events: DataFrame) -> DataFrame:
    """Compute spend, conversions, revenue and ROAS per campaign and day.

    Events without a known campaign are grouped under a null ``campaign_id``, so total revenue is preserved.
    """
    by_utm_campaign = events.groupBy(event_date(), event_campaign()).agg(
        *funnel_counts(), purchase_revenue()
    )
    by_campaign = (
        by_utm_campaign.join(known_campaigns(spend), "campaign_id", "left")
        .groupBy(
            "date", F.when(F.col("is_known"), F.col("campaign_id")).alias("campaign_id")
        )
        .agg(*rollup_measures())
    )
    daily = spend.select(*_CAMPAIGN_DAY, *SPEND_MEASURES).join(
        by_campaign, _CAMPAIGN_DAY, "full"
    )
    return daily.fillna(0, SPEND_MEASURES + EVENT_MEASURES).withColumn("roas", _roas())


def campaign_ranking(spend: DataFrame, events: DataFrame) -> DataFrame:
    """Rank campaigns within each channel by net return (revenue minus spend) and compute their unit costs.

    Uses each campaign's latest channel and name. Channel is a low-cardinality key and the number of campaigns
    is unbounded, so ranks are computed with a sliced window.
    """
    costs = spend.groupBy("campaign_id").agg(
        F.max_by(F.struct("channel", "campaign_name"), "date").alias("latest"),
        money_sum("spend").alias("spend"),
        sum_or_zero("clicks").alias("clicks"),
    )
    sales = (
        events.filter(is_purchase())
        .groupBy(event_campaign())
        .agg(purchase_count(), purchase_revenue())
    )
    net_return = to_cents(F.col("revenue") - F.col("spend"))
    campaigns = (
        costs.join(sales, "campaign_id", "left")
        .fillna(0, ["purchases", "revenue"])
        .select("campaign_id", "latest.*", "spend", "clicks", "purchases", "revenue")
        .withColumns(
            {
                "net_return": net_return,
                "cost_per_click": F.try_divide("spend", "clicks"),
                "cost_per_purchase": F.try_divide("spend", "purchases"),
                "net_loss": 0 - net_return,
            }
        )
    )
    ranked = with_running_aggregates(
        materialize(campaigns),
        "channel",
        ["net_loss", "campaign_id"],
        {"position": RunningSum(F.lit(1))},
    )
    return ranked.drop("net_loss", SLICE)


def channel_performance_rollup(daily_mart: DataFrame) -> DataFrame:
    """Roll up the daily mart to weekly, monthly and overall totals, per channel and for ``all_channels``."""
    period_starts = {
        "week": week_of("date"),
        "month": F.trunc("date", "month"),
        "all": F.lit(None).cast("date"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    period_cols = ("grain", "period_start")
    totals = (
        daily_mart.select("*", F.inline(F.array(*periods)))
        .groupingSets([(*period_cols, "channel"), period_cols], *period_cols, "channel")
        .agg(
            (F.grouping("channel") == 1).alias("all_channels"),
            money_sum("spend").alias("spend"),
            F.sum("purchases").alias("purchases"),
            money_sum("revenue").alias("revenue"),
        )
    )
    return totals.select(
        *period_cols,
        "all_channels",
        "channel",
        "spend",
        "purchases",
        "revenue",
        _roas().alias("roas"),
    )


def rolling_roas(spend: DataFrame, events: DataFrame, days: int = 7) -> DataFrame:
    """Compute rolling spend, revenue and ROAS per campaign for every day from its first to its last spend date.

    Days without a spend record are included. The window input has one row per campaign and day, so partition
    size is bounded by the date range.
    """
    date_ranges = spend.groupBy("campaign_id").agg(
        F.min("date").alias("first"), F.max("date").alias("last")
    )
    # Repartition first: at one row per campaign, the input is so small that Spark would explode it in a single task.
    date_spine = date_ranges.repartition(
        get_shuffle_partitions(spend.sparkSession)
    ).select(
        "campaign_id",
        F.explode(F.sequence("first", "last")).alias("date"),
        F.lit(True).alias("is_live"),
    )
    tagged_purchases = events.filter(is_purchase() & F.isnotnull("utm_campaign_id"))
    sales = tagged_purchases.select(event_campaign(), event_date(), "revenue")
    daily = (
        union_all([date_spine, spend.select(*_CAMPAIGN_DAY, "spend"), sales])
        .groupBy(_CAMPAIGN_DAY)
        .agg(
            F.max("is_live").alias("is_live"),
            F.max("spend").alias("spend"),
            money_sum("revenue").alias("revenue"),
        )
    )
    rolling_window = (
        Window.partitionBy("campaign_id")
        .orderBy(F.unix_date("date"))
        .rangeBetween(1 - days, 0)
    )
    spend_col = f"spend_{days}d"
    revenue_col = f"revenue_{days}d"
    rolling = daily.select(
        "campaign_id",
        "date",
        "is_live",
        F.count("spend").over(rolling_window).alias("days_reported"),
        to_cents(money_sum("spend", rolling_window)).alias(spend_col),
        to_cents(money_sum("revenue", rolling_window)).alias(revenue_col),
    )
    return (
        rolling.filter("is_live")
        .drop("is_live")
        .withColumn(f"roas_{days}d", F.try_divide(revenue_col, spend_col))
    )


def _roas() -> Column:
    return F.try_divide("revenue", "spend")
