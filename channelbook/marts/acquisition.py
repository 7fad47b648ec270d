"""The customer acquisition cost mart and the underlying join between CRM deals and web purchases.

Each closed deal joins to every purchase by the same user, regardless of purchase time. A customer is therefore counted
in every channel they purchased through, and deal value fans out across purchases: ``total_revenue`` overstates sales
and does not reconcile with the daily mart. `channelbook.attribution.last_touch` counts each deal once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelbook.functions.events import event_channel, has_user, is_purchase
from channelbook.functions.money import money_sum, rounded_ratio, to_cents
from channelbook.functions.text import padded_id
from channelbook.marts.cleaning import closed_deals
from channelbook.operators.joins import many_to_many_join


def deal_purchase_join(deals: DataFrame, events: DataFrame) -> DataFrame:
    """Join closed deals to purchases on ``user_id``, one row per pair, to trace each attributed customer."""
    closed = (
        closed_deals(deals)
        .filter(has_user())
        .select("deal_id", "user_id", "close_date", "deal_value")
    )
    purchases = events.filter(is_purchase() & has_user()).select(
        "event_id",
        "user_id",
        F.col("timestamp").alias("purchased_at"),
        event_channel(),
        "revenue",
    )
    joined = many_to_many_join(purchases, closed, "user_id", ["event_id"], ["deal_id"])
    return joined.select(
        "deal_id",
        "event_id",
        "user_id",
        "close_date",
        "deal_value",
        "purchased_at",
        "channel",
        "revenue",
    )


def channel_spend(spend: DataFrame) -> DataFrame:
    return spend.groupBy("channel").agg(money_sum("spend").alias("total_spend"))


def buyer_channels(events: DataFrame) -> DataFrame:
    """Count ``purchases`` per known user and channel."""
    purchases = events.filter(is_purchase() & has_user())
    return purchases.groupBy("user_id", event_channel()).agg(
        F.count("*").alias("purchases")
    )


def merge_purchase_counts(buyers: DataFrame) -> DataFrame:
    """Sum the `buyer_channels` counts from multiple batches of events."""
    return buyers.groupBy("user_id", "channel").agg(
        F.sum("purchases").alias("purchases")
    )


def channel_customers(deals: DataFrame, buyers: DataFrame) -> DataFrame:
    """Aggregate distinct customers and attributed deal value per channel from the output of `buyer_channels`.

    Multiplies each user's deal total by their purchase count instead of materializing the deal-purchase pairs.
    This keeps the cost linear even for an account with a very large number of both.
    """
    customers = (
        closed_deals(deals)
        .groupBy("user_id")
        .agg(money_sum("deal_value").alias("deal_total"))
    )
    return (
        buyers.join(customers, "user_id")
        .groupBy("channel")
        .agg(
            F.count("*").alias("n_customers"),
            money_sum(F.col("deal_total") * F.col("purchases")).alias("total_revenue"),
        )
    )


def update_customer_totals(
    totals: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Incrementally update `channel_customers` totals from the affected users' totals before and after a change."""
    measures = ["n_customers", "total_revenue"]
    retractions = before.withColumns({name: -F.col(name) for name in measures})
    combined = (
        totals.select("channel", *measures).unionByName(retractions).unionByName(after)
    )
    return combined.groupBy("channel").agg(
        F.sum("n_customers").alias("n_customers"),
        money_sum("total_revenue").alias("total_revenue"),
    )


def spend_customers_left_join(
    spend_by_channel: DataFrame, customers_by_channel: DataFrame
) -> DataFrame:
    """Left join spend to customer totals, filling missing totals with 0. Unpaid channels are dropped."""
    joined = spend_by_channel.join(customers_by_channel, "channel", "left")
    return joined.fillna(0, ["n_customers", "total_revenue"]).withColumnRenamed(
        "n_customers", "new_customers"
    )


def with_cac(channels: DataFrame) -> DataFrame:
    """Add the customer acquisition cost, which is null for channels with no customers."""
    return channels.withColumn("cac", rounded_ratio("total_spend", "new_customers", 2))


def customer_acquisition_cost(
    spend: DataFrame, events: DataFrame, deals: DataFrame
) -> DataFrame:
    """Compute spend, acquired customers, their deal value and the cost per customer for each channel with spend."""
    customers = channel_customers(deals, buyer_channels(events))
    return with_cac(spend_customers_left_join(channel_spend(spend), customers))


def deals_from_purchases(events: DataFrame) -> DataFrame:
    """Derive one CRM deal per buyer, closed at their last purchase and valued at their total revenue.

    Input rows are not deduplicated. The deal id is derived from the user id, so it is deterministic
    without a global sort.
    """
    buyers = (
        events.filter(is_purchase() & has_user())
        .groupBy("user_id")
        .agg(
            F.max("timestamp").alias("close_date"),
            to_cents(money_sum("revenue")).alias("deal_value"),
        )
    )
    return buyers.select(
        "user_id",
        padded_id("DEAL", "user_id", 6).alias("deal_id"),
        "close_date",
        "deal_value",
    )
