"""Reconciliation of mart totals with their sources, and of web revenue with the CRM."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelbook.functions.events import (
    funnel_counts,
    has_user,
    is_purchase,
    purchase_revenue,
)
from channelbook.functions.money import money_sum, to_cents
from channelbook.marts.cleaning import closed_deals
from channelbook.marts.performance import EVENT_MEASURES, SPEND_MEASURES
from channelbook.operators.stacking import union_all

_AMOUNT_TOLERANCE = 0.005


def mart_reconciliation(
    spend: DataFrame,
    events: DataFrame,
    deals: DataFrame,
    daily_mart: DataFrame,
    acquisition_mart: DataFrame,
) -> DataFrame:
    """Compare each measure's total in the cleaned tables with its total in the marts.

    A mismatch in the daily mart indicates dropped or duplicated rows. A ``deal_value`` mismatch is expected and
    shows how much the acquisition mart double-counts deals.
    """
    source_totals = [
        spend.agg(*[money_sum(name).alias(name) for name in SPEND_MEASURES]),
        events.agg(*funnel_counts(), purchase_revenue()),
        closed_deals(deals).agg(money_sum("deal_value").alias("deal_value")),
    ]
    mart_totals = [
        daily_mart.agg(
            *[money_sum(name).alias(name) for name in SPEND_MEASURES + EVENT_MEASURES]
        ),
        acquisition_mart.agg(money_sum("total_revenue").alias("deal_value")),
    ]
    joined = _unpivot_totals(source_totals, "source_total").join(
        _unpivot_totals(mart_totals, "mart_total"), "measure"
    )
    return joined.withColumn(
        "matches",
        F.abs(F.col("source_total") - F.col("mart_total")) < _AMOUNT_TOLERANCE,
    )


def revenue_reconciliation(events: DataFrame, deals: DataFrame) -> DataFrame:
    """Compare each customer's tracked purchase revenue with their closed CRM deals and assign a match status."""
    web_totals = (
        events.filter(is_purchase() & has_user())
        .groupBy("user_id")
        .agg(
            F.count("*").alias("purchases"),
            to_cents(money_sum("revenue")).alias("web_revenue"),
        )
    )
    crm_totals = (
        closed_deals(deals)
        .filter(has_user())
        .groupBy("user_id")
        .agg(
            F.count("*").alias("deals"),
            to_cents(money_sum("deal_value")).alias("crm_value"),
        )
    )
    status = (
        F.when(F.col("deals") == 0, "web_only")
        .when(F.col("purchases") == 0, "crm_only")
        .when(F.col("web_revenue") == F.col("crm_value"), "match")
        .otherwise("mismatch")
    )
    customers = web_totals.join(crm_totals, "user_id", "full").fillna(0)
    return customers.select(
        "user_id",
        "purchases",
        "deals",
        "web_revenue",
        "crm_value",
        status.alias("status"),
    )


def _unpivot_totals(totals: list[DataFrame], value_column: str) -> DataFrame:
    """Unpivot single-row DataFrames of totals into one row per ``measure``, with the total in ``value_column``."""
    unpivoted = union_all(
        df.unpivot([], None, "measure", value_column) for df in totals
    )
    return unpivoted.withColumn(value_column, F.col(value_column).cast("double"))
