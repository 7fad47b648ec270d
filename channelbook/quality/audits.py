"""Audit the defects found by quality checks: when they occurred and how cleaning handles them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelbook.functions.events import event_campaign, event_date
from channelbook.functions.money import sum_or_zero
from channelbook.marts.cleaning import clean_ad_spend, is_valid_spend, known_campaigns
from channelbook.operators.copies import subtract_rows
from channelbook.schemas import AD_SPEND

# Factor that scales a median absolute deviation (MAD) to a normal standard deviation, and the
# standard cutoff for the resulting modified z-score (Iglewicz and Hoaglin, 1993).
_MAD_SCALE = 0.6745
ANOMALY_CUTOFF = 3.5


def daily_quality_trend(raw_spend: DataFrame, raw_events: DataFrame) -> DataFrame:
    """Count defects in raw spend and events per day, to show when a feed's quality degraded."""
    daily_spend = raw_spend.groupBy("date").agg(
        F.count("*").alias("spend_rows"),
        (F.count("*") - F.count_distinct("campaign_id")).alias("spend_duplicates"),
        F.count_if(F.col("spend") < 0).alias("negative_spend"),
        F.count_if(F.isnull("clicks")).alias("null_clicks"),
    )
    # Duplicate events are identical, so they can be pre-aggregated by day and campaign tag before the join.
    daily_campaign_counts = raw_events.groupBy(event_date(), event_campaign()).agg(
        F.count("*").alias("rows"), F.count_distinct("event_id").alias("events")
    )
    is_orphan = F.isnotnull("campaign_id") & F.isnull("is_known")
    daily_events = (
        daily_campaign_counts.join(known_campaigns(raw_spend), "campaign_id", "left")
        .groupBy("date")
        .agg(
            F.sum("rows").alias("event_rows"),
            F.sum(F.col("rows") - F.col("events")).alias("event_duplicates"),
            sum_or_zero(F.when(is_orphan, F.col("rows"))).alias("orphan_events"),
        )
    )
    return daily_spend.join(daily_events, "date", "full").fillna(0)


def duplicate_conflicts(table: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its row count (``copies``), distinct ``versions`` and conflicting columns.

    Comparisons are null-safe. If no column differs, it does not matter which row deduplication keeps.
    """
    value_cols = [name for name in table.columns if name not in key]
    versions = table.groupBy(table.columns).agg(F.count("*").alias("copies"))
    differing_cols = [
        F.when(
            (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1),
            name,
        )
        for name in value_cols
    ]
    key_stats = versions.groupBy(*key).agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
        F.concat_ws(",", *differing_cols).alias("differing_columns"),
    )
    return key_stats.filter(F.col("copies") > 1)


def removed_spend_rows(raw_spend: DataFrame) -> DataFrame:
    """Return every row dropped by cleaning, with its ``reason``. These plus the clean rows equal the raw table."""
    reason = (
        F.when(is_valid_spend(), "duplicate")
        .when(F.isnull("spend"), "null_spend")
        .otherwise("negative_spend")
    )
    return subtract_rows(raw_spend, clean_ad_spend(raw_spend)).withColumn(
        "reason", reason
    )


def spend_anomalies(spend: DataFrame, cutoff: float = ANOMALY_CUTOFF) -> DataFrame:
    """Flag anomalous daily spend per campaign using the median-based modified z-score, which is robust to outliers.

    This catches errors that pass a range check, such as a misplaced decimal point. Clean spend has one row
    per campaign and day, so the input to each exact median is bounded by the number of days.
    """
    campaign_window = Window.partitionBy("campaign_id")
    deviation = F.round(F.col("spend") - F.col("median_spend"), 6)
    return (
        spend.select(*AD_SPEND.key, "spend")
        .withColumn("median_spend", F.median("spend").over(campaign_window))
        .withColumn("mad", F.median(F.abs(deviation)).over(campaign_window))
        .withColumn("score", F.try_divide(_MAD_SCALE * deviation, F.col("mad")))
        .withColumn("is_anomaly", F.coalesce(F.abs("score") > cutoff, F.lit(False)))
    )
