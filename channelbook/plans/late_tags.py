"""Restore campaign tags on events when the campaign's spend arrives after the events were cleaned.

Cleaning nulls the tags of unknown campaigns. This module keeps each removed tag in a separate column and stores
the few affected events in their own partition, so restoring tags rewrites only that partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelbook.marts.cleaning import null_unknown_campaigns
from channelbook.operators.references import null_orphan_refs
from channelbook.schemas import WEB_EVENTS
from channelbook.sources.warehouse import StoredTable

WITHHELD_TAG = "withheld_campaign_id"
_WITHHELD = "withheld"
_PARTITIONING = f"if({WITHHELD_TAG} IS NULL, 'settled', '{_WITHHELD}')"


def store_with_withheld_tags(
    table: StoredTable, events: DataFrame, spend: DataFrame
) -> None:
    """Store the events with unknown tags moved from ``utm_campaign_id`` to `WITHHELD_TAG`."""
    cleaned_df = null_unknown_campaigns(
        events.withColumn(WITHHELD_TAG, F.col("utm_campaign_id")), spend
    )
    removed_tag = F.nullif(WITHHELD_TAG, "utm_campaign_id")
    table.replace(
        cleaned_df.withColumn(WITHHELD_TAG, removed_tag), _PARTITIONING, rebalance=False
    )


def restore_tags(table: StoredTable, late_spend: DataFrame) -> None:
    """Restore every withheld tag that matches a campaign in the valid ``late_spend`` rows, regardless of event age."""
    withheld_df = table.read([_WITHHELD]).withColumn("restored", F.col(WITHHELD_TAG))
    matched_df = null_orphan_refs(
        withheld_df, "restored", late_spend, "campaign_id", identity=WEB_EVENTS.key
    )
    restored_df = matched_df.withColumn(
        "utm_campaign_id", F.coalesce("utm_campaign_id", "restored")
    ).drop("restored")
    table.replace_partitions(restored_df, [_WITHHELD])


def read_restored_events(table: StoredTable) -> DataFrame:
    """Return the stored events whose campaign tag has been restored."""
    return (
        table.read([_WITHHELD])
        .filter(F.isnotnull("utm_campaign_id"))
        .select(WEB_EVENTS.columns)
    )
