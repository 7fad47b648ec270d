"""Clean staged feeds into tables with one valid row per key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelbook.operators.dedup import dedup_by_key
from channelbook.operators.references import null_orphan_refs, orphan_rows
from channelbook.operators.stacking import table_row_counts, union_all
from channelbook.schemas import AD_SPEND, CRM_SALES, WEB_EVENTS


def is_valid_spend() -> Column:
    """Check that spend is zero or positive. Negative amounts are entry errors and nulls are missing values."""
    return F.col("spend") >= 0


def valid_spend(spend: DataFrame) -> DataFrame:
    return spend.filter(is_valid_spend())


def clean_ad_spend(spend: DataFrame) -> DataFrame:
    """Return one valid row per campaign and day. Filters first so a negative duplicate cannot replace a valid row."""
    return dedup_by_key(valid_spend(spend), AD_SPEND.key)


def known_campaigns(spend: DataFrame) -> DataFrame:
    """Return the distinct ``campaign_id`` values, with an ``is_known`` flag to identify matches after an outer join."""
    return spend.select("campaign_id").distinct().withColumn("is_known", F.lit(True))


def deduplicate_events(events: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Deduplicate events from feeds whose redeliveries are exact duplicates.

    Cheaper than selecting one row per key: only the id and the given ``columns`` (all by default) are shuffled,
    and downstream filters on them are pushed down to the scan.
    """
    return (events.select("event_id", *columns) if columns else events).distinct()


def null_unknown_campaigns(events: DataFrame, spend: DataFrame) -> DataFrame:
    """Set ``utm_campaign_id`` to null where the campaign has no spend row, leaving the event unattributed.

    The visit or sale still happened, so the event and its channel are retained.
    """
    return null_orphan_refs(
        events, "utm_campaign_id", spend, "campaign_id", identity=WEB_EVENTS.key
    )


def unknown_campaign_events(events: DataFrame, spend: DataFrame) -> DataFrame:
    """Return the events that `null_unknown_campaigns` would modify, with their original ``utm_campaign_id``."""
    return orphan_rows(
        events, "utm_campaign_id", spend, "campaign_id", identity=WEB_EVENTS.key
    )


def clean_web_events(
    events: DataFrame, clean_spend: DataFrame, *, screen: bool = False
) -> DataFrame:
    """Deduplicate by event id, even where duplicates conflict, and set unknown campaign ids to null.

    ``screen`` is passed to `dedup_by_key`.
    """
    return null_unknown_campaigns(
        dedup_by_key(events, WEB_EVENTS.key, screen=screen), clean_spend
    )


def flag_open_deals(deals: DataFrame) -> DataFrame:
    """Add ``is_open_deal``, which is true when a deal has no close date."""
    return deals.withColumn("is_open_deal", F.isnull("close_date"))


def clean_crm_sales(deals: DataFrame) -> DataFrame:
    """Deduplicate deals, preferring a closed record over an open one. Open deals are flagged, not dropped."""
    return flag_open_deals(dedup_by_key(deals, CRM_SALES.key))


def closed_deals(deals: DataFrame) -> DataFrame:
    return deals.filter(~F.col("is_open_deal"))


def audit_row_counts(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the input, output and removed row counts for each table in ``after``.

    ``before`` maps the same table names to their inputs. A table missing from it has only ``rows_after``.
    """
    counts = union_all(
        table_row_counts(tables).withColumnRenamed("n_rows", column)
        for column, tables in (("rows_before", before), ("rows_after", after))
    )
    return (
        counts.groupBy("table_name")
        .agg(
            F.max("rows_before").alias("rows_before"),
            F.max("rows_after").alias("rows_after"),
        )
        .withColumn("rows_removed", F.col("rows_before") - F.col("rows_after"))
    )
