"""Queries that apply the generic operators to the tables in a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from channelbook.dataset import Dataset
from channelbook.operators import dedup, references
from channelbook.schemas import AD_SPEND


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw spend by campaign and day, without filtering out invalid amounts."""
    return dedup.dedup_by_key(Dataset(spark, data_dir).raw("ad_spend"), AD_SPEND.key)


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct campaign IDs that have valid spend."""
    return dedup.distinct_keys(Dataset(spark, data_dir).spend(), "campaign_id")


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw events whose campaign tag matches no spend row, to help fix tagging errors."""
    dataset = Dataset(spark, data_dir)
    return references.orphan_rows(
        dataset.raw("web_events"),
        "utm_campaign_id",
        dataset.raw("ad_spend"),
        "campaign_id",
    )


def null_orphan_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw events, setting campaign tags that match no spend row to null."""
    dataset = Dataset(spark, data_dir)
    return references.null_orphan_refs(
        dataset.raw("web_events"),
        "utm_campaign_id",
        dataset.raw("ad_spend"),
        "campaign_id",
    )
