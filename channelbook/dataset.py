"""Readers for a directory of source Parquet tables and the cleaned views used by most queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from channelbook.marts import cleaning
from channelbook.schemas import AD_SPEND, CRM_SALES, DATASET_TABLES, FEEDS, WEB_EVENTS


class Dataset:
    """Reader for `DATASET_TABLES`, each stored in ``folder`` as a file or directory named ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def raw(self, name: str) -> DataFrame:
        """Read a source table without cleaning it."""
        return self.spark.read.schema(DATASET_TABLES[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str, files_per_batch: int = 1000) -> DataFrame:
        """Read a table as a file stream, oldest file first, picking up new files as they arrive."""
        reader = self.spark.readStream.schema(DATASET_TABLES[name]).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # The file stream source rejects a plain path to a single file, but accepts a glob that matches one.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def feeds(self) -> dict[str, DataFrame]:
        """Return the three raw feeds, keyed by feed name."""
        return {feed.name: self.raw(feed.name) for feed in FEEDS}

    def updates(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the incremental updates for spend, events and deals."""
        return (
            self.raw("ad_spend_updates"),
            self.raw("web_event_updates"),
            self.raw("crm_sales_updates"),
        )

    def staged(self) -> dict[str, DataFrame]:
        """Return the three raw feeds, keyed by staging table name."""
        return {feed.staged: self.raw(feed.name) for feed in FEEDS}

    def cleaned(self, *event_columns: str) -> dict[str, DataFrame]:
        """Return the cleaned tables by name. Any ``event_columns`` projection must include ``utm_campaign_id``."""
        spend = self.spend()
        events = cleaning.null_unknown_campaigns(self.events(*event_columns), spend)
        return {
            AD_SPEND.cleaned: spend,
            WEB_EVENTS.cleaned: events,
            CRM_SALES.cleaned: self.deals(),
        }

    def spend(self) -> DataFrame:
        """Return one valid spend row per campaign and day."""
        return cleaning.clean_ad_spend(self.raw(AD_SPEND.name))

    def events(self, *columns: str) -> DataFrame:
        """Return deduplicated events with their ID and ``columns`` (default: all). Campaign IDs are not validated."""
        return cleaning.deduplicate_events(self.raw(WEB_EVENTS.name), columns)

    def deals(self) -> DataFrame:
        """Return one row per deal, with open deals flagged."""
        return cleaning.clean_crm_sales(self.raw(CRM_SALES.name))
