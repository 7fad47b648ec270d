"""Export, table replacement and header validation queries that run on a dataset folder.

``folder`` and ``location`` set the output path, which defaults to a new path in the cluster's shared scratch folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from channelbook.dataset import Dataset
from channelbook.operators.stacking import stack_tables
from channelbook.schemas import AD_SPEND, CRM_SALES, FEEDS, WEB_EVENTS
from channelbook.session import new_scratch_path
from channelbook.sources import exports
from channelbook.sources.drift import detect_schema_drift
from channelbook.sources.lines import parse_lines, summarize_rejections
from channelbook.sources.warehouse import Warehouse

_DEALS_BY_LEAD_SOURCE = """
SELECT lead_source, is_open_deal, count(*) AS deals,
       coalesce(cast(sum(cast(deal_value AS decimal(28, 6))) AS double), 0) AS total_value
FROM int_crm_sales
GROUP BY lead_source, is_open_deal
"""


def csv_sink(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the raw ad spend as CSV with a header row and read it back."""
    folder = folder or new_scratch_path(spark, "csv-export")
    exports.write_csv(Dataset(spark, data_dir).raw("ad_spend"), folder)
    return exports.read_csv(spark, folder, AD_SPEND.schema)


def jsonl_sink(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the raw events as strict JSON Lines and read them back."""
    folder = folder or new_scratch_path(spark, "jsonl-export")
    exports.write_jsonl(Dataset(spark, data_dir).raw("web_events"), folder)
    return exports.read_jsonl(spark, folder, WEB_EVENTS.schema)


def replace_table(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the raw deals to a table, overwrite it with the cleaned deals, and aggregate them with ad hoc SQL."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, location)
    table = warehouse.table(CRM_SALES.cleaned)
    table.replace(dataset.raw("crm_sales"))
    table.replace(dataset.deals())
    return warehouse.sql(_DEALS_BY_LEAD_SOURCE)


def export_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, extra and reordered columns in the CSV exports."""
    dataset = Dataset(spark, data_dir)
    spend_drift = detect_schema_drift(dataset.raw("ad_spend_lines"), AD_SPEND)
    return spend_drift.unionByName(
        detect_schema_drift(dataset.raw("crm_sales_lines"), CRM_SALES)
    )


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rejection reasons per archived file, to distinguish a broken exporter from isolated corruption."""
    dataset = Dataset(spark, data_dir)
    summaries = {
        feed.name: summarize_rejections(parse_lines(dataset.raw(feed.line_table), feed))
        for feed in FEEDS
    }
    return stack_tables(summaries).withColumnRenamed("table_name", "feed")
