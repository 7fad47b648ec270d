"""Schemas of the three feeds, the names of their derived tables and shared constants."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PAID_CHANNELS = ("google_ads", "facebook_ads", "tiktok_ads", "linkedin_ads")
UNPAID_CHANNELS = ("organic", "direct")
STANDARD_CHANNELS = PAID_CHANNELS + UNPAID_CHANNELS

# The event types that make up the funnel, in order.
PAGE_VIEW = "page_view"
SIGNUP = "signup"
PURCHASE = "purchase"

# The published tables.
DAILY_MART = "mart_channel_performance_daily"
FUNNEL_MART = "mart_funnel_conversion"
ACQUISITION_MART = "mart_customer_acquisition_cost"
MARTS = (DAILY_MART, FUNNEL_MART, ACQUISITION_MART)

# Sort key for the exported versions of a record; greater values are newer.
EXPORT_VERSION_COLUMNS = ("exported_at", "update_id")

_TEXT = StringType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TIME = TimestampNTZType()


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _concat_schemas(*schemas: StructType) -> StructType:
    return StructType([field for schema in schemas for field in schema])


@dataclass(frozen=True)
class Feed:
    """Definition of a source system's export.

    The ``required`` columns must be non-null. ``line_table`` is the dataset table that archives the feed's raw lines.
    """

    name: str
    file_format: Literal["csv", "jsonl"]
    schema: StructType
    key: tuple[str, ...]
    required: tuple[str, ...]
    dated_by: str
    line_table: str

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def file_name(self) -> str:
        return f"{self.name}.{self.file_format}"

    @property
    def staged(self) -> str:
        """Name of the staging table, which holds the feed as loaded, before cleaning."""
        return f"stg_{self.name}"

    @property
    def cleaned(self) -> str:
        """Name of the cleaned table, which holds one valid row per key."""
        return f"int_{self.name}"

    @property
    def quarantine(self) -> str:
        """Name of the quarantine table, which holds the lines that failed to parse."""
        return f"quarantine_{self.name}"


AD_SPEND = Feed(
    name="ad_spend",
    file_format="csv",
    schema=_struct(
        date=DateType(),
        channel=_TEXT,
        campaign_id=_TEXT,
        campaign_name=_TEXT,
        spend=_DOUBLE,
        impressions=_LONG,
        clicks=_DOUBLE,
    ),
    key=("campaign_id", "date"),
    required=("date", "channel", "campaign_id"),
    dated_by="date",
    line_table="ad_spend_lines",
)

WEB_EVENTS = Feed(
    name="web_events",
    file_format="jsonl",
    schema=_struct(
        event_id=_TEXT,
        timestamp=_TIME,
        user_id=_LONG,
        event_type=_TEXT,
        utm_channel=_TEXT,
        utm_campaign_id=_TEXT,
        revenue=_DOUBLE,
    ),
    key=("event_id",),
    required=("event_id", "timestamp"),
    dated_by="timestamp",
    line_table="web_event_lines",
)

CRM_SALES = Feed(
    name="crm_sales",
    file_format="csv",
    schema=_struct(
        deal_id=_TEXT,
        user_id=_LONG,
        close_date=_TIME,
        deal_value=_DOUBLE,
        sales_rep=_TEXT,
        lead_source=_TEXT,
    ),
    key=("deal_id",),
    required=("deal_id",),
    dated_by="close_date",
    line_table="crm_sales_lines",
)

FEEDS = (AD_SPEND, WEB_EVENTS, CRM_SALES)

_EXPORT_VERSION_SCHEMA = _struct(update_id=_LONG, exported_at=_TIME)
_CSV_LINES_SCHEMA = _struct(line_id=_LONG, file_name=_TEXT, header=_TEXT, line=_TEXT)

# The Parquet tables that a dataset directory may contain: each feed's initial load, incremental updates
# and raw line archive, plus the manually maintained quality rules.
DATASET_TABLES = {
    "ad_spend": AD_SPEND.schema,
    "web_events": WEB_EVENTS.schema,
    "crm_sales": CRM_SALES.schema,
    "ad_spend_updates": _concat_schemas(_EXPORT_VERSION_SCHEMA, AD_SPEND.schema),
    "web_event_updates": _concat_schemas(WEB_EVENTS.schema, _struct(received_at=_TIME)),
    "crm_sales_updates": _concat_schemas(
        _EXPORT_VERSION_SCHEMA, CRM_SALES.schema, _struct(is_deleted=BooleanType())
    ),
    "ad_spend_lines": _CSV_LINES_SCHEMA,
    "web_event_lines": _struct(line_id=_LONG, file_name=_TEXT, line=_TEXT),
    "crm_sales_lines": _CSV_LINES_SCHEMA,
    "check_rules": _struct(
        rule_id=_LONG,
        kind=_TEXT,
        table_name=_TEXT,
        column_name=_TEXT,
        second_column=_TEXT,
        max_null_rate=_DOUBLE,
        min_value=_DOUBLE,
        max_value=_DOUBLE,
        parent_table=_TEXT,
        parent_column=_TEXT,
        severity=_TEXT,
    ),
}
