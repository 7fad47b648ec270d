"""Shared SQL fragments for each package's ``plain_sql`` module.

Those modules hold simple, unoptimized DuckDB reference implementations of each query, written against views named
after the dataset's tables. The tests compare the Spark jobs against them.
"""

from __future__ import annotations

SPEND_COLUMNS = "date, channel, campaign_id, campaign_name, spend, impressions, clicks"
EVENT_COLUMNS = (
    "event_id, timestamp, user_id, event_type, utm_channel, utm_campaign_id, revenue"
)
DEAL_COLUMNS = "deal_id, user_id, close_date, deal_value, sales_rep, lead_source"


def total(amount: str, where: str = "true", over: str = "") -> str:
    """Build SQL for an exact sum of monetary amounts, defaulting to 0 when there are no values."""
    return (
        f"coalesce(sum(({amount})::DECIMAL(28, 6)) FILTER ({where}) {over}, 0)::DOUBLE"
    )


def ratio(numerator: str, denominator: str, places: int) -> str:
    """Build SQL for a ratio rounded half away from zero using integer arithmetic; null if the denominator is 0."""
    dividend, divisor = (
        f"round(({value})::DOUBLE * 1e6)::HUGEINT" for value in (numerator, denominator)
    )
    return f"sign({dividend}) * ((abs({dividend}) * {2 * 10**places} + {divisor}) // nullif(2 * {divisor}, 0)) / 1e{places}"


def cleaned(
    spend: str = "ad_spend", events: str = "web_events", deals: str = "crm_sales"
) -> str:
    """Build the CTEs ``spend``, ``once`` (deduplicated events), ``purchases`` and ``deals`` for a WITH clause."""
    return f"""
spend AS (
    SELECT {SPEND_COLUMNS} FROM {spend} WHERE spend >= 0
    QUALIFY row_number() OVER (PARTITION BY campaign_id, date ORDER BY {SPEND_COLUMNS}) = 1
),
once AS (
    SELECT {EVENT_COLUMNS} FROM {events}
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {EVENT_COLUMNS}) = 1
),
purchases AS (SELECT * FROM once WHERE event_type = 'purchase'),
deals AS (
    SELECT {DEAL_COLUMNS}, close_date IS NULL AS is_open_deal FROM {deals}
    QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY {DEAL_COLUMNS}) = 1
)"""


CLEANED = cleaned()

KNOWN_TAG = "CASE WHEN utm_campaign_id IN (SELECT campaign_id FROM spend) THEN utm_campaign_id END"

FUNNEL_COUNTS = """
count(*) FILTER (event_type = 'page_view') AS page_views,
count(*) FILTER (event_type = 'signup') AS signups,
count(*) FILTER (event_type = 'purchase') AS purchases"""

PURCHASE_REVENUE = total("revenue", "event_type = 'purchase'")

# The earliest received row of each event that appears in the updates but not in web_events.
NEW_EVENTS = """
SELECT * FROM web_event_updates WHERE event_id NOT IN (SELECT event_id FROM web_events)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1"""
