"""DuckDB reference SQL for the output of each streaming job after it has processed all available input."""

from channelbook.analytics.plain_sql import SESSION_CTES
from channelbook.marts import plain_sql as marts
from channelbook.plain_sql import CLEANED, FUNNEL_COUNTS, cleaned, total
from channelbook.plans.plain_sql import MERGE_CRM_UPDATES

STREAM_CLEAN_EVENTS = marts.CLEAN_WEB_EVENTS

STREAM_CHANNEL_PERFORMANCE = marts.CHANNEL_PERFORMANCE_DAILY

STREAM_ACQUISITION_COST = f"""
WITH synced AS ({MERGE_CRM_UPDATES}), {cleaned(deals="synced")} {marts.ACQUISITION_MART_BODY}"""

STREAM_SESSIONS = (
    f"WITH {CLEANED}, {SESSION_CTES} SELECT * EXCLUDE (channel) FROM visits"
)

STREAM_SLIDING_FUNNEL = f"""
WITH {CLEANED},
spread AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, timestamp) - unnest([0, 15, 30, 45]) * INTERVAL 1 MINUTE AS window_start
    FROM once
)
SELECT *, signups / nullif(page_views, 0) AS signup_rate, purchases / nullif(signups, 0) AS purchase_rate
FROM (SELECT window_start, utm_channel AS channel, {FUNNEL_COUNTS} FROM spread GROUP BY ALL)"""

STREAM_DEALS_FROM_PURCHASES = f"""
WITH {CLEANED}
SELECT user_id, count(*) AS purchases, max(timestamp) AS close_date, {total("revenue")} AS deal_value,
       last(utm_channel ORDER BY timestamp, event_id) AS last_channel
FROM purchases WHERE user_id IS NOT NULL GROUP BY user_id"""

STREAM_SIGNUP_CONVERSIONS = f"""
WITH {CLEANED}
SELECT s.event_id AS signup_event_id, s.user_id, s.timestamp AS signed_up_at, s.utm_channel AS channel,
       p.event_id AS purchase_event_id, p.timestamp AS purchased_at, p.revenue
FROM once s LEFT JOIN purchases p
  ON p.user_id = s.user_id AND p.timestamp BETWEEN s.timestamp AND s.timestamp + INTERVAL 168 HOUR
WHERE s.event_type = 'signup' AND s.user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY s.event_id ORDER BY p.timestamp, p.event_id) = 1"""

STREAM_QUALITY_MONITOR = """
WITH campaigns AS (SELECT campaign_id FROM ad_spend UNION SELECT campaign_id FROM ad_spend_updates),
receipts AS (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS nth FROM web_event_updates),
hours AS (
    SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS n_rows, count(*) FILTER (nth > 1) AS redeliveries,
           count(utm_campaign_id) FILTER (utm_campaign_id NOT IN (FROM campaigns)) AS orphans,
           count(*) - count(user_id) AS null_users
    FROM receipts GROUP BY 1
)
SELECT *, redeliveries = 0 AND orphans = 0 AS passed FROM hours"""
