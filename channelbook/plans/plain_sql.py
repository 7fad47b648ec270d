"""Plain DuckDB SQL equivalents of the batch jobs' warehouse outputs."""

from channelbook.marts import plain_sql as marts
from channelbook.plain_sql import (
    CLEANED,
    DEAL_COLUMNS,
    EVENT_COLUMNS,
    NEW_EVENTS,
    PURCHASE_REVENUE,
    SPEND_COLUMNS,
    cleaned,
    total,
)
from channelbook.schemas import FEEDS

ELT_END_TO_END = marts.CHANNEL_PERFORMANCE_DAILY

ELT_RESTART_AFTER_STOP = marts.CUSTOMER_ACQUISITION_COST

WAREHOUSE_REPORT = marts.OVERALL_ROAS

# Empty strings are preserved in JSON but load from CSV as null.
STAGE_RAW_FEEDS = " UNION ALL ".join(f"""
    SELECT '{feed.staged}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
           count(*) - count(loaded) AS n_nulls, count(DISTINCT loaded) AS n_distinct
    FROM (SELECT if({column}::VARCHAR = '' AND '{feed.file_format}' = 'csv', NULL, {column}) AS loaded FROM {feed.name})
    """ for feed in FEEDS for column in feed.columns)

TRANSFORM_WAREHOUSE = f"""
SELECT * FROM ({marts.CLEANING_AUDIT})
UNION ALL SELECT 'mart_channel_performance_daily', NULL, count(*), NULL FROM ({marts.CHANNEL_PERFORMANCE_DAILY})
UNION ALL SELECT 'mart_funnel_conversion', NULL, count(*), NULL FROM ({marts.FUNNEL_CONVERSION})
UNION ALL SELECT 'mart_customer_acquisition_cost', NULL, count(*), NULL FROM ({marts.CUSTOMER_ACQUISITION_COST})"""

APPEND_NEW_EVENTS = f"SELECT DISTINCT *, NULL::TIMESTAMP AS received_at FROM web_events UNION ALL ({NEW_EVENTS})"

UPSERT_AD_SPEND = f"""
WITH {CLEANED},
winners AS (
    SELECT * FROM ad_spend_updates WHERE spend >= 0
    QUALIFY row_number() OVER (PARTITION BY campaign_id, date ORDER BY exported_at DESC, update_id DESC) = 1
)
SELECT {SPEND_COLUMNS}, update_id FROM winners
UNION ALL SELECT *, NULL FROM spend ANTI JOIN winners USING (campaign_id, date)"""

MERGE_CRM_UPDATES = f"""
WITH {CLEANED},
winners AS (
    SELECT * FROM crm_sales_updates
    QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY exported_at DESC, update_id DESC) = 1
)
SELECT {DEAL_COLUMNS}, close_date IS NULL AS is_open_deal, update_id FROM winners WHERE NOT is_deleted
UNION ALL SELECT *, NULL FROM deals ANTI JOIN winners USING (deal_id)"""

DEAL_HISTORY = f"""
WITH {CLEANED},
states AS (
    SELECT {DEAL_COLUMNS}, NULL::TIMESTAMP AS valid_from, false AS is_deleted FROM deals
    UNION ALL
    SELECT {DEAL_COLUMNS}, exported_at, is_deleted FROM crm_sales_updates
    QUALIFY row_number() OVER (PARTITION BY deal_id, exported_at ORDER BY update_id DESC) = 1
),
described AS (SELECT *, if(is_deleted, 'absent', json_array({DEAL_COLUMNS})::VARCHAR) AS state FROM states),
changes AS (
    SELECT * FROM described
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY deal_id ORDER BY valid_from NULLS FIRST)
),
periods AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY deal_id ORDER BY valid_from NULLS FIRST) AS valid_to FROM changes
)
SELECT {DEAL_COLUMNS}, row_number() OVER (PARTITION BY deal_id ORDER BY valid_from NULLS FIRST)::INT AS version,
       valid_from, valid_to, valid_to IS NULL AS is_current
FROM periods WHERE NOT is_deleted"""

REFRESH_DAILY_MART = f"""
WITH merged AS ({UPSERT_AD_SPEND}), appended AS ({APPEND_NEW_EVENTS}), {cleaned("merged", "appended")}
{marts.DAILY_MART_BODY}"""

RESTORE_LATE_CAMPAIGN_TAGS = f"""
SELECT DISTINCT {EVENT_COLUMNS} FROM web_events
WHERE utm_campaign_id IN (
    SELECT campaign_id FROM ad_spend_updates WHERE spend >= 0 EXCEPT SELECT campaign_id FROM ad_spend WHERE spend >= 0
)"""

# CTEs for the cleaned tables after all later deliveries have been applied.
UPDATED = f"""
merged AS ({UPSERT_AD_SPEND}), appended AS ({APPEND_NEW_EVENTS}), synced AS ({MERGE_CRM_UPDATES}),
{cleaned("merged", "appended", "synced")}"""

ELT_INCREMENTAL_UPDATE = f"""
WITH {UPDATED},
daily AS (
    SELECT channel, {total("spend")} AS spend, {total("revenue")} AS revenue FROM ({marts.DAILY_MART_BODY}) GROUP BY ALL
)
SELECT daily.*, coalesce(page_views, 0) AS page_views, coalesce(signups, 0) AS signups,
       coalesce(purchases, 0) AS purchases, total_spend, new_customers, total_revenue, cac
FROM daily
LEFT JOIN ({marts.FUNNEL_MART_BODY}) funnel ON daily.channel IS NOT DISTINCT FROM funnel.channel
LEFT JOIN ({marts.ACQUISITION_MART_BODY}) acquisition ON daily.channel = acquisition.channel"""

PUBLISH_FOR_SQL_CLIENTS = f"WITH {CLEANED} " + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, day AS date, count(*) AS n_rows
    FROM (SELECT {date_expr}::DATE AS day FROM {source}) GROUP BY day"""
    for name, source, date_expr in [
        ("stg_ad_spend", "ad_spend", "date"),
        ("stg_web_events", "web_events", "timestamp"),
        ("stg_crm_sales", "crm_sales", "close_date"),
        ("int_ad_spend", "spend", "date"),
        ("int_web_events", "once", "timestamp"),
        ("int_crm_sales", "deals", "close_date"),
        ("mart_channel_performance_daily", f"({marts.DAILY_MART_BODY})", "date"),
        ("mart_funnel_conversion", f"({marts.FUNNEL_MART_BODY})", "NULL"),
        ("mart_customer_acquisition_cost", f"({marts.ACQUISITION_MART_BODY})", "NULL"),
    ]
)

ERASE_USERS = f"""
WITH requests AS (SELECT user_id FROM crm_sales_updates WHERE is_deleted),
other_events AS (FROM web_events ANTI JOIN requests USING (user_id)),
other_deals AS (FROM crm_sales ANTI JOIN requests USING (user_id)),
{cleaned(events="other_events", deals="other_deals")},
staged AS (SELECT utm_channel, count(*) AS n FROM other_events GROUP BY ALL),
channels AS (SELECT channel FROM spend UNION SELECT utm_channel FROM once)
SELECT channels.channel, coalesce(n, 0) AS staged_events, count(event_id) AS events,
       count(*) FILTER (event_type = 'purchase') AS purchases, {PURCHASE_REVENUE} AS revenue, new_customers
FROM channels
LEFT JOIN staged ON channels.channel IS NOT DISTINCT FROM staged.utm_channel
LEFT JOIN once ON channels.channel IS NOT DISTINCT FROM once.utm_channel
LEFT JOIN ({marts.ACQUISITION_MART_BODY}) acquisition ON channels.channel = acquisition.channel
GROUP BY channels.channel, n, new_customers"""

FRESHNESS_GATE = f"""
WITH {CLEANED},
runs(run, as_of) AS (VALUES (1, DATE '2026-05-04'), (2, DATE '2026-05-11'), (3, DATE '2026-05-11')),
checked(table_name, severity) AS (
    VALUES ('int_ad_spend', 'fail'), ('int_web_events', 'warn'), ('int_crm_sales', 'warn')
),
all_events AS (SELECT *, if(received_at IS NULL, 1, 2) AS since FROM ({APPEND_NEW_EVENTS})),
dated(source, day, since) AS (
    SELECT 'int_ad_spend', date, min(since)
    FROM (SELECT *, 1 AS since FROM ad_spend UNION ALL BY NAME SELECT *, 3 AS since FROM ad_spend_updates)
    WHERE spend >= 0 GROUP BY campaign_id, date
    UNION ALL SELECT 'int_web_events', timestamp::DATE, since FROM all_events
    UNION ALL SELECT 'int_crm_sales', close_date::DATE, 1 FROM deals
),
measured AS (
    SELECT run, table_name, count(*) FILTER (day < '2026-02-02' OR day >= as_of) AS n_violations,
           count(*) FILTER (day = as_of - 1) > 0 AS fresh, fresh AND n_violations = 0 AS passed, severity,
           NOT passed AND severity = 'fail' AS fatal
    FROM runs CROSS JOIN checked LEFT JOIN dated ON source = table_name AND since <= run
    GROUP BY run, table_name, severity
),
judged AS (SELECT *, NOT bool_or(fatal) OVER (PARTITION BY run) AS published FROM measured),
views AS (
    SELECT run, count(since) AS n FROM runs LEFT JOIN all_events ON since <= run AND event_type = 'page_view'
    GROUP BY run
)
SELECT judged.*, max(if(published, n, NULL)) OVER (ORDER BY run) AS mart_page_views
FROM judged JOIN views USING (run)"""
