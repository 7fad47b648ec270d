"""DuckDB reference SQL for the cleaning, mart and report queries."""

from channelbook.plain_sql import (
    CLEANED,
    FUNNEL_COUNTS,
    KNOWN_TAG,
    PURCHASE_REVENUE,
    cleaned,
    ratio,
    total,
)
from channelbook.schemas import PAID_CHANNELS as _PAID

VALID_SPEND = "SELECT * FROM ad_spend WHERE spend >= 0"

FLAG_OPEN_DEALS = "SELECT *, close_date IS NULL AS is_open_deal FROM crm_sales"

CLOSED_DEALS = f"WITH {CLEANED} SELECT * FROM deals WHERE NOT is_open_deal"

CLEAN_AD_SPEND = f"WITH {CLEANED} SELECT * FROM spend"

CLEAN_WEB_EVENTS = (
    f"WITH {CLEANED} SELECT * REPLACE ({KNOWN_TAG} AS utm_campaign_id) FROM once"
)

CLEAN_CRM_SALES = f"WITH {CLEANED} SELECT * FROM deals"

CLEANING_AUDIT = f"""
WITH {CLEANED}
SELECT *, rows_before - rows_after AS rows_removed
FROM (VALUES
    ('int_ad_spend', (SELECT count(*) FROM ad_spend), (SELECT count(*) FROM spend)),
    ('int_web_events', (SELECT count(*) FROM web_events), (SELECT count(*) FROM once)),
    ('int_crm_sales', (SELECT count(*) FROM crm_sales), (SELECT count(*) FROM deals))
) AS counts(table_name, rows_before, rows_after)"""

_SPEND_BY_DAY = f"""
SELECT date, channel, {total("spend.spend")} AS spend, sum(impressions)::BIGINT AS impressions, sum(clicks) AS clicks
FROM spend GROUP BY ALL"""

_EVENTS_BY_DAY = f"""
SELECT timestamp::DATE AS date, utm_channel AS channel, {FUNNEL_COUNTS}, {PURCHASE_REVENUE} AS revenue
FROM once GROUP BY ALL"""

_SPEND_AND_EVENTS = f"""
SELECT date, channel, coalesce(spend, 0) AS spend, coalesce(impressions, 0) AS impressions,
       coalesce(clicks, 0) AS clicks, coalesce(page_views, 0) AS page_views, coalesce(signups, 0) AS signups,
       coalesce(purchases, 0) AS purchases, coalesce(revenue, 0) AS revenue
FROM ({_SPEND_BY_DAY}) FULL JOIN ({_EVENTS_BY_DAY}) USING (date, channel)"""

# Daily mart query. The enclosing WITH clause must define the `spend` and `once` CTEs.
DAILY_MART_BODY = (
    f"SELECT *, {ratio('revenue', 'spend', 3)} AS roas FROM ({_SPEND_AND_EVENTS})"
)

DAILY_SPEND = f"WITH {CLEANED} {_SPEND_BY_DAY}"

DAILY_EVENTS = f"WITH {CLEANED} {_EVENTS_BY_DAY}"

SPEND_EVENTS_FULL_JOIN = f"WITH {CLEANED} {_SPEND_AND_EVENTS}"

CHANNEL_PERFORMANCE_DAILY = f"WITH {CLEANED} {DAILY_MART_BODY}"

# Funnel mart query. The enclosing WITH clause must define the `once` CTE.
FUNNEL_MART_BODY = f"""
SELECT *, {ratio("signups", "page_views", 4)} AS page_view_to_signup_rate,
       {ratio("purchases", "signups", 4)} AS signup_to_purchase_rate
FROM (SELECT utm_channel AS channel, {FUNNEL_COUNTS} FROM once GROUP BY ALL)"""

FUNNEL_CONVERSION = f"WITH {CLEANED} {FUNNEL_MART_BODY}"

_DEAL_PURCHASE_PAIRS = """
SELECT deal_id, event_id, user_id, close_date, deal_value, timestamp AS purchased_at, utm_channel AS channel, revenue
FROM deals JOIN purchases USING (user_id) WHERE close_date IS NOT NULL"""

_SPEND_BY_CHANNEL = (
    f"SELECT channel, {total('spend.spend')} AS total_spend FROM spend GROUP BY ALL"
)

_CUSTOMERS_BY_CHANNEL = f"""
SELECT channel, count(DISTINCT user_id) AS n_customers, {total("deal_value")} AS total_revenue
FROM ({_DEAL_PURCHASE_PAIRS}) GROUP BY ALL"""

_SPEND_AND_CUSTOMERS = f"""
SELECT channel, total_spend, coalesce(n_customers, 0) AS new_customers, coalesce(total_revenue, 0) AS total_revenue
FROM ({_SPEND_BY_CHANNEL}) LEFT JOIN ({_CUSTOMERS_BY_CHANNEL}) USING (channel)"""

# Acquisition mart query. The enclosing WITH clause must define the `spend`, `purchases` and `deals` CTEs.
ACQUISITION_MART_BODY = f"SELECT *, {ratio('total_spend', 'new_customers', 2)} AS cac FROM ({_SPEND_AND_CUSTOMERS})"

DEAL_PURCHASE_JOIN = f"WITH {CLEANED} {_DEAL_PURCHASE_PAIRS}"

CHANNEL_SPEND = f"WITH {CLEANED} {_SPEND_BY_CHANNEL}"

CHANNEL_CUSTOMERS = f"WITH {CLEANED} {_CUSTOMERS_BY_CHANNEL}"

SPEND_CUSTOMERS_LEFT_JOIN = f"WITH {CLEANED} {_SPEND_AND_CUSTOMERS}"

CUSTOMER_ACQUISITION_COST = f"WITH {CLEANED} {ACQUISITION_MART_BODY}"

TABLE_ROW_COUNTS = f"""
SELECT 'stg_ad_spend' AS table_name, count(*) AS n_rows FROM ad_spend
UNION ALL SELECT 'stg_web_events', count(*) FROM web_events
UNION ALL SELECT 'stg_crm_sales', count(*) FROM crm_sales
UNION ALL SELECT 'mart_channel_performance_daily', count(*) FROM ({CHANNEL_PERFORMANCE_DAILY})
UNION ALL SELECT 'mart_funnel_conversion', count(*) FROM ({FUNNEL_CONVERSION})
UNION ALL SELECT 'mart_customer_acquisition_cost', count(*) FROM ({CUSTOMER_ACQUISITION_COST})"""

ACQUISITION_COST_AS_OF = f"""
WITH syncs AS (
    SELECT * FROM crm_sales_updates WHERE exported_at <= '2026-05-08'
    QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY exported_at DESC, update_id DESC) = 1
),
at_the_time AS (FROM syncs WHERE NOT is_deleted UNION ALL BY NAME FROM crm_sales ANTI JOIN syncs USING (deal_id)),
{cleaned(deals="at_the_time")}
{ACQUISITION_MART_BODY}"""

DEALS_FROM_PURCHASES = f"""
SELECT user_id, printf('DEAL%06d', ((user_id::HUGEINT + (1::HUGEINT << 64)) % (1::HUGEINT << 64))::UBIGINT) AS deal_id,
       max(timestamp) AS close_date, {total("revenue")} AS deal_value
FROM web_events WHERE event_type = 'purchase' AND user_id IS NOT NULL GROUP BY user_id"""

PAID_CHANNELS = f"SELECT * FROM ({CHANNEL_PERFORMANCE_DAILY}) WHERE channel IN {_PAID}"

SPEND_VS_REVENUE = f"""
SELECT channel, {total("spend")} AS total_spend, {total("revenue")} AS total_revenue
FROM ({PAID_CHANNELS}) GROUP BY ALL"""

OVERALL_ROAS = f"""
SELECT *, row_number() OVER (ORDER BY overall_roas DESC NULLS LAST, channel)::INT AS position
FROM (SELECT *, {ratio("total_revenue", "total_spend", 3)} AS overall_roas FROM ({SPEND_VS_REVENUE}))"""

FUNNEL_RANKING = f"""
SELECT channel, page_views, signups, purchases,
       round(page_view_to_signup_rate * 100, 2) AS signup_percent,
       round(signup_to_purchase_rate * 100, 2) AS purchase_percent,
       row_number() OVER (ORDER BY page_views DESC, channel NULLS LAST)::INT AS position
FROM ({FUNNEL_CONVERSION})"""

CAC_RANKING = f"""
SELECT channel, total_spend, new_customers, cac,
       format('${{:,.2f}}', total_spend) AS spend_text, format('${{:,.2f}}', cac) AS cac_text,
       row_number() OVER (ORDER BY cac NULLS LAST, channel)::INT AS position
FROM ({CUSTOMER_ACQUISITION_COST})"""
