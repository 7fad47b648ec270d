"""DuckDB SQL reference implementations of the exact campaign and visitor analyses."""

from channelbook.plain_sql import (
    CLEANED,
    FUNNEL_COUNTS,
    KNOWN_TAG,
    PURCHASE_REVENUE,
    total,
)

CAMPAIGN_PERFORMANCE_DAILY = f"""
WITH {CLEANED},
facts AS (
    SELECT * FROM spend
    UNION ALL BY NAME SELECT timestamp::DATE AS date, {KNOWN_TAG} AS campaign_id, event_type, revenue FROM once
),
days AS (
    SELECT date, campaign_id, {total("spend")} AS spend, coalesce(max(impressions), 0) AS impressions,
           coalesce(max(clicks), 0) AS clicks, {FUNNEL_COUNTS}, {PURCHASE_REVENUE} AS revenue
    FROM facts GROUP BY date, campaign_id
)
SELECT *, revenue / nullif(spend, 0) AS roas FROM days"""

CAMPAIGN_RANKING = f"""
WITH {CLEANED},
costs AS (
    SELECT campaign_id, last(channel ORDER BY date) AS channel, last(campaign_name ORDER BY date) AS campaign_name,
           {total("spend.spend")} AS spend, coalesce(sum(clicks), 0) AS clicks
    FROM spend GROUP BY campaign_id
),
campaigns AS (
    SELECT costs.*, count(event_id) AS purchases, {total("revenue")} AS revenue
    FROM costs LEFT JOIN purchases ON utm_campaign_id = campaign_id GROUP BY ALL
)
SELECT *, round(revenue - spend, 2) AS net_return, spend / nullif(clicks, 0) AS cost_per_click,
       spend / nullif(purchases, 0) AS cost_per_purchase,
       row_number() OVER (PARTITION BY channel ORDER BY round(revenue - spend, 2) DESC, campaign_id) AS position
FROM campaigns"""

CHANNEL_PERFORMANCE_ROLLUP = f"""
WITH {CLEANED},
facts AS (
    SELECT * FROM spend
    UNION ALL BY NAME SELECT timestamp::DATE AS date, utm_channel AS channel, event_type, revenue FROM once
),
periods AS (
    SELECT 'week' AS grain, date_trunc('week', date)::DATE AS period_start, * FROM facts
    UNION ALL SELECT 'month', date_trunc('month', date)::DATE, * FROM facts
    UNION ALL SELECT 'all', NULL, * FROM facts
),
scopes AS (
    SELECT false AS all_channels, * FROM periods UNION ALL SELECT true, * REPLACE (NULL AS channel) FROM periods
),
totals AS (
    SELECT grain, period_start, all_channels, channel, {total("spend")} AS spend,
           count(*) FILTER (event_type = 'purchase') AS purchases, {PURCHASE_REVENUE} AS revenue
    FROM scopes GROUP BY ALL
)
SELECT *, revenue / nullif(spend, 0) AS roas FROM totals"""

ROLLING_ROAS = f"""
WITH {CLEANED},
calendar AS (
    SELECT campaign_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM spend GROUP BY campaign_id
),
spent AS (
    SELECT c.campaign_id, c.date, count(s.date) AS days_reported, {total("s.spend")} AS spend_7d
    FROM calendar c LEFT JOIN spend s ON s.campaign_id = c.campaign_id AND s.date BETWEEN c.date - 6 AND c.date
    GROUP BY ALL
),
earned AS (
    SELECT spent.*, {total("revenue")} AS revenue_7d
    FROM spent LEFT JOIN purchases ON utm_campaign_id = campaign_id AND timestamp::DATE BETWEEN date - 6 AND date
    GROUP BY ALL
)
SELECT *, revenue_7d / nullif(spend_7d, 0) AS roas_7d FROM earned"""

# CTEs that produce one row per session. Must follow `CLEANED` in the WITH clause.
SESSION_CTES = f"""
marked AS (
    SELECT *, timestamp > lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp, event_id) + INTERVAL 30 MINUTE
              AS opens
    FROM once WHERE user_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY timestamp, event_id) AS visit FROM marked
),
visits AS (
    SELECT user_id, min(timestamp) AS session_start, max(timestamp) AS session_end, count(*) AS events,
           count(*) FILTER (event_type = 'purchase') AS purchases, {PURCHASE_REVENUE} AS revenue,
           first(utm_channel ORDER BY timestamp, event_id) AS channel
    FROM numbered GROUP BY user_id, visit
)"""

SESSION_PERFORMANCE = f"""
WITH {CLEANED}, {SESSION_CTES}
SELECT session_start::DATE AS date, channel, count(*) AS sessions, count(*) FILTER (visits.events = 1) AS bounces,
       count(*) FILTER (purchases > 0) AS converting_sessions, sum(visits.events)::BIGINT AS events,
       {total("revenue")} AS revenue
FROM visits GROUP BY ALL"""

USER_FUNNEL = """
WITH entries AS (
    SELECT user_id, utm_channel AS channel, timestamp AS entered_at
    FROM web_events WHERE event_type = 'page_view' AND user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY timestamp, event_id) = 1
),
members AS (
    SELECT *, (SELECT min(timestamp) FROM web_events w
               WHERE w.user_id = entries.user_id AND event_type = 'signup' AND timestamp >= entered_at) AS signed_up_at
    FROM entries
),
buyers AS (
    SELECT *, (SELECT min(timestamp) FROM web_events w
               WHERE w.user_id = members.user_id AND event_type = 'purchase' AND timestamp >= signed_up_at) AS bought_at
    FROM members
)
SELECT channel, count(*) AS viewers, count(signed_up_at) AS signed_up, count(bought_at) AS bought,
       avg(epoch_us(bought_at) - epoch_us(entered_at)) / 3.6e9 AS mean_hours_to_purchase
FROM buyers GROUP BY channel"""

COHORT_PAYBACK = f"""
WITH {CLEANED},
members AS (
    SELECT user_id, date_trunc('week', timestamp)::DATE AS cohort_week, utm_channel AS channel
    FROM purchases WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY timestamp, event_id) = 1
),
sized AS (SELECT *, count(*) OVER (PARTITION BY cohort_week, channel) AS cohort_size FROM members),
weeks AS (
    SELECT cohort_week, channel, ((timestamp::DATE - cohort_week) // 7)::INT AS week_number, cohort_size,
           count(DISTINCT user_id) AS buyers, {total("revenue")} AS revenue
    FROM sized JOIN purchases USING (user_id) GROUP BY ALL
),
followed AS (
    SELECT * EXCLUDE (revenue),
           {total("revenue", over="OVER (PARTITION BY cohort_week, channel ORDER BY week_number)")}
               AS cumulative_revenue,
           (SELECT {total("s.spend")} FROM spend s
            WHERE s.channel = weeks.channel AND s.date BETWEEN cohort_week AND cohort_week + 6) AS cohort_spend
    FROM weeks
)
SELECT *, cumulative_revenue / nullif(cohort_spend, 0) AS payback FROM followed"""
