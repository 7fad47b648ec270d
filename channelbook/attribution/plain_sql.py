"""DuckDB SQL reference implementations of the rule-based attribution queries."""

from channelbook.plain_sql import CLEANED, KNOWN_TAG, PURCHASE_REVENUE, total

_TOUCHPOINT_CTES = f"""{CLEANED},
numbered AS (
    SELECT *, count(*) FILTER (event_type = 'purchase') OVER (
        PARTITION BY user_id ORDER BY timestamp, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS journey
    FROM once WHERE user_id IS NOT NULL
),
touches AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, journey ORDER BY timestamp, event_id) AS place,
           count(*) OVER whole AS steps, max(timestamp) FILTER (event_type = 'purchase') OVER whole AS purchased_at,
           coalesce(max(revenue) FILTER (event_type = 'purchase') OVER whole, 0) AS worth
    FROM numbered WINDOW whole AS (PARTITION BY user_id, journey)
)"""

MULTI_TOUCH_ATTRIBUTION = f"""
WITH {_TOUCHPOINT_CTES}
SELECT utm_channel AS channel, sum(if(place = 1, worth, 0)) AS first_touch_revenue,
       sum(if(place = steps, worth, 0)) AS last_touch_revenue, sum(worth / steps) AS linear_revenue,
       sum(CASE WHEN steps < 3 THEN worth / steps WHEN place IN (1, steps) THEN worth * 0.4
                ELSE worth * 0.2 / (steps - 2) END) AS position_revenue
FROM touches WHERE purchased_at IS NOT NULL GROUP BY ALL"""

TIME_DECAY_ATTRIBUTION = f"""
WITH {_TOUCHPOINT_CTES},
weighted AS (
    SELECT *, pow(0.5, (epoch_us(purchased_at) - epoch_us(timestamp)) / 8.64e10 / 7) AS weight,
           {KNOWN_TAG} AS campaign_id
    FROM touches WHERE purchased_at IS NOT NULL
),
shared AS (SELECT *, weight / sum(weight) OVER (PARTITION BY user_id, journey) AS part FROM weighted),
credited AS (SELECT campaign_id, sum(part) AS conversions, sum(part * worth) AS revenue FROM shared GROUP BY ALL),
costs AS (SELECT campaign_id, {total("spend.spend")} AS cost FROM spend GROUP BY ALL)
SELECT credited.*, coalesce(cost, 0) AS spend, revenue / nullif(cost, 0) AS roas
FROM credited LEFT JOIN costs USING (campaign_id)"""

CONVERSION_PATHS = f"""
WITH {_TOUCHPOINT_CTES},
labelled AS (
    SELECT *, coalesce(utm_channel, '(none)') AS step,
           step IS DISTINCT FROM lag(step) OVER (PARTITION BY user_id, journey ORDER BY place) AS is_move
    FROM touches
),
journeys AS (
    SELECT string_agg(step, ' > ' ORDER BY place) FILTER (is_move) AS path, count(purchased_at) > 0 AS converts,
           {PURCHASE_REVENUE} AS revenue
    FROM labelled GROUP BY user_id, journey
)
SELECT path, count(*) AS journeys, count(*) FILTER (converts) AS conversions,
       count(*) FILTER (converts) / count(*) AS conversion_rate, {total("revenue")} AS revenue
FROM journeys GROUP BY path"""

CONVERSION_LAG = f"""
WITH {_TOUCHPOINT_CTES},
lags AS (
    SELECT utm_channel AS channel, ((epoch_us(purchased_at) - epoch_us(timestamp)) // 86400000000)::INT AS lag_days,
           count(*) AS conversions, {total("worth")} AS revenue
    FROM touches WHERE place = 1 AND purchased_at IS NOT NULL GROUP BY ALL
)
SELECT *, sum(conversions) OVER (PARTITION BY channel ORDER BY lag_days) / sum(conversions) OVER (PARTITION BY channel)
          AS cumulative_share
FROM lags"""

LAST_TOUCH_CAC = f"""
WITH {CLEANED},
credited AS (
    SELECT utm_channel AS channel, deal_id, deals.user_id, deal_value
    FROM deals LEFT JOIN once ON once.user_id = deals.user_id AND timestamp <= close_date
    WHERE close_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY timestamp DESC, event_id DESC) = 1
),
channels AS (
    SELECT channel, {total("spend")} AS total_spend, count(deal_id) AS deals, count(DISTINCT user_id) AS customers,
           {total("deal_value")} AS deal_value
    FROM (FROM credited UNION ALL BY NAME FROM spend) GROUP BY channel
)
SELECT *, total_spend / nullif(customers, 0) AS cac FROM channels"""

LAST_PAID_TOUCH_ATTRIBUTION = f"""
WITH {CLEANED},
visits AS (SELECT *, coalesce(user_id::VARCHAR, 'anonymous ' || event_id) AS visitor FROM once),
touches AS (SELECT * FROM visits WHERE utm_campaign_id IN (SELECT campaign_id FROM spend))
SELECT p.event_id, p.user_id, p.revenue,
       t.event_id AS touch_event_id, t.utm_campaign_id AS campaign_id, t.timestamp AS touched_at
FROM visits p LEFT JOIN touches t
  ON t.visitor = p.visitor AND (t.timestamp, t.event_id) <= (p.timestamp, p.event_id)
     AND t.timestamp >= p.timestamp - INTERVAL 168 HOUR
WHERE p.event_type = 'purchase'
QUALIFY row_number() OVER (PARTITION BY p.event_id ORDER BY t.timestamp DESC, t.event_id DESC) = 1"""
