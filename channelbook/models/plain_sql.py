"""DuckDB reference SQL for spend response, the only model with a closed-form solution."""

from channelbook.plain_sql import CLEANED

SPEND_RESPONSE_CURVES = f"""
WITH {CLEANED},
examples AS (
    SELECT channel, ln(s.spend) AS x, ln(1 + count(event_id)) AS y
    FROM spend s LEFT JOIN once ON utm_campaign_id = campaign_id AND timestamp::DATE = date AND event_type = 'page_view'
    WHERE s.spend > 0 GROUP BY campaign_id, date, channel, s.spend
)
SELECT channel, count(*) AS campaign_days,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS elasticity,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN pow(corr(y, x), 2) END AS r_squared
FROM examples GROUP BY channel"""
