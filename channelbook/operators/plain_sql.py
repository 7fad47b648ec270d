"""DuckDB SQL reference implementations of the operator queries."""

from channelbook.plain_sql import SPEND_COLUMNS

_IS_ORPHAN = "utm_campaign_id IS NOT NULL AND utm_campaign_id NOT IN (SELECT campaign_id FROM ad_spend)"

DEDUP_BY_KEY = f"""
SELECT * FROM ad_spend QUALIFY row_number() OVER (PARTITION BY campaign_id, date ORDER BY {SPEND_COLUMNS}) = 1"""

DISTINCT_KEYS = "SELECT DISTINCT campaign_id FROM ad_spend WHERE spend >= 0"

ORPHAN_ROWS = f"SELECT * FROM web_events WHERE {_IS_ORPHAN}"

NULL_ORPHAN_REFS = f"SELECT * REPLACE (if({_IS_ORPHAN}, NULL, utm_campaign_id) AS utm_campaign_id) FROM web_events"
