"""Plain DuckDB SQL equivalents of the export and schema drift queries."""

from channelbook.plain_sql import CLEANED, total
from channelbook.schemas import AD_SPEND, CRM_SALES

CSV_SINK = """
SELECT * REPLACE (
    nullif(channel, '') AS channel, nullif(campaign_id, '') AS campaign_id, nullif(campaign_name, '') AS campaign_name
) FROM ad_spend"""

JSONL_SINK = "SELECT * REPLACE (CASE WHEN isfinite(revenue) THEN revenue END AS revenue) FROM web_events"

REPLACE_TABLE = f"""
WITH {CLEANED}
SELECT lead_source, is_open_deal, count(*) AS deals, {total("deal_value")} AS total_value FROM deals GROUP BY ALL"""

EXPORT_SCHEMA_DRIFT = f"""
WITH files AS (
    SELECT 'ad_spend' AS feed, file_name, header, count(*) AS n_lines, {AD_SPEND.columns} AS expected
    FROM ad_spend_lines GROUP BY file_name, header
    UNION ALL
    SELECT 'crm_sales', file_name, header, count(*), {CRM_SALES.columns}
    FROM crm_sales_lines GROUP BY file_name, header
),
split AS (
    SELECT *, string_split(header, ',') AS found,
           [list_position(found, name) FOR name IN expected IF list_contains(found, name)] AS places
    FROM files
)
SELECT feed, file_name, header, n_lines,
       coalesce(array_to_string([name FOR name IN expected IF NOT list_contains(found, name)], ','), '')
           AS missing_columns,
       coalesce(array_to_string([name FOR name IN found IF NOT list_contains(expected, name)], ','), '')
           AS extra_columns,
       places != list_sort(places) AS reordered,
       len(places) = len(expected) AND len([name FOR name IN found IF list_contains(expected, name)]) = len(expected)
           AS loadable
FROM split"""
