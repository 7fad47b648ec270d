"""DuckDB SQL reference implementations of the data quality checks and audits."""

from channelbook.marts import plain_sql as marts
from channelbook.plain_sql import (
    CLEANED,
    NEW_EVENTS,
    PURCHASE_REVENUE,
    SPEND_COLUMNS,
    total,
)
from channelbook.plans.plain_sql import REFRESH_DAILY_MART
from channelbook.schemas import AD_SPEND, CRM_SALES, FEEDS, Feed


def _check_result_sql(
    name: str,
    table: str,
    severity: str,
    violations: str,
    detail: str,
    passed: str = "n = 0",
) -> str:
    return f"""
    '{name}' AS check_name, '{table}' AS table_name, {passed} AS passed, '{severity}' AS severity,
    n AS n_violations, {detail} AS detail, NOT ({passed}) AND '{severity}' = 'fail' AS fatal, rows_checked
    FROM (SELECT {violations} AS n, count(*) AS rows_checked FROM {table})"""


def _uniqueness_sql(table: str, key: str, severity: str) -> str:
    detail = f"if(n = 0, 'no duplicates', n || ' duplicate {key} value(s) out of ' || rows_checked || ' rows')"
    return _check_result_sql(
        f"uniqueness({key})",
        table,
        severity,
        f"count(*) - count(DISTINCT {key})",
        detail,
    )


def _completeness_sql(table: str, column: str, max_null_pct: int, severity: str) -> str:
    null_pct = (
        "printf('%.1f', round_even(n * 1000 / greatest(rows_checked, 1), 0) / 10)"
    )
    detail = f"n || '/' || rows_checked || ' nulls (' || {null_pct} || '%), threshold {max_null_pct}.0%'"
    null_count = f"count(*) - count({column})"
    passed = f"n * 100 <= rows_checked * {max_null_pct}"
    return _check_result_sql(
        f"completeness({column})", table, severity, null_count, detail, passed
    )


def _value_range_sql(
    table: str, column: str, min_value: int | None, max_value: int | None, severity: str
) -> str:
    violations = (
        f"count(*) FILTER ({column} < {min_value} OR {column} > {max_value})".replace(
            "None", "NULL"
        )
    )
    detail = f"if(n = 0, 'all values in range', n || ' row(s) outside [{min_value}, {max_value}]')"
    return _check_result_sql(
        f"value_range({column})", table, severity, violations, detail
    )


def _referential_integrity_sql(
    child: str, parent: str, severity: str, allow_null: bool = True
) -> str:
    table = child.partition(".")[0]
    parent_table = parent.partition(".")[0]
    null_filter = f"({child} IS NOT NULL OR NOT {allow_null})"
    orphan_count = f"count(*) FILTER ({null_filter} AND {child} NOT IN (SELECT {parent} FROM {parent_table}))"
    detail = f"if(n = 0, 'all references resolve', n || ' orphan reference(s) with no matching {parent}')"
    return _check_result_sql(
        f"referential_integrity({child} -> {parent})",
        table,
        severity,
        orphan_count,
        detail,
    )


def _suite_sql(*checks: str, columns: str = "* EXCLUDE (rows_checked)") -> str:
    results = " UNION ALL ".join(
        f"SELECT {position} AS position, {check}"
        for position, check in enumerate(checks, 1)
    )
    return f"SELECT {columns} FROM ({results})"


def _duplicate_conflicts_sql(feed: Feed, date_expr: str) -> str:
    diff_exprs = ", ".join(
        f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
        for name in feed.columns
    )
    return f"""
    SELECT '{feed.name}' AS table_name, {feed.key[0]} AS record_id, {date_expr} AS date, count(*) AS copies,
           count(DISTINCT ({", ".join(feed.columns)})) AS versions, concat_ws(',', {diff_exprs}) AS differing_columns
    FROM {feed.name} GROUP BY {", ".join(feed.key)} HAVING count(*) > 1"""


CHECK_UNIQUENESS = _suite_sql(
    _uniqueness_sql("ad_spend", "campaign_id || date", "warn"),
    _uniqueness_sql("web_events", "event_id", "fail"),
    _uniqueness_sql("crm_sales", "user_id", "warn"),
    _uniqueness_sql("crm_sales_updates", "update_id", "fail"),
)

CHECK_COMPLETENESS = _suite_sql(
    _completeness_sql("ad_spend", "clicks", 2, "warn"),
    _completeness_sql("crm_sales", "close_date", 0, "warn"),
    _completeness_sql("web_events", "user_id", 1, "fail"),
    _completeness_sql("web_events", "event_id", 0, "fail"),
)

CHECK_VALUE_RANGE = _suite_sql(
    _value_range_sql("ad_spend", "spend", 0, None, "fail"),
    _value_range_sql("web_events", "revenue", 0, 1000, "warn"),
    _value_range_sql("crm_sales", "deal_value", None, 5000, "warn"),
    _value_range_sql("ad_spend", "clicks", None, None, "fail"),
)

CHECK_REFERENTIAL_INTEGRITY = _suite_sql(
    _referential_integrity_sql(
        "web_events.utm_campaign_id", "ad_spend.campaign_id", "warn"
    ),
    _referential_integrity_sql(
        "web_events.utm_channel", "ad_spend.channel", "fail", allow_null=False
    ),
    _referential_integrity_sql("crm_sales.user_id", "web_events.user_id", "fail"),
)

STAGING_CHECKS = """
WITH stg_ad_spend AS (FROM ad_spend), stg_web_events AS (FROM web_events), stg_crm_sales AS (FROM crm_sales)
""" + _suite_sql(
    _uniqueness_sql("stg_ad_spend", "campaign_id || date", "warn"),
    _completeness_sql("stg_ad_spend", "clicks", 2, "warn"),
    _value_range_sql("stg_ad_spend", "spend", 0, None, "warn"),
    _uniqueness_sql("stg_web_events", "event_id", "warn"),
    _referential_integrity_sql(
        "stg_web_events.utm_campaign_id", "stg_ad_spend.campaign_id", "warn"
    ),
    _uniqueness_sql("stg_crm_sales", "deal_id", "warn"),
    _completeness_sql("stg_crm_sales", "close_date", 0, "warn"),
)

MART_CHECKS = f"""
WITH int_ad_spend AS ({marts.CLEAN_AD_SPEND}), int_web_events AS ({marts.CLEAN_WEB_EVENTS}),
     int_crm_sales AS ({marts.CLEAN_CRM_SALES})
""" + _suite_sql(
    _uniqueness_sql("int_ad_spend", "campaign_id || date", "fail"),
    _uniqueness_sql("int_web_events", "event_id", "fail"),
    _uniqueness_sql("int_crm_sales", "deal_id", "fail"),
    _referential_integrity_sql(
        "int_web_events.utm_campaign_id", "int_ad_spend.campaign_id", "fail"
    ),
    _value_range_sql("int_ad_spend", "spend", 0, None, "fail"),
    columns="*",
)

QUALITY_SUMMARY = f"""
SELECT position, check_name, table_name, severity, n_violations, detail, results.passed AS check_passed,
       count(*) OVER () AS total_checks, count(*) FILTER (results.passed) OVER () AS passed,
       count(*) FILTER (NOT results.passed) OVER () AS failed, count(*) FILTER (fatal) OVER () AS fatal_failures
FROM ({STAGING_CHECKS}) AS results"""

QUALITY_REPORT_SINK = (
    f"SELECT * EXCLUDE (check_name, severity, detail) FROM ({QUALITY_SUMMARY})"
)

QUALITY_BEFORE_AFTER = f"""
SELECT stage, count(*) AS total_checks, count(*) FILTER (ok) AS passed, count(*) FILTER (NOT ok) AS failed
FROM (
    SELECT 'Staging (raw)' AS stage, passed AS ok FROM ({STAGING_CHECKS})
    UNION ALL SELECT 'Marts (cleaned)', passed FROM ({MART_CHECKS})
) GROUP BY stage"""

CHECK_FRESHNESS = """
WITH dated AS (
    SELECT 'ad_spend' AS table_name, channel AS source, date FROM ad_spend
    UNION ALL SELECT 'web_events', utm_channel, timestamp::DATE FROM web_events
    UNION ALL SELECT 'crm_sales', lead_source, close_date::DATE FROM crm_sales
),
sources AS (
    SELECT table_name, source, count(*) AS n_rows, count(*) FILTER (date < '2026-02-02') AS too_old,
           count(*) FILTER (date > '2026-05-03') AS too_new, max(date) FILTER (date < '2026-05-04') AS latest_date
    FROM dated GROUP BY ALL
)
SELECT *, (DATE '2026-05-04' - latest_date)::INT AS lag_days, coalesce(lag_days = 1, false) AS fresh,
       fresh AND too_old = 0 AND too_new = 0 AS passed
FROM sources"""

DAILY_QUALITY_TREND = """
WITH spend_days AS (
    SELECT date, count(*) AS spend_rows, count(*) - count(DISTINCT campaign_id) AS spend_duplicates,
           count(*) FILTER (spend < 0) AS negative_spend, count(*) - count(clicks) AS null_clicks
    FROM ad_spend GROUP BY ALL
),
event_days AS (
    SELECT timestamp::DATE AS date, count(*) AS event_rows, count(*) - count(DISTINCT event_id) AS event_duplicates,
           count(utm_campaign_id) FILTER (utm_campaign_id NOT IN (SELECT campaign_id FROM ad_spend)) AS orphan_events
    FROM web_events GROUP BY 1
)
SELECT date, coalesce(COLUMNS(* EXCLUDE (date)), 0) FROM spend_days FULL JOIN event_days USING (date)"""

DUPLICATE_CONFLICTS = f"{_duplicate_conflicts_sql(AD_SPEND, 'date')} UNION ALL {_duplicate_conflicts_sql(CRM_SALES, 'NULL::DATE')}"

REMOVED_SPEND_ROWS = f"""
SELECT *, if(spend IS NULL, 'null_spend', 'negative_spend') AS reason FROM ad_spend WHERE spend IS NULL OR spend < 0
UNION ALL
SELECT *, 'duplicate' FROM ad_spend WHERE spend >= 0
QUALIFY row_number() OVER (PARTITION BY campaign_id, date ORDER BY {SPEND_COLUMNS}) > 1"""

SPEND_ANOMALIES = f"""
WITH {CLEANED},
cents AS (SELECT campaign_id, date, spend.spend, round(spend.spend * 100) AS amount FROM spend),
centred AS (SELECT *, median(amount) OVER (PARTITION BY campaign_id) AS middle FROM cents),
spread AS (SELECT *, median(abs(amount - middle)) OVER (PARTITION BY campaign_id) AS deviation FROM centred)
SELECT campaign_id, date, spend, middle / 100 AS median_spend, deviation / 100 AS mad,
       0.6745 * (amount - middle) / nullif(deviation, 0) AS score, coalesce(abs(score) > 3.5, false) AS is_anomaly
FROM spread"""

SPEND_GAPS = """
WITH covered AS (SELECT DISTINCT campaign_id, date FROM ad_spend WHERE spend >= 0),
gaps AS (
    SELECT campaign_id, date + 1 AS gap_start, lead(date) OVER (PARTITION BY campaign_id ORDER BY date) - 1 AS gap_end
    FROM covered
)
SELECT *, gap_end - gap_start + 1 AS missing_days,
       (SELECT count(DISTINCT date) FROM ad_spend
        WHERE campaign_id = gaps.campaign_id AND date BETWEEN gap_start AND gap_end) AS invalid_days
FROM gaps WHERE gap_end >= gap_start"""

SPEND_DELIVERY_SLA = """
WITH firsts AS (
    SELECT *, epoch_us(exported_at) - epoch_us(date + INTERVAL 32 HOUR) AS delay
    FROM ad_spend_updates ANTI JOIN ad_spend USING (campaign_id, date)
    QUALIFY row_number() OVER (PARTITION BY campaign_id, date ORDER BY exported_at, update_id) = 1
)
SELECT date, channel, count(*) AS campaigns, count(*) FILTER (delay > 0) AS late,
       greatest(max(delay), 0) // 60000000 AS worst_delay_minutes, max(delay) <= 0 AS met
FROM firsts GROUP BY ALL"""

EVENT_LATENESS = f"""
SELECT *, sum(events) OVER (ORDER BY days_late) / sum(events) OVER () AS cumulative_share
FROM (
    SELECT (received_at::DATE - timestamp::DATE)::INT AS days_late, count(*) AS events,
           count(*) FILTER (event_type = 'purchase') AS purchases, {PURCHASE_REVENUE} AS revenue
    FROM ({NEW_EVENTS}) GROUP BY ALL
)"""

UNATTRIBUTED_PAID_EVENTS = f"""
WITH {CLEANED}
SELECT channel, count(event_id) AS events, count(event_id) - count(utm_campaign_id) AS arrived_untagged,
       count(utm_campaign_id) FILTER (utm_campaign_id NOT IN (SELECT campaign_id FROM spend)) AS orphans_nulled,
       count(event_id) - count(*) FILTER (utm_campaign_id IN (SELECT campaign_id FROM spend)) AS unattributed
FROM (SELECT DISTINCT channel FROM spend) LEFT JOIN once ON utm_channel = channel GROUP BY channel"""

CAMPAIGN_TAG_AUDIT = f"""
WITH {CLEANED},
flagged AS (
    SELECT utm_campaign_id AS campaign_id,
           NOT EXISTS (FROM spend s WHERE s.campaign_id = utm_campaign_id AND s.channel = utm_channel) AS wrong,
           NOT EXISTS (FROM spend s WHERE s.campaign_id = utm_campaign_id AND s.date = timestamp::DATE) AS off_day
    FROM once
),
traffic AS (
    SELECT campaign_id, count(*) AS events, count(*) FILTER (wrong) AS wrong, count(*) FILTER (off_day) AS off_day
    FROM flagged GROUP BY ALL
),
days AS (
    SELECT *, s.spend > 0 AND NOT EXISTS (FROM once WHERE utm_campaign_id = s.campaign_id AND timestamp::DATE = s.date)
              AS silent
    FROM spend s
),
silence AS (
    SELECT campaign_id, count(*) FILTER (silent) AS silent_days, {total("spend", "silent")} AS silent_spend
    FROM days GROUP BY ALL
)
SELECT campaign_id, coalesce(events, 0) AS events, coalesce(wrong, 0) AS wrong_channel_events,
       coalesce(off_day, 0) AS off_day_events, silent_days, silent_spend
FROM silence LEFT JOIN traffic USING (campaign_id)"""

# DuckDB's edit distance is byte-based, so explicitly check each position for a single code point edit.
ORPHAN_CAMPAIGN_REPAIR = f"""
WITH {CLEANED},
ids AS (SELECT campaign_id AS id FROM spend UNION SELECT utm_campaign_id FROM once),
forms AS (
    SELECT id, translate(trim(id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS form,
           id IN (SELECT campaign_id FROM spend) AS is_known
    FROM ids WHERE id IS NOT NULL
),
pairs AS (
    SELECT a.id AS tag, b.id AS campaign, (a.form != b.form)::INT AS distance
    FROM forms a JOIN forms b ON NOT a.is_known AND b.is_known AND abs(length(a.form) - length(b.form)) <= 1
    WHERE list_bool_or([
        left(a.form, i) = left(b.form, i) AND (
            substr(a.form, i + 2) IN (substr(b.form, i + 2), substr(b.form, i + 1))
            OR substr(a.form, i + 1) = substr(b.form, i + 2)
        ) FOR i IN range(length(a.form) + 1)
    ])
),
best AS (
    SELECT tag, count(*) AS candidates, first(campaign ORDER BY distance, campaign) AS suggested,
           min(distance) AS distance
    FROM pairs GROUP BY tag
)
SELECT utm_campaign_id, count(*) AS events, coalesce(candidates, 0) AS candidates, suggested AS suggested_campaign_id,
       distance
FROM once JOIN forms ON id = utm_campaign_id AND NOT is_known LEFT JOIN best ON tag = id GROUP BY ALL"""

MART_RECONCILIATION = f"""
WITH {CLEANED}, daily AS ({marts.DAILY_MART_BODY}), acquisition AS ({marts.ACQUISITION_MART_BODY})
SELECT *, abs(source_total - mart_total) < 0.005 AS matches
FROM (VALUES
    ('spend', (SELECT {total("spend.spend")} FROM spend), (SELECT {total("spend")} FROM daily)),
    ('impressions', (SELECT {total("impressions")} FROM spend), (SELECT {total("impressions")} FROM daily)),
    ('clicks', (SELECT {total("clicks")} FROM spend), (SELECT {total("clicks")} FROM daily)),
    ('page_views', (SELECT count(*) FROM once WHERE event_type = 'page_view'),
                   (SELECT {total("page_views")} FROM daily)),
    ('signups', (SELECT count(*) FROM once WHERE event_type = 'signup'), (SELECT {total("signups")} FROM daily)),
    ('purchases', (SELECT count(*) FROM purchases), (SELECT {total("purchases")} FROM daily)),
    ('revenue', (SELECT {total("revenue")} FROM purchases), (SELECT {total("revenue")} FROM daily)),
    ('deal_value', (SELECT {total("deal_value", "NOT is_open_deal")} FROM deals),
                   (SELECT {total("total_revenue")} FROM acquisition))
) AS totals(measure, source_total, mart_total)"""

REVENUE_RECONCILIATION = f"""
WITH {CLEANED},
sales AS (
    SELECT user_id, true AS on_web, revenue AS amount FROM purchases
    UNION ALL SELECT user_id, false, deal_value FROM deals WHERE NOT is_open_deal
),
customers AS (
    SELECT user_id, count(*) FILTER (on_web) AS purchases, count(*) FILTER (NOT on_web) AS deals,
           {total("amount", "on_web")} AS web_revenue, {total("amount", "NOT on_web")} AS crm_value
    FROM sales WHERE user_id IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN deals = 0 THEN 'web_only' WHEN purchases = 0 THEN 'crm_only'
               WHEN web_revenue = crm_value THEN 'match' ELSE 'mismatch' END AS status
FROM customers"""

DEFECT_DETECTION_DRILL = f"""
WITH {CLEANED},
tags AS (
    SELECT utm_campaign_id IN (SELECT campaign_id FROM spend) AS known FROM once WHERE utm_campaign_id IS NOT NULL
),
planned(defect, injected, violations_before) AS (
    SELECT 'spend_duplicates', count(*) // 50, 0 FROM spend
    UNION ALL SELECT 'event_duplicates', count(*) // 100, 0 FROM once
    UNION ALL SELECT 'deal_duplicates', least(count(*), 3), 0 FROM deals
    UNION ALL SELECT 'negative_spend', least(count(*), 5), 0 FROM spend WHERE spend.spend > 0
    UNION ALL SELECT 'null_clicks', least(count(clicks), 8), count(*) - count(clicks) FROM spend
    UNION ALL SELECT 'null_close_dates', least(count(close_date), 4), count(*) - count(close_date) FROM deals
    UNION ALL SELECT 'orphan_campaigns', count(*) FILTER (known) // 20, count(*) FILTER (NOT known) FROM tags
)
SELECT *, violations_before + injected AS violations_after FROM planned"""

_COLUMNS = [
    (feed.name, field.name, field.dataType.simpleString())
    for feed in FEEDS
    for field in feed.schema
]

# SQL cannot resolve column names dynamically, so convert each row to JSON and extract each rule's columns by name.
CONFIGURED_CHECKS = f"""
WITH types(name, field, type) AS (VALUES {", ".join(map(str, _COLUMNS))}),
records AS ({" UNION ALL ".join(f"SELECT '{f.name}' AS name, to_json(t) AS record FROM {f.name} t" for f in FEEDS)}),
cells AS (
    SELECT check_rules.*, record ->> column_name AS value,
           if(second_column IS NULL, '', record ->> second_column) AS second
    FROM check_rules JOIN records ON name = table_name
),
parents AS (SELECT rule_id, record ->> parent_column AS value FROM check_rules JOIN records ON name = parent_table),
counts AS (
    SELECT rule_id, count(*) AS n_rows, CASE kind
        WHEN 'uniqueness' THEN count(*) - count(DISTINCT (value, second)) FILTER (value || second IS NOT NULL)
        WHEN 'completeness' THEN count(*) - count(value)
        WHEN 'value_range' THEN count(*) FILTER (try_cast(value AS DOUBLE) NOT BETWEEN min_value AND max_value)
        ELSE count(value) FILTER (value NOT IN (SELECT p.value FROM parents p WHERE p.rule_id = cells.rule_id))
    END AS n
    FROM cells GROUP BY rule_id, kind
),
rules AS (
    SELECT check_rules.*, coalesce(own.type IS NOT NULL AND CASE kind
        WHEN 'uniqueness' THEN second_column IS NULL OR (table_name, second_column) IN (SELECT (name, field) FROM types)
        WHEN 'completeness' THEN true
        WHEN 'value_range' THEN own.type IN ('bigint', 'double')
        WHEN 'referential_integrity' THEN own.type = parent.type
    END, false) AS runnable
    FROM check_rules
    LEFT JOIN types own ON own.name = table_name AND own.field = column_name
    LEFT JOIN types parent ON parent.name = parent_table AND parent.field = parent_column
)
SELECT rule_id, runnable, if(runnable, coalesce(n, 0), NULL) AS n_violations,
       runnable AND coalesce(n / n_rows, 0) <= if(kind = 'completeness', coalesce(max_null_rate, 0), 0) AS passed,
       NOT passed AND severity IS NOT DISTINCT FROM 'fail' AS fatal
FROM rules LEFT JOIN counts USING (rule_id)"""

TRAFFIC_OUTAGES = f"""
WITH {CLEANED},
counts AS (SELECT timestamp::DATE AS day, utm_channel, count(*) AS n FROM once GROUP BY ALL),
ages AS (SELECT range::INT AS age FROM range(15)),
days AS (
    SELECT DISTINCT day + age AS date, utm_channel AS channel FROM counts, ages
    WHERE day + age <= (SELECT max(day) FROM counts)
),
levels AS (
    SELECT date, channel, max(coalesce(n, 0)) FILTER (age = 0) AS events,
           median(coalesce(n, 0)) FILTER (age > 0) AS baseline
    FROM days CROSS JOIN ages LEFT JOIN counts ON day = date - age AND utm_channel IS NOT DISTINCT FROM channel
    GROUP BY date, channel
)
SELECT *, events / nullif(baseline, 0) AS ratio, baseline >= 10 AND events < baseline / 2 AS is_outage FROM levels"""

_DAILY_MEASURES = (
    "spend",
    "impressions",
    "clicks",
    "page_views",
    "signups",
    "purchases",
    "revenue",
    "roas",
)


def _measure_comparison_sql(name: str) -> str:
    old, new = (
        (
            f"{side}.roas"
            if name == "roas"
            else f"round(coalesce({side}.{name}, 0)::DOUBLE, 2)"
        )
        for side in "ab"
    )
    return f"""
    SELECT coalesce(a.date, b.date) AS date, coalesce(a.channel, b.channel) AS channel, '{name}' AS measure,
           {old} AS old_value, {new} AS new_value
    FROM earlier a FULL JOIN later b ON a.date = b.date AND a.channel IS NOT DISTINCT FROM b.channel"""


MART_RESTATEMENTS = f"""
WITH earlier AS ({marts.CHANNEL_PERFORMANCE_DAILY}), later AS ({REFRESH_DAILY_MART}),
compared AS ({" UNION ALL ".join(map(_measure_comparison_sql, _DAILY_MEASURES))})
SELECT *, round(new_value - old_value, 3) AS difference FROM compared
WHERE old_value IS DISTINCT FROM new_value AND date IN (SELECT date FROM earlier)"""
