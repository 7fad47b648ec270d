"""Entry points for running quality checks, audits, profiling and defect injection on a dataset directory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelbook.dataset import Dataset
from channelbook.functions.events import rollup_measures
from channelbook.marts import acquisition, performance
from channelbook.operators.sampling import Sample
from channelbook.operators.stacking import stack_tables
from channelbook.plans.deliveries import select_new_events
from channelbook.plans.merges import with_spend_updates
from channelbook.quality import (
    audits,
    defects,
    drill,
    profiling,
    reconciliation,
    restatements,
    summary,
    tags,
    timeliness,
)
from channelbook.quality.checks import (
    RESULT_COLUMNS,
    Check,
    Completeness,
    ReferentialIntegrity,
    Uniqueness,
    ValueRange,
    run_checks,
)
from channelbook.quality.rules import run_rules
from channelbook.quality.suites import blocking_suite, staging_suite
from channelbook.schemas import AD_SPEND, CRM_SALES, WEB_EVENTS
from channelbook.session import materialize
from channelbook.sources.warehouse import Warehouse

# Feed name -> (source column, date column).
_FRESHNESS_COLUMNS = {
    "ad_spend": ("channel", "date"),
    "web_events": ("utm_channel", "timestamp"),
    "crm_sales": ("lead_source", "close_date"),
}


def _get_check_results(
    tables: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    return run_checks(tables, checks).select(RESULT_COLUMNS)


def check_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for duplicate campaign-date keys, event ids, deal user ids and CRM update ids."""
    dataset = Dataset(spark, data_dir)
    checks = [
        Uniqueness("ad_spend", AD_SPEND.key, "warn"),
        Uniqueness("web_events", "event_id", "fail"),
        Uniqueness("crm_sales", "user_id", "warn"),
        Uniqueness("crm_sales_updates", "update_id", "fail"),
    ]
    return _get_check_results(
        {check.table: dataset.raw(check.table) for check in checks}, checks
    )


def check_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the null rates of clicks, close dates, user ids and event ids against their thresholds."""
    checks = [
        Completeness("ad_spend", "clicks", 0.02, "warn"),
        Completeness("crm_sales", "close_date", 0.0, "warn"),
        Completeness("web_events", "user_id", 0.01, "fail"),
        Completeness("web_events", "event_id", 0.0, "fail"),
    ]
    return _get_check_results(Dataset(spark, data_dir).feeds(), checks)


def check_value_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that spend, revenue, deal values and clicks are within their expected ranges."""
    checks = [
        ValueRange("ad_spend", "spend", 0, None, "fail"),
        ValueRange("web_events", "revenue", 0, 1000, "warn"),
        ValueRange("crm_sales", "deal_value", None, 5000, "warn"),
        ValueRange("ad_spend", "clicks", None, None, "fail"),
    ]
    return _get_check_results(Dataset(spark, data_dir).feeds(), checks)


def check_referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that events reference campaigns and channels in ad spend, and deals reference users in web events."""
    checks = [
        ReferentialIntegrity(
            "web_events", "utm_campaign_id", "ad_spend", "campaign_id", "warn"
        ),
        ReferentialIntegrity(
            "web_events", "utm_channel", "ad_spend", "channel", "fail", allow_null=False
        ),
        ReferentialIntegrity("crm_sales", "user_id", "web_events", "user_id", "fail"),
    ]
    return _get_check_results(Dataset(spark, data_dir).feeds(), checks)


def check_freshness(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2026, 2, 2),
    as_of: date = date(2026, 5, 4),
) -> DataFrame:
    """Check that each feed source's data starts on or after ``start_date`` and ends the day before ``as_of``."""
    dataset = Dataset(spark, data_dir)
    return stack_tables(
        {
            name: timeliness.check_freshness(
                dataset.raw(name), source_column, date_column, start_date, as_of
            )
            for name, (source_column, date_column) in _FRESHNESS_COLUMNS.items()
        }
    )


def configured_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a result for every rule in the rule table, including invalid rules."""
    dataset = Dataset(spark, data_dir)
    return run_rules(dataset.raw("check_rules"), dataset.feeds())


def staging_checks(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Run the seven warning-level checks on the raw feeds and save a summary to the warehouse at ``location``."""
    results = materialize(
        _get_check_results(Dataset(spark, data_dir).staged(), staging_suite())
    )
    summary.save_summary(Warehouse(spark, location), summary.STAGING_REPORT, results)
    return results


def mart_checks(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Run the five blocking checks on the cleaned feeds and save a summary to the warehouse at ``location``."""
    results = materialize(
        run_checks(
            Dataset(spark, data_dir).cleaned("utm_campaign_id"), blocking_suite()
        )
    )
    summary.save_summary(Warehouse(spark, location), summary.BLOCKING_REPORT, results)
    return results


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the staging checks on the raw feeds, with one row per check."""
    return summary.flatten_summary(
        summary.summarize(
            run_checks(Dataset(spark, data_dir).staged(), staging_suite())
        )
    )


def quality_report_sink(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Save the staging check summary as JSON and return the counts read back from the saved report."""
    warehouse = Warehouse(spark, location)
    results = run_checks(Dataset(spark, data_dir).staged(), staging_suite())
    summary.save_summary(warehouse, summary.STAGING_REPORT, results)
    saved_summary = summary.read_summary(warehouse, summary.STAGING_REPORT)
    return summary.flatten_summary(saved_summary).drop(
        "check_name", "severity", "detail"
    )


def quality_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passed and failed checks before and after cleaning."""
    dataset = Dataset(spark, data_dir)
    return summary.quality_before_after(
        summary.summarize(run_checks(dataset.staged(), staging_suite())),
        summary.summarize(
            run_checks(dataset.cleaned("utm_campaign_id"), blocking_suite())
        ),
    )


def daily_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count defects per day in the raw spend and event feeds."""
    dataset = Dataset(spark, data_dir)
    return audits.daily_quality_trend(
        dataset.raw("ad_spend"), dataset.raw("web_events")
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate spend and deal keys, along with any columns that have conflicting values."""
    dataset = Dataset(spark, data_dir)
    return stack_tables(
        {
            feed.name: audits.duplicate_conflicts(
                dataset.raw(feed.name), feed.key
            ).withColumnRenamed(feed.key[0], "record_id")
            for feed in (AD_SPEND, CRM_SALES)
        }
    )


def removed_spend_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spend rows dropped during cleaning, each with its rejection reason."""
    return audits.removed_spend_rows(Dataset(spark, data_dir).raw("ad_spend"))


def spend_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each campaign's daily spend against its median to detect anomalies."""
    return audits.spend_anomalies(Dataset(spark, data_dir).spend())


def spend_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing date ranges in each campaign's spend."""
    return timeliness.spend_gaps(Dataset(spark, data_dir).raw("ad_spend"))


def spend_delivery_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each channel's new daily spend met the delivery SLA of 08:00 the next day."""
    dataset = Dataset(spark, data_dir)
    return timeliness.spend_delivery_sla(
        dataset.raw("ad_spend"), dataset.raw("ad_spend_updates")
    )


def event_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate new events and their revenue by arrival delay in days."""
    dataset = Dataset(spark, data_dir)
    return timeliness.event_lateness(
        dataset.raw("web_events"), dataset.raw("web_event_updates")
    )


def unattributed_paid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events with a missing or unknown campaign id for each paid channel."""
    dataset = Dataset(spark, data_dir)
    return tags.unattributed_paid_events(
        dataset.events("utm_channel", "utm_campaign_id"), dataset.spend()
    )


def campaign_tag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each campaign's events with a mismatched channel or date, and its days with spend but no events."""
    dataset = Dataset(spark, data_dir)
    return tags.campaign_tag_audit(
        dataset.events("timestamp", "utm_channel", "utm_campaign_id"), dataset.spend()
    )


def orphan_campaign_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a known campaign id for each orphan campaign tag using fuzzy matching."""
    dataset = Dataset(spark, data_dir)
    return tags.orphan_campaign_repair(
        dataset.events("utm_campaign_id"), dataset.spend()
    )


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the daily and acquisition mart totals with the cleaned source tables."""
    dataset = Dataset(spark, data_dir)
    spend, deals = dataset.spend(), dataset.deals()
    events = dataset.events(
        "timestamp", "user_id", "event_type", "utm_channel", "revenue"
    )
    daily_mart = performance.channel_performance_daily(spend, events)
    acquisition_mart = acquisition.customer_acquisition_cost(spend, events, deals)
    return reconciliation.mart_reconciliation(
        spend, events, deals, daily_mart, acquisition_mart
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each customer's tracked revenue with their closed deals."""
    dataset = Dataset(spark, data_dir)
    return reconciliation.revenue_reconciliation(
        dataset.events("user_id", "event_type", "revenue"), dataset.deals()
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts and approximate cardinality for every column of the three feeds."""
    feeds = Dataset(spark, data_dir).feeds()
    return stack_tables(
        {name: profiling.approx_column_profile(df) for name, df in feeds.items()}
    )


def approx_dominant_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users and campaign tags that account for a disproportionate share of raw events."""
    return profiling.dominant_values(
        Dataset(spark, data_dir).raw("web_events"), ["user_id", "utm_campaign_id"]
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate p50, p90 and p99 order value per channel."""
    return profiling.order_value_quantiles(
        Dataset(spark, data_dir).events("event_type", "utm_channel", "revenue")
    )


def inject_duplicates(
    spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """Duplicate a fraction of the raw events and return each distinct row's count before and after."""
    events = Dataset(spark, data_dir).raw("web_events")
    with_duplicates = defects.inject_duplicates(
        events, Sample(share=fraction, seed=seed)
    )
    combined = stack_tables({"rows_before": events, "rows_after": with_duplicates})
    counts = [
        F.count_if(F.col("table_name") == name).alias(name)
        for name in ("rows_before", "rows_after")
    ]
    return combined.groupBy(events.columns).agg(*counts)


def inject_negatives(
    spark: SparkSession, data_dir: str, count: int = 5, seed: int = 42
) -> DataFrame:
    """Return the raw spend with up to ``count`` negative amounts injected into ``new_spend``."""
    spend = Dataset(spark, data_dir).raw("ad_spend")
    return defects.inject_negatives(
        spend, "spend", Sample(count=count, seed=seed), into="new_spend"
    )


def inject_nulls(
    spark: SparkSession, data_dir: str, count: int = 4, seed: int = 42
) -> DataFrame:
    """Return the raw deals with up to ``count`` nulls injected into ``new_close_date``."""
    deals = Dataset(spark, data_dir).raw("crm_sales")
    return defects.inject_nulls(
        deals, "close_date", Sample(count=count, seed=seed), into="new_close_date"
    )


def inject_orphans(
    spark: SparkSession, data_dir: str, fraction: float = 0.05, seed: int = 42
) -> DataFrame:
    """Return the events with orphan ids injected into ``new_campaign_id`` for a fraction of paid events."""
    sample = Sample(share=fraction, seed=seed, key=WEB_EVENTS.key)
    return defects.inject_orphans(
        Dataset(spark, data_dir).events(), sample, into="new_campaign_id"
    )


def defect_detection_drill(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Inject defects and report whether each check detects exactly the number injected."""
    dataset = Dataset(spark, data_dir)
    return drill.defect_detection_drill(
        dataset.spend(), dataset.events("utm_campaign_id"), dataset.deals(), seed
    )


def traffic_outages(
    spark: SparkSession, data_dir: str, baseline_days: int = 14
) -> DataFrame:
    """Compare each channel's daily event count with its rolling baseline and flag likely tracking outages."""
    return timeliness.detect_traffic_outages(
        Dataset(spark, data_dir).events("timestamp", "utm_channel"), baseline_days
    )


def mart_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published daily measures changed by late-arriving data, with the difference for each."""
    dataset = Dataset(spark, data_dir)
    spend_updates, event_updates, _ = dataset.updates()
    spend = dataset.spend()
    events = dataset.events("timestamp", "event_type", "utm_channel", "revenue")
    published_totals = materialize(performance.daily_events(events))
    late_totals = performance.daily_events(
        select_new_events(dataset.raw("web_events"), event_updates)
    )
    updated_totals = (
        published_totals.unionByName(late_totals)
        .groupBy(performance.DAILY_KEY)
        .agg(*rollup_measures())
    )
    old_mart, new_mart = (
        performance.with_roas(
            performance.spend_events_full_join(
                performance.daily_spend(spend_df), totals
            )
        )
        for spend_df, totals in (
            (spend, published_totals),
            (with_spend_updates(spend, spend_updates), updated_totals),
        )
    )
    return restatements.mart_restatements(old_mart, new_mart)
