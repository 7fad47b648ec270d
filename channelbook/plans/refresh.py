"""Full warehouse refresh: stage, run warning checks, clean, enforce the quality gate, publish.

The quality gate runs before the marts are written, so a run with bad data leaves the published marts unchanged.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelbook.functions.money import sum_or_zero
from channelbook.marts import acquisition, cleaning, performance
from channelbook.operators.dedup import dedup_by_key
from channelbook.plans.merges import SYNCED_DEALS
from channelbook.plans.staging import (
    fingerprint_raw_files,
    stage_lines,
    stage_raw_files,
)
from channelbook.plans.steps import RUN_LOG, RunOptions, Step, StepRecord, run_steps
from channelbook.quality.checks import Check, run_checks
from channelbook.quality.suites import blocking_suite, staging_suite
from channelbook.quality.summary import (
    BLOCKING_REPORT,
    STAGING_REPORT,
    enforce_gate,
    save_summary,
)
from channelbook.schemas import (
    ACQUISITION_MART,
    AD_SPEND,
    CRM_SALES,
    DAILY_MART,
    FEEDS,
    FUNNEL_MART,
    MARTS,
    WEB_EVENTS,
    Feed,
)
from channelbook.session import run_concurrently, create_local_df, materialize
from channelbook.sources.clients import write_client_scripts
from channelbook.sources.warehouse import TableLayout, Warehouse

logger = logging.getLogger(__name__)

AUDIT_TABLE = "transform_audit"
ERASE_STEP = "erase_rows"

# Incremental update state: events whose tag was nulled (with that tag), purchases per user, customers per channel.
WITHHELD_EVENTS = "withheld_web_events"
BUYERS = "buyer_channels"
CUSTOMERS = "channel_customers"

UPDATABLE_LAYOUTS = {
    AD_SPEND.cleaned: TableLayout("date"),
    WEB_EVENTS.cleaned: TableLayout("to_date(timestamp)"),
    WITHHELD_EVENTS: TableLayout("to_date(timestamp)"),
    DAILY_MART: TableLayout("date"),
    CRM_SALES.cleaned: TableLayout(key=CRM_SALES.key),
    SYNCED_DEALS: TableLayout(key=CRM_SALES.key),
}
_STAGED = [feed.staged for feed in FEEDS]


@dataclass(frozen=True)
class RefreshOptions(RunOptions):
    """Options for warning checks, blocking checks and table layout.

    With ``by_day``, cleaned spend, cleaned events and the daily mart are partitioned by day. This costs a shuffle
    but lets `channelbook.plans.update` read and rewrite individual days. That job's state tables are also written.
    """

    by_day: bool = False
    warnings: Sequence[Check] = tuple(staging_suite())
    blocking: Sequence[Check] = tuple(blocking_suite())


_DEFAULTS = RefreshOptions()


@dataclass(frozen=True)
class Transform:
    """Pipeline steps that build the marts from the staging tables.

    ``feeds`` optionally maps the three feed names to DataFrames to use instead of the warehouse's staging tables.
    """

    warehouse: Warehouse
    options: RefreshOptions = _DEFAULTS
    feeds: Mapping[str, DataFrame] | None = None
    _counted: dict[str, tuple[int, int, int]] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def warning_step(self) -> Step:
        return Step("staging_checks", self.warn)

    def steps(self) -> list[Step]:
        return [
            Step("clean_ad_spend", self.clean_spend, [AD_SPEND.cleaned]),
            Step("clean_web_events", self.clean_events, [WEB_EVENTS.cleaned]),
            Step("clean_crm_sales", self.clean_deals, [CRM_SALES.cleaned]),
            *self.publishing_steps(),
        ]

    def publishing_steps(self) -> list[Step]:
        return [
            Step("quality_gate", self.gate),
            Step("publish_marts", self.publish, MARTS),
            Step("audit", self.audit, [AUDIT_TABLE]),
        ]

    def warn(self) -> None:
        staged_tables = {feed.staged: self._staged(feed) for feed in FEEDS}
        save_summary(
            self.warehouse,
            STAGING_REPORT,
            run_checks(staged_tables, self.options.warnings),
        )

    def clean_spend(self) -> None:
        self._store_cleaned(AD_SPEND, cleaning.clean_ad_spend(self._staged(AD_SPEND)))

    def clean_events(self) -> None:
        staged_df = self._staged(WEB_EVENTS)
        campaigns = materialize(
            self.warehouse.read(AD_SPEND.cleaned).select("campaign_id").distinct()
        )
        if self.options.by_day:
            events = dedup_by_key(staged_df, WEB_EVENTS.key, screen=True, reused=True)
            extra_tables = {
                WITHHELD_EVENTS: cleaning.unknown_campaign_events(events, campaigns)
            }
            self._store_cleaned(
                WEB_EVENTS,
                cleaning.null_unknown_campaigns(events, campaigns),
                **extra_tables,
            )
        else:
            self._store_cleaned(
                WEB_EVENTS, cleaning.clean_web_events(staged_df, campaigns, screen=True)
            )

    def clean_deals(self) -> None:
        deals = cleaning.clean_crm_sales(self._staged(CRM_SALES))
        self._store_cleaned(
            CRM_SALES,
            deals,
            **({SYNCED_DEALS: deals.limit(0)} if self.options.by_day else {}),
        )

    def gate(self) -> None:
        enforce_gate(
            self.warehouse,
            BLOCKING_REPORT,
            run_checks(self._cleaned(), self.options.blocking),
        )

    def publish(self) -> None:
        spend, events, deals = self._cleaned().values()
        untagged_count = F.count_if(F.isnull("utm_campaign_id")).alias("untagged")
        totals = materialize(performance.daily_events(events, untagged_count))
        event_totals = totals.drop("untagged")
        buyers = acquisition.buyer_channels(events)
        if self.options.by_day:
            # Both are also written as separate tables, so materialize them to avoid rescanning the events per write.
            buyers = materialize(buyers)
            customers = materialize(acquisition.channel_customers(deals, buyers))
        else:
            customers = acquisition.channel_customers(deals, buyers)
        daily_totals = performance.spend_events_full_join(
            performance.daily_spend(spend), event_totals
        )
        channel_totals = acquisition.spend_customers_left_join(
            acquisition.channel_spend(spend), customers
        )
        tables = {
            DAILY_MART: performance.with_roas(daily_totals),
            FUNNEL_MART: performance.funnel_from_totals(event_totals),
            ACQUISITION_MART: acquisition.with_cac(channel_totals),
        }
        if self.options.by_day:
            tables |= {BUYERS: buyers, CUSTOMERS: customers}
        self._replace(tables)
        write_client_scripts(self.warehouse)

        # The acquisition mart has a row for every channel with spend.
        paid_totals = totals.join(
            self.warehouse.read(ACQUISITION_MART), "channel", "left_semi"
        )
        logger.info(
            "%d events on paid channels have no campaign",
            paid_totals.agg(sum_or_zero("untagged")).first()[0],
        )

    def audit(self) -> None:
        """Write each table's row count and the number of input rows removed by cleaning to the audit table."""
        # A resumed run has no counts for the cleaning steps that it skipped.
        counts = [
            (
                feed.cleaned,
                *(self._counted.get(feed.name) or self._cleaning_counts(feed)),
            )
            for feed in FEEDS
        ]
        for name in MARTS:
            counts.append(
                (name, None, n_rows := self.warehouse.table(name).count(), None)
            )
            logger.info("%s: %d rows", name, n_rows)
        schema = (
            "table_name string, rows_before long, rows_after long, rows_removed long"
        )
        self.warehouse.table(AUDIT_TABLE).replace(
            create_local_df(self.warehouse.spark, counts, schema).coalesce(1)
        )

    def _staged(self, feed: Feed) -> DataFrame:
        return (
            self.feeds[feed.name] if self.feeds else self.warehouse.read(feed.staged)
        ).select(feed.columns)

    def _cleaned(self) -> dict[str, DataFrame]:
        return {feed.cleaned: self.warehouse.read(feed.cleaned) for feed in FEEDS}

    def _store_cleaned(
        self, feed: Feed, rows: DataFrame, **extra_tables: DataFrame
    ) -> None:
        self._replace({feed.cleaned: rows, **extra_tables})
        self._counted[feed.name] = self._cleaning_counts(feed)
        logger.info(
            "%s: %d rows before, %d after, %d removed",
            feed.cleaned,
            *self._counted[feed.name],
        )

    def _cleaning_counts(self, feed: Feed) -> tuple[int, int, int]:
        rows_before = (
            self.feeds[feed.name] if self.feeds else self.warehouse.table(feed.staged)
        ).count()
        rows_after = self.warehouse.table(feed.cleaned).count()
        return rows_before, rows_after, rows_before - rows_after

    def _replace(self, tables: Mapping[str, DataFrame]) -> None:
        self.warehouse.replace_tables(
            tables, UPDATABLE_LAYOUTS if self.options.by_day else None
        )


def TransformPlan(warehouse: Warehouse) -> None:
    """Raise if the last run replaced cleaned tables but not the marts, leaving them inconsistent."""
    last_run = warehouse.report(RUN_LOG).load()
    completed_steps = {
        record["step"]
        for record in last_run["steps"]
        if record["status"] in ("succeeded", "skipped")
    }
    if (
        completed_steps & {"clean_ad_spend", ERASE_STEP}
        and "publish_marts" not in completed_steps
    ):
        raise ValueError(
            "the last run stopped before it published; let one finish first"
        )


def run_full_refresh(
    warehouse: Warehouse, raw_dir: str, options: RefreshOptions = _DEFAULTS
) -> list[StepRecord]:
    """Build and publish the marts from the three raw files in ``raw_dir``.

    If interrupted, rerun it: the refresh resumes if the raw files are unchanged, and starts over otherwise.
    """
    transform = Transform(warehouse, options)
    steps = [
        _build_staging_step(warehouse, raw_dir),
        transform.warning_step(),
        *transform.steps(),
    ]
    inputs = (
        fingerprint_raw_files(warehouse.spark, raw_dir),
        options.by_day,
        options.warnings,
        options.blocking,
    )
    return run_steps(
        warehouse, steps, options, hashlib.sha256(repr(inputs).encode()).hexdigest()
    )


def run_staging(
    warehouse: Warehouse, raw_dir: str, options: RefreshOptions = _DEFAULTS
) -> list[StepRecord]:
    """Run the first half of a full refresh: load the raw files into staging tables and run the warning checks."""
    return run_steps(
        warehouse,
        [
            _build_staging_step(warehouse, raw_dir),
            Transform(warehouse, options).warning_step(),
        ],
        options,
    )


def run_transform(
    warehouse: Warehouse,
    options: RefreshOptions = _DEFAULTS,
    feeds: Mapping[str, DataFrame] | None = None,
) -> list[StepRecord]:
    """Run the second half of a full refresh: build the cleaned tables, marts and audit from staging or ``feeds``."""
    return run_steps(warehouse, Transform(warehouse, options, feeds).steps(), options)


def run_backfill(
    warehouse: Warehouse,
    lines: Mapping[str, DataFrame],
    options: RefreshOptions = _DEFAULTS,
) -> list[StepRecord]:
    """Backfill the marts from archived raw lines, keyed by feed name, quarantining malformed lines."""

    def stage_all_feeds() -> None:
        run_concurrently(
            warehouse.spark,
            lambda feed: stage_lines(warehouse, feed, lines[feed.name]),
            FEEDS,
        )

    transform = Transform(warehouse, options)
    staging_step = Step("stage_lines", stage_all_feeds, _STAGED)
    return run_steps(
        warehouse, [staging_step, transform.warning_step(), *transform.steps()], options
    )


def _build_staging_step(warehouse: Warehouse, raw_dir: str) -> Step:
    return Step("stage_feeds", lambda: stage_raw_files(warehouse, raw_dir), _STAGED)
