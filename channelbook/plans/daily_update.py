"""Incrementally update the daily mart with new days, late-arriving events and restated spend."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from channelbook.marts.cleaning import null_unknown_campaigns, valid_spend
from channelbook.marts.performance import (
    DAILY_KEY,
    EVENT_MEASURES,
    channel_performance_daily,
    daily_events,
    daily_spend,
    spend_events_full_join,
    with_roas,
)
from channelbook.operators.changes import apply_upserts
from channelbook.operators.stacking import union_all
from channelbook.plans.deliveries import select_new_events
from channelbook.plans.merges import select_latest_updates
from channelbook.plans.refresh import UPDATABLE_LAYOUTS
from channelbook.quality.checks import run_checks
from channelbook.quality.suites import blocking_suite
from channelbook.quality.summary import enforce_gate
from channelbook.schemas import AD_SPEND, DAILY_MART, FUNNEL_MART, WEB_EVENTS
from channelbook.session import materialize
from channelbook.sources.warehouse import PendingWrite, StoredTable, Warehouse

logger = logging.getLogger(__name__)

UPDATE_REPORT = "update_checks"


@dataclass(frozen=True)
class DailyChanges:
    """The changes computed from a batch of updates, before anything is written.

    ``restated`` holds the latest spend updates, and ``spend`` all rows for ``spend_days`` after upserting them.
    ``unseen`` holds the new events as received, and ``arrived`` the same events with tags not in ``campaigns`` set
    to null. ``mart`` holds the daily mart's new rows for ``days``; only ``recounted_days`` required scanning events.
    """

    restated: DataFrame
    spend: DataFrame
    spend_days: list[str]
    campaigns: DataFrame
    unseen: DataFrame
    arrived: DataFrame
    mart: DataFrame
    days: list[str]
    recounted_days: list[str]

    def all_spend(self, spend_table: StoredTable) -> DataFrame:
        return union_all(
            [
                spend_table.read(set(spend_table.partitions()) - set(self.spend_days)),
                self.spend,
            ]
        )

    def spend_and_mart_writes(
        self, warehouse: Warehouse
    ) -> list[Callable[[], PendingWrite]]:
        return [
            partial(warehouse.table(DAILY_MART).prepare_change, self.mart, self.days),
            partial(
                warehouse.table(AD_SPEND.cleaned).prepare_change,
                self.spend,
                self.spend_days,
            ),
        ]

    def log(self) -> None:
        counts = len(self.days), len(self.recounted_days)
        logger.info(
            "%s: %d days rewritten, events recounted on %d", DAILY_MART, *counts
        )


def publish_daily_mart(
    warehouse: Warehouse, spend: DataFrame, events: DataFrame
) -> None:
    """Write cleaned spend, cleaned events and their daily mart, partitioned by day as `update_daily_mart` requires."""
    warehouse.replace_tables(
        {AD_SPEND.cleaned: spend, WEB_EVENTS.cleaned: events}, UPDATABLE_LAYOUTS
    )
    mart = channel_performance_daily(
        warehouse.read(AD_SPEND.cleaned), warehouse.read(WEB_EVENTS.cleaned)
    )
    warehouse.replace_tables({DAILY_MART: mart}, UPDATABLE_LAYOUTS)


def update_daily_mart(
    warehouse: Warehouse, spend_updates: DataFrame, event_updates: DataFrame
) -> list[str]:
    """Apply spend and event updates to the tables written by `publish_daily_mart` and return the changed days.

    Those partitions are fully overwritten, so the result matches a full rebuild. Blocking checks run on the changed
    data before anything is written, and the mart and the cleaned tables are committed together atomically.
    """
    if warehouse.table(FUNNEL_MART).exists():
        raise ValueError(
            "this would leave the warehouse's other marts behind; use update_warehouse"
        )
    changes = plan_daily_changes(warehouse, spend_updates, event_updates)
    if changes.days:
        validate_changes(warehouse, changes, {WEB_EVENTS.cleaned: changes.arrived})
        append_events = partial(
            warehouse.table(WEB_EVENTS.cleaned).prepare_change, changes.arrived
        )
        warehouse.change_together(
            [*changes.spend_and_mart_writes(warehouse), append_events]
        )
        changes.log()
    return changes.days


def plan_daily_changes(
    warehouse: Warehouse, spend_updates: DataFrame, event_updates: DataFrame
) -> DailyChanges:
    spend = _get_day_partitioned_table(warehouse, AD_SPEND.cleaned)
    events = _get_day_partitioned_table(warehouse, WEB_EVENTS.cleaned)
    mart = _get_day_partitioned_table(warehouse, DAILY_MART)
    restated = select_latest_updates(
        spend, valid_spend(spend_updates), AD_SPEND.key
    ).drop("is_new")
    campaigns = materialize(
        union_all([spend.read(), restated]).select("campaign_id").distinct()
    )
    new_events = materialize(
        select_new_events(events.read(), event_updates).select(WEB_EVENTS.columns)
    )
    spend_days = spend.partitions_of(restated)
    event_days = events.partitions_of(new_events)
    days = sorted({*spend_days, *event_days})

    old_spend = spend.read(days)
    new_spend = materialize(
        apply_upserts(spend.read(spend_days), restated, AD_SPEND.key)
    )
    spend_totals = materialize(
        daily_spend(union_all([spend.read(set(days) - set(spend_days)), new_spend]))
    )
    # Restatements can affect old partitions, and events are by far the largest table, so reuse the mart's event totals
    # where only spend changed. Recount if a channel has no spend left that day, as its row then depends on events alone.
    removed_spend = daily_spend(old_spend).join(spend_totals, DAILY_KEY, "left_anti")
    recounted_days = {*event_days, *mart.partitions_of(removed_spend)}
    reused_totals = mart.read(set(days) - recounted_days).select(
        *DAILY_KEY, *EVENT_MEASURES
    )
    event_totals = daily_events(
        events.read(recounted_days).unionByName(new_events)
    ).unionByName(reused_totals)
    return DailyChanges(
        restated=restated,
        spend=new_spend,
        spend_days=spend_days,
        campaigns=campaigns,
        unseen=new_events,
        arrived=null_unknown_campaigns(new_events, campaigns),
        mart=with_roas(spend_events_full_join(spend_totals, event_totals)),
        days=days,
        recounted_days=sorted(recounted_days),
    )


def validate_changes(
    warehouse: Warehouse, changes: DailyChanges, other_tables: Mapping[str, DataFrame]
) -> None:
    """Run the blocking checks on the pending spend rows and on ``other_tables``, keyed by table name."""
    pending_tables = {AD_SPEND.cleaned: changes.spend, **other_tables}
    checks = [
        check
        for check in blocking_suite(campaigns="campaigns")
        if check.table in pending_tables
    ]
    enforce_gate(
        warehouse,
        UPDATE_REPORT,
        run_checks(pending_tables | {"campaigns": changes.campaigns}, checks),
    )


def _get_day_partitioned_table(warehouse: Warehouse, name: str) -> StoredTable:
    table = warehouse.table(name)
    if table.layout().partition_by != UPDATABLE_LAYOUTS[name].partition_by:
        raise ValueError(
            f"{name} is not stored by day; refresh the warehouse with by_day first"
        )
    return table
