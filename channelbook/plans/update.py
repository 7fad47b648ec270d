"""Apply incremental spend, event and CRM batches to a published warehouse without a full rebuild."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelbook.marts import acquisition, performance
from channelbook.marts.cleaning import flag_open_deals, unknown_campaign_events
from channelbook.operators.changes import apply_upserts
from channelbook.operators.joins import lookup_join, split_by_keys
from channelbook.operators.stacking import union_all
from channelbook.plans.daily_update import (
    DailyChanges,
    validate_changes,
    plan_daily_changes,
)
from channelbook.plans.merges import (
    SYNCED_DEALS,
    find_affected_customers,
    filter_live_deals,
    select_latest_updates,
)
from channelbook.plans.refresh import BUYERS, CUSTOMERS, WITHHELD_EVENTS, TransformPlan
from channelbook.schemas import (
    ACQUISITION_MART,
    AD_SPEND,
    CRM_SALES,
    FUNNEL_MART,
    WEB_EVENTS,
)
from channelbook.session import materialize
from channelbook.sources.clients import write_client_scripts
from channelbook.sources.warehouse import TOMBSTONE_COLUMN, Warehouse

logger = logging.getLogger(__name__)


def update_warehouse(
    warehouse: Warehouse,
    spend_updates: DataFrame,
    event_updates: DataFrame,
    deal_updates: DataFrame,
) -> None:
    """Incrementally update the cleaned tables and all three marts of a ``by_day`` warehouse to match a full rebuild.

    Spend and deals are versioned, so their batches may be applied in any order; events must be applied in arrival
    order. Only affected days and customers are recomputed. Blocking checks run on the changed data first, then all
    tables are committed atomically. An interrupted or blocked run changes nothing, and replaying a batch is a no-op.
    """
    TransformPlan(warehouse)
    daily = plan_daily_changes(warehouse, spend_updates, event_updates)
    events, withheld, deals, synced_deals = map(
        warehouse.table,
        (WEB_EVENTS.cleaned, WITHHELD_EVENTS, CRM_SALES.cleaned, SYNCED_DEALS),
    )

    restated_campaigns = daily.restated.select(
        F.col("campaign_id").alias("utm_campaign_id")
    ).distinct()
    retagged = materialize(
        lookup_join(withheld.read(), restated_campaigns, "utm_campaign_id", "left_semi")
    )
    retagged_days = events.partitions_of(retagged)
    candidates, unchanged_events = split_by_keys(
        events.read(retagged_days), retagged, WEB_EVENTS.key
    )
    changed_events = materialize(
        apply_upserts(candidates, retagged, WEB_EVENTS.key)
    ).unionByName(daily.arrived)
    events_to_write = unchanged_events.unionByName(changed_events)
    still_withheld = withheld.read(retagged_days).join(
        retagged, list(WEB_EVENTS.key), "left_anti"
    )
    newly_withheld = unknown_campaign_events(daily.unseen, daily.campaigns)

    latest_deals = select_latest_updates(
        synced_deals, flag_open_deals(deal_updates), CRM_SALES.key
    ).drop("is_new")
    changed_deals = latest_deals.select(
        *deals.schema().names, F.col("is_deleted").alias(TOMBSTONE_COLUMN)
    )
    validate_changes(
        warehouse,
        daily,
        {
            WEB_EVENTS.cleaned: events_to_write,
            CRM_SALES.cleaned: filter_live_deals(latest_deals),
        },
    )

    new_purchases = materialize(acquisition.buyer_channels(daily.unseen))
    totals = _compute_updated_channel_totals(
        warehouse, daily, latest_deals, new_purchases
    )
    warehouse.change_together(
        [
            *daily.spend_and_mart_writes(warehouse),
            partial(
                events.prepare_change, changed_events, retagged_days, unchanged_events
            ),
            partial(
                withheld.prepare_change,
                still_withheld.unionByName(newly_withheld),
                retagged_days,
            ),
            partial(deals.prepare_change, changed_deals),
            partial(synced_deals.prepare_change, latest_deals),
            partial(warehouse.table(BUYERS).prepare_change, new_purchases),
            *(
                partial(warehouse.table(name).prepare_replacement, df)
                for name, df in totals.items()
            ),
        ]
    )
    write_client_scripts(warehouse)
    daily.log()
    logger.info(
        "%s: campaign tags restored on %d days", events.name, len(retagged_days)
    )


def _compute_updated_channel_totals(
    warehouse: Warehouse,
    daily: DailyChanges,
    latest_deals: DataFrame,
    new_purchases: DataFrame,
) -> dict[str, DataFrame]:
    """Return the per-channel aggregate tables with the incremental changes applied."""
    users, deals_before = find_affected_customers(
        warehouse.table(CRM_SALES.cleaned), latest_deals, new_purchases
    )
    purchases = materialize(warehouse.table(BUYERS).read_matching(users, "user_id"))
    deals_after = filter_live_deals(
        apply_upserts(deals_before, latest_deals, CRM_SALES.key)
    )
    customers = materialize(
        acquisition.update_customer_totals(
            warehouse.read(CUSTOMERS),
            acquisition.channel_customers(
                deals_before, acquisition.merge_purchase_counts(purchases)
            ),
            acquisition.channel_customers(
                deals_after,
                acquisition.merge_purchase_counts(purchases.union(new_purchases)),
            ),
        )
    )
    costs = acquisition.channel_spend(
        daily.all_spend(warehouse.table(AD_SPEND.cleaned))
    )
    funnel = union_all(
        [warehouse.read(FUNNEL_MART), performance.daily_events(daily.unseen)]
    )
    return {
        CUSTOMERS: customers,
        FUNNEL_MART: performance.funnel_from_totals(funnel),
        ACQUISITION_MART: acquisition.with_cac(
            acquisition.spend_customers_left_join(costs, customers)
        ),
    }
