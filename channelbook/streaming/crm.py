"""Streaming updates to customer acquisition cost (CAC) as CRM deals are closed, reopened or deleted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from channelbook.marts import acquisition
from channelbook.marts.cleaning import flag_open_deals
from channelbook.operators.changes import apply_upserts
from channelbook.operators.joins import prefilter_by_keys
from channelbook.plans.merges import (
    SYNCED_DEALS,
    find_affected_customers,
    filter_live_deals,
    select_latest_updates,
)
from channelbook.schemas import ACQUISITION_MART, CRM_SALES
from channelbook.session import run_concurrently, materialize
from channelbook.sources.warehouse import Warehouse
from channelbook.streaming.runner import start_job


def acquisition_cost(
    crm_updates: DataFrame,
    spend: DataFrame,
    events: DataFrame,
    deals: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert streaming ``crm_updates`` into the cleaned ``deals`` and refresh the acquisition mart after each batch.

    Spend and events are static and are aggregated once at startup. Each batch writes only new or newer deal versions
    and recomputes counts only for the affected users. The merge is version-based, so it is idempotent and independent
    of arrival order. The mart is rebuilt from the stored deals on startup, so a crash between the two writes is safe.
    """
    deals_table = warehouse.table(SYNCED_DEALS)
    mart_table = warehouse.table(ACQUISITION_MART)
    static_inputs = [
        acquisition.channel_spend(spend),
        acquisition.buyer_channels(events),
    ]
    costs, buyers = run_concurrently(warehouse.spark, materialize, static_inputs)

    def publish_mart(customers: DataFrame) -> None:
        mart_table.replace(
            acquisition.with_cac(
                acquisition.spend_customers_left_join(costs, customers)
            )
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        updates = select_latest_updates(
            deals_table, flag_open_deals(batch), CRM_SALES.key
        ).drop("is_new")
        affected_users, deals_before = find_affected_customers(deals_table, updates)
        deals_after = filter_live_deals(
            apply_upserts(deals_before, updates, CRM_SALES.key)
        )
        affected_buyers = prefilter_by_keys(buyers, affected_users, "user_id")
        before, after = (
            acquisition.channel_customers(df, affected_buyers)
            for df in (deals_before, deals_after)
        )
        deals_table.append(updates)
        totals = mart_table.read().withColumnRenamed("new_customers", "n_customers")
        publish_mart(acquisition.update_customer_totals(totals, before, after))

    if not deals_table.exists():
        deals_table.replace(deals, key=CRM_SALES.key)
    publish_mart(
        acquisition.channel_customers(filter_live_deals(deals_table.read()), buyers)
    )
    return start_job(crm_updates, warehouse, ACQUISITION_MART, process_batch, interval)
