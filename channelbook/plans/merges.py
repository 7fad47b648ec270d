"""Incrementally merge later exports into stored tables.

For a keyed table, only the changed rows are appended. For other tables, the affected partitions are rewritten, so the
merge key must determine the partition. Each merge is one atomic write, so an interruption loses no stored rows.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelbook.marts.cleaning import flag_open_deals, valid_spend
from channelbook.operators.changes import select_newer_versions, apply_upserts
from channelbook.operators.dedup import keep_last
from channelbook.operators.stacking import union_all
from channelbook.schemas import AD_SPEND, CRM_SALES, EXPORT_VERSION_COLUMNS
from channelbook.session import materialize
from channelbook.sources.warehouse import StoredTable

logger = logging.getLogger(__name__)

SYNCED_DEALS = "synced_crm_sales"


class MergeCounts(NamedTuple):
    """Row counts for a merged batch. Invalid, outdated and replayed rows count as ``ignored``."""

    inserted: int
    replaced: int
    ignored: int


def upsert(
    table: StoredTable,
    changes: DataFrame,
    key: Sequence[str],
    batch_id: int | None = None,
) -> None:
    """Replace stored rows that match on ``key`` and insert the rest. ``changes`` may be evaluated three times."""
    if table.layout().key:
        table.append(changes, batch_id)
    else:
        partitions = table.partitions_of(changes)
        table.replace_partitions(
            apply_upserts(table.read(partitions), changes, key), partitions, batch_id
        )


def select_latest_updates(
    table: StoredTable, updates: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the latest update per key if it is newer than the stored row, with ``is_new`` flagging inserts."""
    stored_df = (
        table.read_matching(updates, key[0])
        if table.layout().key
        else table.read(table.partitions_of(updates))
    )
    return materialize(
        select_newer_versions(stored_df, updates, key, EXPORT_VERSION_COLUMNS)
    )


def merge_spend(table: StoredTable, updates: DataFrame) -> MergeCounts:
    """Merge a batch of spend exports into cleaned spend, keeping the latest valid version per campaign and day.

    Rows retain ``exported_at`` and ``update_id`` so that an older export arriving out of order is ignored.
    """
    return _merge(table, updates, valid_spend(updates), AD_SPEND.key)


def merge_deals(table: StoredTable, updates: DataFrame) -> MergeCounts:
    """Merge a batch of CRM syncs, which can insert, close, reopen, update, delete and restore deals.

    A deleted deal is kept as a tombstone marked ``is_deleted`` so that a late-arriving older version cannot restore it.
    Use `filter_live_deals` when reading the table.
    """
    return _merge(table, updates, flag_open_deals(updates), CRM_SALES.key)


def filter_live_deals(deals: DataFrame) -> DataFrame:
    """Return the deals that have not been soft-deleted."""
    if "is_deleted" not in deals.columns:
        return deals
    return deals.filter(~F.col("is_deleted").eqNullSafe(True)).drop("is_deleted")


def find_affected_customers(
    deals: StoredTable, synced_df: DataFrame, *buyers: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the users who had or now have a synced deal or appear in ``buyers``, and all their stored live deals."""
    user_sources = [deals.read_matching(synced_df, "deal_id"), synced_df, *buyers]
    users = materialize(
        union_all(df.select("user_id") for df in user_sources).dropna().distinct()
    )
    return users, materialize(filter_live_deals(deals.read_matching(users, "user_id")))


def with_spend_updates(clean_spend: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the spend that `merge_spend` would store, without writing to a table."""
    latest_updates = keep_last(
        valid_spend(updates), AD_SPEND.key, EXPORT_VERSION_COLUMNS
    )
    return apply_upserts(clean_spend, latest_updates, AD_SPEND.key).select(
        AD_SPEND.columns
    )


def split_into_batches(updates: DataFrame, n_batches: int) -> Iterator[DataFrame]:
    """Split a backlog of updates into consecutive ``update_id`` ranges that together cover every row."""
    min_id, max_id = (
        bound or 0
        for bound in updates.agg(F.min("update_id"), F.max("update_id")).first()
    )
    range_size = (max_id - min_id) // n_batches + 1
    for start in range(min_id, max_id + 1, range_size):
        yield updates.filter(
            F.col("update_id").between(start, min(start + range_size - 1, max_id))
        )


def _merge(
    table: StoredTable, batch_df: DataFrame, valid_df: DataFrame, key: Sequence[str]
) -> MergeCounts:
    latest_updates = select_latest_updates(table, valid_df, key)
    upsert(table, latest_updates.drop("is_new"), key)
    n_applied, n_inserted = latest_updates.agg(
        F.count("*"), F.count_if("is_new")
    ).first()
    counts = MergeCounts(
        n_inserted, n_applied - n_inserted, batch_df.count() - n_applied
    )
    logger.info("%s: %d rows inserted, %d replaced, %d ignored", table.name, *counts)
    return counts
