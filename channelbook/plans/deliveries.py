"""Append later event deliveries to a stored table, deduplicating by event ID."""

from __future__ import annotations

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelbook.functions.times import day_of
from channelbook.operators.changes import filter_new_rows
from channelbook.operators.dedup import keep_first
from channelbook.session import materialize
from channelbook.sources.warehouse import StoredTable

logger = logging.getLogger(__name__)


class DeliveryCounts(NamedTuple):
    """Counts of added and ignored rows for one delivery day."""

    day: date
    added: int
    ignored: int


def select_new_events(stored_df: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the earliest received row for each event not yet stored, regardless of its event timestamp."""
    return filter_new_rows(
        keep_first(deliveries, ["event_id"], ["received_at"]), stored_df, "event_id"
    )


def append_deliveries(
    table: StoredTable, deliveries: DataFrame
) -> list[DeliveryCounts]:
    """Append new events in daily batches by ``received_at``, without rewriting existing files.

    Each day is one atomic append and existing IDs are skipped, so an interrupted or repeated load adds no duplicates.
    The stored IDs are scanned once for the whole backlog rather than once per day.
    """
    day_col = day_of("received_at")
    new_events = materialize(select_new_events(table.read(), deliveries))
    received_by_day, added_by_day = (
        dict(df.groupBy(day_col).count().collect()) for df in (deliveries, new_events)
    )
    counts = []
    for received_on in sorted(received_by_day):
        n_added = added_by_day.get(received_on, 0)
        if n_added:
            table.append(new_events.filter(day_col == F.lit(received_on)))
        counts.append(
            DeliveryCounts(received_on, n_added, received_by_day[received_on] - n_added)
        )
        logger.info(
            "%s, delivery of %s: %d rows added, %d ignored", table.name, *counts[-1]
        )
    return counts
