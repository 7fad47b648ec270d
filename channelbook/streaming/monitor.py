"""Streaming data quality checks on raw events, aggregated by arrival hour."""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from channelbook.functions.events import event_campaign
from channelbook.functions.money import sum_or_zero
from channelbook.functions.times import period_start
from channelbook.marts.cleaning import known_campaigns
from channelbook.operators.stacking import union_all
from channelbook.session import materialize
from channelbook.sources.warehouse import Warehouse
from channelbook.streaming.runner import start_job

logger = logging.getLogger(__name__)

HOURLY_QUALITY = "hourly_event_quality"
_COUNT_COLUMNS = ["n_rows", "redeliveries", "orphans", "null_users"]


def monitor_quality(
    deliveries: DataFrame,
    spend: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Count redeliveries, orphan campaign ids (not in ``spend``) and null user ids per hour of ``received_at``.

    Counts are stored in `HOURLY_QUALITY`. An hour with redeliveries or orphans fails the check, which only logs a
    warning. The earliest delivery of an event counts as the original, even if a later one was processed first.
    """
    campaigns = materialize(known_campaigns(spend))
    stats = _aggregate_deliveries(deliveries)
    table = warehouse.table(HOURLY_QUALITY)
    table.open_for_stream(
        _aggregate_hourly_counts(_row_counts(stats, campaigns)).schema,
        "trunc(to_date(hour_start), 'month')",
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        deltas = union_all(
            [_row_counts(batch, campaigns), _first_delivery_adjustments(batch)]
        )
        months = table.partitions_of(deltas)
        table.replace_partitions(
            _aggregate_hourly_counts(union_all([table.read(months), deltas])),
            months,
            batch_id,
        )
        failed = (
            table.read(months)
            .filter(~F.col("passed"))
            .join(batch.select("hour_start").distinct(), "hour_start")
        )
        n_failed, latest_hour = failed.agg(F.count("*"), F.max("hour_start")).first()
        if n_failed:
            logger.warning(
                "%d hour(s) up to %s have redeliveries or orphan campaigns",
                n_failed,
                latest_hour,
            )

    return start_job(stats, warehouse, HOURLY_QUALITY, process_batch, interval)


def _aggregate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Compute two grouping sets in one stateful aggregation, so batches never scan historical event ids.

    The first counts the batch's rows by hour and campaign. The second, flagged by ``is_event``, gives each event in
    the batch its ``earliest`` arrival hour and the ``previous`` earliest hour from before this batch.
    """
    # In a streaming query, current_timestamp() is constant within a micro-batch and unchanged on replay.
    batch_timestamp = F.current_timestamp()
    hour = period_start("received_at", timedelta(hours=1)).alias("hour_start")
    events = deliveries.select(
        hour, "event_id", "user_id", event_campaign(), batch_timestamp.alias("batch")
    )
    campaign_keys = ["hour_start", "campaign_id", "batch"]
    stats = (
        events.withColumn("receipt", F.struct("hour_start", "batch"))
        .groupingSets([campaign_keys, ["event_id"]], *campaign_keys, "event_id")
        .agg(
            (F.grouping("event_id") == 0).alias("is_event"),
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull("user_id")).alias("null_users"),
            F.collect_set("receipt").alias("receipts"),
        )
    )
    prior_receipts = F.filter(
        "receipts", lambda receipt: receipt["batch"] != batch_timestamp
    )
    hour_cols = {
        "earliest": F.array_min("receipts.hour_start"),
        "previous": F.array_min(prior_receipts["hour_start"]),
    }
    return stats.withColumns(hour_cols).drop("event_id", "batch", "receipts")


def _row_counts(stats: DataFrame, campaigns: DataFrame) -> DataFrame:
    orphan_count = F.when(
        F.isnotnull("campaign_id") & F.isnull("is_known"), F.col("n_rows")
    )
    joined = stats.filter(~F.col("is_event")).join(campaigns, "campaign_id", "left")
    return joined.withColumns(
        {"redeliveries": F.col("n_rows"), "orphans": orphan_count}
    )


def _first_delivery_adjustments(stats: DataFrame) -> DataFrame:
    """Return deltas that exclude each event's first delivery from the redelivery counts.

    `_row_counts` counts every row as a redelivery. Subtract one from the event's earliest hour, and reverse the
    previous adjustment if that hour has changed.
    """
    changed = stats.filter(
        F.col("is_event") & ~F.col("earliest").eqNullSafe(F.col("previous"))
    )
    adjustments = F.stack(F.lit(2), "earliest", F.lit(-1), "previous", F.lit(1)).alias(
        "hour_start", "redeliveries"
    )
    return changed.select(adjustments).dropna()


def _aggregate_hourly_counts(counts: DataFrame) -> DataFrame:
    hourly_counts = counts.groupBy("hour_start").agg(
        *[sum_or_zero(name).alias(name) for name in _COUNT_COLUMNS]
    )
    return hourly_counts.withColumn(
        "passed", (F.col("redeliveries") == 0) & (F.col("orphans") == 0)
    )
