"""Append-only streaming jobs that stage and clean web events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from channelbook.marts.cleaning import known_campaigns, null_unknown_campaigns
from channelbook.operators.stacking import union_all
from channelbook.schemas import WEB_EVENTS
from channelbook.session import materialize
from channelbook.sources.lines import accepted_rows, parse_lines, rejected_lines
from channelbook.sources.warehouse import Warehouse
from channelbook.streaming.runner import deduplicate_events, start_job


def ingest_event_lines(
    lines: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Parse a stream of JSON lines, append valid events to the staging table and quarantine malformed lines."""
    parsed = parse_lines(lines, WEB_EVENTS)
    outputs = {WEB_EVENTS.staged: accepted_rows, WEB_EVENTS.quarantine: rejected_lines}
    for table_name, select_rows in outputs.items():
        warehouse.table(table_name).open_for_stream(select_rows(parsed).schema)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        for table_name, select_rows in outputs.items():
            warehouse.table(table_name).append(select_rows(batch), batch_id)

    return start_job(parsed, warehouse, "ingest_event_lines", process_batch, interval)


def ingested_files(warehouse: Warehouse) -> DataFrame:
    """Return loaded and rejected line counts, distinct event count and latest event time for each ingested file."""
    lines = union_all(
        [warehouse.read(WEB_EVENTS.staged), warehouse.read(WEB_EVENTS.quarantine)]
    )
    return lines.groupBy("file_name").agg(
        F.count("event_id").alias("loaded"),
        F.count("reason").alias("rejected"),
        F.count_distinct("event_id").alias("distinct_events"),
        F.max("timestamp").alias("latest_event"),
    )


def clean_events(
    events: DataFrame,
    spend: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Append deduplicated events to the cleaned table, nulling campaign ids not in the cleaned ``spend`` at startup."""
    campaigns = materialize(known_campaigns(spend))
    table = warehouse.table(WEB_EVENTS.cleaned)
    table.open_for_stream(events.schema)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        table.append(null_unknown_campaigns(batch, campaigns), batch_id)

    return start_job(
        deduplicate_events(events), warehouse, "clean_events", process_batch, interval
    )
