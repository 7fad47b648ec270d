"""Shared checkpoint, trigger and deduplication logic for the streaming jobs.

Spark replays the last micro-batch on restart, so a job's writes must either be idempotent or include the batch id,
which each warehouse table commits at most once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from channelbook.session import cached, configured, create_local_df
from channelbook.sources.warehouse import Warehouse

# RocksDB keeps state on disk instead of on the heap, and changelog checkpointing uploads only each batch's changes.
# Values already set on the session override these defaults.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def deduplicate_events(events: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate a stream by ``event_id``, returning the id and the given ``columns`` (all by default).

    No watermark is set because late events must not be dropped and duplicates can arrive at any time. As a result,
    state grows by one key per event id. Filter the stream first if only some events are needed.
    """

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                pc.index_in(pc.unique(batch["event_id"]), batch["event_id"])
            )

    projected = events.select("event_id", *columns) if columns else events
    # Streaming dropDuplicates has no map-side step. Deduplicate locally first to avoid skew from heavily repeated ids.
    return projected.mapInArrow(
        deduplicate_arrow_batches, projected.schema
    ).dropDuplicates(["event_id"])


def start_job(
    stream: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
    aggregate: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch`` with each micro-batch of new or updated rows and its id.

    Without a trigger ``interval``, such as ``"1 minute"``, the query processes all available input and stops. The
    checkpoint is stored in the warehouse, alongside the tables it must stay consistent with.

    If ``aggregate`` is given, ``process_batch`` receives its result, which avoids shuffling and caching the raw rows.
    """
    spark = warehouse.spark
    # Adaptive query execution (AQE) is disabled in the stream's session. A union inherits the session of its first
    # input, so this empty DataFrame moves each batch into the caller's session.
    empty_df = create_local_df(spark, [], stream.schema)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        input_df = empty_df.unionByName(batch)
        # Rebalance by batch size instead of keeping the state partitioning, so small batches write few files.
        with cached(
            aggregate(input_df) if aggregate else input_df.hint("rebalance")
        ) as cached_df:
            # count() fully evaluates the stateful operators, even if the job reads only part of the batch.
            if cached_df.count():
                process_batch(cached_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    default_conf = {
        key: value
        for key, value in _STATE_STORE_CONF.items()
        if spark.conf.get(key, None) is None
    }
    with configured(spark, default_conf):
        return (
            stream.writeStream.outputMode("update")
            .option("checkpointLocation", f"{warehouse.location}/streams/{job_name}")
            .trigger(**trigger)
            .foreachBatch(on_batch)
            .start()
        )
