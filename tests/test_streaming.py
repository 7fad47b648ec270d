"""Tests that streaming queries match batch results with incremental, out-of-order input and restarts."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import timedelta
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from channelbook.dataset import Dataset
from channelbook.schemas import DATASET_TABLES, WEB_EVENTS
from channelbook.session import configured
from channelbook.sources.archives import stream_json_lines
from channelbook.sources.warehouse import StoredTable
from channelbook.streaming import aggregates, ingest, plain_sql, queries, visits
from tests.awkward_data import generate_edge_case_tables
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    at,
    event_row,
    failing_commits,
    collect_rows,
    count_rows_on_disk,
    run_sql,
    write_table,
)
from tests.line_readers import parse_valid_rows


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    """Limit shuffle partitions, since these tests start many streams and each opens one state store per partition."""
    with configured(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


def run_with_restarts(
    spark, query, warehouse, data_dir: Path, tables: dict, source: str
) -> DataFrame:
    """Run the query with injected failures, delivering the source rows in random order across three files.

    The query fails before committing the first file, and again after each table commits the second.
    """
    for name in DATASET_TABLES.keys() - {source}:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    rows = random.Random(4).sample(tables[source], len(tables[source]))

    def write_batch(batch_id: int) -> None:
        write_table(
            data_dir / f"{source}.parquet" / f"{batch_id}.parquet",
            source,
            rows[batch_id::3],
        )

    write_batch(0)
    with failing_commits(
        lambda name: bool(spark.streams.active), OSError
    ), pytest.raises(StreamingQueryException):
        query(spark, str(data_dir), warehouse.location)
    query(spark, str(data_dir), warehouse.location)

    write_batch(1)
    write_counts = Counter()

    def is_first_write(name: str) -> bool:
        write_counts[name] += bool(spark.streams.active)
        return bool(spark.streams.active) and write_counts[name] == 1

    with failing_commits(is_first_write, OSError, just_after=True):
        for _ in warehouse.table_names():
            with pytest.raises(StreamingQueryException, match="simulated outage"):
                query(spark, str(data_dir), warehouse.location)

    write_batch(2)
    return query(spark, str(data_dir), warehouse.location)


@pytest.mark.parametrize(
    ("query", "source"),
    [
        (queries.stream_clean_events, "web_events"),
        (queries.stream_channel_performance, "web_events"),
        (queries.stream_sliding_funnel, "web_events"),
        (queries.stream_deals_from_purchases, "web_events"),
        (queries.stream_sessions, "web_events"),
        (queries.stream_signup_conversions, "web_events"),
        (queries.stream_quality_monitor, "web_event_updates"),
        (queries.stream_acquisition_cost, "crm_sales_updates"),
    ],
)
def test_rows_are_processed_exactly_once_across_restarts(
    spark, awkward_dir, warehouse, tmp_path, query, source
):
    result = run_with_restarts(
        spark, query, warehouse, tmp_path / "data", generate_edge_case_tables(), source
    )
    assert_matches_sql(result, awkward_dir, getattr(plain_sql, query.__name__.upper()))


def test_lines_are_ingested_exactly_once(spark, sample_dir, warehouse, tmp_path):
    lines = collect_rows(run_sql(sample_dir, "FROM web_event_lines"))
    lines_by_file = defaultdict(list)
    for line in lines:
        lines_by_file[line[1]].append(line)
    expected = []
    for name, file_lines in lines_by_file.items():
        _, event_ids, timestamps, *_ = zip(
            *parse_valid_rows(WEB_EVENTS, file_lines), strict=True
        )
        expected.append(
            (
                name,
                len(timestamps),
                len(file_lines) - len(timestamps),
                len(set(event_ids)),
                max(timestamps),
            )
        )
    query = queries.stream_ingest_event_lines
    tables = {"web_event_lines": lines}
    assert_same_rows(
        run_with_restarts(
            spark, query, warehouse, tmp_path / "data", tables, "web_event_lines"
        ),
        expected,
    )


def test_text_files_are_ingested_incrementally(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name in ("a.jsonl", "b.jsonl"):
        # Synthetic input: one valid line and one malformed line.
        (landing_dir / name).write_text(
            '{"event_id": "e1", "timestamp": "2026-03-01T10:00:00"}\n{"event_id": \n'
        )
        ingest.ingest_event_lines(
            stream_json_lines(spark, str(landing_dir)), warehouse
        ).awaitTermination()
    assert (
        collect_rows(ingest.ingested_files(warehouse).drop("file_name"))
        == [(1, 1, 1, at("03-01 10:00"))] * 2
    )


def test_late_event_merges_two_stored_sessions_in_running_stream(
    spark, warehouse, tmp_path
):
    landing_dir = tmp_path / "web_events.parquet"
    write_table(
        landing_dir / "0.parquet",
        "web_events",
        [event_row("a", "03-01 23:30"), event_row("c", "03-02 00:30")],
    )
    stream = visits.track_sessions(
        Dataset(spark, str(tmp_path)).stream("web_events"),
        warehouse,
        "100 milliseconds",
    )
    try:
        stream.processAllAvailable()
        assert warehouse.read(visits.SESSIONS).count() == 2
        late_event = event_row("b", "03-02 00:00", kind="purchase", revenue=5.0)
        write_table(tmp_path / "late.parquet", "web_events", [late_event])
        (landing_dir / "1.parquet").hardlink_to(tmp_path / "late.parquet")
        stream.processAllAvailable()
    finally:
        stream.stop()
    assert collect_rows(warehouse.read(visits.SESSIONS)) == [
        (1, at("03-01 23:30"), at("03-02 00:30"), 3, 1, 5.0)
    ]


def test_multi_day_session_is_merged_across_batches(spark, warehouse, tmp_path):
    start = at("03-01 00:10")
    step = timedelta(minutes=30)
    batches = [range(2, 200, 2), range(3, 200, 2), [1, 200], [0]]
    for batch_id, event_indices in enumerate(batches):
        events = [
            (f"e{n}", start + n * step, 1, "page_view", None, None, None)
            for n in event_indices
        ]
        write_table(
            tmp_path / "web_events.parquet" / f"{batch_id}.parquet",
            "web_events",
            events,
        )
        sessions = queries.stream_sessions(spark, str(tmp_path), warehouse.location)
    assert collect_rows(sessions) == [(1, start, start + 200 * step, 201, 0, 0.0)]


def test_session_lookup_uses_only_time_ranges_near_stored_sessions(
    spark, warehouse, tmp_path
):
    burst_events = [event_row(f"e{n}", f"03-01 23:{30 + n}") for n in range(20)]
    incomplete_events = [
        event_row("no user", "03-01 23:40", None),
        ("undated", None, 2, "purchase", None, None, None),
    ]
    later_events = [
        event_row(f"later{n}", f"03-02 00:1{n}", kind="purchase", revenue=2.5)
        for n in range(4)
    ]
    read_matching = StoredTable.read_matching
    lookup_counts = []

    def spy_read_matching(
        stored_table: StoredTable, keys_df: DataFrame, *args
    ) -> DataFrame:
        lookup_counts.append(keys_df.count())
        return read_matching(stored_table, keys_df, *args)

    with mock.patch.object(StoredTable, "read_matching", spy_read_matching):
        for batch_id, events in enumerate(
            [
                (burst_events + incomplete_events) * 2,
                burst_events + later_events,
                incomplete_events,
            ]
        ):
            write_table(
                tmp_path / "web_events.parquet" / f"{batch_id}.parquet",
                "web_events",
                events,
            )
            sessions = queries.stream_sessions(spark, str(tmp_path), warehouse.location)
    assert_same_rows(sessions, [(1, at("03-01 23:30"), at("03-02 00:13"), 24, 4, 10.0)])
    assert lookup_counts == [0, 1]


def test_quality_monitor_logs_warning_for_failed_hourly_window(
    spark, awkward_dir, caplog
):
    queries.stream_quality_monitor(spark, awkward_dir)
    assert any(
        "redeliveries or orphan campaigns" in message for message in caplog.messages
    )


@pytest.mark.parametrize(
    ("query", "name", "rows_written"),
    [
        (queries.stream_deals_from_purchases, aggregates.RUNNING_DEALS, 10),
        (queries.stream_sessions, visits.SESSIONS, 20),
    ],
)
def test_small_batch_writes_only_changed_rows(
    spark, warehouse, tmp_path, query, name, rows_written
):
    for batch_id, n_users in enumerate([1000, 10]):
        events = [
            event_row(f"{batch_id}-{user}", f"03-01 10:0{batch_id}", user, "purchase")
            for user in range(n_users)
        ]
        write_table(
            tmp_path / "web_events.parquet" / f"{batch_id}.parquet",
            "web_events",
            events,
        )
        result = query(spark, str(tmp_path), warehouse.location)
    assert_same_rows(result.groupBy("purchases").count(), [(1, 990), (2, 10)])
    assert count_rows_on_disk(warehouse.location, name) == 1000 + rows_written
