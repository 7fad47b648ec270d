"""Test that erasure deletes the requested users' rows from every warehouse file and preserves all other rows."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from channelbook.plans.erasure import run_erasure
from channelbook.plans.refresh import RefreshOptions, run_transform
from channelbook.plans.update import update_warehouse
from channelbook.quality.checks import ValueRange
from channelbook.quality.summary import QualityGateError
from channelbook.schemas import ACQUISITION_MART, FEEDS
from channelbook.session import BROADCAST_BYTES, configured, create_local_df
from channelbook.sources.scrubbing import scrub_files
from tests.helpers import (
    Crash,
    assert_same_rows,
    at,
    deal_row,
    event_row,
    failing_commits,
    shuffles_of_writes,
    spend_row,
    table,
    write_table,
)

ERASED_EVENT = event_row(
    "e1", "03-01 10:00", 1, "purchase", campaign="unknown", revenue=5.0
)
RETAINED_EVENTS = [
    event_row("e2", "03-02 10:00", 2, "purchase", revenue=7.0),
    *[event_row("e3", "03-01 11:00", None)] * 2,
]
ROWS = {
    "ad_spend": [spend_row("03-01")],
    "web_events": [ERASED_EVENT, ERASED_EVENT, *RETAINED_EVENTS],
    "crm_sales": [
        deal_row("shared", 1, "03-01 12:00"),
        deal_row("shared", 2, "03-02 12:00", 40.0),
    ],
}


def publish(spark, warehouse, by_day):
    warehouse.replace_tables(
        {
            feed.staged: table(spark, feed.name, ROWS[feed.name]).coalesce(1)
            for feed in FEEDS
        }
    )
    run_transform(warehouse, RefreshOptions(by_day=by_day))


def requests(spark, *user_ids):
    return create_local_df(spark, [[user_id] for user_id in user_ids], "user_id long")


def users_on_disk(location):
    arrow_tables = (
        pq.ParquetFile(path).read(["user_id"])
        for path in Path(location).rglob("*.parquet")
    )
    return {
        row["user_id"]
        for arrow_table in arrow_tables
        if arrow_table.columns
        for row in arrow_table.to_pylist()
    }


def test_interrupted_erasure_completes_on_retry_and_preserves_incremental_updates(
    spark, warehouse
):
    publish(spark, warehouse, by_day=True)
    late_event = event_row("e4", "03-03 10:00", 3, "purchase")
    crm_updates = [
        (1, at("03-04 08:00"), *deal_row("new", 3, "03-03 12:00", 1.0), False)
    ]
    updates = table(spark, "ad_spend_updates", []), table(
        spark, "web_event_updates", [(*late_event, at("03-04 08:00"))]
    )
    update_warehouse(
        warehouse, *updates, table(spark, "crm_sales_updates", crm_updates)
    )
    unaffected_partitions = warehouse.table("int_web_events").folders()[1:]

    with failing_commits(ACQUISITION_MART.__eq__), pytest.raises(Crash):
        run_erasure(warehouse, requests(spark, 1, 1, None, 99))
    with pytest.raises(ValueError, match="stopped before it published"):
        update_warehouse(warehouse, *updates, table(spark, "crm_sales_updates", []))
    run_erasure(warehouse, requests(spark, 1))

    assert users_on_disk(warehouse.location) == {None, 2, 3}
    assert_same_rows(warehouse.read("stg_web_events"), RETAINED_EVENTS)
    assert_same_rows(
        warehouse.read("int_web_events"), [*RETAINED_EVENTS[:2], late_event]
    )
    assert warehouse.table("int_web_events").folders()[1:] == unaffected_partitions
    assert_same_rows(
        warehouse.read("int_crm_sales").select("deal_id", "user_id"),
        [("shared", 2), ("new", 3)],
    )
    assert_same_rows(
        warehouse.read(ACQUISITION_MART), [("google_ads", 10.0, 2, 41.0, 5.0)]
    )


def test_quality_gate_blocks_mart_publishing_but_not_erasure(spark, warehouse):
    publish(spark, warehouse, by_day=False)
    published_version = warehouse.table(ACQUISITION_MART).version()
    with pytest.raises(QualityGateError):
        run_erasure(
            warehouse,
            requests(spark, 1),
            RefreshOptions(blocking=[ValueRange("int_ad_spend", "spend", 0, 1)]),
        )
    assert users_on_disk(warehouse.location) == {None, 2}
    assert warehouse.table(ACQUISITION_MART).version() == published_version


def test_scrubbing_keeps_files_readable_and_logs_truncated_files(
    spark, tmp_path, caplog
):
    folder = tmp_path / "old version"
    table(spark, "web_events", ROWS["web_events"]).coalesce(1).write.parquet(
        str(folder)
    )
    write_table(
        folder / "_temporary" / "attempt" / "part.parquet", "web_events", [ERASED_EVENT]
    )
    paths_before = sorted(folder.rglob("*"))
    assert scrub_files([str(folder)], requests(spark, 1), "user_id") == 2
    assert sorted(folder.rglob("*")) == paths_before and users_on_disk(folder) == {
        None,
        2,
    }
    assert_same_rows(spark.read.parquet(str(folder)), RETAINED_EVENTS)

    # Simulate a truncated Parquet file.
    (folder / "_temporary" / "torn.parquet").write_bytes(b"PAR1 and no footer")
    assert scrub_files([str(folder)], requests(spark, 1), "user_id") == 0
    assert "torn.parquet" in caplog.text


def test_scrubbing_supports_hadoop_file_systems(spark, tmp_path):
    folder = tmp_path / "50% [old]" / "day=1"
    table(spark, "web_events", ROWS["web_events"]).coalesce(1).write.parquet(
        str(folder)
    )
    (file,) = folder.glob("*.parquet")
    columns = pq.read_schema(file).names
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.archive.link./versions", tmp_path.as_uri()
    )
    assert (
        scrub_files(["viewfs://archive/versions"], requests(spark, 1), "user_id") == 1
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path), recursiveFileLookup=True), RETAINED_EVENTS
    )
    assert pq.read_schema(file).names == columns


@pytest.mark.parametrize(("limit", "is_shuffled"), [(1 << 20, False), (-1, True)])
def test_scrubbing_shuffles_only_when_user_ids_cannot_be_broadcast(
    spark, tmp_path, limit, is_shuffled
):
    folder = str(tmp_path / "old")
    spark.range(0, 6000, 1, 2).toDF("user_id").write.option(
        "parquet.block.size", 2048
    ).parquet(folder)
    conf = {BROADCAST_BYTES: limit, "spark.sql.files.maxPartitionBytes": 4096}
    with configured(spark, conf), shuffles_of_writes("/kept") as shuffled_row_counts:
        assert scrub_files([folder], requests(spark, 0, 5999), "user_id") == 2
    assert_same_rows(spark.read.parquet(folder), zip(range(1, 5999)))
    assert [n_rows > 0 for n_rows in shuffled_row_counts] == [is_shuffled]
