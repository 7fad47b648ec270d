from __future__ import annotations

from pathlib import Path

import duckdb
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from channelbook.session import create_local_df
from channelbook.sources.clients import (
    DUCKDB_SCRIPT,
    open_as_client,
    write_client_scripts,
)
from channelbook.sources.warehouse import TOMBSTONE_COLUMN, Warehouse
from tests.helpers import (
    Crash,
    assert_same_rows,
    event_row,
    failing_commits,
    count_rows_on_disk,
    spend_row,
    table,
)


def test_replaced_table_is_queryable_from_new_session(spark, warehouse):
    target_table = warehouse.table("numbers")
    target_table.replace(spark.range(5))
    target_table.replace(
        target_table.read().filter("id < 2").withColumn("twice", F.col("id") * 2)
    )
    reopened = Warehouse(spark.newSession(), warehouse.location)
    assert_same_rows(reopened.sql("SELECT * FROM Numbers"), [(0, 0), (1, 2)])


def test_failed_write_leaves_tables_unchanged(spark, warehouse):
    fail_on_last_row = F.when(F.col("id") < 99, 1).otherwise(F.raise_error("lost"))
    failing_df = spark.range(100, numPartitions=10).withColumn("id", fail_on_last_row)
    warehouse.table("old").replace(spark.range(3))
    for name in ("old", "new"):
        with pytest.raises(PySparkException, match="lost"):
            warehouse.table(name).replace(failing_df)
    assert warehouse.table_names() == ["old"]
    assert_same_rows(warehouse.read("old"), spark.range(3))
    assert not set(warehouse.table("old").unused_folders()) & set(
        warehouse.table("old").folders()
    )


def test_replace_partitions_does_not_affect_other_partitions_or_existing_readers(
    spark, warehouse
):
    rows = [("a", 1), ("b/c d%", 2), ("gone", 3), (None, 4)]
    target_table = warehouse.table("parts")
    target_table.replace(
        create_local_df(spark, rows, "part string, n int"), partition_by="part"
    )
    snapshot_df = target_table.read()
    original_folders = set(target_table.folders())
    target_table.replace_partitions(
        create_local_df(spark, [("b/c d%", 20)], "part string, n int"),
        ["b/c d%", "gone"],
    )
    assert_same_rows(target_table.read(), [("a", 1), ("b/c d%", 20), (None, 4)])
    assert len(original_folders & set(target_table.folders())) == 2
    assert set(target_table.unused_folders()) == original_folders - set(
        target_table.folders()
    )
    assert_same_rows(snapshot_df, rows)


def test_append_is_idempotent_per_batch_id_even_after_compaction(spark, warehouse):
    target_table = warehouse.table("numbers")
    target_table.open_for_stream(spark.range(0).schema)
    for batch_id in (0, 0, 1, 1):
        target_table.append(spark.range(1), batch_id)
    target_table.compact()
    target_table.append(spark.range(1), batch_id=1)
    assert target_table.read().count() == 2
    assert (len(target_table.folders()), len(target_table.unused_folders())) == (1, 2)


def test_stream_rejects_table_written_by_batch_job(spark, warehouse):
    target_table = warehouse.table("numbers")
    df = spark.range(1)
    target_table.replace(df)
    with pytest.raises(ValueError, match="batch job"):
        target_table.open_for_stream(df.schema)
    with pytest.raises(ValueError, match="batch job"):
        target_table.append(df, batch_id=0)


def test_replace_tables_is_atomic_on_write_failure(spark, warehouse):
    warehouse.replace_tables({"first": spark.range(1), "second": spark.range(1)})
    failing_df = spark.range(2).filter(F.raise_error("lost").isNull())
    with pytest.raises(PySparkException, match="lost"):
        warehouse.replace_tables({"first": spark.range(2), "second": failing_df})
    assert [warehouse.read(name).count() for name in ("first", "second")] == [1, 1]


def test_append_allows_new_columns_but_rejects_missing_columns(spark, warehouse):
    target_table = warehouse.table("numbers")
    target_table.replace(spark.range(1))
    target_table.append(spark.range(1, 2).withColumn("note", F.lit("new")))
    assert_same_rows(target_table.read(), [(0, None), (1, "new")])
    with pytest.raises(ValueError, match="note"):
        target_table.append(spark.range(1))


def test_second_writer_cannot_overwrite_existing_version(warehouse):
    report = warehouse.report("numbers")
    report.save({"n": 1})
    with pytest.raises(FileExistsError):
        report.save({"n": 2}, after=0)
    assert report.load() == {"n": 1}


def test_rejects_path_traversal_in_table_name(warehouse):
    with pytest.raises(ValueError):
        warehouse.table("../elsewhere")


def test_default_location_is_unique_and_under_checkpoint_dir(spark):
    first, second = Warehouse(spark), Warehouse(spark)
    assert first.location != second.location
    assert first.location.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_replace_tables_is_atomic_on_crash_between_commits(spark, warehouse):
    def get_row_counts() -> list[int]:
        return [df.count() for df in warehouse.read_together(["first", "second"])]

    warehouse.replace_tables({"first": spark.range(1), "second": spark.range(1)})
    with failing_commits("second".__eq__), pytest.raises(Crash):
        warehouse.replace_tables({"first": spark.range(5), "second": spark.range(5)})
    assert get_row_counts() == [1, 1]
    warehouse.table("first").append(spark.range(1))
    assert (
        get_row_counts()
        == [2, 1]
        == [warehouse.table(name).count() for name in ("first", "second")]
    )


def test_keyed_table_appends_upserts_and_deletes_and_compacts_periodically(
    spark, warehouse
):
    keyed_table, expected = warehouse.table("latest"), dict.fromkeys(range(100), -1)
    keyed_table.replace(
        create_local_df(spark, expected.items(), "k int, v int"), key=["k"]
    )
    for step in range(18):
        key, deleted = step * step % 7, step % 4 == 1
        keyed_table.append(
            create_local_df(
                spark,
                [(key, step, deleted)],
                f"k int, v int, {TOMBSTONE_COLUMN} boolean",
            )
        )
        expected[key] = None if deleted else step
    expected = [(key, value) for key, value in expected.items() if value is not None]
    assert_same_rows(keyed_table.read(), expected)
    assert (
        len(keyed_table.folders()) == 5
        and count_rows_on_disk(warehouse.location, "latest") < 130
    )
    assert_same_rows(
        keyed_table.read_matching(spark.range(18).toDF("v"), "v"),
        [r for r in expected if r[1] >= 0],
    )
    keyed_table.compact()
    assert_same_rows(keyed_table.read(), expected)
    assert len(keyed_table.folders()) == 1


@pytest.mark.parametrize("n_versions", [0, 1, 2, 7, 8, 1000])
def test_finds_latest_version(warehouse, n_versions):
    for version in range(1, n_versions + 1):
        file = Path(warehouse.report("busy").path(version))
        file.parent.mkdir(parents=True, exist_ok=True)
        file.touch()
    assert warehouse.report("busy").version() == n_versions


@pytest.mark.parametrize(
    ("name", "partition_by", "rows"),
    [
        ("ad_spend", "date", [spend_row(f"03-0{n}") for n in (1, 2, 3)]),
        (
            "web_events",
            "to_date(timestamp)",
            [event_row("e", f"03-0{n} 23:00") for n in (1, 2, 3)],
        ),
    ],
)
def test_sql_date_filter_prunes_partitions(spark, warehouse, name, partition_by, rows):
    warehouse.table(name).replace(table(spark, name, rows), partition_by)
    for folder in warehouse.table(name).folders()[::2]:
        for file in Path(folder).glob("*.parquet"):
            file.write_text("made unreadable for the test")
    filtered_df = warehouse.sql(f"SELECT * FROM {name} WHERE date = '2026-03-02'")
    assert_same_rows(filtered_df.select(filtered_df.columns[:7]), rows[1:2])


def test_spark_and_duckdb_clients_read_current_rows_by_table_name(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "the team's warehouse"))
    for event_ts in ("03-01 10:00", "03-08 02:30"):
        warehouse.table("events").replace(
            table(spark, "web_events", [event_row("e", event_ts)]), "to_date(timestamp)"
        )
    warehouse.table("no_days").replace(table(spark, "ad_spend", []), "date")
    warehouse.table("latest").replace(
        create_local_df(spark, [(1, 0), (2, 0), (3, 0)], "k int, v int"), key=["k"]
    )
    changes_df = create_local_df(
        spark,
        [(1, 1, False), (2, 1, True)],
        f"k int, v int, {TOMBSTONE_COLUMN} boolean",
    )
    warehouse.table("latest").append(changes_df)
    write_client_scripts(warehouse)

    spark_client = open_as_client(spark, warehouse.location)
    with duckdb.connect() as duckdb_client:
        duckdb_client.execute(Path(warehouse.location, DUCKDB_SCRIPT).read_text())
        for name in warehouse.table_names():
            expected = warehouse.read(name).toArrow()
            for actual in (
                spark_client.table(name).toArrow(),
                duckdb_client.sql(f"FROM {name}").to_arrow_table(),
            ):
                assert (actual.schema.names, actual.schema.types) == (
                    expected.schema.names,
                    expected.schema.types,
                )
                assert_same_rows(actual, expected)
