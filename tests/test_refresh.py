"""Tests for the outputs and failure handling of the full refresh and report pipelines."""

from __future__ import annotations

import gzip
import json
import logging

import pytest

from channelbook.dataset import Dataset
from channelbook.marts import plain_sql
from channelbook.plans.refresh import (
    AUDIT_TABLE,
    RefreshOptions,
    Transform,
    run_full_refresh,
    run_transform,
)
from channelbook.plans.report import run_report
from channelbook.plans.staging import land_raw_files
from channelbook.plans.steps import RUN_LOG, RunOptions, Step, run_steps
from channelbook.quality.checks import ValueRange
from channelbook.quality.plain_sql import QUALITY_BEFORE_AFTER
from channelbook.quality.suites import blocking_suite
from channelbook.quality.summary import BLOCKING_REPORT, QualityGateError
from channelbook.schemas import MARTS, WEB_EVENTS
from channelbook.sources.exports import read_feed
from channelbook.sources.plain_sql import CSV_SINK
from tests.helpers import (
    Crash,
    assert_matches_sql,
    assert_same_rows,
    deal_row,
    event_row,
    failing_commits,
    recorded_scans,
    count_rows_on_disk,
    shuffles_of_writes,
    spend_row,
    table,
    write_dataset,
)

NO_RETRY_DELAY = RunOptions(retry_delay_seconds=0)

EXPECTED_TABLES = {
    "stg_ad_spend": CSV_SINK,
    "stg_web_events": "FROM web_events",
    "stg_crm_sales": "FROM crm_sales",
    "int_ad_spend": plain_sql.CLEAN_AD_SPEND,
    "int_web_events": plain_sql.CLEAN_WEB_EVENTS,
    "int_crm_sales": plain_sql.CLEAN_CRM_SALES,
    "mart_channel_performance_daily": plain_sql.CHANNEL_PERFORMANCE_DAILY,
    "mart_funnel_conversion": plain_sql.FUNNEL_CONVERSION,
    "mart_customer_acquisition_cost": plain_sql.CUSTOMER_ACQUISITION_COST,
    "spend_vs_revenue": plain_sql.SPEND_VS_REVENUE,
    "overall_roas": plain_sql.OVERALL_ROAS,
    "funnel_ranking": plain_sql.FUNNEL_RANKING,
    "cac_ranking": plain_sql.CAC_RANKING,
    "quality_before_after": QUALITY_BEFORE_AFTER,
}


def logged_steps(warehouse) -> list[tuple]:
    return [
        (entry["step"], entry["status"], entry["attempts"])
        for entry in warehouse.report(RUN_LOG).load()["steps"]
    ]


def test_refresh_resumes_with_correct_results_after_mid_write_crash(
    spark, awkward_dir, warehouse, tmp_path
):
    raw_dir = str(tmp_path / "raw")
    land_raw_files(spark, Dataset(spark, awkward_dir).feeds(), raw_dir)
    with failing_commits(lambda name: name == "int_web_events"), pytest.raises(Crash):
        run_full_refresh(warehouse, raw_dir)
    assert warehouse.table_names() == [
        "int_ad_spend",
        "stg_ad_spend",
        "stg_crm_sales",
        "stg_web_events",
    ]

    records = run_full_refresh(warehouse, raw_dir)
    assert [record.status for record in records] == ["skipped"] * 3 + ["succeeded"] * (
        len(records) - 3
    )
    run_report(warehouse)
    for name, expected_sql in EXPECTED_TABLES.items():
        assert_matches_sql(warehouse.read(name), awkward_dir, expected_sql)

    run_report(warehouse, paid=["podcast_ads"])
    assert [row.channel for row in warehouse.read("overall_roas").collect()] == [
        "podcast_ads"
    ]


def test_landing_overwrites_feeds_with_row_limited_gzip_files(
    spark, empty_dir, tmp_path
):
    event = table(spark, "web_events", [event_row("e", "03-01 10:00")])
    events = event.selectExpr("*", "explode(sequence(0, 100000)) AS copy").drop("copy")
    for df in (event, events):
        land_raw_files(
            spark, Dataset(spark, empty_dir).feeds() | {"web_events": df}, str(tmp_path)
        )
    lines_per_file = [
        gzip.decompress(file.read_bytes()).splitlines()
        for file in tmp_path.glob("web_events.jsonl/part-*")
    ]
    assert sorted(map(len, lines_per_file)) == [1, 100_000]
    assert list(json.loads(lines_per_file[0][0])) == WEB_EVENTS.columns
    loaded = read_feed(spark, WEB_EVENTS, str(tmp_path))
    assert loaded.groupBy(WEB_EVENTS.columns).count().collect() == [
        (*event.first(), 100_001)
    ]


def test_restart_does_not_reload_gzipped_feeds(spark, awkward_dir, warehouse, tmp_path):
    raw_dir = tmp_path / "raw"
    land_raw_files(spark, Dataset(spark, awkward_dir).feeds(), str(raw_dir))
    assert {file.suffix for file in raw_dir.glob("*/part-*")} == {".gz"}
    for step in ("clean_ad_spend", "clean_web_events"):
        run_full_refresh(warehouse, str(raw_dir), RefreshOptions(stop_after=step))
    for name in ("stg_web_events", "int_ad_spend", "int_web_events"):
        assert_matches_sql(warehouse.read(name), awkward_dir, EXPECTED_TABLES[name])
        assert (
            count_rows_on_disk(warehouse.location, name) == warehouse.read(name).count()
        )


def test_failed_quality_gate_is_not_retried_and_leaves_marts_unchanged(
    spark, awkward_dir, warehouse
):
    feeds = Dataset(spark, awkward_dir).feeds()
    run_transform(warehouse, feeds=feeds)
    published_folders = [warehouse.table(name).folders() for name in MARTS]

    feeds["web_events"] = table(spark, "web_events", [event_row(None, "03-01 12:00")])
    with pytest.raises(QualityGateError):
        run_transform(warehouse, feeds=feeds)
    assert logged_steps(warehouse)[-1] == ("quality_gate", "blocked", 1)
    assert warehouse.report(BLOCKING_REPORT).load()["fatal_failures"] == 1
    assert [warehouse.table(name).folders() for name in MARTS] == published_folders
    assert_matches_sql(
        warehouse.read("mart_funnel_conversion"),
        awkward_dir,
        plain_sql.FUNNEL_CONVERSION,
    )


def test_custom_blocking_check_is_enforced(spark, awkward_dir, warehouse):
    options = RefreshOptions(
        blocking=[
            *blocking_suite(),
            ValueRange("int_crm_sales", "deal_value", min_value=0),
        ]
    )
    with pytest.raises(QualityGateError, match="1 blocking"):
        run_transform(warehouse, options, Dataset(spark, awkward_dir).feeds())


def test_cleaning_shuffles_only_duplicate_events(spark, empty_dir, warehouse):
    events = [event_row(f"e{n % 2000}", "03-01 10:00", n) for n in range(2020)]
    feeds = Dataset(spark, empty_dir).feeds() | {
        "web_events": table(spark, "web_events", events)
    }
    with shuffles_of_writes("/int_web_events/") as shuffle_row_counts:
        run_transform(warehouse, RefreshOptions(stop_after="clean_web_events"), feeds)
    assert sorted(
        row.user_id for row in warehouse.read("int_web_events").collect()
    ) == list(range(2000))
    assert max(shuffle_row_counts) <= 40


def test_audit_metrics_require_no_extra_scans(spark, warehouse, tmp_path, caplog):
    caplog.set_level(logging.INFO, "channelbook")
    events = [
        event_row("tagged", "03-01 10:00", campaign="GO-1"),
        event_row("orphan", "03-02 10:00", campaign="GO-9"),
        ("undated", None, None, None, "google_ads", None, None),
        event_row("unpaid", "03-01 10:00", channel="direct"),
        event_row("no channel", "03-01 10:00", channel=None),
    ]
    spend = [
        spend_row("03-01"),
        spend_row("03-01", "X-1", channel=None),
        spend_row("03-01", "D-1", -1.0, "direct"),
    ]
    rows_by_table = {
        "ad_spend": spend * 2,
        "web_events": events * 2,
        "crm_sales": [deal_row("d1", None)] * 2,
    }
    feeds = Dataset(spark, write_dataset(tmp_path, rows_by_table)).feeds()
    with recorded_scans(spark) as scanned_tables:
        run_transform(warehouse, feeds=feeds)

    audit = warehouse.read(AUDIT_TABLE)
    expected_audit_rows = [
        ("int_ad_spend", 6, 2, 4),
        ("int_web_events", 10, 5, 5),
        ("int_crm_sales", 2, 1, 1),
    ]
    assert_same_rows(audit.dropna(), expected_audit_rows)
    assert "2 events on paid channels have no campaign" in caplog.messages
    Transform(warehouse, feeds=feeds).audit()
    assert_same_rows(warehouse.read(AUDIT_TABLE), audit)
    expected_scans = {
        "ad_spend": 2,
        "web_events": 4,
        "crm_sales": 2,
        "int_ad_spend": 5,
        "int_web_events": 4,
    }
    assert {
        name: scanned_tables.count(name) for name in expected_scans
    } == expected_scans


def flaky_step(n_failures: int) -> Step:
    pending_errors = [OSError("simulated outage")] * n_failures

    def action() -> None:
        if pending_errors:
            raise pending_errors.pop()

    return Step("flaky", action)


def test_failed_step_is_retried_twice(warehouse):
    last_step = Step("last", lambda: None)
    run_steps(warehouse, [flaky_step(2), last_step], NO_RETRY_DELAY)
    assert logged_steps(warehouse) == [
        ("flaky", "succeeded", 3),
        ("last", "succeeded", 1),
    ]

    with pytest.raises(OSError):
        run_steps(warehouse, [flaky_step(3), last_step], NO_RETRY_DELAY)
    assert logged_steps(warehouse) == [("flaky", "failed", 3)]
    assert (
        warehouse.report(RUN_LOG).load()["steps"][0]["error"]
        == "OSError: simulated outage"
    )


@pytest.mark.parametrize(
    ("stop_after", "inputs", "is_table_changed", "status"),
    [
        ("load", "same", False, "skipped"),
        ("load", "other", False, "succeeded"),
        ("load", "same", True, "succeeded"),
        (None, "same", False, "succeeded"),
    ],
)
def test_step_is_skipped_only_on_resume_with_unchanged_inputs_and_outputs(
    spark, warehouse, stop_after, inputs, is_table_changed, status
):
    load_step = Step(
        "load", lambda: warehouse.table("numbers").replace(spark.range(1)), ["numbers"]
    )
    steps = [load_step, Step("last", lambda: None)]
    run_steps(warehouse, steps, RunOptions(stop_after=stop_after), "same")
    if is_table_changed:
        load_step.action()
    assert [
        record.status for record in run_steps(warehouse, steps, NO_RETRY_DELAY, inputs)
    ] == [status, "succeeded"]
