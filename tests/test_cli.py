"""Test the CLI on small hand-written input files. All records, including the malformed ones, are synthetic."""

from __future__ import annotations

import json

import pytest

from channelbook.catalog import all_queries
from channelbook.cli import EXIT_BLOCKED, main
from channelbook.schemas import ACQUISITION_MART, WEB_EVENTS
from tests.helpers import deal_row, collect_rows, write_table


def purchase_line(event_id: str | None) -> str:
    values = [
        event_id,
        "2026-03-01T10:00:00",
        1,
        "purchase",
        "google_ads",
        "GO-1",
        90.0,
    ]
    return json.dumps(dict(zip(WEB_EVENTS.columns, values, strict=True))) + "\n"


@pytest.fixture
def raw_dir(tmp_path):
    files = {
        "ad_spend.csv": "date,channel,campaign_id,campaign_name,spend,impressions,clicks\n"
        "2026-03-01,google_ads,GO-1,spring,1200.0,100,10.0\n",
        "crm_sales.csv": "deal_id,user_id,close_date,deal_value,sales_rep,lead_source\n"
        "d1,1,2026-03-01 10:00:00,90.0,rep1,inbound\n",
        "web_events.jsonl": purchase_line("e1") * 2,
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    return tmp_path


def test_refresh_then_report_sql_and_erase(raw_dir, warehouse, capsys):
    warehouse_args = ["--warehouse", warehouse.location]
    assert main(["refresh", "--raw-dir", str(raw_dir), *warehouse_args]) == 0
    main(["report", *warehouse_args])
    assert "$1,200.00" in capsys.readouterr().out
    main(["sql", *warehouse_args, "SELECT roas FROM mart_channel_performance_daily"])
    assert "0.075" in capsys.readouterr().out
    write_table(raw_dir / "requests.parquet", "crm_sales", [deal_row("d1", user=1)])
    assert (
        main(["erase", *warehouse_args, "--users", str(raw_dir / "requests.parquet")])
        == 0
    )
    assert collect_rows(warehouse.read(ACQUISITION_MART)) == [
        ("google_ads", 1200.0, 0, 0.0, None)
    ]


def test_quality_gate_failure_returns_blocked_exit_code(raw_dir, warehouse):
    (raw_dir / "web_events.jsonl").write_text(purchase_line(None))
    assert (
        main(["stage", "--raw-dir", str(raw_dir), "--warehouse", warehouse.location])
        == 0
    )
    assert main(["transform", "--warehouse", warehouse.location]) == EXIT_BLOCKED
    assert not warehouse.table(ACQUISITION_MART).exists()


def test_backfill_quarantines_malformed_lines(raw_dir, warehouse):
    (raw_dir / "web_events.jsonl").write_text(
        "upstream timed out\n" + purchase_line("e1")
    )
    assert (
        main(["backfill", "--raw-dir", str(raw_dir), "--warehouse", warehouse.location])
        == 0
    )
    assert collect_rows(warehouse.read(ACQUISITION_MART)) == [
        ("google_ads", 1200.0, 1, 90.0, 1200.0)
    ]
    assert collect_rows(warehouse.read(WEB_EVENTS.quarantine).select("line")) == [
        ("upstream timed out",)
    ]


def test_queries_are_listed_and_run_by_name(spark, awkward_dir, tmp_path, capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )
    main(
        [
            "query",
            "table_row_counts",
            "--data-dir",
            awkward_dir,
            "--output",
            str(tmp_path / "counts"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "counts")).count() == 6


def test_query_accepts_cli_parameters_and_rejects_unknown_names(
    spark, awkward_dir, capsys
):
    command = ["query", "check_freshness", "--data-dir", awkward_dir]
    main([*command, "--set", "as_of=2026-03-02"])
    assert "2026-03-01" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="first_day, as_of"):
        main([*command, "--set", "today=2026-03-02"])
