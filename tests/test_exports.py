"""Tests for CSV and JSON Lines writers and strict readers. All malformed files are synthetic."""

from __future__ import annotations

import csv
import itertools
import json
from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from channelbook.operators.conform import MissingColumnError
from channelbook.plans.refresh import RefreshOptions, run_full_refresh
from channelbook.schemas import AD_SPEND, CRM_SALES, WEB_EVENTS
from channelbook.sources.exports import read_csv, read_jsonl, write_csv, write_jsonl
from tests.helpers import assert_same_rows, at, deal_row, event_row, table

JOB_FAILURE = (PySparkException, Py4JJavaError)
HEADER = ",".join(CRM_SALES.columns)

# All strings of length 1-3 built from characters prone to quoting and escaping bugs.
TEXTS = [
    "".join(chars)
    for length in (1, 2, 3)
    for chars in itertools.product('a",\\\n\r #\t🌿', repeat=length)
]


def test_csv_round_trip_is_lossless(spark, tmp_path, as_if_huge):
    texts = [*TEXTS, "x" * 100_000, "null"]
    rows = [
        (text, 2**63 - 1, at("03-08 02:30:00.000001"), 12345678.91, None, text)
        for text in texts
    ]
    write_csv(table(spark, "crm_sales", rows), str(tmp_path))
    assert_same_rows(
        read_csv(spark, str(tmp_path), CRM_SALES.schema), rows, tolerance=0
    )

    records = []
    for file in tmp_path.glob("*.csv"):
        with file.open(encoding="utf-8", newline="") as lines:
            header, *data_rows = csv.reader(lines, strict=True)
        assert header == CRM_SALES.columns
        records += data_rows
    assert sorted((record[0], *record[4:]) for record in records) == sorted(
        (text, "", text) for text in texts
    )


def test_jsonl_round_trip_is_lossless(spark, tmp_path, as_if_huge):
    rows = [
        event_row(text, "03-08 02:30:00.000001", -(2**63), text, None, "", 0.1)
        for text in TEXTS
    ]
    rows.append(("old", datetime(1500, 1, 1), *[None] * 5))
    write_jsonl(table(spark, "web_events", rows), str(tmp_path))
    assert_same_rows(
        read_jsonl(spark, str(tmp_path), WEB_EVENTS.schema), rows, tolerance=0
    )


def test_write_jsonl_keeps_null_fields_and_converts_nan_to_null(spark, tmp_path):
    write_jsonl(
        table(
            spark, "web_events", [("e", at("03-01 10:00"), *[None] * 4, float("nan"))]
        ),
        str(tmp_path),
    )
    (line,) = [
        line
        for file in tmp_path.glob("*.json")
        for line in file.read_text().splitlines()
    ]
    non_null_fields = {"event_id": "e", "timestamp": "2026-03-01T10:00:00.000000"}
    assert json.loads(line) == dict.fromkeys(WEB_EVENTS.columns) | non_null_fields


@pytest.mark.parametrize(
    ("write", "read"), [(write_csv, read_csv), (write_jsonl, read_jsonl)]
)
def test_export_overwrites_previous_export_but_not_unrelated_files(
    spark, tmp_path, write, read
):
    for deal_id in ("old", "new"):
        write(table(spark, "crm_sales", [deal_row(deal_id)]), str(tmp_path))
    assert_same_rows(read(spark, str(tmp_path), CRM_SALES.schema), [deal_row("new")])

    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write(table(spark, "crm_sales", []), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_read_csv_resolves_columns_by_name(spark, tmp_path):
    file = tmp_path / "deals.csv"
    file.write_text(
        f"note,{','.join(reversed(CRM_SALES.columns))}\r\nx,inbound,rep1,100,,1.0,d1\r\n"
    )
    assert_same_rows(read_csv(spark, str(file), CRM_SALES.schema), [deal_row("d1")])


@pytest.mark.parametrize(
    ("text", "error"),
    [
        ("deal_id,user_id\nd1,1\n", MissingColumnError),
        (f"{HEADER}\nd1,1,,n/a,a,b\n", JOB_FAILURE),
        (f"{HEADER}\nd1,1,2026-01-32 00:00:00,1,a,b\n", JOB_FAILURE),
        (f"{HEADER}\nd1,1\n", JOB_FAILURE),
    ],
)
def test_read_csv_fails_on_malformed_file(spark, tmp_path, text, error):
    (tmp_path / "deals.csv").write_text(text)
    with pytest.raises(error):
        read_csv(spark, str(tmp_path), CRM_SALES.schema).collect()


def test_read_csv_fails_on_inconsistent_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{HEADER}\nd1,1,,1,rep1,inbound\n")
    (tmp_path / "b.csv").write_text(
        "deal_id,user_id,close_date,deal_value,lead_source,sales_rep\nd2,1,,1,web,rep1\n"
    )
    with pytest.raises(ValueError, match="different headers"):
        read_csv(spark, str(tmp_path), CRM_SALES.schema).collect()


@pytest.mark.parametrize(
    "change",
    [{"timestamp": 1767225600}, {"user_id": "guest"}, {"revenue": float("nan")}],
)
def test_read_jsonl_fails_on_invalid_value(spark, tmp_path, change):
    (tmp_path / "events.jsonl").write_text(
        json.dumps(dict.fromkeys(WEB_EVENTS.columns) | change)
    )
    with pytest.raises(JOB_FAILURE):
        read_jsonl(spark, str(tmp_path), WEB_EVENTS.schema).collect()


def test_read_jsonl_reports_missing_column_only_if_absent_from_all_records(
    spark, tmp_path
):
    file = tmp_path / "events.jsonl"
    lines = [json.dumps({name: None}) for name in WEB_EVENTS.columns]
    file.write_text("\n".join(lines))
    assert read_jsonl(spark, str(file), WEB_EVENTS.schema).count() == 7
    file.write_text("\n".join(lines[:-1]))
    with pytest.raises(MissingColumnError, match="revenue"):
        read_jsonl(spark, str(file), WEB_EVENTS.schema)


def event_line(**overrides) -> str:
    required_fields = {"event_id": "e", "timestamp": "2026-03-01T10:00:00"}
    return json.dumps(dict.fromkeys(WEB_EVENTS.columns) | required_fields | overrides)


@pytest.mark.parametrize(
    "damage",
    [
        {"event": event_line() + event_line(event_id="f")},
        {"event": event_line() + " oops"},
        {"event": event_line(timestamp=2026)},
        {"event": event_line(timestamp="2026-03-01T23:30:00-05:00")},
        {"event": event_line(user_id="7")},
        {"event": event_line(revenue=7.5).replace("7.5", "1e999")},
        *({"date": text} for text in ("2026", "2026-03", "2026-03-01 junk")),
        *({"spend": text} for text in ("12d", "Infinity", "NaN", "1e999", '"12')),
    ],
    ids=str,
)
def test_malformed_value_fails_refresh_without_writing_tables(
    warehouse, tmp_path, damage
):
    values = {
        "event": event_line(),
        "date": "2026-03-01",
        "spend": "1.234567891E7",
    } | damage
    spend_line = "{date},a,A-1,,{spend},1,1".format(**values)
    (tmp_path / "ad_spend.csv").write_text(
        f"{','.join(AD_SPEND.columns)}\n{spend_line}\n"
    )
    (tmp_path / "crm_sales.csv").write_text(HEADER)
    (tmp_path / "web_events.jsonl").write_text(f"{event_line()}\n\n{values['event']}\n")
    with pytest.raises(JOB_FAILURE, match="USER_RAISED_EXCEPTION"):
        run_full_refresh(warehouse, str(tmp_path), RefreshOptions(retries=0))
    assert warehouse.table_names() == []
