"""Tests for raw line parsing. All malformed lines in this file are synthetic."""

from __future__ import annotations

import json
import random
from collections import Counter

import pytest

from channelbook.marts.plain_sql import CHANNEL_PERFORMANCE_DAILY
from channelbook.plans import queries
from channelbook.plans.staging import UnreadableLinesError, stage_lines
from channelbook.schemas import AD_SPEND, CRM_SALES, FEEDS, WEB_EVENTS
from channelbook.session import configured
from channelbook.sources.archives import read_archive
from channelbook.sources.drift import detect_schema_drift
from channelbook.sources.lines import accepted_rows, parse_lines
from channelbook.sources.queries import quarantine_summary
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    run_sql,
    table,
    write_dataset,
)
from tests.line_readers import parse_valid_rows

DEAL_HEADER = ",".join(CRM_SALES.columns)
EVENT = '"event_id": "e", "timestamp": "2026-03-08T02:30:00"'


def make_line_rows(records: list[tuple]) -> list[tuple]:
    return [(line_id, "export", *record) for line_id, record in enumerate(records)]


def damaged(line: str, alphabet: str, n: int) -> list[str]:
    """Return n fuzzed copies of the line, with characters randomly inserted, replaced or deleted."""
    rng = random.Random(9)
    lines = [line] * n
    for _ in range(2):
        positions = [rng.randrange(len(line) + 1) for _ in lines]
        lines = [
            text[:pos]
            + rng.choice(["", *alphabet])
            + text[pos + rng.choice([0, 0, 1, 3]) :]
            for text, pos in zip(lines, positions, strict=True)
        ]
    return lines


def assert_parsed_like_python(spark, feed, lines):
    parsed = parse_lines(table(spark, feed.line_table, lines).repartition(4), feed)
    expected = parse_valid_rows(feed, lines)
    assert 0 < len(expected) < len(lines)
    assert_same_rows(accepted_rows(parsed).drop("file_name"), expected, tolerance=0)


@pytest.mark.parametrize(
    ("feed", "load"),
    [
        (AD_SPEND, queries.load_ad_spend),
        (WEB_EVENTS, queries.load_web_events),
        (CRM_SALES, queries.load_crm_sales),
    ],
)
def test_every_sample_line_is_staged_or_quarantined(
    spark, sample_dir, warehouse, feed, load
):
    lines = collect_rows(run_sql(sample_dir, f"FROM {feed.line_table}"))
    valid_rows = parse_valid_rows(feed, lines)
    assert_same_rows(
        load(spark, sample_dir, warehouse.location), valid_rows, tolerance=0
    )
    staged_ids = {row[0] for row in valid_rows}
    rejected_rows = [
        (line[1], line[0], line[-1]) for line in lines if line[0] not in staged_ids
    ]
    assert_same_rows(
        warehouse.read(feed.quarantine).dropna().drop("reason"), rejected_rows
    )


def test_quarantine_summary_counts_rejected_lines_per_file(spark, sample_dir):
    expected = Counter()
    for feed in FEEDS:
        lines = collect_rows(run_sql(sample_dir, f"FROM {feed.line_table}"))
        expected.update(
            (feed.name, line[1]) for line in lines if not parse_valid_rows(feed, [line])
        )
    actual = (
        quarantine_summary(spark, sample_dir).groupBy("feed", "file_name").sum("lines")
    )
    assert_same_rows(actual, [(*file_key, n) for file_key, n in expected.items()])


def test_backfill_builds_mart_from_valid_lines(spark, sample_dir, tmp_path):
    feeds = {
        feed.name: [
            row[1:]
            for row in parse_valid_rows(
                feed, collect_rows(run_sql(sample_dir, f"FROM {feed.line_table}"))
            )
        ]
        for feed in FEEDS
    }
    mart = queries.backfill_from_raw_lines(spark, sample_dir)
    assert_matches_sql(mart, write_dataset(tmp_path, feeds), CHANNEL_PERFORMANCE_DAILY)


def test_csv_edge_cases_and_fuzzed_lines(spark, as_if_huge):
    valid_line = 'd1,-12,2026-03-08 02:30:00.25,10.50," a ""b"", 🌿 ",'
    days = ["2026-02-29", "0000-01-01", "0001-01-01"]
    times = ["00:00:00", "24:00:00", "23:59:60"]
    timestamps = [f"{day} {time}" for day in days for time in times]
    numbers = [
        str(2**63),
        str(-(2**63)),
        "007",
        "+1",
        "1.0",
        " 1",
        "1e3",
        "١",
        ".5",
        "5.",
        "NaN",
        '"5"',
        '""',
        "1\n",
    ]
    lines = [
        *[f"d,1,{timestamp},1,," for timestamp in timestamps],
        *[f"d,{number},,,," for number in numbers],
        *[f"d,,,{number},," for number in numbers],
        "d,,,,," + '"' + 'x"",' * 50_000 + '"',
        *damaged(valid_line, '",. -1x\\\n', 3000),
    ]
    headers = [
        DEAL_HEADER.replace("deal_id", '"deal_id"'),
        DEAL_HEADER.upper(),
        f"{DEAL_HEADER},deal_id",
        f'{DEAL_HEADER},"a,b"',
        f'"{DEAL_HEADER}',
    ]
    records = [(DEAL_HEADER, line) for line in lines]
    records += [
        (header, line) for header in headers for line in (valid_line, valid_line + ",x")
    ]
    assert_parsed_like_python(spark, CRM_SALES, make_line_rows(records))


def test_json_edge_cases_and_fuzzed_lines(spark, as_if_huge):
    values = (
        f'null 1 -0 1.0 1e2 01 {2**63} {-(2**63)} "1" "" true [] {{}} NaN "NaN"'.split()
    )
    valid_line = json.dumps(
        dict(
            revenue=1.5,
            event_id='é"\n',
            x={"user_id": [None]},
            timestamp="2026-03-08T02:30:00.5",
            user_id=7,
        )
    )
    lines = [
        *[
            f'{{{EVENT}, "{name}": {value}}}'
            for name in (*WEB_EVENTS.columns, "extra", "_seal", "error")
            for value in values
        ],
        *[
            f"{{{EVENT}}}{suffix}"
            for suffix in ("", " \t", " x", "{}", ",{}", "]", "]}", "// note")
        ],
        f'{{{EVENT}}}],"items":[{{{EVENT}}}',
        *[
            f'{{"user_id": {first_value}, {EVENT}, "user_id": 2}}'
            for first_value in ('"guest"', '{"a": 1}', "NaN")
        ],
        f'{{{EVENT}, "x": {{"a": 1, "a": 2}}, "USER_ID": "x", "user\\u005fid": 3}}',
        *[
            f"[{{{EVENT}}}]",
            "{" + EVENT.replace('"', "'") + "}",
            "",
            " ",
            "null",
            '""',
            "7",
        ],
        *damaged(valid_line, '{}[]",:\\ 1e.\t', 5000),
    ]
    assert_parsed_like_python(spark, WEB_EVENTS, make_line_rows(list(zip(lines))))


def test_parse_lines_reports_rejection_reasons(spark):
    reasons = {
        "d1,1,,2.5,a,b": None,
        "": "blank line",
        'd1,1,,2.5,"a,b': "broken quoting",
        "d1,1": "field count differs from header",
        DEAL_HEADER: "repeated header",
        "d1,1,,n/a,a,b": "malformed deal_value",
        ",1,,2.5,a,b": "missing deal_id",
    }
    lines = table(
        spark,
        "crm_sales_lines",
        make_line_rows([(DEAL_HEADER, line) for line in reasons]),
    )
    assert_same_rows(
        parse_lines(lines, CRM_SALES).select("line_id", "reason"),
        enumerate(reasons.values()),
    )


def test_strict_mode_fails_on_any_rejected_line_and_preserves_staging_table(
    spark, warehouse
):
    lines = make_line_rows(
        [(DEAL_HEADER, "d1,,,,,"), (DEAL_HEADER, "d2,,,,,"), (DEAL_HEADER, "d3")]
    )
    stage_lines(
        warehouse, CRM_SALES, table(spark, "crm_sales_lines", lines[:1]), strict=True
    )
    with pytest.raises(UnreadableLinesError, match="1 of 3"):
        stage_lines(
            warehouse, CRM_SALES, table(spark, "crm_sales_lines", lines), strict=True
        )
    assert [
        warehouse.read(name).count()
        for name in (CRM_SALES.staged, CRM_SALES.quarantine)
    ] == [1, 1]


def test_header_drift(spark):
    drift_by_header = {
        DEAL_HEADER: ("", "", False, True),
        f"x,{DEAL_HEADER},x,": ("", "x,x,", False, True),
        f"{DEAL_HEADER},deal_id": ("", "", False, False),
        "user_id,deal_id, close_date,Deal_Value,sales_rep,lead_source": (
            "close_date,deal_value",
            " close_date,Deal_Value",
            True,
            False,
        ),
    }
    lines = table(
        spark,
        "crm_sales_lines",
        make_line_rows([(header, "") for header in drift_by_header]),
    )
    actual = detect_schema_drift(lines, CRM_SALES).drop("feed", "file_name", "n_lines")
    assert_same_rows(
        actual, [(header, *drift) for header, drift in drift_by_header.items()]
    )


def test_read_archive_attaches_source_file_header_across_splits(
    spark, tmp_path, as_if_huge
):
    expected = []
    for header, n_lines in (("a,b", 3000), ("b,a", 5), ("only,a,header", 0)):
        lines = [f"{n},x" for n in range(n_lines)] + [header, ""] * bool(n_lines)
        (tmp_path / f"{n_lines}.csv").write_text(
            "\r\n".join([header, *lines, ""]), encoding="utf-8-sig"
        )
        expected += [(header, line) for line in lines]
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 4096}):
        archive = read_archive(spark, CRM_SALES, str(tmp_path))
    assert_same_rows(archive.select("header", "line"), expected)
    assert archive.select("line_id").distinct().count() == len(expected)
