"""Reference line parsers built on the Python standard library, used to verify the Spark parsing expressions."""

from __future__ import annotations

import csv
import json
import re
from collections.abc import Iterable
from datetime import date, datetime

from channelbook.schemas import Feed

csv.field_size_limit(1 << 30)


def parse_valid_rows(feed: Feed, lines: Iterable[tuple]) -> list[tuple]:
    """Parse raw lines and return the line id and typed values of each valid record."""
    rows = []
    for line_id, _, *text in lines:
        try:
            record = (
                _parse_csv_record if feed.file_format == "csv" else _parse_json_record
            )(feed, *text)
        except ValueError:
            continue
        if all(record[name] is not None for name in feed.required):
            rows.append((line_id, *record.values()))
    return rows


def _require(condition: object) -> None:
    if not condition:
        raise ValueError


def _fields(record: str) -> list[str]:
    _require(re.fullmatch(r'(("([^"]|"")*"|[^",\r\n]*),)+', record + ","))
    return next(csv.reader([record])) or [""]


def _parse_csv_record(feed: Feed, header: str, line: str) -> dict:
    names = _fields(header)
    values = dict(zip(names, _fields(line), strict=True))
    _require(all(names.count(name) == 1 for name in feed.columns))
    dtypes = {field.name: field.dataType.simpleString() for field in feed.schema}
    return {
        name: _parse_value(values[name], dtype, " ") if values[name] else None
        for name, dtype in dtypes.items()
    }


def _parse_json_record(feed: Feed, line: str) -> dict:
    payload = json.loads(line, parse_constant=lambda _: _require(False))
    _require(isinstance(payload, dict))
    record = dict.fromkeys(feed.columns)
    for field in feed.schema:
        value = payload.get(field.name)
        dtype = field.dataType.simpleString()
        if value is not None:
            _require(
                type(value)
                in {"bigint": [int], "double": [int, float]}.get(dtype, [str])
            )
            record[field.name] = (
                float(value)
                if dtype == "double"
                else _parse_value(str(value), dtype, "T")
            )
    return record


def _parse_value(text: str, dtype: str, separator: str):
    digit_mask = re.sub("[0-9]", "9", text)
    if dtype == "date":
        _require(digit_mask == "9999-99-99")
        return date.fromisoformat(text)
    if dtype == "timestamp_ntz":
        _require(
            re.fullmatch(rf"9999-99-99{separator}99:99:99(\.9{{1,6}})?", digit_mask)
        )
        return datetime.fromisoformat(text)
    if dtype == "bigint":
        _require(re.fullmatch("-?9+", digit_mask) and -(2**63) <= int(text) < 2**63)
        return int(text)
    if dtype == "double":
        _require(re.fullmatch(r"-?9+(\.9+)?", digit_mask))
        return float(text)
    return text
