"""Test helpers for building small tables and comparing results regardless of row order."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from datetime import date, datetime
from importlib import import_module
from pathlib import Path
from typing import Any
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from channelbook.catalog import Query
from channelbook.schemas import DATASET_TABLES
from channelbook.session import (
    BROADCAST_BYTES,
    MIN_SLICE_ROWS,
    configured,
    create_local_df,
)
from channelbook.sources.files import Document

Rows = Iterable[Sequence[Any]]

# Forces small tables through the large-scale code paths: broadcasts are disabled and hot keys are split. Also
# disables ANSI mode and sets a time zone with a daylight saving time transition within the test data's date range.
LARGE_SCALE_CONF = {
    BROADCAST_BYTES: -1,
    MIN_SLICE_ROWS: 5,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.ansi.enabled": False,
    "spark.sql.session.timeZone": "America/New_York",
}


def day(text: str) -> date:
    """Parse a string like ``03-01`` as a date in 2026."""
    return date.fromisoformat(f"2026-{text}")


def at(text: str) -> datetime:
    """Parse a string like ``03-01 09:30`` as a timestamp in 2026."""
    return datetime.fromisoformat(f"2026-{text}")


def spend_row(
    date_str,
    campaign="GO-1",
    spend=10.0,
    channel="google_ads",
    impressions=100,
    clicks=1.0,
    name=None,
) -> tuple:
    return (day(date_str), channel, campaign, name, spend, impressions, clicks)


def event_row(
    event_id,
    timestamp,
    user=1,
    kind="page_view",
    channel="google_ads",
    campaign=None,
    revenue=None,
) -> tuple:
    return (event_id, at(timestamp), user, kind, channel, campaign, revenue)


def deal_row(
    deal_id, user=1, closed=None, value=100.0, rep="rep1", source="inbound"
) -> tuple:
    return (deal_id, user, closed and at(closed), value, rep, source)


def table(spark: SparkSession, name: str, rows: Rows) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of the dataset table ``name``."""
    return create_local_df(spark, rows, DATASET_TABLES[name])


def write_table(path: Path, name: str, rows: Rows) -> None:
    schema = to_arrow_schema(DATASET_TABLES[name])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_dataset(data_dir: Path, tables: Mapping[str, Rows]) -> str:
    """Write a dataset directory and return its path. Tables missing from ``tables`` are written empty."""
    for name in DATASET_TABLES:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def get_reference_sql(query: Query) -> str | None:
    """Return the query's reference SQL, or None if it has none."""
    module = query.__module__.replace(".queries", ".plain_sql")
    return getattr(import_module(module), query.__name__.upper(), None)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run DuckDB SQL over the tables in a dataset directory."""
    with duckdb.connect() as connection:
        for name in DATASET_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table | Rows) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(
            zip(*(column.to_pylist() for column in result.columns), strict=True)
        )
    return [tuple(row) for row in result]


def assert_same_rows(
    actual: DataFrame | Rows,
    expected: DataFrame | pa.Table | Rows,
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match, including duplicates, ignoring order and comparing floats within ``tolerance``."""
    actual_rows, expected_rows = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        rows_match = all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    actual_cols, expected_cols = (
        [(field.name, field.type) for field in side.schema]
        for side in (actual, expected)
    )
    assert actual_cols == expected_cols, f"got {actual_cols}, expected {expected_cols}"
    assert_same_rows(collect_rows(actual), expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text, as printed by ``explain``."""
    return df._jdf.queryExecution().executedPlan().toString()


def plan_metrics(df: DataFrame, metric_name: str) -> list[int]:
    """Run the query and return the value of ``metric_name`` for each physical operator that reports it."""
    with configured(df.sparkSession, {"spark.sql.adaptive.enabled": False}):
        execution = df.select("*")._jdf.queryExecution()
        execution.toRdd().count()
    values, operators = [], [execution.executedPlan()]
    while operators:
        operator = operators.pop()
        if operator.metrics().contains(metric_name):
            values.append(operator.metrics().apply(metric_name).value())
        operators += map(operator.children().apply, range(operator.children().size()))
    return values


@contextmanager
def shuffles_of_writes(path_part: str) -> Iterator[list[int]]:
    """Record the number of shuffled rows for each Parquet write whose path contains ``path_part``."""
    original_write = DataFrameWriter.parquet
    shuffle_counts = []

    def record_write(writer: DataFrameWriter, path: str, **options: Any) -> None:
        if path_part in path:
            shuffle_counts.append(
                sum(plan_metrics(writer._df, "shuffleRecordsWritten"))
            )
        original_write(writer, path, **options)

    with mock.patch.object(DataFrameWriter, "parquet", record_write):
        yield shuffle_counts


@contextmanager
def recorded_scans(spark: SparkSession) -> Iterator[list[str]]:
    """Record the table name for every warehouse or dataset scan in a checkpoint, collect, count or Parquet write."""
    scanned_tables, df_cls = [], type(spark.range(0))

    def wrap_action(action: Callable[..., Any]) -> Callable[..., Any]:
        def wrapper(
            instance: DataFrame | DataFrameWriter, *args: Any, **kwargs: Any
        ) -> Any:
            df = instance._df if isinstance(instance, DataFrameWriter) else instance
            leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
            for leaf in map(leaves.apply, range(leaves.size())):
                if leaf.nodeName() == "LogicalRelation":
                    path = leaf.relation().location().rootPaths().head().toString()
                    scanned_tables.append(
                        re.search(r"(\w+)(/data/_write=|\.parquet$)", path)[1]
                    )
            return action(instance, *args, **kwargs)

        return wrapper

    with ExitStack() as patches:
        for cls, name in [
            (df_cls, "checkpoint"),
            (df_cls, "collect"),
            (df_cls, "count"),
            (DataFrameWriter, "parquet"),
        ]:
            patches.enter_context(
                mock.patch.object(cls, name, wrap_action(getattr(cls, name)))
            )
        yield scanned_tables


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        repr(round(value, 5) + 0.0 if isinstance(value, float) else value)
        for value in row
    ]


def _is_close(a: Any, b: Any, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


class Crash(BaseException):
    """Simulates a killed process. Extends BaseException so that ``except Exception`` handlers do not catch it."""


@contextmanager
def failing_commits(
    should_fail: Callable[[str], bool],
    error: type[BaseException] = Crash,
    just_after: bool = False,
) -> Iterator[None]:
    """Inject a failure just before the selected tables commit a write, or after the commit if ``just_after`` is set."""
    original_save = Document.save

    def save_or_fail(document: Document, *args: Any, **kwargs: Any) -> None:
        table_match = re.search(r"/tables/(\w+)/", document.path(1))
        if table_match and should_fail(table_match[1]):
            if just_after:
                original_save(document, *args, **kwargs)
            raise error("simulated outage")
        original_save(document, *args, **kwargs)

    with mock.patch.object(Document, "save", save_or_fail):
        yield


def count_rows_on_disk(location: str, table_name: str) -> int:
    """Count the rows in all of a table's Parquet files, including superseded and uncommitted ones."""
    return sum(
        pq.read_metadata(file).num_rows
        for file in Path(location, "tables", table_name).rglob("*.parquet")
    )
