"""Named Parquet tables with atomic commits.

Overwriting a Parquet folder in place loses rows if the job fails midway, and the job cannot read the table that it
replaces. Instead, every write goes to a new folder and becomes visible only once a small snapshot file references it.
Nothing is ever deleted, so readers of an earlier version are unaffected. A table supports one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from channelbook.functions.columns import to_column
from channelbook.operators.dedup import keep_last
from channelbook.operators.joins import prefilter_by_keys
from channelbook.operators.stacking import union_all
from channelbook.session import run_concurrently, create_local_df, new_scratch_path
from channelbook.sources.files import Document, create_text, exists, list_names

# These two columns are encoded in folder names. Write IDs sort chronologically.
WRITE_ID_COLUMN = "_write"
_PARTITION_COLUMN = "_partition"
# In a keyed table, marks a row as a tombstone that deletes its key.
TOMBSTONE_COLUMN = "_removed"
# Opaque IDs make up most of a table's size, and Spark's default codec compresses them poorly.
COMPRESSION = "zstd"

_DEFAULT_PARTITION = "all"
# This many appended folders in a tier are compacted into one folder of the next, which limits write amplification.
_FOLDERS_PER_TIER = 8


@dataclass(frozen=True)
class TableLayout:
    """The partitioning and key configuration of a table.

    ``partition_by`` is a low-cardinality SQL expression, such as a date. Partitioned writes are rebalanced, which gives
    a small partition one file and spreads a large one over many tasks. With only a few partitions that shuffle is
    not worth its cost and can be disabled.

    A table with a ``key`` is merge-on-read: an appended row supersedes the earlier row with the same key,
    so an update writes only the changed rows. The key must determine the partition.
    """

    partition_by: str | None = None
    rebalance: bool = True
    key: Sequence[str] = ()

    def partition(self) -> Column:
        if self.partition_by is None:
            return F.lit(_DEFAULT_PARTITION)
        return F.expr(
            f"coalesce(nullif(cast({self.partition_by} AS string), ''), 'none')"
        )


@dataclass
class _TableSnapshot:
    """Metadata for one table version: each partition's folders and, for a streaming sink, the last batch ID.

    A version that belongs to a multi-table ``release`` becomes visible only once that release is marked as complete.
    """

    layout: TableLayout
    schema: dict = field(default_factory=dict)
    folders: dict[str, list[str]] = field(default_factory=dict)
    batch_id: int | None = None
    n_rows: int | None = None
    release: str | None = None


@dataclass(frozen=True)
class PendingWrite:
    """Data files that have been written but not yet committed to their table."""

    pointers: Document
    pointer: _TableSnapshot
    follows_version: int

    def commit(self, release_id: str | None = None) -> None:
        self.pointers.save(
            asdict(self.pointer) | {"release": release_id}, after=self.follows_version
        )


class StoredTable:
    """A warehouse table. Partitions are identified by their value as a string, such as ``2026-03-01``."""

    def __init__(
        self, spark: SparkSession, name: str, folder: str, releases_folder: str
    ):
        self.spark = spark
        self.name = name
        self._folder = folder
        self._releases = releases_folder
        self._pointers = Document(spark, f"{folder}/versions")

    def version(self) -> int:
        """Return the current version, which increases with every commit, or 0 if the table does not exist."""
        return self._current(self._pointers.version())[0]

    def exists(self) -> bool:
        return self.version() > 0

    def layout(self) -> TableLayout:
        return self._pointer().layout

    def schema(self) -> StructType:
        return StructType.fromJson(self._pointer().schema)

    def partitions(self) -> list[str]:
        return sorted(self._pointer().folders)

    def folders(self) -> list[str]:
        """Return the Parquet folders of the current version."""
        by_partition = self._pointer().folders
        return [
            f"{self._folder}/{folder}"
            for name in sorted(by_partition)
            for folder in by_partition[name]
        ]

    def unused_folders(self) -> list[str]:
        """List folders left by old versions and failed writes, for a retention policy to delete while no job runs."""
        referenced = {
            folder for folders in self._pointer().folders.values() for folder in folders
        }
        referenced_parents = {folder.rpartition("/")[0] for folder in referenced}
        candidates = []
        for write_folder in (
            f"data/{name}" for name in list_names(self.spark, f"{self._folder}/data")
        ):
            candidates += (
                self._partition_folders(write_folder).values()
                if write_folder in referenced_parents
                else [write_folder]
            )
        return sorted(
            f"{self._folder}/{folder}"
            for folder in candidates
            if folder not in referenced
        )

    def count(self) -> int:
        """Return the row count. After a `replace` it comes from metadata, without a scan."""
        n_rows = self._pointer().n_rows
        return self.read().count() if n_rows is None else n_rows

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to ``partitions``. Later writes do not affect the result."""
        snapshot = self._pointer()
        return _resolve_current_rows(snapshot, self._scan(snapshot, partitions)).drop(
            _PARTITION_COLUMN
        )

    def read_dated(self) -> DataFrame:
        """Like `read`, but expose a daily partition value as ``date`` so that filters on it prune partitions."""
        snapshot = self._pointer()
        df = _resolve_current_rows(snapshot, self._scan(snapshot, None))
        partition_by = snapshot.layout.partition_by or ""
        date_type = dict(df.dtypes).get("date")
        is_daily = (
            partition_by.startswith("to_date(")
            if date_type is None
            else partition_by == "date" and date_type == "date"
        )
        return (
            df.withColumn("date", F.col(_PARTITION_COLUMN).try_cast("date"))
            if is_daily
            else df
        ).drop(_PARTITION_COLUMN)

    def read_matching(
        self,
        lookup_keys: DataFrame,
        column: str,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the rows whose ``column`` value is in ``lookup_keys``. For a small key set, no other rows are shuffled."""
        snapshot = self._pointer()
        stored = self._scan(snapshot, partitions)
        key = snapshot.layout.key
        row_versions = prefilter_by_keys(stored, lookup_keys, column)
        if key and column not in key:
            row_versions = prefilter_by_keys(stored, row_versions, key[0])
        df = _resolve_current_rows(snapshot, row_versions).drop(_PARTITION_COLUMN)
        return df.join(
            lookup_keys.select(column).distinct(), column, "left_semi"
        ).select(df.columns)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partitions that the rows of ``df`` belong to: at most one per calendar period."""
        return sorted(
            row[0] for row in df.select(self.layout().partition()).distinct().collect()
        )

    def replace(
        self,
        df: DataFrame,
        partition_by: str | None = None,
        rebalance: bool = True,
        key: Sequence[str] = (),
    ) -> None:
        """Replace all rows, the schema and the `TableLayout`."""
        self.prepare_replacement(df, TableLayout(partition_by, rebalance, key)).commit()

    def prepare_replacement(
        self, df: DataFrame, layout: TableLayout | None = None
    ) -> PendingWrite:
        """Stage the files for a `replace`. The caller must commit them."""
        observation = Observation()
        pending = self._write(
            df,
            _TableSnapshot(layout or TableLayout()),
            self._pointers.version(),
            counted=observation,
        )
        pending.pointer.n_rows = observation.get["n_rows"]
        return pending

    def open_for_stream(
        self,
        schema_or_df: StructType | DataFrame,
        partition_by: str | None = None,
        key: Sequence[str] = (),
    ) -> None:
        """Create the table from a schema or initial rows, unless an earlier run of the stream already created it.

        A table written by a batch job is rejected, since the stream would duplicate its records.
        """
        snapshot = _TableSnapshot(TableLayout(partition_by, key=key), batch_id=-1)
        if self.exists():
            self._last_batch()
        elif isinstance(schema_or_df, StructType):
            snapshot.schema = schema_or_df.toNullable().jsonValue()
            PendingWrite(self._pointers, snapshot, self._pointers.version()).commit()
        else:
            self._write(schema_or_df, snapshot, self._pointers.version()).commit()

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append rows to the existing data. In a keyed table, rows flagged in `TOMBSTONE_COLUMN` delete their key."""
        self.replace_partitions(df, [], batch_id)

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[str], batch_id: int | None = None
    ) -> None:
        """Atomically drop ``partitions`` and append ``df``. This is a no-op if ``batch_id`` is already committed."""
        if batch_id is not None and batch_id <= self._last_batch():
            return
        pending = self.prepare_change(df, partitions)
        if batch_id is not None:
            pending.pointer.batch_id = batch_id
        pending.commit()

    def prepare_change(
        self,
        df: DataFrame,
        partitions: Collection[str] = (),
        kept: DataFrame | None = None,
    ) -> PendingWrite:
        """Stage the files for a `replace_partitions`, after compacting the small folders left by earlier writes.

        ``kept`` holds the rows to retain from those partitions. They are already partitioned and are not shuffled.
        """
        self._merge_full_tiers()
        version = self._pointers.version()
        snapshot = self._pointer(version)
        new_columns = dict(df.dtypes)
        schema = StructType.fromJson(snapshot.schema)
        for column in schema:
            if new_columns.pop(column.name, None) != column.dataType.simpleString():
                raise ValueError(
                    f"rows for {self.name} need the column {column.simpleString()}"
                )
        for partition in partitions:
            snapshot.folders.pop(partition, None)
        snapshot.n_rows = None
        return self._write(
            df.select(*map(to_column, [*schema.names, *new_columns])),
            snapshot,
            version,
            tier=0,
            kept=kept,
        )

    def compact(self) -> None:
        """Compact the partitions that appends have fragmented across multiple folders. The data is unchanged."""
        version = self._pointers.version()
        snapshot = self._pointer(version)
        if fragmented := [
            name for name, folders in snapshot.folders.items() if len(folders) > 1
        ]:
            snapshot.folders = {
                name: folders
                for name, folders in snapshot.folders.items()
                if len(folders) == 1
            }
            self._write(self.read(fragmented), snapshot, version).commit()

    def _merge_full_tiers(self) -> None:
        while True:
            version = self._pointers.version()
            snapshot = self._pointer(version)
            tiers = {
                name: _find_tier_to_compact(folders)
                for name, folders in snapshot.folders.items()
            }
            min_tier = min(set(tiers.values()) - {None}, default=None)
            if min_tier is None:
                return
            to_compact = [
                snapshot.folders[name]
                for name, tier in tiers.items()
                if tier == min_tier
            ]
            df = self._scan_folders(
                snapshot,
                [
                    folders.pop()
                    for folders in to_compact
                    for _ in range(_FOLDERS_PER_TIER)
                ],
            )
            latest = (
                keep_last(df, snapshot.layout.key, [WRITE_ID_COLUMN])
                if snapshot.layout.key
                else df.drop(TOMBSTONE_COLUMN)
            )
            self._write(
                latest.drop(WRITE_ID_COLUMN, _PARTITION_COLUMN).hint("rebalance"),
                snapshot,
                version,
                tier=min_tier + 1,
            ).commit()

    def _current(self, max_version: int) -> tuple[int, _TableSnapshot | None]:
        for version in range(max_version, 0, -1):
            metadata = self._pointers.load(version)
            if metadata["release"] is None or exists(
                self.spark, f"{self._releases}/{metadata['release']}"
            ):
                return version, _TableSnapshot(
                    **metadata | {"layout": TableLayout(**metadata["layout"])}
                )
        return 0, None

    def _pointer(self, max_version: int | None = None) -> _TableSnapshot:
        _, snapshot = self._current(
            self._pointers.version() if max_version is None else max_version
        )
        if snapshot is None:
            raise FileNotFoundError(f"there is no table {self.name} in {self._folder}")
        return snapshot

    def _last_batch(self) -> int:
        batch_id = self._pointer().batch_id
        if batch_id is None:
            raise ValueError(
                f"{self.name} was written by a batch job; give the stream a warehouse of its own"
            )
        return batch_id

    def _scan(
        self, snapshot: _TableSnapshot, partitions: Collection[str] | None
    ) -> DataFrame:
        selected = (
            snapshot.folders.keys()
            if partitions is None
            else snapshot.folders.keys() & set(partitions)
        )
        return self._scan_folders(
            snapshot,
            [folder for name in sorted(selected) for folder in snapshot.folders[name]],
        )

    def _scan_folders(
        self, snapshot: _TableSnapshot, folders: Sequence[str]
    ) -> DataFrame:
        schema = StructType.fromJson(snapshot.schema)
        schema.add(TOMBSTONE_COLUMN, "boolean").add(WRITE_ID_COLUMN, "string").add(
            _PARTITION_COLUMN, "string"
        )
        if not folders:
            return create_local_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self._folder}/data"
        )
        return reader.parquet(*(f"{self._folder}/{folder}" for folder in folders))

    def _partition_folders(self, write_folder: str) -> dict[str, str]:
        prefix = f"{_PARTITION_COLUMN}="
        names = [
            name
            for name in list_names(self.spark, f"{self._folder}/{write_folder}")
            if name.startswith(prefix)
        ]
        return {
            unquote(name.removeprefix(prefix)): f"{write_folder}/{name}"
            for name in names
        }

    def _write(
        self,
        df: DataFrame,
        snapshot: _TableSnapshot,
        version: int,
        tier: int | None = None,
        counted: Observation | None = None,
        kept: DataFrame | None = None,
    ) -> PendingWrite:
        write_type = "whole" if tier is None else f"tier{tier}"
        folder = (
            f"data/{WRITE_ID_COLUMN}={version + 1:010d}-{write_type}-{uuid.uuid4().hex}"
        )
        layout = snapshot.layout
        snapshot.schema = df.drop(TOMBSTONE_COLUMN).schema.toNullable().jsonValue()
        if layout.partition_by:
            df = df.withColumn(_PARTITION_COLUMN, layout.partition())
            df = df.hint("rebalance", _PARTITION_COLUMN) if layout.rebalance else df
        if kept is not None:
            df = union_all(
                [
                    df,
                    (
                        kept.withColumn(_PARTITION_COLUMN, layout.partition())
                        if layout.partition_by
                        else kept
                    ),
                ]
            )
        writer = (
            df.observe(counted, F.count("*").alias("n_rows")) if counted else df
        ).write
        writer = writer.option("compression", COMPRESSION)
        writer.parquet(
            f"{self._folder}/{folder}",
            partitionBy=_PARTITION_COLUMN if layout.partition_by else None,
        )
        new_folders = (
            self._partition_folders(folder)
            if layout.partition_by
            else {_DEFAULT_PARTITION: folder}
        )
        for partition, new_folder in new_folders.items():
            snapshot.folders.setdefault(partition, []).append(new_folder)
        return PendingWrite(self._pointers, snapshot, version)


def _resolve_current_rows(snapshot: _TableSnapshot, df: DataFrame) -> DataFrame:
    if snapshot.layout.key:
        if any(len(folders) > 1 for folders in snapshot.folders.values()):
            df = keep_last(
                df, [*snapshot.layout.key, _PARTITION_COLUMN], [WRITE_ID_COLUMN]
            )
        df = df.filter(~F.col(TOMBSTONE_COLUMN).eqNullSafe(True))
    return df.drop(WRITE_ID_COLUMN, TOMBSTONE_COLUMN)


def _find_tier_to_compact(folders: Sequence[str]) -> int | None:
    """Return the tier of a partition's latest folders if it has enough folders to compact, otherwise None."""
    latest_folders = folders[-_FOLDERS_PER_TIER:]
    tiers = [
        int(match[1])
        for folder in latest_folders
        if (match := re.match(r"[^-]*-tier(\d+)", folder))
    ]
    return tiers[0] if tiers and tiers.count(tiers[0]) == _FOLDERS_PER_TIER else None


class Warehouse:
    """A folder on shared storage that holds named tables and JSON reports.

    If ``location`` is omitted, it defaults to a new, empty path in the cluster's shared scratch folder.
    """

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = str(location or new_scratch_path(spark, "warehouse")).rstrip(
            "/"
        )
        self._releases = f"{self.location}/releases"

    def table(self, name: str) -> StoredTable:
        return StoredTable(
            self.spark, name, self._folder("tables", name), self._releases
        )

    def report(self, name: str) -> Document:
        return Document(self.spark, self._folder("reports", name))

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def read_together(self, names: Sequence[str]) -> list[DataFrame]:
        """Read a consistent snapshot across the tables, even while another job is committing to them."""
        tables = [self.table(name) for name in names]
        while True:
            versions = [table.version() for table in tables]
            dfs = [table.read() for table in tables]
            if versions == [table.version() for table in tables]:
                return dfs

    def replace_tables(
        self,
        tables: Mapping[str, DataFrame],
        layouts: Mapping[str, TableLayout] | None = None,
    ) -> None:
        """Replace multiple tables atomically. If the job fails, none of them is replaced."""
        self.change_together(
            partial(self.table(name).prepare_replacement, df, (layouts or {}).get(name))
            for name, df in tables.items()
        )

    def change_together(
        self, prepare_fns: Iterable[Callable[[], PendingWrite]]
    ) -> None:
        """Stage writes to different tables concurrently, then commit them atomically."""
        release_id = uuid.uuid4().hex
        for pending in run_concurrently(
            self.spark, lambda prepare: prepare(), prepare_fns
        ):
            pending.commit(release_id)
        create_text(self.spark, f"{self._releases}/{release_id}", "")

    def table_names(self) -> list[str]:
        names = list_names(self.spark, f"{self.location}/tables")
        return sorted(
            name for name in names if name.isidentifier() and self.table(name).exists()
        )

    def sql(self, query: str) -> DataFrame:
        """Run a SQL query, registering each stored table it references as a temp view of `StoredTable.read_dated`."""
        names = [name for name in self.table_names() if name.lower() in query.lower()]
        for name in names:
            self.table(name).read_dated().createOrReplaceTempView(name)
        return self.spark.sql(query)

    def _folder(self, kind: str, name: str) -> str:
        if not name.isidentifier():
            raise ValueError(f"{name!r} is not a plain name")
        return f"{self.location}/{kind}/{name}"
