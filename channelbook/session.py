"""Session configuration, the shared scratch directory and helpers for running Spark actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

# Session settings that select an execution strategy. They never affect results.
BROADCAST_BYTES = "spark.channelbook.broadcastBytes"
MIN_SLICE_ROWS = "spark.channelbook.minSliceRows"
_DEFAULTS = {BROADCAST_BYTES: 64 << 20, MIN_SLICE_ROWS: 50_000}


def get_setting(spark: SparkSession, key: str) -> int:
    """Return a library setting from the session config, or its default if unset."""
    return int(spark.conf.get(key, str(_DEFAULTS[key])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def build_session(
    master: str | None = None, config: Mapping[str, Any] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. The tuning does not affect results."""
    builder = SparkSession.builder.appName("channelbook").config(
        map={
            "spark.ui.enabled": False,
            "spark.sql.adaptive.enabled": True,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": True,
            "spark.cleaner.referenceTracking.cleanCheckpoints": True,
            # Streaming and iterative jobs reuse more plans than the default codegen cache holds.
            "spark.sql.codegen.cache.maxEntries": 5000,
            # Recording a Python call site for every column makes plans several times slower to build.
            "spark.python.sql.dataFrameDebugging.enabled": False,
            **(config or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def configured(spark: SparkSession, config: Mapping[str, Any]) -> Iterator[None]:
    """Override session settings inside a ``with`` block and restore the previous values on exit."""
    previous_config = {key: spark.conf.get(key, None) for key in config}
    try:
        for key, value in config.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_config.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="channelbook-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so the result survives executor loss."""
    get_shared_dir(df.sparkSession)
    # toDF assigns new expression IDs; without them, joining the result back to its source can fail.
    return df.toDF(*df.columns).checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the actions in a ``with`` block. Lost blocks are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of parameters or model outputs, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an independent Spark action per item concurrently, so small jobs use the slots that large ones leave idle.

    Waits for all actions to finish before raising the first error.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
