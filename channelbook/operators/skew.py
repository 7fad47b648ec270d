"""Detect data skew: hot keys with more rows than a single task should process."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from channelbook.operators.sampling import ticket, within_share
from channelbook.session import (
    MIN_SLICE_ROWS,
    create_local_df,
    get_setting,
    get_shuffle_partitions,
)

# Keep slices smaller than a shuffle partition, so two slices assigned to the same task add little skew.
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 100


@dataclass(frozen=True)
class SkewProfile:
    """The target number of rows per slice and the number of slices for each hot key."""

    slice_rows: int
    hot_keys: dict[Any, int]

    def as_table(self, df: DataFrame, key: str) -> DataFrame:
        """Return a DataFrame of the hot keys, typed like ``df[key]``, with their slice counts in ``_slices``."""
        schema = StructType(
            [
                StructField(key, df.schema[key].dataType),
                StructField("_slices", IntegerType()),
            ]
        )
        return create_local_df(df.sparkSession, self.hot_keys.items(), schema)


def slice_sample(
    df: DataFrame, identity: Sequence[str] | None, slice_rows: int
) -> DataFrame:
    """Sample a fixed expected number of rows per ``slice_rows`` input rows.

    If unique ``identity`` columns are given, rows are sampled by their hash. Spark can push that filter through an
    upstream deduplication and down to the scan.
    """
    fraction = _sample_fraction(slice_rows)
    return (
        df.filter(within_share(ticket(identity), fraction))
        if identity
        else df.sample(fraction, seed=0)
    )


def measure_skew(
    df: DataFrame, key: str, identity: Sequence[str] | None = None
) -> SkewProfile:
    """Estimate which values of ``key`` have more rows than fit in a slice. The estimate only affects partitioning.

    A slice is at least a fixed fraction of the table, so the number of hot keys is bounded by the number
    of shuffle partitions rather than by data volume.
    """
    spark = df.sparkSession
    min_rows = get_setting(spark, MIN_SLICE_ROWS)
    max_slices = _SLICES_PER_PARTITION * get_shuffle_partitions(spark)
    top_counts = (
        slice_sample(df, identity, min_rows)
        .rollup(key)
        .agg(
            F.grouping(key).alias("_is_total"),
            (F.count("*") / _sample_fraction(min_rows)).alias("_rows"),
        )
        .filter(F.col("_rows") > min_rows)
        .orderBy(F.desc("_is_total"), F.desc("_rows"))
        .take(max_slices + 1)
    )
    if not top_counts:
        return SkewProfile(min_rows, {})
    total, *key_counts = top_counts
    slice_rows = max(min_rows, math.ceil(total["_rows"] / max_slices))
    slice_counts = {
        row[key]: math.ceil(row["_rows"] / slice_rows) for row in key_counts
    }
    return SkewProfile(
        slice_rows, {value: n for value, n in slice_counts.items() if n > 1}
    )


def measure_pair_grids(left: DataFrame, right: DataFrame, key: str) -> DataFrame | None:
    """Size a salting grid (``_grid_rows``, ``_grid_columns``) for each key whose join output exceeds a slice.

    Cells are as square as possible to minimize row replication. As in `measure_skew`, the number of keys is bounded.
    """
    spark = left.sparkSession
    max_slices = _SLICES_PER_PARTITION * get_shuffle_partitions(spark)
    left_counts = left.groupBy(key).agg(F.count("*").alias("_left"))
    counts = left_counts.join(right.groupBy(key).agg(F.count("*").alias("_right")), key)
    pair_count = F.sum(F.col("_left").cast("double") * F.col("_right")).alias("_pairs")
    top_counts = (
        counts.rollup(key)
        .agg(
            F.grouping(key).alias("_is_total"),
            F.max("_left"),
            F.max("_right"),
            pair_count,
        )
        .filter(F.col("_pairs") > get_setting(spark, MIN_SLICE_ROWS))
        .orderBy(F.desc("_is_total"), F.desc("_pairs"))
        .take(max_slices + 1)
    )
    grids = []
    for value, _, n_left, n_right, n_pairs in top_counts[1:]:
        n_cells = math.ceil(
            n_pairs
            / max(
                get_setting(spark, MIN_SLICE_ROWS), top_counts[0]["_pairs"] / max_slices
            )
        )
        grid_rows = min(n_cells, math.ceil(math.sqrt(n_cells * n_left / n_right)))
        if n_cells > 1:
            grids.append((value, grid_rows, math.ceil(n_cells / grid_rows)))
    schema = (
        StructType([left.schema[key]])
        .add("_grid_rows", IntegerType())
        .add("_grid_columns", IntegerType())
    )
    return create_local_df(spark, grids, schema) if grids else None


def _sample_fraction(slice_rows: int) -> float:
    return min(1.0, _SAMPLES_PER_SLICE / slice_rows)
