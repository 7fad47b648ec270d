"""Deduplicate rows by key.

Every variant removes duplicates on the map side, through partial aggregation or Spark's window group limit, so each
task shuffles one row per key regardless of the number of duplicates. Null keys form one group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelbook.functions.columns import to_column
from channelbook.operators.joins import split_by_hashes
from channelbook.session import materialize


def dedup_by_key(
    df: DataFrame, key: Sequence[str], *, screen: bool = False, reused: bool = False
) -> DataFrame:
    """Keep the first row per key, ordered by the non-key columns ascending with nulls last.

    Rows with the same key may conflict, so the row is chosen by value rather than by input order.

    With ``screen``, a first pass over the key hashes finds potential duplicates, and only those rows are sorted and
    shuffled. The result is the same. This scans ``df`` three times, which is worthwhile for a large stored table.
    Also set ``reused`` to materialize the deduplicated candidates, so each later action scans ``df`` only once.
    """
    order = [to_column(name).asc_nulls_last() for name in _other_columns(df, key)]
    if not order:
        return df.distinct()
    if screen:
        key_hash = F.xxhash64(*map(to_column, key))
        duplicate_hashes = (
            df.groupBy(key_hash.alias("hash"))
            .count()
            .filter(F.col("count") > 1)
            .select("hash")
        )
        candidates, unique_rows = split_by_hashes(df, key_hash, duplicate_hashes)
        deduplicated = dedup_by_key(candidates, key)
        return unique_rows.unionByName(
            materialize(deduplicated) if reused else deduplicated
        )
    rank = F.row_number().over(Window.partitionBy(*map(to_column, key)).orderBy(order))
    return df.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def keep_first(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the row with the smallest ``order`` values for each key. Nulls sort first."""
    return _select_one_per_key(df, key, F.min, _ranking_columns(order, df, key))


def keep_last(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the row with the largest ``order`` values for each key. Nulls sort first."""
    return _select_one_per_key(df, key, F.max, _ranking_columns(order, df, key))


def distinct_keys(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct values of a column, including null."""
    return df.select(to_column(column)).distinct()


def _other_columns(df: DataFrame, excluded: Sequence[str]) -> list[str]:
    return [name for name in df.columns if name not in excluded]


def _ranking_columns(
    order: Sequence[str], df: DataFrame, key: Sequence[str]
) -> list[Column]:
    return [to_column(name) for name in (*order, *_other_columns(df, [*key, *order]))]


def _select_one_per_key(
    df: DataFrame,
    key: Sequence[str],
    agg_func: Callable[[Column], Column],
    ranking: Sequence[Column],
) -> DataFrame:
    if not ranking:
        return df.distinct()
    aggregated = df.groupBy(*map(to_column, key)).agg(
        agg_func(F.struct(*ranking)).alias("_row")
    )
    row = F.col("_row")
    return aggregated.select(
        *[
            to_column(name) if name in key else row[name].alias(name)
            for name in df.columns
        ]
    )
