"""Multiset operations: number duplicate rows and subtract one table from another.

Duplicates are counted, which combines them on the map side, and then exploded back into rows. Large groups
are split into chunks first, so no single task has to read or write an entire group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelbook.functions.columns import to_column
from channelbook.session import get_shuffle_partitions

COPY_NUMBER = "_copy"
_COPIES_PER_CHUNK = 10_000


def number_duplicates(df: DataFrame, implied: Sequence[str] = ()) -> DataFrame:
    """Add a `COPY_NUMBER` column that numbers identical rows, starting at 1.

    The ``implied`` columns are functionally dependent on the others (e.g. a value on its hash) and are not compared.
    """
    return _replicate_by_weight(df.withColumn("_weight", F.lit(1)), implied)


def subtract_rows(df: DataFrame, other: DataFrame) -> DataFrame:
    """Remove one matching row from ``df`` for each row of ``other``, like ``exceptAll``."""
    return _replicate_by_weight(
        df.withColumn("_weight", F.lit(1)).unionByName(
            other.withColumn("_weight", F.lit(-1))
        )
    ).drop(COPY_NUMBER)


def _replicate_by_weight(df: DataFrame, implied: Sequence[str] = ()) -> DataFrame:
    """Repeat each distinct row as many times as the sum of its ``_weight`` values."""
    columns = [to_column(name) for name in df.columns if name != "_weight"]
    group_columns = [
        to_column(name) for name in df.columns if name not in ("_weight", *implied)
    ]
    implied_aggs = [F.first(to_column(name)).alias(name) for name in implied]
    n_copies = F.col("_copies")
    chunk_start = F.col("_first")
    groups = df.groupBy(*group_columns).agg(
        F.sum("_weight").alias("_copies"), *implied_aggs
    )
    small_groups = groups.filter(n_copies.between(1, _COPIES_PER_CHUNK)).withColumn(
        "_first", F.lit(1)
    )
    chunks = (
        groups.filter(n_copies > _COPIES_PER_CHUNK)
        .withColumn(
            "_first",
            F.explode(F.sequence(F.lit(1), n_copies, F.lit(_COPIES_PER_CHUNK))),
        )
        .repartition(
            get_shuffle_partitions(df.sparkSession), *group_columns, chunk_start
        )
    )
    copy_numbers = F.sequence(
        chunk_start, F.least(chunk_start + (_COPIES_PER_CHUNK - 1), n_copies)
    )
    return small_groups.unionByName(chunks).select(
        *columns, F.explode(copy_numbers).alias(COPY_NUMBER)
    )
