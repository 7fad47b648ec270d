"""Union multiple tables, or their row counts, into a single DataFrame."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def stack_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, adding a leading ``table_name`` column that identifies each row's source."""
    return union_all(
        table.select(F.lit(name).alias("table_name"), "*")
        for name, table in tables.items()
    )


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``n_rows`` for each table, so a single action counts them all."""
    return stack_tables(
        {
            name: table.agg(F.count("*").alias("n_rows"))
            for name, table in tables.items()
        }
    )
