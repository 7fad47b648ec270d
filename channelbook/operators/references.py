"""Referential integrity operators for foreign keys with no matching parent row.

An orphan is a row for which SQL's ``key NOT IN (parent keys)`` is true. Under three-valued logic, a single
null parent key hides every orphan, so run a separate completeness check on the parent key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelbook.functions.columns import to_column
from channelbook.operators.dedup import distinct_keys
from channelbook.operators.joins import lookup_join, size_in_bytes


def orphan_rows(
    child: DataFrame,
    column: str,
    parent: DataFrame,
    parent_column: str,
    *,
    allow_null: bool = True,
    identity: Sequence[str] | None = None,
) -> DataFrame:
    """Return the child rows whose foreign key has no matching parent, preserving duplicates.

    A null key is an orphan only if ``allow_null`` is false and the parent is empty.
    """
    candidates = child.filter(F.isnotnull(column)) if allow_null else child
    joined, is_orphan = _join_parent_keys(
        candidates, column, parent, parent_column, allow_null, identity
    )
    return joined.filter(is_orphan).select(*map(to_column, child.columns))


def null_orphan_refs(
    child: DataFrame,
    column: str,
    parent: DataFrame,
    parent_column: str,
    *,
    identity: Sequence[str] | None = None,
) -> DataFrame:
    """Return all child rows, setting foreign keys with no matching parent to null."""
    joined, is_orphan = _join_parent_keys(
        child, column, parent, parent_column, True, identity
    )
    return joined.withColumn(column, F.when(~is_orphan, F.col(column))).select(
        *map(to_column, child.columns)
    )


def _join_parent_keys(
    child: DataFrame,
    column: str,
    parent: DataFrame,
    parent_column: str,
    allow_null: bool,
    identity: Sequence[str] | None,
) -> tuple[DataFrame, Column]:
    """Return the child joined to the parent keys, and a predicate that identifies orphan rows."""
    parent_keys = (
        distinct_keys(parent, parent_column)
        .toDF(column)
        .withColumn("_found", F.lit(True))
    )
    n_keys, n_non_null, n_bytes = parent_keys.agg(
        F.count("*"), F.count(column), size_in_bytes(parent_keys)
    ).first()
    if n_non_null < n_keys:
        return child, F.lit(False)
    if n_keys == 0:
        return child, F.isnotnull(column) if allow_null else F.lit(True)
    joined = lookup_join(
        child, parent_keys, column, "left", identity=identity, lookup_bytes=n_bytes
    )
    return joined, F.isnotnull(column) & F.isnull("_found")
