"""Change detection and upserts for incremental batches against a much larger table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelbook.operators.dedup import keep_last
from channelbook.operators.joins import prefilter_by_keys, null_safe_join
from channelbook.operators.stacking import union_all


def filter_new_rows(batch: DataFrame, history: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``batch`` whose key is not in ``history``. Keys must be unique within the batch.

    Only the key column of ``history`` is read, and it is not shuffled if the batch is small.
    """
    existing_keys = prefilter_by_keys(history.select(key), batch, key).distinct()
    return batch.join(existing_keys, key, "left_anti").select(batch.columns)


def select_newer_versions(
    target: DataFrame,
    updates: DataFrame,
    key: Sequence[str],
    version_columns: Sequence[str],
) -> DataFrame:
    """Return the latest update per key if it is newer than the target row, flagging inserts with ``is_new``.

    A target row without a version is superseded by any update. Updates are compared by version rather than
    arrival order, so replayed or stale updates have no effect.
    """
    dtypes = dict(updates.dtypes)
    version_exprs = [
        (
            F.col(name)
            if name in target.columns
            else F.lit(None).cast(dtypes[name]).alias(name)
        )
        for name in version_columns
    ]
    target_versions = target.select(*key, F.struct(*version_exprs).alias("_stored"))
    joined = null_safe_join(
        keep_last(updates, key, version_columns), target_versions, key, "left"
    )
    is_new = F.isnull("_stored")
    return joined.filter(
        is_new | (F.struct(*version_columns) > F.col("_stored"))
    ).select(*updates.columns, is_new.alias("is_new"))


def apply_upserts(
    target: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return ``target`` with ``changes`` upserted by key: matching rows are replaced and new rows are inserted."""
    return union_all(
        [null_safe_join(target, changes.select(*key), key, "left_anti"), changes]
    )
