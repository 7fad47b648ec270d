"""Equi-joins that handle skewed join keys."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from channelbook.functions.columns import to_column
from channelbook.functions.money import sum_or_zero
from channelbook.operators.sampling import ticket
from channelbook.operators.skew import measure_pair_grids, measure_skew
from channelbook.session import (
    BROADCAST_BYTES,
    materialize,
    get_setting,
    get_shuffle_partitions,
)

JoinType = Literal["inner", "left", "left_semi", "left_anti"]

_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 8


class CandidateSplit(NamedTuple):
    """A table split into ``candidates``, which may have a match, and ``others``, which definitely do not."""

    candidates: DataFrame
    others: DataFrame


def size_in_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates a flat table's size as a broadcast hash table."""
    lengths = [
        F.coalesce(F.octet_length(to_column(field.name)), F.lit(0))
        for field in df.schema
        if isinstance(field.dataType, StringType | BinaryType)
    ]
    return sum_or_zero(
        sum(lengths, F.lit(_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(df.columns)))
    )


def fits_broadcast(df: DataFrame, measured_bytes: int | None = None) -> bool:
    """Check whether ``df`` fits the broadcast threshold, computing its size unless ``measured_bytes`` is given."""
    if measured_bytes is None:
        measured_bytes = df.agg(size_in_bytes(df)).first()[0]
    return measured_bytes <= get_setting(df.sparkSession, BROADCAST_BYTES)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: JoinType,
    *,
    identity: Sequence[str] | None = None,
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Join a large fact table to a smaller lookup table with few rows per key.

    Broadcasts the lookup table if it fits the broadcast threshold; otherwise falls back to `salted_join`.
    """
    if fits_broadcast(lookup, lookup_bytes):
        return facts.join(F.broadcast(lookup), key, how)
    return salted_join(facts, lookup, key, how, identity=identity)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: JoinType = "inner",
    *,
    identity: Sequence[str] | None = None,
) -> DataFrame:
    """Run a shuffle join, salting each hot key of ``left`` (including null) to spread it across tasks.

    The salt comes from a hash of the unique ``identity`` columns, if given, or of the row's values and partition ID,
    which also spreads identical rows. Only right-side rows that match a hot key are replicated. Without hot keys,
    this is a regular join.
    """
    skew = measure_skew(left, key, identity)
    if not skew.hot_keys:
        return left.join(right, key, how)
    hashable_columns = [
        name
        for name, dtype in left.dtypes
        if not re.search(r"\b(map<|variant\b)", dtype)
    ]
    row_hash = (
        ticket(identity)
        if identity
        else F.xxhash64(ticket(hashable_columns), F.spark_partition_id())
    )
    salt_counts = F.broadcast(skew.as_table(left, key))
    left = null_safe_join(left, salt_counts, [key], "left").withColumn(
        "_slices", _assign_salt("_slices", row_hash)
    )
    right = null_safe_join(right, salt_counts, [key], "left").withColumn(
        "_slices", _explode_salts("_slices")
    )
    return left.join(right, [key, "_slices"], how).drop("_slices")


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_identity: Sequence[str],
    right_identity: Sequence[str],
) -> DataFrame:
    """Run an inner join, salting keys that produce too many row pairs for one task across a 2D grid."""
    grids = measure_pair_grids(left, right, key)
    if grids is None:
        return left.join(right, key)
    join_keys = [key, "_grid_rows", "_grid_columns"]

    def salt_and_repartition(
        df: DataFrame, identity: Sequence[str], salt_axis: str, replication_axis: str
    ) -> DataFrame:
        with_grid = df.join(F.broadcast(grids), key, "left")
        salted = with_grid.withColumn(
            salt_axis, _assign_salt(salt_axis, ticket(identity))
        )
        replicated = salted.withColumn(
            replication_axis, _explode_salts(replication_axis)
        )
        # Output size drives the cost. Repartition explicitly so Spark does not coalesce the small inputs into one task.
        return replicated.repartition(
            get_shuffle_partitions(df.sparkSession), *join_keys
        )

    row_axis, column_axis = join_keys[1:]
    left = salt_and_repartition(left, left_identity, row_axis, column_axis)
    right = salt_and_repartition(right, right_identity, column_axis, row_axis)
    return left.join(right, join_keys).drop(row_axis, column_axis)


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: JoinType
) -> DataFrame:
    """Join using null-safe equality, keeping the left side's key columns."""
    aliases = {name: f"_right_{name}" for name in key}
    condition = reduce(
        Column.__and__,
        [F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()],
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def prefilter_by_keys(history: DataFrame, recent: DataFrame, key: str) -> DataFrame:
    """Filter a large ``history`` table to the keys of a small ``recent`` table before any shuffle.

    If the recent keys are too large to broadcast, some false positives may remain, as in `split_by_keys`.
    """
    keys = recent.select(key)
    if fits_broadcast(keys):
        return history.join(F.broadcast(keys), key, "left_semi")
    return split_by_keys(history, keys, [key]).candidates


def split_by_keys(
    df: DataFrame, lookup: DataFrame, key: Sequence[str]
) -> CandidateSplit:
    """Split ``df``, without shuffling it, by whether each key may occur in ``lookup``. Matching is null-safe."""
    columns = list(map(to_column, key))
    # Equal values of different types hash differently.
    if df.select(columns).dtypes != lookup.select(columns).dtypes:
        return CandidateSplit(df, df.limit(0))
    return split_by_hashes(
        df, F.xxhash64(*columns), lookup.select(F.xxhash64(*columns))
    )


def split_by_hashes(
    df: DataFrame, row_hash: Column, hashes: DataFrame
) -> CandidateSplit:
    """Split ``df`` by whether each 64-bit ``row_hash`` may occur in the single-column table ``hashes``.

    The hashes are packed into bitmasks that always fit the broadcast threshold. As with a Bloom filter, there are no
    false negatives. The false positive rate grows by about 1% per million hashes at the default threshold.
    """
    n_masks = max(
        1,
        get_setting(df.sparkSession, BROADCAST_BYTES)
        // (_ROW_OVERHEAD_BYTES + 2 * _FIELD_BYTES),
    )

    def to_slot(value: Column) -> Column:
        return F.shiftrightunsigned(value, 6) % n_masks

    def to_bitmask(value: Column) -> Column:
        return F.call_function(
            "shiftleft", F.lit(1).cast("long"), value.bitwiseAND(63).cast("int")
        )

    lookup_hash = F.col("_hash")
    masks = (
        hashes.toDF("_hash")
        .groupBy(to_slot(lookup_hash).alias("_slot"))
        .agg(F.bit_or(to_bitmask(lookup_hash)).alias("_mask"))
    )
    joined = df.join(
        F.broadcast(materialize(masks)), to_slot(row_hash) == F.col("_slot"), "left"
    )
    may_match = F.coalesce("_mask", F.lit(0)).bitwiseAND(to_bitmask(row_hash)) != 0
    return CandidateSplit(
        *(
            joined.filter(condition).drop("_slot", "_mask")
            for condition in (may_match, ~may_match)
        )
    )


def _assign_salt(salt_count_column: str, row_hash: Column) -> Column:
    return F.pmod(row_hash, F.coalesce(salt_count_column, F.lit(1))).cast("int")


def _explode_salts(salt_count_column: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.coalesce(salt_count_column, F.lit(1)) - 1))
