"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from channelbook.llm.ragged import CHUNK_BYTES, chunk_slices
from channelbook.operators.joins import JoinType, lookup_join, size_in_bytes
from channelbook.session import materialize

ROW = "row"


def pack_rows(docs: DataFrame, **temp_columns: Column) -> DataFrame:
    """Add temporary columns, nesting the input columns in one struct to avoid name collisions."""
    return docs.select(
        F.struct("*").alias(ROW),
        *(value.alias(name) for name, value in temp_columns.items()),
    )


def unpack_rows(packed: DataFrame, results: dict[str, Column]) -> DataFrame:
    """Restore the input columns and add the results, replacing any column of the same name."""
    # Compute the results first, or an input column could shadow a temporary column that they reference.
    computed = packed.select(
        ROW, *(value.alias(f"_{n}") for n, value in enumerate(results.values()))
    )
    columns = {
        name.lower(): F.col(ROW)[name].alias(name)
        for name in packed.schema[ROW].dataType.names
    }
    columns |= {
        name.lower(): F.col(f"_{n}").alias(name) for n, name in enumerate(results)
    }
    return computed.select(*columns.values())


def with_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields as columns."""
    packed = pack_rows(docs, result=struct)
    return unpack_rows(
        packed,
        {
            name: F.col("result")[name]
            for name in packed.schema["result"].dataType.names
        },
    )


def map_texts(
    function: Callable[[pa.Array], pa.Array],
    return_type: str,
    texts: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply a vectorized function to a text column in chunks of bounded size."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in chunk_slices(batch, chunk_bytes):
                yield function(batch[chunk])

    # Mark the UDF nondeterministic, or Spark would evaluate it again for any filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()(texts)


def fingerprint(value: Column) -> Column:
    """Return a 128-bit hash of a string or binary column for use as a join key."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def null_safe_key(value: Column) -> Column:
    """Build a join key under which nulls match each other."""
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit("null"))


def join_by_size(
    df: DataFrame, lookup: DataFrame, key: str, how: JoinType = "inner"
) -> DataFrame:
    """Join a narrow lookup table to a wide DataFrame, choosing the join strategy by size.

    The lookup table is materialized and measured. If it fits the broadcast limit, it is broadcast to avoid shuffling
    the wide rows. Otherwise both sides are shuffled, with hot keys salted.
    """
    lookup = materialize(lookup)
    size = size_in_bytes(lookup)
    for field in lookup.schema:
        if isinstance(field.dataType, ArrayType):
            element_type = field.dataType.elementType
            element_bytes = (
                16 + 8 * len(element_type)
                if isinstance(element_type, StructType)
                else 8
            )
            size += element_bytes * F.coalesce(
                F.sum(F.array_size(field.name)), F.lit(0)
            )
    return lookup_join(df, lookup, key, how, lookup_bytes=lookup.agg(size).first()[0])


def combine_key_counts(
    keys: np.ndarray, weights: np.ndarray | None = None
) -> np.ndarray:
    """Pre-aggregate a batch for `filter_duplicate_keys`: a key's first row gets its count (capped at 2), the rest 0."""
    codes, _ = pd.factorize(keys)
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    counts = np.zeros(len(keys), np.int8)
    counts[is_first] = np.minimum(np.bincount(codes, weights), 2)
    return counts


def filter_duplicate_keys(df: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` occurs more than once, given partial counts (``votes``) from `combine_key_counts`.

    A row with a zero count is already a known duplicate, so the single shuffle moves only one row per key and batch,
    however many rows share the key.
    """
    counted = df.where(F.col("votes") > 0).withColumn(
        "votes", F.sum("votes").over(Window.partitionBy("key"))
    )
    return (
        counted.where(F.col("votes") > 1)
        .unionByName(df.where(F.col("votes") == 0))
        .drop("votes")
    )
