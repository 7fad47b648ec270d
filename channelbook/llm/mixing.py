"""Mix corpus sources to target weights using Poisson resampling."""

from __future__ import annotations

import math
import sys
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelbook.functions.columns import to_column
from channelbook.llm.frames import (
    ROW,
    join_by_size,
    fingerprint,
    null_safe_key,
    pack_rows,
    unpack_rows,
)
from channelbook.llm.ragged import run_starts
from channelbook.operators.copies import COPY_NUMBER, number_duplicates
from channelbook.session import create_local_df, materialize, get_shuffle_partitions

# The tail probability beyond this many standard deviations is below the resolution of a 53-bit uniform draw.
_MAX_STD_DEVIATIONS = 10


def tempered_weights(
    docs: DataFrame, exponent: float, *, source: str = "source"
) -> DataFrame:
    """Weight each source by its row count raised to ``exponent``: 1 preserves the mix and 0 makes it uniform."""
    return docs.groupBy(to_column(source).alias("source")).agg(
        F.pow(F.count("*"), exponent).alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | DataFrame,
    *,
    epochs: float = 1.0,
    size: Column | str | None = None,
    seed: int = 0,
    source: str = "source",
    id_column: str = "doc_id",
) -> DataFrame:
    """Upsample or downsample each source to its target weight and return the documents in random order.

    ``weights`` holds relative weights, as a mapping or a DataFrame of ``source`` and ``weight``. Sources are measured
    by row count, or by the sum of ``size`` if given, and the expected output size is ``epochs`` times the input size.
    This determines each source's ``repetition_rate``. Each document's copy count is drawn, using its hash, from a
    Poisson distribution with that mean, and ``copy`` is the zero-based copy index. Rows are globally sorted by
    ``shuffle_key``. For a given seed, the rows and their order are deterministic regardless of input partitioning.

    - Null is treated as a regular source. Sources without a positive weight are dropped, and the weight of a source
      without documents is redistributed to the others. A null or negative size counts as 0.
    - Duplicate rows, and rows with duplicate or null ids, are sampled independently.
    - Texts may be null or of any length. Other columns are preserved unless their names collide with an output column.
    - Empty input returns an empty DataFrame.
    """
    spark = docs.sparkSession
    if not 0 <= epochs < math.inf:
        raise ValueError(f"epochs must be finite and not negative, not {epochs}")
    if isinstance(weights, Mapping):
        if not all(0 <= weight < math.inf for weight in weights.values()):
            raise ValueError("weights must be finite and not negative")
        weights = create_local_df(
            spark, weights.items(), "source string, weight double"
        )
    source_key = null_safe_key(to_column(source))
    row_size = (
        F.lit(1.0)
        if size is None
        else F.greatest(to_column(size).cast("double"), F.lit(0.0))
    )

    sizes_df = docs.groupBy(source_key.alias("label")).agg(
        F.sum(row_size).alias("amount")
    )
    targets_df = weights.groupBy(null_safe_key(F.col("source")).alias("label")).agg(
        F.sum("weight").alias("weight")
    )
    sources_df = materialize(
        sizes_df.filter(F.col("amount") > 0).join(
            targets_df.filter(F.col("weight") > 0), "label", "left"
        )
    )
    total_size, total_weight = sources_df.agg(F.sum("amount"), F.sum("weight")).first()
    size_per_weight = epochs * total_size / float(total_weight) if total_weight else 0.0
    rates_df = sources_df.dropna().select(
        "label", (F.col("weight") * size_per_weight / F.col("amount")).alias("rate")
    )

    def sample_copy_counts(rate: pa.Array, draw: pa.Array) -> pa.Array:
        return pa.array(poisson_quantiles(rate.to_numpy(), draw.to_numpy()))

    sampling_key = F.xxhash64(F.lit(seed), source_key, to_column(id_column))
    n_partitions = get_shuffle_partitions(spark)
    mixed_df = (
        join_by_size(
            _with_unique_sampling_keys(
                pack_rows(docs, label=source_key, ticket=sampling_key)
            ),
            rates_df,
            "label",
        )
        .withColumn(
            "copies",
            F.arrow_udf(sample_copy_counts, "long")(
                "rate", _hash_to_uniform(F.col("ticket"))
            ),
        )
        .withColumn(
            "copy",
            F.explode(
                F.when(F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1))
            ),
        )
        .withColumn("shuffle_key", _hash_to_uniform(F.xxhash64("ticket", "copy")))
        # Keys are uniform, so equal-width ranges give balanced partitions without the sampling pass of a global sort.
        .repartitionById(
            n_partitions, (F.col("shuffle_key") * n_partitions).cast("int")
        )
        .sortWithinPartitions("shuffle_key")
    )
    return unpack_rows(
        mixed_df,
        {
            "copy": F.col("copy"),
            "repetition_rate": F.col("rate"),
            "shuffle_key": F.col("shuffle_key"),
        },
    )


def poisson_quantiles(means: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """For each draw in [0, 1), return the smallest count whose Poisson CDF exceeds it."""
    counts = np.zeros(len(means), np.int64)
    sort_order = np.argsort(means)
    for rows in np.split(sort_order, np.flatnonzero(run_starts(means[sort_order])))[1:]:
        mean = max(means[rows[0]], sys.float_info.min)
        half_width = _MAX_STD_DEVIATIONS * (math.sqrt(mean) + 2)
        support = np.arange(max(0, int(mean - half_width)), int(mean + half_width))
        # Work in log space because P(X = 0) underflows for large means.
        log_weights = np.append(0, np.cumsum(np.log(mean / support[1:])))
        cumulative = np.cumsum(np.exp(log_weights - log_weights.max()))
        counts[rows] = support[
            np.searchsorted(cumulative / cumulative[-1], draws[rows], "right")
        ]
    return counts


def _with_unique_sampling_keys(df: DataFrame) -> DataFrame:
    """Rehash duplicate sampling keys. Rows sharing a key would get the same copy count and cause partition skew."""
    duplicate_keys_df = materialize(
        df.groupBy("ticket").count().filter(F.col("count") > 1).select("ticket")
    )
    if duplicate_keys_df.isEmpty():
        return df
    # JSON distinguishes null from the string "null", and the cast preserves timestamp microseconds.
    row_hash = fingerprint(F.concat(F.to_json(ROW), F.col(ROW).cast("string")))
    numbered_df = number_duplicates(
        join_by_size(df, duplicate_keys_df, "ticket", "left_semi").withColumn(
            "content", row_hash
        ),
        implied=[ROW],
    )
    rekeyed_df = numbered_df.withColumn(
        "ticket", F.xxhash64("ticket", "content", COPY_NUMBER)
    ).drop("content", COPY_NUMBER)
    return join_by_size(df, duplicate_keys_df, "ticket", "left_anti").unionByName(
        rekeyed_df
    )


def _hash_to_uniform(hash_col: Column) -> Column:
    return F.shiftrightunsigned(hash_col, 11) / float(2**53)
