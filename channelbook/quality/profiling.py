"""Data profiling for feeds, used to choose check thresholds."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from channelbook.functions.columns import to_column
from channelbook.functions.events import event_channel, is_purchase
from channelbook.functions.money import sum_or_zero
from channelbook.functions.sketches import distinct_sketch, merge_group
from channelbook.operators.stacking import union_all
from channelbook.session import create_local_df

# The relative rank error of each quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_column_profile(df: DataFrame) -> DataFrame:
    """Return exact row and null counts and an approximate distinct count per column, in one scan with no row shuffle."""

    def build_sketch(column: Column) -> Column:
        return distinct_sketch(F.when(column.isNotNull(), F.xxhash64(column))).alias(
            "sketch"
        )

    partial_profiles = _profile_columns(
        df.groupBy(merge_group(df.sparkSession)), df.columns, build_sketch
    )
    profiles = partial_profiles.groupBy("column_name").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_nulls").alias("n_nulls"),
        (F.sum("n_nulls") / F.sum("n_rows")).alias("null_rate"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_distinct"),
    )
    column_names = create_local_df(
        df.sparkSession, zip(df.columns), "column_name string"
    )
    return column_names.join(profiles, "column_name", "left").fillna(0)


def exact_column_profile(df: DataFrame) -> DataFrame:
    """Return exact row, null and distinct counts per column. Every distinct value is shuffled.

    Each column is scanned and aggregated separately, so a task holds values from only one column. Use this with
    columnar storage, where the separate scans read each byte only once.
    """

    def profile_column(name: str) -> DataFrame:
        value_counts = df.groupBy(to_column(name).alias("value")).count()
        return value_counts.agg(
            F.lit(name).alias("column_name"),
            sum_or_zero("count").alias("n_rows"),
            sum_or_zero(F.when(F.isnull("value"), F.col("count"))).alias("n_nulls"),
            F.count("value").alias("n_distinct"),
        )

    return union_all(map(profile_column, df.columns))


def dominant_values(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.002
) -> DataFrame:
    """Find each column's values that occur in more than ``min_share`` of rows, such as a shared terminal's user id.

    A frequent-items sketch finds them in one scan, without shuffling the long tail of rare values. It has no false
    negatives and overestimates a value's count by less than ``min_share / 2`` of the total row count.
    """
    top_k = math.ceil(2 / min_share)
    sketch_size = 5 * top_k
    string_values = df.select(
        *[to_column(name).cast("string").alias(name) for name in columns]
    )
    partial_sketches = (
        string_values.unpivot([], None, "column_name", "value")
        .groupBy("column_name", merge_group(df.sparkSession))
        .agg(
            F.count("*").alias("n_rows"),
            F.expr(f"approx_top_k_accumulate(value, {sketch_size})").alias("sketch"),
        )
    )
    frequent_items = partial_sketches.groupBy("column_name").agg(
        F.sum("n_rows").alias("n_rows"),
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {sketch_size}), {top_k})"
        ).alias("values"),
    )
    counts = frequent_items.select(
        "column_name", "n_rows", F.inline("values").alias("key_value", "approx_rows")
    )
    return counts.filter(
        F.isnotnull("key_value") & (F.col("approx_rows") > min_share * F.col("n_rows"))
    ).drop("n_rows")


def order_value_quantiles(events: DataFrame) -> DataFrame:
    """Return the order count and approximate p50, p90 and p99 order value per channel, excluding null revenue."""
    orders = events.filter(is_purchase() & F.isnotnull("revenue"))
    channel_stats = orders.groupBy(event_channel()).agg(
        F.count("*").alias("orders"),
        F.percentile_approx(
            "revenue", list(_QUANTILES.values()), _QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    quantiles = [
        F.col("quantiles")[index].alias(name) for index, name in enumerate(_QUANTILES)
    ]
    return channel_stats.select("channel", "orders", *quantiles)


def _profile_columns(
    grouped: GroupedData, columns: Sequence[str], agg_fn: Callable[[Column], Column]
) -> DataFrame:
    """Return one row per group and column with its row count, null count and ``agg_fn`` aggregate."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("n_rows"),
            F.count_if(to_column(name).isNull()).alias("n_nulls"),
            agg_fn(to_column(name)),
        )
        for name in columns
    ]
    return grouped.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )
