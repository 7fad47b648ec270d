"""Ordered window aggregations that handle skewed partition keys.

A regular window sends all rows of a key, such as a shared terminal's user ID, to a single task.
`with_running_aggregates` splits hot keys into consecutive slices, evaluates the window within each slice, and merges
in a one-row partial aggregate from each other slice. The result is identical to that of a regular window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from channelbook.operators.joins import null_safe_join
from channelbook.operators.skew import SkewProfile, measure_skew, slice_sample
from channelbook.session import materialize

SLICE = "_slice"


@dataclass(frozen=True, eq=False)
class NearestNonNull:
    """The previous non-null ``value``, or the next if ``ahead``. Includes the current row if ``inclusive``."""

    value: Column
    ahead: bool = False
    inclusive: bool = False

    def accumulate(self, value: Column) -> Column:
        return F.last(value, ignorenulls=True)

    def summarize(self, position: Column) -> Column:
        return (F.min_by if self.ahead else F.max_by)(
            self.value, F.when(self.value.isNotNull(), position)
        )

    def combine(self, current_slice: Column, other_slices: Column) -> Column:
        return F.coalesce(current_slice, other_slices)


@dataclass(frozen=True, eq=False)
class RunningSum:
    """The cumulative sum of ``value`` up to and including the current row. ``value`` must not be null."""

    value: Column
    ahead = False
    inclusive = True

    def accumulate(self, value: Column) -> Column:
        return F.sum(value)

    def summarize(self, position: Column) -> Column:
        return F.sum(self.value)

    def combine(self, current_slice: Column, other_slices: Column) -> Column:
        return current_slice + F.coalesce(other_slices, F.lit(0))


RunningAggregate = NearestNonNull | RunningSum


def with_running_aggregates(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add ``aggregates`` over a window partitioned by ``key`` and sorted by ``order`` (ascending, nulls first).

    ``order`` must be unique within a key. Null keys form one group. The result also includes the `SLICE` column,
    which is non-decreasing in that order; callers can group by it to avoid skew in downstream steps.
    """
    skew = measure_skew(df, key, [key, *order])
    if not skew.hot_keys:
        window_columns = {
            name: _aggregate_over_window(agg, [key], order)
            for name, agg in aggregates.items()
        }
        return df.withColumns({**window_columns, SLICE: F.lit(0)})

    position = F.struct(*order)
    sliced = _with_slice(df, key, order, skew)
    summaries = (
        sliced.filter("_is_cut")
        .groupBy(key, SLICE)
        .agg(*[agg.summarize(position).alias(name) for name, agg in aggregates.items()])
    )
    carryover = summaries.select(
        key,
        SLICE,
        *[
            agg.accumulate(F.col(name))
            .over(_window_frame([key], [SLICE], agg.ahead, False))
            .alias(f"_carried_{name}")
            for name, agg in aggregates.items()
        ],
    )
    slice_results = sliced.withColumns(
        {
            name: _aggregate_over_window(agg, [key, SLICE], order)
            for name, agg in aggregates.items()
        }
    )
    return (
        null_safe_join(slice_results, F.broadcast(carryover), [key, SLICE], "left")
        .withColumns(
            {
                name: agg.combine(F.col(name), F.col(f"_carried_{name}"))
                for name, agg in aggregates.items()
            }
        )
        .select(*df.columns, *aggregates, SLICE)
    )


def _window_frame(
    partition: Sequence[str], order: Sequence[str], ahead: bool, inclusive: bool
) -> WindowSpec:
    # Look ahead by reversing the sort order, because an unbounded following frame takes quadratic time.
    direction = F.desc if ahead else F.asc
    window = Window.partitionBy(*partition).orderBy(*map(direction, order))
    return window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)


def _aggregate_over_window(
    agg: RunningAggregate, partition: Sequence[str], order: Sequence[str]
) -> Column:
    return agg.accumulate(agg.value).over(
        _window_frame(partition, order, agg.ahead, agg.inclusive)
    )


def _with_slice(
    df: DataFrame, key: str, order: Sequence[str], skew: SkewProfile
) -> DataFrame:
    """Assign each row a slice index by binary search over its key's slice boundaries."""
    position = F.struct(*order)
    sliced = null_safe_join(
        df, F.broadcast(_compute_slice_boundaries(df, key, order, skew)), [key], "left"
    )
    sliced = sliced.withColumn(SLICE, F.lit(0))
    for bit in reversed(range(max(skew.hot_keys.values()).bit_length())):
        probe = F.col(SLICE) + (1 << bit)
        reached_boundary = F.try_element_at("_cuts", probe) <= position
        # Explode a one-element array to stop the optimizer inlining the steps, each of which would triple the expression.
        sliced = sliced.withColumn(
            SLICE,
            F.explode(F.array(F.when(reached_boundary, probe).otherwise(F.col(SLICE)))),
        )
    return sliced.withColumn("_is_cut", F.isnotnull("_cuts")).drop("_cuts")


def _compute_slice_boundaries(
    df: DataFrame, key: str, order: Sequence[str], skew: SkewProfile
) -> DataFrame:
    """For each hot key, compute the start position of every slice after the first.

    Boundaries are quantiles over all ``order`` columns, so rows that share a timestamp can still be split. There is
    at most one boundary, and later one summary, per slice. `measure_skew` allows only a few slices per shuffle
    partition, which bounds the size of both broadcasts.
    """
    sample = slice_sample(df, [key, *order], skew.slice_rows).select(
        key, F.struct(*order).alias("_position")
    )
    sample = null_safe_join(sample, F.broadcast(skew.as_table(df, key)), [key], "inner")
    cumulative_fraction = F.cume_dist().over(
        Window.partitionBy(key).orderBy("_position")
    )
    boundaries = (
        sample.withColumn(SLICE, F.ceil(cumulative_fraction * F.col("_slices")))
        .filter(F.col(SLICE) > 1)
        .groupBy(key, SLICE)
        .agg(F.min("_position").alias("_position"))
    )
    return materialize(
        boundaries.groupBy(key).agg(
            F.sort_array(F.collect_list("_position")).alias("_cuts")
        )
    )
