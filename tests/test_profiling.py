"""Tests for the exact column profile's counts and intermediate data size."""

from __future__ import annotations

from channelbook.quality.profiling import exact_column_profile
from channelbook.session import create_local_df
from tests.helpers import assert_same_rows, plan_metrics


def test_row_null_and_distinct_counts_are_exact(spark):
    rows = [
        ("a", 0.0),
        ("a", -0.0),
        ("A", float("nan")),
        (None, float("nan")),
        (None, None),
    ]
    df = create_local_df(spark, rows, "value string, count double")
    assert_same_rows(exact_column_profile(df), [("value", 5, 2, 2), ("count", 5, 1, 2)])
    assert_same_rows(
        exact_column_profile(df.limit(0)), [("value", 0, 0, 0), ("count", 0, 0, 0)]
    )


def test_shuffled_values_are_not_padded_for_other_columns(spark):
    wide_df = spark.range(1000).selectExpr(*(f"id + {n} AS c{n}" for n in range(8)))
    assert sum(plan_metrics(exact_column_profile(wide_df), "dataSize")) < 32 * 8 * 1000
