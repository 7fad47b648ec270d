"""Tests that key-hash prefiltering has no false negatives, even when the broadcast limit reduces its precision."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from channelbook.operators.dedup import dedup_by_key
from channelbook.operators.joins import prefilter_by_keys
from channelbook.session import BROADCAST_BYTES, configured, create_local_df
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("limit", [-1, 1 << 20])
def test_prefilter_does_not_change_dedup_result(spark, limit):
    rows = [(f"k{n % 150}", n % 2, n) for n in range(200)]
    rows += [
        (None, None, 2),
        (None, None, None),
        (None, None, 1),
        (None, 1, 5),
        ("k0", None, 7),
        ("k0", None, 7),
    ]
    df = create_local_df(spark, rows, "name string, part long, count long")
    with configured(spark, {BROADCAST_BYTES: limit}):
        assert_same_rows(
            dedup_by_key(df, ["name", "part"], screen=True),
            dedup_by_key(df, ["name", "part"]),
        )


def test_prefilter_prunes_rows_when_keys_exceed_broadcast_limit(spark):
    with configured(spark, {BROADCAST_BYTES: 4800}):
        candidate_ids = {
            row.id
            for row in prefilter_by_keys(
                spark.range(10_000), spark.range(500), "id"
            ).collect()
        }
    assert candidate_ids >= set(range(500)) and len(candidate_ids) < 2000


def test_prefilter_keeps_all_matches_when_key_types_differ(spark):
    int_keys_df = spark.range(500).select(F.col("id").cast("int"))
    with configured(spark, {BROADCAST_BYTES: 4800}):
        assert (
            prefilter_by_keys(spark.range(1000), int_keys_df, "id")
            .filter("id < 500")
            .count()
            == 500
        )
