from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from channelbook.operators.chains import expected_rewards
from channelbook.operators.conform import MissingColumnError, conform_schema
from channelbook.operators.copies import COPY_NUMBER, number_duplicates, subtract_rows
from channelbook.operators.dedup import dedup_by_key, keep_first, keep_last
from channelbook.operators.fuzzy import nearest_within_one_edit
from channelbook.operators.joins import lookup_join, many_to_many_join
from channelbook.operators.ordered import (
    SLICE,
    NearestNonNull,
    RunningSum,
    with_running_aggregates,
)
from channelbook.operators.references import null_orphan_refs, orphan_rows
from channelbook.operators.sampling import Sample
from channelbook.operators.skew import measure_skew
from channelbook.session import MIN_SLICE_ROWS, configured, create_local_df
from tests.helpers import assert_same_rows, collect_rows


@pytest.fixture
def skewed(spark):
    """Return 3,000 skewed rows: a third have key 0 and a third have a null key."""
    key = F.when(F.col("id") < 1000, 0).when(
        F.col("id") < 2000, F.floor(F.col("id") / 4)
    )
    return spark.range(3000).withColumn("key", key.cast("long"))


def test_conform_schema_selects_by_name_casts_and_drops_extra_columns(spark):
    raw_df = create_local_df(
        spark,
        [("x", "10.0", "2.5"), ("y", None, "3")],
        "extra string, n string, amount string",
    )
    assert collect_rows(
        conform_schema(raw_df, StructType.fromDDL("amount double, n long"))
    ) == [(2.5, 10), (3.0, None)]


def test_conform_schema_raises_on_missing_column_or_failed_cast(spark, as_if_huge):
    raw_df = create_local_df(spark, [("10.5",)], "n string")
    with pytest.raises(MissingColumnError, match="N"):
        conform_schema(raw_df, StructType.fromDDL("N long"))
    with pytest.raises(PySparkException, match="n is not a bigint: 10.5"):
        conform_schema(raw_df, StructType.fromDDL("n long")).collect()


def test_dedup_keeps_smallest_row_regardless_of_input_order(spark):
    rows = [
        ("a", None, 1),
        ("a", 2, None),
        ("a", 2, 5),
        ("a", 3, 0),
        (None, 1, 1),
        (None, 0, 9),
    ]
    for input_rows in (rows, rows[::-1]):
        deduped_df = dedup_by_key(
            create_local_df(spark, input_rows, "key string, `x.y` int, z int"), ["key"]
        )
        assert_same_rows(deduped_df, [("a", 2, 5), (None, 0, 9)])


def test_keep_first_and_keep_last_return_whole_rows(spark):
    versions = create_local_df(
        spark,
        [("a", "old", 1), ("a", None, 2), ("a", "base", None)],
        "key string, v string, n int",
    )
    assert collect_rows(keep_first(versions, ["key"], ["n"])) == [("a", "base", None)]
    assert collect_rows(keep_last(versions, ["key"], ["n"])) == [("a", None, 2)]


@pytest.mark.parametrize(
    ("parents", "allow_null", "orphans"),
    [
        (["p"], True, ["z"]),
        (["p"], False, ["z"]),
        (["p", None], False, []),
        ([], True, ["p", "z"]),
        ([], False, ["p", "z", None]),
    ],
)
def test_orphan_detection_follows_three_valued_logic(
    spark, parents, allow_null, orphans
):
    child = create_local_df(spark, [("p",), ("z",), (None,)], "parent_id string")
    parent = create_local_df(spark, zip(parents), "id string")
    assert_same_rows(
        orphan_rows(child, "parent_id", parent, "id", allow_null=allow_null),
        zip(orphans),
    )
    expected_keys = [None if key in orphans else key for key in ("p", "z", None)]
    assert_same_rows(
        null_orphan_refs(child, "parent_id", parent, "id"), zip(expected_keys)
    )


def test_measure_skew_flags_only_hot_keys(skewed, as_if_huge):
    assert measure_skew(skewed, "key", ["id"]).hot_keys.keys() == {0, None}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, skewed, as_if_huge, how):
    lookup = spark.range(300).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    assert_same_rows(
        lookup_join(skewed, lookup, "key", how), skewed.join(lookup, "key", how)
    )


def test_salted_lookup_join_spreads_hot_keys_across_partitions(
    spark, skewed, as_if_huge
):
    with configured(spark, {"spark.sql.adaptive.enabled": False}):
        joined = lookup_join(skewed, spark.range(300).toDF("key"), "key", "left")
        partitions_per_key = dict(
            collect_rows(
                joined.select("key", F.spark_partition_id())
                .distinct()
                .groupBy("key")
                .count()
            )
        )
    assert (
        min(partitions_per_key[0], partitions_per_key[None]) >= 4
        and partitions_per_key[260] == 1
    )


def test_many_to_many_join_handles_skew_on_both_sides(skewed, as_if_huge):
    left = skewed.filter(F.col("id").between(940, 1100))
    right = left.withColumnRenamed("id", "other")
    assert_same_rows(
        many_to_many_join(left, right, "key", ["id"], ["other"]),
        left.join(right, "key"),
    )


def test_sliced_running_aggregates_match_brute_force_with_tied_timestamps(
    spark, as_if_huge
):
    choice = random.Random(5).choice
    rows = [
        (choice([1, 1, None, n // 3]), 0, n, choice([None] * 30 + [n]))
        for n in range(900)
    ]
    value = F.col("value")
    aggregates = {
        "before": NearestNonNull(value),
        "through": NearestNonNull(value, inclusive=True),
        "after": NearestNonNull(value, ahead=True),
        "onward": NearestNonNull(value, ahead=True, inclusive=True),
        "total": RunningSum(F.col("n")),
    }
    result_df = with_running_aggregates(
        create_local_df(spark, rows, "key int, time int, n int, value int"),
        "key",
        ["time", "n"],
        aggregates,
    )

    expected = []
    for key, _, n, _ in rows:
        group = [row for row in rows if row[0] == key]
        values = [row[3] for row in group if row[3] is not None]
        nearest = [
            max((v for v in values if v < n + offset), default=None)
            for offset in (0, 1)
        ]
        nearest += [
            min((v for v in values if v > n - offset), default=None)
            for offset in (0, 1)
        ]
        expected.append((n, *nearest, sum(row[2] for row in group if row[2] <= n)))
    assert_same_rows(result_df.select("n", *aggregates), expected)
    assert result_df.groupBy("key", SLICE).count().agg(F.max("count")).first()[0] <= 40


def test_slices_per_key_scale_to_large_partition_counts(spark):
    df = spark.range(50_000).withColumn("key", F.lit(1))
    with configured(spark, {"spark.sql.shuffle.partitions": 20_000, MIN_SLICE_ROWS: 1}):
        ranked = with_running_aggregates(
            df, "key", ["id"], {"rank": RunningSum(F.lit(1))}
        )
        n_correct, max_slice = ranked.agg(
            F.count_if(F.col("rank") == F.col("id") + 1), F.max(SLICE)
        ).first()
    assert n_correct == 50_000 and max_slice > 2**15


def test_key_skewed_only_by_join_fanout_is_spread_across_partitions(spark):
    left = spark.range(2001).selectExpr("id a", "id > 0 key")
    right = spark.range(501).selectExpr("id b", "id > 0 key")
    pairs = (
        many_to_many_join(left, right, "key", ["a"], ["b"])
        .withColumn("task", F.spark_partition_id())
        .toArrow()
    )
    assert len(pairs.group_by(["a", "b"]).aggregate([])) == len(pairs) == 1_000_001
    assert np.bincount(pairs["task"]).max() < 350_000


def test_large_duplicate_group_is_numbered_across_partitions(spark):
    df = spark.range(45_002).select(F.greatest("id", F.lit(45_000)).alias("value"))
    groups = (
        number_duplicates(df)
        .withColumn("task", F.spark_partition_id())
        .groupBy("value")
    )
    summary = groups.agg(
        F.count("*"),
        F.count_distinct(COPY_NUMBER),
        F.max(COPY_NUMBER),
        F.count_distinct("task") > 1,
    )
    assert_same_rows(
        summary, [(45_000, 45_001, 45_001, 45_001, True), (45_001, 1, 1, 1, False)]
    )


def test_subtract_rows_removes_one_occurrence_per_match(spark):
    left, right = (
        create_local_df(spark, zip(values), "v int")
        for values in ([1, 1, 1, 2, None, None], [1, 2, 3, None])
    )
    assert_same_rows(subtract_rows(left, right), [(1,), (1,), (None,)])


@pytest.mark.parametrize(
    ("count", "chosen"), [(0, 0), (7, 7), (25_000, 25_000), (40_000, 30_000)]
)
def test_sample_selects_exact_count_of_eligible_rows(spark, count, chosen):
    marked = Sample(count=count, eligible=F.col("id") < 30_000, key=["id"]).mark(
        spark.range(50_000), "hit"
    )
    assert marked.filter("hit").agg(
        F.count("*"), F.count_if(F.col("id") < 30_000)
    ).first() == (chosen, chosen)


def test_sample_depends_on_seed_but_not_row_order(spark):
    rows = [(n // 4, None if n < 50 else "x") for n in range(400)]

    def collect_sample(input_rows, seed):
        marked = Sample(count=30, seed=seed).mark(
            create_local_df(spark, input_rows, "a int, b string"), "hit"
        )
        return Counter(collect_rows(marked.filter("hit")))

    assert (
        collect_sample(rows, 1)
        == collect_sample(rows[::-1], 1)
        != collect_sample(rows, 2)
    )


def test_duplicate_rows_are_sampled_independently(spark):
    duplicates = spark.range(10_000).select(F.lit("same"))
    assert 900 < Sample(share=0.1).mark(duplicates, "hit").filter("hit").count() < 1100


@pytest.mark.parametrize(
    "amount", [{}, {"share": 0.1, "count": 1}, {"count": -1}, {"share": 1.5}]
)
def test_sample_requires_exactly_one_valid_share_or_count(amount):
    with pytest.raises(ValueError):
        Sample(**amount)


def test_fuzzy_matching_agrees_with_brute_force(spark):
    alphabet = "ab🌿"
    texts = [
        "".join(letters)
        for length in range(5)
        for letters in itertools.product(alphabet, repeat=length)
    ]
    words = random.Random(2).sample(texts, 25)
    expected = []
    for text in texts:
        edits = itertools.product(range(len(text) + 1), (0, 1), ["", *alphabet])
        variants = {
            text[:pos] + inserted + text[pos + n_deleted :]
            for pos, n_deleted, inserted in edits
        }
        if matches := sorted(
            (int(word != text), word) for word in words if word in variants
        ):
            expected.append((text, len(matches), matches[0][1], matches[0][0]))
    queries, vocabulary = (
        create_local_df(spark, zip(values), "id string") for values in (texts, words)
    )
    assert_same_rows(nearest_within_one_edit(queries, vocabulary, "id"), expected)


def solve_expected_rewards(spark, transitions, rewards):
    return expected_rewards(
        create_local_df(
            spark, transitions, "state string, next_state string, probability double"
        ),
        create_local_df(spark, rewards, "goal string, state string, value double"),
    )


@pytest.mark.parametrize(("n_states", "leak"), [(40, 0.5), (3_100, 0.5), (40, 1e-4)])
def test_expected_rewards_match_linear_solve_across_sizes_and_absorption_rates(
    spark, n_states, leak
):
    rng = np.random.default_rng(3)
    transitions, reward = np.zeros((n_states, n_states)), rng.random(n_states)
    for state in range(n_states):
        transitions[state, [0, state, *rng.integers(n_states, size=2)]] = rng.random(4)
    transitions *= (1 - leak) / transitions.sum(axis=1, keepdims=True)
    transition_rows = [
        (str(a), str(b), float(transitions[a, b]))
        for a, b in zip(*transitions.nonzero(), strict=True)
    ]
    result_df = solve_expected_rewards(
        spark,
        transition_rows,
        [("goal", str(state), value) for state, value in enumerate(reward.tolist())],
    )
    solution = np.linalg.solve(np.eye(n_states) - transitions, reward).tolist()
    assert_same_rows(
        result_df, [("goal", str(state), value) for state, value in enumerate(solution)]
    )


def test_non_absorbing_markov_chain_raises(spark):
    with pytest.raises(ArithmeticError, match="never end"):
        solve_expected_rewards(
            spark, [("a", "b", 1.0), ("b", "a", 1.0)], [("goal", "a", 1.0)]
        )
