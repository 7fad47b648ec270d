from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from channelbook.llm import plain_sql, queries
from channelbook.llm.top_k import quantize, top_k_inner_product
from channelbook.session import create_local_df
from tests.helpers import assert_same_rows
from tests.llm.corpus import run_corpus_sql, with_passthrough_columns

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force(query_rows, candidate_rows, k):
    for query_id, query in query_rows:
        scored = sorted(
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in candidate_rows
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, neighbor_id, -neg_score)
            for rank, (neg_score, neighbor_id) in enumerate(scored[:k], 1)
        )


@pytest.mark.parametrize("largest", [1, 1000, 2**28])
def test_blockwise_top_k_matches_brute_force(spark, largest):
    rng = np.random.default_rng(largest)
    rows = [
        (n, rng.integers(-largest, largest + 1, rng.choice([0, 5, 40, 70])).tolist())
        for n in range(400)
    ]
    rows += [(n, rows[7][1]) for n in range(400, 600)] + rows[:20]
    query_rows = rows[:600:25]
    candidates_df = with_passthrough_columns(
        create_local_df(spark, rows, VECTORS_SCHEMA), "id", "tag", "score", "rank"
    )
    duplicated_queries_df = create_local_df(spark, query_rows * 2, VECTORS_SCHEMA)
    result = top_k_inner_product(
        duplicated_queries_df, candidates_df, 7, query_block=10, candidate_block=150
    )
    assert_same_rows(result, brute_force(query_rows, rows, 7))


def test_excludes_invalid_vectors(spark):
    rows = [
        (0, [1.0, -0.0001]),
        (1, [0.5, 0.5]),
        (None, [1.0, 1.0]),
        (3, None),
        (4, [None, 1.0]),
    ]
    rows += [(5, [math.nan, 1.0]), (6, [-math.inf, 1.0]), (7, [1e30, 0.0])]
    vectors_df = create_local_df(spark, rows, "vec_id long, embedding array<float>")
    vectors_df = vectors_df.withColumn("vector", quantize(F.col("embedding")))
    score = 1024 * 512 - 512
    assert_same_rows(
        top_k_inner_product(vectors_df, vectors_df, 10),
        [(0, 1, 1, score), (1, 1, 0, score)],
    )


def test_empty_queries_or_candidates_return_no_rows(spark):
    vectors_df = create_local_df(spark, [(1, [1])], VECTORS_SCHEMA)
    empty_df = create_local_df(spark, [], VECTORS_SCHEMA)
    assert (
        top_k_inner_product(vectors_df, empty_df, 3)
        .union(top_k_inner_product(empty_df, vectors_df, 3))
        .collect()
        == []
    )


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(sample_dir, plain_sql.NEAREST_EMBEDDINGS)
    assert_same_rows(queries.nearest_embeddings(spark, sample_dir), expected)
