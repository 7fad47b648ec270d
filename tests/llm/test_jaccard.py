from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from channelbook.llm import jaccard, queries
from channelbook.llm.components import connected_components
from channelbook.llm.jaccard import drop_near_duplicates, jaccard_join
from channelbook.llm.shingles import COMMON_TABLE_BITS, blocking_keys, shingle_sets
from channelbook.llm.signature_trees import similar_pairs
from channelbook.session import create_local_df
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    passthrough_columns_preserved,
    apply_random_edits,
    create_docs_df,
    generate_text,
    read_sample_table,
    with_passthrough_columns,
    words,
)


def shingles(text, n):
    tokens = [word.encode().lower() for word in words(text)]
    return (
        {tuple(tokens[i : i + n]) for i in range(max(1, len(tokens) - n + 1))}
        if tokens
        else set()
    )


def find_similar_pairs(texts, n, threshold):
    sets = [shingles(text, n) for text in texts]
    numerator = threshold.numerator
    denominator = threshold.denominator
    return {
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if denominator * min(len(a), len(b)) >= numerator * max(len(a), len(b), 1)
        and denominator * len(a & b) >= numerator * len(a | b)
    }


def brute_force(texts, n, threshold):
    pairs, component_ids = find_similar_pairs(texts, n, threshold), list(
        range(len(texts))
    )
    for pair in pairs:
        min_id, max_id = sorted(component_ids[node] for node in pair)
        component_ids = [
            min_id if component_id == max_id else component_id
            for component_id in component_ids
        ]
    return [
        (i, len(shingles(text, n)), component_ids[i], sum(i in pair for pair in pairs))
        for i, text in enumerate(texts)
    ]


def generate_near_duplicates(seed):
    """Generate texts of varying length, each with variants above and below the similarity thresholds."""
    rng = random.Random(seed)
    texts = [*EDGE_CASE_TEXTS, "ONE", "Two\nWORDS ", "é", "É"]
    for n_words in (3, 6, 11, 20, 37, 60, 110, 230, 480):
        original = generate_text(seed * 1000 + n_words, n_words)
        texts += [
            apply_random_edits(
                original, rng.randrange(4), rng.randint(0, 1 + n_words // 40)
            )
            for _ in range(6)
        ]
        texts += [
            original.rsplit(" ", rng.randint(1, 1 + n_words // 4))[0] for _ in range(6)
        ]
    return texts


@pytest.mark.parametrize(
    "threshold", [Fraction(3, 10), Fraction(4, 5), Fraction(9, 10), Fraction(1)]
)
@pytest.mark.parametrize("seed", range(4))
def test_signature_trees_are_exact_and_blocking_keys_have_full_recall(threshold, seed):
    texts = [text for text in generate_near_duplicates(seed) if words(text)]
    random.Random(seed).shuffle(texts)
    expected, (tokens, offsets) = find_similar_pairs(texts, 3, threshold), shingle_sets(
        pa.array(texts), 3
    )

    def collect_pairs(n_left):
        batches = similar_pairs(tokens, offsets, threshold, n_left)
        return sorted(
            tuple(sorted(pair))
            for batch in batches
            for pair in zip(*batch, strict=True)
        )

    assert collect_pairs(None) == sorted(expected)
    assert collect_pairs(30) == sorted((i, j) for i, j in expected if i < 30 <= j)
    is_common = np.random.default_rng(seed).integers(0, 2, 1 << COMMON_TABLE_BITS, bool)
    keys, doc_indices = blocking_keys(
        tokens, offsets, np.arange(len(texts)), threshold, is_common
    )
    assert all(
        set(keys[doc_indices == i]) & set(keys[doc_indices == j]) for i, j in expected
    )


def test_handles_large_clusters_and_chains_split_across_small_trees(spark, as_if_huge):
    duplicated_text = generate_text(1, 150)
    shared_prefix = generate_text(2, 80)
    chain_words = words(generate_text(3, 400))
    texts = (
        generate_near_duplicates(9)
        + [duplicated_text] * 60
        + [apply_random_edits(duplicated_text, n, 1 + n % 3) for n in range(80)]
    )
    texts += [f"{shared_prefix} {generate_text(100 + n, 30)}" for n in range(40)]
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 300, 8)]
    texts += [
        generate_text(4, 60_000),
        apply_random_edits(generate_text(4, 60_000), 1, 500),
    ]
    random.Random(0).shuffle(texts)
    result = jaccard_join(
        with_passthrough_columns(
            create_docs_df(spark, texts), "size", "node", "digest"
        ),
        tree_shingles=4000,
    )
    assert_same_rows(result, brute_force(texts, 5, Fraction(4, 5)))


@pytest.fixture
def tree_pair_counts(monkeypatch):
    """Record the number of tree pairs traversed by each join."""
    counts, original_fn = [], jaccard._meetings

    def record_pair_count(pairs, leaves):
        counts.append(pairs.count())
        return original_fn(pairs, leaves)

    monkeypatch.setattr(jaccard, "_meetings", record_pair_count)
    return counts


def test_counts_dense_cluster_without_pairwise_comparison(spark, tree_pair_counts):
    texts = [apply_random_edits(generate_text(1, 200), n, 1) for n in range(1000)]
    result = jaccard_join(create_docs_df(spark, texts + texts[:5]), tree_shingles=4000)
    assert_same_rows(result, [(n, 196, 0, 1004) for n in range(1005)])
    assert tree_pair_counts == [0]


def test_deduplicates_star_cluster_without_pairwise_comparison(spark, tree_pair_counts):
    texts = [
        *(apply_random_edits(generate_text(1, 200), n, 4) for n in range(1000)),
        generate_text(1, 200),
        generate_text(2, 200),
    ]
    assert_same_rows(
        drop_near_duplicates(create_docs_df(spark, texts), tree_shingles=4000).select(
            "doc_id"
        ),
        [[0], [1001]],
    )
    assert tree_pair_counts == [0]


EDGE_CASE_ROWS = [
    (7, "a b c d e"),
    (5, "a b c d"),
    (5, "a b c d"),
    (None, "A B C D"),
    (5, "other text"),
    (None, "x y"),
    (None, "X y"),
    (2, None),
    (2, None),
    (3, ""),
]


def test_handles_null_and_duplicate_ids_with_inclusive_threshold(spark):
    result = jaccard_join(
        create_local_df(spark, EDGE_CASE_ROWS, "doc_id long, text string"),
        shingle_words=1,
    )
    expected = [
        (7, 5, 5, 3),
        (5, 4, 5, 3),
        (5, 4, 5, 3),
        (None, 4, 5, 3),
        (5, 2, 5, 0),
        (3, 0, 3, 0),
    ]
    assert_same_rows(result, expected + [(None, 2, None, 1), (2, 0, 2, 0)] * 2)


def test_keeps_one_row_per_component(spark, as_if_huge):
    docs = with_passthrough_columns(
        create_local_df(spark, EDGE_CASE_ROWS, "doc_id long, text string"),
        "identity",
        "stays",
    )
    result = drop_near_duplicates(docs, shingle_words=1)
    expected = [
        (5, "a b c d"),
        (5, "other text"),
        (None, "x y"),
        (2, None),
        (2, None),
        (3, ""),
    ]
    assert_same_rows(result.selectExpr("doc_id", "lower(text)"), expected)
    assert result.columns == docs.columns and passthrough_columns_preserved(
        result, "identity", "stays"
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_docs_df(spark, [])).collect() == []


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(path, path[1:], strict=False),
        *((299, leaf) for leaf in range(200, 300)),
    ]
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 200) for node in range(201, 300)
    ]
    assert_same_rows(
        connected_components(create_local_df(spark, edges, "a long, b long")), expected
    )


def test_query_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = [
        doc["text"]
        for doc in sorted(
            read_sample_table(data_dir, "documents"), key=lambda doc: doc["doc_id"]
        )
    ]
    assert_same_rows(
        queries.near_duplicate_components(spark, data_dir),
        brute_force(texts, 3, Fraction(9, 10)),
    )
