from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from channelbook.llm import queries
from channelbook.llm.mixing import mix_sources, poisson_quantiles, tempered_weights
from channelbook.session import configured, create_local_df
from tests.helpers import LARGE_SCALE_CONF, assert_same_rows, collect_rows
from tests.llm.corpus import (
    passthrough_columns_preserved,
    read_sample_table,
    with_passthrough_columns,
)

DOCS_SCHEMA = "doc_id long, source string, text string, size long"


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["hot"] * 9000 + ["small"] * 500 + [None] * 400 + ["unwanted"] * 100
    return create_local_df(
        spark,
        [
            (n, name, None, 10 if name == "small" else 1)
            for n, name in enumerate(sources)
        ],
        DOCS_SCHEMA,
    )


@pytest.mark.parametrize("mean", [0, 0.001, 0.7, 3, 45, 5000])
def test_poisson_quantiles_match_inverse_cdf(mean):
    def inverse_cdf(draw):
        count, cdf = 0, math.exp(-mean)
        while cdf <= draw:
            count += 1
            cdf += math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
        return count

    draws = np.random.default_rng(0).random(50)
    assert poisson_quantiles(np.full(50, float(mean)), draws).tolist() == list(
        map(inverse_cdf, draws)
    )


def test_output_matches_source_weights_and_is_globally_shuffled(docs):
    weights = {"hot": 2, "small": 1, None: 1, "absent": 5}
    rows = collect_rows(
        mix_sources(docs, weights, epochs=2).select(
            "source", "doc_id", "copy", "shuffle_key"
        )
    )
    expected = {"hot": 10_000, "small": 5000, None: 5000}
    assert Counter(source for source, *_ in rows) == pytest.approx(expected, rel=0.05)
    assert Counter(source for source, *_ in rows[:2000] * 10) == pytest.approx(
        expected, rel=0.15
    )
    assert [row[3] for row in rows] == sorted({row[3] for row in rows})
    copy_counts = Counter(doc_id for source, doc_id, *_ in rows if source == "small")
    assert np.var(list(copy_counts.values())) == pytest.approx(10, rel=0.2)


def test_source_proportions_can_be_measured_by_size(docs):
    sizes = (
        mix_sources(docs, {"hot": 1, "small": 1}, size="size")
        .groupBy("source")
        .sum("size")
    )
    assert dict(collect_rows(sizes)) == pytest.approx(
        {"hot": 7250, "small": 7250}, rel=0.12
    )


def test_rows_and_order_depend_on_seed_not_partitioning(spark, docs):
    weights = tempered_weights(docs, 0.5)
    expected = collect_rows(mix_sources(docs, weights).select("doc_id", "copy"))
    with configured(spark, LARGE_SCALE_CONF | {"spark.sql.shuffle.partitions": 3}):
        assert (
            collect_rows(
                mix_sources(docs.repartition(5), weights).select("doc_id", "copy")
            )
            == expected
        )
    assert (
        collect_rows(mix_sources(docs, weights, seed=1).select("doc_id", "copy"))
        != expected
    )


def test_edge_case_rows_are_upsampled_unchanged(spark, as_if_huge):
    rows = [
        (None, None, None, None),
        (None, None, "", -1),
        (1, None, "x" * 200_000, 1),
        (1, None, "same id", 1),
    ]
    docs = with_passthrough_columns(
        create_local_df(spark, rows, DOCS_SCHEMA), "rate", "label", "copies", "copy"
    )
    result = mix_sources(docs, {None: 1}, epochs=20, size="size")
    copy_counts = Counter(text for (text,) in collect_rows(result.select("text")))
    assert copy_counts == pytest.approx({text: 20 for _, _, text, _ in rows}, abs=14)
    assert passthrough_columns_preserved(result, "rate", "label", "copies")


def test_duplicate_ids_are_sampled_independently_without_partition_skew(spark):
    rows = [(7, "a", "same", 1)] * 3000 + [(None, "a", str(n), 1) for n in range(3000)]
    docs = create_local_df(
        spark, rows + [(n, "a", "own", 1) for n in range(10, 3010)], DOCS_SCHEMA
    )
    mixed = mix_sources(docs, {"a": 1})
    sampled = collect_rows(
        mixed.selectExpr("if(doc_id >= 10, 0, doc_id)", "spark_partition_id()")
    )
    assert Counter(doc_id for doc_id, _ in sampled) == pytest.approx(
        {7: 3000, None: 3000, 0: 3000}, rel=0.06
    )
    assert (
        max(Counter(partition_id for _, partition_id in sampled).values())
        < 1.2 * len(sampled) / 8
    )
    assert collect_rows(mix_sources(docs.repartition(3), {"a": 1})) == collect_rows(
        mixed
    )


def test_empty_input_or_zero_weights_return_no_rows(spark, docs):
    assert (
        mix_sources(create_local_df(spark, [], DOCS_SCHEMA), {"hot": 1}).collect() == []
    )
    assert mix_sources(docs, {"hot": 0}).collect() == []


def test_query_samples_about_one_epoch_of_unchanged_documents(spark, sample_dir):
    docs_by_id = {
        doc["doc_id"]: tuple(doc.values())
        for doc in read_sample_table(sample_dir, "documents")
    }
    rows = [row[:5] for row in collect_rows(queries.mixed_documents(spark, sample_dir))]
    assert_same_rows(rows, [docs_by_id[row[0]] for row in rows])
    assert len(rows) == pytest.approx(len(docs_by_id), rel=0.1)
