from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from channelbook.llm import bpe, queries
from channelbook.llm.characters import SPLIT_PATTERN, class_table, pretokenize
from channelbook.session import create_local_df
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    passthrough_columns_preserved,
    create_docs_df,
    generate_text,
    read_sample_table,
    with_passthrough_columns,
)


@pytest.fixture(scope="module")
def ranks(tokenizer_dir):
    return bpe.read_ranks(f"{tokenizer_dir}/byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def encode(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.text("''  \n\tstrevmldS1.é東  \x1c½🙂") | st.text(), max_size=4))
def test_pretokenize_matches_split_pattern(texts):
    pretokens, offsets = pretokenize(pa.array(texts, pa.string()), class_table())
    for text, start, stop in zip(texts, offsets[:-1], offsets[1:], strict=True):
        assert [
            token.decode() for token in pretokens[start:stop].to_pylist()
        ] == regex.findall(SPLIT_PATTERN, text)


def test_token_ids_match_tiktoken_and_round_trip(spark, ranks, encode):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 5001,
        generate_text(1, 3000).replace(" ", ""),
        " the" * 50_000,
        generate_text(2, 100_000, "ru"),
    ]
    rows = [
        (n % 7 or None, text)
        for n, text in enumerate(texts + [generate_text(n, 200) for n in range(60)])
    ] * 2
    docs = with_passthrough_columns(
        create_local_df(spark, rows, "doc_id long, text string"),
        "block",
        "ids",
        "decoded",
    )
    result = bpe.decode_ids(bpe.encode_texts(docs, ranks, block_bytes=5000), ranks)
    expected = [
        (doc_id, encode(text or ""), (text or "").encode()) for doc_id, text in rows
    ]
    assert_same_rows(result.select("doc_id", "ids", "decoded"), expected)
    assert passthrough_columns_preserved(result, "block")


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_encode_handles_input_without_text(spark, ranks, texts):
    assert_same_rows(
        bpe.encode_texts(create_docs_df(spark, texts).select("text"), ranks),
        [([],)] * len(texts),
    )


def test_out_of_vocabulary_ids_decode_to_null(spark, ranks):
    id_lists = [[ranks[b"a"]], [], None, [None], [0, -1], [10**6]]
    decoded = bpe.decode_ids(
        create_local_df(spark, enumerate(id_lists), "n int, ids array<int>"), ranks
    )
    assert_same_rows(
        decoded.drop("ids"), enumerate([b"a", b"", None, None, None, None])
    )


def test_query_matches_tiktoken_ids(spark, sample_dir, encode):
    def build_expected_row(doc):
        ids = encode(doc["text"])
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), doc["text"])
        )
        return doc["doc_id"], len(ids), *digests

    assert_same_rows(
        queries.bpe_round_trip(spark, sample_dir),
        map(build_expected_row, read_sample_table(sample_dir, "documents")),
    )
