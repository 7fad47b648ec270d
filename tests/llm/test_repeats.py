from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from channelbook.llm import queries
from channelbook.llm.repeats import remove_repeated_strings
from channelbook.llm.suffix_sort import DIFFERENCE_COVER, PERIOD, sorted_buckets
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


def brute_force(texts, length):
    encoded_texts = [(text or "").encode() for text in texts]
    ngram_counts = Counter(
        data[i : i + length]
        for data in encoded_texts
        for i in range(len(data) - length + 1)
    )
    for doc_id, data in enumerate(encoded_texts):
        mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if ngram_counts[data[i : i + length]] > 1:
                mask[i : i + length] = b"x" * length
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", mask)
        ]
        yield doc_id, spans, bytes(
            byte
            for byte, is_repeated in zip(data, mask, strict=True)
            if not is_repeated
        )


def brute_force_passages(texts, length):
    tokenized = [tuple(words(text)) for text in texts]
    ngram_counts = Counter(
        tokens[i : i + length]
        for tokens in tokenized
        for i in range(len(tokens) - length + 1)
    )
    for doc_id, tokens in enumerate(tokenized):
        mask = bytearray(len(tokens))
        for i in range(len(tokens) - length + 1):
            if ngram_counts[tokens[i : i + length]] > 1:
                mask[i : i + length] = b"x" * length
        yield doc_id, [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", mask)
        ]


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@pytest.mark.parametrize(
    "text",
    ["a" * 700, "ab" * 300 + "c" + "ab" * 200, generate_text(0, 40) * 5 + "!", "x"],
)
def test_sorted_buckets_concatenate_to_suffix_array(text):
    data = text.encode()
    buckets = sorted_buckets(
        np.frombuffer(data, np.uint8),
        np.arange(len(data)),
        len(data),
        bucket_suffixes=100,
    )
    assert [i for offsets, _ in buckets for i in offsets] == sorted(
        range(len(data)), key=lambda i: data[i:]
    )


@pytest.mark.parametrize("length", [32, 400])
def test_removes_edge_case_and_overlapping_repeats(spark, length):
    base = generate_text(1, 600)
    rng = random.Random(0)
    exact, short, split = (
        generate_text(seed, 200)[:size]
        for seed, size in ((2, length), (3, length - 1), (4, length))
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        base,
        apply_random_edits(base, 1, 4),
        f"<{exact}>",
        f"[{exact}]",
        f"<{short}>",
        f"[{short}]",
    ]
    texts += [
        split,
        split[:20],
        split[20:],
        "a" * length,
        "b" * (length + 1),
        "c" * 5000,
        "xyz " * 700,
    ]
    texts += [
        "ä" + "ö" * 300 + "ü",
        "é" + generate_text(5, 100, "ru") + "é",
        "ũ" + generate_text(5, 100, "ru") + "è",
    ]
    texts += [
        generate_text(6, 20_000) + base[:900],
        generate_text(7, 90) * 2,
        "".join(rng.choices("ab", (30, 1), k=4000)),
    ]
    result = remove_repeated_strings(create_docs_df(spark, texts), min_bytes=length)
    assert_same_rows(result.drop("text"), brute_force(texts, length))


def test_removes_repeats_whose_occurrences_exceed_block_size(spark, as_if_huge):
    passage = generate_text(0, 25)
    texts = [
        f"{generate_text(n, 12)}{passage}{generate_text(-n - 500, 12)}"
        for n in range(1, 150)
    ] + [generate_text(200, 50)] * 80
    docs_df = with_passthrough_columns(
        create_docs_df(spark, texts), "owner", "body", "kept"
    )
    result = remove_repeated_strings(docs_df, min_bytes=100, block_bytes=1000)
    assert_same_rows(
        result.select("doc_id", "removed", "kept"), brute_force(texts, 100)
    )
    assert passthrough_columns_preserved(result, "owner", "body")


def test_removes_all_text_when_every_document_is_duplicated(spark):
    texts = [generate_text(1, 300), generate_text(2, 100)] * 2
    assert_same_rows(
        remove_repeated_strings(create_docs_df(spark, texts)).drop("text"),
        brute_force(texts, 400),
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_strings(create_docs_df(spark, [])).collect() == []


@pytest.mark.parametrize("length", [7, 50])
def test_detects_repeated_passages_by_word_ngrams(spark, length):
    base = generate_text(1, 600)
    rng = random.Random(0)
    exact = generate_text(2, length, "ru")
    short = generate_text(3, length - 1)
    split = generate_text(4, length).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        base,
        apply_random_edits(base, 1, 4),
        f"< {exact} >",
        exact.replace(" ", "\r\n\t"),
    ]
    texts += [
        f"<a {short} b>",
        f"[a {short} b]",
        " ".join(split),
        " ".join(split[:3]),
        " ".join(split[3:]),
    ]
    texts += [
        "a " * length,
        "b " * (length + 1),
        "x y z " * 700,
        base.upper(),
        "c" * 5000,
    ]
    texts += [
        generate_text(6, 20_000) + base[:900],
        generate_text(7, 90) * 2,
        " ".join(rng.choices("de", (30, 1), k=4000)),
    ]
    result = remove_repeated_strings(create_docs_df(spark, texts), passage_words=length)
    expected = zip(
        brute_force(texts, 400), brute_force_passages(texts, length), strict=True
    )
    assert_same_rows(
        result.drop("text"),
        [(*removal, passages) for removal, (_, passages) in expected],
    )


def test_detects_passages_whose_occurrences_exceed_block_size(spark, as_if_huge):
    passage = generate_text(0, 25)
    texts = [
        f"{generate_text(n, 12)} {passage} {generate_text(n + 500, 12)}"
        for n in range(1, 150)
    ] + [generate_text(200, 50)] * 80
    docs_df = with_passthrough_columns(
        create_docs_df(spark, texts), "owner", "body", "passages"
    )
    result = remove_repeated_strings(docs_df, passage_words=20, block_bytes=1000)
    assert_same_rows(
        result.select("doc_id", "passages"), brute_force_passages(texts, 20)
    )
    assert passthrough_columns_preserved(result, "owner", "body")


@pytest.mark.parametrize("texts", [[], [None, "", " "]])
def test_empty_or_blank_input_has_no_passages(spark, texts):
    result = remove_repeated_strings(create_docs_df(spark, texts), passage_words=50)
    assert [row.passages for row in result.collect()] == [[]] * len(texts)


def test_rejects_passage_words_below_minimum(spark):
    with pytest.raises(ValueError, match="passage_words must be at least 7"):
        remove_repeated_strings(create_docs_df(spark, []), passage_words=6)


def test_query_reports_passage_below_removal_threshold(spark, tmp_path):
    passage = " ".join(f"w{n}" for n in range(51))
    texts = [
        f"{generate_text(1, 80)} {passage}",
        f"{passage} {generate_text(2, 80)}",
        generate_text(3, 200),
    ]
    create_docs_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result = queries.repeated_string_removal(spark, str(tmp_path))
    assert_same_rows(
        result.select("doc_id", "n_removed", "n_repeated_words"),
        [(0, 0, 51), (1, 0, 51), (2, 0, 0)],
    )


def test_query_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = [
        doc["text"]
        for doc in sorted(
            read_sample_table(data_dir, "documents"), key=lambda doc: doc["doc_id"]
        )
    ]
    sizes = [len(text.encode()) for text in texts]
    repeated_word_counts = [
        sum(span["end"] - span["start"] for span in spans)
        for _, spans in brute_force_passages(texts, 50)
    ]
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(retained),
            len(spans),
            sha256(retained).hexdigest(),
            repeated_word_counts[doc_id],
        )
        for doc_id, spans, retained in brute_force(texts, 400)
    ]
    assert_same_rows(queries.repeated_string_removal(spark, data_dir), expected)
