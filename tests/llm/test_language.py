from __future__ import annotations

import zlib
from itertools import product

import numpy as np
import pytest

from channelbook.llm import queries
from channelbook.llm.language import (
    viterbi_decode,
    fit_language_model,
    identify_languages,
)
from channelbook.llm.ragged import lengths_to_offsets
from channelbook.session import create_local_df
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    SYLLABLES,
    passthrough_columns_preserved,
    create_docs_df,
    generate_text,
    read_sample_table,
    with_passthrough_columns,
)

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(n, 100, lang), lang) for lang in SYLLABLES for n in range(40)
    ]
    rows += [(None, "xx"), ("no label", None)]
    return fit_language_model(
        create_local_df(spark, rows, LABELLED_SCHEMA), sample_bytes=15_000
    )


def predict_languages(spark, model, texts):
    return (
        identify_languages(create_docs_df(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )


@pytest.mark.parametrize("penalty", [0.0, 0.7, 3.0])
def test_viterbi_path_is_optimal(penalty):
    offsets = lengths_to_offsets([3, 0, 7, 1, 7, 5, 0])
    scores = np.random.default_rng(0).normal(size=(offsets[-1], 3))
    labels = viterbi_decode(scores, offsets, penalty)
    for doc_scores, decoded_path in zip(
        np.split(scores, offsets[1:-1]), np.split(labels, offsets[1:-1]), strict=True
    ):
        path_scores = {
            path: sum(map(np.take, doc_scores, path))
            - penalty * np.count_nonzero(np.diff(path))
            for path in product(range(3), repeat=len(doc_scores))
        }
        assert path_scores[tuple(decoded_path)] == pytest.approx(
            max(path_scores.values())
        )


def test_detects_spans_in_mixed_language_text(spark, model):
    text_by_lang = {
        "de": generate_text(100, 30, "de"),
        "ru": generate_text(101, 1, "ru"),
        "fi": generate_text(102, 90, "fi"),
        "en": generate_text(103, 20),
    }
    text = "🙂 " + ". ".join(text_by_lang.values()) + "!"
    row = predict_languages(spark, model, ["ää", text])[1]
    assert [
        (span.lang, text[span.start : span.end]) for span in row.lang_spans
    ] == list(text_by_lang.items())
    assert row.lang_pred == "fi" and 0.55 < row.score < 0.75


def test_single_foreign_word_in_same_script_does_not_switch_language(spark, model):
    (row,) = predict_languages(
        spark,
        model,
        [
            f"{generate_text(100, 50_000)} {generate_text(101, 1, 'fi')} {generate_text(102, 20)}"
        ],
    )
    assert [span.lang for span in row.lang_spans] == [
        "en"
    ] and row.score == pytest.approx(1)


def test_text_without_letters_or_in_unknown_script_scores_zero(spark, model):
    rows = predict_languages(spark, model, [None, "", "12 ...", "12 ...", "東京 大阪"])
    assert [(row.lang_pred, row.score) for row in rows] == [("und", 0)] * 4 + [
        ("de", 0)
    ]
    assert predict_languages(spark, model, []) == []
    assert passthrough_columns_preserved(
        identify_languages(
            with_passthrough_columns(create_docs_df(spark, ["the"]), "lang", "score"),
            model,
        ),
        "lang",
    )


def test_fit_accepts_empty_input_and_rejects_too_many_languages(spark):
    empty_model = fit_language_model(create_local_df(spark, [], LABELLED_SCHEMA))
    assert_same_rows(
        identify_languages(create_docs_df(spark, ["text"]), empty_model),
        [(0, "text", "und", 0.0, [])],
    )
    with pytest.raises(ValueError, match="more than 1"):
        fit_language_model(
            create_local_df(spark, [("a", "x"), ("b", "y")], LABELLED_SCHEMA),
            max_languages=1,
        )


def test_ties_are_broken_alphabetically(spark):
    tied_model = fit_language_model(
        create_local_df(
            spark, [("same", "b"), ("same", "a"), ("", "c")], LABELLED_SCHEMA
        )
    )
    assert [
        (row.lang_pred, row.score)
        for row in predict_languages(spark, tied_model, ["same"])
    ] == [("a", 0.5)]


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    true_langs = {
        doc["doc_id"]: doc["lang"] for doc in read_sample_table(sample_dir, "documents")
    }
    rows = queries.document_languages(spark, sample_dir).collect()
    assert {(row.doc_id, row.held_out) for row in rows} == {
        (n, zlib.crc32(str(n).encode()) % 4 == 2) for n in true_langs
    }
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [row.lang_pred == true_langs[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )
