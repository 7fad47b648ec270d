from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from channelbook.llm import queries
from channelbook.llm.quality_rules import COUNTS, Rule, apply_quality_rules
from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    passthrough_columns_preserved,
    create_docs_df,
    generate_text,
    read_sample_table,
    with_passthrough_columns,
    words,
)


def brute_force(text):
    tokens = words(text)
    trigrams = list(zip(tokens, tokens[1:], tokens[2:], strict=False))
    trigram_counts = Counter(trigrams)
    lines = [line for line in (text or "").split("\n") if words(line)]
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "ab c d a bc d",
        generate_text(0, 200_000),
        "x " * 100_000,
    ]
    texts += ["".join(rng.choices("aAb#é  \n\r", k=n)) for n in range(150)]
    result = apply_quality_rules(create_docs_df(spark, texts)).select(
        "doc_id", *COUNTS[:5]
    )
    assert_same_rows(result, [(n, *brute_force(text)) for n, text in enumerate(texts)])


def test_low_quality_texts_fail_expected_rules(spark):
    lines = [f"The {generate_text(n, 9)} of" for n in range(10)]
    clean_text = "\n".join(lines)
    cases = {
        clean_text: [],
        lines[0]: ["n_words"],
        f"{clean_text} {clean_text.replace(chr(10), ' ')}": ["repeat_word_ratio"],
        clean_text + " " + "z" * 1000: ["mean_word_length"],
        clean_text + " " + "#" * 12: ["symbols_per_word"],
        generate_text(0, 100): ["stop_word_ratio"],
        clean_text.upper() + " the of and": ["capital_ratio"],
        clean_text
        + "".join(f"\nmenu\nmenu\nmenu\n{n}" for n in range(9)): ["dup_line_ratio"],
        "\n".join(f"- {line}" for line in lines): ["bullet_line_ratio"],
        "\n".join(f"{line}... " for line in lines): ["ellipsis_line_ratio"],
        None: ["n_words"],
    }
    result = apply_quality_rules(create_docs_df(spark, cases)).select(
        "text", "failed_rules", "kept"
    )
    assert_same_rows(
        result,
        [
            (text, failed_rules, not failed_rules)
            for text, failed_rules in cases.items()
        ],
    )


def test_bounds_are_inclusive_and_outputs_overwrite_existing_columns(spark):
    docs = with_passthrough_columns(
        create_docs_df(spark, ["a", "a b", "a b c", "a b c d"]), "words", "kept"
    )
    result = apply_quality_rules(docs, [Rule("n_words", 2, 3)])
    assert_same_rows(result.where("kept").select("doc_id"), [(1,), (2,)])
    assert passthrough_columns_preserved(result, "words")
    assert apply_quality_rules(create_docs_df(spark, []), []).collect() == []
    with pytest.raises(ValueError, match="unknown measure"):
        Rule("beauty", least=1)


def test_query_matches_labels_without_python_udfs_or_shuffle(spark, sample_dir):
    result = queries.document_quality(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Pandas|Exchange|Generate", get_physical_plan(result)
    )
    rows = {row.doc_id: row for row in result.collect()}
    assert all(
        rows[doc["doc_id"]][1:6] == brute_force(doc["text"])
        for doc in read_sample_table(sample_dir, "documents")
    )
    assert not any(row.kept and row.base_failed for row in rows.values())
    labels = [
        label
        for label in read_sample_table(sample_dir, "labels")
        if not rows[label["doc_id"]].base_failed
    ]
    assert sum(
        rows[label["doc_id"]].kept == label["quality"] for label in labels
    ) >= 0.99 * len(labels)
