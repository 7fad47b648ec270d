"""All names, addresses, numbers and credentials in these tests are synthetic."""

from __future__ import annotations

import re
import zlib
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from channelbook.llm import pii, queries
from channelbook.llm.pii import default_pii_model, find_personal_data, predict_spans
from channelbook.llm.pii_examples import generate_labelled_examples
from channelbook.llm.pii_features import (
    LEXICON,
    MAX_ENTITY_TOKENS,
    ROLE_BY_WORD,
    TOKEN,
    TokenBatch,
    short_word_shape,
    word_shape,
)
from channelbook.llm.pii_rules import RULE_KINDS, rule_kind, find_rule_spans
from channelbook.llm.semi_crf import N_FEATURES, Lattice, SemiCrf
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    passthrough_columns_preserved,
    create_docs_df,
    generate_text,
    read_sample_table,
    with_passthrough_columns,
)

FRAGMENTS = [*"@@..-+_ (aé0", "a.b", "1.2", "256", "0000", "4242", "+1"]
WORDS = [
    *",.'\"\\@\n\t İ²🙂",
    " ",
    "DR",
    " Jane",
    " roe",
    " pwd",
    " May",
    "(at)",
    "+1 ",
    "4242 ",
    "a@b.c",
    "x9Y8z7",
]
INJECTED_PII_PATTERNS = {
    "secret": r'AKIA[A-Z0-9]{16}|(?i:(?<=password=)|(?<=token = "))\w+',
    "phone": r"\+1 \(\d{3}\) \d{3}-\d{4}",
    "card": r"\b\d{16}\b",
}


def reference_rule_spans(text):
    def extract_digits(match):
        return [int(c) for c in match if c.isdigit()]

    def passes_luhn(match):
        return (
            sum(
                d if i % 2 == 0 else 2 * d - 9 * (d > 4)
                for i, d in enumerate(extract_digits(match)[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 12 <= len(extract_digits(match)) <= 19 and passes_luhn(match),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (*m.span(), kind)
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_linear_time_rules_match_reference_regexes(text):
    assert find_rule_spans(text) == reference_rule_spans(text)


def segmentations(start, n_tokens):
    if start == n_tokens:
        yield []
    for stop in range(start + 1, min(start + 3, n_tokens) + 1):
        for label in range(stop > start + 1, 3):
            yield from (
                [(start, stop, label), *rest] for rest in segmentations(stop, n_tokens)
            )


@pytest.mark.parametrize("seed", range(5))
def test_decoding_and_gradient_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    crf = SemiCrf(rng.normal(size=(N_FEATURES, 3)), rng.normal(size=(3, 3)))
    lattices = []
    best_entities = []
    expected_feature_gradient = np.zeros((N_FEATURES, 3))
    expected_transition_gradient = np.zeros((3, 3))
    for n in (1, 6, 4):
        starts, stops = np.array(
            [(a, b) for a in range(n) for b in range(a + 1, min(a + 3, n) + 1)]
        ).T
        lattices.append(
            Lattice(n, starts, stops - starts, (100 * n + 10 * starts + stops)[:, None])
        )
        paths = list(segmentations(0, n))
        encoded_paths = [
            (
                [100 * n + 10 * a + b for a, b, _ in path],
                [0] + [label for *_, label in path],
            )
            for path in paths
        ]
        potentials = np.exp(
            [
                crf.weights[f, y[1:]].sum() + crf.transitions[y[:-1], y[1:]].sum()
                for f, y in encoded_paths
            ]
        )
        best_entities.append(
            [segment for segment in paths[potentials.argmax()] if segment[2]]
        )
        for (features, labels), residual in zip(
            encoded_paths,
            (potentials == potentials.max()) - potentials / potentials.sum(),
            strict=True,
        ):
            np.add.at(expected_feature_gradient, (features, labels[1:]), residual)
            np.add.at(expected_transition_gradient, (labels[:-1], labels[1:]), residual)
    assert crf.best_entities(lattices) == best_entities
    active_features, feature_gradient, transition_gradient = crf.gradient(
        lattices, best_entities
    )
    assert np.allclose(
        feature_gradient, expected_feature_gradient[active_features]
    ) and np.allclose(transition_gradient, expected_transition_gradient)


def test_model_is_accurate_on_held_out_sentences():
    texts, labelled_spans = zip(*generate_labelled_examples(1000, seed=1), strict=True)
    expected, predicted = (
        {(row, *span) for row, spans in enumerate(spans_by_row) for span in spans}
        for spans_by_row in (labelled_spans, predict_spans(texts, default_pii_model()))
    )
    assert len(expected & predicted) >= 0.95 * max(len(expected), len(predicted))


def reference_lattice(text, tokens):
    """Build the full lattice for a text, computing features for one candidate segment at a time."""
    words = [token[0].lower() for token in tokens]
    shapes = [word_shape(token[0]) for token in tokens]
    tags = [
        ROLE_BY_WORD.get(word) or short_word_shape(shape)
        for word, shape in zip(words, shapes, strict=True)
    ]
    is_word = [len(word) > 1 or word.isalnum() for word in words]

    starts, lengths, features = [], [], []
    for start in range(len(tokens)):
        prev_tags = tags[max(0, start - 3) : start]
        cue = next(
            (
                " ".join(prev_tags[i:])
                for i in reversed(range(len(prev_tags)))
                if prev_tags[i] in LEXICON
            ),
            "",
        )
        prev_word = words[start - 1] if start else ""
        for stop in range(
            start + 1,
            min(start + (MAX_ENTITY_TOKENS if is_word[start] else 1), len(tokens)) + 1,
        ):
            if stop > start + 1 and not is_word[stop - 1]:
                if words[stop - 1] == ",":
                    continue
                break
            span_tags = " ".join(tags[start:stop])
            span_shape = " ".join(shapes[start:stop])
            next_tag = tags[stop] if stop < len(tokens) else ""
            may_match_rule = (
                "@" in span_shape or span_shape[0] in "+9" and span_shape[-1] == "9"
            )
            matched_kind = (
                rule_kind(text[tokens[start].start() : tokens[stop - 1].end()])
                if may_match_rule
                else None
            )
            feature_values = (
                stop - start,
                span_tags,
                span_shape if len(span_shape) < 32 else "",
                (span_tags, span_shape.count("9") if "mixed" not in span_tags else 0),
                (span_tags, cue),
                (span_tags, cue.partition(" ")[0]),
                (span_tags, prev_word),
                (span_tags, next_tag),
                (tags[start], prev_tags[-1:]),
                (tags[start], cue),
                (tags[stop - 1], next_tag),
                (words[start][:3], min(len(span_shape) // 8, 2), stop - start),
                (tokens[start][0][:4], len(span_shape)),
                (matched_kind, min(span_shape.count("9") // 4, 4)),
            )
            starts.append(start)
            lengths.append(stop - start)
            features.append(
                [
                    zlib.crc32(str(value).encode(), slot)
                    for slot, value in enumerate(feature_values)
                ]
            )
    return Lattice(
        len(tokens),
        np.array(starts),
        np.array(lengths),
        np.array(features) % N_FEATURES,
    )


def reference_model_spans(text, model):
    if not (tokens := list(TOKEN.finditer(text))):
        return []
    (entities,) = model.field.best_entities([reference_lattice(text, tokens)])
    return [
        (tokens[start].start(), tokens[stop - 1].end(), model.kinds[label - 1])
        for start, stop, label in entities
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(WORDS), max_size=25).map("".join), max_size=4))
def test_batch_features_match_per_segment_reference(texts):
    batch = TokenBatch(texts)
    expected_lattices = [
        reference_lattice(text, tokens)
        for text in texts
        if (tokens := list(TOKEN.finditer(text)))
    ]
    for (_, lattice), expected in zip(
        batch.lattice(0, len(batch)).stretches(), expected_lattices, strict=True
    ):
        np.testing.assert_equal(vars(lattice), vars(expected))


@pytest.mark.parametrize(("noise", "window"), [(0, 50_000), (0, 23), (0.5, 23)])
def test_pruned_decoding_matches_full_decoding(monkeypatch, noise, window):
    monkeypatch.setattr(pii, "_TOKENS_AT_ONCE", window)
    rng = np.random.default_rng(0)
    base_model = default_pii_model()
    crf = SemiCrf(
        *(
            weights + rng.normal(0, noise, weights.shape)
            for weights in vars(base_model.field).values()
        )
    )
    model, texts = pii.PiiModel(base_model.kinds, crf), [
        text for text, _ in generate_labelled_examples(100, seed=2)
    ]
    texts += [
        *map(str.swapcase, texts),
        " ".join(texts),
        generate_text(0, 500),
        "",
        " ",
    ]
    assert predict_spans(texts, model) == [
        reference_model_spans(text, model) for text in texts
    ]


def test_detects_entities_without_digits_after_case_insensitive_cues(spark):
    redactions = {
        f"{cue} Jane Roe": f"{cue} [NAME]"
        for cue in ("Ask DR.", "ask dr.", "NAME:", "avec madame")
    }
    redactions |= {
        f"{cue}: xKqTbWmZrLpVnHsd": f"{cue}: [SECRET]" for cue in ("pwd", "api_key")
    }
    redactions |= {
        f"7 {generate_text(0, 200)}\n{text}": f"7 {generate_text(0, 200)}\n{redacted}"
        for text, redacted in redactions.items()
    }
    result = find_personal_data(create_docs_df(spark, list(redactions)))
    assert_same_rows(
        result.select("doc_id", "redacted"), enumerate(redactions.values())
    )


def test_redacts_entities_and_preserves_non_pii_text(spark):
    long_text = generate_text(0, 100_000)
    redactions = {
        "é🙂 write to jo.roe@example.org, or 10.0.0.1.": "é🙂 write to [EMAIL], or [IP].",
        "Pay with 4242 4242 4242 4242 today": "Pay with [CARD] today",
        "1.2.3.4@example.org overlaps": "[EMAIL] overlaps",
        "Ask Dr. Jane Roe about it, or call 202-555-0143 now.": "Ask Dr. [NAME] about it, or call [PHONE] now.",
        "They were born on 1984-03-09 and live near 12 Elm Street.": (
            "They were born on [BIRTH_DATE] and live near [ADDRESS]."
        ),
        "login with password=0a1b2c3d4e5f6a7b8c please": "login with password=[SECRET] please",
        f"{long_text} SSN 000-12-3456": f"{long_text} SSN [NATIONAL_ID]",
    }
    non_pii_texts = [
        *EDGE_CASE_TEXTS,
        "Version 2.0 was released on 2021-05-04.",
        "See pages 10-12.",
    ]
    non_pii_texts += ["7" * 50_000, "a" * 50_000 + "@"]
    texts = [*redactions, *non_pii_texts] * 2
    result = find_personal_data(
        with_passthrough_columns(create_docs_df(spark, texts), "kind", "redacted")
    )
    assert_same_rows(
        result.select("doc_id", "redacted"),
        enumerate(redactions.get(text, text) for text in texts),
    )
    assert_same_rows(
        result.filter("doc_id = 2").first().pii_spans,
        [("email", 0, 19, True), ("ip", 0, 7, True)],
    )
    assert passthrough_columns_preserved(result, "kind")
    assert find_personal_data(create_docs_df(spark, [])).collect() == []


def test_query_keeps_all_rule_spans_and_adds_only_missed_pii(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_sample_table(data_dir, "documents")
    }
    for row in queries.personal_data_spans(spark, data_dir).collect():
        text = texts.pop(row.doc_id)
        rule_spans = sorted(
            reference_rule_spans(text) if re.search("[0-9@]", text) else [],
            key=lambda span: span[0],
        )
        serialized_rule_spans = [
            f"{kind}:{start}:{end}" for start, end, kind in rule_spans
        ]
        assert (
            row.base_sha256
            == sha256(",".join(serialized_rule_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span[2] == kind for span in rule_spans)
            for kind in RULE_KINDS
        )
        # The rules do not detect secrets, and they miss phone or card numbers adjacent to other digits. A 16-digit
        # number that fails the Luhn check is not a card number and must not be flagged.
        missed_spans = [
            f"{kind}:{match.start()}:{match.end()}"
            for kind, pattern in INJECTED_PII_PATTERNS.items()
            for match in re.finditer(pattern, text)
            if kind != "card" or reference_rule_spans(match[0])
            if not any(
                start < match.end() and match.start() < end
                for start, end, _ in rule_spans
            )
        ]
        assert set(filter(None, row.spans.split(","))) == {
            *serialized_rule_spans,
            *missed_spans,
        }
    assert not texts
