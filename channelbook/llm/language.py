"""Language identification, including per-span labels for multilingual text.

A word's Unicode script determines its candidate languages, which are scored with a character n-gram naive Bayes model.
Viterbi decoding then finds the best label sequence for the whole text, with a penalty for each language switch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelbook.functions.columns import to_column
from channelbook.llm import ragged
from channelbook.llm.characters import (
    LETTER,
    byte_classes,
    class_table,
    code_point_table,
)
from channelbook.llm.frames import map_texts, with_fields
from channelbook.session import create_local_df

UNDETERMINED = "und"

# Supported Unicode scripts. All other scripts share one additional bucket.
SCRIPTS = """
    Arabic Armenian Bengali Cyrillic Devanagari Ethiopic Georgian Greek Gujarati Gurmukhi Han Hangul Hebrew Hiragana
    Kannada Katakana Khmer Lao Latin Malayalam Myanmar Sinhala Tamil Telugu Thai Tibetan
""".split()

_FEATURE_BITS = 18
_MAX_NGRAM_LENGTH = 4
_SMOOTHING_WEIGHT = 0.005
_MIN_SCRIPT_SHARE = 0.02
# Cap the per-word penalty for languages that use the word's script, since it may be a proper name or a loanword.
_MIN_WORD_SCORE = -6.0
_WRONG_SCRIPT_SCORE = -1000.0
# Viterbi steps are vectorized across all texts in a chunk, so larger chunks are more efficient.
_CHUNK_BYTES = 4 << 20
_RESULT_SCHEMA = "struct<lang_pred:string, score:double, lang_spans:array<struct<start:long, end:long, lang:string>>>"


@dataclass(frozen=True)
class LanguageModel:
    """Model parameters. Both arrays have one column per language, sorted alphabetically. Uses 1 MiB per language."""

    languages: list[str]
    feature_log_probabilities: np.ndarray
    uses_script: np.ndarray


def fit_language_model(
    labelled: DataFrame,
    *,
    sample_bytes: int = 8 << 20,
    max_languages: int = 256,
    text: str = "text",
    lang: str = "lang",
) -> LanguageModel:
    """Fit each language in a separate task, on a hash-based sample of whole texts totalling about ``sample_bytes``.

    Rows with a null text or label are dropped, and the sample is deduplicated. To bound the model size, more than
    ``max_languages`` distinct labels raise a ValueError. Empty input returns a model with no languages.
    """
    spark = labelled.sparkSession
    df = labelled.select(
        to_column(lang).cast("string").alias("lang"), to_column(text).alias("text")
    ).dropna()
    df = df.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64("text"), 11) / float(2**53)
    )
    # Always include the text with the lowest draw, so each language is sampled regardless of text length.
    fraction = F.greatest(
        sample_bytes / (F.sum(F.octet_length("text")) + 1), F.min("draw")
    )
    fractions = df.groupBy("lang").agg(fraction).take(max_languages + 1)
    if len(fractions) > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")
    sample_df = df.join(
        F.broadcast(create_local_df(spark, fractions, "lang string, share double")),
        "lang",
    )
    sample_df = (
        sample_df.where(F.col("draw") <= F.col("share"))
        .select("lang", "text")
        .distinct()
    )
    broadcast_tables = spark.sparkContext.broadcast((class_table(), _script_table()))

    def fit_group(group: pa.Table) -> pa.Table:
        features, scripts = _fit_language(
            group["text"].combine_chunks(), *broadcast_tables.value
        )
        return pa.table(
            {
                "lang": group["lang"][:1],
                "features": [features.tobytes()],
                "scripts": [scripts.tobytes()],
            }
        )

    profiles_df = sample_df.groupBy("lang").applyInArrow(
        fit_group, "lang string, features binary, scripts binary"
    )
    profiles = sorted(profiles_df.collect())
    features = np.frombuffer(
        b"".join(row.features for row in profiles), np.float32
    ).reshape(-1, 1 << _FEATURE_BITS)
    scripts = np.frombuffer(b"".join(row.scripts for row in profiles), bool).reshape(
        -1, len(SCRIPTS) + 1
    )
    return LanguageModel(
        [row.lang for row in profiles], features.T.copy(), scripts.T.copy()
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    switch_penalty: float = 10.0,
    text: str = "text",
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_spans`` (start, end, lang; code point offsets, end exclusive).

    The predicted language is the one whose spans contain the most letters, measured in bytes. The score is that
    fraction of the letters times the model's confidence in those words. Letters in a script that no language uses do
    not count toward any language.

    - Null texts and texts without letters get ``und``, score 0 and no spans, as do all texts if the model is empty.
    - Ties are broken alphabetically by language.
    - Each row is scored independently on its full text, so there is no shuffle. Empty input returns an empty DataFrame.
    - Other columns are preserved unless their names collide with an output column.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (vars(model), class_table(), _script_table())
    )

    def identify(texts: pa.Array) -> pa.Array:
        model_fields, classes, scripts = broadcast_model.value
        return _identify_batch(
            texts, LanguageModel(**model_fields), classes, scripts, switch_penalty
        )

    # Each task holds a word-by-language score matrix, so reduce the chunk size as the language count grows.
    chunk_bytes = _CHUNK_BYTES * 8 // max(8, len(model.languages))
    return with_fields(
        docs, map_texts(identify, _RESULT_SCHEMA, to_column(text), chunk_bytes)
    )


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the Viterbi path through each text's rows of ``scores``, where each label switch costs ``penalty``.

    Texts are decoded as one batch, sorted longest first, so the active texts at each step form a prefix of the batch.
    """
    lengths = np.diff(offsets)
    starts = offsets[:-1][np.argsort(-lengths, kind="stable")]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = ragged.lengths_to_offsets(active_counts)
    word_indices = starts[
        ragged.concat_ranges(0, active_counts)
    ] + ragged.offsets_to_row_indices(step_offsets)
    step_bounds = list(
        zip(step_offsets[:-1].tolist(), step_offsets[1:].tolist(), strict=True)
    )

    # Best cumulative score for each label at each word, relative to the top-scoring label.
    relative_scores = np.ascontiguousarray(scores[word_indices].T)
    prev_scores = np.zeros((scores.shape[1], len(lengths)), scores.dtype)
    for start, stop in step_bounds:
        step_scores = relative_scores[:, start:stop]
        step_scores += prev_scores[:, : stop - start]
        step_scores -= np.maximum.reduce(step_scores)
        prev_scores = np.maximum(step_scores, -penalty)

    path = relative_scores.argmax(axis=0)
    keeps_label = relative_scores >= -penalty
    columns = np.arange(len(scores))
    next_labels = path[:0]
    for start, stop in reversed(step_bounds):
        continuing = slice(start, start + len(next_labels))
        np.copyto(
            path[continuing],
            next_labels,
            where=keeps_label[next_labels, columns[continuing]],
        )
        next_labels = path[start:stop]
    labels = np.empty_like(path)
    labels[word_indices] = path
    return labels


class _Words:
    """The words (letter runs) in a batch. Distinct words are stored as space-delimited lowercase code points."""

    def __init__(self, texts: pa.Array, classes: np.ndarray, scripts: np.ndarray):
        self.data, self.text_offsets = ragged.text_bytes(texts)
        self.starts, self.lengths = ragged.true_runs(
            byte_classes(self.data, classes) == LETTER, self.text_offsets
        )
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.spelling, distinct_hashes = pd.factorize(
            ragged.hash_byte_ranges(self.data, self.starts, self.lengths)
        )
        representatives = np.empty(len(distinct_hashes), np.int64)
        representatives[self.spelling] = np.arange(len(self.starts))

        padded_lengths = self.lengths[representatives] + 1
        padded_bytes = self.data.take(
            ragged.concat_ranges(self.starts[representatives], padded_lengths),
            mode="clip",
        )
        padded_bytes[np.cumsum(padded_lengths) - 1] = ord(" ")
        vocab_text = " " + padded_bytes.tobytes().decode(errors="replace").lower()
        self.points = np.frombuffer(vocab_text.encode("utf-32-le"), "<u4")
        self.spaces = np.flatnonzero(self.points == ord(" "))
        self.scripts = scripts[self.points[self.spaces[:-1] + 1]]

    def ngrams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n, yield the n-gram feature at every position and a mask of those within one space-padded word."""
        hashes = np.zeros(len(self.points), np.uint32)
        within_word = np.ones(len(self.points), bool)
        for n in range(_MAX_NGRAM_LENGTH):
            next_chars = np.roll(self.points, -n)
            hashes = (hashes ^ (hashes >> 15) ^ next_chars) * np.uint32(0x9E3779B1)
            yield hashes[:-1] >> (32 - _FEATURE_BITS), within_word[:-1]
            if n:
                within_word = within_word & (next_chars != ord(" "))


@cache
def _script_table() -> np.ndarray:
    return code_point_table(
        {
            script_id: rf"\p{{Script={name}}}"
            for script_id, name in enumerate(SCRIPTS, 1)
        }
    )


def _fit_language(
    texts: pa.Array, classes: np.ndarray, scripts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    feature_counts = np.zeros(1 << _FEATURE_BITS)
    script_counts = np.zeros(len(SCRIPTS) + 1)
    for chunk in ragged.chunk_slices(texts):
        words = _Words(texts[chunk], classes, scripts)
        word_counts = np.bincount(words.spelling)
        script_counts += np.bincount(words.scripts, word_counts, len(script_counts))
        position_weights = np.repeat(word_counts, np.diff(words.spaces))
        for features, within_word in words.ngrams():
            feature_counts += np.bincount(
                features, position_weights * within_word, len(feature_counts)
            )
    probs = (1 - _SMOOTHING_WEIGHT) * feature_counts / max(
        feature_counts.sum(), 1
    ) + _SMOOTHING_WEIGHT / len(feature_counts)
    return (
        np.log(probs).astype(np.float32),
        script_counts > _MIN_SCRIPT_SHARE * script_counts.sum(),
    )


def _score_distinct_words(words: _Words, model: LanguageModel) -> np.ndarray:
    """Score each distinct word per language, relative to its best language. All tie if none uses the word's script."""
    log_probs = model.feature_log_probabilities
    position_scores = sum(
        log_probs.take(features, axis=0) * mask[:, None]
        for features, mask in words.ngrams()
    )
    # Normalize for overlap: each character is counted once per n-gram length.
    scores = np.add.reduceat(position_scores, words.spaces[:-1]) / _MAX_NGRAM_LENGTH
    is_candidate = (model.uses_script | ~model.uses_script.any(axis=1, keepdims=True))[
        words.scripts
    ]
    scores -= np.where(is_candidate, scores, -np.inf).max(axis=1, keepdims=True)
    return np.where(
        is_candidate, np.maximum(scores, _MIN_WORD_SCORE), _WRONG_SCRIPT_SCORE
    )


def _identify_batch(
    texts: pa.Array,
    model: LanguageModel,
    classes: np.ndarray,
    scripts: np.ndarray,
    penalty: float,
) -> pa.Array:
    lang_names = pa.array([*model.languages, UNDETERMINED])
    n_languages = len(model.languages)
    words = _Words(
        texts if n_languages else pa.nulls(len(texts), pa.string()), classes, scripts
    )
    row_indices = ragged.offsets_to_row_indices(words.offsets)
    predictions = np.full(len(texts), n_languages)
    text_scores = np.zeros(len(texts))
    labels = np.zeros_like(row_indices)
    if len(row_indices):
        scores = _score_distinct_words(words, model).take(words.spelling, axis=0)
        labels = viterbi_decode(scores, words.offsets, penalty)
        nonempty_rows = np.flatnonzero(np.diff(words.offsets))
        row_starts = words.offsets[nonempty_rows]
        known_script_bytes = (
            words.lengths * model.uses_script.any(axis=1)[words.scripts][words.spelling]
        )
        lang_bytes = np.bincount(
            row_indices * n_languages + labels,
            known_script_bytes,
            len(texts) * n_languages,
        )
        lang_bytes = lang_bytes.reshape(-1, n_languages)[nonempty_rows]
        predictions[nonempty_rows] = lang_bytes.argmax(axis=1)
        logits = np.add.reduceat(
            scores * (labels == predictions[row_indices])[:, None],
            row_starts,
            dtype=np.float64,
        )
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        confidence = odds[
            np.arange(len(nonempty_rows)), predictions[nonempty_rows]
        ] / odds.sum(axis=1)
        text_scores[nonempty_rows] = (
            confidence
            * lang_bytes.max(axis=1)
            / np.add.reduceat(words.lengths, row_starts)
        )
    spans = _build_spans(words, row_indices, labels, lang_names)
    return ragged.struct_array(
        lang_pred=lang_names.take(predictions), score=text_scores, lang_spans=spans
    )


def _build_spans(
    words: _Words, row_indices: np.ndarray, labels: np.ndarray, lang_names: pa.Array
) -> pa.Array:
    is_span_start = ragged.run_starts(labels) | ragged.run_starts(row_indices)
    first_words = np.flatnonzero(is_span_start)
    last_words = np.flatnonzero(np.roll(is_span_start, -1))
    continuation_offsets = np.flatnonzero(words.data & 0xC0 == 0x80)

    def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    text_starts = to_code_point_offsets(words.text_offsets[row_indices[first_words]])
    spans = ragged.struct_array(
        start=to_code_point_offsets(words.starts[first_words]) - text_starts,
        end=to_code_point_offsets(words.starts[last_words] + words.lengths[last_words])
        - text_starts,
        lang=lang_names.take(labels[first_words]),
    )
    return ragged.list_array(spans, np.searchsorted(first_words, words.offsets))
