"""PII detection and redaction using fixed rules and a semi-Markov conditional random field (CRF).

Every candidate segment is scored. Segments whose scores prove they cannot be entities are pruned before decoding,
which gives the same result as decoding each text in full.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelbook.functions.columns import to_column
from channelbook.llm.frames import map_texts, with_fields
from channelbook.llm.pii_examples import generate_labelled_examples
from channelbook.llm.pii_features import MAX_ENTITY_TOKENS, TokenBatch
from channelbook.llm.pii_rules import RULE_KINDS, Span, find_rule_spans
from channelbook.llm.semi_crf import Lattice, SemiCrf

_SPAN = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "by_rule": pa.bool_()}
)
_RESULT = "struct<pii_spans:array<struct<kind:string, start:long, end:long, by_rule:boolean>>, redacted:string>"
_TOKENS_AT_ONCE = 50_000


@dataclass(frozen=True)
class PiiModel:
    """A semi-Markov CRF whose label ``i + 1`` maps to ``kinds[i]``."""

    kinds: list[str]
    field: SemiCrf


def fit_pii_model(
    examples: Sequence[tuple[str, Sequence[Span]]], *, max_examples: int = 20_000
) -> PiiModel:
    """Train on the first ``max_examples`` short texts and their entity spans (start, end, kind; code point offsets).

    An example is skipped if it has no tokens or if any of its entities is not a candidate segment.
    """
    examples = examples[:max_examples]
    kinds = sorted({kind for _, spans in examples for _, _, kind in spans})
    tokens = TokenBatch([text for text, _ in examples])
    lattices, entities = [], []
    for offset, lattice in tokens.lattice(0, len(tokens)).stretches():
        stops = lattice.starts + lattice.lengths
        rows, *char_bounds = tokens.locate(
            offset + lattice.starts, offset + stops
        ).T.tolist()
        segments = zip(lattice.starts.tolist(), stops.tolist(), strict=True)
        candidates, (_, spans) = (
            dict(zip(zip(*char_bounds, strict=True), segments, strict=True)),
            examples[rows[0]],
        )
        if all((start, end) in candidates for start, end, _ in spans):
            lattices.append(lattice)
            entities.append(
                [
                    (*candidates[start, end], kinds.index(kind) + 1)
                    for start, end, kind in spans
                ]
            )
    return PiiModel(kinds, SemiCrf.fit(lattices, entities, len(kinds) + 1))


@cache
def default_pii_model() -> PiiModel:
    """Return a model trained on 3,000 synthetic sentences from the `pii_examples` templates."""
    return fit_pii_model(generate_labelled_examples(3000))


def find_personal_data(
    docs: DataFrame, model: PiiModel | None = None, *, text: str = "text"
) -> DataFrame:
    """Add ``pii_spans`` (kind, start, end, by_rule) and ``redacted``, the text with those spans replaced by ``[KIND]``.

    Offsets are in code points, end exclusive. All `pii_rules` matches are reported, even if they overlap. Model
    predictions are included only if they overlap no rule match. Spans are sorted by start, then by `RULE_KINDS` order.

    - Null or empty texts have no spans and are returned unchanged. Long texts are scanned without truncation.
    - Each row is processed independently, so there is no shuffle. Empty input returns an empty DataFrame.
    - Other columns are preserved unless their names collide with an output column.
    """
    model = model or default_pii_model()
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.kinds, vars(model.field))
    )

    def detect_pii(texts: pa.Array) -> pa.Array:
        kinds, crf_params = broadcast_model.value
        return _detect_and_redact(texts, PiiModel(kinds, SemiCrf(**crf_params)))

    annotated_df = with_fields(docs, map_texts(detect_pii, _RESULT, to_column(text)))
    return annotated_df.withColumn("redacted", F.coalesce("redacted", to_column(text)))


def predict_spans(texts: Sequence[str], model: PiiModel) -> list[list[Span]]:
    """Return the model's predicted entity spans for each text, without adding rule matches."""
    spans: list[list[Span]] = [[] for _ in texts]
    tokens = TokenBatch(texts)
    sublattices = _build_candidate_lattice(tokens, model.field).stretches()
    decoded = model.field.best_entities([lattice for _, lattice in sublattices])
    entities = [
        (offset + start, offset + stop, label)
        for (offset, _), segments in zip(sublattices, decoded, strict=True)
        for start, stop, label in segments
    ]
    starts, stops, labels = np.array(entities, np.intp).reshape(-1, 3).T
    for (row, start, end), label in zip(
        tokens.locate(starts, stops).tolist(), labels, strict=True
    ):
        spans[row].append((start, end, model.kinds[label - 1]))
    return spans


def _build_candidate_lattice(tokens: TokenBatch, crf: SemiCrf) -> Lattice:
    """Build the pruned lattice for decoding. Windows overlap so each segment and its next token fit in one window."""
    offsets = range(0, len(tokens), _TOKENS_AT_ONCE)
    window_size = _TOKENS_AT_ONCE + MAX_ENTITY_TOKENS
    windows = crf.contenders(
        tokens.lattice(offset, min(offset + window_size, len(tokens)))
        for offset in offsets
    )
    candidates = [
        (offset + part.starts, part.lengths, part.features)
        for offset, part in zip(offsets, windows, strict=True)
    ]
    return Lattice(len(tokens), *map(np.concatenate, zip(*candidates, strict=True)))


def _detect_and_redact(texts: pa.Array, model: PiiModel) -> pa.Array:
    """Return the PII spans and redacted text for each row. The redacted text is null if there are no spans."""
    decoded = [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    spans = [[]] * len(texts)
    redacted = [None] * len(texts)
    for row, (text, model_spans) in enumerate(
        zip(decoded, predict_spans(decoded, model), strict=True)
    ):
        rule_spans, rule_mask = find_rule_spans(text), np.zeros(len(text), bool)
        for start, end, _ in rule_spans:
            rule_mask[start:end] = True
        row_spans = [(kind, start, end, True) for start, end, kind in rule_spans]
        row_spans += [
            (kind, start, end, False)
            for start, end, kind in model_spans
            if not rule_mask[start:end].any()
        ]
        if row_spans:
            spans[row] = sorted(
                row_spans,
                key=lambda span: (span[1], span[3] and RULE_KINDS.index(span[0])),
            )
            redacted[row] = _redact(text, spans[row])
    fields = [pa.array(spans, pa.list_(_SPAN)), pa.array(redacted, pa.string())]
    return pa.StructArray.from_arrays(fields, ["pii_spans", "redacted"])


def _redact(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
