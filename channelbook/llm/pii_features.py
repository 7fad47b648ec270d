"""Vectorized candidate segment generation and feature extraction.

Each feature is the CRC-32 of a value's string form, seeded with the feature index. The checksum of a concatenation can
be derived from those of its parts, so only distinct words and shapes are hashed individually. The rest is computed
with array lookups.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Sequence
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa

from channelbook.llm.pii_rules import RULE_KINDS, rule_kind
from channelbook.llm.semi_crf import N_FEATURES, Lattice

MAX_ENTITY_TOKENS = 6

# Cue words that precede or appear within an entity, keyed by role.
LEXICON = {
    "title": "dr frau herr madame mme monsieur mr mrs ms prof sr sra",
    "name": "name",
    "secret": "access_token api_key apikey bearer passwd password pwd secret token",
    "phone": "call fax mobile phone tel telefon",
    "birth": "birth birthday born dob geboren",
    "identity": "passport ssn",
    "street": "avenue boulevard drive lane road street",
    "month": "january february march april may june july august september october november december",
}
ROLE_BY_WORD = {word: role for role, words in LEXICON.items() for word in words.split()}
TOKEN = re.compile(
    r"[\[(](?:at|dot)[\])]|\(\d+\)|\+?\w+(?:(?:[-.@+%/]|::?)\w+)*|[^\w\s]|\n"
)

_CUE_TOKENS = 3
_SPACED_TOKEN = re.compile(rf"[^\S\n]*(?:{TOKEN.pattern}|\Z)")
_REPEATS = re.compile(r"(.)\1+")
_RULE_LABELS = (None, *RULE_KINDS)


class TokenBatch:
    """A flat token sequence for a batch of texts, padded with empty tokens so features never cross text boundaries."""

    def __init__(self, texts: Sequence[str]):
        pad = [""] * _CUE_TOKENS
        raw_ids, raw_tokens = _factorize(
            chain(
                pad,
                chain.from_iterable(
                    _SPACED_TOKEN.findall(text) + pad for text in texts
                ),
            )
        )
        raw_to_token_id, tokens = _factorize(
            "\n" if raw[-1:] == "\n" else raw.lstrip() for raw in raw_tokens
        )
        words = [token.lower() for token in tokens]
        shape_table = {ord(char): word_shape(char) for char in set("".join(tokens))}
        self._shape, shapes = _factorize(
            token.translate(shape_table) for token in tokens
        )
        short_shapes = [short_word_shape(shape) for shape in shapes]
        self._brief, self._briefs = _factorize(
            ROLE_BY_WORD.get(word) or short_shapes[i]
            for word, i in zip(words, self._shape.tolist(), strict=True)
        )
        self._is_role = np.array([tag in LEXICON for tag in self._briefs])

        # Lookup arrays indexed by distinct token ID.
        self._size = _lengths(tokens)
        self._solid = np.array([len(word) > 1 or word.isalnum() for word in words])
        self._continues = self._solid | np.array([word == "," for word in words])
        self._digits = np.array([shape.count("9") for shape in shapes])[self._shape]
        self._has_at = np.array(["@" in shape for shape in shapes])[self._shape]
        self._opens_number = np.array(
            [shape.startswith(("+", "9")) for shape in shapes]
        )[self._shape]
        self._closes_number = np.array([shape.endswith("9") for shape in shapes])[
            self._shape
        ]
        self._stem, stems = _factorize(word[:3] for word in words)
        self._prefix, prefixes = _factorize(token[:4] for token in tokens)

        self._stem_heads = _prefix_checksums(stems, 11)
        self._prefix_heads = _prefix_checksums(prefixes, 12)
        self._word_tails = _suffix_checksums(words)
        self._brief_tails = _suffix_checksums(self._briefs)
        self._before_tails = _suffix_checksums(
            [tag] if tag else [] for tag in self._briefs
        )
        self._size_tails = _CrcSuffixes(
            f"{bucket}, {n + 1})"
            for bucket in range(3)
            for n in range(MAX_ENTITY_TOKENS)
        )
        self._shape_sums = _checksums(shapes, 2)
        self._next_shapes = _CrcSuffixes(f" {shape}" for shape in shapes)

        self._text = "".join(texts)
        self._text_starts = np.cumsum([0, *map(len, texts)])
        self._token_at = raw_to_token_id[raw_ids]
        self._ends = _lengths(raw_tokens)[raw_ids].cumsum()

    def __len__(self) -> int:
        return len(self._token_at)

    def locate(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Map each token range to its text index and its start and end code point offsets within that text."""
        begins, ends = self._extent(starts, stops)
        rows = np.searchsorted(self._text_starts, begins, "right") - 1
        return np.stack(
            [rows, begins - self._text_starts[rows], ends - self._text_starts[rows]],
            axis=1,
        )

    def lattice(self, start: int, stop: int) -> Lattice:
        """Build the lattice of candidate segments between ``start`` and ``stop``, with segment-level features.

        Candidates are single tokens, or token sequences within a line that begin and end with a word or number.
        Features also include context tokens on either side.
        """
        # The first and last tokens are empty, so out-of-range indices can safely be clipped to them.
        context_ids = self._token_at.take(
            np.arange(start - _CUE_TOKENS, stop + 1), mode="clip"
        )
        token_ids = context_ids[_CUE_TOKENS:]
        prev_ids = context_ids[_CUE_TOKENS - 1 :]
        starts, lengths, shape_crcs, pattern_ids, patterns = self._runs(token_ids[:-1])
        stops = starts + lengths
        tag_ids = self._brief[token_ids]
        cue_ids, cues = self._cues(self._brief[context_ids])
        cue_suffixes = _suffix_checksums(cues)
        role_suffixes = _suffix_checksums(cue.partition(" ")[0] for cue in cues)

        def sum_by_segment(token_values: np.ndarray) -> np.ndarray:
            prefix_sums = np.concatenate([[0], token_values[token_ids].cumsum()])
            return prefix_sums[stops] - prefix_sums[starts]

        first_ids = token_ids[starts]
        n_chars = sum_by_segment(self._size) + lengths - 1
        n_digits = sum_by_segment(self._digits)
        is_number = self._opens_number[first_ids] & self._closes_number[prev_ids][stops]
        rule_ids = np.zeros_like(starts)
        rule_candidates = np.flatnonzero(is_number | (sum_by_segment(self._has_at) > 0))
        char_bounds = zip(
            *self._extent(
                start + starts[rule_candidates], start + stops[rule_candidates]
            ),
            strict=True,
        )
        rule_ids[rule_candidates] = [
            _RULE_LABELS.index(rule_kind(self._text[begin:end]))
            for begin, end in char_bounds
        ]

        is_unmixed = np.array(["mixed" not in pattern for pattern in patterns])
        (digit_ranks, digit_counts), (char_ranks, char_counts) = _rank(
            n_digits * is_unmixed[pattern_ids]
        ), _rank(n_chars)
        size_buckets = np.minimum(n_chars // 8, 2) * MAX_ENTITY_TOKENS + lengths - 1
        feature_hashes = (
            _checksums(map(str, range(MAX_ENTITY_TOKENS + 1)), 0)[lengths],
            _checksums(patterns, 1)[pattern_ids],
            np.where(n_chars < 32, shape_crcs, _checksums([""], 2)),
            _suffix_checksums(digit_counts).pair(
                _prefix_checksums(patterns, 3), pattern_ids, digit_ranks
            ),
            cue_suffixes.pair(
                _prefix_checksums(patterns, 4), pattern_ids, cue_ids[starts]
            ),
            role_suffixes.pair(
                _prefix_checksums(patterns, 5), pattern_ids, cue_ids[starts]
            ),
            self._word_tails.pair(
                _prefix_checksums(patterns, 6), pattern_ids, prev_ids[starts]
            ),
            self._brief_tails.pair(
                _prefix_checksums(patterns, 7), pattern_ids, tag_ids[stops]
            ),
            self._before_tails.pair(
                _prefix_checksums(self._briefs, 8), tag_ids, self._brief[prev_ids[:-1]]
            )[starts],
            cue_suffixes.pair(_prefix_checksums(self._briefs, 9), tag_ids, cue_ids)[
                starts
            ],
            self._brief_tails.pair(
                _prefix_checksums(self._briefs, 10), self._brief[prev_ids[:-1]], tag_ids
            )[stops],
            self._size_tails.pair(
                self._stem_heads, self._stem[first_ids], size_buckets
            ),
            _suffix_checksums(char_counts).pair(
                self._prefix_heads, self._prefix[first_ids], char_ranks
            ),
            _suffix_checksums(range(5)).pair(
                _prefix_checksums(_RULE_LABELS, 13),
                rule_ids,
                np.minimum(n_digits // 4, 4),
            ),
        )
        features = np.stack(feature_hashes)
        features &= N_FEATURES - 1
        return Lattice(stop - start, starts, lengths, features.T)

    def _extent(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return (
            self._ends[starts] - self._size[self._token_at[starts]],
            self._ends[stops - 1],
        )

    def _runs(
        self, token_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[str]]:
        """Return each candidate segment's start, length, shape checksum and pattern ID, plus the pattern vocabulary.

        A pattern is a segment's sequence of tags. A token's tag is its lexicon role, or its short shape if it has none.
        """
        starts = np.flatnonzero(self._size[token_ids])
        shape_ids = self._shape[token_ids]
        tag_ids = self._brief[token_ids]
        is_word = self._solid[token_ids]
        can_continue, patterns, n_tags = (
            np.append(self._continues[token_ids], False),
            [*self._briefs],
            len(self._briefs),
        )
        shape_crcs = self._shape_sums[shape_ids[starts]]
        pattern_ids = tag_ids[starts]
        is_extendable = is_word[starts]
        segments = [(starts, np.ones_like(starts), shape_crcs, pattern_ids)]
        for length in range(2, MAX_ENTITY_TOKENS + 1):
            extend_mask = is_extendable & can_continue[starts + (length - 1)]
            starts, is_extendable = starts[extend_mask], True
            last = starts + (length - 1)
            shape_crcs = self._next_shapes.extend(
                shape_crcs[extend_mask], shape_ids[last]
            )
            pattern_ids, pairs = pd.factorize(
                pattern_ids[extend_mask] * n_tags + tag_ids[last], size_hint=n_tags
            )
            pattern_ids += len(patterns)
            patterns += [
                f"{patterns[pair // n_tags]} {patterns[pair % n_tags]}"
                for pair in pairs.tolist()
            ]
            is_valid = is_word[last]
            segments.append(
                (
                    starts[is_valid],
                    np.full(is_valid.sum(), length),
                    shape_crcs[is_valid],
                    pattern_ids[is_valid],
                )
            )
        return (*map(np.concatenate, zip(*segments, strict=True)), patterns)

    def _cues(self, tag_ids: np.ndarray) -> tuple[np.ndarray, list[str]]:
        """Return a cue ID for each token after the first ``_CUE_TOKENS``, plus the cue vocabulary.

        A cue is the sequence of preceding tags, starting at the nearest lexicon word within ``_CUE_TOKENS`` tokens.
        """
        cue_ids = np.zeros(len(tag_ids) + _CUE_TOKENS, np.intp)
        cue_to_id = {"": 0}
        for role_pos in np.flatnonzero(self._is_role[tag_ids]).tolist():
            tags = [
                self._briefs[tag_id]
                for tag_id in tag_ids[role_pos : role_pos + _CUE_TOKENS]
            ]
            for distance in range(1, _CUE_TOKENS + 1):
                cue_ids[role_pos + distance] = cue_to_id.setdefault(
                    " ".join(tags[:distance]), len(cue_to_id)
                )
        return cue_ids[_CUE_TOKENS:-_CUE_TOKENS], list(cue_to_id)


def word_shape(token: str) -> str:
    """Replace each uppercase letter with A, each other letter with a and each digit with 9."""
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c
        for c in token
    )


def short_word_shape(shape: str) -> str:
    """Collapse repeated characters in a shape. Frequently alternating shapes, as in keys and hashes, become "mixed"."""
    collapsed = _REPEATS.sub(r"\1", shape)
    if len(collapsed) > 3 and re.search("[Aa]9|9[Aa]|aAaA", collapsed):
        return "mixed" + "".join(sorted(set(collapsed) - set("Aa9")))
    return collapsed


class _CrcSuffixes:
    """Precomputed suffix tables for deriving the CRC-32 of ``prefix + suffix`` from the prefix's checksum."""

    def __init__(self, suffixes: Iterable[str]):
        encoded = [suffix.encode() for suffix in suffixes]
        self._sums = np.fromiter(map(zlib.crc32, encoded), np.uint32)
        self._size, sizes = _rank(_lengths(encoded))
        self._shifts = np.stack([_crc_shift_table(size) for size in sizes], axis=-1)

    def extend(self, crcs: np.ndarray, suffix_ids: np.ndarray) -> np.ndarray:
        """Return each checksum in ``crcs`` updated with the corresponding suffix."""
        size_ids = self._size[suffix_ids]
        combined = self._sums[suffix_ids]
        for byte, table in enumerate(self._shifts):
            combined ^= table.take((crcs >> 8 * byte & 255) * table.shape[1] + size_ids)
        return combined

    def pair(
        self, crcs: np.ndarray, prefix_ids: np.ndarray, suffix_ids: np.ndarray
    ) -> np.ndarray:
        """Equivalent to ``extend(crcs[prefix_ids], suffix_ids)``, but faster when a few strings are reused often."""
        parts = [
            table[crcs >> 8 * byte & 255] for byte, table in enumerate(self._shifts)
        ]
        shifted = parts[0] ^ parts[1] ^ parts[2] ^ parts[3]
        if len(crcs) * len(self._sums) < len(prefix_ids):
            return (shifted.take(self._size, axis=1) ^ self._sums).take(
                prefix_ids * len(self._sums) + suffix_ids
            )
        return (
            shifted.take(prefix_ids * shifted.shape[1] + self._size[suffix_ids])
            ^ self._sums[suffix_ids]
        )


def _crc_shift_table(n_bytes: int) -> np.ndarray:
    """Build the XOR masks that advance a checksum by ``n_bytes``, indexed by checksum byte position and value."""
    zeros = bytes(n_bytes)
    table = np.zeros((4, 1), np.uint32)
    xor_masks = np.array(
        [zlib.crc32(zeros, 1 << bit) for bit in range(32)], np.uint32
    ) ^ zlib.crc32(zeros)
    for masks_by_byte in xor_masks.reshape(4, 8).T:
        table = np.hstack([table, table ^ masks_by_byte[:, None]])
    return table


def _checksums(texts: Iterable[str], feature_index: int) -> np.ndarray:
    return np.array(
        [zlib.crc32(text.encode(), feature_index) for text in texts], np.uint32
    )


def _prefix_checksums(values: Iterable[object], feature_index: int) -> np.ndarray:
    """Return the checksum of each value formatted as the first half of a pair's repr."""
    return _checksums((f"({value!r}, " for value in values), feature_index)


def _suffix_checksums(values: Iterable[object]) -> _CrcSuffixes:
    """Build CRC suffixes from each value formatted as the second half of a pair's repr."""
    return _CrcSuffixes(f"{value!r})" for value in values)


def _factorize(texts: Iterable[str]) -> tuple[np.ndarray, list[str]]:
    """Dictionary-encode the strings, returning their indices and the distinct values."""
    encoded = pa.array(texts, pa.large_string()).dictionary_encode()
    return (
        encoded.indices.to_numpy().astype(np.intp),
        encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
    )


def _rank(counts: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Return each count's dense rank and the sorted distinct counts, which always include 0."""
    is_present = np.zeros(counts.max(initial=0) + 1, bool)
    is_present[0] = is_present[counts] = True
    return (is_present.cumsum() - 1)[counts], np.flatnonzero(is_present).tolist()


def _lengths(texts: Iterable[str | bytes]) -> np.ndarray:
    return np.fromiter(map(len, texts), np.intp)
