"""Word shingle sets, and blocking keys that any two similar sets are guaranteed to share."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from channelbook.llm import ragged
from channelbook.llm.frames import map_texts

# Number of leading hash bits used to index the lookup table of common shingles.
COMMON_TABLE_BITS = 23

# Minimum number of buckets per shingle that may differ. The extra buckets allow choosing the most selective ones.
_PARTS_PER_DIFFERENCE = 1.25


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``n``-word shingles as sorted 64-bit hashes, along with the row offsets.

    Words are split on ASCII whitespace and A-Z are lowercased. A text with fewer than ``n`` words is a single shingle.
    """
    data, text_offsets = ragged.text_bytes(texts)
    data = np.frombuffer(data.tobytes().lower(), np.uint8)
    starts, lengths = ragged.true_runs(
        (data != 0x20) & ((data < 0x09) | (data > 0x0D)), text_offsets
    )
    n_words = np.diff(np.searchsorted(starts, text_offsets))

    padded_offsets = ragged.lengths_to_offsets(n_words + n - 1)
    word_hashes = np.zeros(padded_offsets[-1] + n, np.uint64)
    word_hashes[ragged.concat_ranges(padded_offsets[:-1], n_words)] = (
        ragged.hash_byte_ranges(data, starts, lengths)
    )
    windows = np.zeros(padded_offsets[-1], np.uint64)
    for i in range(n):
        windows *= np.uint64(0x9E3779B97F4A7C15)
        windows += word_hashes[i : i + padded_offsets[-1]]
    n_windows = np.maximum(n_words - n + 1, np.minimum(n_words, 1))
    shingles = ragged.mix64(
        windows[ragged.concat_ranges(padded_offsets[:-1], n_windows)]
    )
    offsets = ragged.lengths_to_offsets(n_windows)

    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        shingles[start:stop].sort()
    is_first = np.append(ragged.run_starts(shingles), True)
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return shingles[unique_indices], np.searchsorted(unique_indices, offsets)


def shingles_column(texts: Column, n: int) -> Column:
    """Apply `shingle_sets` to a text column and return an array column."""

    def shingle_chunk(chunk: pa.Array) -> pa.Array:
        shingles, offsets = shingle_sets(chunk, n)
        return ragged.list_array(shingles.view(np.int64), offsets)

    return map_texts(shingle_chunk, "array<long>", texts)


def blocking_keys(
    shingles: np.ndarray,
    offsets: np.ndarray,
    rows: np.ndarray,
    threshold: Fraction,
    is_common: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return blocking keys and their row indices for the given non-empty sets. Sets meeting the threshold share a key.

    Two such sets differ in at most ``d`` shingles. If both are hash-partitioned into the same number of buckets (more
    than ``d``), at most ``d`` buckets differ. Under any fixed bucket order, the first ``d + 1`` buckets of each set
    therefore include a match (prefix filtering). The order favours buckets with many rare shingles, because unrelated
    texts are unlikely to share them.

    The bucket count is a power of two derived from the size of the smaller set. Each set is therefore partitioned once
    for every bucket count that it or a smaller matching set could require.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator

    def max_differences(sizes: np.ndarray) -> np.ndarray:
        return sizes * (denominator - numerator) // numerator

    def bucket_exponent(sizes: np.ndarray) -> np.ndarray:
        return np.frexp(np.ceil(_PARTS_PER_DIFFERENCE * max_differences(sizes)))[
            1
        ].astype(np.int64)

    sizes = np.diff(offsets)
    min_exponent = bucket_exponent(-(-sizes[rows] * numerator // denominator))
    n_partitionings = bucket_exponent(sizes[rows]) - min_exponent + 1
    rows = np.repeat(rows, n_partitionings)
    n_buckets = 1 << ragged.concat_ranges(min_exponent, n_partitionings)
    sizes, bucket_offsets = sizes[rows], ragged.lengths_to_offsets(n_buckets)

    hashes = shingles[ragged.concat_ranges(offsets[rows], sizes)]
    bucket_ids = np.repeat(bucket_offsets[:-1], sizes) + (
        hashes.view(np.int64) & np.repeat(n_buckets - 1, sizes)
    )
    keys = ragged.mix64(ragged.concat_ranges(n_buckets, n_buckets).astype(np.uint64))
    np.add.at(keys, bucket_ids, hashes)
    scores = np.bincount(
        bucket_ids,
        np.where(is_common[hashes >> (64 - COMMON_TABLE_BITS)], 1.0, 16.0),
        len(keys),
    )

    inverted_scores = 255 - np.minimum(scores, 255).astype(np.int64)
    order = np.sort(
        ragged.offsets_to_row_indices(bucket_offsets) << 40
        | inverted_scores << 32
        | np.arange(len(keys))
    ) & (2**32 - 1)
    n_keys = np.minimum(max_differences(sizes) + 1, n_buckets)
    return keys[order[ragged.concat_ranges(bucket_offsets[:-1], n_keys)]].view(
        np.int64
    ), np.repeat(rows, n_keys)
