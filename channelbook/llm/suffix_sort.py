"""Blockwise suffix sorting with a difference cover, based on Kärkkäinen's "Fast BWT in small space" (2007).

Only a sample of the suffixes is ranked: those whose position modulo `PERIOD` is in `DIFFERENCE_COVER`. For any two
positions, some common shift smaller than `PERIOD` puts both in the sample. Two suffixes with the same first `PERIOD`
bytes can therefore be ordered with one comparison of sample ranks, regardless of the length of their common prefix,
and each bucket of suffixes can be sorted independently.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from channelbook.llm import ragged

# A difference cover: every remainder modulo the period is the difference of two of these numbers.
PERIOD = 32
DIFFERENCE_COVER = (0, 1, 2, 3, 7, 11, 19)

_BUCKET_SUFFIXES = 1 << 16
_COMPARISON_BATCH_BYTES = 1 << 20


def _steps_to_sample() -> np.ndarray:
    """Build a lookup table of the smallest shift that puts each pair of remainders in the difference cover."""
    covered = np.isin(
        (np.arange(PERIOD)[:, None] + np.arange(PERIOD)) % PERIOD, DIFFERENCE_COVER
    )
    return (covered[:, None, :] & covered[None, :, :]).argmax(axis=2)


_STEPS_TO_SAMPLE = _steps_to_sample()


def sorted_buckets(
    data: np.ndarray,
    suffixes: np.ndarray,
    depth: int,
    bucket_suffixes: int = _BUCKET_SUFFIXES,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the suffix array of the given positions in consecutive buckets, sorted on at least ``depth`` bytes.

    Each bucket comes with a mask of the suffixes that differ from their predecessor in the first `PERIOD` bytes.
    """
    windows = ragged.eight_byte_windows(data, ">u8", padding=PERIOD)
    ranks = _sample_ranks(windows, len(data), depth)
    prefixes = (windows[suffixes] >> 48).astype(np.uint16)
    suffixes = suffixes[np.argsort(prefixes, kind="stable")]
    counts = np.bincount(prefixes)
    offsets = ragged.lengths_to_offsets(counts)
    for bucket in ragged.slices_by_weight(counts, bucket_suffixes):
        order, is_group_start = _sort_by_period(
            windows, suffixes[offsets[bucket.start] : offsets[bucket.stop]]
        )
        _resolve_long_ties(order, is_group_start, ranks)
        yield order, is_group_start


def repeated_suffixes(
    data: np.ndarray, suffixes: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask over ``data``, true at each given suffix that shares its first ``length`` bytes with another."""
    is_repeated = np.zeros(len(data), bool)
    prefixes = sliding_window_view(data, length)
    batch_size = max(1, _COMPARISON_BATCH_BYTES // length)
    for order, is_group_start in sorted_buckets(data, suffixes, length):
        tied_indices = np.flatnonzero(~is_group_start)
        for start in range(0, len(tied_indices), batch_size):
            indices = tied_indices[start : start + batch_size]
            indices = indices[
                (prefixes[order[indices]] == prefixes[order[indices - 1]]).all(axis=1)
            ]
            is_repeated[order[indices]] = is_repeated[order[indices - 1]] = True
    return is_repeated


def _sample_ranks(windows: np.ndarray, size: int, depth: int) -> np.ndarray:
    """Rank the sampled suffixes by prefix doubling. Shifts are multiples of `PERIOD`, so they stay in the sample."""
    sample = (np.arange(0, size, PERIOD)[:, None] + DIFFERENCE_COVER).ravel()
    order, is_group_start = _sort_by_period(windows, sample[sample < size])
    ranks = np.zeros(size + depth + PERIOD, np.int32)
    prefix_length = PERIOD
    while True:
        ranks[order] = np.cumsum(is_group_start, dtype=np.int32)
        if prefix_length >= depth or is_group_start.all():
            return ranks
        _split_ties(order, is_group_start, ranks[order + prefix_length])
        prefix_length *= 2


def _sort_by_period(
    windows: np.ndarray, suffixes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    keys = windows[suffixes].astype(np.uint64)
    by_key = np.argsort(keys)
    order = suffixes[by_key]
    is_group_start = ragged.run_starts(keys[by_key])
    for offset in range(8, PERIOD, 8):
        _split_ties(order, is_group_start, windows[order + offset].astype(np.uint64))
    return order, is_group_start


def _split_ties(
    order: np.ndarray, is_group_start: np.ndarray, keys: np.ndarray
) -> None:
    """Sort and split each group of tied suffixes by ``keys`` in place, skipping groups whose keys are all equal."""
    group_ids = np.cumsum(is_group_start)
    needs_sort = np.zeros(len(order) + 1, bool)
    needs_sort[group_ids[ragged.run_starts(keys) & ~is_group_start]] = True
    indices = np.flatnonzero(needs_sort[group_ids])
    by_key = indices[np.argsort(keys[indices])]
    perm = by_key[_stable_argsort(group_ids[by_key])]
    order[indices] = order[perm]
    is_group_start[indices] |= ragged.run_starts(keys[perm])


def _resolve_long_ties(
    order: np.ndarray, is_group_start: np.ndarray, ranks: np.ndarray
) -> None:
    """Quicksort all tied groups at once, in place, comparing each suffix with its group's pivot by sample rank."""
    indices = np.arange(len(order))
    is_start = is_group_start
    rng = np.random.default_rng(0)
    unresolved = np.ones(len(order), bool)
    while True:
        unresolved &= ~(is_start & np.roll(is_start, -1))
        indices = indices[unresolved]
        is_start = is_start[unresolved]
        if not len(indices):
            return
        suffixes = order[indices]
        group_ids = np.cumsum(is_start) - 1
        group_starts = np.flatnonzero(is_start)
        pivots = suffixes[
            rng.integers(group_starts, np.append(group_starts[1:], len(indices)))
        ][group_ids]
        shifts = _STEPS_TO_SAMPLE[suffixes % PERIOD, pivots % PERIOD]
        signs = np.sign(ranks[suffixes + shifts] - ranks[pivots + shifts])
        partition_ids = 3 * group_ids + signs + 1
        perm = _stable_argsort(partition_ids)
        order[indices], is_start, unresolved = (
            suffixes[perm],
            ragged.run_starts(partition_ids[perm]),
            signs[perm] != 0,
        )


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable argsort of 31-bit integers. Several times faster than NumPy's stable argsort."""
    return np.sort(values << 32 | np.arange(len(values))) & (2**32 - 1)
