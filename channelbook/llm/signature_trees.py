"""Jaccard similarity join between two collections of sets, using a dual traversal of their signature trees.

Each leaf is one set, stored as a bitmap with a bit for each token that also occurs on the other side of the join. An
internal node holds the OR of its children's bitmaps and the range of their sizes, which give an upper bound on the
overlap of any two sets under two nodes. Each token has its own bit, so the bound is exact at the leaves and no
verification step is needed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from channelbook.llm import ragged

_FANOUT = 4
_BITMAP_WORDS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class Level:
    """The nodes at one level of a tree. ``most_shared`` is the maximum popcount of any leaf under a node."""

    bitmaps: np.ndarray
    least_size: np.ndarray
    most_size: np.ndarray
    most_shared: np.ndarray

    def __len__(self) -> int:
        return len(self.bitmaps)

    def parents(self) -> Level:
        group_starts = np.arange(0, len(self), _FANOUT)
        return Level(
            np.bitwise_or.reduceat(self.bitmaps, group_starts),
            np.minimum.reduceat(self.least_size, group_starts),
            np.maximum.reduceat(self.most_size, group_starts),
            np.maximum.reduceat(self.most_shared, group_starts),
        )


def similar_pairs(
    tokens: np.ndarray,
    offsets: np.ndarray,
    threshold: Fraction,
    n_left: int | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of unique set pairs whose Jaccard similarity is at least ``threshold``.

    The first ``n_left`` sets are joined with the rest. If ``n_left`` is omitted, this is a self-join.
    """
    sizes = np.diff(offsets)
    bitmaps = _build_bitmaps(tokens, offsets, n_left)
    by_size = np.argsort(sizes, kind="stable")
    sides = (
        [by_size]
        if n_left is None
        else [by_size[by_size < n_left], by_size[by_size >= n_left]]
    )
    shared_counts = np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
    trees = [
        [Level(bitmaps[rows], sizes[rows], sizes[rows], shared_counts[rows])]
        for rows in sides
    ]
    while any(len(tree[-1]) > 1 for tree in trees):
        for tree in trees:
            tree.append(tree[-1].parents())
    for left, right in _traverse(trees[0], trees[-1], threshold):
        yield sides[0][left], sides[-1][right]


def _traverse(
    left: list[Level], right: list[Level], threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield matching leaf pairs. The traversal is depth-first to keep only a few batches of node pairs in memory."""
    batch_size = max(1, _BITMAP_WORDS_PER_BATCH // left[0].bitmaps.shape[1])
    left_child, right_child = np.divmod(np.arange(_FANOUT**2), _FANOUT)
    stack = [(len(left) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        height, a, b = stack.pop()
        candidate_indices = _prune_node_pairs(
            left[height], a, right[height], b, threshold
        )
        a, b = a[candidate_indices], b[candidate_indices]
        if height == 0:
            yield a, b
            continue
        a = (_FANOUT * a[:, None] + left_child).ravel()
        b = (_FANOUT * b[:, None] + right_child).ravel()
        is_valid = (a < len(left[height - 1])) & (b < len(right[height - 1]))
        if left is right:
            is_valid &= a < b if height == 1 else a <= b
        a, b = a[is_valid], b[is_valid]
        for start in range(0, len(a), batch_size):
            stack.append(
                (
                    height - 1,
                    a[start : start + batch_size],
                    b[start : start + batch_size],
                )
            )


def _prune_node_pairs(
    left: Level, a: np.ndarray, right: Level, b: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the indices of the node pairs that pass the size filter and then the bitmap filter."""

    def can_meet_threshold(
        overlap: np.ndarray, a: np.ndarray, b: np.ndarray
    ) -> np.ndarray:
        min_union = (
            np.maximum(left.least_size[a], overlap)
            + np.maximum(right.least_size[b], overlap)
            - overlap
        )
        return overlap * threshold.denominator >= min_union * threshold.numerator

    indices = np.flatnonzero(
        can_meet_threshold(np.minimum(left.most_size[a], right.most_size[b]), a, b)
    )
    a, b = a[indices], b[indices]
    common_bits = np.bitwise_count(left.bitmaps[a] & right.bitmaps[b]).sum(
        axis=1, dtype=np.int64
    )
    return indices[
        can_meet_threshold(
            np.minimum(
                common_bits, np.minimum(left.most_shared[a], right.most_shared[b])
            ),
            a,
            b,
        )
    ]


def _build_bitmaps(
    tokens: np.ndarray, offsets: np.ndarray, n_left: int | None
) -> np.ndarray:
    _, token_indices, counts = np.unique(
        tokens, return_inverse=True, return_counts=True
    )
    if n_left is None:
        has_bit = counts > 1
    else:
        left_counts = np.bincount(
            token_indices[: offsets[n_left]], minlength=len(counts)
        )
        has_bit = (left_counts > 0) & (left_counts < counts)
    is_shared = has_bit[token_indices]
    bits = (np.cumsum(has_bit) - 1)[token_indices[is_shared]]
    width = max(1, math.ceil(has_bit.sum() / 64))
    bitmaps = np.zeros((len(offsets) - 1) * width, np.uint64)
    np.add.at(
        bitmaps,
        ragged.offsets_to_row_indices(offsets)[is_shared] * width + bits // 64,
        1 << (bits % 64).astype(np.uint64),
    )
    return bitmaps.reshape(-1, width)
