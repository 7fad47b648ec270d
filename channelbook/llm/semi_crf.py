"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

The model labels segments rather than individual tokens, so a feature can describe a whole entity. Label 0 marks
single tokens outside any entity. Dynamic programming over segment end positions selects boundaries and labels jointly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from channelbook.llm import ragged

OUTSIDE = 0
N_FEATURES = 1 << 17

# (start token, exclusive stop token, label)
Segment = tuple[int, int, int]

_IMPOSSIBLE_SCORE = -1e9
# Well above the floating-point error of a segment score.
_ROUNDING_MARGIN = 1e-2
_TOKENS_AT_ONCE = 4096


@dataclass(frozen=True)
class Lattice:
    """A sequence's candidate segments, each with the same number of hashed features.

    Training and decoding require every single-token segment to be a candidate.
    """

    n_tokens: int
    starts: np.ndarray
    lengths: np.ndarray
    features: np.ndarray

    def stretches(self) -> list[tuple[int, Lattice]]:
        """Split the lattice at tokens with no candidate and return (token offset, sublattice) pairs."""
        order = np.lexsort((self.lengths, self.starts))
        parts = []
        for indices in filter(
            len, np.split(order, np.flatnonzero(np.diff(self.starts[order]) > 1) + 1)
        ):
            offset = int(self.starts[indices[0]])
            starts = self.starts[indices] - offset
            parts.append(
                (
                    offset,
                    Lattice(
                        int(starts[-1]) + 1,
                        starts,
                        self.lengths[indices],
                        self.features[indices],
                    ),
                )
            )
        return parts


@dataclass(frozen=True)
class SemiCrf:
    """A semi-Markov CRF with weights per (feature, label) and transition weights between consecutive labels."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        lattices: Sequence[Lattice],
        entities: Sequence[Sequence[Segment]],
        n_labels: int,
        *,
        epochs: int = 3,
        batch_size: int = 32,
        learning_rate: float = 0.3,
    ) -> SemiCrf:
        """Maximize the conditional likelihood with AdaGrad. Every entity must be a candidate in its lattice."""
        model = cls(
            np.zeros((N_FEATURES, n_labels), np.float32), np.zeros((n_labels, n_labels))
        )
        weight_sum_sq = np.ones_like(model.weights)
        transition_sum_sq = np.ones_like(model.transitions)
        for batch_start in [*range(0, len(lattices), batch_size)] * epochs:
            batch = slice(batch_start, batch_start + batch_size)
            active_features, weight_grad, transition_grad = model.gradient(
                lattices[batch], entities[batch]
            )
            weight_sum_sq[active_features] += weight_grad**2
            transition_sum_sq += transition_grad**2
            model.weights[active_features] += (
                learning_rate * weight_grad / np.sqrt(weight_sum_sq[active_features])
            )
            model.transitions[:] += (
                learning_rate * transition_grad / np.sqrt(transition_sum_sq)
            )
        return model

    def best_entities(self, lattices: Sequence[Lattice]) -> list[list[Segment]]:
        """Return the entities in each sequence's best segmentation, batching sequences of similar length."""
        predictions: list[list[Segment]] = [[] for _ in lattices]
        pending = sorted(range(len(lattices)), key=lambda i: lattices[i].n_tokens)
        while pending:
            batch_size = max(1, _TOKENS_AT_ONCE // lattices[pending[-1]].n_tokens)
            batch = pending[-batch_size:]
            del pending[-batch_size:]
            for i, entities in zip(
                batch, self._viterbi([lattices[i] for i in batch]), strict=True
            ):
                predictions[i] = entities
        return predictions

    def contenders(self, lattices: Iterable[Lattice]) -> Iterator[Lattice]:
        """Prune each lattice to its viable entity candidates, plus the single tokens inside and directly after them.

        A segment is pruned if labelling its tokens `OUTSIDE` scores higher regardless of the adjacent labels. Decoding
        the `Lattice.stretches` of a pruned lattice therefore gives the same entities as decoding the full sequence.
        """
        trans = self.transitions
        weights_by_label = self.weights.T.copy()
        max_weights = weights_by_label[1:].max(axis=0, initial=_IMPOSSIBLE_SCORE)
        # Upper bound on each label's transition gain from the previous label and the next label or end of sequence.
        gains = (
            (trans - trans[:, [OUTSIDE]]).max(axis=0)
            + (trans - trans[OUTSIDE]).max(axis=1, initial=0)
        )[1:]
        for lattice in lattices:
            starts, lengths, features = (
                lattice.starts,
                lattice.lengths,
                lattice.features,
            )
            stops, unigrams, size = (
                starts + lengths,
                np.flatnonzero(lengths == 1),
                lattice.n_tokens + 2,
            )
            outside_scores = np.zeros(size)
            outside_scores[stops[unigrams]] = sum(
                weights_by_label[OUTSIDE].take(col[unigrams]) for col in features.T
            )
            outside_scores = (outside_scores + trans[OUTSIDE, OUTSIDE]).cumsum()
            cutoffs = (
                outside_scores[stops]
                - outside_scores[starts]
                - (trans[OUTSIDE, OUTSIDE] + _ROUNDING_MARGIN)
            )

            # Each feature's maximum weight gives an upper bound that prunes most segments with one lookup per feature.
            viable = np.flatnonzero(
                sum(max_weights.take(col) for col in features.T) + gains.max(initial=0)
                >= cutoffs
            )
            scores = sum(self.weights.take(col[viable], axis=0) for col in features.T)
            viable = viable[
                (scores[:, 1:] + gains >= cutoffs[viable, None]).any(axis=1)
            ]

            coverage = (
                np.bincount(starts[viable], minlength=size)
                - np.bincount(stops[viable] + 1, minlength=size)
            ).cumsum()
            selected = np.union1d(viable, unigrams[coverage[starts[unigrams]] > 0])
            yield Lattice(
                lattice.n_tokens,
                starts[selected],
                lengths[selected],
                features[selected],
            )

    def gradient(
        self, lattices: Sequence[Lattice], entities: Sequence[Sequence[Segment]]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the active features, their gradients and the transition gradients (observed minus expected counts)."""
        scores, candidates, features = self._score(lattices)
        expected, expected_transitions = self._marginals(
            scores, np.array([lattice.n_tokens for lattice in lattices])
        )
        segment_grad = -expected
        transition_grad = -expected_transitions
        for row, (lattice, gold) in enumerate(zip(lattices, entities, strict=True)):
            gold_by_start, start, prev_label = (
                {start: (stop, label) for start, stop, label in gold},
                0,
                OUTSIDE,
            )
            while start < lattice.n_tokens:
                stop, label = gold_by_start.get(start, (start + 1, OUTSIDE))
                segment_grad[start, stop - start - 1, row, label] += 1
                transition_grad[prev_label, label] += 1
                start, prev_label = stop, label
        active_features, inverse = np.unique(features.ravel(), return_inverse=True)
        label_grads = [
            np.bincount(inverse, np.repeat(col, features.shape[1]))
            for col in segment_grad[candidates].T
        ]
        return active_features, np.stack(label_grads, axis=1), transition_grad

    def _score(
        self, lattices: Sequence[Lattice]
    ) -> tuple[np.ndarray, tuple[np.ndarray, ...], np.ndarray]:
        """Return scores indexed by (start, length - 1, sequence, label), plus the candidates' indices and features."""
        starts, lengths, features = (
            np.concatenate([getattr(lattice, name) for lattice in lattices])
            for name in ("starts", "lengths", "features")
        )
        rows = ragged.offsets_to_row_indices(
            ragged.lengths_to_offsets([len(lattice.starts) for lattice in lattices])
        )
        scores = np.full(
            (starts.max() + 1, lengths.max(), len(lattices), len(self.transitions)),
            _IMPOSSIBLE_SCORE,
        )
        scores[starts, lengths - 1, rows] = sum(
            self.weights.take(col, axis=0) for col in features.T
        )
        scores[:, 1:, :, OUTSIDE] = _IMPOSSIBLE_SCORE
        return scores, (starts, lengths - 1, rows), features

    def _forward(
        self, scores: np.ndarray, reduce_fn: Callable[[np.ndarray], np.ndarray]
    ) -> tuple[np.ndarray, ...]:
        """Return the forward scores for ending and for starting a segment, indexed by (position, sequence, label)."""
        n_tokens, max_length = scores.shape[:2]
        alpha_end = np.full((n_tokens + 1, *scores.shape[2:]), _IMPOSSIBLE_SCORE)
        alpha_end[0, :, OUTSIDE] = 0
        alpha_start = np.empty_like(alpha_end[:-1])
        for pos in range(n_tokens):
            alpha_start[pos] = reduce_fn(
                alpha_end[pos].T[:, :, None] + self.transitions[:, None, :]
            )
            lookback = np.arange(min(max_length, pos + 1))
            alpha_end[pos + 1] = reduce_fn(
                alpha_start[pos - lookback] + scores[pos - lookback, lookback]
            )
        return alpha_end, alpha_start

    def _marginals(
        self, scores: np.ndarray, seq_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute labelled segment probabilities and expected transition counts with the forward-backward algorithm."""
        n_tokens, max_length = scores.shape[:2]
        alpha_end, alpha_start = self._forward(scores, _logsumexp)
        log_z = _logsumexp(alpha_end[seq_lengths, np.arange(len(seq_lengths))].T)[
            :, None
        ]
        beta = np.full((n_tokens + max_length, *scores.shape[2:]), _IMPOSSIBLE_SCORE)
        segment_probs = np.empty_like(scores)
        transition_counts = np.zeros_like(self.transitions)
        for pos in reversed(range(n_tokens)):
            beta[pos + 1, seq_lengths == pos + 1] = 0
            suffix_scores = scores[pos] + beta[pos + 1 : pos + 1 + max_length]
            segment_probs[pos] = np.exp(alpha_start[pos] + suffix_scores - log_z)
            # Indexed by (next label, sequence, previous label).
            transition_scores = (
                _logsumexp(suffix_scores).T[:, :, None] + self.transitions.T[:, None, :]
            )
            beta[pos] = _logsumexp(transition_scores)
            transition_counts += (
                np.exp(transition_scores + alpha_end[pos] - log_z).sum(axis=1).T
            )
        return segment_probs, transition_counts

    def _viterbi(self, lattices: Sequence[Lattice]) -> list[list[Segment]]:
        scores, _, _ = self._score(lattices)
        alpha_end, alpha_start = self._forward(scores, np.maximum.reduce)
        predictions = []
        for row, lattice in enumerate(lattices):
            entities, stop = [], lattice.n_tokens
            label = int(alpha_end[stop, row].argmax())
            while stop:
                start = stop - 1
                if label != OUTSIDE:
                    lookback = np.arange(min(scores.shape[1], stop))
                    totals = (
                        alpha_start[start - lookback, row, label]
                        + scores[start - lookback, lookback, row, label]
                    )
                    start -= int(totals.argmax())
                    entities.append((start, stop, label))
                stop = start
                label = int(
                    (alpha_end[start, row] + self.transitions[:, label]).argmax()
                )
            predictions.append(entities[::-1])
        return predictions


def _logsumexp(values: np.ndarray) -> np.ndarray:
    max_values = values.max(axis=0)
    return max_values + np.log(np.exp(values - max_values).sum(axis=0))
