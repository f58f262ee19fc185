"""A semi-Markov conditional random field, which labels whole segments instead of single tokens.

A path is a labelled segmentation of a token sequence. Its score is the sum, over all segments, of
the feature weights for the segment's label and the transition weight from the previous label. See
Sarawagi and Cohen, "Semi-Markov Conditional Random Fields for Information Extraction" (2004).
"""

from __future__ import annotations

import pickle
import random
import zlib
from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import xxhash

# The label of a single token outside any entity. Entity labels start at 1.
OUTSIDE = 0

Entities = Mapping[tuple[int, int], int]


class Segment(NamedTuple):
    """A candidate entity spanning the tokens from ``start`` to ``end`` (exclusive)."""

    start: int
    end: int
    features: Sequence[str]


class Lattice(NamedTuple):
    """A sequence of length ``tokens`` and its candidate segments, sorted by end position."""

    tokens: int
    segments: Sequence[Segment]


class _FeatureIndex(Mapping[str, int]):
    """A mapping from feature name to id, looked up by a 64-bit hash of the name.

    Every worker holds the model, and a dict of the names would use more memory than the weights.
    """

    def __init__(self, names: Sequence[str], feature_ids: np.ndarray):
        hashes = np.fromiter(map(_name_hash, names), np.uint64)
        order = np.argsort(hashes)
        self._hashes = array("Q", hashes[order])
        self._numbers = array("i", feature_ids[order])
        self._names = zlib.compress(pickle.dumps(names))

    def get(self, name: str, default: int | None = None) -> int | None:
        key = _name_hash(name)
        index = bisect_left(self._hashes, key)
        is_known = index < len(self._hashes) and self._hashes[index] == key
        return self._numbers[index] if is_known else default

    def __getitem__(self, name: str) -> int:
        if (feature_id := self.get(name)) is None:
            raise KeyError(name)
        return feature_id

    def __iter__(self) -> Iterator[str]:
        return iter(pickle.loads(zlib.decompress(self._names)))

    def __len__(self) -> int:
        return len(self._hashes)


def _name_hash(name: str) -> int:
    return xxhash.xxh3_64_intdigest(name.encode("utf-8", "surrogatepass"))


class _IndexedLattice:
    """A lattice encoded as arrays. Unknown features map to id 0, whose weights stay at 0."""

    def __init__(self, lattice: Lattice, feature_ids: Mapping[str, int]):
        segments = lattice.segments
        self.tokens = lattice.tokens
        self.starts = np.array([segment.start for segment in segments])
        self.ends = np.array([segment.end for segment in segments])
        features = [
            feature_ids.get(name, 0)
            for segment in segments
            for name in segment.features
        ]
        self.features = np.array(features, np.int32)
        self.sizes = np.array([len(segment.features) for segment in segments])
        self.ending = np.searchsorted(self.ends, np.arange(self.tokens + 2)).tolist()

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the score of each segment for each entity label."""
        return np.add.reduceat(
            weights[self.features], np.cumsum(self.sizes) - self.sizes
        )


@dataclass(frozen=True)
class Segmenter:
    """A semi-Markov CRF with feature weights per entity label and label transition weights."""

    numbers: Mapping[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: Iterable[tuple[Lattice, Entities]],
        num_labels: int,
        epochs: int = 3,
        lr: float = 0.5,
    ) -> Segmenter:
        """Fit a model with ``num_labels`` entity labels by maximum likelihood, using AdaGrad.

        Examples are encoded one at a time, since their features use far more memory as strings.
        """
        feature_ids, indexed_examples = {}, []
        for lattice, gold in examples:
            for segment in lattice.segments:
                for name in segment.features:
                    feature_ids.setdefault(name, len(feature_ids) + 1)
            if lattice.segments:
                indexed_examples.append((_IndexedLattice(lattice, feature_ids), gold))
        weights = np.zeros((len(feature_ids) + 1, num_labels))
        model = cls(feature_ids, weights, np.zeros((num_labels + 1, num_labels + 1)))
        weight_sum_sq = np.full_like(model.weights, 0.1)
        transition_sum_sq = np.full_like(model.transitions, 0.1)
        for epoch in range(epochs):
            random.Random(epoch).shuffle(indexed_examples)
            for lattice, gold in indexed_examples:
                segment_grad, transition_grad = model._gradients(lattice, gold)
                active_ids, inverse = np.unique(lattice.features, return_inverse=True)
                weight_grad = np.zeros((len(active_ids), num_labels))
                np.add.at(
                    weight_grad, inverse, np.repeat(segment_grad, lattice.sizes, axis=0)
                )
                weight_sum_sq[active_ids] += weight_grad**2
                transition_sum_sq += transition_grad**2
                model.weights[active_ids] += (
                    lr * weight_grad / np.sqrt(weight_sum_sq[active_ids])
                )
                model.transitions[...] += (
                    lr * transition_grad / np.sqrt(transition_sum_sq)
                )
        del indexed_examples, weight_sum_sq
        return model._compacted()

    def _compacted(self) -> Segmenter:
        """Return an equivalent model that saves memory by deduplicating identical weight rows."""
        unique_rows, inverse = np.unique(self.weights[1:], axis=0, return_inverse=True)
        feature_ids = _FeatureIndex(list(self.numbers), inverse.ravel() + 1)
        return Segmenter(
            feature_ids, np.vstack([self.weights[:1], unique_rows]), self.transitions
        )

    def score(self, features: Sequence[str]) -> np.ndarray:
        """Return the sum of the feature weights for each entity label."""
        return self.weights[[self.numbers.get(feature, 0) for feature in features]].sum(
            0
        )

    def path_gain(self, num_tokens: int) -> np.ndarray:
        """Return, per label, the maximum transition gain from labelling a span as an entity.

        The gain is relative to labelling its ``num_tokens`` tokens `OUTSIDE`. A segment whose
        score plus this gain is negative cannot be on a best path.
        """
        transitions = self.transitions
        entry_gain = (transitions[:, 1:] - transitions[:, [OUTSIDE]]).max(0)
        exit_gain = (transitions[1:] - transitions[OUTSIDE]).max(1)
        return entry_gain + exit_gain - (num_tokens - 1) * transitions[OUTSIDE, OUTSIDE]

    def best_entities(self, lattice: Lattice) -> Entities:
        """Return the label of each entity on the Viterbi path, keyed by ``(start, end)``."""
        if not lattice.segments:
            return {}
        indexed = _IndexedLattice(lattice, self.numbers)
        scores = indexed.scores(self.weights)
        alpha, alpha_in = self._forward(indexed, scores, np.maximum)
        entities = {}
        end = indexed.tokens
        next_label = OUTSIDE
        while end:
            label = int(np.argmax(alpha[end] + self.transitions[:, next_label]))
            start = end - 1
            if label != OUTSIDE:
                rows = slice(indexed.ending[end], indexed.ending[end + 1])
                starts = indexed.starts[rows]
                start = int(
                    starts[np.argmax(alpha_in[starts, label] + scores[rows, label - 1])]
                )
                entities[start, end] = label
            end, next_label = start, label
        return entities

    def _forward(
        self, lattice: _IndexedLattice, scores: np.ndarray, combine: np.ufunc
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the forward scores for each token boundary and label.

        ``alpha`` scores the paths that end with the label at the boundary, and ``alpha_in`` the
        paths that transition into the label there.
        """
        alpha = np.full((lattice.tokens + 1, len(self.transitions)), -np.inf)
        alpha_in = np.empty_like(alpha)
        alpha[0, OUTSIDE], alpha_in[0] = 0, self.transitions[OUTSIDE]
        for end in range(1, lattice.tokens + 1):
            rows = slice(lattice.ending[end], lattice.ending[end + 1])
            alpha[end, OUTSIDE] = alpha_in[end - 1, OUTSIDE]
            if rows.start < rows.stop:
                alpha[end, 1:] = combine.reduce(
                    alpha_in[lattice.starts[rows], 1:] + scores[rows]
                )
            alpha_in[end] = combine.reduce(alpha[end, :, None] + self.transitions)
        return alpha, alpha_in

    def _gradients(
        self, lattice: _IndexedLattice, gold: Entities
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return observed minus expected counts for each labelled segment and each transition."""
        scores = lattice.scores(self.weights)
        alpha, alpha_in = self._forward(lattice, scores, np.logaddexp)
        # Backward pass: at each boundary, beta_start scores the paths that start with a label,
        # and beta the paths that follow it.
        beta_start = np.full_like(alpha, -np.inf)
        beta = np.empty_like(alpha)
        beta_start[-1, OUTSIDE], beta[-1] = 0, self.transitions[:, OUTSIDE]
        for start in reversed(range(lattice.tokens)):
            mask = lattice.starts == start
            beta_start[start, OUTSIDE] = beta[start + 1, OUTSIDE]
            beta_start[start, 1:] = np.logaddexp.reduce(
                scores[mask] + beta[lattice.ends[mask], 1:]
            )
            beta[start] = np.logaddexp.reduce(
                self.transitions + beta_start[start], axis=1
            )

        log_z = alpha_in[-1, OUTSIDE]
        context_scores = alpha_in[lattice.starts, 1:] + beta[lattice.ends, 1:]
        segment_grad = -np.exp(context_scores + scores - log_z)
        transition_grad = -np.exp(
            alpha[:, :, None] + self.transitions + beta_start[:, None] - log_z
        ).sum(0)
        path, position = [OUTSIDE], 0
        for (start, end), label in sorted(gold.items()):
            segment_grad[
                (lattice.starts == start) & (lattice.ends == end), label - 1
            ] += 1
            path += [OUTSIDE] * (start - position) + [label]
            position = end
        path += [OUTSIDE] * (lattice.tokens - position + 1)
        np.add.at(transition_grad, (path[:-1], path[1:]), 1)
        return segment_grad, transition_grad
