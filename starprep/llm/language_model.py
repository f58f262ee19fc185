"""Score documents with a corpus n-gram language model stored as a weighted backoff automaton.

Each state is a context observed in the training data. It has an arc for every word observed after
that context, plus a failure (backoff) arc to the context with its first word dropped. Scoring
reads a document left to right, follows failure arcs until a state has an arc for the next word,
and sums the weights.

N-gram counts are not pruned, so the model is as large as the corpus and is never loaded onto a
single machine. Each block of documents looks up counts only for the n-grams it contains, which
are exactly the states and arcs reachable from that block.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starprep.llm.blocks import Blocks, Columns, KeyGroups
from starprep.llm.corpus import id_and_text
from starprep.llm.words import (
    LOWERCASE_TABLE,
    Words,
    run_offsets,
    run_sums,
    window_hashes,
    windows,
)

# Hashes of the beginning-of-sequence (BOS) and end-of-sequence (EOS) tokens.
_START, _END = 1, 2

_ROOT = 0
_LANE_TOKENS = 128


@dataclass(frozen=True)
class Smoothing:
    """Two-stage smoothing (Zhai and Lafferty, 2002), applied at every n-gram order.

    A context with count c assigns ``(1 - reserve) * c / (c + prior)`` of its probability mass to
    its observed counts and the rest to the next lower order. Unigrams, including one extra entry
    for out-of-vocabulary tokens, get a pseudocount of ``added``. Each state's probabilities sum
    to 1.
    """

    prior: float = 10.0
    reserve: float = 0.5
    added: float = 0.5

    def per_count(self, context_counts: np.ndarray) -> np.ndarray:
        """Return the probability mass a word gets per occurrence after each context."""
        return (1 - self.reserve) / (context_counts + self.prior)


@dataclass(frozen=True)
class BackoffAutomaton:
    """Automaton with arcs sorted by ``state * symbols + symbol`` and one failure arc per state.

    Weights are log10 probabilities. The root has an arc for every symbol, including unknown ones.
    """

    order: int
    symbols: int
    arc_keys: np.ndarray
    arc_weights: np.ndarray
    arc_targets: np.ndarray
    failure_weights: np.ndarray
    failure_targets: np.ndarray

    def step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Advance ``states`` in place by one symbol each and return the accumulated weights."""
        weights = np.zeros(len(states))
        active = np.arange(len(states))
        while len(active):
            keys = states[active] * self.symbols + symbols[active]
            # Sort the lookup keys to improve CPU cache locality in the binary search.
            sort_idx = np.argsort(keys)
            active, keys = active[sort_idx], keys[sort_idx]
            arcs = np.searchsorted(self.arc_keys, keys).clip(max=len(self.arc_keys) - 1)
            found = self.arc_keys[arcs] == keys
            src = states[active]
            weights[active] += np.where(
                found, self.arc_weights[arcs], self.failure_weights[src]
            )
            states[active] = np.where(
                found, self.arc_targets[arcs], self.failure_targets[src]
            )
            active = active[~found]
        return weights

    def traverse(self, symbols: np.ndarray) -> np.ndarray:
        """Return the weight of each symbol in a left-to-right traversal.

        A state depends only on the last ``order - 1`` symbols, so the input is split into lanes
        that advance in lockstep. Each lane warms up on that many preceding symbols.
        """
        warmup = self.order - 1
        lanes = -(-len(symbols) // _LANE_TOKENS)
        padded = np.pad(symbols, (warmup, lanes * _LANE_TOKENS - len(symbols)))
        states = np.full(lanes, _ROOT)
        weights = np.empty((lanes, warmup + _LANE_TOKENS))
        for pos in range(warmup + _LANE_TOKENS):
            weights[:, pos] = self.step(states, padded[pos::_LANE_TOKENS])
        return weights[:, warmup:].ravel()[: len(symbols)]


def score_texts(
    docs: DataFrame,
    is_training: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then score all rows.

    Text is split on ASCII whitespace, A-Z is lowercased, and an EOS token is appended. Tokens are
    identified by 64-bit hashes. Returns one row per input row: ``doc_id``, ``trained``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` (total training tokens),
    ``base_score`` and ``score``. The last two are the log10 probability of the text under the
    unigram model and the full model, respectively.

    Null or empty text yields only the EOS token. Duplicate rows are counted and scored separately.
    With no training rows, every token maps to the unknown token and all scores are 0. A null in
    ``is_training`` is treated as false. Long texts are not truncated, extra columns are ignored,
    and empty input returns no rows.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    input_df = id_and_text(docs, F.coalesce(is_training, F.lit(False)).alias("trained"))
    blocks = Blocks.of(input_df)
    ngram_counts = [
        blocks.tally(partial(_training_ngrams, width=n)) for n in range(1, order + 1)
    ]
    bos_count = input_df.filter("trained").count()
    distinct, total = ngram_counts[0].summary()
    vocab_size = distinct - bool(bos_count)
    train_tokens = total - bos_count
    smoothed_total = train_tokens + smoothing.added * (vocab_size + 1)

    def score_block(block: pa.Table, *counts: np.ndarray) -> Columns:
        tokens, offsets = _tokenize(block)
        automaton, symbols = _build_reachable_automaton(
            tokens, offsets, counts, smoothing, smoothed_total
        )
        is_scored = np.ones(len(tokens), bool)
        is_scored[offsets[:-1]] = False
        return {
            "doc_id": block["doc_id"],
            "trained": block["trained"],
            "n_tokens": np.diff(offsets) - 1,
            "n_known": run_sums((counts[0] > 0)[symbols] & is_scored, offsets),
            "train_tokens": np.full(len(block), train_tokens),
            "base_score": np.add.reduceat(
                automaton.arc_weights[symbols] * is_scored, offsets[:-1]
            ),
            "score": np.add.reduceat(
                automaton.traverse(symbols) * is_scored, offsets[:-1]
            ),
        }

    schema = (
        "doc_id bigint, trained boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
        "base_score double, score double"
    )
    return blocks.map(score_block, schema, *ngram_counts)


def _tokenize(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return token hashes, with BOS and EOS around each document, and the document offsets."""
    words = Words.of(block["text"], LOWERCASE_TABLE)
    offsets = run_offsets(words.counts + 2)
    tokens = np.zeros(offsets[-1], np.uint64)
    tokens[offsets[:-1]], tokens[offsets[1:] - 1] = _START, _END
    tokens[tokens == 0] = words.hashes
    return tokens, offsets


def _training_ngrams(block: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the block's n-gram hashes, weighted 1 in training documents and 0 otherwise."""
    tokens, offsets = _tokenize(block)
    doc_idx, starts = windows(offsets, width)
    return window_hashes(tokens, starts, width), block["trained"].to_numpy()[doc_idx]


def _build_reachable_automaton(
    tokens: np.ndarray,
    offsets: np.ndarray,
    counts: Sequence[np.ndarray],
    smoothing: Smoothing,
    smoothed_total: float,
) -> tuple[BackoffAutomaton, np.ndarray]:
    """Build the sub-automaton reachable from a block and encode the block's tokens as symbols.

    Each order adds one arc per n-gram. Arc ``a`` leads to state ``a + 1``, except at the highest
    order, where an arc leads to the state of its suffix (the n-gram without its first word).
    """
    unigrams = KeyGroups(window_hashes(tokens, np.arange(len(tokens)), 1))
    symbols = unigrams.numbers()
    num_symbols = len(counts[0])
    keys = np.arange(num_symbols)
    context_counts = counts[0]
    probs = (context_counts + smoothing.added) / smoothed_total
    suffix_states = np.full(num_symbols, _ROOT, np.int32)
    arc_by_pos = symbols
    num_contexts = 0
    for width, ngram_counts in enumerate(counts[1:], 2):
        _, starts = windows(offsets, width)
        ngrams = KeyGroups(window_hashes(tokens, starts, width))
        is_known = ngram_counts > 0
        positions = starts[ngrams.examples()[is_known]]
        ngram_counts = ngram_counts[is_known]
        context = arc_by_pos[positions].astype(np.int64)
        suffix = arc_by_pos[positions + 1]
        per_count = smoothing.per_count(context_counts[context])
        ngram_probs = (
            ngram_counts * per_count
            + (1 - context_counts[context] * per_count) * probs[suffix]
        )

        num_contexts = len(keys)
        keys = np.concatenate(
            [keys, (context + 1) * num_symbols + symbols[positions + width - 1]]
        )
        probs = np.concatenate([probs, ngram_probs])
        suffix_states = np.concatenate([suffix_states, suffix + 1])
        if width < len(counts):
            context_counts = np.concatenate([context_counts, ngram_counts])
            arc_by_pos = np.zeros(len(tokens), np.int32)
            arc_by_pos[starts] = (num_contexts - 1 + np.cumsum(is_known))[
                ngrams.numbers()
            ]

    targets = np.concatenate(
        [np.arange(1, num_contexts + 1, dtype=np.int32), suffix_states[num_contexts:]]
    )
    backoff_mass = 1 - context_counts[:num_contexts] * smoothing.per_count(
        context_counts[:num_contexts]
    )
    sort_idx = np.argsort(keys)
    automaton = BackoffAutomaton(
        order=len(counts),
        symbols=num_symbols,
        arc_keys=keys[sort_idx],
        arc_weights=np.log10(probs[sort_idx]),
        arc_targets=targets[sort_idx],
        failure_weights=np.append(0.0, np.log10(backoff_mass)),
        failure_targets=np.append(np.int32(_ROOT), suffix_states[:num_contexts]),
    )
    return automaton, symbols
