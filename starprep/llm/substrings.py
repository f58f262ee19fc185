"""Cross-document substring deduplication using difference-cover anchors.

A difference cover is a set of residues modulo a period such that any two positions, shifted by the
same small offset, both fall in the set. Anchors are hashed only at those positions, and are short
enough that every duplicate window contains one that is aligned in both documents. Anchors that
occur more than once are extended to the full windows around them, and only those are compared.
An aggregation finds each window's earliest document, which avoids pairwise comparisons.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starprep.llm.blocks import Blocks, Columns, KeyGroups
from starprep.llm.corpus import id_and_text
from starprep.llm.words import (
    PRESERVE_CASE_TABLE,
    Words,
    run_offsets,
    range_coverage_mask,
    run_sums,
    window_hashes,
    windows,
)

_SENTINEL_ID = np.iinfo(np.int64).max
_MAX_SEARCH_PERIOD = 21


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a difference cover modulo ``period``, of minimum size if the period is short."""
    if period > _MAX_SEARCH_PERIOD:
        step = math.isqrt(period - 1) + 1
        return tuple(
            sorted({*range(step), *(i * step % period for i in range(step + 1))})
        )
    return next(
        cover
        for size in range(1, period + 1)
        for cover in combinations(range(period), size)
        if len({(a - b) % period for a in cover for b in cover}) == period
    )


@dataclass(frozen=True)
class _Anchors:
    """Anchor selection for windows of ``window`` words."""

    window: int
    period: int
    cover: tuple[int, ...]

    def of(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and the hash of every anchor."""
        width = self.window - self.period + 1
        text_idx, starts = windows(words.first, width)
        in_cover = np.isin(np.arange(self.period), self.cover)
        starts = starts[in_cover[(starts - words.first[text_idx]) % self.period]]
        return starts, window_hashes(words.hashes, starts, width)

    def extend(self, words: Words, counts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the text index, start and 128-bit hash of each window with a repeated anchor."""
        anchor_starts, keys = self.of(words)
        repeated = anchor_starts[(counts > 1)[KeyGroups(keys).numbers()]]
        # A window starting at word s contains the anchors that start at s through s + period - 1.
        coverage = range_coverage_mask(
            repeated, repeated + self.period, len(words.starts) + self.period
        )
        text_idx, starts = windows(words.first, self.window)
        is_candidate = coverage[starts + self.period - 1]
        text_idx, starts = text_idx[is_candidate], starts[is_candidate]
        hash_halves = [
            window_hashes(words.hashes, starts, self.window, seed) for seed in (1, 2)
        ]
        return text_idx, starts, np.column_stack(hash_halves)


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, period: int = 7
) -> DataFrame:
    """Remove every ``window``-word sequence that also appears in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the
    original input, before any removal. A longer ``period`` hashes fewer but shorter anchors without
    changing the result. Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed`` and
    ``text``, the remaining words joined by single spaces.

    Null or empty text has no words and produces an empty string. Duplicates within a document, or
    between rows with the same id, are retained. A null id sorts after all others. Long texts are
    processed in full, other columns are ignored, and empty input returns no rows.
    """
    if not 1 <= period <= window:
        raise ValueError("the period must lie between 1 and the window")
    anchors = _Anchors(window, period, difference_cover(period))

    def get_doc_ids(block: pa.Table) -> np.ndarray:
        return block["doc_id"].fill_null(_SENTINEL_ID).to_numpy()

    def emit_anchors(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        _, keys = anchors.of(Words.of(block["text"], PRESERVE_CASE_TABLE))
        return keys, np.ones(len(keys), bool)

    def emit_windows(
        block: pa.Table, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        text_idx, _, keys = anchors.extend(
            Words.of(block["text"], PRESERVE_CASE_TABLE), counts
        )
        return keys, get_doc_ids(block)[text_idx]

    def deduplicate_block(
        block: pa.Table, counts: np.ndarray, min_doc_ids: np.ndarray
    ) -> Columns:
        words = Words.of(block["text"], PRESERVE_CASE_TABLE)
        text_idx, starts, keys = anchors.extend(words, counts)
        starts = starts[
            min_doc_ids[KeyGroups(keys).numbers()] < get_doc_ids(block)[text_idx]
        ]
        is_duplicate = range_coverage_mask(starts, starts + window, len(words.starts))
        return {
            "doc_id": block["doc_id"],
            "n_words": words.counts,
            "n_removed": run_sums(is_duplicate, words.first),
            "text": _join_words(words, ~is_duplicate),
        }

    blocks = Blocks.of(id_and_text(docs))
    anchor_counts = blocks.tally(emit_anchors)
    earliest_ids = blocks.tally(emit_windows, anchor_counts, operation=np.minimum)
    schema = "doc_id bigint, n_words bigint, n_removed bigint, text string"
    return blocks.map(deduplicate_block, schema, anchor_counts, earliest_ids)


def _join_words(words: Words, mask: np.ndarray) -> pa.Array:
    """Join the words selected by ``mask`` with single spaces, returning one string per text."""
    data = words.data[
        range_coverage_mask(words.starts[mask], words.ends[mask] + 1, len(words.data))
    ]
    offsets = run_offsets((words.ends + 1 - words.starts) * mask)[words.first]
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pc.ascii_rtrim(
        pa.Array.from_buffers(pa.large_string(), len(words.counts), buffers), " "
    )
