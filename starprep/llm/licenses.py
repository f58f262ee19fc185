"""Detect license notices using MinHash LSH over sliding windows of each document.

Templates are grouped by shingle count. Each group's window size and stride ensure that any notice
fits entirely within one window. Templates that share a MinHash band with a window are retrieved as
candidates, then verified by counting their shingles in the window exactly. Each group uses enough
bands to retrieve its worst-case match with the configured probability.

Templates are shipped to executors with the tasks, so no shuffle is needed.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starprep.llm.blocks import Columns, map_texts
from starprep.llm.corpus import id_and_text
from starprep.llm.license_templates import TEMPLATES, Template
from starprep.llm.words import (
    LOWERCASE_NO_PUNCT_TABLE,
    Words,
    enumerate_runs,
    run_start_mask,
    window_hashes,
    windows,
)

_SHINGLE_WORDS = 3
_BAND_ROWS = 2

# Window size in strides. Any span one stride shorter fits entirely in some window. A stride is at
# least the template length, which leaves another template length for words inserted in a notice.
_STRIDES = 3

_MAX_TEMPLATE_BYTES = 16 << 20


class Notice(NamedTuple):
    """A template match spanning words ``first_word`` to ``end_word`` (exclusive) of a document."""

    license: str
    category: str
    first_word: int
    end_word: int
    containment: float


def bands_needed(similarity: float, miss_rate: float) -> int:
    """Return the minimum number of LSH bands to meet ``miss_rate`` at a Jaccard ``similarity``."""
    return math.ceil(math.log(miss_rate) / math.log1p(-(similarity**_BAND_ROWS)))


class _BandIndex:
    """LSH band index for templates with at most ``stride`` shingles."""

    def __init__(
        self,
        stride: int,
        shingle_sets: dict[int, np.ndarray],
        share: float,
        miss_rate: float,
    ):
        self.stride = stride
        min_overlap = {
            len(s): math.ceil(share * len(s) - 1e-9) for s in shingle_sets.values()
        }
        self.fewest = min(min_overlap.values())
        min_jaccard = min(
            n / (_STRIDES * stride + size - n) for size, n in min_overlap.items()
        )
        shape = 2, bands_needed(min_jaccard, miss_rate), _BAND_ROWS
        self.seeds = np.random.default_rng(stride).integers(
            1 << 64, size=shape, dtype=np.uint64
        )
        keys = np.concatenate([self._bands(s) for s in shingle_sets.values()])
        sort_idx = np.argsort(keys)
        self.keys = keys[sort_idx]
        self.templates = np.repeat(list(shingle_sets), shape[1])[sort_idx]

    def retrieve(self, shingles: np.ndarray) -> set[int]:
        """Return the IDs of candidate templates that share a band with ``shingles``."""
        bands = self._bands(shingles)
        low, high = (
            np.searchsorted(self.keys, bands, side) for side in ("left", "right")
        )
        band_idx, offsets = enumerate_runs(high - low)
        return set(self.templates[low[band_idx] + offsets].tolist())

    def windows(self, doc_idx: np.ndarray, positions: np.ndarray) -> Iterator[slice]:
        """Return a slice for each window that has enough shingles to possibly match."""
        stride_keys = doc_idx.astype(np.int64) << 32 | positions // self.stride
        starts = np.flatnonzero(run_start_mask(stride_keys))
        stops = np.searchsorted(stride_keys, stride_keys[starts] + _STRIDES)
        is_candidate = stops - starts >= self.fewest
        return map(slice, starts[is_candidate], stops[is_candidate])

    def _bands(self, shingles: np.ndarray) -> np.ndarray:
        permuted = (shingles[:, None, None] ^ self.seeds[0]) * (self.seeds[1] | 1)
        return np.bitwise_xor.reduce(permuted.min(axis=0), axis=1)


class TemplateIndex:
    """Search index over license templates.

    ``share`` is the containment threshold: a template matches when a single window contains at
    least that fraction of its distinct three-word shingles. The false negative probability for
    such a window is at most ``miss_rate``.
    """

    def __init__(
        self,
        templates: Sequence[Template] = TEMPLATES,
        share: float = 0.8,
        miss_rate: float = 1e-6,
    ):
        if not 0 < share <= 1:
            raise ValueError("the share must be above 0 and at most 1")
        texts = pa.array([template.text for template in templates], pa.string())
        words = Words.of(texts, LOWERCASE_NO_PUNCT_TABLE)
        if texts.nbytes > _MAX_TEMPLATE_BYTES or (words.counts < _SHINGLE_WORDS).any():
            raise ValueError(
                "templates need three words each and may hold 16 MiB together"
            )
        template_ids, starts = windows(words.first, _SHINGLE_WORDS)
        shingles = window_hashes(words.hashes, starts, _SHINGLE_WORDS)
        self.templates = templates
        self.share = share
        self.vocabulary = np.unique(shingles)
        self.sets, by_stride = [], defaultdict(dict)
        for template_id in range(len(templates)):
            hashes = shingles[template_ids == template_id]
            self.sets.append(set(hashes.tolist()))
            by_stride[1 << (len(hashes) - 1).bit_length()][template_id] = np.unique(
                hashes
            )
        self.groups = [
            _BandIndex(*group, share, miss_rate) for group in by_stride.items()
        ]

    def search(self, texts: pa.Array | pa.ChunkedArray) -> list[list[Notice]]:
        """Return the notices found in each text, sorted by position."""
        words = Words.of(texts, LOWERCASE_NO_PUNCT_TABLE)
        doc_idx, starts = windows(words.first, _SHINGLE_WORDS)
        shingles = window_hashes(words.hashes, starts, _SHINGLE_WORDS)
        # Dropping out-of-vocabulary shingles can only increase a window's similarity to a template.
        in_vocab = pc.indices_nonzero(
            pc.is_in(shingles, pa.array(self.vocabulary))
        ).to_numpy()
        doc_idx = doc_idx[in_vocab]
        shingles = shingles[in_vocab]
        positions = starts[in_vocab] - words.first[doc_idx]

        notices_by_doc = [set() for _ in range(len(texts))]
        for group in self.groups:
            for window in group.windows(doc_idx, positions):
                window_shingles = list(
                    zip(positions[window].tolist(), shingles[window].tolist())
                )
                for template_id in group.retrieve(shingles[window]):
                    if notice := self._verify(template_id, window_shingles):
                        notices_by_doc[doc_idx[window.start]].add(notice)
        return list(map(_resolve_overlapping_notices, notices_by_doc))

    def _verify(
        self, template_id: int, window_shingles: Sequence[tuple[int, int]]
    ) -> Notice | None:
        """Verify a candidate template against a window's (position, shingle) pairs.

        Returns the shortest span covering all shared shingles, or None if containment is too low.
        """
        template_shingles = self.sets[template_id]
        last_seen = {}
        best_span = None
        common = template_shingles.intersection(
            shingle for _, shingle in window_shingles
        )
        if len(common) / len(template_shingles) < self.share:
            return None
        for pos, shingle in window_shingles:
            if shingle in common:
                last_seen.pop(shingle, None)
                last_seen[shingle] = pos
                span = range(next(iter(last_seen.values())), pos + _SHINGLE_WORDS)
                if len(last_seen) == len(common) and (
                    best_span is None or len(span) < len(best_span)
                ):
                    best_span = span
        return Notice(
            *self.templates[template_id][:2],
            best_span.start,
            best_span.stop,
            len(common) / len(template_shingles),
        )


def scan_licenses(docs: DataFrame, index: TemplateIndex | None = None) -> DataFrame:
    """Return ``doc_id`` and ``notices``, an array of `Notice` structs, for each row.

    Words are sequences of letters, digits and non-ASCII characters, with A-Z lowercased. Word
    positions are zero-based. Overlapping notices are resolved by highest containment, then longest
    span, then license name. Null or empty text has no notices. Rows are scanned independently,
    regardless of their IDs. Long texts are not truncated, extra columns are ignored, and empty
    input returns no rows.
    """
    index = index or TemplateIndex()

    def scan_block(block: pa.Table) -> Columns:
        return {"doc_id": block["doc_id"], "notices": index.search(block["text"])}

    fields = "license string, category string, first_word int, end_word int, containment double"
    return map_texts(
        id_and_text(docs), scan_block, f"doc_id bigint, notices array<struct<{fields}>>"
    )


def _resolve_overlapping_notices(notices: set[Notice]) -> list[Notice]:
    """Keep only the best match where notices overlap, since related licenses share wording."""
    selected, covered = [], set()
    for notice in sorted(
        notices, key=lambda n: (-n.containment, n.first_word - n.end_word, n)
    ):
        positions = range(notice.first_word, notice.end_word)
        if covered.isdisjoint(positions):
            selected.append(notice)
            covered.update(positions)
    return sorted(selected, key=lambda notice: notice.first_word)
