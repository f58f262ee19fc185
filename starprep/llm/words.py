"""Split batches of texts into words stored as flat arrays, avoiding per-word Python loops."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPACE_BYTE = ord(" ")
_WHITESPACE = b" \t\n\v\f\r"
_ASCII_NON_ALNUM = bytes(code for code in range(128) if not chr(code).isalnum())

# Byte translation tables that map every separator to a space. Lowercasing applies only to A-Z.
PRESERVE_CASE_TABLE = bytes.maketrans(_WHITESPACE, b" " * len(_WHITESPACE))
LOWERCASE_TABLE = PRESERVE_CASE_TABLE.lower()
LOWERCASE_NO_PUNCT_TABLE = bytes.maketrans(
    _ASCII_NON_ALNUM, b" " * len(_ASCII_NON_ALNUM)
).lower()

# The multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_VECTORISED_BYTES = 32


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored as offsets into one byte buffer.

    Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has words ``first[t]:first[t + 1]``.
    ``offsets[t]`` is the start of text ``t`` in ``data``. Every word is followed by a space.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, translation_table: bytes) -> Words:
        """Split ``texts`` into words after applying ``translation_table``. Nulls have no words."""
        encoded = pc.fill_null(texts, "").cast(pa.large_binary())
        offsets = 1 + run_offsets(pc.binary_length(encoded).to_numpy() + 1)
        padded = b" ".join([b"", *encoded.to_pylist(), b" " * 8])
        data = np.frombuffer(padded.translate(translation_table), np.uint8)
        in_word = data != SPACE_BYTE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = boundaries[0::2] + 1
        ends = boundaries[1::2] + 1
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed eight bytes at a time."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64) * _GOLDEN
        pending = np.arange(len(lengths))
        for offset in range(0, _VECTORISED_BYTES, 8):
            remaining = lengths[pending] - offset
            chunk = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = _mix_hash_bits(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes


def run_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs of the given lengths, then the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def enumerate_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within its run."""
    run_idx = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    return run_idx, np.arange(len(run_idx)) - np.repeat(
        run_offsets(counts)[:-1], counts
    )


def run_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer ``values`` between consecutive ``bounds``. An empty run sums to 0."""
    return np.diff(run_offsets(values)[bounds])


def windows(word_offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and starting word index of each ``width``-word window within a text."""
    text_idx, position = enumerate_runs(
        np.maximum(np.diff(word_offsets) - width + 1, 0)
    )
    return text_idx, word_offsets[text_idx] + position


def window_hashes(
    hashes: np.ndarray, starts: np.ndarray, width: int, seed: int = 0
) -> np.ndarray:
    """Return a 64-bit hash of the ``width``-word window at each index in ``starts``."""
    state = np.full(len(starts), (seed << 32) + width, np.uint64)
    for offset in range(width):
        state += hashes[offset:][starts]
        state *= _GOLDEN
        state ^= state >> 32
    return _mix_hash_bits(state)


def range_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions in any ``[start, end)`` range.

    Neither ``starts`` nor ``ends`` may contain duplicates.
    """
    deltas = np.zeros(size + 1, np.int8)
    deltas[starts] += 1
    deltas[ends] -= 1
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row where any column differs from the previous row."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def _mix_hash_bits(values: np.ndarray) -> np.ndarray:
    values ^= values >> 30
    values *= _FIRST_MIX
    values ^= values >> 27
    values *= _SECOND_MIX
    values ^= values >> 31
    return values
