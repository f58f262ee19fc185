"""Upper bounds on the scores that the PII tagger assigns to token spans.

A span that cannot outscore leaving its tokens untagged is never on an optimal path. The bounds are
derived from the trained weights and vectorized over all spans of a text, so decoding the pruned
candidates yields the same path as decoding every span. They mirror the features of `starprep.llm.pii`.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Iterator, Mapping
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starprep.llm.pii_patterns import Span, extract_digits
from starprep.llm.segmenter import Segmenter
from starprep.llm.words import run_offsets

ENTITY_TOKENS = 16
ENTITY_CHARS = 256
CUE_WORDS = 2
CUE_CHARS = 32

# Honorifics map to a single cue so that they share training examples.
SHARED_CUES = dict.fromkeys("mr mrs ms dr prof herr frau mme sr sra".split(), "<title>")

# Texts are processed in windows, with a margin that covers any span and its feature context.
_WINDOW = 1 << 17
_MARGIN = ENTITY_CHARS + CUE_CHARS
_PADDING = "\n\n"
_BASE, _MODULUS = 0x9E3779B97F4A7C15, 1 << 64
# Larger than the rounding error from summing weights in float32.
_ROUNDING_TOLERANCE = 0.01
_VALIDATION_CHECKS = ("luhn", "iban", "mail", "ipv6")

_DIGITS = re.compile(r"[0-9]+")
_HEX = re.compile(r"[0-9a-f]+")
_WORDS_AND_SIGNS = re.compile(r"(?:at|dot|[wWUC_]|[^\w@])+")
_SHAPE_TOKEN = re.compile(r"at|dot|\S")
_VALIDATION_CANDIDATE = re.compile(r"[\[(]at|:.*:")


def token_shape(token: str) -> str:
    """Return a token's character class, plus its length (digits) or length bucket (alphanumerics)."""
    if token.isdigit():
        return f"d{min(len(token), 20)}"
    if token.isalpha():
        if any(map(str.isupper, token[1:])):
            return "U" if all(map(str.isupper, token)) else "C"
        return token if token in ("at", "dot") else "W" if token[0].isupper() else "w"
    if token.isalnum():
        char_class = "x" if _HEX.fullmatch(token) else "m" if token.islower() else "M"
        return f"{char_class}{len(token).bit_length()}"
    return token


def coarse_shape(shape: str) -> str:
    """Strip the lengths and length buckets from a shape."""
    return _DIGITS.sub("", shape)


def folded(word: str) -> str:
    """Lowercase ``word``, preserving its length."""
    return word.lower() if word.isascii() else "".join(char.lower()[0] for char in word)


def length_feature(num_chars: int) -> str:
    """Return the feature name for a span's character count."""
    return f"length {min(num_chars // 4, 16)}"


def digits_feature(digits: int) -> str:
    """Return the feature name for a span's digit count."""
    return f"digits {min(digits, 24)}"


class ScoreBounds:
    """Segmenter weights arranged for vectorized computation of span score upper bounds."""

    def __init__(self, segmenter: Segmenter):
        self._before, self._begins, self._after, self._shapes, self._outlines = (
            _FeatureGroupWeights(segmenter, f"{name} ")
            for name in ("before", "begins", "after", "shape", "outline")
        )
        self._cues = [
            _FeatureGroupWeights(segmenter, f"cue {i} ", SHARED_CUES)
            for i in range(CUE_WORDS)
        ]
        length_scores = [
            segmenter.score([length_feature(n)]) for n in range(ENTITY_CHARS + 1)
        ]
        self._lengths = np.array(length_scores, np.float32)
        digit_features = [
            [digits_feature(n), "base None"] for n in range(ENTITY_CHARS + 1)
        ]
        self._digits = np.array(
            [segmenter.score(features) for features in digit_features]
        )
        self._tests = np.maximum(
            [segmenter.score([name]) for name in _VALIDATION_CHECKS], 0
        )
        validation_gain = segmenter.score(["base tested"]) - segmenter.score(
            ["base None"]
        )
        self._any_test = np.maximum(validation_gain, 0)
        path_gains = [
            segmenter.path_gain(n + 1) + _ROUNDING_TOLERANCE
            for n in range(ENTITY_TOKENS)
        ]
        self._gains = np.array(path_gains)

        # Bound the shape and transition scores of spans made of words and symbols, indexed by token
        # count and first token class (symbol, lowercase, capitalized). Unknown shapes score 0.
        shape_bounds = np.zeros((ENTITY_TOKENS, 3, self._lengths.shape[1]))
        parsed_features = (name.partition(" ") for name in segmenter.numbers)
        for shape in {
            value
            for group, _, value in parsed_features
            if group in ("shape", "outline")
        }:
            if _WORDS_AND_SIGNS.fullmatch(shape) and not _VALIDATION_CANDIDATE.search(
                shape
            ):
                num_tokens = len(_SHAPE_TOKEN.findall(shape))
                best = shape_bounds[
                    num_tokens - 1, shape[0].isalpha() + (shape[0] in "WUC")
                ]
                np.maximum(
                    best,
                    segmenter.score([f"shape {shape}", f"outline {shape}"]),
                    out=best,
                )
        self._forms = (shape_bounds + self._digits[0] + self._gains[:, None]).astype(
            np.float32
        )
        suffix_max = np.maximum.accumulate(self._forms[::-1])[::-1]
        self._ceilings = suffix_max + self._lengths.max(0) + self._after.highest

    def __getstate__(self) -> dict[str, object]:
        return {
            name: value for name, value in vars(self).items() if name != "_alphabet"
        }

    @cached_property
    def _alphabet(self) -> _CodePointTable:
        """The code point lookup table, built per task so workers do not retain it across jobs."""
        return _CodePointTable()

    def contenders(self, text: str, base: Iterable[Span]) -> Iterator[tuple[int, int]]:
        """Yield ``(start, end)`` for every span that may be on an optimal path, in ascending order."""
        base_keys = np.sort(
            [sys.maxsize, *(_span_keys(start, end) for _, start, end in base)]
        )
        for window_start in range(0, len(text), _WINDOW):
            context_start = max(window_start - _MARGIN, 0)
            candidates = []
            window = text[context_start : window_start + _WINDOW + _MARGIN]
            tokens = _HashedTokens(_PADDING + window + _PADDING, self._alphabet)
            for first, last, scores in self._roughly_bounded(tokens):
                offsets = (
                    np.stack([tokens.starts[first], tokens.ends[last]])
                    + context_start
                    - len(_PADDING)
                )
                keys = _span_keys(*offsets)
                keep_mask = _any_nonnegative(
                    scores + self._content_bounds(tokens, first, last)
                )
                keep_mask |= base_keys[np.searchsorted(base_keys, keys)] == keys
                keep_mask &= (offsets[0] >= window_start) & (
                    offsets[0] < window_start + _WINDOW
                )
                candidates += zip(*offsets[:, keep_mask].tolist())
            yield from sorted(candidates)

    def _content_bounds(
        self, tokens: _HashedTokens, first: np.ndarray, last: np.ndarray
    ) -> np.ndarray:
        """Return upper bounds on content and transition scores. These do not hold for base spans."""
        bounds = (
            self._shapes.of(tokens.shapes.of(first, last)) + self._gains[last - first]
        )
        bounds += self._outlines.of(tokens.outlines.of(first, last))
        digits, words, symbols, at_signs, colons = (
            sums[last + 1] - sums[first] for sums in tokens.counts
        )
        may_pass = {
            "luhn": (digits >= 12) & (digits <= 19) & (words == 0),
            "iban": (digits >= 2) & (symbols == 0) & (tokens.classes[first] == 2),
            "mail": at_signs > 0,
            "ipv6": colons > 1,
        }
        for name, weights in zip(_VALIDATION_CHECKS, self._tests):
            bounds[may_pass[name]] += weights
        bounds[np.any(list(may_pass.values()), 0)] += self._any_test
        return bounds + self._digits[digits]

    def _roughly_bounded(
        self, tokens: _HashedTokens
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Extend a span from each token until coarse bounds rule out it and all longer spans.

        Yields the first and last token indices of the spans, and their context and length scores.
        """
        start_scores = self._before.of(tokens.before) + self._begins.of(tokens.begins)
        for cue_weights, keys in zip(self._cues, tokens.cues):
            start_scores += cue_weights.of(keys)
        end_scores = self._after.of(tokens.after)
        num_tokens = len(tokens.starts)
        first, candidates = np.arange(num_tokens), []
        may_need_validation = tokens.testable(
            first, np.minimum(first + ENTITY_TOKENS, num_tokens) - 1
        )
        for offset, (shape_bounds, extension_bounds) in enumerate(
            zip(self._forms, self._ceilings)
        ):
            is_viable = _any_nonnegative(
                start_scores + extension_bounds.take(tokens.classes[first], 0)
            )
            active = np.flatnonzero(
                (is_viable | may_need_validation[first]) & (first + offset < num_tokens)
            )
            active = active[tokens.fit(first[active], first[active] + offset)]
            first = first[active]
            start_scores = start_scores.take(active, 0)
            last = first + offset
            scores = start_scores + self._lengths.take(
                tokens.ends[last] - tokens.starts[first], 0
            )
            scores += end_scores.take(last, 0)
            is_viable = _any_nonnegative(
                scores + shape_bounds.take(tokens.classes[first], 0)
            )
            selected = np.flatnonzero(is_viable | tokens.testable(first, last))
            yield first[selected], last[selected], scores[selected]


class _FeatureGroupWeights:
    """Weights of the features that share a name prefix, keyed by the hash of the suffix."""

    def __init__(
        self,
        segmenter: Segmenter,
        prefix: str,
        aliases: Mapping[str, str] | None = None,
    ):
        feature_names = (name for name in segmenter.numbers if name.startswith(prefix))
        index_by_hash = {
            _hash(name.removeprefix(prefix)): segmenter.numbers[name]
            for name in feature_names
        }
        for alias, value in (aliases or {}).items():
            index_by_hash[_hash(alias)] = segmenter.numbers.get(prefix + value, 0)
        keys = sorted(index_by_hash)
        self._keys = np.array(keys, np.uint64)
        self._numbers = np.array([*map(index_by_hash.get, keys), 0], np.int32)
        self._weights = segmenter.weights
        self.highest = self._weights[self._numbers].max(0).astype(np.float32)

    def of(self, keys: np.ndarray) -> np.ndarray:
        vocab_size = len(self._keys)
        # Building a hash table only pays off with at least as many lookups as entries.
        if len(keys) >= vocab_size:
            rows = (
                pc.index_in(keys, pa.array(self._keys)).fill_null(vocab_size).to_numpy()
            )
        else:
            rows = np.searchsorted(self._keys, keys)
            rows[self._keys.take(rows, mode="clip") != keys] = vocab_size
        return self._weights.take(self._numbers.take(rows), 0).astype(np.float32)


class _SpanHasher:
    """Computes rolling hashes of spans from per-token hashes, lengths and leading spaces."""

    def __init__(
        self,
        hashes: np.ndarray,
        lengths: np.ndarray,
        leading_spaces: np.ndarray,
        table: _CodePointTable,
    ):
        self._offsets = np.cumsum(lengths + leading_spaces) - lengths
        self._table = table
        space_hash = np.uint64(_hash(" ") * pow(_BASE, -1, _MODULUS) % _MODULUS)
        powers = table.powers[self._offsets]
        self._through = ((hashes + leading_spaces * space_hash) * powers).cumsum()
        self._before = self._through - hashes * powers

    def of(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        shift = self._table.inverse_powers[self._offsets[first]]
        return (self._through[last] - self._before[first]) * shift


class _HashedTokens:
    """The tokens of a padded text, with precomputed arrays for hashing any span's features."""

    def __init__(self, text: str, table: _CodePointTable):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(
            np.intp
        )
        alnum = table.alnum.take(codes)
        visible = table.visible.take(codes)
        is_boundary = ~(alnum[1:] & alnum[:-1])
        self.starts = starts = np.flatnonzero(visible[1:] & is_boundary) + 1
        self.ends = ends = np.flatnonzero(visible[:-1] & is_boundary) + 1
        newlines = np.flatnonzero(codes == ord("\n"))
        self._lines = np.repeat(
            newlines[:-1], np.diff(np.searchsorted(starts, newlines))
        )

        first_chars = codes[starts]
        lengths = ends - starts
        is_word = table.alpha[first_chars]
        upper_token_indices = np.searchsorted(
            ends, np.flatnonzero(table.upper.take(codes)), "right"
        )
        upper_counts = np.bincount(upper_token_indices, minlength=len(starts))
        self.classes = is_word * (1 + (upper_counts > 0))
        self.begins = (first_chars + 1).view(np.uint64)
        for offset in (1, 2):
            code = (codes[starts + offset] + 1) * (is_word & (lengths > offset))
            self.begins += code.view(np.uint64) * table.powers[offset]

        def hash_context(near: np.ndarray, far: np.ndarray) -> np.ndarray:
            include_far = table.visible[far] & (near != ord("\n"))
            near_hash = table.edge[near] * (include_far | table.visible[near])
            return near_hash + table.edge[far] * include_far * table.powers[1]

        self.before = hash_context(codes[starts - 1], codes[starts - 2])
        self.after = hash_context(codes[ends], codes[ends + 1])
        self.cues = list(self._cue_hashes(codes, table))

        is_symbol = ~alnum[starts]
        case_codes = np.where(upper_counts > 0, ord("W"), ord("w"))
        inner_upper = np.flatnonzero(upper_counts > table.upper[first_chars])
        case_codes[inner_upper] = np.where(
            upper_counts[inner_upper] == lengths[inner_upper], ord("U"), ord("C")
        )
        shapes = np.where(is_symbol, first_chars, case_codes) + 1
        shapes = shapes.view(np.uint64)
        shape_lengths = np.ones_like(lengths)
        for word in ("at", "dot"):
            matches = np.flatnonzero(
                (self.begins == np.uint64(_hash(word))) & (lengths == len(word))
            )
            shapes[matches], shape_lengths[matches] = _hash(word), len(word)
        coarse_shapes = shapes.copy()
        coarse_lengths = shape_lengths.copy()
        digit_counts = np.zeros_like(lengths)
        numeral_offsets = np.flatnonzero(alnum & ~table.alpha.take(codes))
        numeral_tokens = np.unique(np.searchsorted(ends, numeral_offsets, "right"))
        for i in numeral_tokens.tolist():
            token = text[starts[i] : ends[i]]
            shapes[i], shape_lengths[i], coarse_shapes[i], coarse_lengths[i] = (
                table.hashed(token_shape(token))
            )
            digit_counts[i] = len(extract_digits(token))
        prev_chars = codes[starts - 1]
        self.shapes = _SpanHasher(shapes, shape_lengths, prev_chars == ord(" "), table)
        self.outlines = _SpanHasher(
            coarse_shapes, coarse_lengths, prev_chars == ord(" "), table
        )

        follows_bracket = (prev_chars == ord("[")) | (prev_chars == ord("("))
        is_at_sign = (first_chars == ord("@")) | (
            follows_bracket & (shapes == np.uint64(_hash("at")))
        )
        is_colon = first_chars == ord(":")
        self.counts = [
            run_offsets(n)
            for n in (digit_counts, is_word, is_symbol, is_at_sign, is_colon)
        ]
        marker_weights = 2 * is_at_sign + is_colon
        marker_weights[numeral_tokens] = 2
        self._marks = run_offsets(marker_weights)

    def testable(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Flag spans with a numeral, an at sign or two colons, where coarse bounds do not apply."""
        return self._marks[last + 1] - self._marks[first] >= 2

    def fit(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Flag spans that lie on a single line and are within the maximum entity length."""
        within_limit = self.ends[last] - self.starts[first] <= ENTITY_CHARS
        return within_limit & (self._lines[first] == self._lines[last])

    def _cue_hashes(
        self, codes: np.ndarray, table: _CodePointTable
    ) -> Iterator[np.ndarray]:
        is_letter = table.letter.take(codes)
        boundaries = np.flatnonzero(is_letter[1:] != is_letter[:-1])
        # Each word covers (boundary, next boundary]; the front is padded with empty words.
        left_bounds, right_bounds = (
            np.append([0] * CUE_WORDS, boundaries[side::2]) for side in (0, 1)
        )
        prefix_hashes = (table.lower.take(codes) * table.powers[: len(codes)]).cumsum()
        lookback_limit = np.maximum(self.starts - CUE_CHARS - 1, self._lines)
        word_indices = np.searchsorted(right_bounds, self.starts)
        for lag in range(1, CUE_WORDS + 1):
            right = right_bounds[word_indices - lag]
            left = np.minimum(
                np.maximum(left_bounds[word_indices - lag], lookback_limit), right
            )
            yield (prefix_hashes[right] - prefix_hashes[left]) * table.inverse_powers[
                left + 1
            ]


class _CodePointTable:
    """Lookup tables of code point properties and rolling hash powers. Hashed codes are 1-based."""

    def __init__(self):
        codes = np.arange(sys.maxunicode + 1, dtype="<u4")
        chars = codes.view("<U1")
        self.alnum = np.char.isalnum(chars)
        self.alpha = np.char.isalpha(chars)
        self.upper = np.char.isupper(chars)
        self.visible = ~np.char.isspace(chars)
        self.letter = self.alnum & ~np.char.isdecimal(chars)
        self.marks = (self.alnum & ~self.alpha) * np.uint8(2)
        self.marks[[ord("@"), ord(":")]] = 2, 1
        self.edge, self.lower = codes + 1, codes + 1
        self.edge[self.alpha], self.edge[np.char.isdigit(chars)] = (
            ord("w") + 1,
            ord("d") + 1,
        )
        self.lower[self.letter] = [
            ord(c) + 1 for c in folded("".join(chars[self.letter].tolist()))
        ]
        # A token's shape is at most twice as long as the token.
        exponents = np.arange(
            2 * (_WINDOW + 2 * (_MARGIN + len(_PADDING))), dtype=np.uint64
        )
        self.powers = np.uint64(_BASE) ** exponents
        self.inverse_powers = np.uint64(pow(_BASE, -1, _MODULUS)) ** exponents
        self.hashed = cache(_hash_shape)


def _hash(text: str) -> int:
    acc = 0
    for char in reversed(text):
        acc = (acc * _BASE + ord(char) + 1) % _MODULUS
    return acc


def _hash_shape(shape: str) -> tuple[int, int, int, int]:
    """Return the hash and length of a token's shape, then those of its coarse shape."""
    return (
        _hash(shape),
        len(shape),
        _hash(coarse_shape(shape)),
        len(coarse_shape(shape)),
    )


def _span_keys(starts: np.ndarray | int, ends: np.ndarray | int) -> np.ndarray | int:
    return starts * ENTITY_CHARS + ends


def _any_nonnegative(bounds: np.ndarray) -> np.ndarray:
    """Flag rows that have a non-negative bound for at least one label."""
    mask = np.zeros(len(bounds), bool)
    mask[np.flatnonzero(bounds >= 0) // bounds.shape[1]] = True
    return mask
