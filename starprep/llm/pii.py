"""Detect and redact PII with a semi-Markov conditional random field (CRF).

Every span of up to 16 tokens and 256 characters within a line is a candidate. It is scored for
each PII kind using span-level features: shape, checksums, right boundary and preceding words.
Dynamic programming then decodes boundaries and kinds jointly, and `ScoreBounds` prunes candidates
that cannot be on the best path. Base pattern matches are also features, and are always included
in the result.

Documents are tagged within their partition, so no shuffle is needed.
"""

from __future__ import annotations

import ipaddress
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cache
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starprep.llm.blocks import SLICE_BYTES, Columns, map_texts, rebatch, release_memory
from starprep.llm.corpus import id_and_text
from starprep.llm.pii_bounds import (
    CUE_CHARS,
    CUE_WORDS,
    ENTITY_CHARS,
    ENTITY_TOKENS,
    SHARED_CUES,
    ScoreBounds,
    digits_feature,
    folded,
    length_feature,
    coarse_shape,
    token_shape,
)
from starprep.llm.pii_examples import generate_synthetic_examples
from starprep.llm.pii_patterns import (
    KINDS,
    Span,
    find_base_spans,
    extract_digits,
    iban_remainder,
    in_reading_order,
    is_card,
)
from starprep.llm.segmenter import Entities, Lattice, Segment, Segmenter

_TOKEN = re.compile(r"[^\W_]+|\S")
_LETTERS = re.compile(r"[^\W\d_]+")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}")
_IPV6_CONTINUATION = re.compile(r"::|:?[0-9A-Fa-f]{1,4}\b")
_EMAIL = re.compile(
    r"[\w.%+-]+(?:@| ?[\[(]at[\])] ?)[\w-]+(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]+)+"
)


class Tagger:
    """A trained model that tags text with the PII types in `KINDS`."""

    def __init__(self, segmenter: Segmenter):
        self.segmenter = segmenter
        self._bounds = ScoreBounds(segmenter)

    @classmethod
    def fit(cls, examples: Iterable[tuple[str, Sequence[Span]]]) -> Tagger:
        """Train on (text, spans) examples, skipping spans that are not valid candidates."""
        return cls(Segmenter.fit(_labeled_lattices(examples), len(KINDS)))

    def spans(self, text: str) -> dict[Span, bool]:
        """Return spans sorted by position, each mapped to whether it is a base pattern match."""
        base_spans = find_base_spans(text)
        detected = set(base_spans)
        for tokens, lattice in _build_lattices(
            text, base_spans, self._bounds.contenders(text, base_spans)
        ):
            for (first, end), label in self.segmenter.best_entities(lattice).items():
                detected.add(
                    Span(KINDS[label - 1], tokens[first].start(), tokens[end - 1].end())
                )
        return {
            span: span in base_spans for span in sorted(detected, key=in_reading_order)
        }

    def tag(self, texts: pa.Array | pa.ChunkedArray) -> list[dict[Span, bool]]:
        """Run `spans` on a batch. Spans never cross lines, so texts are joined with newlines."""
        parts = texts.fill_null("").to_pylist()
        offsets = [0, *accumulate(len(part) + 1 for part in parts)]
        spans_by_row = [{} for _ in parts]
        for (kind, start, end), is_base in self.spans("\n".join(parts)).items():
            row = bisect_right(offsets, start) - 1
            spans_by_row[row][
                Span(kind, start - offsets[row], end - offsets[row])
            ] = is_base
        return spans_by_row


@cache
def default_tagger() -> Tagger:
    """Return a tagger trained on the built-in synthetic examples."""
    return Tagger.fit(generate_synthetic_examples())


def fit_tagger(annotated_df: DataFrame, sample_rows: int = 10_000) -> Tagger:
    """Train on the built-in synthetic examples plus up to ``sample_rows`` annotated rows.

    ``annotated_df`` has columns ``text`` and ``spans``, a list of (kind, start, end). Rows with a
    null in either column are dropped.
    """
    sample_df = (
        annotated_df.select("text", "spans")
        .dropna()
        .orderBy(F.xxhash64("text"), "spans")
    )
    return Tagger.fit(
        [*generate_synthetic_examples(), *sample_df.limit(sample_rows).collect()]
    )


def find_personal_data(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` (``kind``, ``start``, ``end``, ``base``) for each row.

    Offsets are in code points, and ``end`` is exclusive. Spans are sorted by start, then by `KINDS`
    order, and may overlap. ``base`` indicates whether a base pattern matches the span. Null or
    empty text has no spans. Rows are tagged independently, regardless of their IDs. Long texts are
    not truncated, extra columns are ignored, and empty input returns no rows.
    """
    tagger = tagger or default_tagger()

    def tag_block(block: pa.Table) -> Columns:
        spans_by_row = tagger.tag(block["text"].combine_chunks())
        spans = [
            [(*span, is_base) for span, is_base in row.items()] for row in spans_by_row
        ]
        return {"doc_id": block["doc_id"], "spans": spans}

    span_fields = "kind string, start bigint, end bigint, base boolean"
    schema = f"doc_id bigint, spans array<struct<{span_fields}>>"
    return map_texts(id_and_text(docs), tag_block, schema, SLICE_BYTES)


def redacted(text: Column, tagger: Tagger | None = None) -> Column:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's kind. Other text and nulls are preserved.
    Each batch is processed one slice at a time, but individual texts are never split or truncated.
    """
    tagger = tagger or default_tagger()

    def redact_slice(texts: pa.ChunkedArray) -> pa.Array:
        return pa.array(
            map(_replace, texts.to_pylist(), tagger.tag(texts)), pa.string()
        )

    def redact(texts: pa.Array) -> pa.Array:
        slices = rebatch([pa.record_batch({"text": texts})], SLICE_BYTES)
        parts = [redact_slice(part["text"]) for part in slices]
        release_memory()
        return pa.chunked_array(parts, pa.string()).combine_chunks()

    return F.arrow_udf(redact, "string")(text.cast("string"))


def _replace(text: str | None, spans: Iterable[Span]) -> str | None:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:] if parts else text


def _labeled_lattices(
    examples: Iterable[tuple[str, Sequence[Span]]],
) -> Iterator[tuple[Lattice, Entities]]:
    """Yield the unpruned lattice and ground-truth entities for each line."""
    for text, spans in examples:
        labels = {(start, end): KINDS.index(kind) + 1 for kind, start, end in spans}
        for tokens, lattice in _build_lattices(
            text, find_base_spans(text), _candidate_spans(text)
        ):
            entities, prev_end = {}, 0
            for first, end, _ in lattice.segments:
                label = labels.get((tokens[first].start(), tokens[end - 1].end()))
                if label and first >= prev_end:
                    entities[first, end], prev_end = label, end
            yield lattice, entities


def _candidate_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield the (start, end) offsets of every candidate span in ascending order."""
    tokens = list(_TOKEN.finditer(text))
    for i, first in enumerate(tokens):
        for last in tokens[i : i + ENTITY_TOKENS]:
            start, end = first.start(), last.end()
            if end - start <= ENTITY_CHARS and "\n" not in text[start:end]:
                yield start, end


def _build_lattices(
    text: str, base_spans: Iterable[Span], candidates: Iterable[tuple[int, int]]
) -> Iterator[tuple[list[re.Match], Lattice]]:
    """Yield the tokens and lattice for each group of ``candidates``, given in ascending order."""
    base_kinds = {(start, end): kind for kind, start, end in sorted(base_spans)}
    for group in _group_spans(text, candidates):
        tokens = list(_TOKEN.finditer(text, group[0][0], max(end for _, end in group)))
        yield tokens, Lattice(
            len(tokens), list(_build_segments(text, tokens, group, base_kinds))
        )


def _group_spans(
    text: str, spans: Iterable[tuple[int, int]]
) -> Iterator[list[tuple[int, int]]]:
    """Split spans into groups at line breaks and uncovered tokens, which no entity can cross."""
    group, max_end = [], 0
    for start, end in spans:
        if group and start > max_end:
            if _TOKEN.search(text, max_end, start) or "\n" in text[max_end:start]:
                yield group
                group = []
        group.append((start, end))
        max_end = max(max_end, end)
    if group:
        yield group


def _build_segments(
    text: str,
    tokens: Sequence[re.Match],
    candidates: Iterable[tuple[int, int]],
    base_kinds: Mapping[tuple[int, int], str],
) -> Iterator[Segment]:
    """Yield a segment with features for each candidate span, sorted by end offset."""
    shapes = [" " * (text[t.start() - 1] == " ") + token_shape(t[0]) for t in tokens]
    by_start = {
        t.start(): (n, _opening_features(text, t)) for n, t in enumerate(tokens)
    }
    by_end = {t.end(): (n, _closing_feature(text, t)) for n, t in enumerate(tokens, 1)}
    for span in sorted(candidates, key=lambda candidate: candidate[1]):
        (first, start_features), (end, end_feature) = by_start[span[0]], by_end[span[1]]
        shape = "".join(shapes[first:end]).lstrip()
        span_features = _span_features(text, *span, shape, base_kinds.get(span))
        yield Segment(first, end, [*span_features, *start_features, end_feature])


def _boundary_char_classes(context: str) -> str:
    """Return the character classes of the two characters adjacent to a span, nearest first."""
    return "".join(
        "d" if c.isdigit() else "w" if c.isalpha() else c for c in context.rstrip()
    )


def _opening_features(text: str, token: re.Match) -> list[str]:
    left_context = text[max(token.start() - CUE_CHARS, 0) : token.start()].rpartition(
        "\n"
    )[2]
    cues = map(folded, _LETTERS.findall(left_context)[::-1][:CUE_WORDS])
    return [
        f"before {_boundary_char_classes(left_context[:-3:-1])}",
        f"begins {token[0][:3] if token[0][0].isalpha() else token[0][0]}",
        *[f"cue {i} {SHARED_CUES.get(cue, cue)}" for i, cue in enumerate(cues)],
    ]


def _closing_feature(text: str, token: re.Match) -> str:
    right_context = text[token.end() : token.end() + 2].partition("\n")[0]
    return f"after {_boundary_char_classes(right_context)}"


def _span_features(
    text: str, start: int, end: int, shape: str, base_kind: str | None
) -> list[str]:
    value = text[start:end]
    compact = value.replace(" ", "")
    checks = {
        "luhn": not _LETTERS.search(value) and is_card(value),
        "iban": _IBAN.fullmatch(compact) and iban_remainder(compact) == 1,
        "mail": _EMAIL.fullmatch(value),
        "ipv6": value.count(":") > 1 and _is_ipv6(text, start, end),
    }
    passed = [name for name, result in checks.items() if result]
    return [
        f"shape {shape}",
        f"outline {coarse_shape(shape)}",
        digits_feature(len(extract_digits(value))),
        length_feature(len(value)),
        f"base {base_kind or ('tested' if passed else None)}",
        *passed,
    ]


def _is_ipv6(text: str, start: int, end: int) -> bool:
    """Return whether a span is a complete IPv6 address.

    The surrounding text is checked because most substrings of an address would also be valid.
    """
    if _IPV6_CONTINUATION.match(text, end) or _IPV6_CONTINUATION.match(
        text[max(start - 6, 0) : start][::-1]
    ):
        return False
    try:
        ipaddress.IPv6Address(text[start:end])
    except ValueError:
        return False
    return True
