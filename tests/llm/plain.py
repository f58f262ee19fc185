"""Pure-Python reference implementations of the operators, written for clarity over speed."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from itertools import combinations

from tests.llm.corpora import Rows


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def bare_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def ngrams(items: list, width: int) -> list[tuple]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def shingles(text: str | None) -> frozenset:
    tokens = words(ascii_lower(text))
    return frozenset(ngrams(tokens, min(len(tokens), 5)) if tokens else [])


def jaccard_links(rows: Rows, threshold_pct: int = 75) -> dict[tuple[int, int], float]:
    shingle_sets = [
        (doc_id, shingles(text)) for doc_id, text in rows if doc_id is not None
    ]
    edges = {}
    for (left_id, left_set), (right_id, right_set) in combinations(shingle_sets, 2):
        overlap = len(left_set & right_set)
        union_size = len(left_set) + len(right_set) - overlap
        if (
            overlap
            and left_id != right_id
            and 100 * overlap >= threshold_pct * union_size
        ):
            edges[min(left_id, right_id), max(left_id, right_id)] = overlap / union_size
    return edges


def jaccard_classes(rows: Rows) -> list[tuple]:
    edges = jaccard_links(rows)
    components = {doc_id: doc_id for doc_id, _ in rows}
    while pending_edges := [
        edge for edge in edges if components[edge[0]] != components[edge[1]]
    ]:
        for src, dst in pending_edges:
            components[src] = components[dst] = min(components[src], components[dst])
    return [(doc_id, len(shingles(text)), components[doc_id]) for doc_id, text in rows]


def without_repeated_passages(rows: Rows, window: int = 13) -> list[tuple]:
    ranked_docs = [(math.inf if n is None else n, n, words(text)) for n, text in rows]
    min_rank = {}
    for rank, _, tokens in ranked_docs:
        for ngram in ngrams(tokens, window):
            min_rank[ngram] = min(min_rank.get(ngram, rank), rank)
    results = []
    for rank, doc_id, tokens in ranked_docs:
        dup_starts = [
            i
            for i, ngram in enumerate(ngrams(tokens, window))
            if min_rank[ngram] < rank
        ]
        removed_positions = {
            start + offset for start in dup_starts for offset in range(window)
        }
        deduped_text = " ".join(
            word for i, word in enumerate(tokens) if i not in removed_positions
        )
        results.append((doc_id, len(tokens), len(removed_positions), deduped_text))
    return results


def contamination(rows: Rows, items: Rows, window: int = 10) -> list[tuple]:
    item_ids_by_ngram = {}
    for item_id, text in items:
        tokens = bare_words(text)
        for ngram in ngrams(tokens, min(len(tokens), window)) if tokens else []:
            item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    results = []
    for doc_id, text in rows:
        tokens = bare_words(text)
        hit_positions = set()
        matched_ids = set()
        for width in {len(ngram) for ngram in item_ids_by_ngram}:
            for start, ngram in enumerate(ngrams(tokens, width)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + width))
                    matched_ids |= item_ids_by_ngram[ngram]
        results.append(
            (doc_id, len(tokens), sorted(hit_positions), sorted(matched_ids - {None}))
        )
    return results


def quality_measures(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(ngrams(tokens, 3))
    dup_positions = {
        start + i
        for start, ngram in enumerate(ngrams(tokens, 3))
        if counts[ngram] > 1
        for i in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(tokens) < 50 or 100 * len(dup_positions) > 50 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(dup_positions),
        failed,
    )


def base_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(char) for char in value if char.isdigit()]

    def is_valid_card(value: str) -> bool:
        luhn_digits = [
            d * 2 - 9 * (d > 4) if i % 2 else d
            for i, d in enumerate(extract_digits(value)[::-1])
        ]
        return 12 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0

    detectors = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        ("card", r"[0-9]([ -]?[0-9])+", is_valid_card),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, is_valid in detectors
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


class InterpolatedModel:
    """Reference n-gram language model that computes two-stage smoothing recursively."""

    START, END = 0, 1

    def __init__(
        self, texts: list[str | None], order: int, prior: float, reserve: float
    ):
        self.order = order
        self.prior = prior
        self.reserve = reserve
        self.counts = Counter(
            ngram
            for text in texts
            for n in range(order)
            for ngram in ngrams(self.tokens(text), n + 1)
        )
        self.vocabulary = {ngram[0] for ngram in self.counts if len(ngram) == 1} - {
            self.START
        }
        self.total = sum(self.counts[(token,)] for token in self.vocabulary)

    def tokens(self, text: str | None) -> list:
        return [self.START, *words(ascii_lower(text)), self.END]

    def probability(self, history: tuple, token) -> float:
        count = self.counts[(*history, token)]
        if not history:
            return (count + 0.5) / (self.total + 0.5 * (len(self.vocabulary) + 1))
        lower_order_prob = self.probability(history[1:], token)
        smoothed = (count + self.prior * lower_order_prob) / (
            self.counts[history] + self.prior
        )
        return (1 - self.reserve) * smoothed + self.reserve * lower_order_prob

    def scores(self, text: str | None) -> tuple:
        tokens = self.tokens(text)
        steps = [
            (tuple(tokens[max(i - self.order + 1, 0) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]
        return (
            len(steps),
            sum(token in self.vocabulary for _, token in steps),
            self.total,
            math.fsum(math.log10(self.probability((), token)) for _, token in steps),
            math.fsum(math.log10(self.probability(*step)) for step in steps),
        )
