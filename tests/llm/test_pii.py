"""Tests for PII detection and redaction, including false positives.

All addresses, numbers, keys and names in this module are synthetic.
"""

import pickle
import tracemalloc
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starprep.llm import pii, pii_bounds, queries
from starprep.llm.pii import (
    Tagger,
    default_tagger,
    find_personal_data,
    fit_tagger,
    redacted,
)
from starprep.llm.pii_examples import generate_synthetic_examples
from starprep.llm.pii_patterns import BASE_KINDS, KINDS, find_base_spans
from starprep.llm.segmenter import OUTSIDE, Lattice, Segment, Segmenter
from tests.llm import plain
from tests.llm.corpora import frame, make_edge_case_rows
from tests.support import assert_same_rows, rows_of

TEXT_FRAGMENTS = [
    "a",
    "é",
    "@",
    "b.c",
    ".",
    " ",
    "-",
    "+",
    "(",
    "1",
    "255",
    "256.",
    "\n",
]
TEXT_FRAGMENTS += ["1.2.3", "+1 555 010 99", "4111111111111111"]


@settings(max_examples=1_000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=16).map("".join))
def test_linear_time_search_matches_reference_regexes(text):
    assert find_base_spans(text) == set(plain.base_spans(text))


def test_decoded_path_matches_brute_force_search():
    num_tokens, num_labels = 5, 2
    bounds = [(a, b) for b in range(1, num_tokens + 1) for a in range(max(b - 3, 0), b)]
    lattice = Lattice(num_tokens, [Segment(a, b, [f"{a} {b}"]) for a, b in bounds])
    feature_ids = {
        f"{a} {b}": feature_id for feature_id, (a, b) in enumerate(bounds, 1)
    }

    def iter_paths(start):
        if start == num_tokens:
            yield []
            return
        entities = product(
            [end for first, end in bounds if first == start], range(1, num_labels + 1)
        )
        for end, label in [(start + 1, OUTSIDE), *entities]:
            yield from ([(start, end, label), *rest] for rest in iter_paths(end))

    def score_path(model, path):
        labels = [OUTSIDE, *[label for *_, label in path], OUTSIDE]
        emissions = [
            model.weights[feature_ids[f"{a} {b}"], label - 1]
            for a, b, label in path
            if label
        ]
        return sum(emissions) + model.transitions[labels[:-1], labels[1:]].sum()

    for rng in map(np.random.default_rng, range(20)):
        weights = rng.normal(size=(len(bounds) + 1, num_labels))
        model = Segmenter(
            feature_ids, weights, rng.normal(size=(num_labels + 1, num_labels + 1))
        )
        best_path = max(iter_paths(0), key=lambda path: score_path(model, path))
        assert model.best_entities(lattice) == {
            (a, b): label for a, b, label in best_path if label
        }


def test_precision_and_recall_on_held_out_examples():
    texts, gold_spans = zip(*generate_synthetic_examples(1_000, seed=1))
    predictions = default_tagger().tag(pa.array(texts))
    true_positives = sum(
        len(pred.keys() & set(gold)) for pred, gold in zip(predictions, gold_spans)
    )
    assert true_positives > 0.97 * sum(
        map(len, gold_spans)
    ) and true_positives > 0.95 * sum(map(len, predictions))


def test_redacts_pii_missed_by_regexes_without_false_positives(spark):
    cases = {
        "😀 Write to jane.doe@example.org.": "😀 Write to [EMAIL].",
        "or to jane [at] example [dot] org\ntoday": "or to [EMAIL]\ntoday",
        "Call (415) 555-0132 or +1 (415) 555-0199!": "Call [PHONE] or [PHONE]!",
        "seen from 203.0.113.7 and 2001:db8:85a3::8a2e:7334": "seen from [IP] and [IP]",
        "pay 4111 1111 1111 1111 203.0.113.7 now": "pay [CARD] [IP] now",
        "IBAN DE89 3704 0044 0532 0130 00, SSN 219-09-9999": "IBAN [IBAN], SSN [NATIONAL_ID]",
        f'Ask Dr. Ada Quill for token = "{"9f3a" * 10}"': 'Ask Dr. [NAME] for token = "[SECRET]"',
    }
    non_pii_texts = [
        "In 1998-2004 it rose 12.5% to $1,250,000.00 (see p. 117).",
        "order 4111111111111112 of 2024-03-07 at 10:45, version 3.11.2, host 999.1.2.3",
        f"commit {'9f3a' * 10} by @someone",
        None,
    ]
    docs = frame(spark, list(enumerate([*cases, *non_pii_texts])))
    result = docs.select("doc_id", redacted(F.col("text")))
    assert rows_of(result) == list(enumerate([*cases.values(), *non_pii_texts]))


@pytest.mark.parametrize(
    "kind, before, value, after",
    [
        # Synthetic values, like all others in this module.
        ("iban", "pay to ", "GB82 WEST 1234 5698 7654 32", " today"),
        ("iban", "IBAN ", "NL91 ABNA 0417 1643 00", "."),
        ("secret", 'password: "', "correcthorsebattery", '"'),
        ("secret", "use api_key=", "qWhTzLpXvNbRkYsD", " here"),
        ("name", "ask Dr. ", "Émile Østergaard", " about it"),
        ("name", "Frau ", "Özdemir", " kommt"),
        ("ip", "host ", "fdab:beef::cafe", " is down"),
    ],
)
def test_detects_spans_with_alphabetic_tokens(kind, before, value, after):
    result = default_tagger().tag(
        pa.array(["plain words", None, before + value + after])
    )
    assert result == [{}, {}, {(kind, len(before), len(before + value)): False}]


def test_learns_names_without_honorifics_from_annotations():
    names = ["Ada Quill", "Émile Roux", "Bo Fenwick", "Ines Marlowe"] * 10
    tagger = Tagger.fit(
        (f"signed by {n} today", [("name", 10, 10 + len(n))]) for n in names
    )
    assert list(tagger.spans("signed by Noor Vance today")) == [("name", 10, 20)]


@pytest.mark.parametrize("noise", [0, 0.5, 1, 3])
def test_pruning_bounds_preserve_best_path_for_any_weights(noise, monkeypatch):
    trained = default_tagger().segmenter
    rng = np.random.default_rng(0)
    weights = trained.weights + noise * rng.normal(size=trained.weights.shape)
    weights[0] = 0
    transitions = trained.transitions + noise * rng.normal(
        size=trained.transitions.shape
    )
    model = Segmenter(trained.numbers, weights, transitions)
    fragments = [
        *TEXT_FRAGMENTS,
        *"İΣ½²_:[]\t\r\0😀   ",
        "at",
        "(at)",
        "Dr. ",
        "Ada",
        "token",
        "z" * 29,
        "y" * 250,
    ]
    lines = [text for text, _ in generate_synthetic_examples(80, seed=2)]
    text = "\n".join(
        [
            *lines,
            "".join(fragments[n] for n in rng.integers(len(fragments), size=1_000)),
        ]
    )

    expected = find_base_spans(text)
    for tokens, lattice in pii._build_lattices(
        text, find_base_spans(text), pii._candidate_spans(text)
    ):
        for (start, end), label in model.best_entities(lattice).items():
            expected.add(
                (KINDS[label - 1], tokens[start].start(), tokens[end - 1].end())
            )
    tagger = Tagger(model)
    assert tagger.spans(text).keys() == expected
    monkeypatch.setattr(pii_bounds, "_WINDOW", 97)
    assert tagger.spans(text).keys() == expected


def test_handles_edge_case_rows_and_very_long_tokens(session):
    rows = [
        (1, "7" * 70_000),
        (2, f"{'x' * 70_000} é\n{'y' * 70_000}@example.org"),
        *make_edge_case_rows(),
    ]
    email_span = {"kind": "email", "start": 70_003, "end": 140_015, "base": True}
    expected = [(doc_id, [email_span] if doc_id == 2 else []) for doc_id, _ in rows]
    assert_same_rows(rows_of(find_personal_data(frame(session, rows))), expected)
    assert find_personal_data(frame(session, [])).isEmpty()


def test_learns_new_format_from_annotations(spark):
    spans = [("national_id", 7, 15)]
    examples = [(f"holder BK{100_000 + 977 * n} signed", spans) for n in range(80)]
    schema = "text string, spans array<struct<kind string, start int, end int>>"
    tagger = fit_tagger(spark.createDataFrame([*examples, (None, None)], schema))
    assert not default_tagger().spans("the holder BK654321 left")
    assert list(tagger.spans("the holder BK654321 left")) == [("national_id", 11, 19)]


def test_pii_job_reports_all_base_spans_and_ignores_plain_prose(
    spark, medium_data, realistic
):
    rows_by_id = {
        row[0]: row for row in rows_of(queries.personal_data(spark, medium_data))
    }
    assert len(rows_by_id) == len(realistic)
    for doc_id, text in realistic:
        base_spans = plain.base_spans(text)
        serialized = [":".join(map(str, span)) for span in base_spans]
        counts = [sum(span[0] == kind for span in base_spans) for kind in BASE_KINDS]
        assert rows_by_id[doc_id][1:6] == (*counts, plain.sha256(",".join(serialized)))
        assert [
            span for span in rows_by_id[doc_id][6].split(",") if span in serialized
        ] == serialized
        if not any(char.isdigit() for char in text):
            assert rows_by_id[doc_id][6] == ""


@pytest.mark.parametrize("text", ["1 " * 3_000, "a.1-" * 2_000, "@" * 20_000])
def test_decodes_long_candidate_region_without_truncation(text):
    spans = default_tagger().spans(f"{text} a@example.org")
    assert ("email", len(text) + 1, len(text) + 14) in spans


def test_tagger_pickled_after_use_stays_small_and_returns_same_spans():
    text = "\n".join(text for text, _ in generate_synthetic_examples(50, seed=3))
    expected = default_tagger().spans(text)
    pickled = pickle.dumps(default_tagger())
    tracemalloc.start()
    try:
        unpickled = pickle.loads(pickled)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(pickled) + peak_bytes < 50 << 20
    assert expected and unpickled.spans(text) == expected


def test_redaction_slices_large_batches_without_splitting_long_texts(spark):
    class SizeLimitedTagger(Tagger):
        def spans(self, text):
            if len(text) > 3 << 20:
                raise MemoryError(f"{len(text)} characters at once")
            return super().spans(text)

    def make_rows(email):
        pad_sizes = [4_000] * 500 + [1_500_000, None] + [4_000] * 500
        return [
            (n, size and f"😀 {' ' * size}to {email}")
            for n, size in enumerate(pad_sizes)
        ]

    docs = frame(spark, make_rows("a@example.org")).coalesce(1)
    result = docs.select(
        "doc_id", redacted(F.col("text"), SizeLimitedTagger(default_tagger().segmenter))
    )
    assert rows_of(result) == make_rows("[EMAIL]")
