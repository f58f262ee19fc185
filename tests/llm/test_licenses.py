"""Tests that LSH banding retrieves every template an exhaustive window scan would match."""

import math
from random import Random

import pyarrow as pa
import pytest

from starprep.llm import licenses, queries
from starprep.llm.license_templates import TEMPLATES, Template
from starprep.llm.licenses import TemplateIndex, bands_needed, scan_licenses
from tests.llm import plain
from tests.llm.corpora import frame, make_edge_case_rows, random_text
from tests.support import assert_same_rows, get_query_plan, rows_of


def test_band_count_is_minimal_for_target_miss_rate():
    for similarity in (0.12, 0.3, 0.9):
        num_bands = bands_needed(similarity, 1e-6)
        band_miss_prob = 1 - similarity**2
        assert band_miss_prob**num_bands <= 1e-6 < band_miss_prob ** (num_bands - 1)


def test_finds_every_template_at_any_offset():
    rng = Random(0)
    cases = [(template, rng.randrange(200)) for template in TEMPLATES for _ in range(4)]
    texts = [
        f"{random_text(offset, offset)}\n# {template.text}\n{random_text(1, offset % 3)}"
        for template, offset in cases
    ]
    assert TemplateIndex().search(pa.array(texts)) == [
        [
            (
                template.license,
                template.category,
                offset,
                offset + len(plain.bare_words(template.text)),
                1.0,
            )
        ]
        for template, offset in cases
    ]


def test_edited_notices_match_only_when_containment_meets_threshold(monkeypatch):
    rng = Random(1)
    template = Template("Made-Up-1.0", "permissive", random_text(99, 60))
    shingles = set(plain.ngrams(plain.words(template.text), 3))
    texts = []
    for i in range(300):
        words = template.text.split()
        for _ in range(rng.randrange(9)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(2)] = ["edit"] * rng.randrange(3)
        texts.append(
            f"{random_text(i + 100, i)} {' '.join(words)} {random_text(i + 500, 80)}"
        )
    containments = [
        len(shingles & set(plain.ngrams(plain.words(text), 3))) / len(shingles)
        for text in texts
    ]
    index = TemplateIndex([*TEMPLATES, template])
    result = index.search(pa.array(texts))
    assert [[n.containment for n in notices] for notices in result] == [
        [c] * (c >= 0.8) for c in containments
    ]
    assert 50 < sum(map(len, result)) < 250

    monkeypatch.setattr(
        licenses._BandIndex, "retrieve", lambda self, _: set(self.templates)
    )
    assert index.search(pa.array(texts)) == result


def test_handles_edge_case_rows_and_multiple_notices_in_long_text(session):
    text = f"ALL RIGHTS RESERVED {random_text(1, 40_000)} under CC BY-NC-SA 4.0, all rights reserved."
    rows = [
        (1, text),
        (2, "The rights of all are reserved under a license."),
        *make_edge_case_rows(),
    ]
    result = scan_licenses(frame(session, rows)).select("doc_id", "notices.license")
    expected_licenses = [
        "All-Rights-Reserved",
        "CC-BY-NC-SA-4.0",
        "All-Rights-Reserved",
    ]
    assert_same_rows(
        rows_of(result), [(n, expected_licenses if n == 1 else []) for n, _ in rows]
    )
    assert scan_licenses(frame(session, [])).isEmpty()


def test_rejects_template_shorter_than_one_shingle():
    with pytest.raises(ValueError):
        TemplateIndex([Template("Short", "permissive", "two words")])


def test_license_job_detects_licenses_without_shuffle(spark, medium_data, realistic):
    phrases = {
        "All-Rights-Reserved": "all rights reserved",
        "Apache-2.0": "apache license version 2 0",
        "CC-BY-NC-4.0": "cc by nc 4 0",
        "GPL-3.0": "gnu general public license version 3",
        "MIT": "the mit license",
    }
    result = queries.license_scan(spark, medium_data)
    assert "Exchange" not in get_query_plan(result)
    rows_by_id = {row.doc_id: row for row in result.collect()}
    for doc_id, text in realistic:
        normalized = " ".join(plain.bare_words(text))
        assert rows_by_id[doc_id].licenses == ",".join(
            n for n in phrases if phrases[n] in normalized
        )
    gpl_only = [row for row in rows_by_id.values() if row.licenses == "GPL-3.0"]
    assert gpl_only and all(
        r.category == "copyleft" and math.isclose(r.containment, 1) for r in gpl_only
    )
