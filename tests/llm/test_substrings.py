"""Tests that difference-cover anchors detect every duplicate window in substring deduplication."""

import pytest

from starprep.llm import queries
from starprep.llm.substrings import difference_cover, remove_repeated_passages
from tests.llm import plain
from tests.llm.corpora import frame, make_edge_case_rows, random_text
from tests.support import assert_same_rows, rows_of


def test_difference_cover_generates_all_residues():
    assert difference_cover(7) == (0, 1, 3)
    for period in range(1, 70):
        cover = difference_cover(period)
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_removes_only_full_window_duplicates_at_every_alignment(session):
    rows = make_edge_case_rows()
    for pair_idx in range(98):
        passage = random_text(pair_idx + 100, 13 if pair_idx < 49 else 12)
        for copy_idx, offset in enumerate(divmod(pair_idx % 49, 7)):
            doc_id = 2 * pair_idx + copy_idx
            rows.append(
                (
                    doc_id,
                    f"{random_text(doc_id + 500, offset)}\n{passage}\t{random_text(doc_id, copy_idx)}",
                )
            )
    actual = rows_of(remove_repeated_passages(frame(session, rows)))
    assert_same_rows(actual, plain.without_repeated_passages(rows))
    assert [row[0] for row in actual if row[2] == 13] == list(range(1, 98, 2))


@pytest.mark.parametrize("window, period", [(1, 1), (9, 3), (13, 7), (13, 13)])
def test_matches_reference_with_small_vocabulary(spark, window, period):
    rows = [(n, random_text(n, 10 + 3 * n, vocabulary=2)) for n in range(60)]
    result_df = remove_repeated_passages(frame(spark, rows), window, period)
    assert_same_rows(rows_of(result_df), plain.without_repeated_passages(rows, window))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short")]])
def test_handles_corpus_with_no_full_window(spark, rows):
    result_df = remove_repeated_passages(frame(spark, rows))
    assert rows_of(result_df) == plain.without_repeated_passages(rows)


def test_substring_dedup_job(spark, medium_data, realistic):
    result_df = queries.substring_dedup(spark, medium_data)
    expected = plain.without_repeated_passages(realistic)
    assert result_df.columns == ["doc_id", "n_words", "n_removed", "kept_sha256"]
    assert_same_rows(
        rows_of(result_df), [(*row[:3], plain.sha256(row[3])) for row in expected]
    )
