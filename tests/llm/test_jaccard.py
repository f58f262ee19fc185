"""Tests that the size-aware Jaccard join matches an all-pairs comparison."""

from random import Random

import pytest

from starprep.llm import queries
from starprep.llm.jaccard import (
    JaccardJoin,
    find_min_cost_boundary,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.llm import plain
from tests.llm.corpora import frame, make_edge_case_rows, random_text
from tests.support import assert_same_rows, rows_of


def make_near_duplicates() -> list[tuple[int, str]]:
    """Generate texts with small cumulative edits, so many pairs fall near the Jaccard threshold."""
    rng, texts = Random(0), []
    for seed, length in enumerate([6, 8, 9, 12, 20, 40, 60, 60, 150, 400]):
        variants = [random_text(seed + 10, length).split()]
        for _ in range(24):
            words = list(rng.choice(variants))
            for _ in range(rng.randrange(2 + length // 40)):
                pos = rng.choice([0, len(words), rng.randrange(len(words))])
                words[pos : pos + rng.randrange(2)] = [f"w{rng.randrange(9)}"]
            variants.append(words)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_clusters_match_all_pairs_reference(session):
    rows = make_near_duplicates() + make_edge_case_rows()
    result = near_duplicate_classes(frame(session, rows))
    assert_same_rows(rows_of(result), plain.jaccard_classes(rows))


@pytest.mark.parametrize(
    "boundary, percent", [(0, 75), (8, 75), (1_000, 75), (None, 55)]
)
def test_finds_all_similar_pairs_regardless_of_size_boundary(spark, boundary, percent):
    rows = make_near_duplicates()
    canonical_rows = {
        plain.shingles(text): (doc_id, text) for doc_id, text in reversed(rows)
    }
    join = JaccardJoin.of(frame(spark, rows), percent=percent, boundary=boundary)
    edges = plain.jaccard_links(list(canonical_rows.values()), percent)
    assert_same_rows(
        rows_of(join.links()), [(*pair, jaccard) for pair, jaccard in edges.items()]
    )
    id_pairs = [
        (doc_id, canonical_rows[plain.shingles(text)][0]) for doc_id, text in rows
    ]
    assert_same_rows(
        rows_of(join.copies()), [pair for pair in id_pairs if pair[0] != pair[1]]
    )


def test_threshold_is_inclusive_and_rows_with_same_id_share_a_cluster(spark):
    words = random_text(3, 200).split()
    other_text = random_text(4, 30)
    rows = [(n, " ".join(words[:size])) for n, size in ((1, 104), (2, 79), (3, 139))]
    rows += [(4, other_text), (5, other_text), (5, "short text"), (6, "SHORT\ttext")]
    result = near_duplicate_classes(frame(spark, rows))
    assert rows_of(result) == [
        (1, 100, 1),
        (2, 75, 1),
        (3, 135, 3),
        (4, 26, 4),
        (5, 1, 4),
        (5, 26, 4),
        (6, 1, 4),
    ]


def test_large_clusters_and_shared_passages_avoid_quadratic_comparisons(
    spark, monkeypatch
):
    base_text = random_text(5, 120)
    passage = random_text(6, 80)
    rows = [(n, f"{base_text} {random_text(n, 3)}") for n in range(1_000)]
    rows += [(n, f"{passage} {random_text(n, 20)}") for n in range(1_000, 2_000)]
    for n in range(2_000, 2_300):
        # Each document has just enough common shingles to match, but no two have the same subset.
        words = random_text(7, 150).split()
        for segment, offset in enumerate((n % 20, n // 20 % 20, (n + n // 20) % 20, 0)):
            words[10 + 30 * segment + offset] = f"edit{n}"
        rows.append((n, " ".join(words)))
    original_verify = JaccardJoin._verified
    candidate_counts = []

    def verify_spy(join, candidates):
        candidate_counts.append(candidates.select("id", "other_id").distinct().count())
        return original_verify(join, candidates)

    monkeypatch.setattr(JaccardJoin, "_verified", verify_spy)
    result = near_duplicate_classes(frame(spark, rows)).select("doc_id", "component_id")
    assert rows_of(result) == [(n, 0 if n < 1_000 else n) for n in range(len(rows))]
    assert sum(candidate_counts) < 2 * len(rows)


def test_size_boundary_minimizes_total_cost():
    assert find_min_cost_boundary([]) == 2
    assert (
        find_min_cost_boundary([(2, 1, 80), (4, 1, 100), (6, 1, 1_800), (50, 1, 2_000)])
        == 7
    )
    assert find_min_cost_boundary([(2, 1, 80), (4, 1, 100), (256, 1, 10**9)]) == 3


def test_keeps_one_row_per_cluster_with_all_columns(spark):
    rows = [
        (3, random_text(7, 90)),
        (2, random_text(7, 88)),
        (4, random_text(8, 90)),
        *make_edge_case_rows(),
    ]
    docs = frame(spark, rows)
    deduped = drop_near_duplicates(docs)
    assert deduped.dtypes == docs.dtypes
    assert rows_of(deduped) == [
        r for r in rows_of(docs.distinct()) if r[1] not in (3, 2**63 - 1)
    ]


def test_handles_empty_corpus(spark):
    assert drop_near_duplicates(frame(spark, [])).isEmpty()


def test_jaccard_job_matches_reference(spark, medium_data, realistic):
    result = queries.jaccard_join(spark, medium_data)
    assert result.dtypes == [
        (name, "bigint") for name in ("doc_id", "n_shingles", "component_id")
    ]
    assert_same_rows(rows_of(result), plain.jaccard_classes(realistic))
