"""Tests that the prefix-filtered join finds every occurrence of every benchmark n-gram."""

import pyarrow.parquet as pq
import pytest

from starprep.llm import queries
from starprep.llm.decontamination import drop_contaminated, find_contamination
from tests.llm import plain
from tests.llm.corpora import frame, make_edge_case_rows, random_text
from tests.support import assert_same_rows, rows_of

# Synthetic benchmark items.
QUESTION = random_text(50, 30)
ITEMS = [
    (10, QUESTION),
    (9, f"{QUESTION} and more"),
    (9, "Two-words"),
    (3, "Émile"),
    (None, "an item without an id"),
    (4, None),
    (5, "?!"),
    (6, "la " * 12),
    (7, random_text(51, 50, vocabulary=2)),
]


def make_items_df(session, items):
    return session.createDataFrame(items, "item_id bigint, text string")


def test_contamination_matches_brute_force_scan(session):
    question_words = QUESTION.split()
    texts = [
        " ".join(question_words[:10]),
        " ".join(question_words[1:10]),
        f"{random_text(1, 5)} {', '.join(question_words[20:]).upper()}",
        f"{' '.join(question_words[:12])} between {' '.join(question_words[12:21])}",
        "two words; TWO_WORDS, two more words",
        "émile reads an item without an id",
        *[random_text(n, 40, vocabulary=2) for n in range(20)],
    ]
    rows = [*enumerate(texts), (0, "the same id again"), *make_edge_case_rows()]
    result = find_contamination(frame(session, rows), make_items_df(session, ITEMS))
    assert_same_rows(rows_of(result), plain.contamination(rows, ITEMS))


def test_splitting_and_lowercasing_apply_only_to_ascii(spark):
    chars = [
        *map(chr, range(0x100)),
        "\N{KELVIN SIGN}",
        "\N{EM SPACE}",
        "\N{GRINNING FACE}",
    ]
    texts = [f"{char}TWO{char}{char}Words{char} {char}" for char in chars]
    rows = list(enumerate(texts))
    items = [(1, "two words"), (2, "k"), (3, "é")]
    result = find_contamination(frame(spark, rows), make_items_df(spark, items))
    assert_same_rows(rows_of(result), plain.contamination(rows, items))


def test_keeps_clean_rows_with_all_columns(session):
    clean_rows = [(1, random_text(2, 40)), (3, None), (None, "clean"), (None, "clean")]
    docs = frame(
        session, [(1, f"So: {QUESTION}."), (2, QUESTION), (None, QUESTION), *clean_rows]
    )
    result = drop_contaminated(docs, make_items_df(session, ITEMS[:1]))
    assert rows_of(result) == rows_of(frame(session, clean_rows))


@pytest.mark.parametrize("rows, items", [([], ITEMS), ([(1, "a b"), (2, None)], [])])
def test_handles_empty_corpus_or_benchmark(spark, rows, items):
    result = find_contamination(frame(spark, rows), make_items_df(spark, items))
    assert rows_of(result) == plain.contamination(rows, items)


def test_decontamination_job_matches_reference(spark, medium_data, realistic):
    table = pq.read_table(
        f"{medium_data}/benchmark.parquet", columns=["item_id", "text"]
    )
    expected = [
        (
            doc_id,
            num_words,
            len(hits),
            len(ids),
            plain.sha256(",".join(sorted(map(str, ids)))),
            bool(hits),
        )
        for doc_id, num_words, hits, ids in plain.contamination(
            realistic, rows_of(table)
        )
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(
        rows_of(queries.benchmark_decontamination(spark, medium_data)), expected
    )
