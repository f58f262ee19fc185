"""Tests that the n-gram automaton's probabilities match the recursive reference model."""

import math
import zlib
from random import Random

import pytest
from pyspark.sql import functions as F

from starprep.llm import queries
from starprep.llm.language_model import Smoothing, score_texts
from tests.llm import plain
from tests.llm.corpora import frame, make_edge_case_rows, random_text
from tests.support import assert_same_rows, rows_of


def build_reference_model(texts: list, order: int = 3) -> plain.InterpolatedModel:
    return plain.InterpolatedModel(texts, order, Smoothing.prior, Smoothing.reserve)


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_scores_match_reference_model(cramped, order):
    rows = [
        (n, random_text(n, n % 150, vocabulary=4 + n % 40)) for n in range(300)
    ] + make_edge_case_rows()
    train_ids = {doc_id for doc_id, _ in rows if doc_id is not None and doc_id % 4}
    model = build_reference_model(
        [text for doc_id, text in rows if doc_id in train_ids], order
    )
    result = score_texts(frame(cramped, rows), F.col("doc_id") % 4 != 0, order)
    expected = [
        (doc_id, doc_id in train_ids, *model.scores(text)) for doc_id, text in rows
    ]
    assert_same_rows(rows_of(result), expected)


def test_reference_probabilities_sum_to_one_for_any_history():
    model = build_reference_model(["a b a c", "a b b", ""])
    for history in [(), (model.START,), ("a", "b"), ("c", "a"), ("unseen", "unseen")]:
        next_tokens = [*model.vocabulary, "unseen"]
        assert math.isclose(
            sum(model.probability(history, token) for token in next_tokens), 1
        )


def test_training_word_order_scores_higher_than_shuffled(spark):
    words = random_text(1, 200).split()
    rows = [(n, " ".join(words[n : n + 100])) for n in range(50)]
    rows += [
        (100, " ".join(words[20:80])),
        (101, " ".join(Random(0).sample(words[20:80], 60))),
    ]
    scores = score_texts(frame(spark, rows), F.col("doc_id") < 50)
    original, shuffled = scores.orderBy("doc_id").tail(2)
    assert math.isclose(original.base_score, shuffled.base_score)
    assert original.score > original.base_score > shuffled.score


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "a b c")]])
def test_scores_are_zero_without_training_data(spark, rows):
    result = score_texts(frame(spark, rows), F.lit(False))
    assert [row[3:] for row in rows_of(result)] == [(0, 0, 0.0, 0.0)] * len(rows)


def test_language_model_job_matches_reference(spark, medium_data, realistic):
    held_out = {
        doc_id for doc_id, _ in realistic if zlib.crc32(b"%d" % doc_id) % 5 == 1
    }
    model = build_reference_model(
        [text for doc_id, text in realistic if doc_id not in held_out]
    )
    result = queries.language_model_scores(spark, medium_data)
    assert result.columns[:3] == ["doc_id", "held_out", "n_tokens"]
    assert_same_rows(
        rows_of(result), [(n, n in held_out, *model.scores(t)) for n, t in realistic]
    )
