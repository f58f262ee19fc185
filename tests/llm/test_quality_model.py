"""Tests for the additive model and quality scoring on held-out data."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from starprep.llm import queries
from starprep.llm.additive import AdditiveModel, BoostingConfig
from starprep.llm.quality_model import (
    FEATURES,
    fit_quality_model,
    score_quality,
    text_features,
)
from tests.llm.corpora import frame, make_edge_case_rows, random_text
from tests.support import rows_of


def test_learning_an_interaction_requires_pairwise_terms():
    features = np.random.default_rng(0).normal(size=(3_000, 4))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(int)

    def fit_and_evaluate(config: BoostingConfig) -> tuple[float, AdditiveModel]:
        model = AdditiveModel.fit(features[:2_000], labels[:2_000], config)
        return (
            np.mean((model.probability(features[2_000:]) > 0.5) == labels[2_000:]),
            model,
        )

    main_effects_accuracy, _ = fit_and_evaluate(BoostingConfig(rounds=20, pairs=0))
    pairwise_accuracy, model = fit_and_evaluate(BoostingConfig(rounds=20, pairs=1))
    assert main_effects_accuracy < 0.6 and pairwise_accuracy > 0.93
    assert model.terms[-1].features == (1, 3)


def test_single_term_learns_interval_and_ignores_constant_feature():
    features = np.column_stack([np.arange(1_000) % 100, np.zeros(1_000)])
    model = AdditiveModel.fit(
        features, (abs(features[:, 0] - 50) < 20).astype(int), BoostingConfig()
    )
    low, middle, high = model.probability(np.array([[-5, 0], [50, 7], [1e9, 0]]))
    assert low < 0.05 and middle > 0.95 and high < 0.05


def test_features_match_hand_computed_values():
    example_features, null_features = text_features(
        pa.array(["Go go\n\nGo go\n#1 go!", None])
    )
    actual = dict(zip(FEATURES, example_features))
    expected = {
        "words": 6,
        "mean_word_bytes": 13 / 6,
        "words_per_line": 2,
        "distinct_line_share": 2 / 3,
        "top_word_share": 4 / 6,
        "distinct_2_gram_share": 3 / 5,
        "capital_share": 2 / 13,
        "symbol_share": 1 / 13,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert not null_features.any()


def test_sampled_training_is_deterministic_and_handles_edge_cases(session):
    rows = [
        (n, random_text(n, 80, vocabulary=5_000 if n % 2 else 3)) for n in range(300)
    ] + make_edge_case_rows()
    label_rows = [(n, n % 2) for n in range(200)] + [
        (1, 1),
        (None, 1),
        (250, None),
        (9_000, 0),
        (-5, 1),
    ]
    docs = frame(session, rows)
    labels = session.createDataFrame(label_rows, "doc_id long, quality int")
    model = fit_quality_model(docs, labels, sample_rows=120)
    scores = rows_of(score_quality(docs, model))
    scores_by_id = dict(scores)
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert all(round(scores_by_id[n]) == n % 2 for n in range(200, 300))
    assert (
        scores_by_id[9_000] == scores_by_id[9_001]
        and scores_by_id[None] == scores_by_id[9_007]
    )
    refit_model = fit_quality_model(
        docs.repartition(5), labels.repartition(2), sample_rows=120
    )
    assert rows_of(score_quality(docs, refit_model)) == scores


def test_handles_empty_labels_or_documents(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = fit_quality_model(frame(spark, [(1, "text")]), labels)
    assert rows_of(score_quality(frame(spark, [(1, "text")]), model)) == [(1, 0.5)]
    assert score_quality(frame(spark, []), model).isEmpty()


def test_quality_job_is_accurate_on_held_out_labels(spark, medium_data, realistic):
    result = queries.quality_classifier(spark, medium_data)
    folds = [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 4 == 2) for doc_id, _ in sorted(realistic)
    ]
    assert rows_of(result.select("doc_id", "held_out")) == folds
    held_out = result.filter("held_out").join(
        spark.read.parquet(f"{medium_data}/labels.parquet"), "doc_id"
    )
    positive_rates = dict(held_out.groupBy("quality").avg("predicted").collect())
    assert positive_rates[1] > 0.95 and positive_rates[0] < 0.15
