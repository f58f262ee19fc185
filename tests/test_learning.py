"""Tests for model accuracy against baselines on held-out listings, and for edge-case inputs."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import NaiveBayesModel
from pyspark.sql import functions as F

from starprep.learning.classifier import with_probabilities
from starprep.learning.labels import (
    learn_property_type,
    learn_transaction,
    with_title_tokens,
)
from starprep.learning.numbers import learn_missing_numbers
from starprep.learning.prices import PriceModel, learn_price_model
from starprep.learning.segments import find_segments, learn_market_segments
from starprep.listings import inputs, rules, sql
from starprep.listings.warehouse import Warehouse
from tests.datasets import write_data_dir
from tests.support import assert_same_rows, rows_of, run_sql


def join_listing_columns(result_df, query: str, data_dir: str) -> pd.DataFrame:
    """Join the result to the queried listing columns, asserting that no rows are unmatched."""
    listings_pdf = run_sql(query, data_dir).to_pandas()
    result_pdf = result_df.toArrow().to_pandas()
    joined_pdf = result_pdf.merge(
        listings_pdf, how="outer", on="annonce_id", indicator=True
    )
    assert (joined_pdf.pop("_merge") == "both").all()
    return joined_pdf


def split(pdf: pd.DataFrame, has_label: pd.Series) -> tuple[pd.DataFrame, pd.DataFrame]:
    assert not pdf.held_out[~has_label].any()
    assert 0.15 <= pdf.held_out[has_label].mean() <= 0.25
    return pdf[has_label & ~pdf.held_out], pdf[pdf.held_out]


@pytest.fixture(params=["small_data", "medium_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_price_model_beats_per_transaction_median_baseline(spark, data_dir, tmp_path):
    result_df = learn_price_model(spark, data_dir, tmp_path)
    pdf = join_listing_columns(
        result_df, "SELECT annonce_id, transaction FROM annonces_clean", data_dir
    )
    train, test = split(pdf, pdf.prix > 0)
    baseline = test.transaction.map(train.groupby("transaction").prix.median())
    predictions = test.predicted_prix, baseline
    model_error, median_error = (
        np.log(pred / test.prix).abs().median() for pred in predictions
    )
    assert model_error <= 0.7 * median_error
    (metrics,) = Warehouse(spark, tmp_path).history("model_tested")
    assert metrics["model_error"] == pytest.approx(model_error, rel=0.05)
    assert metrics["median_error"] == pytest.approx(median_error, rel=0.05)


def test_price_predictions_are_unaffected_by_held_out_labels_or_model_reload(
    spark, small_data, tmp_path
):
    expected_df = learn_price_model(spark, small_data, tmp_path / "first")
    split_df = expected_df.select("annonce_id", "held_out")
    listings_df = inputs.clean(spark, small_data).join(split_df, "annonce_id")
    perturbed_df = listings_df.withColumn(
        "prix", F.when(F.col("held_out"), 777).otherwise(F.col("prix"))
    )
    perturbed_df.write.parquet(inputs.table_path(tmp_path, inputs.CLEAN))
    saved_model = PriceModel.load(spark, str(tmp_path / "first" / "models" / "prices"))
    for actual_df in (
        learn_price_model(spark, str(tmp_path)),
        saved_model.score(perturbed_df),
    ):
        columns = ["annonce_id", "predicted_prix"]
        assert_same_rows(rows_of(actual_df[columns]), rows_of(expected_df[columns]))


def test_property_type_model_beats_keyword_baseline(spark, data_dir, tmp_path):
    result_df = learn_property_type(spark, data_dir, tmp_path)
    query = f"""SELECT annonce_id, {sql.TITLE_TYPE} AS rule, {sql.normalized("titre")} AS title
        FROM annonces_staged"""
    pdf = join_listing_columns(result_df, query, data_dir)
    _, test = split(pdf, pdf.type_bien.isin(rules.PROPERTY_TYPES))
    predictions = test.predicted_type, test.rule
    model_error, rule_error = ((pred != test.type_bien).mean() for pred in predictions)
    assert model_error <= 0.4 * rule_error
    assert (pdf.groupby("title").predicted_type.nunique() == 1).all()
    assert pdf.filled_type.equals(pdf.type_bien.fillna(pdf.predicted_type))
    (metrics,) = Warehouse(spark, tmp_path).history("model_tested")
    assert metrics["model_accuracy"] == pytest.approx(1 - model_error)
    assert metrics["rule_accuracy"] == pytest.approx(1 - rule_error)


def test_saved_property_type_model_classifies_unseen_titles(
    spark, small_data, tmp_path
):
    learn_property_type(spark, small_data, tmp_path)
    saved_model = NaiveBayesModel.load(str(tmp_path / "models" / "type_bien"))
    expected = {"terrain au village": "Terrain", "VILLA avec piscine": "Villa"}
    titles_df = spark.createDataFrame([(title,) for title in expected], "titre string")
    scored_rows = with_probabilities(
        with_title_tokens(titles_df), saved_model
    ).collect()
    assert {
        title: rules.PROPERTY_TYPES[np.argmax(probs)] for title, probs in scored_rows
    } == expected


def test_transaction_model_is_no_worse_than_price_threshold_baseline(spark, data_dir):
    query = f"SELECT annonce_id, {sql.PRICE_TRANSACTION} AS rule FROM annonces_staged"
    pdf = join_listing_columns(learn_transaction(spark, data_dir), query, data_dir)
    _, test = split(pdf, pdf.transaction.isin([rules.SALE, rules.RENTAL]))
    predictions = test.predicted_transaction, test.rule
    errors = [(pred != test.transaction).mean() for pred in predictions]
    assert errors[0] <= errors[1] + 0.02
    assert (
        (pdf.rent_probability >= 0.5) == (pdf.predicted_transaction == rules.RENTAL)
    ).all()


def test_numeric_imputation_error_is_bounded_relative_to_median_baseline(
    spark, data_dir
):
    query = "SELECT annonce_id, type_bien FROM annonces_staged"
    max_error_ratios = {
        "nb_chambres": 0.9,
        "nb_salles_bain": 1,
        "etage": 1.25,
        "annee_construction": 1.25,
    }
    imputed_pdf = join_listing_columns(
        learn_missing_numbers(spark, data_dir), query, data_dir
    )
    for column, pdf in imputed_pdf.groupby("column_name"):
        train, test = split(pdf, pdf.known.notna())
        medians = test.type_bien.map(train.groupby("type_bien").known.median())
        predictions = test.predicted, medians.fillna(train.known.median())
        model_error, median_error = (
            (pred - test.known).abs().mean() for pred in predictions
        )
        assert model_error <= max_error_ratios.pop(column) * median_error
        assert pdf.predicted.between(pdf.known.min(), pdf.known.max()).all()
        assert (pdf.filled == pdf.known.fillna(pdf.predicted)).all()
    assert not max_error_ratios


def test_segments_have_low_within_cluster_variance(spark, data_dir):
    query = """SELECT annonce_id, ln(prix / surface), ln(surface), nb_chambres, nb_salles_bain
        FROM annonces_clean WHERE transaction = 'Vente' AND prix > 0 AND surface > 0"""
    pdf = join_listing_columns(learn_market_segments(spark, data_dir), query, data_dir)
    points = pdf.iloc[:, 2:].to_numpy(float)
    points = (points - points.mean(0)) / points.std(0)
    assert set(pdf.segment) == set(range(6))
    centroids = np.array(
        [points[pdf.segment == segment_id].mean(0) for segment_id in range(6)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (
        sq_distances[np.arange(len(pdf)), pdf.segment].sum() <= 0.5 * (points**2).sum()
    )
    assert (sq_distances.argmin(1) == pdf.segment).mean() >= 0.9


def test_segments_do_not_depend_on_partitioning(spark, small_data):
    columns = ["surface", "nb_chambres"]
    listings_df = inputs.clean(spark, small_data).select("annonce_id", *columns)
    repartitioned_dfs = listings_df.repartition(1), listings_df.repartition(5)
    results = [
        rows_of(find_segments(df, columns, 6, seed=1)[0]) for df in repartitioned_dfs
    ]
    assert results[0] == results[1]


@pytest.mark.parametrize("different", [1, 4, 6])
def test_rare_feature_vectors_get_their_own_segments(spark, different):
    df = spark.range(300).selectExpr(f"least(id, {different - 1}) AS x", "7 AS y")
    _, segments = find_segments(df, ["x", "y"], 6, seed=1)
    assert (
        len(segments) == different
        and sum(segment["size"] for segment in segments) == 300
    )


@pytest.fixture(scope="module")
def single_data(tmp_path_factory) -> str:
    listing = {
        "annonce_id": "A",
        "row_ord": 1,
        "type_bien": "Villa",
        "transaction": "Vente",
    }
    listing |= {"prix": 9, "surface": 50, "nb_chambres": 2, "nb_salles_bain": 1}
    tables = {"annonces_staged": [listing], "annonces_clean": [listing]}
    return write_data_dir(tmp_path_factory.mktemp("single"), tables)


@pytest.mark.parametrize("folder", ["awkward_data", "single_data", "empty_data"])
@pytest.mark.parametrize(
    ("job", "sound"),
    [
        (learn_price_model, "predicted_prix > 0 AND predicted_prix < double('inf')"),
        (learn_property_type, f"predicted_type IN {rules.PROPERTY_TYPES}"),
        (learn_transaction, "rent_probability BETWEEN 0 AND 1"),
        (learn_missing_numbers, "known IS NULL OR predicted IS NOT NULL"),
        (learn_market_segments, "segment BETWEEN 0 AND 5"),
    ],
    ids=["prices", "types", "transactions", "numbers", "segments"],
)
def test_predictions_are_valid_on_edge_case_datasets(
    spark, request, folder, job, sound
):
    result_df = job(spark, request.getfixturevalue(folder))
    assert all(row[0] for row in result_df.selectExpr(sound).collect())
