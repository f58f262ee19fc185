"""Property type and transaction classifiers, as alternatives to keyword and threshold rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import NGram
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starprep.functions.text import normalize_text, words
from starprep.learning.classifier import fit_classifier, with_probabilities
from starprep.learning.holdout import held_out
from starprep.listings import inputs, rules
from starprep.listings.schema import ID
from starprep.listings.warehouse import Warehouse
from starprep.plans.cleaning import transaction_from_price, type_from_title
from starprep.sources.tables import save


def _fit_and_score(
    listings: DataFrame,
    target: str,
    labels: Sequence[str],
    baseline: Column,
    warehouse: Warehouse,
) -> DataFrame:
    """Fit and save a model on the ``tokens`` of the training listings, and score all listings."""
    is_labelled = F.col(target).isin(*labels)
    df = listings.select(
        ID,
        target,
        held_out(is_labelled, target).alias("held_out"),
        baseline.alias("by_rule"),
        "tokens",
    )
    model = fit_classifier(df.filter(is_labelled & ~F.col("held_out")), target, labels)
    model.write().overwrite().save(warehouse.path("models", target))
    return with_probabilities(df, model)


def _save_and_evaluate(
    scored_df: DataFrame, target: str, prediction_col: str, warehouse: Warehouse
) -> DataFrame:
    """Save the predictions and log holdout accuracy for the model and the rule-based baseline."""
    saved_df = save(
        scored_df.drop("probabilities"), warehouse.path("predictions", target)
    )
    accuracy_aggs = [
        F.avg(F.col(name).eqNullSafe(F.col(target)).cast("int")).alias(
            f"{method}_accuracy"
        )
        for method, name in (("model", prediction_col), ("rule", "by_rule"))
    ]
    metrics = (
        saved_df.filter("held_out")
        .agg(F.count("*").alias("held_out"), *accuracy_aggs)
        .first()
    )
    warehouse.record("model_tested", target=target, **metrics.asDict())
    return saved_df.drop("by_rule")


def with_title_tokens(listings: DataFrame) -> DataFrame:
    """Add ``tokens``: the title's unigrams, plus its bigrams to capture word order."""
    ngram = NGram(n=2, inputCol="words", outputCol="pairs")
    bigrams_df = ngram.transform(listings.withColumn("words", words("titre")))
    return bigrams_df.withColumn("tokens", F.concat("words", "pairs")).drop(
        "words", "pairs"
    )


def learn_property_type(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each listing's property type from its title alone, and impute missing types.

    The five keyword rules miss synonyms and Arabic titles, and classify "village" as a villa. The
    model is saved under ``models``, and holdout accuracy is logged for both the model and the
    rules. Returns each staged listing's original, predicted and imputed type and ``held_out`` flag.
    """
    labels = rules.PROPERTY_TYPES
    warehouse = Warehouse(spark, output_dir)
    listings = with_title_tokens(inputs.staged(spark, data_dir))
    argmax = F.array_position("probabilities", F.array_max("probabilities")).cast("int")
    scored_df = (
        _fit_and_score(
            listings, "type_bien", labels, type_from_title(F.lit(None)), warehouse
        )
        .withColumn("predicted_type", F.element_at(F.lit(list(labels)), argmax))
        .withColumn("filled_type", F.coalesce("type_bien", "predicted_type"))
    )
    return _save_and_evaluate(scored_df, "type_bien", "predicted_type", warehouse)


def _price_tokens() -> Column:
    """Build log2 bucket tokens for price, unit price, and unit price crossed with property type."""

    def log2_bucket(value: Column) -> Column:
        return F.coalesce(F.floor(F.log2(value)).cast("string"), F.lit("none"))

    unit_price_bucket = log2_bucket(F.try_divide("prix", "surface"))
    return F.array(
        F.concat_ws(":", F.lit("price"), log2_bucket(F.col("prix"))),
        F.concat_ws(":", F.lit("unit"), unit_price_bucket),
        F.concat_ws(":", F.lit("unit"), unit_price_bucket, normalize_text("type_bien")),
    )


def learn_transaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify rentals and sales by price, area, type and title, and impute missing labels.

    A single price threshold misclassifies expensive rentals as sales and placeholder prices as
    rents. The model is saved under ``models``, and holdout accuracy is logged for both the model
    and the threshold. Returns each staged listing's ``rent_probability`` and its original,
    predicted and imputed transaction.
    """
    labels = (rules.SALE, rules.RENTAL)
    warehouse = Warehouse(spark, output_dir)
    tokens = F.concat(_price_tokens(), words("titre"))
    listings = inputs.staged(spark, data_dir).withColumn("tokens", tokens)
    baseline = transaction_from_price(F.lit(None), F.rint("prix"))
    prediction = F.when(F.col("rent_probability") >= 0.5, rules.RENTAL).otherwise(
        rules.SALE
    )
    scored_df = (
        _fit_and_score(listings, "transaction", labels, baseline, warehouse)
        .withColumn("rent_probability", F.col("probabilities")[1])
        .withColumn("predicted_transaction", prediction)
        .withColumn(
            "filled_transaction", F.coalesce("transaction", "predicted_transaction")
        )
    )
    return _save_and_evaluate(
        scored_df, "transaction", "predicted_transaction", warehouse
    )
