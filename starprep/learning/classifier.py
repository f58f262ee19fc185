"""Naive Bayes classification of token sets with Spark MLlib.

Tokens are hashed into a fixed number of features, so model size is independent of the
vocabulary, training is a single aggregation, and scoring needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NUM_FEATURES = 2**16
# The default smoothing of 1, added to every feature, would dominate a small training set's counts.
_SMOOTHING = 0.02


def fit_classifier(
    train_df: DataFrame, target: str, labels: Sequence[str]
) -> NaiveBayesModel:
    """Fit a model predicting ``target`` from the ``tokens`` array. Targets must be in ``labels``."""
    label_index = F.array_position(F.lit(list(labels)), F.col(target)) - 1
    # Add one empty example per label so that classes absent from the data stay in the model.
    placeholders = train_df.sparkSession.range(len(labels), numPartitions=1).select(
        "id", F.array()
    )
    examples = train_df.select(label_index.alias("label"), "tokens").union(placeholders)
    estimator = NaiveBayes(smoothing=_SMOOTHING, rawPredictionCol="", predictionCol="")
    return estimator.fit(_hash_features(examples))


def with_probabilities(df: DataFrame, model: NaiveBayesModel) -> DataFrame:
    """Replace ``tokens`` with an array of class ``probabilities``, in label order."""
    passthrough_columns = [name for name in df.columns if name != "tokens"]
    probabilities = vector_to_array(F.col("probability")).alias("probabilities")
    return model.transform(_hash_features(df)).select(
        *passthrough_columns, probabilities
    )


def _hash_features(df: DataFrame) -> DataFrame:
    hasher = HashingTF(
        numFeatures=_NUM_FEATURES, binary=True, inputCol="tokens", outputCol="features"
    )
    return hasher.transform(df)
