"""Hedonic model that predicts a property's price from its type, location, size and age.

The log unit price is the sum of four components, each fitted to the residuals of the previous
ones: the median for the type and transaction, a city premium, a district premium, and a linear
regression on size, floor and build year.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starprep.functions.columns import clip
from starprep.functions.text import normalize_text
from starprep.learning.holdout import held_out
from starprep.listings import inputs
from starprep.listings.schema import ID
from starprep.listings.warehouse import Warehouse
from starprep.operators.joins import lookup, materialize_for_lookup
from starprep.operators.peers import PeerBaseline, fit_baselines, with_baselines
from starprep.runtime import materialize
from starprep.sources import files
from starprep.sources.tables import save

# Prices this far from their group median are placeholders or typos, so training excludes them.
_OUTLIER_LOG_THRESHOLD = math.log(5)
# Pseudo-count of zero-premium listings that shrinks each location's premium towards zero.
_PRIOR_WEIGHT = 2
_MIN_GROUP_SIZE = 3


def _with_features(listings: DataFrame) -> DataFrame:
    return listings.withColumns(
        {
            "kind": normalize_text("type_bien"),
            "deal": normalize_text("transaction"),
            "city": normalize_text("ville"),
            "district": normalize_text("quartier"),
            "log_area": F.coalesce(F.ln("surface"), F.lit(0.0)),
        }
    )


def _build_estimators() -> list[PeerBaseline]:
    """Define the model's median log unit price and the per-transaction median price baseline."""
    log_unit_price = F.rint((F.ln("prix") - F.col("log_area")) * 100) / 100
    return [
        PeerBaseline("level", log_unit_price, [("deal", "kind"), ("deal",), ()]),
        PeerBaseline("baseline", F.col("prix").cast("double"), [("transaction",)]),
    ]


def _regression_features() -> list[Column]:
    year = clip("annee_construction", 1900, 2100)
    return [
        clip("log_area", 0, 12),
        F.coalesce(clip("etage", -5, 50), F.lit(0)).cast("double"),
        F.coalesce((year - 2000) / 10, F.lit(0.0)),
    ]


def _with_premiums(rows: DataFrame, premiums: DataFrame) -> DataFrame:
    city_premiums = premiums.groupBy("city").agg(
        F.max("city_premium").alias("city_premium")
    )
    rows = lookup(rows, materialize_for_lookup(city_premiums), ["city"])
    rows = lookup(rows, premiums.drop("city_premium"), ["city", "district"])
    premium = F.zeroifnull("city_premium") + F.zeroifnull("district_premium")
    return rows.withColumn("premium", premium)


@dataclass(frozen=True)
class PriceModel:
    """A fitted price model. Its tables stay in storage, so it scales to any number of locations."""

    levels: DataFrame
    premiums: DataFrame
    intercept: float
    weights: list[float]

    @classmethod
    def fit(cls, train_df: DataFrame, folder: str) -> PriceModel:
        """Fit the model on listings with a positive price, and save it in ``folder``."""
        rows = _with_features(train_df)
        levels = save(
            fit_baselines(rows, _build_estimators(), _MIN_GROUP_SIZE),
            files.join(folder, "levels"),
        )
        residual = F.ln("prix") - F.col("log_area") - F.col("level_norm.median")
        rows = with_baselines(rows, levels, _build_estimators()[:1]).withColumn(
            "surplus", residual
        )
        rows = rows.filter(F.abs("surplus") < _OUTLIER_LOG_THRESHOLD)
        premiums = save(_fit_premiums(rows), files.join(folder, "premiums"))
        coefs = _fit_linear_regression(
            _with_premiums(rows, premiums), F.col("surplus") - F.col("premium")
        )
        files.write_text(
            train_df.sparkSession, files.join(folder, "line.json"), json.dumps(coefs)
        )
        return cls(levels, premiums, **coefs)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> PriceModel:
        """Load the model that `fit` saved in ``folder``."""
        levels = spark.read.parquet(files.join(folder, "levels"))
        premiums = spark.read.parquet(files.join(folder, "premiums"))
        coefs = json.loads(files.read_text(spark, files.join(folder, "line.json")))
        return cls(levels, premiums, **coefs)

    def score(self, listings: DataFrame) -> DataFrame:
        """Add ``predicted_prix`` (always positive and finite) and ``baseline_prix``."""
        rows = _with_premiums(
            with_baselines(_with_features(listings), self.levels, _build_estimators()),
            self.premiums,
        )
        linear_term = self.intercept + sum(
            x * weight for x, weight in zip(_regression_features(), self.weights)
        )
        log_price = (
            F.col("log_area")
            + F.zeroifnull("level_norm.median")
            + F.col("premium")
            + linear_term
        )
        return rows.select(
            *listings.columns,
            F.exp(clip(log_price, -50.0, 50.0)).alias("predicted_prix"),
            F.col("baseline_norm.median").alias("baseline_prix"),
        )


def _fit_premiums(rows: DataFrame) -> DataFrame:
    """Compute each city's smoothed mean residual (``surplus``) and its districts' offsets."""
    district_stats = materialize(
        rows.groupBy("city", "district").agg(
            F.sum("surplus").alias("total"), F.count("*").alias("n")
        )
    )
    city_premium = F.sum("total") / (F.sum("n") + _PRIOR_WEIGHT)
    city_premiums = district_stats.groupBy("city").agg(
        city_premium.alias("city_premium")
    )
    residual_sum = F.col("total") - F.col("n") * F.col("city_premium")
    return lookup(
        district_stats, materialize_for_lookup(city_premiums), ["city"]
    ).select(
        "city",
        "district",
        "city_premium",
        (residual_sum / (F.col("n") + _PRIOR_WEIGHT)).alias("district_premium"),
    )


def _fit_linear_regression(rows: DataFrame, target: Column) -> dict:
    """Fit OLS: build the small normal equations in one aggregation and solve them on the driver."""
    terms = {
        f"x{i}": term for i, term in enumerate([F.lit(1.0), *_regression_features()])
    }
    products = [
        F.expr(f"coalesce(sum({a} * {b}), 0)") for a in terms for b in [*terms, "y"]
    ]
    totals = rows.withColumns({**terms, "y": target}).agg(*products).first()
    matrix = np.reshape(totals, (len(terms), -1))
    intercept, *weights = np.linalg.lstsq(matrix[:, :-1], matrix[:, -1], rcond=1e-10)[
        0
    ].tolist()
    return {"intercept": intercept, "weights": weights}


def learn_price_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the price model and score every clean listing.

    The model is saved in ``models/prices`` for later loads, and holdout error is logged for both
    the model and the median price baseline. Returns each listing's price, ``predicted_prix`` and
    ``held_out`` flag.
    """
    warehouse = Warehouse(spark, output_dir)
    is_labelled = F.col("prix") > 0
    listings = inputs.clean(spark, data_dir).withColumn(
        "held_out", held_out(is_labelled, "prix")
    )
    train_df = listings.filter(is_labelled & ~F.col("held_out"))
    model = PriceModel.fit(train_df, warehouse.path("models", "prices"))
    scored_df = model.score(listings).select(
        ID, "prix", "held_out", "predicted_prix", "baseline_prix"
    )
    saved_df = save(scored_df, warehouse.path("predictions", "prices"))
    error_aggs = [
        F.percentile_approx(F.abs(F.ln(name) - F.ln("prix")), 0.5).alias(
            f"{method}_error"
        )
        for method, name in (("model", "predicted_prix"), ("median", "baseline_prix"))
    ]
    metrics = (
        saved_df.filter("held_out")
        .agg(F.count("*").alias("held_out"), *error_aggs)
        .first()
    )
    warehouse.record("model_tested", target="prix", **metrics.asDict())
    return saved_df.drop("baseline_prix")
