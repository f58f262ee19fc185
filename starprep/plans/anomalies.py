"""Anomaly detection for listings that pass the cleaning range checks but are probably wrong."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starprep.functions.text import normalize_text
from starprep.listings import inputs
from starprep.listings.schema import ID
from starprep.operators.ordering import with_row_number
from starprep.operators.peers import PeerBaseline, fit_baselines, with_baselines
from starprep.operators.trimming import trim_until_stable
from starprep.runtime import materialize

SUSPECT_SCORE_THRESHOLD = 5.0

_MIN_PEERS = 15
_IQR_PER_STDDEV = 1.349


def trim_outliers_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim price outliers iteratively, so that extreme errors cannot mask smaller ones.

    Fences are recomputed per property type and transaction until no more listings are removed.
    Returns every clean listing with its price and ``removed_in_round``, which is null if it is kept.
    """
    group_cols = ["type_bien", "transaction"]
    listings = inputs.clean(spark, data_dir).select(ID, "prix", *group_cols)
    return trim_until_stable(listings, "prix", group_cols).drop(*group_cols)


def _scoring_features() -> list[tuple[PeerBaseline, float]]:
    """Return the peer baseline and minimum spread for each scoring feature."""

    def safe_log(value: Column | str) -> Column:
        return F.ln(F.greatest(value, F.lit(0.5)))

    def make_baseline(name: str, value: Column, *groupings: tuple) -> PeerBaseline:
        return PeerBaseline(name, F.rint(value * 100) / 100, [*groupings, ()])

    market_cols = ("deal", "kind", "ville", "quartier")
    market_groupings = [market_cols[:depth] for depth in (4, 3, 2, 1)]
    return [
        (
            make_baseline(
                "unit_price", safe_log("prix") - safe_log("surface"), *market_groupings
            ),
            0.15,
        ),
        (
            make_baseline(
                "area", safe_log("surface"), ("kind", "nb_chambres"), ("kind",)
            ),
            0.2,
        ),
        (
            make_baseline(
                "bedrooms", F.col("nb_chambres") / 1, ("kind", "area_band"), ("kind",)
            ),
            0.75,
        ),
        (
            make_baseline(
                "bathrooms",
                F.col("nb_salles_bain") / 1,
                ("kind", "nb_chambres"),
                ("kind",),
            ),
            0.6,
        ),
        (make_baseline("floor", F.col("etage") / 1, ("kind",)), 3.0),
    ]


def score_listings(listings: DataFrame) -> DataFrame:
    """Add an anomaly ``score`` and its top contributing ``reason`` to each listing.

    Each of five features gets a robust z-score from its peer group's median and interquartile
    range, which are insensitive to outliers. The score is the Euclidean norm of those z-scores.
    """
    features = _scoring_features()
    baselines = [baseline for baseline, _ in features]
    enriched = listings.withColumns(
        {
            "kind": normalize_text("type_bien"),
            "deal": normalize_text("transaction"),
            "area_band": F.floor(F.ln("surface") / 0.25),
        }
    )
    z_scores = {}
    for baseline, min_spread in features:
        peer_stats = F.col(f"{baseline.name}_norm")
        spread = (peer_stats["q3"] - peer_stats["q1"]) / _IQR_PER_STDDEV
        z_score = (baseline.value - peer_stats["median"]) / F.greatest(
            spread, F.lit(min_spread)
        )
        z_scores[baseline.name] = F.coalesce(z_score, F.lit(0.0))
    contributions = [
        F.struct(
            F.abs(name).alias("gap"),
            F.when(F.col(name) < 0, f"{name}_low")
            .otherwise(f"{name}_high")
            .alias("reason"),
        )
        for name in z_scores
    ]
    return (
        with_baselines(
            enriched,
            materialize(fit_baselines(enriched, baselines, _MIN_PEERS)),
            baselines,
        )
        .withColumns(z_scores)
        .select(
            *listings.columns,
            F.sqrt(sum(F.col(name) * F.col(name) for name in z_scores)).alias("score"),
            F.greatest(*contributions)["reason"].alias("reason"),
        )
    )


def score_suspect_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank clean listings by how inconsistent their price, area, rooms, type and location are.

    The ranking orders the manual review queue. Returns every listing with its ``score``, top
    contributing ``reason``, 1-based ``suspect_rank`` and a ``suspect`` flag that is true when the
    score reaches the threshold.
    """
    scores = score_listings(inputs.clean(spark, data_dir)).select(ID, "score", "reason")
    ranked = with_row_number(
        scores, [-F.col("score"), ID], name="suspect_rank", start=1
    )
    return ranked.withColumn("suspect", F.col("score") >= SUSPECT_SCORE_THRESHOLD)
