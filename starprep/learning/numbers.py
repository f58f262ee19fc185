"""Median imputation of room counts, floors and build years from similar listings.

The peer groups are finer than those used in cleaning, such as flats with a similar area and the
same number of bathrooms. The median minimises absolute error, and all four columns are fitted
in a single scan.
"""

from __future__ import annotations

from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starprep.functions.columns import all_not_null
from starprep.functions.text import normalize_text
from starprep.learning.holdout import held_out
from starprep.listings import inputs
from starprep.listings.schema import ID
from starprep.listings.warehouse import Warehouse
from starprep.operators.peers import PeerBaseline, fit_baselines, with_baselines
from starprep.plans.cleaning import cast_columns, type_from_title
from starprep.sources.tables import save

_MIN_GROUP_SIZE = 10

# Grouping keys for each target column, from most to least specific.
_GROUPINGS = {
    "nb_chambres": (
        ("kind", "fine_area", "nb_salles_bain"),
        ("kind", "coarse_area", "nb_salles_bain"),
        ("kind", "coarse_area"),
        ("kind",),
    ),
    "nb_salles_bain": (("kind", "nb_chambres"), ("kind", "coarse_area"), ("kind",)),
    "etage": (("kind", "city"), ("kind",)),
    "annee_construction": (("kind", "city"), ("kind",)),
}
_GROUP_ID_COLUMNS = [
    f"like_{level}" for level in range(max(map(len, _GROUPINGS.values())))
]


def _area_bucket(width: float) -> Column:
    return F.floor(F.ln("surface") / width)


def _unpivot_with_group_ids(staged_df: DataFrame) -> DataFrame:
    """Unpivot to one row per listing and target column, with group ids in ``like_<level>``."""
    listings = cast_columns(staged_df).withColumns(
        {
            "kind": normalize_text(type_from_title(F.col("type_bien"))),
            "city": normalize_text("ville"),
            "fine_area": _area_bucket(0.1),
            "coarse_area": _area_bucket(0.3),
        }
    )

    def build_struct(name: str) -> Column:
        group_ids = [
            F.when(all_not_null(*keys), F.xxhash64(*keys)) for keys in _GROUPINGS[name]
        ]
        padded_ids = zip_longest(
            group_ids, _GROUP_ID_COLUMNS, fillvalue=F.lit(None).cast("long")
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).alias("known"),
            *[group_id.alias(id_col) for group_id, id_col in padded_ids],
        )

    long_df = listings.select(
        ID, "type_bien", F.inline(F.array(*map(build_struct, _GROUPINGS)))
    )
    return long_df.withColumn(
        "held_out", held_out(all_not_null("known"), F.col("column_name"))
    )


def _build_estimators() -> list[PeerBaseline]:
    """Define the model, the per-type median baseline it is evaluated against, and a fallback."""
    train_value = F.when(~F.col("held_out"), F.col("known"))
    column = "column_name"
    return [
        PeerBaseline(
            "model",
            train_value,
            [*[(column, id_col) for id_col in _GROUP_ID_COLUMNS], (column,)],
        ),
        PeerBaseline("baseline", train_value, [(column, "type_bien"), (column,)]),
        # Fallback for a sparse column whose non-null values are all in the holdout set.
        PeerBaseline("last_resort", F.col("known"), [(column,)]),
    ]


def learn_missing_numbers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each listing's room counts, floor and build year, and impute missing values.

    Logs each column's holdout MAE for the model and the per-type median. Returns one row per
    staged listing and column, with its ``known``, ``predicted`` and ``filled`` value.
    """
    warehouse = Warehouse(spark, output_dir)
    long_df = _unpivot_with_group_ids(inputs.staged(spark, data_dir))
    medians = save(
        fit_baselines(long_df, _build_estimators(), _MIN_GROUP_SIZE),
        warehouse.path("models", "numbers"),
    )
    prediction = F.rint(
        F.coalesce("model_norm.median", "last_resort_norm.median")
    ).cast("long")
    scored_df = with_baselines(long_df, medians, _build_estimators()).select(
        ID,
        "column_name",
        "known",
        "held_out",
        prediction.alias("predicted"),
        F.coalesce("known", prediction).alias("filled"),
        F.col("baseline_norm.median").alias("baseline"),
    )
    saved_df = save(scored_df, warehouse.path("predictions", "numbers"))
    error_aggs = [
        F.avg(F.abs(F.col(name).cast("double") - F.col("known"))).alias(
            f"{method}_error"
        )
        for method, name in (("model", "predicted"), ("median", "baseline"))
    ]
    holdout_by_target = saved_df.filter("held_out").groupBy(
        F.col("column_name").alias("target")
    )
    for metrics in holdout_by_target.agg(
        F.count("*").alias("held_out"), *error_aggs
    ).collect():
        warehouse.record("model_tested", **metrics.asDict())
    return saved_df.drop("baseline")
