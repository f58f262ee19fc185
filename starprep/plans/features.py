"""Stage 3: derive price per square metre, age, price and size bands and calendar fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from starprep.functions.columns import ColumnLike
from starprep.functions.derived import (
    age_in_years,
    bucketize,
    date_parts,
    rounded_ratio,
)
from starprep.listings import inputs, rules, schema
from starprep.listings.schema import CALENDAR, DATE, FIELDS
from starprep.listings.warehouse import Warehouse
from starprep.sources.csv_files import csv_scan, csv_sink


def price_band(price: ColumnLike) -> Column:
    """Return the price band, from Economique to Luxe, or null for a non-positive price."""
    return bucketize(price, rules.PRICE_EDGES, rules.PRICE_LABELS)


def size_band(area: ColumnLike) -> Column:
    """Return the size band, from Petit to Grand, or null for a non-positive area."""
    return bucketize(area, rules.SIZE_EDGES, rules.SIZE_LABELS)


def with_features(clean: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Add the seven derived columns. Age is relative to ``as_of_year`` (default: current year)."""
    return clean.withColumns(
        {
            "prix_m2": rounded_ratio("prix", "surface"),
            "age_bien": age_in_years("annee_construction", as_of_year),
            "categorie_prix": price_band("prix"),
            "categorie_surface": size_band("surface"),
            **date_parts(DATE, CALENDAR),
        }
    )


def features_folder(warehouse: Warehouse) -> str:
    """Return the path of the warehouse's feature hand-off directory."""
    return warehouse.path("handoff", "features")


def read_features(warehouse: Warehouse) -> DataFrame:
    """Read the feature hand-off CSV files from the warehouse."""
    return csv_scan(warehouse.spark, features_folder(warehouse), schema.FEATURES)


def export_features(
    clean: DataFrame, warehouse: Warehouse, as_of_year: int | None = None
) -> DataFrame:
    """Derive features, overwrite the CSV hand-off and return the enriched listings."""
    features = with_features(clean.select(*FIELDS), as_of_year)
    csv_sink(features, features_folder(warehouse))
    return features


def enrich_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of_year: int | None = None,
) -> DataFrame:
    """Add the derived columns used by the dashboard and write the feature hand-off.

    Returns each clean listing with ``prix_m2``, its age in ``as_of_year`` (default: current year),
    its price and size bands, and its publication year, month and quarter. Also overwrites the CSV
    files in ``handoff/features`` with these rows.
    """
    clean = inputs.clean(spark, data_dir)
    return export_features(clean, Warehouse(spark, output_dir), as_of_year)
