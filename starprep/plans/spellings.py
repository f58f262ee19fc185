"""Detect spelling variants that split one city or district into multiple dimension members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starprep.functions.columns import all_not_null
from starprep.functions.text import normalize_name, normalize_text
from starprep.listings import inputs
from starprep.operators.joins import lookup
from starprep.operators.profile import group_mode
from starprep.operators.spelling import fuzzy_match
from starprep.plans.cleaning import standardize_cities
from starprep.runtime import materialize


def build_alias_suggestions(
    records: DataFrame, aliases: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return each unmapped ``spelling`` with its record count and closest alias's city, if any."""
    unmapped = materialize(
        records.filter(all_not_null("ville"))
        .groupBy(normalize_text("ville").alias("spelling"))
        .agg(F.count("*").alias("records"))
        .join(aliases, "spelling", "left")
        .filter(F.col("ville").isNull())
        .drop("ville")
    )
    best_matches = (
        fuzzy_match(unmapped.select("spelling"), aliases.select("spelling"), max_edits)
        .join(aliases.withColumnRenamed("spelling", "known"), "known")
        .groupBy(F.col("text").alias("spelling"))
        .agg(
            F.min(F.struct("distance", F.col("ville").alias("suggested_ville"))).alias(
                "best"
            )
        )
    )
    return unmapped.join(best_matches, "spelling", "left").select(
        "spelling", "records", "best.suggested_ville", "best.distance"
    )


def suggest_city_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest matching city for each spelling missing from the alias table.

    Cleaning treats an unmapped spelling as a separate city until an alias is added. Returns one
    row per unmapped ``spelling`` in the feed with its ``records`` count. ``suggested_ville`` and
    the edit ``distance`` are null unless an alias is within two edits.
    """
    return build_alias_suggestions(
        inputs.feed(spark, data_dir), inputs.aliases(spark, data_dir)
    )


def suggest_district_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """List district spellings that are variants of a more frequent one in the same city.

    Cleaning standardizes cities but not districts, so each variant becomes a separate location.
    Spellings are variants if they differ only in case, accents, spaces or punctuation. Returns
    one row per city and variant ``spelling``, with its ``listings`` count and the most frequent
    spelling as ``suggested_quartier``.
    """
    staged = standardize_cities(
        inputs.staged(spark, data_dir), inputs.aliases(spark, data_dir)
    )
    spelling_counts = materialize(
        staged.groupBy("ville", F.col("quartier").alias("spelling"))
        .agg(F.count("*").alias("listings"))
        .withColumn("name", normalize_name("spelling"))
    )
    canonical = group_mode(
        spelling_counts, "spelling", ["ville", "name"], weight="listings"
    )
    canonical = canonical.select(
        "ville", "name", F.col("spelling").alias("suggested_quartier")
    )
    return (
        lookup(spelling_counts, canonical, ["ville", "name"], match_nulls=False)
        .filter(F.col("spelling") != F.col("suggested_quartier"))
        .drop("name")
    )
