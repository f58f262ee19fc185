"""Approximate statistics from sketches and samples, for when exact results are too costly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starprep.functions.columns import all_not_null
from starprep.functions.derived import month_start
from starprep.listings import inputs, rules
from starprep.listings.schema import COLLECTED, FIELDS, ID
from starprep.listings.warehouse import Warehouse
from starprep.operators import sketches
from starprep.operators.sampling import stratified_sample
from starprep.plans.cleaning import standardize_cities
from starprep.plans.staging import cast_numeric_fields

PRICE_PERCENTILES = (25, 50, 75, 90, 95, 99)
MIN_FREQUENT_SHARE = 0.0045


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price percentiles per property type and transaction in a single scan.

    Returns one row per group and ``percentile``, with the number of ``priced`` listings and an
    estimated price with a relative rank error of at most 0.02%.
    """
    group_cols = ["type_bien", "transaction"]
    listings = inputs.staged(spark, data_dir).filter(all_not_null(*group_cols))
    estimates = sketches.approx_quantiles(
        listings, "prix", group_cols, PRICE_PERCENTILES
    )
    return estimates.select(
        *group_cols, "percentile", F.col("known").alias("priced"), "prix"
    )


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers in the raw feed using IQR fences from approximate quartiles.

    This check can run before staging. Returns one row per column, with its count of valid
    ``numbers``, quartiles and fences, and the exact count of ``outliers`` outside those fences.
    """
    typed_feed = cast_numeric_fields(inputs.feed(spark, data_dir))
    report = sketches.approx_outlier_report(typed_feed, rules.OUTLIER_COLUMNS)
    return report.withColumnRenamed("known", "numbers")


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each raw field to find candidate keys and size dimensions.

    Returns one row per field, with its ``non_null`` count and a ``distinct_estimate`` that is
    typically within 1% of the exact count.
    """
    return sketches.approx_distinct(inputs.feed(spark, data_dir), FIELDS)


def listing_sketches(records: DataFrame, aliases: DataFrame | None = None) -> DataFrame:
    """Count ``records`` and build an HLL ``sketch`` of their ids per city and collection month."""
    return (
        standardize_cities(records.filter(all_not_null(ID, COLLECTED)), aliases)
        .groupBy("ville", month_start(COLLECTED).alias("month"))
        .agg(
            F.count("*").alias("records"), sketches.distinct_sketch(ID).alias("sketch")
        )
    )


def roll_up_sketches(stored_sketches: DataFrame) -> DataFrame:
    """Merge `listing_sketches` from one or more loads into distinct estimates per cube level."""
    level = F.get(
        F.lit(["city_month", "city", "month", "all"]), F.grouping_id().cast("int")
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        stored_sketches.cube("ville", "month")
        .agg(
            level.alias("level"),
            F.sum("records").alias("records"),
            estimate.alias("listings_estimate"),
        )
        .select("level", "ville", "month", "records", "listings_estimate")
    )


def approx_listings_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct listings per city and month, and their totals, from stored sketches.

    Distinct counts are not additive, but the sketches in ``reports/listing_sketches`` are
    mergeable. Returns one row per ``level`` and group, with its exact ``records`` count and its
    ``listings_estimate``.
    """
    id_sketches = listing_sketches(
        inputs.feed(spark, data_dir), inputs.aliases(spark, data_dir)
    )
    return roll_up_sketches(
        Warehouse(spark, output_dir).report("listing_sketches", id_sketches)
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters in the feed, such as promoted listings and placeholder prices.

    Returns one row per frequent id, title, district or price, with its ``records_estimate``.
    Includes every value with a frequency of at least 0.5% in its column, and none below 0.4%.
    """
    columns = [ID, "titre", "quartier", "prix"]
    frequent = sketches.approx_frequent(
        inputs.feed(spark, data_dir), columns, MIN_FREQUENT_SHARE
    )
    return frequent.withColumnRenamed("estimate", "records_estimate")


def sample_listings_by_segment(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Sample 5% of the clean listings for manual review, stratified by city and property type.

    Sample sizes are rounded up so every segment is represented, and sampling is deterministic for a
    given seed. Returns each sampled listing with its city, type, price and ``segment_size``.
    """
    listings = inputs.clean(spark, data_dir).select(ID, "ville", "type_bien", "prix")
    sample = stratified_sample(
        listings, ID, ["ville", "type_bien"], one_in=20, seed=seed
    )
    return sample.withColumnRenamed("group_size", "segment_size")
