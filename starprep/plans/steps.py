"""Individual pipeline steps, each applied to a full table so its output can be inspected.

Use these to trace an incorrect cleaned value to the step that produced it without running the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from starprep.functions.parsing import coerce_integer, parse_date
from starprep.functions.text import classify_keywords, normalize_text
from starprep.listings import inputs, rules, schema
from starprep.listings.schema import (
    CALENDAR,
    DATE,
    ID,
    ORDER,
    ROOMS_AND_FLOOR,
    STAR,
    INTEGER_COLUMNS,
)
from starprep.operators import dimensions, impute, outliers, rows
from starprep.plans import cleaning
from starprep.plans.features import with_features


def _select_source_and_result(
    df: DataFrame, source: str, name: str, result: Column
) -> DataFrame:
    return df.select(ID, source, result.alias(name))


def _read_typed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cast_columns(inputs.staged(spark, data_dir))


def _build_features(
    spark: SparkSession, data_dir: str, as_of_year: int | None = None
) -> DataFrame:
    return with_features(inputs.clean(spark, data_dir), as_of_year)


def normalize_city_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged city with the normalized spelling used as its alias lookup key."""
    return _select_source_and_result(
        inputs.staged(spark, data_dir), "ville", "spelling", normalize_text("ville")
    )


def standardize_staged_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize staged city names using the built-in aliases."""
    return cleaning.standardize_cities(inputs.staged(spark, data_dir)).select(
        ID, "ville"
    )


def parse_staged_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged date string with its parsed date."""
    return _select_source_and_result(
        inputs.staged(spark, data_dir), DATE, "day", parse_date(DATE)
    )


def cast_integer_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each raw record's price, room counts, floor and construction year to integers."""
    integer_cols = [coerce_integer(name).alias(name) for name in INTEGER_COLUMNS]
    return inputs.feed(spark, data_dir).select(ORDER, *integer_cols)


def infer_types_from_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged property type with the type inferred from the listing title."""
    inferred_type = classify_keywords("titre", rules.TITLE_KEYWORDS)
    return _select_source_and_result(
        inputs.staged(spark, data_dir), "type_bien", "title_type", inferred_type
    )


def fill_missing_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing property types in staged listings from the title."""
    return cleaning.apply_row_rules(inputs.staged(spark, data_dir)).select(
        ID, "type_bien"
    )


def fill_missing_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing transaction types in staged listings from the price."""
    return cleaning.apply_row_rules(inputs.staged(spark, data_dir)).select(
        ID, "transaction"
    )


def fill_land_zeros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged room counts and floors, filling nulls with zero for land listings."""
    return cleaning.apply_row_rules(inputs.staged(spark, data_dir)).select(
        ID, *ROOMS_AND_FLOOR
    )


def fill_missing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing publication dates with the latest date across all staged listings."""
    return impute.fill_with_max(
        _read_typed_listings(spark, data_dir).select(ID, DATE), DATE
    )


def fill_missing_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing staged districts with the mode per raw city name."""
    rule = rules.DISTRICT_FILL
    locations_df = inputs.staged(spark, data_dir).select(ID, *rule.by, rule.column)
    return impute.impute_group_mode(locations_df, rule.column, rule.by, rule.default)


def fill_missing_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing staged room counts and floors with the median per raw property type."""
    rooms_df = _read_typed_listings(spark, data_dir).select(
        ID, "type_bien", *ROOMS_AND_FLOOR
    )
    return impute.impute_group_median(rooms_df, ROOMS_AND_FLOOR, ["type_bien"])


def fill_missing_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing staged construction years with the median per raw city and property type."""
    rule = rules.YEAR_FILL
    years_df = _read_typed_listings(spark, data_dir).select(ID, *rule.by, rule.column)
    return impute.impute_rounded_median(years_df, rule.column, rule.by)


def compute_staged_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles and IQR fences for staged prices, areas and room counts."""
    return outliers.iqr_bounds(inputs.staged(spark, data_dir), rules.OUTLIER_COLUMNS)


def count_staged_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged values outside the IQR fences, before imputation."""
    return outliers.outlier_total(inputs.staged(spark, data_dir), rules.OUTLIER_COLUMNS)


def filter_staged_within_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged listings that pass all range checks before cleaning."""
    valid_df = rows.filter_ranges(inputs.staged(spark, data_dir), rules.LIMITS)
    return rows.project(valid_df, schema.STAGED_FIELDS)


def compute_unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price per square metre for each clean listing."""
    return _build_features(spark, data_dir).select(ID, "prix", "surface", "prix_m2")


def compute_building_ages(
    spark: SparkSession, data_dir: str, as_of_year: int | None = None
) -> DataFrame:
    """Compute each clean listing's building age in ``as_of_year`` (default: the current year)."""
    return _build_features(spark, data_dir, as_of_year).select(
        ID, "annee_construction", "age_bien"
    )


def assign_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a price band to each clean listing."""
    return _build_features(spark, data_dir).select(ID, "prix", "categorie_prix")


def assign_size_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a size band to each clean listing."""
    return _build_features(spark, data_dir).select(ID, "surface", "categorie_surface")


def extract_calendar_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the publication year, month and quarter for each clean listing."""
    return _build_features(spark, data_dir).select(ID, DATE, *CALENDAR)


def build_date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the clean listings."""
    return dimensions.build_dimension(
        _build_features(spark, data_dir), schema.DIM_DATE, ORDER
    )


def build_location_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension (city, district) from the clean listings."""
    return dimensions.build_dimension(
        _build_features(spark, data_dir), schema.DIM_LOCATION, ORDER
    )


def build_property_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the property dimension (type, size band) from the clean listings."""
    return dimensions.build_dimension(
        _build_features(spark, data_dir), schema.DIM_BIEN, ORDER
    )


def build_transaction_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the transaction dimension (type, price band) from the clean listings."""
    return dimensions.build_dimension(
        _build_features(spark, data_dir), schema.DIM_TRANSACTION, ORDER
    )


def build_fact_table(
    spark: SparkSession, data_dir: str, as_of_year: int | None = None
) -> DataFrame:
    """Build the fact table from the clean listings without loading it into the warehouse."""
    return dimensions.build_star_schema(
        _build_features(spark, data_dir, as_of_year), STAR, ORDER
    ).fact
