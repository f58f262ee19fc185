"""Alternatives to the standard pipeline's casting, imputation, sorting and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starprep.functions.columns import concat_matching_names, all_not_null
from starprep.functions.parsing import parse_date, parse_date_strict
from starprep.listings import inputs, rules
from starprep.listings.schema import DATE, DETAILS, FIELDS, ID, NUMBERS, ORDER
from starprep.listings.warehouse import Warehouse
from starprep.operators import ordering, outliers, repeats, rows
from starprep.plans.cleaning import cast_columns, standardize_cities
from starprep.plans.staging import cast_numeric_fields
from starprep.sources.tables import empty_frame, save


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw records permissively and report the fields that failed to convert.

    Invalid values never fail the job. Returns one row per record, with its date and numeric columns
    cast and ``failed_fields``, which distinguishes failed casts from nulls in the source.
    """
    cast_cols = (DATE, *NUMBERS)
    records = inputs.feed(spark, data_dir).withColumns(
        {f"had_{name}": all_not_null(name) for name in cast_cols}
    )
    failed_fields = concat_matching_names(
        {name: F.col(f"had_{name}") & ~all_not_null(name) for name in cast_cols}
    )
    typed = cast_columns(cast_numeric_fields(records))
    return typed.select(ORDER, ID, *cast_cols, failed_fields.alias("failed_fields"))


def invalid_dates(records: DataFrame) -> DataFrame:
    """Return each unparseable publication date with its ``records`` count and first position."""
    return (
        records.filter(all_not_null(DATE) & parse_date(DATE).isNull())
        .groupBy(F.col(DATE).alias("bad_text"))
        .agg(F.count("*").alias("records"), F.min(ORDER).alias("first_row_ord"))
    )


class InvalidDatesError(ValueError):
    """Raised when a load contains unparseable dates. ``causes`` lists the invalid values."""

    def __init__(self, causes: DataFrame):
        super().__init__("some publication dates are not valid")
        self.causes = causes


def publish_dated_records(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write the records with parsed dates, or raise `InvalidDatesError` without writing any.

    The date column is validated in a separate pass first, so the error lists every invalid value.
    """
    violations = warehouse.report("invalid_dates", invalid_dates(records))
    if not violations.isEmpty():
        raise InvalidDatesError(violations)
    parsed = records.withColumn(DATE, parse_date_strict(DATE))
    return save(parsed, warehouse.path("staging", "dated_records"))


def validate_dates_strict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the feed with parsed dates only if all of them are valid.

    Use this when an imputed date is worse than a delayed load. Null dates are allowed. Returns one
    row per ``bad_text``, with its ``records`` count and ``first_row_ord``; an empty result means
    that ``staging/dated_records`` was written.
    """
    warehouse = Warehouse(spark, output_dir)
    records = inputs.feed(spark, data_dir)
    try:
        publish_dated_records(records, warehouse)
    except InvalidDatesError as error:
        warehouse.record("dates_refused")
        return error.causes
    warehouse.record("dates_accepted")
    return empty_frame(spark, invalid_dates(records).schema)


def fill_dates_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing dates across the whole feed in load order.

    The feed is roughly chronological, so this avoids assigning every undated record to the last day
    as cleaning does. Returns each record's date and the ``source_row_ord`` it was taken from.
    """
    dates = inputs.feed(spark, data_dir).select(ORDER, parse_date(DATE).alias(DATE))
    return ordering.fill_forward(dates, DATE, [ORDER], source="source_row_ord")


def fill_dates_backward_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward-fill missing dates within each city in load order.

    This suits sources that deliver one city at a time. Returns each staged listing's standardized
    city, its date and the ``source_row_ord`` the date was taken from. The last two are null after a
    city's last dated listing.
    """
    staged = standardize_cities(
        inputs.staged(spark, data_dir), inputs.aliases(spark, data_dir)
    )
    dates = staged.select(ID, "ville", parse_date(DATE).alias(DATE), ORDER)
    return ordering.fill_backward(
        dates, DATE, [ORDER, ID], ["ville"], "source_row_ord"
    ).drop(ORDER)


def sort_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to the staged listings by publication date, nulls last.

    Returns each listing's date and its consecutive, zero-based ``position``. Ties are broken by
    load order.
    """
    dates = inputs.staged(spark, data_dir).select(
        ID, parse_date(DATE).alias(DATE), ORDER
    )
    return ordering.sort_nulls_last(dates, DATE, [ORDER, ID]).drop(ORDER)


def replace_over_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace prices and room counts above their limit with the median for their city and type.

    This retains listings that cleaning would drop. Returns each staged listing's three values and
    the number ``replaced``. Over-limit values become null if the city or type is missing.
    """
    limits = {name: limit.at_most for name, limit in rules.UPPER_LIMITS.items()}
    listings = cast_columns(inputs.staged(spark, data_dir)).select(
        ID, "ville", "type_bien", *limits
    )
    repaired = outliers.replace_over_limit(listings, limits, ["ville", "type_bien"])
    return repaired.select(ID, "prix", "nb_chambres", "nb_salles_bain", "replaced")


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw records on all listing fields.

    Unlike staging, this keeps records that share an ID but differ in other fields. Returns each
    distinct record with its first ``row_ord`` and its number of ``copies``.
    """
    return rows.dedup_rows(inputs.feed(spark, data_dir), FIELDS, ORDER)


def consolidate_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each listing's duplicate records, filling nulls in the first from later ones.

    Returns one row per listing, with each field's first non-null value, the number of ``records``,
    and the names of the fields with conflicting values as ``conflicts``.
    """
    return repeats.merge_duplicates(inputs.feed(spark, data_dir), ID, DETAILS, ORDER)
