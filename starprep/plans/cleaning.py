"""Stage 2: standardize cities, cast types, impute nulls, report outliers and drop out-of-range rows.

Order matters. Cities are standardized and property types imputed before they are used as grouping
keys, and all statistics are computed before the range checks drop any listings.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starprep.functions.columns import all_not_null
from starprep.functions.parsing import parse_date, round_to_long
from starprep.functions.text import map_aliases, normalize_text
from starprep.listings import inputs, rules, schema
from starprep.listings.schema import (
    DATE,
    DATE_ORDER,
    FIELDS,
    ID,
    ORDER,
    ROOMS_AND_FLOOR,
    INTEGER_COLUMNS,
)
from starprep.listings.warehouse import Warehouse
from starprep.operators import impute, outliers
from starprep.operators.joins import apply_aliases, lookup
from starprep.operators.rows import (
    violated_limits,
    filter_ranges,
    unpivot_findings,
    within_limits,
)
from starprep.runtime import (
    run_in_parallel,
    log,
    logged_step,
    materialize,
    scratch_scope,
)
from starprep.sources import files
from starprep.sources.csv_files import csv_sink
from starprep.sources.tables import save

_FILL_VALUES_PATH = "clean/fill_values"
_DAY_AFTER_YEAR_9999 = 2_932_897
_SORT_POSITIONS_PER_DAY = Decimal(2**64)

# Outlier report columns, split by whether cleaning imputes them.
_OUTLIER_FILLS = [
    fill for fill in rules.ROOM_FILLS if fill.column in rules.OUTLIER_COLUMNS
]
_UNIMPUTED_OUTLIER_COLUMNS = [
    name for name in rules.OUTLIER_COLUMNS if name not in ROOMS_AND_FLOOR
]


def standardize_cities(df: DataFrame, aliases: DataFrame | None = None) -> DataFrame:
    """Map each city to its canonical name. Names without an alias are left in lower case."""
    normalized_city = normalize_text("ville")
    if aliases is None:
        return df.withColumn("ville", map_aliases(normalized_city, rules.CITY_ALIASES))
    return apply_aliases(df.withColumn("ville", normalized_city), "ville", aliases)


def built_in_aliases(spark: SparkSession) -> DataFrame:
    """Return `rules.CITY_ALIASES` as a DataFrame."""
    alias_map = F.create_map(
        *[F.lit(text) for pair in rules.CITY_ALIASES.items() for text in pair]
    )
    return spark.range(1, numPartitions=1).select(
        F.explode(alias_map).alias(*schema.ALIASES.names)
    )


def store_aliases(warehouse: Warehouse, path: str | None = None) -> DataFrame:
    """Copy the aliases at ``path`` (default: the built-in ones) to the warehouse for later jobs."""
    spark = warehouse.spark
    target_path = warehouse.path(inputs.WAREHOUSE_PATHS[inputs.ALIASES])
    if not path:
        return save(built_in_aliases(spark), target_path)
    aliases = inputs.read_aliases(spark, path)
    return (
        aliases
        if files.is_within_folder(spark, path, target_path)
        else save(aliases, target_path)
    )


def cast_columns(staged: DataFrame) -> DataFrame:
    """Parse the date and round all numeric columns except the area to integers."""
    integer_casts = {name: round_to_long(name) for name in INTEGER_COLUMNS}
    return staged.withColumns({DATE: parse_date(DATE), **integer_casts})


def type_from_title(property_type: Column) -> Column:
    """Impute a missing property type with the first known type that the title contains."""
    return impute.impute_from_keywords(property_type, "titre", rules.TITLE_KEYWORDS)


def transaction_from_price(transaction: Column, price: Column) -> Column:
    """Impute a missing transaction as a rental for a low price or a sale for a high one."""
    return impute.impute_by_threshold(
        transaction, price, rules.MAX_RENT, rules.RENTAL, rules.SALE
    )


def apply_row_rules(staged: DataFrame) -> DataFrame:
    """Cast columns and apply row-level imputation: property type, transaction and zeros for land."""
    labelled = cast_columns(staged).withColumns(
        {
            "type_bien": type_from_title(F.col("type_bien")),
            "transaction": transaction_from_price(F.col("transaction"), F.col("prix")),
        }
    )
    is_land = F.col("type_bien") == rules.LAND
    return impute.impute_constant_where(labelled, ROOMS_AND_FLOOR, is_land, 0)


def prepare(staged: DataFrame, aliases: DataFrame | None = None) -> DataFrame:
    """Apply the cleaning steps that run before any statistics are computed."""
    return apply_row_rules(standardize_cities(staged, aliases))


def store_fill_values(prepared: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Compute the group modes and medians and save them for inspection and reuse."""
    return save(
        impute.fit_fills(prepared, rules.GROUP_FILLS), warehouse.path(_FILL_VALUES_PATH)
    )


def impute_from_group_stats(
    prepared: DataFrame,
    fill_values: DataFrame,
    fills: Sequence[impute.GroupFill] = rules.GROUP_FILLS,
) -> DataFrame:
    """Impute from group statistics. A null city or type nulls out the columns grouped by it."""
    return impute.apply_fills(prepared, fill_values, fills, null_keys="erase")


def date_order() -> Column:
    """Return a numeric sort key that orders by publication date (nulls last), then load order.

    Unlike a struct, a number lets the star schema build find first occurrences with hash
    aggregation instead of a sort.
    """
    day = F.coalesce(F.unix_date(DATE), F.lit(_DAY_AFTER_YEAR_9999))
    return (day * _SORT_POSITIONS_PER_DAY + F.col(ORDER)).cast(
        schema.CLEAN_BY_DATE[DATE_ORDER].dataType
    )


def clean_table(warehouse: Warehouse) -> DataFrame:
    """Read the clean listings from the warehouse, including ``date_order``."""
    return warehouse.spark.read.schema(schema.CLEAN_BY_DATE).parquet(
        _clean_folder(warehouse)
    )


def _clean_folder(warehouse: Warehouse) -> str:
    return warehouse.path(inputs.WAREHOUSE_PATHS[inputs.CLEAN])


def _outlier_histogram_columns() -> dict[str, Column]:
    """Return the histogram columns that `_outlier_report` needs beyond those used for imputation."""
    return {
        "untyped": F.col("type_bien").isNull(),
        **{name: F.col(name) for name in _UNIMPUTED_OUTLIER_COLUMNS},
    }


def _outlier_report(counts: impute.ValueCounts, fill_values: DataFrame) -> DataFrame:
    """Build the outlier report for the imputed listings from the pre-imputation histograms."""
    column_names = F.explode(F.lit([fill.column for fill in _OUTLIER_FILLS]))
    missing_type = counts.histograms("untyped").filter(F.col("value") == 1)
    histograms = (
        counts.histograms(*_UNIMPUTED_OUTLIER_COLUMNS)
        .union(counts.filled_histograms(_OUTLIER_FILLS, fill_values))
        .union(missing_type.select(column_names, F.lit(None), "rows"))
        .groupBy("column_name", "value")
        .agg(F.sum("rows").alias("rows"))
    )
    return outliers.outlier_report_from_histograms(histograms, rules.OUTLIER_COLUMNS)


class CleaningRun:
    """Cleans a staging table in two scans: one to compute all statistics, one to transform rows.

    The constructor runs the first scan and saves the fill values.
    """

    def __init__(
        self, staged: DataFrame, aliases: DataFrame | None, warehouse: Warehouse
    ):
        self._warehouse = warehouse
        self._prepared = prepare(staged, aliases).withColumn(DATE_ORDER, date_order())
        extra_cols = {DATE: F.unix_date(DATE), **_outlier_histogram_columns()}
        with logged_step("cleaning: normalise, type and find fill values"):
            self._counts = impute.ValueCounts(
                self._prepared, rules.GROUP_FILLS, extra_cols
            )
            self._fitted = save(
                self._counts.fill_values(), warehouse.path(_FILL_VALUES_PATH)
            )

    def store_clean_table(self, options: Mapping[str, str] | None = None) -> DataFrame:
        """Impute, apply range checks and overwrite the clean table, without shuffling listings."""
        latest_date = F.date_from_unix_date(F.max("value").cast("int"))
        imputed_date = F.coalesce(
            DATE, self._counts.histograms(DATE).agg(latest_date).scalar()
        )
        with logged_step("cleaning: fill gaps and apply limits"):
            imputed = impute_from_group_stats(self._prepared, self._fitted).withColumn(
                DATE, imputed_date
            )
            valid = filter_ranges(imputed, rules.LIMITS).select(*FIELDS, DATE_ORDER)
            return save(valid, _clean_folder(self._warehouse), options)

    def report_outliers(self) -> None:
        """Save and log the outlier report for the imputed listings, using only the histograms."""
        with logged_step("cleaning: report outliers"):
            report = _outlier_report(self._counts, self._fitted)
            for row in self._warehouse.report("outliers", report).collect():
                percent = row.percent or 0
                log.info(
                    "outliers in %s: %d (%.2f%%)",
                    row.column_name,
                    row.outliers,
                    percent,
                )


def clean_staged(
    staged: DataFrame, aliases: DataFrame | None, warehouse: Warehouse
) -> DataFrame:
    """Write the clean table, its CSV export and the outlier report; return the table.

    Listings are shuffled only to sort the export.
    """

    def write_and_export() -> DataFrame:
        clean = cleaning_run.store_clean_table()
        with logged_step("cleaning: write the hand-off"):
            sorted_by_date = clean.orderBy(DATE_ORDER, ID).select(*FIELDS)
            csv_sink(sorted_by_date, warehouse.path("handoff", "clean"))
        return clean

    with scratch_scope(warehouse.spark):
        cleaning_run = CleaningRun(staged, aliases, warehouse)
        return run_in_parallel(
            warehouse.spark, write_and_export, cleaning_run.report_outliers
        )[0]


def clean_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Transform the staging table into typed, imputed and range-checked listings.

    City names are standardized. Missing dates are imputed with the latest date, districts with the
    city's mode, property types from title keywords, transactions from the price, and rooms, floors
    and construction years with a group median. Listings outside `rules.LIMITS` are then dropped.

    Writes ``clean/annonces``, the date-sorted CSV export ``handoff/clean``, the fill values and the
    outlier report. Returns the 13 listing fields for each retained listing.
    """
    staged = inputs.staged(spark, data_dir)
    aliases = inputs.aliases(spark, data_dir)
    return clean_staged(staged, aliases, Warehouse(spark, output_dir)).select(*FIELDS)


def fit_fill_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and save the modes and medians used for imputation.

    They can be inspected or applied to a later load with `impute_from_group_stats`. Returns one row
    per imputed column and ``ville`` or ``type_bien`` group, with its ``fill_text`` or
    ``fill_number`` and the counts of ``known`` (non-null) and ``missing`` values.
    """
    prepared = prepare(inputs.staged(spark, data_dir), inputs.aliases(spark, data_dir))
    return store_fill_values(prepared, Warehouse(spark, output_dir))


def prepare_for_limit_checks(staged: DataFrame) -> DataFrame:
    """Prepare price, area and room counts for the range checks. Does not depend on the city."""
    return impute.impute_groups(
        apply_row_rules(staged), rules.ROOM_FILLS, null_keys="erase"
    )


def report_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count price, area and room outliers after imputation and before the range checks.

    No rows are removed; the report shows whether the fixed limits still suit the data.
    Returns one row per column with its exact quartiles, fences, ``outliers`` count and their
    ``percent`` of all listings, plus a ``total`` row that sums the four counts.
    """
    listings = apply_row_rules(inputs.staged(spark, data_dir))
    counts = impute.ValueCounts(listings, _OUTLIER_FILLS, _outlier_histogram_columns())
    return _outlier_report(counts, materialize(counts.fill_values()))


def cleaning_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the listings rejected by cleaning, so that every dropped row is traceable.

    ``quarantine/cleaning`` stores each original staged record. Returns one row per rejected listing,
    with the four checked values and the violated limits in ``broken_limits``. A null counts as a
    violation.
    """
    staged = inputs.staged(spark, data_dir).withColumn(
        "staged", F.struct(*FIELDS, ORDER)
    )
    rejects = (
        prepare_for_limit_checks(staged)
        .filter(~within_limits(rules.LIMITS))
        .select(
            ID,
            *rules.LIMITS,
            violated_limits(rules.LIMITS).alias("broken_limits"),
            "staged",
        )
    )
    return save(
        rejects, Warehouse(spark, output_dir).path("quarantine", "cleaning")
    ).drop("staged")


def imputation_log(staged: DataFrame, aliases: DataFrame | None = None) -> DataFrame:
    """Return one row per imputed or nulled-out value, with its ``rule`` and ``new_value``."""
    audited_cols = (
        DATE,
        "type_bien",
        "transaction",
        *[fill.column for fill in rules.GROUP_FILLS],
    )
    casts = {
        DATE: parse_date(DATE),
        **{name: round_to_long(name) for name in INTEGER_COLUMNS},
    }
    not_null_flags = {
        f"had_{name}": all_not_null(casts.get(name, name)) for name in audited_cols
    }
    prepared = prepare(staged.withColumns(not_null_flags), aliases)
    fill_values = materialize(impute.fit_fills(prepared, rules.GROUP_FILLS))
    imputed = impute.fill_with_max(
        impute_from_group_stats(prepared, fill_values), DATE, cast_columns(staged)
    )
    district_counts = fill_values.filter(F.col("column_name") == "quartier").select(
        "ville", "known"
    )

    room_rule = F.when(F.col("type_bien") == rules.LAND, "land_zero").otherwise(
        "type_median"
    )
    rule_by_column = {
        DATE: F.lit("latest_date"),
        "type_bien": F.lit("title"),
        "transaction": F.lit("price"),
        "quartier": F.when(F.col("known") > 0, "city_mode").otherwise("default"),
        **dict.fromkeys(ROOMS_AND_FLOOR, room_rule),
        "annee_construction": F.lit("city_type_median"),
    }

    def build_entry(name: str) -> Column:
        had_value = F.col(f"had_{name}")
        has_value = all_not_null(name)
        rule = F.when(has_value, rule_by_column[name]).otherwise("erased")
        change = F.struct(
            rule.alias("rule"), F.col(name).cast("string").alias("new_value")
        )
        return F.when(had_value != has_value, change)

    enriched = lookup(imputed, district_counts, ["ville"], match_nulls=False)
    return unpivot_findings(
        enriched, [ID], {name: build_entry(name) for name in audited_cols}
    )


def imputation_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an audit log that distinguishes imputed values from seller-provided ones.

    Returns one row per staged listing and column that cleaning imputes or nulls out, with the
    applied ``rule`` and the ``new_value`` as a string. Rounding and name standardization are not
    logged.
    """
    entries = imputation_log(
        inputs.staged(spark, data_dir), inputs.aliases(spark, data_dir)
    )
    return Warehouse(spark, output_dir).report("imputations", entries)
