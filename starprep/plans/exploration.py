"""Exploratory analysis of the listings: previews, domains, frequencies and distributions."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starprep.functions.parsing import coerce_integer, parse_date
from starprep.listings import inputs, rules
from starprep.listings.schema import DATE, FIELDS, ID, NUMBERS, ORDER
from starprep.listings.warehouse import Warehouse
from starprep.operators import impute, ordering, profile, rows
from starprep.operators.outliers import outlier_report
from starprep.operators.statistics import correlations
from starprep.plans.cleaning import cast_columns, type_from_title
from starprep.plans.staging import cast_numeric_fields, filter_records_with_id
from starprep.runtime import run_in_parallel, materialize

TAIL_PROBABILITIES = (0.90, 0.95, 0.99)


def explore_raw_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the raw feed before defining cleaning rules.

    Unlike full cleaning, this does not standardize cities, impute rooms or transactions, or filter
    on area, and it removes only exact duplicates. Writes completeness, price and outlier reports
    to ``reports/exploration_*``. Returns the typed records within the price and room limits.
    """
    warehouse = Warehouse(spark, output_dir)
    feed = inputs.feed(spark, data_dir)
    typed = cast_columns(cast_numeric_fields(feed))
    typed = typed.withColumn("type_bien", type_from_title(F.col("type_bien")))
    imputed = impute.impute_groups(
        typed, [rules.DISTRICT_FILL, rules.YEAR_FILL], null_keys="erase"
    )
    imputed = impute.fill_with_max(imputed, DATE, stats_from=typed)
    deduped = materialize(rows.dedup_rows(imputed, FIELDS, ORDER).drop("copies"))
    filtered = rows.filter_ranges(deduped, rules.UPPER_LIMITS)

    group_cols = ["transaction"]
    report_builders = {
        "completeness": lambda: _profile_tables({"before": feed, "after": filtered}),
        "prices": lambda: profile.group_describe(deduped, "prix", group_cols),
        "price_tails": lambda: profile.group_quantiles(
            deduped, "prix", group_cols, TAIL_PROBABILITIES
        ),
        "outliers": lambda: outlier_report(deduped, rules.OUTLIER_COLUMNS),
    }

    def write_report(name: str) -> None:
        warehouse.report(f"exploration_{name}", report_builders[name]())

    run_in_parallel(spark, *[partial(write_report, name) for name in report_builders])
    return filtered


def _profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    profiles = [
        profile.profile_columns(table.select(*FIELDS)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, table in tables.items()
    ]
    return reduce(DataFrame.union, profiles)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each listing field's type and completeness in the raw, staged and clean layers.

    Comparing layers shows where nulls are introduced and imputed. Returns one row per table and
    field, with its ``data_type``, ``total_rows``, ``non_null`` count and ``missing_percent``.
    """
    return _profile_tables(
        {
            inputs.FEED: inputs.feed(spark, data_dir),
            inputs.STAGED: inputs.staged(spark, data_dir),
            inputs.CLEAN: inputs.clean(spark, data_dir),
        }
    )


def preview_first_rows(
    spark: SparkSession, data_dir: str, count: int = 30
) -> DataFrame:
    """Preview raw feed records in ascending order of publication date.

    Returns the first ``count`` records with a zero-based ``position``. Undated records sort last.
    """
    records = inputs.feed(spark, data_dir).select(
        ORDER, *FIELDS, parse_date(DATE).alias("day")
    )
    return ordering.head(records, count, [F.asc_nulls_last("day"), ORDER]).drop("day")


def category_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct property types and transactions to find unexpected labels and case variants.

    Returns one row per column and staged ``value``, with its sorted ``position`` and its
    ``listings`` count.
    """
    domains = profile.category_domain(
        inputs.staged(spark, data_dir), ["type_bien", "transaction"]
    )
    position = F.col("position").cast("int")
    return domains.select(
        "column_name", "value", position, F.col("rows").alias("listings")
    )


def distinct_values_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feed's distinct construction years and property types in order of first occurrence.

    Returns one row per column and raw ``value``, including null. ``first_row_ord`` identifies the
    first record containing the value.
    """
    columns = ["annee_construction", "type_bien"]
    values = profile.distinct_values(inputs.feed(spark, data_dir), columns, ORDER)
    return values.select("column_name", "position", "value", "first_row_ord")


def surface_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean listings per surface area, least frequent first to highlight likely typos.

    Returns one row per ``surface``, with its ``listings`` count and zero-based ``position``.
    """
    counts = profile.value_counts(inputs.clean(spark, data_dir), "surface")
    return counts.withColumnRenamed("rows", "listings")


def describe_price_by_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for sale and rental asking prices before cleaning.

    Deduplicates by listing id, keeping the first record. Returns one row per non-null transaction:
    the ``priced`` count, mean, sample standard deviation, min, max and exact quartiles.
    """
    records = filter_records_with_id(inputs.feed(spark, data_dir)).select(
        ID, ORDER, "transaction", "prix"
    )
    prices = rows.dedup_by_key(records, [ID], [ORDER]).withColumn(
        "prix", coerce_integer("prix")
    )
    stats = profile.group_describe(prices, "prix", ["transaction"])
    return stats.withColumnsRenamed(
        {"count": "priced", "min": "min_prix", "max": "max_prix"}
    )


def price_tail_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact upper price percentiles per transaction, used to choose price limits.

    Returns one row per non-null transaction and ``percentile`` (90, 95 and 99) of staged prices.
    """
    prices = inputs.staged(spark, data_dir).withColumn("prix", F.rint("prix"))
    quantiles = profile.group_quantiles(
        prices, "prix", ["transaction"], TAIL_PROBABILITIES
    )
    percentile = F.round(F.col("probability") * 100).cast("int")
    return quantiles.select("transaction", percentile.alias("percentile"), "prix")


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which fields are missing together for each property type.

    Co-occurring nulls suggest a structural cause (e.g. land has no rooms) and need a rule rather
    than median imputation. Returns one row per type and set of ``missing_fields``, with its
    ``listings`` count and ``share`` of the type.
    """
    patterns = profile.missing_patterns(
        inputs.staged(spark, data_dir), FIELDS, ["type_bien"]
    )
    return patterns.withColumnRenamed("rows", "listings")


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate price with the other numeric columns, separately for sales and rentals.

    Returns one row per transaction and column, with its count of complete ``pairs`` and the
    ``pearson`` and ``spearman`` coefficients. The latter is robust to mistyped prices.
    """
    numeric_cols = [name for name in NUMBERS if name != "prix"]
    return correlations(
        inputs.clean(spark, data_dir), "prix", numeric_cols, ["transaction"]
    )


def measure_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise functional dependencies between city, district, type and transaction.

    This shows which columns make useful grouping keys for imputation, and which belong in the same
    dimension. Returns one row per determinant (``given``) and dependent (``guessed``) column of the
    clean listings: ``agreement`` is the accuracy of predicting the dependent column's mode for each
    determinant value, and ``baseline`` is the accuracy of predicting its overall mode.
    """
    categorical_cols = ["ville", "quartier", "type_bien", "transaction"]
    return profile.functional_dependencies(
        inputs.clean(spark, data_dir), categorical_cols
    )


def profile_value_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the date and number formats in the feed, such as ``99/99/9999``.

    This reveals source format changes before they cause nulls downstream.
    Returns one row per field and ``format``, with its ``records`` count and an ``example``.
    """
    formats = profile.value_formats(inputs.feed(spark, data_dir), [DATE, *NUMBERS])
    return formats.withColumnRenamed("rows", "records")
