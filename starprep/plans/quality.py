"""Data quality checks: input files, keys, derived values, rules, outliers and drift."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starprep.functions.columns import all_not_null
from starprep.functions.derived import month_start, rounded_ratio
from starprep.learning.holdout import held_out
from starprep.listings import inputs, rules
from starprep.listings.schema import (
    COLLECTED,
    DETAILS,
    DIM_BIEN,
    DIM_TRANSACTION,
    FIELDS,
    ID,
    ORDER,
    ROOMS_AND_FLOOR,
)
from starprep.operators import impute, keys, outliers, profile, repeats
from starprep.operators.joins import lookup
from starprep.operators.rows import unpivot_findings, unpivot_columns, within_limits
from starprep.operators.statistics import kolmogorov_smirnov
from starprep.plans.cleaning import (
    prepare_for_limit_checks,
    prepare,
    standardize_cities,
    transaction_from_price,
    type_from_title,
)
from starprep.plans.features import price_band, size_band
from starprep.plans.staging import first_records, without_id
from starprep.runtime import materialize
from starprep.sources.deliveries import audit_lines


def audit_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the header and line structure of every input CSV file before loading.

    Returns one row per file: ``header_ok`` and counts of the data lines that are empty, have
    malformed quoting, or have fewer than, exactly or more than 13 fields.
    """
    return audit_lines(inputs.read_raw_lines(spark, data_dir), FIELDS)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and duplicate feed records per collection month.

    Returns one row per ``month``. ``rows_read`` is the sum of ``null_ids``, ``first_records`` and
    ``repeats``; ``identical_repeats`` counts exact duplicates of a listing's first record.
    """
    feed = inputs.feed(spark, data_dir)
    audit = repeats.audit_load_duplicates(
        feed, ID, DETAILS, ORDER, month_start(COLLECTED)
    )
    return audit.withColumnRenamed("period", "month")


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed IDs that would violate the staging table's primary key.

    Returns one row per duplicate ID (``repeated``) and one for all null IDs (``missing``), with the
    ``records`` count and the first and last feed position. The result is empty if the key is valid.
    """
    return keys.check_primary_key(inputs.feed(spark, data_dir), [ID], ORDER)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored facts that reference a missing dimension member.

    A database would reject these facts, but Parquet does not enforce key constraints. Returns one
    row per fact and foreign key column, with the ``missing_id``. Null keys are not violations.
    """
    star = inputs.star(spark, data_dir)
    return keys.check_foreign_keys(star.fact, star.members_by_key, [ID])


def check_derived_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored unit prices and bands that are inconsistent with price and area.

    They go stale when a fact is edited after loading. Returns one row per fact and stale column,
    with the ``stored`` and ``expected`` values as strings. A band is skipped if its dimension
    member is missing.
    """
    star = inputs.star(spark, data_dir, DIM_BIEN, DIM_TRANSACTION)
    facts = star.fact
    for dimension, members in star.members.items():
        flagged_members = members.withColumn(f"has_{dimension.key}", F.lit(True))
        facts = lookup(facts, flagged_members, [dimension.key], match_nulls=False)

    def check_column(
        name: str, expected: Column, should_check: Column
    ) -> tuple[str, Column]:
        stored = F.col(name)
        value_pair = F.struct(stored, expected).cast(
            "struct<stored: string, expected: string>"
        )
        return name, F.when(should_check & ~stored.eqNullSafe(expected), value_pair)

    findings = [
        check_column("prix_m2", rounded_ratio("prix", "surface"), F.lit(True)),
        check_column("categorie_prix", price_band("prix"), F.col("has_transaction_id")),
        check_column("categorie_surface", size_band("surface"), F.col("has_bien_id")),
    ]
    return unpivot_findings(facts, [ID], dict(findings))


def dimension_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facts per dimension member to detect unused members and skew.

    Returns one row per key column and ``member_id``, with its ``facts`` count.
    """
    star = inputs.star(spark, data_dir)
    fact_keys = unpivot_columns(star.fact, list(star.members_by_key)).withColumn(
        "is_fact", F.lit(True)
    )
    dim_keys = [
        ids.select(F.lit(key), key, F.lit(False))
        for key, ids in star.members_by_key.items()
    ]
    return (
        reduce(DataFrame.union, dim_keys, fact_keys)
        .groupBy("column_name", F.col("value").alias("member_id"))
        .agg(
            F.count_if("is_fact").alias("facts"),
            F.bool_and("is_fact").alias("is_orphan"),
        )
        .filter(~F.col("is_orphan"))
        .drop("is_orphan")
    )


def reconcile_listing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw record counts with fact counts per city, showing why records were dropped.

    Returns one row per city, where ``records`` is the sum of ``without_id``, ``repeats``,
    ``beyond_limits`` and ``facts``. Duplicates are attributed to the city of their first record.
    """
    feed = inputs.feed(spark, data_dir)
    listings = prepare_for_limit_checks(
        materialize(first_records(feed, copies="records"))
    )
    classified = listings.select(
        "ville", "records", within_limits(rules.LIMITS).alias("kept")
    ).union(without_id(feed).select("ville", F.lit(1), F.lit(None)))
    return (
        standardize_cities(classified, inputs.aliases(spark, data_dir))
        .groupBy("ville")
        .agg(
            F.sum("records").alias("records"),
            F.count_if(F.col("kept").isNull()).alias("without_id"),
            (F.sum("records") - F.count("*")).alias("repeats"),
            F.count_if(~F.col("kept")).alias("beyond_limits"),
            F.count_if("kept").alias("facts"),
        )
    )


def backtest_label_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the title and price inference rules against listings with known labels.

    This estimates the error rate of imputed labels. Returns a confusion matrix with one row per
    column, ``stated`` label and ``inferred`` label, giving the ``listings`` count and its ``share``
    of the stated label's total.
    """
    null_label = F.lit(None).cast("string")
    inferred = {
        "type_bien": type_from_title(null_label),
        "transaction": transaction_from_price(null_label, F.rint("prix")),
    }
    label_pairs = {
        name: F.struct(F.col(name).alias("stated"), label.alias("inferred"))
        for name, label in inferred.items()
    }
    counts = (
        unpivot_findings(inputs.staged(spark, data_dir), [], label_pairs)
        .groupBy("column_name", "stated", "inferred")
        .agg(F.count("*").alias("listings"))
        .filter(all_not_null("stated"))
    )
    return profile.with_share(counts, "listings", ["column_name", "stated"])


def backtest_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate group mode and median imputation against known values.

    Holds out 20% of the listings and fits the fill values on the rest. Returns one row per imputed
    column, with the number of values ``compared``, the exact match rate (``hit_share``) and the
    mean absolute error (``mean_error``).
    """
    prepared = prepare(inputs.staged(spark, data_dir), inputs.aliases(spark, data_dir))
    is_holdout = held_out(F.lit(True), "fill_values")
    fitted = materialize(
        impute.fit_fills(prepared.filter(~is_holdout), rules.GROUP_FILLS)
    )

    def score_fill(fill: impute.GroupFill) -> Column:
        actual = F.col(fill.column)
        imputed = F.col(f"_fill_{fill.column}")
        is_numeric = isinstance(fill, impute.MedianFill)
        error = (
            F.abs(actual.cast("double") - imputed)
            if is_numeric
            else F.lit(None).cast("double")
        )
        return F.struct((actual == imputed).alias("hit"), error.alias("error"))

    predictions = impute.with_fill_values(
        prepared.filter(is_holdout), fitted, rules.GROUP_FILLS
    )
    return (
        unpivot_findings(
            predictions,
            [],
            {fill.column: score_fill(fill) for fill in rules.GROUP_FILLS},
        )
        .groupBy("column_name")
        .agg(
            F.count("hit").alias("compared"),
            F.avg(F.col("hit").cast("int")).alias("hit_share"),
            F.avg("error").alias("mean_error"),
        )
    )


def iqr_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged prices, areas and room counts outside their column's IQR fences.

    Use this to investigate changes in the outlier counts. Returns one row per listing and column,
    with the ``value``, both fences and its ``side``: ``low`` or ``high``.
    """
    return outliers.iqr_outliers(
        inputs.staged(spark, data_dir), rules.OUTLIER_COLUMNS, [ID]
    )


def segment_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clean listings whose unit price is an outlier for their city, type and transaction.

    Global fences pool rentals with sales and miss these outliers. Returns one row per outlier,
    with its segment, its ``prix_m2`` and the segment's fences.
    """
    segment_keys = ["ville", "type_bien", "transaction"]
    unit_price = F.rint(F.try_divide("prix", "surface")).alias("prix_m2")
    listings = inputs.clean(spark, data_dir).filter(F.col("surface") > 0)
    unit_prices = listings.select(ID, *segment_keys, unit_price)
    outlier_rows = outliers.group_outliers(unit_prices, "prix_m2", segment_keys)
    return outlier_rows.drop("q1", "q3")


def distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between the clean listings and the stored facts before loading.

    Returns one row per transaction and measure, with both sample sizes and the exact
    Kolmogorov-Smirnov ``distance``: 0 for identical distributions and 1 for non-overlapping ones.
    """
    baseline = inputs.read_facts(spark, data_dir, DIM_TRANSACTION).filter(
        all_not_null("transaction")
    )
    measures = ["prix", "surface", *ROOMS_AND_FLOOR]
    return kolmogorov_smirnov(
        baseline, inputs.clean(spark, data_dir), measures, ["transaction"]
    )
