"""Recover values that the standard pipeline would drop, set to null or impute.

These jobs only return suggestions, for a reviewer to accept or raise with the data source. They do
not modify any table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starprep.functions.columns import all_not_null
from starprep.functions.derived import rounded_ratio
from starprep.functions.parsing import parse_date, parse_number
from starprep.functions.text import (
    classify_keywords,
    normalize_text,
    apply_regex_replacements,
)
from starprep.listings import inputs, notations, rules
from starprep.listings.schema import COLLECTED, DATE, ID, NUMBERS, ORDER
from starprep.operators import rows
from starprep.operators.joins import lookup
from starprep.operators.outliers import fences, outside_fences
from starprep.operators.peers import PeerBaseline, fit_baselines, with_baselines
from starprep.operators.profile import group_mode
from starprep.plans.cleaning import standardize_cities
from starprep.runtime import materialize

# Minimum count and share of a district's listings that must agree to infer its city confidently.
MIN_SUPPORTING_LISTINGS = 5
MIN_AGREEMENT = 0.9

# Candidate magnitude errors, the ratio to the segment median above which a price is suspect, and
# the minimum number of listings for that median to be reliable.
PRICE_ERROR_FACTORS = (10, 100, 1000)
MIN_EXCESS_RATIO = 5
MIN_SEGMENT_SIZE = 15

# A listing is compared with the first segment that meets MIN_SEGMENT_SIZE, or else with the last.
SEGMENTS = (
    ("ville", "type_bien", "transaction"),
    ("type_bien", "transaction"),
    ("transaction",),
)


def _normalize_digits(text: str) -> Column:
    return F.translate(normalize_text(text), notations.ARABIC_DIGITS, "0123456789")


def salvage_values(records: DataFrame) -> DataFrame:
    """Return one row per date or number that fails strict parsing, recovering it if unambiguous."""
    parsed = {DATE: parse_date(DATE), **{name: parse_number(name) for name in NUMBERS}}
    parse_failures = {
        name: F.when(
            all_not_null(name) & value.isNull(), F.struct(F.col(name).alias("raw_text"))
        )
        for name, value in parsed.items()
    }
    replacements_by_column = {
        DATE: notations.DATE_REPLACEMENTS | notations.RELATIVE_DATE_REPLACEMENTS,
        **notations.NUMBER_REPLACEMENTS,
    }
    rewrite_exprs = [
        F.when(
            F.col("column_name") == name, apply_regex_replacements("text", replacements)
        )
        for name, replacements in replacements_by_column.items()
    ]
    days_ago = F.nullif(
        F.regexp_extract("text", notations.DAYS_AGO_PATTERN, 1), F.lit("")
    )
    relative_date = F.date_sub(F.col(COLLECTED).cast("date"), days_ago.cast("int"))
    is_date = F.col("column_name") == DATE
    # Materialize the few parse failures to keep the many regex rules out of the full scan.
    return (
        materialize(
            rows.unpivot_findings(records, [ORDER, ID, COLLECTED], parse_failures)
        )
        .withColumn("text", _normalize_digits("raw_text"))
        .withColumn("text", F.coalesce(*rewrite_exprs))
        .select(
            ORDER,
            ID,
            "column_name",
            "raw_text",
            F.when(~is_date, parse_number("text")).alias("recovered_number"),
            F.when(is_date, F.coalesce(parse_date("text"), relative_date)).alias(
                "recovered_date"
            ),
        )
    )


def salvage_unparsed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed's free-form numbers and dates.

    Staging turns ``1 250 000``, ``85 m²``, ``RDC`` and ``17/03/2025`` into nulls, and cleaning
    then imputes or drops values that the seller did provide. Returns one row per record and
    unparsed field, with its ``raw_text`` and its ``recovered_number`` or ``recovered_date``. Both
    are null if the text is ambiguous or contains no value.
    """
    return salvage_values(inputs.feed(spark, data_dir))


def recover_from_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract area, district and transaction from titles where the column is null or conflicts.

    Cleaning would drop such a listing or impute the value. A district is accepted only if it
    appears in the ``quartier`` column of a listing in the same city. Returns one row per staged
    listing and column, with the ``title_value`` and a ``verdict`` of ``fills`` or ``contradicts``.
    """
    listings = standardize_cities(
        inputs.staged(spark, data_dir), inputs.aliases(spark, data_dir)
    )
    districts = (
        listings.groupBy("ville", normalize_text("quartier").alias("named"))
        .agg(F.min("quartier").alias("title_quartier"))
        .filter(F.col("named") != "")
    )
    unambiguous_title = F.regexp_replace(
        "titre", notations.TITLE_AMBIGUOUS_AREA_PATTERN, ""
    )
    area = F.regexp_replace(
        F.regexp_extract(unambiguous_title, notations.TITLE_AREA_PATTERN, 1), r"\D", ""
    )
    extracted = listings.withColumn("titre", normalize_text("titre")).withColumns(
        {
            "named": F.regexp_extract("titre", notations.TITLE_DISTRICT_PATTERN, 1),
            "title_surface": F.nullif(area, F.lit("")).cast("int"),
            "title_transaction": classify_keywords(
                "titre", notations.TITLE_TRANSACTIONS
            ),
        }
    )
    conflicts = {
        "surface": F.abs(F.col("surface") - F.col("title_surface")) >= 1,
        "quartier": normalize_text("quartier") != F.col("named"),
        "transaction": normalize_text("transaction") != F.lower("title_transaction"),
    }

    def build_finding(name: str) -> Column:
        verdict = F.when(F.col(name).isNull(), "fills").when(
            conflicts[name], "contradicts"
        )
        value = F.col(f"title_{name}").cast("string")
        return F.struct(value.alias("title_value"), verdict.alias("verdict"))

    joined = lookup(
        extracted, materialize(districts), ["ville", "named"], match_nulls=False
    )
    findings = rows.unpivot_findings(
        joined, [ID], {name: build_finding(name) for name in conflicts}
    )
    return findings.filter(all_not_null("title_value", "verdict"))


def infer_missing_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a listing's missing city from its district.

    Cleaning sets the district and build year of such a listing to null. Returns one row per staged
    listing that has a district but no city. ``likely_ville`` is the district's most frequent city,
    ``witnesses`` is the number of supporting listings and ``agreement`` is their share.
    ``confident`` is false for rare districts and for names shared by many cities, such as Centre.
    """
    staged = standardize_cities(
        inputs.staged(spark, data_dir), inputs.aliases(spark, data_dir)
    )
    with_district = staged.withColumn("district", normalize_text("quartier")).filter(
        F.col("district") != ""
    )
    city_by_district = group_mode(with_district, "ville", ["district"]).select(
        "district",
        F.col("ville").alias("likely_ville"),
        F.col("rows").alias("witnesses"),
        (F.col("rows") / F.col("known")).alias("agreement"),
    )
    missing_city = with_district.filter(F.col("ville").isNull()).select(
        ID, "quartier", "district"
    )
    is_confident = (F.col("witnesses") >= MIN_SUPPORTING_LISTINGS) & (
        F.col("agreement") >= MIN_AGREEMENT
    )
    joined = lookup(
        missing_city, materialize(city_by_district), ["district"], match_nulls=False
    )
    return joined.withColumn("confident", F.coalesce(is_confident, F.lit(False))).drop(
        "district"
    )


def repair_price_magnitudes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect prices entered with extra zeros and suggest corrections.

    Such a price often stays within the cleaning limit and then skews every average. Returns one
    row per clean listing whose unit price is far above the median for its city, type and
    transaction, but within the outlier fences once divided by 10, 100 or 1000. Each row has that
    ``factor``, the ``repaired_prix`` and the segment's ``median_prix_m2``. Listings with no city,
    or too few peers in it, fall back to one of the coarser `SEGMENTS`.
    """
    priced = (
        inputs.clean(spark, data_dir)
        .filter((F.col("prix") > rules.MAX_PLACEHOLDER_PRICE) & (F.col("surface") > 0))
        .select(
            ID,
            *SEGMENTS[0],
            "prix",
            rounded_ratio("prix", "surface").alias("unit_price"),
        )
    )
    unit_price = F.col("unit_price")
    median = F.col("median")
    baselines = [PeerBaseline("price", unit_price, SEGMENTS)]
    # The lower fence can be negative, so a repaired price must also be at least half the median.
    candidate_factors = [
        F.when(
            ~outside_fences(unit_price / factor) & (unit_price / factor >= median / 2),
            factor,
        )
        for factor in PRICE_ERROR_FACTORS
    ]
    return (
        with_baselines(
            priced,
            materialize(fit_baselines(priced, baselines, MIN_SEGMENT_SIZE)),
            baselines,
        )
        .select("*", "price_norm.*")
        .withColumns(fences())
        .filter(unit_price > MIN_EXCESS_RATIO * median)
        .withColumn("factor", F.coalesce(*candidate_factors))
        .filter(all_not_null("factor"))
        .withColumn("repaired_prix", rounded_ratio("prix", "factor"))
        .select(ID, "prix", "factor", "repaired_prix", median.alias("median_prix_m2"))
    )
