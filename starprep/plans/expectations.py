"""Data quality expectations for each layer, and a job that validates a load against them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starprep.functions.columns import all_not_null
from starprep.functions.derived import rounded_ratio
from starprep.functions.parsing import parse_date, parse_number
from starprep.listings import inputs, rules
from starprep.listings.schema import COLLECTED, DATE, ID, STAR
from starprep.listings.warehouse import Warehouse
from starprep.operators import rows
from starprep.operators.expectations import Expectation, evaluate


class UnmetExpectationsError(ValueError):
    """Raised when a load exceeds the failure threshold of one or more expectations."""


def feed_expectations() -> list[Expectation]:
    """Return the expectations for the raw feed.

    Some bad data is normal; about twice the usual failure rate indicates a broken source.
    """

    def is_parseable(name: str, parsed: Column) -> Column:
        return F.when(all_not_null(name), all_not_null(parsed))

    return [
        Expectation("has_id", all_not_null(ID), tolerated=0.005),
        Expectation("has_city", all_not_null("ville"), tolerated=0.01),
        Expectation("has_district", all_not_null("quartier"), tolerated=0.5),
        Expectation("has_date", all_not_null(DATE), tolerated=0.1),
        Expectation("has_price", all_not_null("prix"), tolerated=0.01),
        Expectation(
            "date_is_valid", is_parseable(DATE, parse_date(DATE)), tolerated=0.015
        ),
        Expectation(
            "price_is_valid", is_parseable("prix", parse_number("prix")), tolerated=0.01
        ),
        Expectation(
            "area_is_valid",
            is_parseable("surface", parse_number("surface")),
            tolerated=0.01,
        ),
        Expectation(
            "published_before_collected",
            parse_date(DATE) <= F.col(COLLECTED).cast("date"),
            tolerated=0.01,
        ),
    ]


def clean_expectations() -> list[Expectation]:
    """Return the expectations for the clean listings.

    Rules enforced by cleaning allow no failures; the others have a failure threshold.
    """
    cities = sorted(set(rules.CITY_ALIASES.values()))
    is_real_price = F.col("prix") > rules.MAX_PLACEHOLDER_PRICE
    return [
        Expectation("within_limits", rows.within_limits(rules.LIMITS)),
        Expectation("has_labels", all_not_null(ID, "type_bien", "transaction")),
        Expectation("has_date", all_not_null(DATE), tolerated=0.01),
        Expectation("city_is_known", F.col("ville").isin(cities), tolerated=0.05),
        Expectation(
            "type_is_known", F.col("type_bien").isin(*rules.PROPERTY_TYPES), 0.01
        ),
        Expectation("price_is_no_placeholder", is_real_price, tolerated=0.03),
    ]


def fact_expectations() -> list[Expectation]:
    """Return the expectations for the fact table, allowing for rare manual edits."""
    is_current = F.col("prix_m2") == rounded_ratio("prix", "surface")
    return [
        Expectation("has_all_ids", all_not_null(*STAR.foreign_keys), tolerated=0.01),
        Expectation(
            "has_price_and_area", all_not_null("prix", "surface"), tolerated=0.01
        ),
        Expectation("unit_price_is_current", is_current, tolerated=0.01),
    ]


def check_expectations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate the feed, the clean listings and the fact table against their expectations.

    This is the main report to review before publishing; each table is scanned once. Returns one row
    per table and ``expectation`` with its ``failures`` among the rows ``tested`` and whether it
    ``passed``. Failed expectations are recorded in the warehouse log and, if ``strict`` is set,
    raise `UnmetExpectationsError`.
    """
    results = {
        inputs.FEED: evaluate(inputs.feed(spark, data_dir), feed_expectations()),
        inputs.CLEAN: evaluate(inputs.clean(spark, data_dir), clean_expectations()),
        STAR.fact_table: evaluate(
            inputs.star(spark, data_dir).fact, fact_expectations()
        ),
    }
    table_reports = [
        df.select(F.lit(name).alias("table_name"), "*") for name, df in results.items()
    ]
    warehouse = Warehouse(spark, output_dir)
    report = warehouse.report("expectations", reduce(DataFrame.union, table_reports))
    failed_rows = (
        report.filter(~F.col("passed")).select("table_name", "expectation").collect()
    )
    failed_names = sorted(".".join(row) for row in failed_rows)
    warehouse.record("expectations_tested", failed=failed_names)
    if strict and failed_names:
        raise UnmetExpectationsError(", ".join(failed_names))
    return report
