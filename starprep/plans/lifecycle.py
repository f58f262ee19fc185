"""Listing lifecycle analysis, from first observation to last.

Staging keeps one record per listing. These jobs read every feed record, ordered by collection
time, to compute price histories, active inventory and time on market.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starprep.functions.columns import all_not_null
from starprep.functions.derived import month_start
from starprep.functions.parsing import parse_number
from starprep.listings import inputs, rules
from starprep.listings.schema import COLLECTED, ID, ORDER
from starprep.listings.warehouse import Warehouse
from starprep.operators import quantiles
from starprep.operators.changes import build_scd2_history
from starprep.operators.spells import observations_to_intervals, unite_spells
from starprep.plans.cleaning import standardize_cities
from starprep.sources.tables import save


def priced_observations(records: DataFrame) -> DataFrame:
    """Parse the price and keep records with a non-null id, collection time and parsed price."""
    return records.withColumn("prix", parse_number("prix")).filter(
        all_not_null(ID, COLLECTED, "prix")
    )


def _asking_prices(records: DataFrame) -> DataFrame:
    return priced_observations(records).filter(
        F.col("prix") > rules.MAX_PLACEHOLDER_PRICE
    )


def _sales_and_rentals(records: DataFrame) -> DataFrame:
    return records.filter(F.col("transaction").isin(rules.SALE, rules.RENTAL))


def _active_intervals(records: DataFrame, group_col: str) -> DataFrame:
    keys = [ID, group_col]
    intervals = observations_to_intervals(
        records.filter(all_not_null(ID, COLLECTED)), keys, COLLECTED
    )
    return unite_spells(intervals, keys, rules.MAX_INACTIVITY)


def listing_price_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each listing's asking price history as an SCD Type 2 table.

    Returns ``history/prices``: one row per listing and ``version``, with the price, the previous
    price, ``valid_from``, ``valid_to`` (null for the current price) and the number of ``records``
    in that version. Reverting to an earlier price creates a new version.
    """
    observations = priced_observations(inputs.feed(spark, data_dir))
    history = build_scd2_history(observations, ID, "prix", COLLECTED, ORDER)
    return save(history, Warehouse(spark, output_dir).path("history", "prices"))


def price_changes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count asking price cuts and rises per month; cuts are a leading indicator of sale prices.

    Returns one row per month and ``direction``, with its ``changes`` and their ``median_percent``.
    """
    observations = _asking_prices(inputs.feed(spark, data_dir))
    ratio = F.col("prix") / F.col("previous_prix")
    changes = (
        build_scd2_history(observations, ID, "prix", COLLECTED, ORDER)
        .filter(all_not_null("previous_prix"))
        .select(
            month_start("valid_from").alias("month"),
            F.when(ratio < 1, "cut").otherwise("rise").alias("direction"),
            (100 * (ratio - 1)).alias("percent"),
        )
    )
    return quantiles.exact_median(changes, "percent", ["month", "direction"]).select(
        "month",
        "direction",
        F.col("rows").alias("changes"),
        F.col("median").alias("median_percent"),
    )


def same_listing_price_index(
    spark: SparkSession, data_dir: str, widest_move: float = math.inf
) -> DataFrame:
    """Build a monthly asking price index from matched pairs of the same listing.

    Changes in the listing mix do not affect the index. Returns one row per transaction and month
    with ``pairs``: listings observed in both that month and the previous one, each at its lowest
    monthly price. ``month_ratio`` is the geometric mean of their price ratios, and ``price_index``
    chains those means from a base of 100 (a Jevons index).

    All pairs are included by default. To exclude outliers such as mistyped prices, set
    ``widest_move`` to the maximum change factor; ``left_out`` counts the pairs that exceed it.
    """
    monthly_prices = (
        _sales_and_rentals(_asking_prices(inputs.feed(spark, data_dir)))
        .groupBy(ID, "transaction", month_start(COLLECTED).alias("month"))
        .agg(F.min("prix").alias("prix"))
    )
    # Both windows have one row per month in each partition, however often a listing appears.
    listing_window = Window.partitionBy(ID, "transaction").orderBy("month")
    transaction_window = Window.partitionBy("transaction").orderBy("month")
    is_consecutive = F.lag("month").over(listing_window) == F.add_months("month", -1)
    is_within_bounds = F.col("ratio").between(1 / widest_move, widest_move)
    return (
        monthly_prices.withColumn(
            "ratio",
            F.when(is_consecutive, F.col("prix") / F.lag("prix").over(listing_window)),
        )
        .filter(all_not_null("ratio"))
        .groupBy("transaction", "month")
        .agg(
            F.count("*").alias("pairs"),
            F.count_if(~is_within_bounds).alias("left_out"),
            F.exp(F.avg(F.when(is_within_bounds, F.ln("ratio")))).alias("month_ratio"),
        )
        .withColumn(
            "price_index", 100 * F.product("month_ratio").over(transaction_window)
        )
    )


def daily_inventory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the number of active listings per city and day.

    The star schema counts publications; this job computes the resulting inventory. A listing is
    active from the first to the last day of each of its activity intervals. Returns one row per
    city and day with active listings: ``on_market``, and how many of those ``entered`` and
    ``departed`` that day.

    Rather than being exploded into daily rows, each interval emits a start and an end event, whose
    running sum gives the inventory.
    """
    records = standardize_cities(
        inputs.feed(spark, data_dir), inputs.aliases(spark, data_dir)
    )
    interval_bounds = F.array("first_seen", "last_seen").cast("array<date>")
    events = (
        _active_intervals(records, "ville")
        .select("ville", F.posexplode(interval_bounds).alias("end", "day"))
        .groupBy("ville", "day")
        .agg(
            F.count_if(F.col("end") == 0).alias("entered"),
            F.count_if(F.col("end") == 1).alias("departed"),
        )
    )
    city_window = Window.partitionBy("ville").orderBy("day")
    forward_fill_end = F.when(
        F.col("staying") > 0, F.date_sub(F.lead("day").over(city_window), 1)
    )
    entered, departed = [
        F.when(F.col("gap") == 0, F.col(name)).otherwise(0)
        for name in ("entered", "departed")
    ]
    inventory = (
        events.withColumn(
            "staying", F.sum(F.col("entered") - F.col("departed")).over(city_window)
        )
        .withColumn("days", F.sequence("day", F.coalesce(forward_fill_end, "day")))
        .select(
            "ville",
            "entered",
            "departed",
            "staying",
            F.posexplode("days").alias("gap", "day"),
        )
        .select(
            "ville",
            "day",
            (F.col("staying") + departed).alias("on_market"),
            entered.alias("entered"),
            departed.alias("departed"),
        )
    )
    return save(inventory, Warehouse(spark, output_dir).path("history", "inventory"))


def time_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of sale and rental listings still active after a given number of days.

    Uses the Kaplan-Meier estimator, treating intervals still open at the end of the feed as
    right-censored; a plain average would understate their duration. Returns one row per transaction
    and duration in ``days``: the number of intervals ``at_risk``, the number that ``ended`` at that
    duration, and the ``still_listed_share``.
    """
    feed = inputs.feed(spark, data_dir)
    has_ended = (
        F.col("last_seen") + rules.MAX_INACTIVITY < feed.agg(F.max(COLLECTED)).scalar()
    )
    days = F.datediff(F.col("last_seen").cast("date"), F.col("first_seen").cast("date"))
    duration_counts = (
        _active_intervals(_sales_and_rentals(feed), "transaction")
        .select("transaction", days.alias("days"), has_ended.alias("has_ended"))
        .groupBy("transaction", "days")
        .agg(F.count("*").alias("spells"), F.count_if("has_ended").alias("ended"))
    )
    transaction_window = Window.partitionBy("transaction")
    survival_rate = F.product(1 - F.col("ended") / F.col("at_risk")).over(
        transaction_window.orderBy("days")
    )
    return (
        duration_counts.withColumn(
            "at_risk", F.sum("spells").over(transaction_window.orderBy(F.desc("days")))
        )
        .withColumn("still_listed_share", survival_rate)
        .select("transaction", "days", "at_risk", "ended", "still_listed_share")
    )
