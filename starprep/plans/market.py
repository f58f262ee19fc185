"""Dashboard metrics: supply, prices, trends, rankings and yields.

Facts are aggregated first. Plain window functions run only over the aggregated rows, whose count is
bounded by dimension cardinality and the date range. All medians are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starprep.functions.columns import all_not_null
from starprep.functions.derived import month_start
from starprep.listings import inputs, rules
from starprep.listings.schema import (
    DATE,
    DIM_BIEN,
    DIM_DATE,
    DIM_LOCATION,
    DIM_TRANSACTION,
    ID,
)
from starprep.operators import quantiles
from starprep.operators.joins import lookup
from starprep.operators.neighbours import with_nearest
from starprep.operators.profile import with_share
from starprep.operators.rolling import rolling_median
from starprep.runtime import materialize

MARKET_KEYS = ("ville", "transaction")
PEER_GROUP_KEYS = ("ville", "quartier", "type_bien", "transaction")


def market_overview_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of summary metrics by city, property type and transaction.

    Returns one row per group, with its ``listings`` count, total price, and mean price, area and
    unit price. ``level`` is the grouping ID, a bitmask of the rolled-up columns (city = 4,
    type = 2, transaction = 1) that distinguishes a subtotal from a group with a null attribute.
    """
    cube_cols = ("ville", "type_bien", "transaction")
    measures = ("prix", "surface", "prix_m2")
    pre_aggregated = (
        inputs.read_facts(spark, data_dir, DIM_LOCATION, DIM_BIEN, DIM_TRANSACTION)
        .groupBy(*cube_cols)
        .agg(
            F.count("*").alias("listings"),
            *[F.sum(name).alias(f"{name}_sum") for name in measures],
            *[F.count(name).alias(f"{name}_count") for name in measures],
        )
    )
    means = [
        F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(f"{name}_mean")
        for name in measures
    ]
    totals = [F.sum(name).alias(name) for name in ("listings", "prix_sum")]
    cube = pre_aggregated.cube(*cube_cols).agg(
        *totals, *means, F.grouping_id().cast("int").alias("level")
    )
    return cube.select("level", *cube.columns[:-1])


def monthly_market_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly supply, median unit price and its month-over-month and year-over-year ratios.

    Returns one row per city, transaction and month, including intervening empty months, with its
    ``listings``, ``median_prix_m2``, ``month_ratio`` and ``year_ratio``.
    """
    facts = inputs.read_facts(spark, data_dir, DIM_DATE, DIM_LOCATION, DIM_TRANSACTION)
    facts = facts.filter(all_not_null(DATE, *MARKET_KEYS)).withColumn(
        "month", month_start(DATE)
    )
    month_window = Window.partitionBy(*MARKET_KEYS).orderBy("month")
    gap_end = F.coalesce(F.add_months(F.lead("month").over(month_window), -1), "month")
    is_observed = F.col("gap") == 0
    gap_filled = (
        quantiles.exact_median(facts, "prix_m2", [*MARKET_KEYS, "month"])
        .withColumn("months", F.sequence("month", gap_end, F.expr("INTERVAL 1 MONTH")))
        .select(
            *MARKET_KEYS, "rows", "median", F.posexplode("months").alias("gap", "month")
        )
        .select(
            *MARKET_KEYS,
            "month",
            F.when(is_observed, F.col("rows")).otherwise(0).alias("listings"),
            F.when(is_observed, F.col("median")).alias("median_prix_m2"),
        )
    )
    return gap_filled.withColumns(
        {
            name: F.try_divide(
                "median_prix_m2", F.lag("median_prix_m2", lag_months).over(month_window)
            )
            for name, lag_months in (("month_ratio", 1), ("year_ratio", 12))
        }
    )


def district_price_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each city's districts by median unit price and compare them with the city median.

    Returns one row per city, type, transaction and district, with its ``listings``, median,
    ``city_ratio`` and ``price_rank``. Rank 1 is the most expensive, and ties share a rank.
    """
    city_keys = ["ville", "type_bien", "transaction"]
    facts = inputs.read_facts(spark, data_dir, DIM_LOCATION, DIM_BIEN, DIM_TRANSACTION)
    # Emit each fact twice: once for its district and once with a null district for the city rollup.
    exploded = facts.filter(all_not_null("prix_m2", *PEER_GROUP_KEYS)).withColumn(
        "quartier", F.explode(F.array("quartier", F.lit(None)))
    )
    city_window = Window.partitionBy(*city_keys)
    is_city_rollup = F.col("quartier").isNull()
    return (
        quantiles.exact_median(exploded, "prix_m2", [*city_keys, "quartier"])
        .withColumn(
            "city_median",
            F.max(F.when(is_city_rollup, F.col("median"))).over(city_window),
        )
        .filter(~is_city_rollup)
        .select(
            *city_keys,
            "quartier",
            F.col("rows").alias("listings"),
            F.col("median").alias("median_prix_m2"),
            F.try_divide("median", "city_median").alias("city_ratio"),
            F.rank().over(city_window.orderBy(F.desc("median"))).alias("price_rank"),
        )
    )


def band_mix_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate size bands against price bands for each city and transaction.

    Returns one row per city, transaction and size band, with a count for each price band, their sum
    as ``listings``, and its ``share`` of the city's listings for that transaction.
    """
    band_counts = {
        label.lower().replace(" ", "_"): F.count_if(F.col("categorie_prix") == label)
        for label in rules.PRICE_LABELS
    }
    crosstab = (
        inputs.read_facts(spark, data_dir, DIM_LOCATION, DIM_BIEN, DIM_TRANSACTION)
        .groupBy(*MARKET_KEYS, "categorie_surface")
        .agg(
            *[count.alias(name) for name, count in band_counts.items()],
            (F.count("*") - sum(band_counts.values())).alias("unbanded"),
            F.count("*").alias("listings"),
        )
    )
    return with_share(crosstab, "listings", MARKET_KEYS)


def price_by_building_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate supply and unit price by property type, transaction and 10-year age bucket.

    Returns one row per type, transaction and ``age_from``, with its ``listings`` and their mean and
    median unit price. Buildings under construction have a negative age.
    """
    group_keys = ["type_bien", "transaction", "age_from"]
    facts = inputs.read_facts(spark, data_dir, DIM_BIEN, DIM_TRANSACTION)
    facts = facts.withColumn("age_from", F.floor(F.col("age_bien") / 10) * 10)
    return (
        quantiles.ranked_values(facts, "prix_m2", group_keys)
        .groupBy(*group_keys)
        .agg(
            F.sum("rows").alias("listings"),
            quantiles.mean().alias("mean_prix_m2"),
            quantiles.quantile(0.5).alias("median_prix_m2"),
        )
    )


def rental_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the gross annual rental yield for each district and property type.

    Returns one row per city, district and type that has both sales and rentals, with the listing
    count and median price per square metre of each. ``yield_percent`` is the annualized median rent
    as a percentage of the median sale price.
    """
    group_keys = ["ville", "quartier", "type_bien"]
    facts = inputs.read_facts(
        spark, data_dir, DIM_LOCATION, DIM_BIEN, DIM_TRANSACTION
    ).filter(
        all_not_null(*group_keys)
        & (F.col("prix") > 0)
        & (F.col("surface") > 0)
        & F.col("transaction").isin(rules.SALE, rules.RENTAL)
    )
    pivot_exprs = [
        F.max(F.when(F.col("transaction") == label, F.col(metric))).alias(
            f"{prefix}_{suffix}"
        )
        for metric, suffix in (("rows", "listings"), ("median", "m2"))
        for prefix, label in (("sale", rules.SALE), ("rent", rules.RENTAL))
    ]
    return (
        quantiles.exact_median(facts, F.try_divide("prix", "surface"), PEER_GROUP_KEYS)
        .groupBy(*group_keys)
        .agg(*pivot_exprs)
        .filter(all_not_null("sale_listings", "rent_listings"))
        .withColumn(
            "yield_percent", F.try_divide(12 * 100 * F.col("rent_m2"), "sale_m2")
        )
    )


def price_position_in_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each listing's unit price with peers of the same district, type and transaction.

    Returns one row per fact with non-null peer group keys and a positive unit price: the group size
    (``peers``), the ratio to the group median (``median_ratio``) and the fraction of the group with
    a lower unit price (``cheaper_share``).
    """
    facts = (
        inputs.read_facts(spark, data_dir, DIM_LOCATION, DIM_BIEN, DIM_TRANSACTION)
        .filter(all_not_null(*PEER_GROUP_KEYS) & (F.col("prix_m2") > 0))
        .select(ID, *PEER_GROUP_KEYS, F.col("prix_m2").alias("value"))
    )
    ranked = materialize(quantiles.ranked_values(facts, "value", PEER_GROUP_KEYS))
    medians = materialize(
        ranked.groupBy(*PEER_GROUP_KEYS).agg(quantiles.quantile(0.5).alias("median"))
    )
    with_medians = lookup(facts, medians, PEER_GROUP_KEYS, match_nulls=False)
    return lookup(
        with_medians, ranked, [*PEER_GROUP_KEYS, "value"], match_nulls=False
    ).select(
        ID,
        F.col("value").alias("prix_m2"),
        F.col("known").alias("peers"),
        (F.col("value") / F.col("median")).alias("median_ratio"),
        (F.col("below") / F.col("known")).alias("cheaper_share"),
    )


def rolling_median_price(
    spark: SparkSession, data_dir: str, days: int = 90
) -> DataFrame:
    """Compute each city's rolling median unit price over a trailing window of ``days`` days.

    Returns one row per city, transaction and day with facts: ``day_listings``, ``period_listings``
    and ``median_prix_m2``. The median is exact over all listings in the window, not an average of
    daily values.
    """
    facts = inputs.read_facts(spark, data_dir, DIM_DATE, DIM_LOCATION, DIM_TRANSACTION)
    facts = facts.filter(all_not_null("prix_m2", DATE, *MARKET_KEYS))
    return rolling_median(facts, "prix_m2", DATE, MARKET_KEYS, days).withColumnsRenamed(
        {
            "day_rows": "day_listings",
            "period_rows": "period_listings",
            "median": "median_prix_m2",
        }
    )


def mix_adjusted_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a quarterly price index per city that holds the mix of districts and types fixed.

    A simple average rises when more villas are listed, so this Laspeyres index weights each stratum
    (district and type) by its listing count in the first quarter. Returns one row per city,
    transaction and quarter, with its ``price_index`` (base 100) and the number of strata shared
    with the base quarter (``cells``).
    """
    strata = (
        inputs.read_facts(spark, data_dir)
        .filter(all_not_null(DATE, *PEER_GROUP_KEYS) & (F.col("prix_m2") > 0))
        .groupBy(*PEER_GROUP_KEYS, F.trunc(DATE, "quarter").alias("quarter_start"))
        .agg(F.count("*").alias("listings"), F.avg("prix_m2").alias("price"))
    )
    is_base = F.col("quarter_start") == F.min("quarter_start").over(
        Window.partitionBy(*MARKET_KEYS)
    )
    base_stats = F.max(F.when(F.col("is_base"), F.struct("listings", "price")))
    weight = F.col("base.listings")
    index = 100 * F.try_divide(
        F.sum(weight * F.col("price")), F.sum(weight * F.col("base.price"))
    )
    return (
        strata.withColumn("is_base", is_base)
        .withColumn("base", base_stats.over(Window.partitionBy(*PEER_GROUP_KEYS)))
        .groupBy(*MARKET_KEYS, "quarter_start")
        .agg(F.count("base").alias("cells"), index.alias("price_index"))
    )


def comparable_listings(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Estimate each listing's price from its ``count`` nearest peer group neighbours by area.

    Returns one row per clean listing with a location and a positive price and area: the number of
    ``comparables``, the ``nearest_id``, and ``estimated_prix``, its area times their median unit
    price. The listing's own price is excluded from the estimate.
    """
    listings = (
        inputs.clean(spark, data_dir)
        .filter(
            all_not_null("ville", "quartier")
            & (F.col("prix") > 0)
            & (F.col("surface") > 0)
        )
        .select(
            ID,
            *PEER_GROUP_KEYS,
            "surface",
            F.try_divide("prix", "surface").alias("unit_price"),
        )
    )
    n_neighbours = F.size("nearest")
    prices = F.sort_array("nearest.payload")
    median = (
        F.get(prices, F.shiftright(n_neighbours - 1, 1))
        + F.get(prices, F.shiftright(n_neighbours, 1))
    ) / 2
    return with_nearest(
        listings, ID, "surface", "unit_price", PEER_GROUP_KEYS, count
    ).select(
        ID,
        n_neighbours.alias("comparables"),
        F.get("nearest", 0)["key"].alias("nearest_id"),
        (F.col("surface") * median).alias("estimated_prix"),
    )
