"""Streaming metrics for the feed: daily counts, weekly quality, prices and time on the market.

Records can arrive months late and must still be counted, so no watermark is used. Each batch is
reduced to a partial aggregate, and partial aggregates can be merged in any order.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starprep.functions.columns import all_not_null
from starprep.functions.parsing import parse_date, parse_number
from starprep.listings import inputs, rules
from starprep.listings.schema import COLLECTED, DATE, ID, ORDER
from starprep.operators.spells import observations_to_intervals, unite_spells
from starprep.plans.cleaning import standardize_cities
from starprep.plans.lifecycle import priced_observations
from starprep.runtime import run_in_parallel, materialize
from starprep.sources.versioned import MergeFunction, latest_by
from starprep.streaming.runner import Pace, StreamingJob

WINDOW_DAYS = 7


def _sum_by(keys: list[str], count_cols: list[str]) -> MergeFunction:
    return lambda rows: rows.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )


def stream_daily_city_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Compute record counts and exact distinct listing counts per city and collection date.

    A state table tracks the listings already counted for each day and city. Returns one row
    per ``collected_day`` and standardized city, with its ``records`` and ``listings`` counts.
    """
    job = StreamingJob(spark, "daily_counts", output_dir, pace)
    aliases = inputs.aliases(spark, data_dir)
    day_col = "collected_day"
    keys = ["collected_day", "ville"]
    records = job.read_feed(data_dir).filter(all_not_null(COLLECTED))
    records = records.select(F.col(COLLECTED).cast("date").alias(day_col), "ville", ID)
    zero_counts = dict.fromkeys(("records", "listings"), F.lit(0).cast("long"))
    sum_counts = _sum_by(keys, list(zero_counts))
    counts = job.table(
        "counts", records.select(*keys).withColumns(zero_counts).schema, sum_counts
    )
    seen_listings = job.table(
        "counted_listings", records.schema, lambda rows: rows.orderBy(day_col, ID)
    )

    def update_counts(batch: DataFrame, batch_id: int) -> None:
        batch_counts = standardize_cities(batch, aliases).groupBy(*keys, ID).count()
        # Filter on literal dates so that predicate pushdown skips the files for other days.
        days = [
            row[0]
            for row in batch.select(F.col(day_col).cast("string")).distinct().collect()
        ]
        day_filter = F.col(day_col).isin([F.lit(day).cast("date") for day in days])
        seen_keys = seen_listings.read(before=batch_id).filter(day_filter)
        seen_keys = seen_keys.select(F.struct(*keys, ID).alias("counted"))
        increments = materialize(
            batch_counts.join(
                seen_keys, F.struct(*keys, ID) == F.col("counted"), "left"
            ).select(
                *keys,
                ID,
                F.col("count").alias("records"),
                (all_not_null(ID) & ~all_not_null("counted"))
                .cast("long")
                .alias("listings"),
            )
        )
        run_in_parallel(
            spark,
            lambda: seen_listings.add(
                increments.filter(F.col("listings") == 1), batch_id
            ),
            lambda: counts.add(sum_counts(increments), batch_id),
        )

    job.run(records, update_counts)
    return counts.read()


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Count null and invalid values over a 7-day sliding window to detect source problems early.

    Records are pre-aggregated by day, so only daily counts are exploded into seven windows.
    Returns one row per ``window_start``, with counts of ``records``, null IDs, districts and
    types, and unparseable dates and prices.
    """
    job = StreamingJob(spark, "quality", output_dir, pace)
    metric_conditions = {
        "records": F.lit(True),
        "null_ids": F.col(ID).isNull(),
        "null_districts": F.col("quartier").isNull(),
        "null_types": F.col("type_bien").isNull(),
        "bad_dates": parse_date(DATE).isNull(),
        "bad_prices": parse_number("prix").isNull(),
    }
    daily_counts = (
        job.read_feed(data_dir)
        .filter(all_not_null(COLLECTED))
        .groupBy(F.col(COLLECTED).cast("date").alias("day"))
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in metric_conditions.items()
            ]
        )
    )

    def aggregate_windows(daily_df: DataFrame) -> DataFrame:
        window_starts = F.explode(F.sequence(F.date_sub("day", WINDOW_DAYS - 1), "day"))
        return _sum_by(["window_start"], list(metric_conditions))(
            daily_df.withColumn("window_start", window_starts)
        )

    windows = job.table("windows", aggregate_windows(daily_counts).schema)
    job.run(
        daily_counts,
        lambda batch, _: windows.replace(aggregate_windows(batch)),
        output_mode="complete",
    )
    return windows.read()


def stream_price_tracker(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Track each listing's first, current, minimum and maximum price, ordered by collection time.

    Spark's state store holds one small row per listing, and each batch writes only updated rows.
    Returns one row per listing, with the four prices, a ``records`` count and a ``reduced``
    flag.
    """
    job = StreamingJob(spark, "prices", output_dir, pace)
    event_order = F.struct(COLLECTED, ORDER)
    price_stats = (
        priced_observations(job.read_feed(data_dir))
        .groupBy(ID)
        .agg(
            F.min_by("prix", event_order).alias("first_prix"),
            F.max_by("prix", event_order).alias("current_prix"),
            F.min("prix").alias("min_prix"),
            F.max("prix").alias("max_prix"),
            F.count("*").alias("records"),
        )
        .withColumn("reduced", F.col("current_prix") < F.col("first_prix"))
    )
    prices = job.table("prices", price_stats.schema, latest_by([ID]))

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        if not prices.add(batch, batch_id):
            # Spark commits a batch's state only after its rows are consumed, even on a replay.
            batch.write.format("noop").mode("overwrite").save()

    job.run(price_stats, upsert_batch, output_mode="update")
    return prices.read()


def stream_listing_spells(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Sessionize each listing's observations into intervals, splitting on gaps over 14 days.

    If a late record bridges two intervals, the merged interval replaces both.
    Returns one row per interval, with ``first_seen``, ``last_seen`` and a ``records`` count.
    """
    job = StreamingJob(spark, "spells", output_dir, pace)
    records = job.read_feed(data_dir).filter(all_not_null(ID, COLLECTED))
    intervals = observations_to_intervals(records, [ID], COLLECTED)
    merge_intervals = partial(unite_spells, keys=[ID], silence=rules.MAX_INACTIVITY)
    table = job.table("spells", intervals.schema, merge_intervals)
    job.run(
        intervals, lambda batch, batch_id: table.add(merge_intervals(batch), batch_id)
    )
    return table.read()
