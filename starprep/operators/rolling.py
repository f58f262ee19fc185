"""Exact medians over a trailing window, without replicating each row into every window.

1. Split each group's values into buckets of roughly equal size.
2. Use rolling counts per bucket to find the bucket containing each window's median, and the
   number of the window's values in lower buckets.
3. Rank only the values in that bucket for that window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starprep.functions.columns import ColumnLike, as_column
from starprep.operators.joins import lookup
from starprep.operators.quantiles import histogram, quantile, with_ranks
from starprep.runtime import materialize

# Must be a power of two. More buckets leave fewer values to rank, but widen the daily counts.
_NUM_VALUE_BUCKETS = 32


def rolling_median(
    df: DataFrame, value_col: str, date_col: str, by: Sequence[str], window_days: int
) -> DataFrame:
    """Compute ``day_rows``, ``period_rows`` and the rolling ``median`` per group and date.

    Only dates with rows are returned. Each window covers that date and the preceding
    ``window_days - 1`` days. ``value_col`` and ``date_col`` must not contain nulls.
    """
    groups_df = materialize(_index_groups(df, value_col, by))
    values_df = df.select(
        *by, F.unix_date(date_col).alias("day"), F.col(value_col).alias("value")
    )
    bucketed_df = _with_value_bucket(lookup(values_df, groups_df, by)).select(
        "group", "day", "slice", "value"
    )
    windows_df = materialize(_find_median_buckets(bucketed_df, window_days))

    window_keys = ["group", "end", "day_rows", "period_rows", "skipped"]
    candidates_df = (
        lookup(
            bucketed_df.withColumn("era", _time_bucket("day", window_days)),
            windows_df,
            ["group", "slice", "era"],
        )
        .select("group", "day", "value", F.inline("periods"))
        .filter((F.col("end") - F.col("day")).between(0, window_days - 1))
    )
    window_ranks = {
        "below": F.col("below") + F.col("skipped"),
        "known": F.col("period_rows"),
    }
    medians_df = (
        with_ranks(histogram(candidates_df, "value", window_keys), ["end", "group"])
        .withColumns(window_ranks)
        .groupBy(*window_keys)
        .agg(quantile(0.5).alias("median"))
    )
    return lookup(
        medians_df, groups_df.drop("cuts"), ["group"], match_nulls=False
    ).select(
        *by,
        F.date_from_unix_date("end").alias(date_col),
        "day_rows",
        "period_rows",
        "median",
    )


def _index_groups(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Assign each group a surrogate key and compute its bucket boundaries (``cuts``).

    The surrogate key is cheaper to sort by than the group keys. The boundaries are approximate,
    which only affects load balancing.
    """
    probabilities = [i / _NUM_VALUE_BUCKETS for i in range(1, _NUM_VALUE_BUCKETS)]
    bounds = F.percentile_approx(
        value_col, probabilities, 10 * _NUM_VALUE_BUCKETS
    ).alias("cuts")
    return (
        df.groupBy(*by).agg(bounds).withColumn("group", F.monotonically_increasing_id())
    )


def _with_value_bucket(df: DataFrame) -> DataFrame:
    """Add the bucket index ``slice``, the number of ``cuts`` below the value, by binary search."""
    df = df.withColumn("slice", F.lit(0))
    step = _NUM_VALUE_BUCKETS // 2
    while step:
        above_pivot = F.col("value") > F.get("cuts", F.col("slice") + (step - 1))
        df = df.withColumn(
            "slice", F.col("slice") + F.when(above_pivot, step).otherwise(0)
        )
        step //= 2
    return df


def _time_bucket(day: ColumnLike, window_days: int) -> Column:
    """Map a day to a time bucket of ``window_days`` days. A window overlaps at most two buckets."""
    return F.floor(as_column(day) / window_days)


def _find_median_buckets(bucketed_df: DataFrame, window_days: int) -> DataFrame:
    """Index windows by group, the value buckets holding their median, and overlapping time buckets.

    Each group is reduced to one row per day, so the number of days bounds the size of the window
    partitions and the collected lists.
    """
    count_cols = [f"through_{i}" for i in range(_NUM_VALUE_BUCKETS)]
    counts_df = bucketed_df.groupBy("group", "day", "slice").count()
    daily_df = counts_df.groupBy("group", "day").agg(
        *[
            F.expr(f"sum(if(slice <= {i}, count, 0)) AS {name}")
            for i, name in enumerate(count_cols)
        ]
    )
    window_sql = "PARTITION BY group ORDER BY day RANGE BETWEEN UNBOUNDED PRECEDING AND"
    rolling_counts = [
        F.expr(
            f"sum({name}) OVER ({window_sql} CURRENT ROW)"
            f" - zeroifnull(sum({name}) OVER ({window_sql} {window_days} PRECEDING))"
        )
        for name in count_cols
    ]
    windows_df = daily_df.select(
        "group",
        F.col("day").alias("end"),
        F.col(count_cols[-1]).alias("day_rows"),
        F.array(*rolling_counts).alias("through"),
    ).withColumn("period_rows", F.element_at("through", -1))

    def bucket_at_rank(rank: Column) -> Column:
        return F.size(F.filter("through", lambda count: count <= rank))

    row_count = F.col("period_rows")
    median_buckets = F.array(
        bucket_at_rank(F.shiftright(row_count - 1, 1)),
        bucket_at_rank(F.shiftright(row_count, 1)),
    )
    time_buckets = F.sequence(
        _time_bucket(F.col("end") - (window_days - 1), window_days),
        _time_bucket("end", window_days),
    )
    return (
        windows_df.withColumn("middle", median_buckets)
        .withColumn("skipped", F.zeroifnull(F.get("through", F.col("middle")[0] - 1)))
        .withColumn("slice", F.explode(F.array_distinct("middle")))
        .withColumn("era", F.explode(time_buckets))
        .groupBy("group", "slice", "era")
        .agg(
            F.collect_list(F.struct("end", "day_rows", "period_rows", "skipped")).alias(
                "periods"
            )
        )
    )
