"""Approximate statistics from fixed-size sketches, built in one scan with minimal shuffling."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starprep.functions.columns import ColumnLike, all_not_null
from starprep.operators.outliers import BOUNDS, IQR_MULTIPLIER, fences, outside_fences
from starprep.operators.rows import unpivot_columns
from starprep.runtime import materialize

# Maximum rank error of a quantile, as a fraction of the value count.
_RANK_ERROR = 0.0002
# 2^14 registers give a standard error of about 0.8% in 8 KB.
_REGISTER_BITS = 14
# Tracking this many items keeps the frequency error below 0.05% of the value count.
_MAX_TRACKED_ITEMS = 4096
# A mergeable KLL quantile sketch of this size stays within _RANK_ERROR.
_KLL_SIZE = 16_384
# Per-task sketches are first merged into this many groups, so no single task merges them all.
_NUM_MERGE_GROUPS = 512


def distinct_sketch(column: ColumnLike) -> Column:
    """Aggregate the non-null values into a mergeable HyperLogLog sketch.

    Values are hashed first because Spark's sketch would skip empty strings.
    """
    return F.hll_sketch_agg(
        F.when(all_not_null(column), F.xxhash64(column)), _REGISTER_BITS
    )


def approx_quantiles(
    df: DataFrame, column: str, by: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate each ``percentile`` per group with values; ``known`` is the non-null count."""
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx(column, fractions, round(1 / _RANK_ERROR))
    return (
        df.filter(all_not_null(column))
        .groupBy(*by)
        .agg(F.count("*").alias("known"), estimates.alias(column))
        .withColumn("percentile", F.lit(list(percentiles)))
        .select(*by, "known", F.inline(F.arrays_zip("percentile", column)))
    )


def approx_outlier_report(
    df: DataFrame, columns: Sequence[str], k: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return each column's non-null count, approximate quartiles and fences, and exact outlier count."""

    def build_sketch(name: str) -> Column:
        return F.kll_sketch_agg_double(F.col(name).cast("double"), _KLL_SIZE)

    def summarize(non_null_count: Column, sketches: Column) -> list[Column]:
        merged = F.kll_merge_agg_double(sketches, _KLL_SIZE)
        quartiles = F.when(
            non_null_count > 0,
            F.kll_sketch_get_quantile_double(merged, F.lit([0.25, 0.75])),
        )
        return [
            non_null_count.alias("known"),
            quartiles[0].alias("q1"),
            quartiles[1].alias("q3"),
        ]

    # Estimates vary between runs. Materialize so outliers are counted against the returned fences.
    bounds = materialize(
        _sketch_columns(df, columns, build_sketch, summarize).withColumns(fences(k))
    )
    broadcast_bounds = F.broadcast(bounds)
    outlier_counts = (
        unpivot_columns(df, columns)
        .join(broadcast_bounds, "column_name")
        .groupBy("column_name")
        .agg(F.count_if(outside_fences("value")).alias("outliers"))
    )
    report = bounds.join(outlier_counts, "column_name", "left").fillna({"outliers": 0})
    return report.select("column_name", "known", *BOUNDS, "outliers")


def approx_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``non_null`` count and ``distinct_estimate`` for each column."""

    def summarize(non_null_count: Column, sketches: Column) -> list[Column]:
        estimate = F.hll_sketch_estimate(F.hll_union_agg(sketches))
        return [non_null_count.alias("non_null"), estimate.alias("distinct_estimate")]

    return _sketch_columns(df, columns, distinct_sketch, summarize)


def approx_frequent(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return each ``value`` estimated to reach ``min_share`` of its column's ``non_null`` count."""
    if min_share < 4 / _MAX_TRACKED_ITEMS:
        raise ValueError(
            f"a share of {min_share} is too small to tell from the sketch's error"
        )
    # Upper bound on how many values can reach min_share, allowing for the sketch ranking null too.
    max_items = int(1 / min_share) + 2

    def build_sketch(name: str) -> Column:
        return F.call_function(
            "approx_top_k_accumulate", F.col(name), F.lit(_MAX_TRACKED_ITEMS)
        )

    def summarize(non_null_count: Column, sketches: Column) -> list[Column]:
        merged = F.call_function(
            "approx_top_k_combine", sketches, F.lit(_MAX_TRACKED_ITEMS)
        )
        top_items = F.call_function(
            "approx_top_k_estimate", merged, F.lit(2 * max_items)
        )
        return [non_null_count.alias("non_null"), top_items.alias("top")]

    return (
        _sketch_columns(df, columns, build_sketch, summarize)
        .select("column_name", "non_null", F.inline("top").alias("value", "estimate"))
        .filter(
            all_not_null("value") & (F.col("estimate") >= min_share * F.col("non_null"))
        )
        .select("column_name", "value", "non_null", "estimate")
    )


def _sketch_columns(
    df: DataFrame,
    columns: Sequence[str],
    build_sketch: Callable[[str], Column],
    summarize: Callable[[Column, Column], list[Column]],
) -> DataFrame:
    """Sketch all columns in one scan and return one row per column.

    ``summarize`` receives a column's non-null count and the partial sketches to merge.
    """
    # An all-null row leaves the counts unchanged but ensures that empty input yields a sketch.
    null_row = df.sparkSession.range(1, numPartitions=1).select(
        *[F.lit(None) for _ in columns]
    )
    aggs = [
        F.struct(F.count(c).alias("known"), build_sketch(c).alias("state")).alias(c)
        for c in columns
    ]
    partials = (
        df.select(*columns)
        .union(null_row)
        .groupBy(F.spark_partition_id() % _NUM_MERGE_GROUPS)
        .agg(*aggs)
    )
    summaries = [
        F.struct(
            F.lit(c).alias("column_name"),
            *summarize(F.sum(f"{c}.known"), F.col(f"{c}.state")),
        )
        for c in columns
    ]
    return partials.agg(F.array(*summaries).alias("columns")).select(
        F.inline("columns")
    )
