"""Exact quantiles for groups of any size.

Spark's ``percentile`` and ``median`` hold all distinct values of a group in one task's memory.
This module first aggregates rows into a histogram, partitioned by group and value. Cumulative
counts turn it into a *ranked histogram*, from which any quantile is a simple aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starprep.functions.columns import ColumnLike, as_column
from starprep.operators.ordering import RunningAggregate, with_running_aggregates
from starprep.runtime import materialize_with_count


def histogram(df: DataFrame, column: ColumnLike, by: Sequence[str] = ()) -> DataFrame:
    """Count ``rows`` per group and distinct ``value`` of ``column``, including nulls."""
    return df.groupBy(*by, as_column(column).alias("value")).agg(
        F.count("*").alias("rows")
    )


def with_cumulative(
    histogram_df: DataFrame,
    aggregates: Mapping[str, RunningAggregate],
    by: Sequence[str],
    row_count: int | None = None,
) -> DataFrame:
    """Add running aggregates to each group of a histogram, ordered by value.

    The histogram is materialized first. If it is already materialized, pass an upper bound on its
    size as ``row_count`` to skip that step.
    """
    if row_count is None:
        histogram_df, row_count = materialize_with_count(histogram_df)
    return with_running_aggregates(histogram_df, aggregates, ["value"], by, row_count)


def with_ranks(
    histogram_df: DataFrame,
    by: Sequence[str] = (),
    row_count: int | None = None,
    **extra_aggs: RunningAggregate,
) -> DataFrame:
    """Add per-group counts of smaller values (``below``) and of all non-null values (``known``).

    Any ``extra_aggs`` are computed in the same pass over the histogram.
    """
    weight = F.when(F.col("value").isNotNull(), F.col("rows")).otherwise(0)
    aggregates = {
        "below": RunningAggregate("sum", weight),
        "known": RunningAggregate("sum", weight, "all"),
        **extra_aggs,
    }
    return with_cumulative(histogram_df, aggregates, by, row_count).withColumn(
        "below", F.col("below") - weight
    )


def ranked_values(
    df: DataFrame, column: ColumnLike, by: Sequence[str] = ()
) -> DataFrame:
    """Build a ranked histogram of ``column``. Group it by ``by`` to use the aggregates below."""
    return with_ranks(histogram(df, column, by), by)


def value_at_rank(rank: Column) -> Column:
    """Aggregate a ranked histogram to the value at a zero-based rank."""
    return F.max(F.when(F.col("below") <= rank, F.col("value")))


def quantile(probability: float) -> Column:
    """Aggregate a ranked histogram to an exact, linearly interpolated quantile."""
    if not 0 <= probability <= 1:
        raise ValueError(f"probability {probability} is not between 0 and 1")
    # Integer arithmetic keeps the rank exact regardless of the row count.
    fraction = Fraction(probability).limit_denominator(1_000_000)
    scaled_rank = (F.col("known") - 1) * fraction.numerator
    rank = F.call_function("div", scaled_rank, F.lit(fraction.denominator))
    lower = value_at_rank(rank).cast("double")
    upper = value_at_rank(rank + 1).cast("double")
    return lower + (upper - lower) * (
        F.max(scaled_rank % fraction.denominator) / fraction.denominator
    )


def rounded_median() -> Column:
    """Aggregate a ranked histogram of integers to its median, rounded half to even."""
    lower = value_at_rank(F.shiftright(F.col("known") - 1, 1)).cast("decimal(20, 0)")
    upper = value_at_rank(F.shiftright("known", 1)).cast("decimal(20, 0)")
    return F.bround((lower + upper) / 2).cast("long")


def mean() -> Column:
    """Aggregate a ranked histogram to the frequency-weighted mean of its non-null values."""
    value = F.col("value").cast("double")
    frequency = F.col("rows")
    return F.sum(value * frequency) / F.sum(F.when(value.isNotNull(), frequency))


def exact_quantiles(
    df: DataFrame,
    column: ColumnLike,
    by: Sequence[str],
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return each group's row count (``rows``), non-null count (``known``) and named quantiles."""
    return (
        ranked_values(df, column, by)
        .groupBy(*by)
        .agg(
            F.sum("rows").alias("rows"),
            F.max("known").alias("known"),
            *[
                quantile(probability).alias(name)
                for name, probability in probabilities.items()
            ],
        )
    )


def exact_median(df: DataFrame, column: ColumnLike, by: Sequence[str]) -> DataFrame:
    """Return each group's row count (``rows``), non-null count (``known``) and ``median``."""
    return exact_quantiles(df, column, by, {"median": 0.5})
