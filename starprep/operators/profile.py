"""Data profiling: completeness, value domains, frequencies and distributions."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starprep.functions.columns import concat_matching_names, all_not_null
from starprep.operators.ordering import RunningAggregate, with_row_number
from starprep.operators.quantiles import histogram, quantile, ranked_values, with_ranks
from starprep.operators.rows import unpivot_columns


def profile_columns(df: DataFrame) -> DataFrame:
    """Report each column's type, row count, non-null count and null percentage in a single scan."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(dtype).alias("data_type"),
            F.count("*").alias("total_rows"),
            F.count(name).alias("non_null"),
        )
        for name, dtype in df.dtypes
    ]
    null_count = F.col("total_rows") - F.col("non_null")
    return (
        df.agg(F.array(*column_stats).alias("columns"))
        .select(F.inline("columns"))
        .withColumn("missing_percent", F.try_divide(100.0 * null_count, "total_rows"))
    )


def category_domain(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """List each column's distinct non-null values with their row count and sorted ``position``."""
    values_df = unpivot_columns(df, columns).filter(all_not_null("value"))
    counts_df = values_df.groupBy("column_name", "value").agg(
        F.count("*").alias("rows")
    )
    return with_row_number(counts_df, ["value"], ["column_name"])


def distinct_values(df: DataFrame, columns: Sequence[str], order_by: str) -> DataFrame:
    """List each column's distinct values, including null, numbered by ``first_<order_by>``."""
    first_seen_col = f"first_{order_by}"
    values_df = unpivot_columns(df, columns, [order_by])
    first_seen_df = values_df.groupBy("column_name", "value").agg(
        F.min(order_by).alias(first_seen_col)
    )
    return with_row_number(first_seen_df, [first_seen_col], ["column_name"])


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count ``rows`` per non-null value, with a ``position`` by ascending count, then value."""
    counts_df = (
        df.filter(all_not_null(column)).groupBy(column).agg(F.count("*").alias("rows"))
    )
    return with_row_number(counts_df, ["rows", column])


def group_describe(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Compute ``count``, ``mean``, sample ``std``, ``min``, exact quartiles and ``max`` per group.

    Rows with a null group key are excluded.
    """
    histogram_df = histogram(df.filter(all_not_null(*by)), column, by)
    total = RunningAggregate(
        "sum", F.col("value").cast("double") * F.col("rows"), "all"
    )
    # Sum squared deviations from the mean, not raw squares, to avoid catastrophic cancellation.
    sum_of_squares = F.sum(F.pow(F.col("value") - F.col("mean"), 2) * F.col("rows"))
    return (
        with_ranks(histogram_df, by, total=total)
        .withColumn("mean", F.try_divide("total", "known"))
        .groupBy(*by)
        .agg(
            F.max("known").alias("count"),
            F.max("mean").alias("mean"),
            F.sqrt(F.try_divide(sum_of_squares, F.max("known") - 1)).alias("std"),
            F.min("value").alias("min"),
            quantile(0.25).alias("q1"),
            quantile(0.5).alias("median"),
            quantile(0.75).alias("q3"),
            F.max("value").alias("max"),
        )
    )


def group_quantiles(
    df: DataFrame, column: str, by: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Return one row per group and ``probability`` with the exact quantile, excluding null keys."""
    quantile_structs = [
        F.struct(F.lit(float(p)).alias("probability"), quantile(p).alias(column))
        for p in probabilities
    ]
    return (
        ranked_values(df.filter(all_not_null(*by)), column, by)
        .groupBy(*by)
        .agg(F.array(*quantile_structs).alias("points"))
        .select(*by, F.inline("points"))
    )


def with_share(counts_df: DataFrame, count_col: str, by: Sequence[str]) -> DataFrame:
    """Add each row's ``share`` of its group total. Use on summaries with few rows per group."""
    return counts_df.withColumn(
        "share", F.col(count_col) / F.sum(count_col).over(Window.partitionBy(*by))
    )


def missing_patterns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Report the row count and ``share`` of each combination of null columns per group."""
    pattern = concat_matching_names({name: F.col(name).isNull() for name in columns})
    counts_df = df.groupBy(*by, pattern.alias("missing_fields")).agg(
        F.count("*").alias("rows")
    )
    return with_share(counts_df, "rows", by)


def group_mode(
    df: DataFrame, column: str, by: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return each group's non-null mode, its frequency (``rows``) and non-null count (``known``).

    Ties resolve to the smallest value. ``weight`` names an optional column of frequency weights.
    """
    frequency = F.sum(weight) if weight else F.count("*")
    counts_df = (
        df.filter(all_not_null(column))
        .groupBy(*by, column)
        .agg(frequency.alias("rows"))
    )
    return counts_df.groupBy(*by).agg(
        F.min_by(column, F.struct(-F.col("rows"), column)).alias(column),
        F.max("rows").alias("rows"),
        F.sum("rows").alias("known"),
    )


def functional_dependencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Measure how well ``given`` determines ``guessed`` for each ordered pair of string columns.

    Among rows where both are non-null, ``agreement`` is the fraction whose dependent value is the
    mode for its determinant value; 1 indicates a functional dependency. ``baseline`` is the
    fraction whose dependent value is the overall mode.
    """
    pairs = [
        F.struct(
            F.lit(determinant).alias("given"),
            F.lit(dependent).alias("guessed"),
            F.col(determinant).alias("key"),
            F.col(dependent).alias("value"),
        )
        for determinant, dependent in permutations(columns, 2)
    ]
    # Count each combination twice: under its own key, and under a null key for the baseline.
    pair_counts_df = (
        df.groupBy(*columns)
        .count()
        .select("count", F.inline(F.array(*pairs)))
        .filter(all_not_null("key", "value"))
        .withColumn("key", F.explode(F.array("key", F.lit(None))))
    )
    compared_count = F.max("known")
    has_key = all_not_null("key")
    return (
        group_mode(pair_counts_df, "value", ["given", "guessed", "key"], weight="count")
        .groupBy("given", "guessed")
        .agg(
            compared_count.alias("compared"),
            (F.sum(F.when(has_key, F.col("rows"))) / compared_count).alias("agreement"),
            (F.sum(F.when(~has_key, F.col("rows"))) / compared_count).alias("baseline"),
        )
    )


def value_formats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """List each string column's formats with ``rows``, ``distinct_values`` and an ``example``.

    A ``format`` masks each digit as ``9`` and each run of letters as ``a``.
    """
    counts_df = unpivot_columns(df, columns).groupBy("column_name", "value").count()
    mask = F.regexp_replace(
        F.regexp_replace("value", r"[\p{L}\p{M}]+", "a"), "[0-9]", "9"
    )
    return (
        counts_df.filter(all_not_null("value"))
        .groupBy("column_name", mask.alias("format"))
        .agg(
            F.sum("count").alias("rows"),
            F.count("*").alias("distinct_values"),
            F.min("value").alias("example"),
        )
    )
