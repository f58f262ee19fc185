"""Detect, count and replace outliers using interquartile range (IQR) fences and fixed limits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starprep.functions.columns import ColumnLike, as_column
from starprep.operators.impute import MedianFill, fit_fills, with_fill_values
from starprep.operators.joins import lookup
from starprep.operators.quantiles import histogram, quantile, with_ranks
from starprep.operators.rows import unpivot_columns
from starprep.runtime import materialize

IQR_MULTIPLIER = 1.5
BOUNDS = ("q1", "q3", "lower_fence", "upper_fence")


def fences(k: float = IQR_MULTIPLIER) -> dict[str, Column]:
    """Return the lower and upper fence expressions, ``k`` IQRs below ``q1`` and above ``q3``."""
    margin = k * (F.col("q3") - F.col("q1"))
    return {"lower_fence": F.col("q1") - margin, "upper_fence": F.col("q3") + margin}


def outside_fences(column: ColumnLike) -> Column:
    """Return a predicate for values outside the fences. A value on a fence is not an outlier."""
    value = as_column(column)
    return (value < F.col("lower_fence")) | (value > F.col("upper_fence"))


def iqr_bounds_from_histogram(
    ranked_df: DataFrame, by: Sequence[str], k: float = IQR_MULTIPLIER
) -> DataFrame:
    """Compute exact quartiles and fences for each group of a ranked histogram."""
    quartiles_df = ranked_df.groupBy(*by).agg(
        quantile(0.25).alias("q1"), quantile(0.75).alias("q3")
    )
    return quartiles_df.withColumns(fences(k))


def column_names_df(spark: SparkSession, columns: Sequence[str]) -> DataFrame:
    """Return one ``column_name`` row per column, so reports list it even for empty input."""
    names = F.explode(F.array(*[F.lit(name) for name in columns]))
    return spark.range(1, numPartitions=1).select(names.alias("column_name"))


def iqr_bounds(
    df: DataFrame, columns: Sequence[str], k: float = IQR_MULTIPLIER
) -> DataFrame:
    """Compute each column's quartiles and fences in a single scan, ignoring nulls."""
    return iqr_bounds_from_histogram(
        _rank_histograms(_histograms(df, columns), columns), ["column_name"], k
    )


def iqr_outliers(
    df: DataFrame,
    columns: Sequence[str],
    id_cols: Sequence[str],
    k: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Return one row per outlier with ``id_cols``, the value, its column's fences and ``side``."""
    # Safe to broadcast: one row per column.
    bounds_df = F.broadcast(materialize(iqr_bounds(df, columns, k)))
    side = F.when(F.col("value") < F.col("lower_fence"), "low").otherwise("high")
    return (
        unpivot_columns(df, columns, id_cols)
        .join(bounds_df, "column_name")
        .filter(outside_fences("value"))
        .select(
            *id_cols,
            "column_name",
            "value",
            "lower_fence",
            "upper_fence",
            side.alias("side"),
        )
    )


def group_outliers(
    df: DataFrame, column: str, by: Sequence[str], k: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return rows that are outliers within their group, with the group's quartiles and fences."""
    bounds_df = materialize(
        iqr_bounds_from_histogram(with_ranks(histogram(df, column, by), by), by, k)
    )
    return lookup(df, bounds_df, by).filter(outside_fences(column))


def outlier_report(
    df: DataFrame, columns: Sequence[str], k: float = IQR_MULTIPLIER
) -> DataFrame:
    """Report quartiles, fences, ``outliers`` and their ``percent`` of all rows in a single scan.

    Returns one row per column plus a ``total`` row. The total counts an input row once for each
    column in which it is an outlier, so its percentage can exceed 100.
    """
    return outlier_report_from_histograms(_histograms(df, columns), columns, k)


def outlier_report_from_histograms(
    histogram_df: DataFrame, columns: Sequence[str], k: float = IQR_MULTIPLIER
) -> DataFrame:
    """Build `outlier_report` from ``rows`` per ``column_name`` and ``value``, including nulls."""
    ranked_df = _rank_histograms(histogram_df, columns)
    # Safe to broadcast: one row per column.
    bounds_df = F.broadcast(iqr_bounds_from_histogram(ranked_df, ["column_name"], k))
    is_total = F.grouping("column_name") == 1
    outlier_count = F.sum(F.when(outside_fences("value"), F.col("rows")).otherwise(0))
    input_rows = F.sum("rows") / F.when(is_total, len(columns)).otherwise(1)
    return (
        ranked_df.join(bounds_df, "column_name")
        .rollup("column_name")
        .agg(
            *[F.when(~is_total, F.max(name)).alias(name) for name in BOUNDS],
            outlier_count.alias("outliers"),
            F.try_divide(100.0 * outlier_count, input_rows).alias("percent"),
        )
        .fillna({"column_name": "total"})
    )


def outlier_total(
    df: DataFrame, columns: Sequence[str], k: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return only the total outlier count and percentage from `outlier_report`."""
    report_df = outlier_report(df, columns, k)
    return report_df.filter(F.col("column_name") == "total").select(
        "outliers", "percent"
    )


def replace_over_limit(
    df: DataFrame, limits: Mapping[str, float], by: Sequence[str]
) -> DataFrame:
    """Replace values above their limit with the group median, and count them as ``replaced``.

    The median includes the over-limit values. Rows with a null group key get a null replacement.
    """
    fills = [MedianFill(name, tuple(by)) for name in limits]
    limit_checks = {name: F.col(name) > limit for name, limit in limits.items()}
    replacements = {
        name: F.when(exceeds_limit, F.col(f"_fill_{name}")).otherwise(F.col(name))
        for name, exceeds_limit in limit_checks.items()
    }
    replaced_count = sum(
        F.when(exceeds_limit, 1).otherwise(0) for exceeds_limit in limit_checks.values()
    )
    return (
        with_fill_values(df, materialize(fit_fills(df, fills)), fills)
        .withColumns({**replacements, "replaced": replaced_count})
        .select(*df.columns, "replaced")
    )


def _histograms(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return histogram(unpivot_columns(df, columns), "value", ["column_name"])


def _rank_histograms(histogram_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    zero_counts_df = column_names_df(histogram_df.sparkSession, columns).withColumn(
        "rows", F.lit(0)
    )
    return with_ranks(
        histogram_df.unionByName(zero_counts_df, allowMissingColumns=True),
        ["column_name"],
    )
