"""Exact rank statistics between two columns or two tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starprep.functions.columns import all_not_null
from starprep.operators.joins import lookup
from starprep.operators.ordering import RunningAggregate
from starprep.operators.quantiles import ranked_values, with_cumulative
from starprep.operators.rows import unpivot_columns
from starprep.runtime import run_in_parallel, materialize


def correlations(
    df: DataFrame, target: str, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute the ``pearson`` and ``spearman`` correlations with ``target`` per group and column.

    ``pairs`` counts the rows where both values are non-null. Ties get their average rank, and a
    coefficient is null if either side is constant. Ranks are looked up from histograms to avoid
    sorting the rows.
    """
    group_cols = [*by, "column_name"]
    is_complete = all_not_null("value", target)
    pairs = unpivot_columns(df, columns, [*by, target]).select(
        *group_cols,
        F.when(is_complete, F.col("value")).alias("x"),
        F.when(is_complete, F.col(target)).alias("y"),
    )

    def compute_ranks(column: str) -> DataFrame:
        avg_rank = F.col("below") + (F.col("rows") + 1) / 2
        ranked = ranked_values(pairs.filter(all_not_null(column)), column, group_cols)
        return materialize(
            ranked.select(
                *group_cols,
                F.col("value").alias(column),
                avg_rank.alias(f"{column}_rank"),
            )
        )

    x_ranks, y_ranks = run_in_parallel(
        df.sparkSession, lambda: compute_ranks("x"), lambda: compute_ranks("y")
    )
    ranked = lookup(
        lookup(pairs, x_ranks, [*group_cols, "x"]), y_ranks, [*group_cols, "y"]
    )
    return ranked.groupBy(*group_cols).agg(
        F.count("x").alias("pairs"),
        _correlation("x", "y").alias("pearson"),
        _correlation("x_rank", "y_rank").alias("spearman"),
    )


def _correlation(x: str, y: str) -> Column:
    """Compute Pearson's coefficient. Spark's ``corr`` fails on a constant column in ANSI mode."""
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        has_variance, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )


def kolmogorov_smirnov(
    old_df: DataFrame, new_df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute the exact two-sample Kolmogorov-Smirnov statistic per group and column.

    Returns ``old_count``, ``new_count`` and ``distance``, the maximum gap between the empirical CDFs.
    """
    group_cols = [*by, "column_name"]
    samples = [
        unpivot_columns(df, columns, by).withColumn("is_new", F.lit(is_new))
        for df, is_new in ((old_df, False), (new_df, True))
    ]
    counts = (
        samples[0]
        .unionByName(samples[1])
        .groupBy(*group_cols, "value")
        .agg(
            F.count_if(all_not_null("value") & ~F.col("is_new")).alias("old"),
            F.count_if(all_not_null("value") & F.col("is_new")).alias("new"),
        )
    )
    running_aggs = {
        "old_through": RunningAggregate("sum", "old"),
        "new_through": RunningAggregate("sum", "new"),
        "old_count": RunningAggregate("sum", "old", "all"),
        "new_count": RunningAggregate("sum", "new", "all"),
    }
    cdf_diff = F.try_divide("old_through", "old_count") - F.try_divide(
        "new_through", "new_count"
    )
    return (
        with_cumulative(counts, running_aggs, group_cols)
        .groupBy(*group_cols, "old_count", "new_count")
        .agg(F.max(F.abs(cdf_diff)).alias("distance"))
    )
