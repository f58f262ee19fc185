"""Snapshot comparison and type 2 slowly changing dimension (SCD2) history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starprep.functions.columns import concat_matching_names, all_not_null
from starprep.operators.ordering import (
    RunningAggregate,
    with_running_aggregates_in_ranges,
    sample_range_bounds,
)
from starprep.operators.rows import sort_prefix
from starprep.runtime import materialize_with_count


def join_snapshots(
    old_df: DataFrame,
    new_df: DataFrame,
    key: str,
    columns: Sequence[str],
    order: Sequence[str] = (),
) -> DataFrame:
    """Full outer join two snapshots on ``key``, with each side as a struct (null if missing).

    ``old_df`` must be unique by key. ``new_df`` is deduplicated to the first row per key by
    ``order``. For keys on both sides, ``changed_fields`` lists the columns that differ under
    null-safe comparison. A single aggregation both deduplicates and joins, so each row is shuffled
    at most once and a hot key shuffles only one row per task.
    """
    old_row, new_row = F.col("old"), F.col("new")
    combined = old_df.select(key, F.struct(*columns).alias("old")).unionByName(
        new_df.select(
            key, F.struct(*order, F.struct(*columns).alias("_row")).alias("new")
        ),
        allowMissingColumns=True,
    )
    changed_fields = concat_matching_names(
        {name: ~old_row[name].eqNullSafe(new_row[name]) for name in columns}
    )
    return (
        combined.groupBy(sort_prefix([key]), key)
        .agg(F.max(old_row).alias("old"), F.min(new_row)["_row"].alias("new"))
        .select(
            key,
            "old",
            "new",
            F.when(all_not_null("old", "new"), changed_fields).alias("changed_fields"),
        )
    )


def build_scd2_history(
    df: DataFrame, key: str, value_col: str, time_col: str, tiebreak_col: str
) -> DataFrame:
    """Build SCD2 history with one row per run of consecutive equal, non-null values of a key.

    Returns the key, a 1-based ``version``, the value, ``previous_<value_col>``, ``valid_from``,
    ``valid_to`` and ``records`` (the run's row count). A hot key is spread across multiple tasks.
    """
    order = [time_col, tiebreak_col]
    previous_col = f"previous_{value_col}"
    records, row_count = materialize_with_count(df.select(key, *order, value_col))
    range_bounds = sample_range_bounds(records, order, [key], row_count)
    record_aggs = {
        "before": RunningAggregate("max", F.struct(*order, value_col), "before"),
        "position": RunningAggregate("sum", F.lit(1)),
        "total": RunningAggregate("sum", F.lit(1), "all"),
    }
    changes = (
        with_running_aggregates_in_ranges(
            records, record_aggs, order, [key], range_bounds
        )
        .withColumn(previous_col, F.col("before")[value_col])
        .filter(~F.col(value_col).eqNullSafe(F.col(previous_col)))
        .drop("before")
    )
    version_aggs = {
        "version": RunningAggregate("sum", F.lit(1)),
        "next": RunningAggregate("min", F.struct("position", time_col), "after"),
    }
    end_position = F.coalesce("next.position", F.col("total") + 1)
    return with_running_aggregates_in_ranges(
        changes, version_aggs, order, [key], range_bounds
    ).select(
        key,
        "version",
        value_col,
        previous_col,
        F.col(time_col).alias("valid_from"),
        F.col("next")[time_col].alias("valid_to"),
        (end_position - F.col("position")).alias("records"),
    )
