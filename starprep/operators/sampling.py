"""Deterministic sampling based on a hash of each row's key, independent of row order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starprep.functions.columns import ColumnLike
from starprep.operators.joins import lookup
from starprep.runtime import materialize, get_shuffle_partitions


def sample_predicate(fraction: float, seed: int, *keys: ColumnLike) -> Column:
    """Return a predicate that samples a ``fraction`` of keys, deterministically for a seed."""
    return F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(10_000)) < round(
        fraction * 10_000
    )


def stratified_sample(
    df: DataFrame, key: str, by: Sequence[str], one_in: int, seed: int
) -> DataFrame:
    """Sample exactly one in ``one_in`` rows per group, rounded up, and add ``group_size``.

    The rows with the lowest seeded key hashes are selected. Counts per hash range identify the
    ranges that contain them, so only rows in those ranges are shuffled, partitioned by range.
    """
    range_bits = (one_in * 4 * get_shuffle_partitions(df.sparkSession)).bit_length()
    key_hash = F.xxhash64(F.lit(seed), key)
    bucketed_df = df.withColumn(
        "_range", F.shiftright(key_hash, 64 - min(range_bits, 16))
    )

    window = Window.partitionBy(*by)
    group_size = F.sum("count").over(window)
    running_count = F.sum("count").over(window.orderBy("_range"))
    sample_size = F.call_function("div", group_size + (one_in - 1), F.lit(one_in))
    selected_ranges_df = (
        bucketed_df.groupBy(*by, "_range")
        .count()
        .withColumns(
            {
                "group_size": group_size,
                "_open": sample_size - running_count + F.col("count"),
            }
        )
        .filter(F.col("_open") > 0)
        .drop("count")
    )
    rank_in_range = F.row_number().over(
        Window.partitionBy(*by, "_range").orderBy(key_hash, key)
    )
    return (
        lookup(bucketed_df, materialize(selected_ranges_df), [*by, "_range"])
        .filter(F.col("_open") > 0)
        .withColumn("_place", rank_in_range)
        .filter(F.col("_place") <= F.col("_open"))
        .select(*df.columns, "group_size")
    )
