"""Sessionization of observations into intervals separated by an inactivity gap.

A *spell* is one such interval: a row of keys, ``first_seen``, ``last_seen`` and ``records``.
Merging intervals is associative and commutative, so batch and streaming jobs share this code.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def observations_to_intervals(
    observations: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Convert each observation to its own interval. ``time_col`` must be a non-null TIMESTAMP_NTZ."""
    return observations.select(
        *keys,
        F.col(time_col).alias("first_seen"),
        F.col(time_col).alias("last_seen"),
        F.lit(1).cast("long").alias("records"),
    )


def unite_spells(
    spells: DataFrame, keys: Sequence[str], silence: timedelta
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``silence`` apart.

    Intervals that start in the same time bucket of that width always merge, so they are
    pre-aggregated. The window then sees one row per bucket, however many observations a key has.
    """
    aggs = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("records").alias("records"),
    ]
    start_seconds = F.expr(
        "timestampdiff(SECOND, TIMESTAMP_NTZ '0001-01-01', first_seen)"
    )
    window = Window.partitionBy(*keys).orderBy("first_seen")
    prev_max_end = F.max("last_seen").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spells.groupBy(
            *keys,
            F.floor(start_seconds / int(silence.total_seconds())).alias("stretch"),
        )
        .agg(*aggs)
        .withColumn("is_new", F.col("first_seen") > prev_max_end + silence)
        .withColumn("spell", F.count_if("is_new").over(window))
        .groupBy(*keys, "spell")
        .agg(*aggs)
        .drop("spell")
    )
