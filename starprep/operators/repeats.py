"""Merge and audit records with duplicate keys.

Most keys in a feed are unique. A count over a narrow projection finds the duplicate keys first,
so that only their rows are compared in full.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starprep.functions.columns import concat_matching_names, all_not_null
from starprep.operators.rows import sort_prefix
from starprep.operators.sifting import split_duplicate_candidates, bloom_lookup
from starprep.runtime import materialize


def merge_duplicates(
    df: DataFrame, key: str, columns: Sequence[str], order_by: str
) -> DataFrame:
    """Merge rows with the same key, taking each column's first non-null value by ``order_by``.

    Adds ``records`` (the number of rows merged) and ``conflicts`` (columns with differing values).
    Rows with a null key are dropped.
    """
    candidates_df, unique_df = split_duplicate_candidates(
        df.filter(all_not_null(key)).select(key, *columns, order_by), key
    )
    passthrough_df = unique_df.select(
        key, *columns, F.lit(1).alias("records"), F.lit("").alias("conflicts")
    )
    first_values = [
        F.min_by(name, F.when(all_not_null(name), F.col(order_by))).alias(name)
        for name in columns
    ]
    conflicts = concat_matching_names(
        {name: F.min(name) != F.max(name) for name in columns}
    )
    merged_df = candidates_df.groupBy(sort_prefix([key]), key).agg(
        *first_values, F.count("*").alias("records"), conflicts.alias("conflicts")
    )
    return merged_df.select(*passthrough_df.columns).union(passthrough_df)


def audit_load_duplicates(
    df: DataFrame, key: str, columns: Sequence[str], order_by: str, period: Column
) -> DataFrame:
    """Count ``rows_read``, ``null_ids``, ``first_records`` and ``repeats`` per ``period``.

    ``identical_repeats`` counts duplicates that match their key's first record in all ``columns``.
    ``order_by`` must have no ties.
    """
    records_df = df.select(key, *columns, order_by, period.alias("period"))
    payload = F.when(all_not_null("_first"), F.struct(key, *columns))
    variants_df = (
        _with_first_duplicate_order(records_df, key, order_by)
        .groupBy(payload.alias("content"), "period")
        .agg(
            F.count("*").alias("rows_read"),
            F.count(key).alias("keyed"),
            F.count_if(F.col(order_by) > F.col("_first")).alias("repeats"),
        )
        .withColumn("first_records", F.col("keyed") - F.col("repeats"))
    )
    # Window partitions stay small: a payload has one row per period, however often it was sent.
    matches_first = F.max("first_records").over(Window.partitionBy("content")) > 0
    return (
        variants_df.withColumn(
            "identical", F.when(matches_first, F.col("repeats")).otherwise(0)
        )
        .groupBy("period")
        .agg(
            F.sum("rows_read").alias("rows_read"),
            (F.sum("rows_read") - F.sum("keyed")).alias("null_ids"),
            F.sum("first_records").alias("first_records"),
            F.sum("repeats").alias("repeats"),
            F.sum("identical").alias("identical_repeats"),
        )
    )


def _with_first_duplicate_order(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Add ``_first``, the minimum ``order_by`` value of a duplicate key; null for other rows."""
    duplicate_keys_df = (
        df.filter(all_not_null(key))
        .groupBy(key)
        .agg(F.when(F.count("*") > 1, F.min(order_by)).alias("_first"))
        .filter(all_not_null("_first"))
    )
    return bloom_lookup(df, materialize(duplicate_keys_df), key)
