"""Bloom filter pre-filtering, so that rows unaffected by a join or merge skip its shuffle.

Key sets too large to broadcast are hashed into a Bloom filter of bounded size. Rows rejected by
the filter are guaranteed not to match. The remaining rows are compared exactly, so a saturated
filter affects performance but never correctness.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starprep.limits import BROADCAST_BYTES
from starprep.operators.joins import (
    fits_broadcast,
    left_join,
    lookup,
    filter_by_keys,
    salted_lookup,
)
from starprep.runtime import materialize

# The filter is stored as a table of indexed 64-bit words. Each key sets a few bits in one word.
_STORED_WORD_BYTES = 12
_BITS_PER_KEY = 3


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose ``key`` may be in ``keys_df`` and the rest.

    ``keys_df`` is scanned once. Each returned DataFrame rescans ``df``.
    """
    num_words = max(BROADCAST_BYTES.of(df) // _STORED_WORD_BYTES, 1)
    key_hash = F.xxhash64(F.col(key).try_cast(df.schema[key].dataType))
    offsets = [
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("long"), offset)
        for offset in offsets
    ]
    bloom_cols = {
        "_word": F.pmod(F.shiftright(key_hash, 6 * _BITS_PER_KEY), F.lit(num_words)),
        "_mask": reduce(Column.bitwiseOR, bits),
    }
    bloom = (
        keys_df.withColumns(bloom_cols)
        .groupBy("_word")
        .agg(F.bit_or("_mask").alias("_set"))
    )
    probed = left_join(
        df.withColumns(bloom_cols), F.broadcast(materialize(bloom)), ["_word"], False
    )
    may_match = F.col("_set").bitwiseAND(F.col("_mask")).eqNullSafe(F.col("_mask"))
    return probed.filter(may_match).drop("_set", *bloom_cols), probed.filter(
        ~may_match
    ).drop("_set", *bloom_cols)


def split_duplicate_candidates(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible duplicates on ``key`` and unique rows. Only keys are shuffled."""
    key_counts = df.groupBy(key).agg(F.count("*").alias("_rows"))
    return split_by_bloom_filter(df, key_counts.filter(F.col("_rows") > 1), key)


def bloom_lookup(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Run `lookup` against a stored table that matches few rows of ``df``. Null keys never match."""
    if fits_broadcast(lookup_df):
        return lookup(df, lookup_df, [key], match_nulls=False)
    candidates, unmatched = split_by_bloom_filter(df, lookup_df, key)
    return salted_lookup(candidates, lookup_df, [key]).unionByName(
        unmatched, allowMissingColumns=True
    )


def bloom_filter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str, how: str
) -> DataFrame:
    """Run `filter_by_keys` against a stored table that matches few rows of ``df``."""
    if fits_broadcast(keys_df.select(key)):
        return filter_by_keys(df, keys_df, key, how)
    candidates, unmatched = split_by_bloom_filter(df, keys_df, key)
    filtered = filter_by_keys(candidates, keys_df, key, how)
    return filtered.unionByName(unmatched) if how == "anti" else filtered
