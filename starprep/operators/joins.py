"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StringType

from starprep.functions.columns import all_of
from starprep.limits import BROADCAST_BYTES
from starprep.runtime import materialize, get_shuffle_partitions

_SALT_BUCKETS_PER_PARTITION = 64
_EXACT_TYPES = (IntegralType, StringType, DateType)


def estimate_size_bytes(table: DataFrame) -> int:
    """Return Spark's size estimate for the files backing ``table``; very large if unknown."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether ``table`` is within the broadcast threshold; False if its size is unknown."""
    return estimate_size_bytes(table) <= BROADCAST_BYTES.of(table)


def materialize_for_lookup(subset: DataFrame) -> DataFrame:
    """Materialize a subset of a large table, so `lookup` uses the subset's own size estimate."""
    return subset if fits_broadcast(subset) else materialize(subset)


def lookup(
    df: DataFrame, table: DataFrame, on: Sequence[str], match_nulls: bool = True
) -> DataFrame:
    """Left join ``df`` to a lookup ``table`` that has one row per join key.

    Unmatched rows get nulls. ``table`` should be file-backed or come from `materialize`, so that
    its size is known. Within the broadcast threshold it is broadcast and ``df`` is not shuffled.
    Otherwise both sides are shuffled, and hot keys are salted to spread them across partitions.
    """
    if fits_broadcast(table):
        return left_join(df, F.broadcast(table), on, match_nulls)
    return salted_lookup(df, table, on, match_nulls)


def salted_lookup(
    df: DataFrame, table: DataFrame, on: Sequence[str], match_nulls: bool = False
) -> DataFrame:
    """Run `lookup` as a salted join without broadcasting, for a table that grows with ``df``."""
    df, table = _salt_frequent_keys(df, table, on)
    return left_join(df, table, [*on, "_salt"], match_nulls).drop("_salt")


def filter_by_keys(df: DataFrame, table: DataFrame, key: str, how: str) -> DataFrame:
    """Filter ``df`` with a ``"semi"`` or ``"anti"`` join on ``key`` to a materialized ``table``.

    Within the broadcast threshold ``df`` is not shuffled. ``df`` should not be skewed on ``key``.
    """
    keys = table.select(F.col(key).alias("_their_key"))
    right_df = F.broadcast(keys) if fits_broadcast(keys) else keys
    return df.join(right_df, df[key] == keys["_their_key"], how)


def apply_aliases(df: DataFrame, column: str, aliases: DataFrame) -> DataFrame:
    """Replace values in ``column`` using a (value, replacement) mapping table."""
    joined = lookup(
        df, aliases.toDF(column, "_replacement"), [column], match_nulls=False
    )
    return joined.withColumn(column, F.coalesce("_replacement", column)).drop(
        "_replacement"
    )


def left_join(
    df: DataFrame, table: DataFrame, on: Sequence[str], match_nulls: bool = True
) -> DataFrame:
    """Left join on columns with the same name, using null-safe equality by default."""
    right_keys = {key: f"_their_{key}" for key in on}
    condition = all_of(
        (
            F.col(key).eqNullSafe(F.col(right_key))
            if match_nulls
            else F.col(key) == F.col(right_key)
        )
        for key, right_key in right_keys.items()
    )
    return df.join(table.withColumnsRenamed(right_keys), condition, "left").drop(
        *right_keys.values()
    )


def _salt_frequent_keys(
    df: DataFrame, table: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys in ``df`` and replicate their ``table`` rows once per salt value.

    A key's salt count is proportional to its share of the rows, so the number of partitions
    bounds both the number of hot keys and the number of replicated rows.
    """
    key_hash = F.xxhash64(
        F.lit(0), *[F.col(key).try_cast(df.schema[key].dataType) for key in on]
    )
    counts = df.groupBy(key_hash.alias("key")).count()
    num_buckets = _SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    rows_per_bucket = F.greatest(
        counts.agg(F.sum("count")).scalar() / num_buckets, F.lit(1)
    )
    hot_keys = (
        counts.select("key", F.ceil(F.col("count") / rows_per_bucket).alias("salts"))
        .filter(F.col("salts") > _SALT_BUCKETS_PER_PARTITION / 4)
        .collect()
    )
    num_salts = F.lit(1)
    if hot_keys:
        keys, salt_counts = map(
            list, zip(*sorted(hot_keys, key=lambda row: -row.salts))
        )
        salts_by_key = F.map_from_arrays(F.lit(keys), F.lit(salt_counts))
        num_salts = F.when(key_hash.isin(keys), salts_by_key[key_hash]).otherwise(1)
    # The salt must be deterministic across task retries, so avoid random and floating-point inputs.
    hash_cols = [
        field.name for field in df.schema if isinstance(field.dataType, _EXACT_TYPES)
    ]
    return (
        df.withColumn(
            "_salt", F.pmod(F.hash(F.spark_partition_id(), *hash_cols), num_salts)
        ),
        table.withColumn("_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))),
    )
