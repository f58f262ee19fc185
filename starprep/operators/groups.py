"""Detect oversized groups before they are loaded into a single task's memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starprep.limits import SizeLimit
from starprep.operators.joins import lookup
from starprep.runtime import materialize_with_count


def split_by_size(
    df: DataFrame, row_count: int, by: Sequence[str], limit: SizeLimit
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups within ``limit`` and oversized groups.

    ``df`` should be materialized and have ``row_count`` rows. The second result is None if no
    group exceeds the limit.
    """
    max_rows = limit.of(df)
    if row_count <= max_rows:
        return df, None
    sizes = df.groupBy(*by).agg(F.count("*").alias("_size"))
    oversized, oversized_count = materialize_with_count(
        sizes.filter(F.col("_size") > max_rows)
    )
    if not oversized_count:
        return df, None
    joined = lookup(df, oversized, by)
    is_small = F.col("_size").isNull()
    return joined.filter(is_small).drop("_size"), joined.filter(~is_small).drop("_size")
