"""Iterative outlier trimming that recomputes the IQR fences until no outliers remain."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from starprep.limits import TRIM_VALUES
from starprep.operators.groups import split_by_size
from starprep.operators.joins import lookup
from starprep.operators.outliers import (
    IQR_MULTIPLIER,
    iqr_bounds_from_histogram,
    outside_fences,
)
from starprep.operators.quantiles import histogram, with_ranks
from starprep.runtime import materialize, materialize_with_count

_REMOVED_ROUND_COL = "removed_in_round"


def trim_until_stable(
    df: DataFrame, column: str, by: Sequence[str], k: float = IQR_MULTIPLIER
) -> DataFrame:
    """Add ``removed_in_round``: the 1-based round that removes the row, or null if it is kept.

    Equal values are removed together, so every round runs on the histogram and the input is scanned
    only twice. Histograms within the size limit are trimmed in one task; larger ones are distributed.
    """
    counts, num_bins = materialize_with_count(
        histogram(df.filter(F.col(column).isNotNull()), column, by)
    )
    small_groups, large_groups = split_by_size(counts, num_bins, by, TRIM_VALUES)
    removed = _trim_local(small_groups, by, k)
    if large_groups is not None:
        removed = removed.unionByName(_trim_distributed(large_groups, by, k))
    removed = removed.select(*by, F.col("value").alias(column), _REMOVED_ROUND_COL)
    return lookup(df, materialize(removed), [*by, column])


def _trim_local(counts: DataFrame, by: Sequence[str], k: float) -> DataFrame:
    """Return the values trimmed from histograms that fit in one task, using binary search."""

    def trim_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("value")
        values = group["value"].to_numpy().astype("float64")
        cum_counts = np.concatenate([[0], np.cumsum(group["rows"].to_numpy())])
        removal_rounds = np.zeros(len(values), "int32")
        # The remaining values always form a contiguous slice of the sorted array.
        start, end = 0, len(values)
        for round_num in count(1):
            first_rank = cum_counts[start]
            last_rank = cum_counts[end] - 1
            offsets, remainders = np.divmod(
                (last_rank - first_rank) * np.array([1, 3]), 4
            )
            ranks = np.minimum(
                [first_rank + offsets, first_rank + offsets + 1], last_rank
            )
            lower, upper = values[np.searchsorted(cum_counts, ranks, "right") - 1]
            q1, q3 = lower + (upper - lower) * (remainders / 4)
            new_start = max(start, np.searchsorted(values, q1 - k * (q3 - q1), "left"))
            new_end = min(end, np.searchsorted(values, q3 + k * (q3 - q1), "right"))
            removal_rounds[start:new_start] = removal_rounds[new_end:end] = round_num
            if (new_start, new_end) == (start, end) or new_start >= new_end:
                return group.append_column(
                    _REMOVED_ROUND_COL, pa.array(removal_rounds)
                ).filter(removal_rounds > 0)
            start, end = new_start, new_end

    schema = StructType(
        [*counts.schema, StructField(_REMOVED_ROUND_COL, IntegerType())]
    )
    return counts.groupBy(*by).applyInArrow(trim_group, schema)


def _trim_distributed(counts: DataFrame, by: Sequence[str], k: float) -> DataFrame:
    """Return the values trimmed from histograms of any size, materializing each round's result."""
    state = materialize(counts.withColumn(_REMOVED_ROUND_COL, F.lit(None).cast("int")))
    for round_num in count(1):
        remaining = state.filter(F.col(_REMOVED_ROUND_COL).isNull())
        bounds = materialize(
            iqr_bounds_from_histogram(with_ranks(remaining, by), by, k)
        )
        removal_round = F.coalesce(
            _REMOVED_ROUND_COL, F.when(outside_fences("value"), round_num)
        )
        flagged = (
            lookup(state, bounds, by)
            .withColumn(_REMOVED_ROUND_COL, removal_round)
            .select(*state.columns)
        )
        state, num_removed = materialize_with_count(
            flagged, where=F.col(_REMOVED_ROUND_COL) == round_num
        )
        if not num_removed:
            return state.filter(F.col(_REMOVED_ROUND_COL).isNotNull())
