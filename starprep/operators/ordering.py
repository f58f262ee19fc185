"""Running aggregates, row numbers and null fills that scale to large or skewed groups.

A plain window sorts each group in a single task, and the whole table if there are no groups.
This module avoids that in three steps:

1. `sample_range_bounds` finds the groups that are too large for one task and range-partitions them.
2. The window is evaluated per range for those groups, and per group for the rest.
3. Per-range subtotals propagate the running values across range boundaries.

Sort order is ascending with nulls first, and should have no ties.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from starprep.functions.columns import ColumnLike, as_column
from starprep.limits import GROUP_ROWS, RANGE_ROWS
from starprep.operators.joins import left_join
from starprep.runtime import materialize_with_count, get_shuffle_partitions

# Ranges are hash-partitioned, so many small ranges are needed to balance the partitions.
_RANGES_PER_PARTITION = 32
_MAX_RANGES = 65_536
# Oversampling and taking every nth row as a boundary gives more uniform range sizes.
_SAMPLES_PER_RANGE = 16

_AGGREGATES = {"sum": F.sum, "min": F.min, "max": F.max}


@dataclass(frozen=True)
class RangeBounds:
    """Range partition boundaries for a sort key.

    ``cuts`` holds the sorted boundary values of ``key`` as JSON, the only way to express a literal
    of an arbitrary struct type. ``divided`` is true for rows whose group contains a boundary.
    """

    key: Column
    key_type: DataType
    cuts: Sequence[str]
    divided: Column

    def number(self, df: DataFrame) -> DataFrame:
        """Add ``_range``, the number of boundaries at or before the row (0 for unsplit groups).

        This is an unrolled binary search. Each level compares the row's key with the middle
        remaining boundary, which yields the next bit of the range ID.
        """
        df = df.withColumns(
            {"_key": F.when(self.divided, self.key), "_range": F.lit(0)}
        )
        for level in reversed(range(len(self.cuts).bit_length())):
            pivots = ",".join(self.cuts[2**level - 1 :: 2 ** (level + 1)])
            pivot = F.get(
                F.from_json(F.lit(f"[{pivots}]"), ArrayType(self.key_type)), "_range"
            )
            next_bit = F.when(F.col("_key") >= pivot, 1).otherwise(0)
            df = df.withColumn("_range", F.col("_range") * 2 + next_bit)
        return df.drop("_key")


def sample_range_bounds(
    df: DataFrame,
    order_by: Sequence[ColumnLike],
    by: Sequence[str] = (),
    rows: int | None = None,
) -> RangeBounds | None:
    """Sample boundaries that split large groups into ranges of similar size.

    Sampling only affects which task processes a row. The boundaries are embedded in the plan as
    literals, so task retries compute the same ranges. Returns None if no group needs splitting.
    Pass the row count as ``rows`` if it is already known.
    """
    rows = df.count() if rows is None else rows
    split_threshold = (GROUP_ROWS if by else RANGE_ROWS).of(df)
    if rows <= split_threshold:
        return None
    max_ranges = min(
        _RANGES_PER_PARTITION * get_shuffle_partitions(df.sparkSession), _MAX_RANGES
    )
    rows_per_range = max(rows / max_ranges, RANGE_ROWS.of(df))

    sort_key = F.struct(
        *[as_column(col).alias(f"k{i}") for i, col in enumerate([*by, *order_by])]
    )
    stride = max(
        int(min(_SAMPLES_PER_RANGE, rows_per_range * min(_MAX_RANGES / rows, 1))), 1
    )
    sample_df = df.sample(stride / rows_per_range, seed=0).select(sort_key.alias("key"))
    key_type = sample_df.schema["key"].dataType
    group_hash = _group_hash([F.col("key")[f"k{i}"] for i in range(len(by))])
    # JSON serialization can lose precision, so round-trip the keys before sorting and hashing.
    candidates = (
        sample_df.select(F.from_json(F.to_json("key"), key_type).alias("key"))
        .orderBy("key")
        .limit(2 * _MAX_RANGES)
        .select(F.to_json("key").alias("cut"), group_hash.alias("group"))
        .collect()
    )[stride - 1 :: stride]
    counts = Counter(row.group for row in candidates)
    min_bounds = max(split_threshold / rows_per_range, 2)
    large_groups = {
        group_hash for group_hash, count in counts.items() if count >= min_bounds
    }
    bounds = [row.cut for row in candidates if row.group in large_groups]
    return (
        RangeBounds(
            sort_key, key_type, bounds, _group_hash(by).isin(list(large_groups))
        )
        if bounds
        else None
    )


def _group_hash(keys: Sequence[ColumnLike]) -> Column:
    return F.xxhash64(F.lit(0), *keys)


@dataclass(frozen=True)
class RunningAggregate:
    """A window aggregate of ``value``, where ``span`` sets the frame relative to the current row.

    ``through`` and ``from`` include the current row; ``before`` and ``after`` do not.
    """

    aggregate: Literal["sum", "min", "max"]
    value: ColumnLike
    span: Literal["through", "before", "from", "after", "all"] = "through"

    def of(self, value: ColumnLike) -> Column:
        return _AGGREGATES[self.aggregate](value)

    def frame(
        self, window: WindowSpec, order_by: Sequence[ColumnLike], own_row: bool
    ) -> WindowSpec:
        """Build the frame for ``span``. Running frames omit the current row unless ``own_row``."""
        # Frames from the current row to the end take quadratic time, so reverse the sort instead.
        if self.span in ("from", "after"):
            order_by = [as_column(col).desc() for col in order_by]
        end = 0 if own_row and self.span in ("through", "from") else -1
        if self.span == "all":
            end = Window.unboundedFollowing
        return window.orderBy(*order_by).rowsBetween(Window.unboundedPreceding, end)

    def combine(self, partial: Column, carry: Column) -> Column:
        """Merge a range's partial aggregate with the value carried over from other ranges."""
        if self.span == "all":
            return F.coalesce(carry, partial)
        if self.aggregate == "sum":
            return F.coalesce(partial + carry, partial, carry)
        return (F.least if self.aggregate == "min" else F.greatest)(partial, carry)


def with_running_aggregates(
    df: DataFrame,
    aggregates: Mapping[str, RunningAggregate],
    order_by: Sequence[ColumnLike],
    by: Sequence[str] = (),
    rows: int | None = None,
) -> DataFrame:
    """Add running aggregates in one shuffle, equivalent to a window over ``by`` and ``order_by``.

    ``df`` is scanned several times; materialize it first if it is expensive to compute.
    """
    return with_running_aggregates_in_ranges(
        df, aggregates, order_by, by, sample_range_bounds(df, order_by, by, rows)
    )


def with_running_aggregates_in_ranges(
    df: DataFrame,
    aggregates: Mapping[str, RunningAggregate],
    order_by: Sequence[ColumnLike],
    by: Sequence[str],
    bounds: RangeBounds | None,
) -> DataFrame:
    """Add running aggregates using precomputed ``bounds``. If None, every group must be small."""

    def build_window_exprs(keys: Sequence[str]) -> dict[str, Column]:
        window = Window.partitionBy(*keys)
        return {
            name: agg.of(agg.value).over(agg.frame(window, order_by, own_row=True))
            for name, agg in aggregates.items()
        }

    if bounds is None:
        return df.withColumns(build_window_exprs(by))

    bucketed_df = bounds.number(df)
    range_keys = ["_range", *by]
    carry_exprs = {
        f"_carried_{name}": agg.of(agg.of(agg.value)).over(
            agg.frame(Window.partitionBy(*by), ["_range"], own_row=False)
        )
        for name, agg in aggregates.items()
    }
    grouped = bucketed_df.filter(bounds.divided).groupBy(*range_keys)
    # Safe to broadcast: at most two rows per boundary.
    carry_df = F.broadcast(
        grouped.agg(*[expr.alias(name) for name, expr in carry_exprs.items()])
    )
    return (
        left_join(
            bucketed_df.withColumns(build_window_exprs(range_keys)),
            carry_df,
            range_keys,
        )
        .withColumns(
            {
                n: agg.combine(F.col(n), F.col(f"_carried_{n}"))
                for n, agg in aggregates.items()
            }
        )
        .drop("_range", *carry_exprs)
    )


def with_row_number(
    df: DataFrame,
    order_by: Sequence[ColumnLike],
    by: Sequence[str] = (),
    name: str = "position",
    start: int = 0,
    tiebreak: Sequence[ColumnLike] = (),
    store: bool = True,
) -> DataFrame:
    """Add consecutive row numbers within each group, ordered by ``order_by``.

    ``tiebreak`` resolves occasional ties in ``order_by``. ``df`` is read several times, so it is
    materialized first; pass ``store=False`` if it is a plain scan.
    """
    df, row_count = materialize_with_count(df) if store else (df, None)
    bounds = sample_range_bounds(df, order_by, by, row_count)
    aggregates = {name: RunningAggregate("sum", F.lit(1))}
    numbered_df = with_running_aggregates_in_ranges(
        df, aggregates, [*order_by, *tiebreak], by, bounds
    )
    return numbered_df.withColumn(name, F.col(name) + (start - 1))


def nulls_last(column: ColumnLike) -> list[Column]:
    """Return sort keys that order ``column`` ascending with nulls last."""
    return [as_column(column).isNull(), as_column(column)]


def sort_nulls_last(
    df: DataFrame, column: ColumnLike, tiebreak: Sequence[str]
) -> DataFrame:
    """Add a zero-based ``position``, ascending by ``column`` (nulls last), then ``tiebreak``."""
    return with_row_number(df, [*nulls_last(column), *tiebreak], store=False)


def head(df: DataFrame, n: int, order_by: Sequence[ColumnLike]) -> DataFrame:
    """Return the first ``n`` rows with their ``position``. Each task keeps only its top ``n``."""
    position = F.row_number().over(Window.orderBy(*order_by)) - 1
    return df.orderBy(*order_by).limit(n).select(position.alias("position"), "*")


def fill_forward(
    df: DataFrame,
    column: str,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    source: str | None = None,
) -> DataFrame:
    """Fill nulls with the previous non-null value in the group.

    If set, ``source`` names a new column holding the first ``order_by`` value of the source row.
    """
    fill_agg = RunningAggregate("max", _fill_candidate(column, order_by), "through")
    return _fill(df, column, fill_agg, order_by, by, source)


def fill_backward(
    df: DataFrame,
    column: str,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    source: str | None = None,
) -> DataFrame:
    """Fill nulls with the next non-null value in the group. See `fill_forward`."""
    fill_agg = RunningAggregate("min", _fill_candidate(column, order_by), "from")
    return _fill(df, column, fill_agg, order_by, by, source)


def _fill_candidate(column: str, order_by: Sequence[str]) -> Column:
    """Return a struct of sort keys and value that orders by the keys, or null for a null value."""
    return F.when(
        F.col(column).isNotNull(), F.struct(*order_by, F.col(column).alias("_value"))
    )


def _fill(
    df: DataFrame,
    column: str,
    fill_agg: RunningAggregate,
    order_by: Sequence[str],
    by: Sequence[str],
    source: str | None,
) -> DataFrame:
    fill_exprs = {column: F.col("_donor._value")}
    if source:
        fill_exprs[source] = F.col("_donor")[order_by[0]]
    return (
        with_running_aggregates(df, {"_donor": fill_agg}, order_by, by)
        .withColumns(fill_exprs)
        .drop("_donor")
    )
