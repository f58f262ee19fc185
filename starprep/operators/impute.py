"""Missing value imputation using row-level rules or group modes and medians.

Group statistics are aggregated into a lookup table and joined back. This avoids processing a
skewed group in a single task, and allows statistics fitted on one load to be applied to another.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from starprep.functions.columns import ColumnLike, as_column, all_not_null
from starprep.functions.text import classify_keywords
from starprep.operators.joins import lookup, materialize_for_lookup
from starprep.operators.quantiles import quantile, rounded_median, with_ranks
from starprep.runtime import materialize, materialize_with_count

NullKeys = Literal["keep", "erase"]


def impute_from_keywords(
    column: ColumnLike, text: ColumnLike, rules: Mapping[str, str]
) -> Column:
    """Fill a missing label from the keywords in ``text``."""
    return F.coalesce(column, classify_keywords(text, rules))


def impute_by_threshold(
    column: ColumnLike, measure: ColumnLike, threshold: float, low: Any, high: Any
) -> Column:
    """Fill a missing label with ``low`` if ``measure <= threshold``, or ``high`` if above it."""
    value = as_column(measure)
    return F.coalesce(
        column, F.when(value <= threshold, low).when(value > threshold, high)
    )


def impute_constant_where(
    df: DataFrame, columns: Sequence[str], condition: Column, value: Any
) -> DataFrame:
    """Fill nulls in ``columns`` with ``value`` in the rows that meet ``condition``."""
    return df.withColumns(
        {name: F.coalesce(name, F.when(condition, value)) for name in columns}
    )


def fill_with_max(
    df: DataFrame, column: str, stats_from: DataFrame | None = None
) -> DataFrame:
    """Fill nulls with the column's maximum.

    Equivalent to sorting by the column with nulls last and forward filling, but avoids the sort.
    """
    max_value = (df if stats_from is None else stats_from).agg(F.max(column)).scalar()
    return df.withColumn(column, F.coalesce(column, max_value))


@dataclass(frozen=True)
class ModeFill:
    """Impute a string column with its group mode.

    Ties resolve to the smallest value. Groups with no mode fall back to ``default``.
    """

    column: str
    by: tuple[str, ...]
    default: str | None = None


@dataclass(frozen=True)
class MedianFill:
    """Impute a numeric column with its exact group median.

    The median is rounded half to even if the column is an integer type or ``rounded`` is set.
    """

    column: str
    by: tuple[str, ...]
    rounded: bool = False


GroupFill = ModeFill | MedianFill


class ValueCounts:
    """Per-group histograms for ``fills``, plus global histograms for ``extra_exprs``.

    ``extra_exprs`` maps names to additional numeric expressions. All histograms are computed in
    one scan and materialized.
    """

    def __init__(
        self,
        df: DataFrame,
        fills: Sequence[GroupFill],
        extra_exprs: Mapping[str, Column] | None = None,
    ):
        self._fills = fills
        self._keys = list(dict.fromkeys(key for fill in fills for key in fill.by))
        counts = _group_counts(df, fills, self._keys, extra_exprs or {})
        self._counts, self._stored = materialize_with_count(counts)

    def fill_values(self) -> DataFrame:
        """Return the fill value for each column and group, excluding groups with null keys.

        The columns are ``column_name``, every key (null where a fill does not use it),
        ``fill_text``, ``fill_number``, and the group's ``known`` and ``missing`` counts.
        """
        modes = [fill for fill in self._fills if isinstance(fill, ModeFill)]
        medians = [fill for fill in self._fills if isinstance(fill, MedianFill)]
        group_cols = ["column_name", *self._keys]
        stats = []
        if modes:
            stats.append(
                _modes(self._counts.filter(_is_fill_column(modes)), group_cols, modes)
            )
        if medians:
            stats.append(
                _medians(
                    self._counts.filter(_is_fill_column(medians)),
                    group_cols,
                    self._stored,
                )
            )
        null_count = (F.col("rows") - F.col("known")).alias("missing")
        fitted = reduce(DataFrame.unionByName, stats)
        return fitted.select(
            *group_cols, "fill_text", "fill_number", "known", null_count
        )

    def histograms(self, *names: str) -> DataFrame:
        """Return ``rows`` per ``column_name`` and ``value`` (double) for the named extra expressions."""
        selected = self._counts.filter(F.col("column_name").isin(*names))
        return selected.select("column_name", F.col("other").alias("value"), "rows")

    def filled_histograms(
        self, fills: Sequence[MedianFill], fitted: DataFrame
    ) -> DataFrame:
        """Return histograms of the imputed columns, with the same schema as `histograms`.

        Rows with a null group key are excluded. A value may appear in more than one row.
        """
        group_cols = ["column_name", *self._keys]
        is_selected = _is_fill_column(fills)
        medians = materialize_for_lookup(
            fitted.filter(is_selected).select(*group_cols, "fill_number")
        )
        value = F.coalesce("value", "fill_number").cast("double").alias("value")
        counts = lookup(self._counts.filter(is_selected), medians, group_cols)
        return counts.select("column_name", value, "rows")


def fit_fills(df: DataFrame, fills: Sequence[GroupFill]) -> DataFrame:
    """Compute the fill values in one scan; see `ValueCounts.fill_values`."""
    return ValueCounts(df, fills).fill_values()


def with_fill_values(
    df: DataFrame, fitted: DataFrame, fills: Sequence[GroupFill]
) -> DataFrame:
    """Add each fill's value for the row's group as ``_fill_<column>``."""
    for fill in fills:
        value = _fill_value(df, fill).alias(f"_fill_{fill.column}")
        table = fitted.filter(_is_fill_column([fill])).select(*fill.by, value)
        df = lookup(df, materialize_for_lookup(table), fill.by, match_nulls=False)
    return df


def apply_fills(
    df: DataFrame,
    fitted: DataFrame,
    fills: Sequence[GroupFill],
    null_keys: NullKeys = "keep",
) -> DataFrame:
    """Fill nulls from a materialized result of `fit_fills`.

    Rows with a null key belong to no group. ``keep`` leaves their values unchanged; ``erase``
    sets them to null even if they were present.
    """
    filled = {}
    for fill in fills:
        default = [F.lit(fill.default)] if isinstance(fill, ModeFill) else []
        value = F.when(
            all_not_null(*fill.by),
            F.coalesce(fill.column, f"_fill_{fill.column}", *default),
        )
        filled[fill.column] = (
            value if null_keys == "erase" else value.otherwise(F.col(fill.column))
        )
    return with_fill_values(df, fitted, fills).withColumns(filled).select(*df.columns)


def impute_groups(
    df: DataFrame,
    fills: Sequence[GroupFill],
    null_keys: NullKeys = "keep",
    stats_from: DataFrame | None = None,
) -> DataFrame:
    """Fit the fills on ``stats_from`` (``df`` by default) and apply them to ``df``."""
    fitted = materialize(fit_fills(df if stats_from is None else stats_from, fills))
    return apply_fills(df, fitted, fills, null_keys)


def impute_group_mode(
    df: DataFrame, column: str, by: Sequence[str], default: str | None = None, **options
) -> DataFrame:
    """Impute ``column`` with its group mode; see `impute_groups`."""
    return impute_groups(df, [ModeFill(column, tuple(by), default)], **options)


def impute_group_median(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], **options
) -> DataFrame:
    """Impute each of ``columns`` with its group median; see `impute_groups`."""
    return impute_groups(
        df, [MedianFill(name, tuple(by)) for name in columns], **options
    )


def impute_rounded_median(
    df: DataFrame, column: str, by: Sequence[str], **options
) -> DataFrame:
    """Impute ``column`` with its rounded group median; see `impute_groups`."""
    return impute_groups(df, [MedianFill(column, tuple(by), rounded=True)], **options)


def _is_fill_column(fills: Sequence[GroupFill]) -> Column:
    return F.col("column_name").isin(*[fill.column for fill in fills])


def _fill_value(df: DataFrame, fill: GroupFill) -> Column:
    if isinstance(fill, ModeFill):
        return F.col("fill_text")
    data_type = df.schema[fill.column].dataType
    should_round = fill.rounded or isinstance(data_type, IntegralType)
    return (F.bround("fill_number") if should_round else F.col("fill_number")).cast(
        data_type
    )


def _group_counts(
    df: DataFrame,
    fills: Sequence[GroupFill],
    keys: Sequence[str],
    extra_exprs: Mapping[str, Column],
) -> DataFrame:
    """Count rows by ``text`` for modes, ``value`` for medians and ``other`` for ``extra_exprs``."""
    dtypes = {"text": "string", "value": "long", "other": "double"}
    null_fields = dict.fromkeys(keys, F.lit(None)) | {
        n: F.lit(None).cast(t) for n, t in dtypes.items()
    }

    def build_entry(name: Column, fields: dict[str, Column]) -> Column:
        aliased = [
            value.alias(field) for field, value in (null_fields | fields).items()
        ]
        return F.struct(name.alias("column_name"), *aliased)

    def build_group_entry(fill: GroupFill) -> Column:
        fields = {key: F.col(key) for key in fill.by}
        fields["text" if isinstance(fill, ModeFill) else "value"] = F.col(fill.column)
        return build_entry(F.when(all_not_null(*fill.by), fill.column), fields)

    global_entries = [
        build_entry(F.lit(name), {"other": value.cast("double")})
        for name, value in extra_exprs.items()
    ]
    entries = df.select(
        F.inline(F.array(*map(build_group_entry, fills), *global_entries))
    )
    entries = entries.filter(all_not_null("column_name"))
    return entries.groupBy(*entries.columns).agg(F.count("*").alias("rows"))


def _modes(
    counts: DataFrame, group_cols: Sequence[str], fills: Sequence[ModeFill]
) -> DataFrame:
    mode = F.min_by(
        "text", F.when(all_not_null("text"), F.struct(-F.col("rows"), "text"))
    )
    defaults = [F.when(_is_fill_column([fill]), fill.default) for fill in fills]
    return counts.groupBy(*group_cols).agg(
        F.coalesce(mode, *defaults).alias("fill_text"),
        F.lit(None).cast("long").alias("fill_number"),
        F.sum(F.when(all_not_null("text"), F.col("rows")).otherwise(0)).alias("known"),
        F.sum("rows").alias("rows"),
    )


def _medians(counts: DataFrame, group_cols: Sequence[str], row_count: int) -> DataFrame:
    is_integral = isinstance(counts.schema["value"].dataType, IntegralType)
    return (
        with_ranks(counts, group_cols, row_count)
        .groupBy(*group_cols)
        .agg(
            F.lit(None).cast("string").alias("fill_text"),
            (rounded_median() if is_integral else quantile(0.5)).alias("fill_number"),
            F.max("known").alias("known"),
            F.sum("rows").alias("rows"),
        )
    )
