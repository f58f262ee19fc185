"""Row and column selection: projection, range validation and deduplication."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starprep.functions.columns import all_of, concat_matching_names


class SchemaError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise `SchemaError` if ``df`` is missing any of ``columns``."""
    available = set(df.columns)
    missing = [name for name in columns if name not in available]
    if missing:
        raise SchemaError(f"missing columns: {', '.join(missing)}")


def project(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` by name and in order, cast to their declared types."""
    require_columns(df, schema.names)
    fields_to_cast = [
        field for field in schema if df.schema[field.name].dataType != field.dataType
    ]
    projected_df = df.select(*schema.names)
    return projected_df.withColumns(
        {field.name: F.col(field.name).cast(field.dataType) for field in fields_to_cast}
    )


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``value``, one row per input row and column."""
    return df.unpivot(list(id_cols), list(columns), "column_name", "value")


def unpivot_findings(
    df: DataFrame, id_cols: Sequence[str], findings: Mapping[str, Column]
) -> DataFrame:
    """Unpivot each non-null finding into a row with its ``column_name`` and struct fields."""
    wide_df = df.select(
        *id_cols, *[finding.alias(name) for name, finding in findings.items()]
    )
    long_df = unpivot_columns(wide_df, list(findings), id_cols).filter(
        F.col("value").isNotNull()
    )
    return long_df.select(*id_cols, "column_name", "value.*")


@dataclass(frozen=True)
class Limit:
    """Inclusive bounds on a column. Nulls always fail the check."""

    at_least: float | None = None
    at_most: float | None = None

    def holds(self, column: str) -> Column:
        value = F.col(column)
        in_range = value.isNotNull()
        if self.at_least is not None:
            in_range &= value >= self.at_least
        if self.at_most is not None:
            in_range &= value <= self.at_most
        return in_range


def within_limits(limits: Mapping[str, Limit]) -> Column:
    """Return a predicate that is true when every column is within its limit."""
    return all_of(limit.holds(name) for name, limit in limits.items())


def violated_limits(limits: Mapping[str, Limit]) -> Column:
    """Return the comma-separated names of the columns that violate their limit."""
    return concat_matching_names(
        {name: ~limit.holds(name) for name, limit in limits.items()}
    )


def filter_ranges(df: DataFrame, limits: Mapping[str, Limit]) -> DataFrame:
    """Keep the rows that satisfy every limit."""
    return df.filter(within_limits(limits))


def dedup_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    last: bool = False,
    copies: str | None = None,
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``, or the last if ``last``.

    Nulls sort first, and the remaining columns break ties. If set, ``copies`` names a new column
    holding the key's input row count. Partial aggregation runs before the shuffle, so a hot key
    shuffles only one row per task.
    """
    row_struct = F.struct(
        *order_by, *[name for name in df.columns if name not in (*keys, *order_by)]
    )
    deduped_df = df.groupBy(sort_prefix(keys), *keys).agg(
        (F.max(row_struct) if last else F.min(row_struct)).alias("_row"),
        F.count("*").alias(copies or "_copies"),
    )
    return deduped_df.select("*", "_row.*").select(
        *df.columns, *([copies] if copies else [])
    )


def dedup_rows(df: DataFrame, columns: Sequence[str], order_by: str) -> DataFrame:
    """Deduplicate on ``columns``, keeping the minimum ``order_by`` and a ``copies`` count."""
    deduped_df = df.groupBy(*columns).agg(
        F.min(order_by).alias(order_by), F.count("*").alias("copies")
    )
    return deduped_df.select(order_by, *columns, "copies")


def sort_prefix(keys: Sequence[str]) -> Column:
    """Hash ``keys`` into a redundant leading grouping column to speed up sort-based aggregation.

    Spark's sort prefix is the first eight bytes of the first key, which many string IDs share.
    """
    return F.xxhash64(*keys).alias("_prefix")
