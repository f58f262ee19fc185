"""Helpers shared by all column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_column(column: ColumnLike) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_not_null(*columns: ColumnLike) -> Column:
    """Return true where all the columns are non-null."""
    return all_of(as_column(column).isNotNull() for column in columns)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Join the names of the true conditions with commas, in order; empty string if none match."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )


def clip(column: ColumnLike, low: float, high: float) -> Column:
    """Clamp values to the range ``[low, high]``, preserving nulls."""
    value = as_column(column)
    return F.when(value < low, low).when(value > high, high).otherwise(value)
