"""Values derived from typed columns: ratios, ages, buckets and date parts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from starprep.functions.columns import ColumnLike, as_column
from starprep.functions.parsing import round_to_long


def rounded_ratio(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Divide and round half to even; null on division by zero or 64-bit overflow."""
    return round_to_long(F.try_divide(as_column(numerator).cast("double"), denominator))


def age_in_years(year: ColumnLike, as_of_year: int | None = None) -> Column:
    """Return ``as_of_year`` (default: the current year) minus ``year``. May be negative."""
    reference_year = (
        F.year(F.current_date()) if as_of_year is None else F.lit(as_of_year)
    )
    return F.try_subtract(reference_year.cast("long"), year)


def bucketize(
    column: ColumnLike, edges: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the label of the right-closed bucket ``(lower, upper]`` that contains the value.

    Values outside all buckets map to null.
    """
    if len(edges) != len(labels) + 1 or list(edges) != sorted(set(edges)):
        raise ValueError("bands need rising edges, one more than there are labels")
    value = as_column(column)
    bucket = F.when(value <= edges[0], F.lit(None).cast("string"))
    for upper, label in zip(edges[1:], labels):
        bucket = bucket.when(value <= upper, label)
    return bucket


def date_parts(
    column: ColumnLike, names: Sequence[str] = ("year", "month", "quarter")
) -> dict[str, Column]:
    """Return year, month (1-12) and quarter (1-4), keyed by ``names``, for ``withColumns``."""
    return dict(
        zip(names, (F.year(column), F.month(column), F.quarter(column)), strict=True)
    )


def month_start(column: ColumnLike) -> Column:
    """Truncate a date or a timestamp without time zone to the first day of its month."""
    return F.trunc(as_column(column).cast("date"), "month")
