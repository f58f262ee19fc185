"""String parsers that accept only their documented formats, with ANSI mode on or off.

Spark's built-in casts are too lenient for dirty data: they read ``7000d`` and ``Infinity`` as
numbers and ``2025-04`` as a date. Each parser therefore validates the format first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from starprep.functions.columns import ColumnLike, as_column

_DECIMAL_NOTATION = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
# Fast path for most numbers: the cast validates these correctly, and they are too short to overflow.
_PLAIN_DIGITS = r"\A[0-9.]{1,300}+\z"
_YEAR_MONTH_DAY = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

INVALID_DATE_MESSAGE = "not a valid date: "


def parse_number(column: ColumnLike) -> Column:
    """Parse a finite ASCII decimal as a double; null if invalid.

    A sign, fraction, exponent and surrounding spaces are allowed.
    """
    text = as_column(column)
    number = text.try_cast("double")
    is_valid = text.rlike(_DECIMAL_NOTATION) & (F.abs(number) < float("inf"))
    return F.when(text.rlike(_PLAIN_DIGITS) | is_valid, number)


def round_to_long(column: ColumnLike) -> Column:
    """Round a double half to even and cast it to long; null on overflow."""
    # Spark's cast saturates the out-of-range 2^63 to Long.MaxValue. No double equals that value,
    # so it always indicates overflow.
    return F.nullif(F.rint(column).try_cast("long"), F.lit(2**63 - 1))


def coerce_integer(column: ColumnLike) -> Column:
    """Parse a string as a long, rounding half to even; null if it is not a valid number."""
    return round_to_long(parse_number(column))


def parse_exact_integer(column: ColumnLike) -> Column:
    """Like `coerce_integer`, but cast integer strings directly to long to avoid precision loss."""
    text = as_column(column)
    exact_value = F.when(text.rlike(r"\A-?[0-9]++\z"), text.try_cast("long"))
    return exact_value.otherwise(coerce_integer(text))


def parse_date(column: ColumnLike, formats: Sequence[str] = ()) -> Column:
    """Parse a string as a date; null if invalid.

    By default the string must be a valid year-month-day date, with optional zero padding.
    ``formats`` gives Spark datetime patterns to try instead, in order.
    """
    text = as_column(column)
    if formats:
        return F.coalesce(*[F.try_to_date(text, pattern) for pattern in formats])
    return F.when(text.rlike(_YEAR_MONTH_DAY), text.try_cast("date"))


def parse_date_strict(column: ColumnLike, formats: Sequence[str] = ()) -> Column:
    """Like `parse_date`, but fail the job on an invalid date. Nulls are preserved."""
    text = as_column(column)
    parse_error = F.raise_error(F.concat(F.lit(INVALID_DATE_MESSAGE), text))
    return F.when(text.isNotNull(), F.coalesce(parse_date(text, formats), parse_error))
