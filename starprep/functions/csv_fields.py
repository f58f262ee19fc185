"""CSV parsing for deliveries and hand-off files: RFC 4180 quoting and missing-value markers.

Spark's CSV reader silently repairs malformed quoting, so lines that need individual validation
are split with these expressions instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starprep.functions.columns import ColumnLike, as_column

# Strings that spreadsheets and dataframe libraries write for missing values.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^",]*+)'


def split_fields(line: ColumnLike) -> Column:
    """Split a CSV line into an array of unquoted fields; null if its quoting is malformed."""
    text = as_column(line)
    raw_fields = F.regexp_extract_all(
        F.concat(text, F.lit(",")), F.lit(rf"\G({_FIELD}),"), 1
    )
    is_valid = text.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")
    is_unquoted = ~text.contains('"')
    return F.when(is_unquoted, F.split(text, ",")).when(
        is_valid, F.transform(raw_fields, _unquote)
    )


def has_unbalanced_quotes(line: Column) -> Column:
    """Check whether the line contains an odd number of double quotes."""
    return (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))) % 2 == 1


def opens_quoted_field(line: Column) -> Column:
    """Check whether the line can start a record and ends inside a quoted field."""
    return line.rlike(rf'\A(?:{_FIELD},)*+"{_QUOTED_TEXT}\z')


def closes_quoted_field(line: Column) -> Column:
    """Check whether the line can start inside a quoted field and end a record."""
    return line.rlike(rf'\A{_QUOTED_TEXT}"(?:,{_FIELD})*+\r?\z')


def _unquote(text: Column) -> Column:
    inner = text.substr(F.lit(2), F.length(text) - 2)
    return F.when(
        text.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(text)


def null_if_missing(field: ColumnLike) -> Column:
    """Replace empty strings and exact matches of a missing-value marker with null."""
    text = as_column(field)
    return F.when(~text.isin(*MISSING_MARKERS), text)
