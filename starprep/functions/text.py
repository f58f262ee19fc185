"""Text normalisation and keyword rules."""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from starprep.functions.columns import ColumnLike, as_column

# Characters with the Unicode White_Space property. Spark's trim strips only the ASCII space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Maps Latin letters with a diacritic to their base letters.
_BASE_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xC0, 0x180))
    if len(unicodedata.normalize("NFD", letter)) > 1
}


def normalize_text(column: ColumnLike) -> Column:
    """Trim Unicode whitespace and convert to lowercase. Accents are preserved."""
    return F.lower(F.btrim(column, F.lit(WHITE_SPACE)))


def fold_accents(column: ColumnLike) -> Column:
    """Remove diacritics from Latin letters, whether composed or decomposed."""
    folded = F.translate(
        column, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    return F.regexp_replace(folded, r"\p{M}+", "")


def normalize_name(column: ColumnLike) -> Column:
    """Lowercase a name and strip accents and non-alphanumerics; null if the result is empty."""
    normalized = F.regexp_replace(fold_accents(F.lower(column)), r"[^\p{L}\p{N}]+", "")
    return F.nullif(normalized, F.lit(""))


def words(column: ColumnLike) -> Column:
    """Tokenize text into lowercase runs of letters, in any script; null gives an empty array."""
    text = F.lower(F.coalesce(as_column(column), F.lit("")))
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}]+"), 0)


def map_aliases(column: ColumnLike, aliases: Mapping[str, str]) -> Column:
    """Replace values that exactly match a key in ``aliases``; all others pass through."""
    value = as_column(column)
    if not aliases:
        return value
    alias_map = F.create_map(
        *[F.lit(text) for pair in aliases.items() for text in pair]
    )
    return F.coalesce(F.try_element_at(alias_map, value), value)


def classify_keywords(column: ColumnLike, rules: Mapping[str, str]) -> Column:
    """Return the label of the first rule whose keyword is a case-insensitive substring, or null.

    Precedence follows rule order, not the keyword's position in the text.
    """
    text = F.lower(column)
    labels = [
        F.when(text.contains(keyword.lower()), label)
        for keyword, label in rules.items()
    ]
    return F.coalesce(*labels, F.lit(None).cast("string"))


def apply_regex_replacements(column: ColumnLike, rules: Mapping[str, str]) -> Column:
    """Apply each regex replacement in order; ``$1`` refers to the first capture group."""
    text = as_column(column)
    for pattern, replacement in rules.items():
        text = F.regexp_replace(text, pattern, replacement)
    return text
