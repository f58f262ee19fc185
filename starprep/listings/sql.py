"""SQL fragments for the DuckDB reference queries that tests compare job results against.

The queries favour readability over performance and share no logic with the Spark code.
They expect each table in the data directory to be registered as a view of the same name.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from starprep.listings.schema import FIELDS, NUMBERS

ALL_FIELDS = ", ".join(FIELDS)


def each(
    template: str | Callable[[str], str], columns: Iterable[str], separator: str = ", "
) -> str:
    """Render a template for each column and join the results; ``{0}`` is the column name."""
    return separator.join(
        map(template.format if isinstance(template, str) else template, columns)
    )


def number(expr: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    parsed = f"try_cast(trim({expr}) AS DOUBLE)"
    return f"if(regexp_full_match({expr}, '{pattern}') AND isfinite({parsed}), {parsed}, NULL)"


def round_half_even(expr: str) -> str:
    return f"if(({expr}) - floor({expr}) = 0.5, 2 * round(({expr}) / 2), round({expr}))"


def round_to_bigint(expr: str) -> str:
    return f"try_cast({round_half_even(expr)} AS BIGINT)"


def day(expr: str) -> str:
    return (
        f"if(regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
        f"AND {expr} NOT LIKE '0000%', try_cast({expr} AS DATE), NULL)"
    )


def normalized(expr: str) -> str:
    whitespace = r"[\t-\r\x{85}\p{Z}]+"
    return f"lower(regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g'))"


def with_parsed_numbers(table: str) -> str:
    return f"SELECT * REPLACE ({each(lambda c: f'{number(c)} AS {c}', NUMBERS)}) FROM {table}"


def with_standardized_cities(table: str) -> str:
    return (
        f"SELECT t.* REPLACE (coalesce(a.ville, {normalized('t.ville')}) AS ville) FROM {table} t "
        f"LEFT JOIN ville_aliases a ON a.spelling = {normalized('t.ville')}"
    )


def unpivot_columns(
    table: str, columns: Iterable[str], sql_type: str = "DOUBLE"
) -> str:
    """Return a query that unpivots ``columns`` into ``column_name`` and ``value``."""
    template = (
        f"SELECT *, '{{0}}' AS column_name, {{0}}::{sql_type} AS value FROM {table}"
    )
    return each(template, columns, " UNION ALL ")


TITLE_TYPE = """CASE WHEN contains(lower(titre), 'appartement') THEN 'Appartement'
    WHEN contains(lower(titre), 'villa') THEN 'Villa'
    WHEN contains(lower(titre), 'bureau') THEN 'Bureau'
    WHEN contains(lower(titre), 'terrain') THEN 'Terrain'
    WHEN contains(lower(titre), 'duplex') THEN 'Duplex' END"""

PRICE_TRANSACTION = (
    "CASE WHEN prix <= 30000 THEN 'Location' WHEN prix > 30000 THEN 'Vente' END"
)

WITHIN_UPPER_LIMITS = "nb_chambres <= 10 AND nb_salles_bain <= 6 AND prix <= 20000000"
WITHIN_LIMITS = f"surface >= 30 AND {WITHIN_UPPER_LIMITS}"

QUARTILES_AND_FENCES = """quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
    q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence"""

FACTS = """facts AS (
    SELECT * FROM fact_annonces
    LEFT JOIN dim_date USING (date_id) LEFT JOIN dim_location USING (location_id)
    LEFT JOIN dim_bien USING (bien_id) LEFT JOIN dim_transaction USING (transaction_id))"""
