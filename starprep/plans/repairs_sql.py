"""DuckDB reference queries for the repair jobs."""

from starprep.listings import sql
from starprep.listings.schema import DATE, DETAILS, NUMBERS
from starprep.listings.sql import ALL_FIELDS, each
from starprep.plans.cleaning_sql import group_median, cast_columns

_PARSED_DATE = sql.day(DATE)
_FAILED_CASTS = each(
    "if(r.{0} IS NOT NULL AND t.{0} IS NULL, '{0}', NULL)", [DATE, *NUMBERS]
)

TYPED_FEED = cast_columns(f"({sql.with_parsed_numbers('annonces_raw')})")

TYPED_RECORDS_SQL = f"""
SELECT row_ord, t.annonce_id, {each("t.{0}", [DATE, *NUMBERS])},
       concat_ws(',', {_FAILED_CASTS}) AS failed_fields
FROM annonces_raw r JOIN ({TYPED_FEED}) t USING (row_ord)
"""

INVALID_DATES_SQL = f"""
SELECT date_publication AS bad_text, count(*) AS records, min(row_ord) AS first_row_ord
FROM annonces_raw WHERE date_publication IS NOT NULL AND {_PARSED_DATE} IS NULL GROUP BY ALL
"""

FORWARD_FILLED_DATES_SQL = f"""
SELECT row_ord, last_value(d IGNORE NULLS) OVER w AS date_publication,
       max(if(d IS NULL, NULL, row_ord)) OVER w AS source_row_ord
FROM (SELECT row_ord, {_PARSED_DATE} AS d FROM annonces_raw) WINDOW w AS (ORDER BY row_ord)
"""

BACKWARD_FILLED_DATES_SQL = f"""
SELECT annonce_id, ville, last_value(d IGNORE NULLS) OVER w AS date_publication,
       min(if(d IS NULL, NULL, row_ord)) OVER w AS source_row_ord
FROM (SELECT *, {_PARSED_DATE} AS d FROM ({sql.with_standardized_cities("annonces_staged")}))
WINDOW w AS (PARTITION BY ville ORDER BY row_ord DESC, annonce_id DESC)
"""

DATE_POSITIONS_SQL = f"""
SELECT annonce_id, d AS date_publication,
       row_number() OVER (ORDER BY d NULLS LAST, row_ord, annonce_id) - 1 AS position
FROM (SELECT *, {_PARSED_DATE} AS d FROM annonces_staged)
"""

_LIMITS = {"prix": 20_000_000, "nb_chambres": 10, "nb_salles_bain": 6}


def _replace_over_limit_expr(column: str) -> str:
    group_median_expr = group_median(column, "ville, type_bien")
    median = f"if(ville IS NULL OR type_bien IS NULL, NULL, {group_median_expr})"
    return f"if({column} > {_LIMITS[column]}, {median}, {column}) AS {column}"


REPLACED_VALUES_SQL = f"""
SELECT annonce_id, {each(_replace_over_limit_expr, _LIMITS)},
       {each(lambda c: f"if(t.{c} > {_LIMITS[c]}, 1, 0)", _LIMITS, " + ")} AS replaced
FROM ({cast_columns("annonces_staged")}) t
"""

DISTINCT_RECORDS_SQL = f"""
SELECT min(row_ord) AS row_ord, {ALL_FIELDS}, count(*) AS copies FROM annonces_raw GROUP BY ALL
"""

CONSOLIDATED_LISTINGS_SQL = f"""
SELECT annonce_id, {each("arg_min({0}, row_ord) AS {0}", DETAILS)}, count(*) AS records,
       concat_ws(',', {each("if(count(DISTINCT {0}) > 1, '{0}', NULL)", DETAILS)}) AS conflicts
FROM annonces_raw WHERE annonce_id IS NOT NULL GROUP BY annonce_id
"""
