"""DuckDB reference SQL for the exploratory analysis jobs."""

from starprep.listings import sql
from starprep.listings.schema import DATE, FIELDS, NUMBERS
from starprep.listings.sql import ALL_FIELDS, each
from starprep.plans.cleaning_sql import (
    FILLED_DATE,
    FILLED_DISTRICT,
    FILLED_YEAR,
    district_modes,
)
from starprep.plans.repairs_sql import TYPED_FEED
from starprep.plans.staging_sql import STAGED_LISTINGS_SQL

EXPLORED_RECORDS_SQL = f"""
WITH typed AS (
    SELECT * REPLACE (coalesce(type_bien, {sql.TITLE_TYPE}) AS type_bien) FROM ({TYPED_FEED})),
filled AS (
    SELECT * REPLACE ({FILLED_DATE}, {FILLED_DISTRICT}, {FILLED_YEAR})
    FROM typed LEFT JOIN ({district_modes("typed")}) USING (ville))
SELECT min(row_ord) AS row_ord, {ALL_FIELDS}
FROM filled WHERE {sql.WITHIN_UPPER_LIMITS} GROUP BY ALL
"""

COLUMN_PROFILES_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name,
        replace(lower(typeof(min({name}))), 'varchar', 'string') AS data_type,
        count(*) AS total_rows, count({name}) AS non_null,
        100.0 * (total_rows - non_null) / nullif(total_rows, 0) AS missing_percent FROM {table}"""
    for table in ("annonces_raw", "annonces_staged", "annonces_clean")
    for name in FIELDS
)

FIRST_ROWS_SQL = f"""
SELECT row_number() OVER (ORDER BY {sql.day("date_publication")} NULLS LAST, row_ord)::INT - 1
       AS position, row_ord, {ALL_FIELDS}
FROM annonces_raw QUALIFY position < 30
"""

CATEGORY_DOMAINS_SQL = f"""
SELECT column_name, value,
       row_number() OVER (PARTITION BY column_name ORDER BY value)::INT - 1 AS position,
       count(*) AS listings
FROM ({sql.unpivot_columns("annonces_staged", ["type_bien", "transaction"], "VARCHAR")})
WHERE value IS NOT NULL GROUP BY column_name, value
"""

VALUES_IN_ORDER_SQL = f"""
SELECT column_name,
       row_number() OVER (PARTITION BY column_name ORDER BY min(row_ord)) - 1 AS position,
       value, min(row_ord) AS first_row_ord
FROM ({sql.unpivot_columns("annonces_raw", ["annee_construction", "type_bien"], "VARCHAR")})
GROUP BY column_name, value
"""

AREA_COUNTS_SQL = """
SELECT surface, count(*) AS listings, row_number() OVER (ORDER BY count(*), surface) - 1 AS position
FROM annonces_clean GROUP BY surface
"""

PRICE_DESCRIPTION_SQL = f"""
SELECT transaction, count(p) AS priced, avg(p) AS mean, stddev_samp(p) AS std, min(p) AS min_prix,
       quantile_cont(p, 0.25) AS q1, median(p) AS median, quantile_cont(p, 0.75) AS q3,
       max(p) AS max_prix
FROM (SELECT transaction, {sql.round_to_bigint("prix")} AS p FROM ({STAGED_LISTINGS_SQL}))
WHERE transaction IS NOT NULL GROUP BY transaction
"""

PRICE_TAILS_SQL = " UNION ALL ".join(
    f"""SELECT transaction, {percentile} AS percentile,
        quantile_cont({sql.round_half_even("prix")}, {percentile / 100}) AS prix
    FROM annonces_staged WHERE transaction IS NOT NULL GROUP BY transaction"""
    for percentile in (90, 95, 99)
)

MISSING_PATTERNS_SQL = f"""
SELECT type_bien, concat_ws(',', {each("if({0} IS NULL, '{0}', NULL)", FIELDS)}) AS missing_fields,
       count(*) AS listings, count(*) / sum(count(*)) OVER (PARTITION BY type_bien) AS share
FROM annonces_staged GROUP BY type_bien, missing_fields
"""


def _average_rank(column: str) -> str:
    partition_clause = "PARTITION BY transaction, column_name, value IS NULL"
    window = f"({partition_clause} ORDER BY {column})"
    return f"(rank() OVER {window} + count(*) OVER {window}) / 2"


CORRELATIONS_SQL = f"""
SELECT transaction, column_name, count(value) AS pairs,
       nullif(corr(value, prix), 'nan'::DOUBLE) AS pearson,
       nullif(corr(x, y) FILTER (value IS NOT NULL), 'nan'::DOUBLE) AS spearman
FROM (SELECT *, {_average_rank("value")} AS x, {_average_rank("prix")} AS y
      FROM ({sql.unpivot_columns("annonces_clean", NUMBERS[1:])}))
GROUP BY transaction, column_name
"""

_LABELS = ("ville", "quartier", "type_bien", "transaction")

DEPENDENCIES_SQL = f"""
WITH cells AS (FROM ({sql.unpivot_columns("annonces_clean", _LABELS, "VARCHAR")}) WHERE value IS NOT NULL),
pairs AS (
    SELECT a.column_name AS given, b.column_name AS guessed, a.value AS key, count(*) AS n,
           sum(count(*)) OVER (PARTITION BY a.column_name, b.column_name, b.value) AS overall
    FROM cells a JOIN cells b USING (annonce_id) WHERE a.column_name <> b.column_name
    GROUP BY a.column_name, b.column_name, a.value, b.value)
SELECT given, guessed, sum(total)::BIGINT AS compared, sum(best) / sum(total) AS agreement,
       max(best_overall) / sum(total) AS baseline
FROM (SELECT given, guessed, sum(n) AS total, max(n) AS best, max(overall) AS best_overall
      FROM pairs GROUP BY given, guessed, key)
GROUP BY given, guessed
"""

VALUE_FORMATS_SQL = rf"""
SELECT column_name,
       translate(regexp_replace(value, '[\pL\pM]+', 'a', 'g'), '012345678', '999999999') AS format,
       count(*) AS records, count(DISTINCT value) AS distinct_values, min(value) AS example
FROM ({sql.unpivot_columns("annonces_raw", [DATE, *NUMBERS], "VARCHAR")}) WHERE value IS NOT NULL
GROUP BY ALL
"""
