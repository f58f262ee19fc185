"""DuckDB reference queries for the spelling jobs."""

from starprep.listings import sql

# DuckDB computes edit distance in bytes, so first encode each character as a single byte based on
# its position in the alias.
_RECODED = """array_to_string(
    [chr(33 + strpos(a.spelling, c)::INT) FOR c IN regexp_extract_all({0}, '(?s).')], '')"""

ALIAS_SUGGESTIONS_SQL = f"""
WITH unlisted AS (
    SELECT spelling, count(*) AS records
    FROM (SELECT {sql.normalized("ville")} AS spelling FROM annonces_raw WHERE ville IS NOT NULL)
    ANTI JOIN ville_aliases USING (spelling) GROUP BY spelling)
SELECT u.spelling, records, suggested_ville, distance
FROM unlisted u LEFT JOIN LATERAL (
    SELECT a.ville AS suggested_ville,
           levenshtein({sql.each(_RECODED, ["u.spelling", "a.spelling"])})::INT AS distance
    FROM ville_aliases a WHERE distance <= 2 ORDER BY distance, a.ville LIMIT 1) ON true
"""

DISTRICT_VARIANTS_SQL = rf"""
WITH spelled AS (
    SELECT ville, quartier AS spelling, count(*) AS listings,
           regexp_replace(strip_accents(lower(quartier)), '[^\pL\pN]', '', 'g') AS name
    FROM ({sql.with_standardized_cities("annonces_staged")}) GROUP BY ville, quartier)
SELECT ville, spelling, listings,
       first(spelling) OVER (PARTITION BY ville, name ORDER BY listings DESC, spelling)
       AS suggested_quartier
FROM spelled WHERE ville IS NOT NULL AND name <> '' QUALIFY spelling <> suggested_quartier
"""
