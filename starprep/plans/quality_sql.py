"""DuckDB reference queries for the data quality checks."""

from starprep.listings import sql
from starprep.listings.rules import OUTLIER_COLUMNS
from starprep.listings.schema import FIELDS, NUMBERS, STAR
from starprep.listings.sql import ALL_FIELDS
from starprep.plans.features_sql import PRICE_BAND, SIZE_BAND, UNIT_PRICE
from starprep.plans.refresh_sql import FEED_STAGE_CTES
from starprep.plans.staging_sql import SPLIT_LINES_CTE

_HEADER = ",".join(FIELDS)

FILE_AUDIT_SQL = f"""
WITH {SPLIT_LINES_CTE}
SELECT file_name,
       bool_or(line_no = 1 AND line_text IN ('{_HEADER}', chr(65279) || '{_HEADER}')) AS header_ok,
       count(*) FILTER (line_no <> 1 AND line_text = '') AS empty_lines,
       count(*) FILTER (line_no <> 1 AND NOT well_formed) AS broken_lines,
       count(*) FILTER (line_no <> 1 AND well_formed AND len(f) < 13 AND line_text <> '')
       AS short_lines,
       count(*) FILTER (line_no <> 1 AND well_formed AND len(f) = 13) AS full_lines,
       count(*) FILTER (line_no <> 1 AND well_formed AND len(f) > 13) AS long_lines
FROM split_lines GROUP BY file_name
"""

LOAD_AUDIT_SQL = f"""
SELECT date_trunc('month', collected_at)::DATE AS month, count(*) AS rows_read,
       count(*) - count(annonce_id) AS null_ids,
       count(annonce_id) FILTER (row_ord = first_of_id) AS first_records,
       count(annonce_id) FILTER (row_ord > first_of_id) AS repeats,
       count(annonce_id) FILTER (row_ord > first_of_id AND first_copy = first_of_id)
       AS identical_repeats
FROM (SELECT *, min(row_ord) OVER (PARTITION BY annonce_id) AS first_of_id,
             min(row_ord) OVER (PARTITION BY {ALL_FIELDS}) AS first_copy FROM annonces_raw)
GROUP BY month
"""

KEY_VIOLATIONS_SQL = """
SELECT annonce_id, if(annonce_id IS NULL, 'missing', 'repeated') AS violation, count(*) AS records,
       min(row_ord) AS first_row_ord, max(row_ord) AS last_row_ord
FROM annonces_raw GROUP BY annonce_id HAVING annonce_id IS NULL OR count(*) > 1
"""

ORPHANS_SQL = " UNION ALL ".join(
    f"""SELECT annonce_id, '{dim.key}' AS column_name, {dim.key} AS missing_id
    FROM fact_annonces ANTI JOIN {dim.table} USING ({dim.key}) WHERE {dim.key} IS NOT NULL"""
    for dim in STAR.dimensions
)

STALE_DERIVED_VALUES_SQL = f"""
FROM (SELECT annonce_id, 'prix_m2' AS column_name, prix_m2::VARCHAR AS stored,
             {UNIT_PRICE}::VARCHAR AS expected FROM fact_annonces
      UNION ALL SELECT annonce_id, 'categorie_prix', categorie_prix, {PRICE_BAND}
      FROM fact_annonces JOIN dim_transaction USING (transaction_id)
      UNION ALL SELECT annonce_id, 'categorie_surface', categorie_surface, {SIZE_BAND}
      FROM fact_annonces JOIN dim_bien USING (bien_id))
WHERE stored IS DISTINCT FROM expected
"""

LABEL_BACKTEST_SQL = f"""
WITH listings AS (SELECT * REPLACE ({sql.round_half_even("prix")} AS prix) FROM annonces_staged)
SELECT *, count(*) AS listings,
       count(*) / sum(count(*)) OVER (PARTITION BY column_name, stated) AS share
FROM (SELECT 'type_bien' AS column_name, type_bien AS stated, {sql.TITLE_TYPE} AS inferred
      FROM listings
      UNION ALL SELECT 'transaction', transaction, {sql.PRICE_TRANSACTION} FROM listings)
WHERE stated IS NOT NULL GROUP BY column_name, stated, inferred
"""

OUTLIER_ROWS_SQL = f"""
WITH cells AS ({sql.unpivot_columns("annonces_staged", OUTLIER_COLUMNS)})
SELECT annonce_id, column_name, value, lower_fence, upper_fence,
       if(value < lower_fence, 'low', 'high') AS side
FROM cells JOIN (SELECT column_name, {sql.QUARTILES_AND_FENCES} FROM cells GROUP BY column_name)
     USING (column_name)
WHERE value < lower_fence OR value > upper_fence
"""

SEGMENT_OUTLIERS_SQL = f"""
WITH listings AS (
    SELECT *, [ville, type_bien, transaction] AS segment, {sql.round_half_even("prix / surface")} AS value
    FROM annonces_clean WHERE surface > 0)
SELECT annonce_id, ville, type_bien, transaction, value AS prix_m2, lower_fence, upper_fence
FROM listings l JOIN (SELECT segment, {sql.QUARTILES_AND_FENCES} FROM listings GROUP BY segment) s
     ON l.segment IS NOT DISTINCT FROM s.segment
WHERE value < lower_fence OR value > upper_fence
"""

DRIFT_SQL = f"""
WITH {sql.FACTS},
sides AS (
    SELECT *, false AS is_new FROM facts WHERE transaction IS NOT NULL
    UNION ALL BY NAME SELECT *, true AS is_new FROM annonces_clean),
shares AS (
    SELECT transaction, column_name,
           count(value) FILTER (NOT is_new) OVER whole AS old_count,
           count(value) FILTER (is_new) OVER whole AS new_count,
           count(value) FILTER (NOT is_new) OVER upto / nullif(old_count, 0) AS old_share,
           count(value) FILTER (is_new) OVER upto / nullif(new_count, 0) AS new_share
    FROM ({sql.unpivot_columns("sides", NUMBERS[:-1])})
    WINDOW whole AS (PARTITION BY transaction, column_name),
           upto AS (PARTITION BY transaction, column_name ORDER BY value))
SELECT transaction, column_name, old_count, new_count, max(abs(old_share - new_share)) AS distance
FROM shares GROUP BY ALL
"""

MEMBER_USAGE_SQL = " UNION ALL ".join(
    f"""SELECT '{dim.key}' AS column_name, {dim.key} AS member_id, count(annonce_id) AS facts
    FROM {dim.table} LEFT JOIN fact_annonces USING ({dim.key}) GROUP BY ALL"""
    for dim in STAR.dimensions
)

LISTING_RECONCILIATION_SQL = f"""
WITH {FEED_STAGE_CTES},
records AS (
    SELECT annonce_id, row_ord > min(row_ord) OVER w AS is_repeat,
           if(annonce_id IS NULL, ville, first(ville) OVER (w ORDER BY row_ord)) AS ville,
           annonce_id IN (SELECT annonce_id FROM clean) AS kept
    FROM ({sql.with_standardized_cities("annonces_raw")}) WINDOW w AS (PARTITION BY annonce_id))
SELECT ville, count(*) AS records, count(*) - count(annonce_id) AS without_id,
       count(annonce_id) FILTER (is_repeat) AS repeats,
       count(annonce_id) FILTER (NOT is_repeat AND NOT kept) AS beyond_limits,
       count(annonce_id) FILTER (NOT is_repeat AND kept) AS facts
FROM records GROUP BY ville
"""
