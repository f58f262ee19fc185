"""DuckDB reference SQL for the monitoring streams' output once all records are processed."""

from starprep.listings import sql
from starprep.plans.lifecycle_sql import PRICED_CTE, intervals_cte

DAILY_CITY_COUNTS_SQL = f"""
SELECT collected_at::DATE AS collected_day, ville, count(*) AS records,
       count(DISTINCT annonce_id) AS listings
FROM ({sql.with_standardized_cities("annonces_raw")}) WHERE collected_at IS NOT NULL GROUP BY ALL
"""

WEEKLY_QUALITY_SQL = f"""
SELECT collected_at::DATE - back::INT AS window_start, count(*) AS records,
       count(*) - count(annonce_id) AS null_ids, count(*) - count(quartier) AS null_districts,
       count(*) - count(type_bien) AS null_types,
       count(*) - count({sql.day("date_publication")}) AS bad_dates,
       count(*) - count({sql.number("prix")}) AS bad_prices
FROM (SELECT *, unnest(range(7)) AS back FROM annonces_raw WHERE collected_at IS NOT NULL)
GROUP BY window_start
"""

TRACKED_PRICES_SQL = f"""
WITH {PRICED_CTE}
SELECT annonce_id, first(prix ORDER BY collected_at, row_ord) AS first_prix,
       last(prix ORDER BY collected_at, row_ord) AS current_prix, min(prix) AS min_prix,
       max(prix) AS max_prix, count(*) AS records, current_prix < first_prix AS reduced
FROM priced GROUP BY annonce_id
"""

LISTING_SPELLS_SQL = f"WITH {intervals_cte('annonces_raw', 'annonce_id')} FROM spells"
