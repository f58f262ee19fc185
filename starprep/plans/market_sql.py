"""DuckDB reference queries for the market reports."""

from starprep.listings.sql import FACTS

_HAS_DATE_AND_MARKET_KEYS = (
    "date_publication IS NOT NULL AND ville IS NOT NULL AND transaction IS NOT NULL"
)
_HAS_PEER_GROUP_KEYS = """ville IS NOT NULL AND quartier IS NOT NULL
    AND type_bien IS NOT NULL AND transaction IS NOT NULL"""

OVERVIEW_CUBE_SQL = f"""
WITH {FACTS}
SELECT grouping(ville, type_bien, transaction)::INT AS level, ville, type_bien, transaction,
       count(*) AS listings, sum(prix)::BIGINT AS prix_sum, avg(prix) AS prix_mean,
       avg(surface) AS surface_mean, avg(prix_m2) AS prix_m2_mean
FROM facts GROUP BY CUBE (ville, type_bien, transaction) HAVING count(*) > 0
"""

MONTHLY_TREND_SQL = f"""
WITH {FACTS},
months AS (
    SELECT ville, transaction, date_trunc('month', date_publication)::DATE AS month,
           count(*) AS n, median(prix_m2) AS m
    FROM facts WHERE {_HAS_DATE_AND_MARKET_KEYS} GROUP BY ALL),
calendar AS (
    SELECT ville, transaction,
           unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM months GROUP BY ville, transaction)
SELECT ville, transaction, month, coalesce(n, 0) AS listings, m AS median_prix_m2,
       m / nullif(lag(m) OVER w, 0) AS month_ratio, m / nullif(lag(m, 12) OVER w, 0) AS year_ratio
FROM calendar LEFT JOIN months USING (ville, transaction, month)
WINDOW w AS (PARTITION BY ville, transaction ORDER BY month)
"""

DISTRICT_RANKING_SQL = f"""
WITH {FACTS},
used AS (
    SELECT *, median(prix_m2) OVER (PARTITION BY ville, type_bien, transaction) AS city_median
    FROM facts WHERE {_HAS_PEER_GROUP_KEYS} AND prix_m2 IS NOT NULL)
SELECT ville, type_bien, transaction, quartier, count(*) AS listings,
       median(prix_m2) AS median_prix_m2, median(prix_m2) / nullif(city_median, 0) AS city_ratio,
       rank() OVER (PARTITION BY ville, type_bien, transaction ORDER BY median(prix_m2) DESC)::INT
       AS price_rank
FROM used GROUP BY ville, type_bien, transaction, quartier, city_median
"""

BAND_MIX_SQL = f"""
WITH {FACTS}
SELECT ville, transaction, categorie_surface,
       count(*) FILTER (categorie_prix = 'Economique') AS economique,
       count(*) FILTER (categorie_prix = 'Moyen') AS moyen,
       count(*) FILTER (categorie_prix = 'Haut Standing') AS haut_standing,
       count(*) FILTER (categorie_prix = 'Luxe') AS luxe,
       count(*) - economique - moyen - haut_standing - luxe AS unbanded, count(*) AS listings,
       count(*) / sum(count(*)) OVER (PARTITION BY ville, transaction) AS share
FROM facts GROUP BY ville, transaction, categorie_surface
"""

PRICE_BY_AGE_SQL = f"""
WITH {FACTS}
SELECT type_bien, transaction, floor(age_bien / 10)::BIGINT * 10 AS age_from, count(*) AS listings,
       avg(prix_m2) AS mean_prix_m2, median(prix_m2) AS median_prix_m2
FROM facts GROUP BY ALL
"""

RENTAL_YIELD_SQL = f"""
WITH {FACTS}
SELECT ville, quartier, type_bien,
       count(*) FILTER (transaction = 'Vente') AS sale_listings,
       count(*) FILTER (transaction = 'Location') AS rent_listings,
       median(prix / surface) FILTER (transaction = 'Vente') AS sale_m2,
       median(prix / surface) FILTER (transaction = 'Location') AS rent_m2,
       1200 * rent_m2 / sale_m2 AS yield_percent
FROM facts WHERE {_HAS_PEER_GROUP_KEYS} AND prix > 0 AND surface > 0
GROUP BY ville, quartier, type_bien HAVING sale_listings > 0 AND rent_listings > 0
"""

PRICE_POSITIONS_SQL = f"""
WITH {FACTS}
SELECT annonce_id, prix_m2, count(*) OVER w AS peers,
       prix_m2 / median(prix_m2) OVER w AS median_ratio,
       (rank() OVER (w ORDER BY prix_m2) - 1) / count(*) OVER w AS cheaper_share
FROM facts WHERE {_HAS_PEER_GROUP_KEYS} AND prix_m2 > 0
WINDOW w AS (PARTITION BY ville, quartier, type_bien, transaction)
"""

ROLLING_MEDIAN_SQL = f"""
WITH {FACTS}
SELECT DISTINCT ville, transaction, date_publication,
       count(*) OVER (PARTITION BY ville, transaction, date_publication) AS day_listings,
       count(*) OVER w AS period_listings, median(prix_m2) OVER w AS median_prix_m2
FROM facts WHERE {_HAS_DATE_AND_MARKET_KEYS} AND prix_m2 IS NOT NULL
WINDOW w AS (PARTITION BY ville, transaction ORDER BY date_publication
             RANGE INTERVAL 89 DAYS PRECEDING)
"""

PRICE_INDEX_SQL = f"""
WITH {FACTS},
cells AS (
    SELECT ville, transaction, quartier, type_bien, count(*) AS n, avg(prix_m2) AS price,
           date_trunc('quarter', date_publication)::DATE AS quarter_start
    FROM facts WHERE {_HAS_DATE_AND_MARKET_KEYS} AND {_HAS_PEER_GROUP_KEYS} AND prix_m2 > 0 GROUP BY ALL),
base AS (
    FROM cells QUALIFY quarter_start = min(quarter_start) OVER (PARTITION BY ville, transaction))
SELECT ville, transaction, c.quarter_start, count(b.n) AS cells,
       100 * sum(b.n * c.price) / sum(b.n * b.price) AS price_index
FROM cells c LEFT JOIN base b USING (ville, transaction, quartier, type_bien) GROUP BY ALL
"""

COMPARABLES_SQL = f"""
WITH listings AS (FROM annonces_clean WHERE {_HAS_PEER_GROUP_KEYS} AND prix > 0 AND surface > 0),
pairs AS (
    SELECT a.annonce_id, a.surface, b.annonce_id AS other, b.prix / b.surface AS unit_price,
           row_number() OVER (PARTITION BY a.annonce_id
                              ORDER BY abs(a.surface - b.surface), b.annonce_id) AS place
    FROM listings a LEFT JOIN listings b
    ON a.ville = b.ville AND a.quartier = b.quartier AND a.type_bien = b.type_bien
       AND a.transaction = b.transaction AND a.annonce_id <> b.annonce_id)
SELECT annonce_id, count(other)::INT AS comparables, arg_min(other, place) AS nearest_id,
       surface * median(unit_price) AS estimated_prix
FROM pairs WHERE place <= 5 GROUP BY annonce_id, surface
"""
