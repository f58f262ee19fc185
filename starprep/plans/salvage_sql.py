"""DuckDB reference queries for the salvage jobs."""

from starprep.listings import sql
from starprep.plans.features_sql import UNIT_PRICE

_AREA_PATTERN = r"(?:^| )([1-9]\d{0,2}(?:[ .]\d{3}){1,2}|[1-9]\d{0,5}) ?m[²2]"
_AMBIGUOUS_AREA_PATTERN = (
    r"([ée]tage|\b(lot|bloc|tranche|n°|r[ée]f\.?)) ?\d{1,3} [1-9]\d\d ?m[²2]"
)

TITLE_FINDINGS_SQL = rf"""
WITH listings AS (
    SELECT *, {sql.normalized("titre")} AS title, {sql.normalized("quartier")} AS district,
           regexp_replace(regexp_replace(title, '[\t\p{{Zs}}]', ' ', 'g'),
                          '{_AMBIGUOUS_AREA_PATTERN}', '', 'g') AS clear,
           try_cast(translate(regexp_extract(clear, '{_AREA_PATTERN}', 1), ' .', '') AS INT) AS area,
           nullif(regexp_extract(title, ' - ([^-]+?)(?: réf\. [0-9]+)?$', 1), '') AS named,
           CASE WHEN title LIKE '%à louer%' THEN 'Location'
                WHEN title LIKE '%à vendre%' THEN 'Vente' END AS deal
    FROM ({sql.with_standardized_cities("annonces_staged")}))
SELECT annonce_id, 'surface' AS column_name, area::VARCHAR AS title_value,
       if(surface IS NULL, 'fills', 'contradicts') AS verdict
FROM listings WHERE area IS NOT NULL AND coalesce(abs(surface - area) >= 1, true)
UNION ALL SELECT annonce_id, 'transaction', deal, if(transaction IS NULL, 'fills', 'contradicts')
FROM listings
WHERE deal IS NOT NULL AND lower(deal) IS DISTINCT FROM {sql.normalized("transaction")}
UNION ALL SELECT annonce_id, 'quartier', spelled, if(quartier IS NULL, 'fills', 'contradicts')
FROM listings
JOIN (SELECT ville, district AS named, min(quartier) AS spelled FROM listings GROUP BY ALL)
     USING (ville, named)
WHERE named IS DISTINCT FROM district
"""

INFERRED_CITIES_SQL = f"""
WITH named AS (
    SELECT *, {sql.normalized("quartier")} AS district
    FROM ({sql.with_standardized_cities("annonces_staged")}) WHERE district <> ''),
cities AS (
    SELECT district, ville AS likely_ville, count(*) AS witnesses,
           count(*) / sum(count(*)) OVER (PARTITION BY district) AS agreement
    FROM named WHERE ville IS NOT NULL GROUP BY district, ville
    QUALIFY row_number() OVER (PARTITION BY district ORDER BY count(*) DESC, ville) = 1)
SELECT annonce_id, quartier, likely_ville, witnesses, agreement,
       coalesce(witnesses >= 5 AND agreement >= 0.9, false) AS confident
FROM named LEFT JOIN cities USING (district) WHERE ville IS NULL
"""

PRICE_MAGNITUDE_ERRORS_SQL = f"""
WITH listings AS (
    SELECT *, {UNIT_PRICE}::DOUBLE AS value,
           unnest([[ville, type_bien, transaction], [type_bien, transaction], [transaction]])
           AS segment
    FROM annonces_clean WHERE prix > 1 AND surface > 0),
norms AS (
    SELECT segment, median(value) AS median_prix_m2, {sql.QUARTILES_AND_FENCES}
    FROM listings WHERE list_count(segment) = len(segment)
    GROUP BY segment HAVING count(value) >= 15 OR len(segment) = 1),
judged AS (
    FROM listings JOIN norms USING (segment)
    QUALIFY len(segment) = max(len(segment)) OVER (PARTITION BY annonce_id)),
trials AS (SELECT *, unnest([10, 100, 1000]) AS slip FROM judged WHERE value > 5 * median_prix_m2)
SELECT annonce_id, prix, min(slip) AS factor, {sql.round_to_bigint("prix / min(slip)")} AS repaired_prix,
       median_prix_m2
FROM trials WHERE value / slip BETWEEN greatest(lower_fence, median_prix_m2 / 2) AND upper_fence
GROUP BY annonce_id, prix, median_prix_m2
"""
