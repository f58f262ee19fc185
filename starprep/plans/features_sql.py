"""DuckDB reference SQL for the feature stage."""

from starprep.listings.sql import round_to_bigint

UNIT_PRICE = round_to_bigint("prix / nullif(surface, 0)")
PRICE_BAND = """CASE WHEN prix > 3000000 THEN 'Luxe' WHEN prix > 1000000 THEN 'Haut Standing'
    WHEN prix > 300000 THEN 'Moyen' WHEN prix > 0 THEN 'Economique' END"""
SIZE_BAND = """CASE WHEN surface > 150 THEN 'Grand' WHEN surface > 80 THEN 'Moyen'
    WHEN surface > 0 THEN 'Petit' END"""


def features(clean_table: str) -> str:
    return f"""features AS (
    SELECT *, {UNIT_PRICE} AS prix_m2, try(2025 - annee_construction) AS age_bien,
           {PRICE_BAND} AS categorie_prix, {SIZE_BAND} AS categorie_surface,
           year(date_publication)::INT AS annee_publication,
           month(date_publication)::INT AS mois_publication,
           quarter(date_publication)::INT AS trimestre_publication
    FROM {clean_table})"""


ENRICHED_LISTINGS_SQL = f"""
WITH {features("annonces_clean")} SELECT * EXCLUDE (row_ord) FROM features
"""
