"""DuckDB reference queries for the maintenance jobs."""

from starprep.listings import sql
from starprep.listings.schema import MEASURES, STAR
from starprep.listings.sql import each
from starprep.plans.features_sql import PRICE_BAND, SIZE_BAND, UNIT_PRICE
from starprep.plans.incremental_sql import extended, member_id

REMAPPED_LOCATIONS_SQL = f"""
WITH members AS (
    SELECT *, min(location_id) OVER (PARTITION BY ville, quartier) AS survivor
    FROM ({sql.with_standardized_cities("dim_location")}))
SELECT annonce_id, f.location_id AS old_location_id,
       coalesce(survivor, f.location_id) AS location_id, ville, quartier
FROM fact_annonces f LEFT JOIN members m ON f.location_id = m.location_id
"""

_WIDENED_MEASURES = each(
    lambda c: c if c == "surface" else f"{c}::BIGINT AS {c}", MEASURES
)
_CHANGED_COLUMNS = each(
    "if(o.{0} IS DISTINCT FROM n.{0}, '{0}', NULL)", ["prix_m2", *STAR.foreign_keys]
)

REPAIRED_FACTS_SQL = f"""
WITH {sql.FACTS},
features AS (
    SELECT * EXCLUDE ({", ".join(STAR.foreign_keys)})
             REPLACE ({UNIT_PRICE} AS prix_m2, {PRICE_BAND} AS categorie_prix,
                      {SIZE_BAND} AS categorie_surface)
    FROM facts),
{", ".join(extended(dim, by_appearance=False) for dim in STAR.dimensions)},
keyed AS (
    SELECT annonce_id, {_WIDENED_MEASURES}, {", ".join(map(member_id, STAR.dimensions))} FROM features f)
SELECT n.*, concat_ws(',', {_CHANGED_COLUMNS}) AS repaired
FROM keyed n JOIN fact_annonces o USING (annonce_id)
"""
