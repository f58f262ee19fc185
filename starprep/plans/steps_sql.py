"""DuckDB SQL equivalents of the individual pipeline steps."""

from starprep.listings import schema, sql
from starprep.listings.rules import CITY_ALIASES, OUTLIER_COLUMNS
from starprep.listings.schema import ROOMS_AND_FLOOR, INTEGER_COLUMNS
from starprep.operators.dimensions import Dimension
from starprep.plans import cleaning_sql
from starprep.plans.cleaning_sql import group_median
from starprep.plans.features_sql import ENRICHED_LISTINGS_SQL
from starprep.plans.repairs_sql import TYPED_FEED
from starprep.plans.star_sql import FOREIGN_KEYS, MEASURES, STAR_SQL

_TYPED = f"({cleaning_sql.cast_columns('annonces_staged')})"
_ROW_RULES = f"({cleaning_sql.with_row_rules(_TYPED)})"
_UNPIVOTED = f"({sql.unpivot_columns('annonces_staged', OUTLIER_COLUMNS)})"
_SPELLING = sql.normalized("ville")


def _select_enriched(columns: str) -> str:
    return f"SELECT annonce_id, {columns} FROM ({ENRICHED_LISTINGS_SQL})"


def _fill_with_type_median(column: str) -> str:
    median = f"if(type_bien IS NULL, NULL, {group_median(column, 'type_bien')})"
    return f"coalesce({column}, {median}) AS {column}"


def _select_dimension(dimension: Dimension) -> str:
    return f"SELECT DISTINCT {dimension.key}, {', '.join(dimension.attributes)} FROM ({STAR_SQL})"


CITY_SPELLINGS_SQL = (
    f"SELECT annonce_id, ville, {_SPELLING} AS spelling FROM annonces_staged"
)
STANDARD_CITIES_SQL = f"""
SELECT annonce_id, coalesce(MAP {CITY_ALIASES}[{_SPELLING}], {_SPELLING}) AS ville
FROM annonces_staged
"""
PARSED_DATES_SQL = f"""
SELECT annonce_id, date_publication, {sql.day("date_publication")} AS day FROM annonces_staged
"""
WHOLE_NUMBERS_SQL = f"SELECT row_ord, {', '.join(INTEGER_COLUMNS)} FROM ({TYPED_FEED})"
TITLE_TYPES_SQL = f"""
SELECT annonce_id, type_bien, {sql.TITLE_TYPE} AS title_type FROM annonces_staged
"""
FILLED_TYPES_SQL = f"SELECT annonce_id, type_bien FROM {_ROW_RULES}"
FILLED_TRANSACTIONS_SQL = f"SELECT annonce_id, transaction FROM {_ROW_RULES}"
LAND_ZEROS_SQL = (
    f"SELECT annonce_id, nb_chambres, nb_salles_bain, etage FROM {_ROW_RULES}"
)
FILLED_DATES_SQL = f"SELECT annonce_id, {cleaning_sql.FILLED_DATE} FROM {_TYPED}"
FILLED_DISTRICTS_SQL = f"""
SELECT annonce_id, ville,
       coalesce(quartier, commonest, if(ville IS NULL, NULL, 'Unknown')) AS quartier
FROM annonces_staged LEFT JOIN ({cleaning_sql.district_modes("annonces_staged")}) USING (ville)
"""
FILLED_ROOMS_SQL = f"""
SELECT annonce_id, type_bien, {sql.each(_fill_with_type_median, ROOMS_AND_FLOOR)} FROM {_TYPED}
"""
FILLED_YEARS_SQL = f"""
SELECT annonce_id, ville, type_bien,
       coalesce(annee_construction, if(ville IS NULL OR type_bien IS NULL, NULL,
                {group_median("annee_construction", "ville, type_bien")})) AS annee_construction
FROM {_TYPED}
"""
STAGED_FENCES_SQL = f"""
SELECT column_name, {sql.QUARTILES_AND_FENCES}
FROM (SELECT unnest({list(OUTLIER_COLUMNS)}) AS column_name) LEFT JOIN {_UNPIVOTED} USING (column_name)
GROUP BY column_name
"""
STAGED_OUTLIER_TOTAL_SQL = f"""
SELECT count(*) AS outliers,
       100.0 * count(*) / nullif((SELECT count(*) FROM annonces_staged), 0) AS "percent"
FROM {_UNPIVOTED} JOIN ({STAGED_FENCES_SQL}) USING (column_name)
WHERE value < lower_fence OR value > upper_fence
"""
STAGED_WITHIN_LIMITS_SQL = (
    f"SELECT {sql.ALL_FIELDS} FROM annonces_staged WHERE {sql.WITHIN_LIMITS}"
)
UNIT_PRICES_SQL = _select_enriched("prix, surface, prix_m2")
BUILDING_AGES_SQL = _select_enriched("annee_construction, age_bien")
PRICE_BANDS_SQL = _select_enriched("prix, categorie_prix")
SIZE_BANDS_SQL = _select_enriched("surface, categorie_surface")
CALENDAR_FIELDS_SQL = _select_enriched(", ".join(schema.DIM_DATE.attributes))
DATE_DIMENSION_SQL = _select_dimension(schema.DIM_DATE)
LOCATION_DIMENSION_SQL = _select_dimension(schema.DIM_LOCATION)
PROPERTY_DIMENSION_SQL = _select_dimension(schema.DIM_BIEN)
TRANSACTION_DIMENSION_SQL = _select_dimension(schema.DIM_TRANSACTION)
FACT_TABLE_SQL = f"SELECT annonce_id, {MEASURES}, {FOREIGN_KEYS} FROM ({STAR_SQL})"
