"""DuckDB reference SQL for the cleaning stage and its reports."""

from starprep.listings import sql
from starprep.listings.rules import OUTLIER_COLUMNS
from starprep.listings.schema import ROOMS_AND_FLOOR, INTEGER_COLUMNS
from starprep.listings.sql import ALL_FIELDS, each, round_to_bigint


def cast_columns(table: str) -> str:
    integer_casts = each(lambda c: f"{round_to_bigint(c)} AS {c}", INTEGER_COLUMNS)
    date_cast = f"{sql.day('date_publication')} AS date_publication"
    return f"SELECT * REPLACE ({date_cast}, {integer_casts}) FROM {table}"


def with_row_rules(table: str) -> str:
    land_defaults = each(
        "if(type_bien = 'Terrain', coalesce({0}, 0), {0}) AS {0}", ROOMS_AND_FLOOR
    )
    return f"""SELECT * REPLACE ({land_defaults}) FROM (
        SELECT * REPLACE (coalesce(type_bien, {sql.TITLE_TYPE}) AS type_bien,
                          coalesce(transaction, {sql.PRICE_TRANSACTION}) AS transaction)
        FROM {table})"""


def district_modes(table: str) -> str:
    return f"""SELECT ville, quartier AS commonest FROM {table}
    WHERE quartier IS NOT NULL GROUP BY ville, quartier
    QUALIFY row_number() OVER (PARTITION BY ville ORDER BY count(*) DESC, quartier) = 1"""


def group_median(column: str, keys: str) -> str:
    return round_to_bigint(f"median({column}) OVER (PARTITION BY {keys})")


FILLED_DISTRICT = (
    "if(ville IS NULL, NULL, coalesce(quartier, commonest, 'Unknown')) AS quartier"
)
FILLED_DATE = (
    "coalesce(date_publication, max(date_publication) OVER ()) AS date_publication"
)
FILLED_YEAR = f"""if(ville IS NULL OR type_bien IS NULL, NULL, coalesce(annee_construction,
    {group_median("annee_construction", "ville, type_bien")})) AS annee_construction"""
_FILLED_ROOM_COLUMNS = each(
    lambda c: f"if(type_bien IS NULL, NULL, coalesce({c}, {group_median(c, 'type_bien')})) AS {c}",
    ROOMS_AND_FLOOR,
)


def cleaning_ctes(staging_table: str) -> str:
    """Return the ``typed``, ``prepared``, ``districts``, ``filled`` and ``clean`` CTEs."""
    return f"""
typed AS ({cast_columns(f"({sql.with_standardized_cities(staging_table)})")}),
prepared AS ({with_row_rules("typed")}),
districts AS ({district_modes("prepared")}),
filled AS (
    SELECT * REPLACE ({FILLED_DATE}, {FILLED_DISTRICT}, {_FILLED_ROOM_COLUMNS}, {FILLED_YEAR},
        row_number() OVER (ORDER BY date_publication NULLS LAST, row_ord) AS row_ord)
    FROM prepared LEFT JOIN districts USING (ville)),
clean AS (SELECT {ALL_FIELDS}, row_ord FROM filled WHERE {sql.WITHIN_LIMITS})"""


_CLEANING_CTES = cleaning_ctes("annonces_staged")

CLEAN_LISTINGS_SQL = f"WITH {_CLEANING_CTES} SELECT {ALL_FIELDS} FROM clean"

OUTLIER_REPORT_SQL = f"""
WITH {_CLEANING_CTES},
cells AS ({sql.unpivot_columns("filled", OUTLIER_COLUMNS)}),
bounds AS (
    SELECT column_name, {sql.QUARTILES_AND_FENCES}
    FROM (SELECT unnest({list(OUTLIER_COLUMNS)}) AS column_name) LEFT JOIN cells USING (column_name)
    GROUP BY column_name),
counts AS (
    SELECT bounds.*, count(*) FILTER (value < lower_fence OR value > upper_fence) AS outliers
    FROM bounds LEFT JOIN cells USING (column_name) GROUP BY ALL)
SELECT *, 100.0 * outliers / nullif((SELECT count(*) FROM filled), 0) AS "percent"
FROM (FROM counts UNION ALL BY NAME
      SELECT 'total' AS column_name, sum(outliers)::BIGINT AS outliers FROM counts)
"""


def _median_fills(column: str, city: str = "NULL", condition: str = "true") -> str:
    return f"""UNION ALL SELECT '{column}', {city}, type_bien, NULL, {round_to_bigint(f"median({column})")},
        count({column}), count(*) - count({column})
    FROM prepared WHERE type_bien IS NOT NULL AND {condition} GROUP BY ALL"""


FILL_VALUES_SQL = f"""
WITH {_CLEANING_CTES}
SELECT 'quartier' AS column_name, ville, NULL::VARCHAR AS type_bien,
       coalesce(commonest, 'Unknown') AS fill_text, NULL::BIGINT AS fill_number,
       count(quartier) AS known, count(*) - count(quartier) AS missing
FROM prepared LEFT JOIN districts USING (ville) WHERE ville IS NOT NULL GROUP BY ALL
{each(_median_fills, ROOMS_AND_FLOOR, " ")}
{_median_fills("annee_construction", "ville", "ville IS NOT NULL")}
"""

CLEANING_REJECTS_SQL = f"""
WITH {_CLEANING_CTES}
SELECT annonce_id, surface, nb_chambres, nb_salles_bain, prix,
       concat_ws(',', if(surface >= 30, NULL, 'surface'),
                 if(nb_chambres <= 10, NULL, 'nb_chambres'),
                 if(nb_salles_bain <= 6, NULL, 'nb_salles_bain'),
                 if(prix <= 20000000, NULL, 'prix')) AS broken_limits
FROM filled ANTI JOIN clean USING (annonce_id)
"""

_IMPUTATION_RULES = {
    "date_publication": "'latest_date'",
    "quartier": "if(f.commonest IS NULL, 'default', 'city_mode')",
    "type_bien": "'title'",
    "transaction": "'price'",
    **dict.fromkeys(
        ROOMS_AND_FLOOR, "if(f.type_bien = 'Terrain', 'land_zero', 'type_median')"
    ),
    "annee_construction": "'city_type_median'",
}


def _imputations(column: str) -> str:
    return f"""SELECT annonce_id, '{column}' AS column_name,
        if(f.{column} IS NULL, 'erased', {_IMPUTATION_RULES[column]}) AS rule, f.{column}::VARCHAR AS new_value
    FROM typed t JOIN filled f USING (annonce_id)
    WHERE (t.{column} IS NULL) <> (f.{column} IS NULL)"""


IMPUTATIONS_SQL = (
    f"WITH {_CLEANING_CTES} {each(_imputations, _IMPUTATION_RULES, ' UNION ALL ')}"
)
