"""DuckDB reference SQL for the cleaning stream's output once all records are processed.

The staging and star schema streams produce the same final rows as their batch jobs.
"""

from starprep.listings import sql
from starprep.listings.schema import ROOMS_AND_FLOOR
from starprep.plans.cleaning_sql import FILL_VALUES_SQL, with_row_rules
from starprep.plans.repairs_sql import TYPED_FEED


def _fill_expr(
    column: str, keys=("type_bien",), value: str = "fill_number", default="NULL"
) -> str:
    join_condition = sql.each("f.{0} = r.{0}", keys, " AND ")
    fill_subquery = f"(SELECT {value} FROM fills f WHERE column_name = '{column}' AND {join_condition})"
    has_null_key = sql.each("r.{0} IS NULL", keys, " OR ")
    return f"if({has_null_key}, NULL, coalesce({column}, {fill_subquery}, {default})) AS {column}"


CLEANED_RECORDS_SQL = f"""
WITH fills AS ({FILL_VALUES_SQL}),
records AS ({sql.with_standardized_cities(f"({TYPED_FEED})")}),
cleaned AS (
    SELECT * REPLACE (
        coalesce(date_publication, collected_at::DATE) AS date_publication,
        {_fill_expr("quartier", ["ville"], "fill_text", "'Unknown'")},
        {sql.each(_fill_expr, ROOMS_AND_FLOOR)},
        {_fill_expr("annee_construction", ["ville", "type_bien"])})
    FROM ({with_row_rules("records")}) r)
SELECT row_ord, {sql.ALL_FIELDS},
       coalesce(annonce_id IS NOT NULL AND {sql.WITHIN_LIMITS}, false) AS accepted
FROM cleaned
"""
