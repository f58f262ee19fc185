"""DuckDB reference SQL for the export jobs."""

from starprep.functions.csv_fields import MISSING_MARKERS
from starprep.listings.schema import (
    DATE,
    FACT,
    ID,
    LABELS,
    DIMENSION_SCHEMAS,
    NUMBERS,
    STAR,
)
from starprep.listings.sql import FACTS, each
from starprep.plans.star_sql import ATTRIBUTES, MEASURES

EXPORTED_LISTINGS_SQL = f"""
SELECT {each(lambda c: f"if({c} IN {MISSING_MARKERS}, NULL, {c}) AS {c}", [ID, DATE, *LABELS])},
       {", ".join(NUMBERS)}
FROM annonces_staged
"""

_FOREIGN_KEY_CHECKS = {
    dim.key: f"{dim.key} IN (SELECT {dim.key} FROM {dim.table})"
    for dim in STAR.dimensions
}

DASHBOARD_EXTRACT_SQL = f"""
WITH {FACTS}
SELECT annonce_id, {MEASURES}, {ATTRIBUTES},
       coalesce({" AND ".join(_FOREIGN_KEY_CHECKS.values())}, false) AS complete
FROM facts
"""


def _published_counts(table: str, columns: list[str], condition: str = "true") -> str:
    return f"""SELECT '{table}' AS table_name, count(*) AS rows_loaded,
        (SELECT count(*) FROM {table}) - count(*) AS rows_rejected,
        {each("count(*) - count({0})", columns, " + ")} AS null_cells
    FROM {table} WHERE {condition}"""


_NO_ORPHAN = " AND ".join(
    f"({key} IS NULL OR {check})" for key, check in _FOREIGN_KEY_CHECKS.items()
)

PUBLISHED_COUNTS_SQL = " UNION ALL ".join(
    [
        *[
            _published_counts(dim.table, schema.names)
            for dim, schema in DIMENSION_SCHEMAS.items()
        ],
        _published_counts(STAR.fact_table, FACT.names, _NO_ORPHAN),
    ]
)

CALENDAR_SQL = """
WITH dated AS (FROM fact_annonces JOIN dim_date USING (date_id)),
days AS (
    SELECT unnest(generate_series(min(date_publication), max(date_publication), INTERVAL 1 DAY))
           ::DATE AS d
    FROM dated)
SELECT d AS date_publication, year(d)::INT AS annee_publication, month(d)::INT AS mois_publication,
       quarter(d)::INT AS trimestre_publication, week(d)::INT AS week, isodow(d)::INT AS weekday,
       count(annonce_id) AS listings
FROM days LEFT JOIN dated ON d = date_publication GROUP BY d
"""
