"""DuckDB reference queries for the incremental load jobs."""

from starprep.listings import sql
from starprep.listings.schema import DETAILS, STAR
from starprep.listings.sql import ALL_FIELDS, each
from starprep.operators.dimensions import Dimension
from starprep.plans.cleaning_sql import cleaning_ctes
from starprep.plans.features_sql import features
from starprep.plans.staging_sql import STAGED_LISTINGS_SQL
from starprep.plans.star_sql import ATTRIBUTES, FOREIGN_KEYS, MEASURES

_DIFFERENCES = each("if(o.{0} IS DISTINCT FROM n.{0}, '{0}', NULL)", DETAILS)
_CHANGED_FIELDS = f"concat_ws(',', {_DIFFERENCES})"

APPENDED_STAGING_SQL = f"""
SELECT {ALL_FIELDS}, false AS appended FROM annonces_staged
UNION ALL
SELECT {ALL_FIELDS}, true FROM ({STAGED_LISTINGS_SQL}) ANTI JOIN annonces_staged USING (annonce_id)
"""

UPSERTED_STAGING_SQL = f"""
WITH newest AS (
    SELECT {ALL_FIELDS} FROM ({sql.with_parsed_numbers("annonces_raw")}) WHERE annonce_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY annonce_id ORDER BY collected_at DESC NULLS LAST, row_ord DESC) = 1)
SELECT n.*, CASE WHEN o.annonce_id IS NULL THEN 'inserted' WHEN {_CHANGED_FIELDS} <> ''
                 THEN 'updated' ELSE 'unchanged' END AS action
FROM newest n LEFT JOIN annonces_staged o ON n.annonce_id = o.annonce_id
UNION ALL SELECT {ALL_FIELDS}, 'unchanged' FROM annonces_staged ANTI JOIN newest USING (annonce_id)
"""

# Surrogate keys are excluded because they depend on how the feed was split into batches.
FACTS_AFTER_LOADS_SQL = f"""
WITH upserted AS (SELECT *, 0 AS row_ord FROM ({UPSERTED_STAGING_SQL})),
{cleaning_ctes("upserted")}, {features("clean")}
SELECT annonce_id, {MEASURES}, {ATTRIBUTES} FROM features
"""

STAGING_DIFFERENCES_SQL = f"""
SELECT coalesce(o.annonce_id, n.annonce_id) AS annonce_id,
       CASE WHEN o.annonce_id IS NULL THEN 'added' WHEN n.annonce_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       if(change = 'changed', {_CHANGED_FIELDS}, NULL) AS changed_fields,
       o.prix AS old_prix, n.prix AS new_prix
FROM annonces_staged o FULL JOIN ({STAGED_LISTINGS_SQL}) n ON o.annonce_id = n.annonce_id
WHERE changed_fields IS DISTINCT FROM ''
"""


def extended(one: Dimension, by_appearance: bool = True) -> str:
    attributes = ", ".join(one.attributes)
    order_by = f"min(row_ord), {attributes}" if by_appearance else attributes
    join_condition = each("f.{0} IS NOT DISTINCT FROM d.{0}", one.attributes, " AND ")
    return f"""merged_{one.table} AS (
    FROM {one.table} UNION ALL
    SELECT greatest(0, (SELECT max({one.key}) FROM {one.table}),
                    (SELECT max({one.key}) FROM fact_annonces))
           + row_number() OVER (ORDER BY {order_by}), {attributes}
    FROM features f ANTI JOIN {one.table} d ON {join_condition} GROUP BY {attributes})"""


def member_id(one: Dimension) -> str:
    join_condition = each("f.{0} IS NOT DISTINCT FROM d.{0}", one.attributes, " AND ")
    return f"(SELECT min({one.key}) FROM merged_{one.table} d WHERE {join_condition}) AS {one.key}"


MERGED_STAR_SQL = f"""
WITH {features("annonces_clean")}, {", ".join(map(extended, STAR.dimensions))},
merged AS (
    SELECT annonce_id, {MEASURES}, {", ".join(map(member_id, STAR.dimensions))},
           if(annonce_id IN (SELECT annonce_id FROM fact_annonces), 'replaced', 'inserted')
           AS action
    FROM features f
    UNION ALL SELECT *, 'kept' FROM fact_annonces ANTI JOIN features USING (annonce_id))
SELECT annonce_id, {MEASURES}, {FOREIGN_KEYS}, {ATTRIBUTES}, action FROM merged
{" ".join(f"LEFT JOIN merged_{dim.table} USING ({dim.key})" for dim in STAR.dimensions)}
"""

_BY_MONTH = """annonce_id, date_trunc('month', date_publication)::DATE AS month,
    ville, transaction, prix"""

MONTHLY_SUMMARY_SQL = f"""
WITH {sql.FACTS},
stored AS (SELECT {_BY_MONTH} FROM facts),
loaded AS (SELECT {_BY_MONTH} FROM annonces_clean),
touched AS (
    SELECT month FROM loaded UNION SELECT month FROM stored SEMI JOIN loaded USING (annonce_id)),
summary AS (
    SELECT month, ville, transaction, count(*) AS listings, sum(prix)::DOUBLE AS prix_sum
    FROM (FROM loaded UNION ALL FROM stored ANTI JOIN loaded USING (annonce_id)) GROUP BY ALL)
SELECT *, EXISTS (FROM touched t WHERE t.month IS NOT DISTINCT FROM s.month) AS rewritten
FROM summary s
"""
