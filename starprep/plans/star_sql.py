"""DuckDB reference queries for the star schema stage."""

from starprep.listings.schema import STAR
from starprep.plans.features_sql import features

MEASURES = ", ".join(STAR.measures)
FOREIGN_KEYS = ", ".join(STAR.foreign_keys)
ATTRIBUTES = ", ".join(STAR.attributes)

_FIRST_SEEN = ", ".join(
    f"min(row_ord) OVER (PARTITION BY {', '.join(dim.attributes)}) AS first_{dim.key}"
    for dim in STAR.dimensions
)
_SURROGATE_KEYS = ", ".join(
    f"dense_rank() OVER (ORDER BY first_{dim.key}, {', '.join(dim.attributes)}) AS {dim.key}"
    for dim in STAR.dimensions
)

FLAT_STAR = f"""SELECT annonce_id, {MEASURES}, {_SURROGATE_KEYS}, {ATTRIBUTES}
FROM (SELECT *, {_FIRST_SEEN} FROM features)"""

STAR_SQL = f"WITH {features('annonces_clean')} {FLAT_STAR}"

TITLE_MEMBERS_SQL = """
SELECT row_ord, annonce_id, dense_rank() OVER (ORDER BY first_seen) AS member_id
FROM (SELECT *, min(row_ord) OVER (PARTITION BY titre, ville, quartier) AS first_seen
      FROM annonces_raw)
"""
