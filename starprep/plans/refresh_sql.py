"""DuckDB reference queries for the full refresh pipeline."""

from starprep.plans.cleaning_sql import cleaning_ctes
from starprep.plans.features_sql import features
from starprep.plans.staging_sql import deduplicate_by_id
from starprep.plans.star_sql import FLAT_STAR


def build_stage_ctes(source: str) -> str:
    """Build the ``staged``, ``clean`` and ``features`` CTEs from the raw records in ``source``."""
    return f"staged AS ({deduplicate_by_id(source)}), {cleaning_ctes('staged')}, {features('clean')}"


FEED_STAGE_CTES = build_stage_ctes("annonces_raw")

REFRESHED_STAR_SQL = f"WITH {FEED_STAGE_CTES} {FLAT_STAR}"

CLEANED_FEED_SQL = f"WITH {FEED_STAGE_CTES} SELECT * EXCLUDE (row_ord) FROM clean"
