"""DuckDB reference SQL for the data quality expectations job."""

from starprep.listings import sql
from starprep.listings.rules import CITY_ALIASES, PROPERTY_TYPES
from starprep.listings.schema import STAR
from starprep.plans.features_sql import UNIT_PRICE


def _all_not_null(*columns: str) -> str:
    return sql.each("{0} IS NOT NULL", columns, " AND ")


def _is_parseable(column: str, parse_expr: str) -> str:
    return f"if({column} IS NULL, NULL, {parse_expr} IS NOT NULL)"


_DAY = sql.day("date_publication")
_EXPECTATIONS_BY_TABLE = {
    "annonces_raw": [
        ("has_id", _all_not_null("annonce_id"), 0.005),
        ("has_city", _all_not_null("ville"), 0.01),
        ("has_district", _all_not_null("quartier"), 0.5),
        ("has_date", _all_not_null("date_publication"), 0.1),
        ("has_price", _all_not_null("prix"), 0.01),
        ("date_is_valid", _is_parseable("date_publication", _DAY), 0.015),
        ("price_is_valid", _is_parseable("prix", sql.number("prix")), 0.01),
        ("area_is_valid", _is_parseable("surface", sql.number("surface")), 0.01),
        ("published_before_collected", f"{_DAY} <= collected_at::DATE", 0.01),
    ],
    "annonces_clean": [
        ("within_limits", f"coalesce({sql.WITHIN_LIMITS}, false)", 0),
        ("has_labels", _all_not_null("annonce_id", "type_bien", "transaction"), 0),
        ("has_date", _all_not_null("date_publication"), 0.01),
        ("city_is_known", f"ville IN {tuple(CITY_ALIASES.values())}", 0.05),
        ("type_is_known", f"type_bien IN {PROPERTY_TYPES}", 0.01),
        ("price_is_no_placeholder", "prix > 1", 0.03),
    ],
    "fact_annonces": [
        ("has_all_ids", _all_not_null(*STAR.foreign_keys), 0.01),
        ("has_price_and_area", _all_not_null("prix", "surface"), 0.01),
        ("unit_price_is_current", f"prix_m2 = {UNIT_PRICE}", 0.01),
    ],
}

EXPECTATION_RESULTS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS expectation, count(holds) AS tested,
        count(*) FILTER (NOT holds) AS failures, {threshold}::DOUBLE AS tolerated_share,
        failures / nullif(tested, 0) AS failure_share,
        coalesce(failure_share <= tolerated_share, true) AS passed
    FROM (SELECT {condition} AS holds FROM {table})"""
    for table, expectations in _EXPECTATIONS_BY_TABLE.items()
    for name, condition, threshold in expectations
)
