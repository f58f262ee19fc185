"""DuckDB reference queries for the listing lifecycle jobs."""

from starprep.listings import sql

PRICED_CTE = f"""priced AS (
    FROM ({sql.with_parsed_numbers("annonces_raw")})
    WHERE annonce_id IS NOT NULL AND collected_at IS NOT NULL AND prix IS NOT NULL)"""

_SALE_OR_RENTAL = "transaction IN ('Vente', 'Location')"


def intervals_cte(source: str, keys: str) -> str:
    return f"""spells AS (
    SELECT {keys}, min(collected_at) AS first_seen, max(collected_at) AS last_seen,
           count(*) AS records
    FROM (SELECT *, count(*) FILTER (is_new)
                    OVER (PARTITION BY {keys} ORDER BY collected_at) AS spell
          FROM (SELECT *, collected_at - INTERVAL 14 DAYS > lag(collected_at)
                          OVER (PARTITION BY {keys} ORDER BY collected_at) AS is_new
                FROM {source} WHERE annonce_id IS NOT NULL AND collected_at IS NOT NULL))
    GROUP BY {keys}, spell)"""


PRICE_HISTORY_SQL = f"""
WITH {PRICED_CTE},
changes AS (
    SELECT *, prix IS DISTINCT FROM
              lag(prix) OVER (PARTITION BY annonce_id ORDER BY collected_at, row_ord) AS is_new
    FROM priced),
numbered AS (
    SELECT *, count(*) FILTER (is_new)
              OVER (PARTITION BY annonce_id ORDER BY collected_at, row_ord) AS version
    FROM changes)
SELECT annonce_id, version, prix, lag(prix) OVER w AS previous_prix,
       min(collected_at) AS valid_from,
       lead(min(collected_at)) OVER w AS valid_to, count(*) AS records
FROM numbered GROUP BY annonce_id, version, prix
WINDOW w AS (PARTITION BY annonce_id ORDER BY version)
"""

PRICE_CHANGES_SQL = f"""
WITH {PRICED_CTE}
SELECT date_trunc('month', collected_at)::DATE AS month,
       if(prix < earlier, 'cut', 'rise') AS direction, count(*) AS changes,
       median(100 * (prix / earlier - 1)) AS median_percent
FROM (SELECT *, lag(prix) OVER (PARTITION BY annonce_id ORDER BY collected_at, row_ord) AS earlier
      FROM priced WHERE prix > 1)
WHERE prix <> earlier GROUP BY ALL
"""

SAME_LISTING_INDEX_SQL = f"""
WITH {PRICED_CTE},
monthly AS (
    SELECT annonce_id, transaction, date_trunc('month', collected_at)::DATE AS month,
           min(prix) AS prix
    FROM priced WHERE prix > 1 AND {_SALE_OR_RENTAL} GROUP BY ALL),
links AS (
    SELECT transaction, later.month, count(*) AS pairs, 0::BIGINT AS left_out,
           geomean(later.prix / earlier.prix) AS month_ratio
    FROM monthly later JOIN monthly earlier USING (annonce_id, transaction)
    WHERE later.month = earlier.month + INTERVAL 1 MONTH
    GROUP BY transaction, later.month)
SELECT *, 100 * product(month_ratio) OVER (PARTITION BY transaction ORDER BY month) AS price_index
FROM links
"""

DAILY_INVENTORY_SQL = f"""
WITH {intervals_cte(f"({sql.with_standardized_cities('annonces_raw')})", "annonce_id, ville")}
SELECT ville, day, count(*) AS on_market, count(*) FILTER (day = first_seen::DATE) AS entered,
       count(*) FILTER (day = last_seen::DATE) AS departed
FROM (SELECT *, unnest(generate_series(first_seen::DATE, last_seen::DATE, INTERVAL 1 DAY))::DATE
                AS day FROM spells)
GROUP BY ville, day
"""

TIME_ON_MARKET_SQL = f"""
WITH {intervals_cte(f"(FROM annonces_raw WHERE {_SALE_OR_RENTAL})", "annonce_id, transaction")},
watched AS (
    SELECT transaction, (last_seen::DATE - first_seen::DATE)::INT AS days,
           last_seen + INTERVAL 14 DAYS < (SELECT max(collected_at) FROM annonces_raw) AS has_ended
    FROM spells),
risks AS (
    SELECT transaction, mark.days, count(*) AS at_risk,
           count(*) FILTER (has_ended AND watched.days = mark.days) AS ended
    FROM (SELECT DISTINCT transaction, days FROM watched) mark JOIN watched USING (transaction)
    WHERE watched.days >= mark.days GROUP BY transaction, mark.days)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY transaction ORDER BY days)
          AS still_listed_share
FROM risks
"""
