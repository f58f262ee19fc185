"""DuckDB reference SQL for iterative outlier trimming."""

TRIMMED_PRICES_SQL = """
WITH RECURSIVE passes AS (
    SELECT annonce_id, prix, type_bien, transaction, 0 AS pass, false AS removed FROM annonces_clean
    UNION ALL
    SELECT annonce_id, prix, type_bien, transaction, pass + 1,
           prix < q1 - 1.5 * (q3 - q1) OR prix > q3 + 1.5 * (q3 - q1) AS outside
    FROM (SELECT *, quantile_cont(prix, 0.25) OVER w AS q1, quantile_cont(prix, 0.75) OVER w AS q3
          FROM passes WHERE NOT removed WINDOW w AS (PARTITION BY type_bien, transaction))
    QUALIFY bool_or(outside) OVER (PARTITION BY type_bien, transaction))
SELECT annonce_id, prix, max(pass) FILTER (removed) AS removed_in_round FROM passes GROUP BY ALL
"""
