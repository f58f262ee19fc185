"""DuckDB reference query for exact-match repost clustering."""

from starprep.listings.sql import normalized

REPOST_CLUSTERS_SQL = f"""
WITH RECURSIVE listings AS (
    SELECT *, nullif({normalized("titre")}, '') AS title FROM annonces_clean),
links AS (
    SELECT a.annonce_id AS one, b.annonce_id AS other FROM listings a JOIN listings b
    USING (ville, quartier, type_bien, transaction, surface, etage, annee_construction)
    WHERE a.prix = b.prix OR a.title = b.title),
reached AS (
    SELECT annonce_id, annonce_id AS member FROM listings
    UNION SELECT annonce_id, other FROM reached JOIN links ON member = one)
SELECT annonce_id, min(member) AS cluster_id, count(*) AS cluster_size
FROM reached GROUP BY annonce_id
"""
