"""Reference SQL (DuckDB) for the network reports; proximity by comparing every pair of stops."""

from busclock.plans.pipeline_sql import TYPED_FEEDS_CTES, haversine_sql

NETWORK_CTES = TYPED_FEEDS_CTES + """, located AS (
  SELECT * FROM stops WHERE lat_stop IS NOT NULL AND lon_stop IS NOT NULL
), le AS (
  SELECT e.*, """ + haversine_sql("a.lat_stop", "a.lon_stop", "b.lat_stop", "b.lon_stop") + """ AS km
  FROM edges e JOIN located a ON a.stop_id = e.source JOIN located b ON b.stop_id = e.destination
), pairs AS (
  SELECT a.stop_id AS stop_a, b.stop_id AS stop_b, """ + haversine_sql("a.lat_stop", "a.lon_stop", "b.lat_stop", "b.lon_stop") + """ AS km
  FROM located a JOIN located b ON a.stop_id <> b.stop_id
), tokens AS (
  SELECT DISTINCT route_id, stop_id FROM (SELECT route_id, unnest(string_split(seq, ' ')) AS stop_id FROM routes)
  WHERE stop_id <> ''
)"""

ROUTE_LENGTH_KM_SQL = "WITH " + NETWORK_CTES + """
SELECT r.route_id, coalesce((SELECT count(*) FROM edges e WHERE e.route_id = r.route_id), 0) AS edges,
       coalesce((SELECT count(*) FROM le WHERE le.route_id = r.route_id), 0) AS located_edges,
       coalesce((SELECT sum(km) FROM le WHERE le.route_id = r.route_id), 0.0) AS length_km
FROM routes r"""

STOP_SPACING_OUTLIERS_SQL = "WITH " + NETWORK_CTES + """
SELECT route_id, seq_no, source, destination, km, CASE WHEN km > 2 THEN 'far' ELSE 'near' END AS flag
FROM le WHERE km > 2 OR km < 0.02"""

CLOSE_STOP_PAIRS_SQL = "WITH " + NETWORK_CTES + """
SELECT stop_a, stop_b, km * 1000 AS meters FROM pairs WHERE stop_a < stop_b AND km < 0.03"""

STOP_NEIGHBOURS_SQL = "WITH " + NETWORK_CTES + """
SELECT l.stop_id, (SELECT count(*) FROM pairs p WHERE p.stop_a = l.stop_id AND p.km <= 0.5) AS neighbours,
       (SELECT min(km) FROM pairs p WHERE p.stop_a = l.stop_id) * 1000 AS nearest_m
FROM located l"""

TRANSFER_STOPS_SQL = "WITH " + NETWORK_CTES + """
SELECT stop_id, count(*) AS routes, list_sort(list(route_id)) AS route_ids FROM tokens GROUP BY stop_id HAVING count(*) >= 2"""

ROUTE_OVERLAP_SQL = "WITH " + NETWORK_CTES + """, de AS (
  SELECT DISTINCT route_id, source, destination FROM edges WHERE source <> '' AND destination <> ''
), n AS (SELECT route_id, count(*) AS n FROM de GROUP BY route_id)
SELECT a.route_id AS route_a, b.route_id AS route_b, count(*) AS shared_edges,
       count(*) / least(min(na.n), min(nb.n)) AS share
FROM de a JOIN de b ON a.source = b.source AND a.destination = b.destination AND a.route_id < b.route_id
JOIN n na ON na.route_id = a.route_id JOIN n nb ON nb.route_id = b.route_id
GROUP BY a.route_id, b.route_id HAVING count(*) >= 3"""

STOP_GRAPH_COMPONENTS_SQL = "WITH RECURSIVE " + NETWORK_CTES + """, und AS (
  SELECT source AS a, destination AS b FROM edges WHERE source <> '' AND destination <> ''
  UNION SELECT destination, source FROM edges WHERE source <> '' AND destination <> ''
), nodes AS (
  SELECT source AS node FROM edges WHERE source <> '' UNION SELECT destination FROM edges WHERE destination <> ''
), reach(node, other) AS (
  SELECT node, node FROM nodes
  UNION SELECT r.node, u.b FROM reach r JOIN und u ON u.a = r.other
), comp AS (SELECT node, min(other) AS component FROM reach GROUP BY node)
SELECT node AS stop_id, component, count(*) OVER (PARTITION BY component) AS size FROM comp"""
