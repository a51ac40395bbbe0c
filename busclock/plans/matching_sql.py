"""Reference SQL (DuckDB) for all-ping and route-restricted matching, by brute force."""

from busclock.plans.pipeline_sql import TYPED_FEEDS_CTES, haversine_sql

NEAREST_STOP_ALL_PINGS_SQL = "WITH " + TYPED_FEEDS_CTES + """, vp AS (
  SELECT row_number() OVER () AS rid, * FROM gps
  WHERE "timestamp" IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)
), near AS (
  SELECT p.rid, st.stop_id, """ + haversine_sql("p.latitude", "p.longitude", "st.lat_stop", "st.lon_stop") + """ AS km
  FROM vp p JOIN stops st ON st.lat_stop IS NOT NULL AND st.lon_stop IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY p.rid ORDER BY km, st.stop_id) = 1
)
SELECT p.vehicle_no, p.imei, p."timestamp", p.latitude, p.longitude, p.received_at, n.stop_id,
       round_even(n.km * 1000, 0) / 1000 AS distance
FROM vp p JOIN near n ON n.rid = p.rid"""

ROUTE_RESTRICTED_MATCHING_SQL = "WITH " + TYPED_FEEDS_CTES + """, tokens AS (
  SELECT DISTINCT route_id, stop_id FROM (SELECT route_id, unnest(string_split(seq, ' ')) AS stop_id FROM routes)
  WHERE stop_id <> ''
), pairs AS (
  SELECT row_number() OVER () AS rid, s.sessionstarttime, s.sessionendtime, s.routeid,
         p.longitude, p.latitude, p."timestamp", p.vehicle_no
  FROM dispatch s LEFT JOIN gps p
    ON p.vehicle_no = s.userid AND p."timestamp" BETWEEN s.sessionstarttime AND s.sessionendtime
), near AS (
  SELECT p.rid, st.stop_id, st.name, st.lat_stop, st.lon_stop,
         """ + haversine_sql("p.latitude", "p.longitude", "st.lat_stop", "st.lon_stop") + """ AS km
  FROM pairs p JOIN tokens t ON t.route_id = p.routeid
  JOIN stops st ON st.stop_id = t.stop_id AND st.lat_stop IS NOT NULL AND st.lon_stop IS NOT NULL
  WHERE p.latitude IS NOT NULL AND p.longitude IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY p.rid ORDER BY km, st.stop_id) = 1
)
SELECT p.sessionstarttime, p.sessionendtime, p.routeid, p.longitude, p.latitude, p."timestamp", p.vehicle_no,
       n.stop_id, n.name, n.lat_stop, n.lon_stop, round_even(n.km * 1000, 0) / 1000 AS distance
FROM pairs p LEFT JOIN near n ON n.rid = p.rid"""
