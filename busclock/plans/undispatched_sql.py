"""Reference SQL (DuckDB) for the routes of undispatched devices, by brute force."""

from busclock.plans.matching_sql import NEAREST_STOP_ALL_PINGS_SQL

UNDISPATCHED_DEVICE_ROUTES_SQL = NEAREST_STOP_ALL_PINGS_SQL.replace("\nSELECT p.vehicle_no", ", matched AS (\nSELECT p.vehicle_no") + """
), at_stop AS (
  SELECT DISTINCT vehicle_no, imei, CAST(make_timestamp("timestamp" * 1000) AS DATE) AS day, "timestamp", stop_id FROM matched
  WHERE distance < 0.03 AND vehicle_no NOT IN (SELECT userid FROM dispatch WHERE userid IS NOT NULL)
), hops AS (
  SELECT * FROM (SELECT *, lag(stop_id) OVER (PARTITION BY vehicle_no, imei, day ORDER BY "timestamp", stop_id) AS source FROM at_stop)
  WHERE source <> stop_id
), scores AS (
  SELECT h.vehicle_no, h.imei, h.day, e.route_id, count(*) AS score
  FROM hops h JOIN (SELECT DISTINCT route_id, source, destination FROM edges) e ON e.source = h.source AND e.destination = h.stop_id
  GROUP BY ALL
)
SELECT s.vehicle_no, s.imei, s.day, (SELECT count(*) FROM hops h WHERE h.vehicle_no = s.vehicle_no AND h.imei = s.imei AND h.day = s.day) AS hops,
       s.score AS matched_hops, list(s.route_id ORDER BY s.route_id) AS route_ids
FROM scores s
WHERE s.score = (SELECT max(score) FROM scores b WHERE b.vehicle_no = s.vehicle_no AND b.imei = s.imei AND b.day = s.day)
GROUP BY ALL"""
