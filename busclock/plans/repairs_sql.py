"""Reference SQL (DuckDB dialect) for mended pings and for edges without travel times."""

from busclock.plans.pipeline_sql import MATCHED_PINGS_CTES, TYPED_FEEDS_CTES, haversine_sql

GPS_REPAIR_SQL = """WITH raw AS (
  SELECT row_number() OVER () AS rid, * FROM gps_pings
), vehicles AS (
  SELECT r.rid, min(d.userid) AS userid
  FROM raw r JOIN (SELECT DISTINCT userid FROM dispatch_sessions) d ON translate(trim(d.userid, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    = translate(trim(r.vehicle_no, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
  GROUP BY r.rid, r.vehicle_no HAVING count(*) = 1 AND min(d.userid) <> r.vehicle_no
), instants AS (
  SELECT rid, TRY_CAST("timestamp" AS BIGINT) * 1000 AS ms
  FROM raw WHERE regexp_full_match("timestamp", '[0-9]{1,12}')
   AND abs(TRY_CAST("timestamp" AS BIGINT) * 1000000 - epoch_us(received_at)) <= 86400000000
), mended AS (
  SELECT r.rid, v.userid, i.ms,
         CASE WHEN regexp_full_match(trim(latitude), '[+-]?[0-9]+,[0-9]+') THEN CAST(replace(trim(latitude), ',', '.') AS DOUBLE) END AS lat,
         CASE WHEN regexp_full_match(trim(longitude), '[+-]?[0-9]+,[0-9]+') THEN CAST(replace(trim(longitude), ',', '.') AS DOUBLE) END AS lon
  FROM raw r LEFT JOIN vehicles v ON v.rid = r.rid LEFT JOIN instants i ON i.rid = r.rid
), """ + TYPED_FEEDS_CTES.replace("FROM gps_pings", "FROM raw").replace("SELECT vehicle_no, imei,", "SELECT rid, vehicle_no, imei,") + """
SELECT coalesce(m.userid, g.vehicle_no) AS vehicle_no, g.imei, coalesce(m.ms, g."timestamp") AS "timestamp",
       coalesce(m.lat, g.latitude) AS latitude, coalesce(m.lon, g.longitude) AS longitude, g.speed, g.heading, g.fix, g.received_at,
       list_filter([CASE WHEN m.lat IS NOT NULL THEN 'latitude' END, CASE WHEN m.lon IS NOT NULL THEN 'longitude' END,
                    CASE WHEN m.ms IS NOT NULL THEN 'timestamp' END, CASE WHEN m.userid IS NOT NULL THEN 'vehicle_no' END],
                   lambda x: x IS NOT NULL) AS fixes
FROM gps g JOIN mended m ON m.rid = g.rid"""

MISSING_TRAVEL_TIMES_SQL = "WITH " + MATCHED_PINGS_CTES + """, missing AS (
  SELECT DISTINCT route_id, source, destination FROM edges
  EXCEPT SELECT route_id, source, destination FROM travel_times
), counted AS (
  SELECT m.*, (SELECT count(*) FROM stop_visits v WHERE v.routeid = m.route_id AND v.stop_id = m.source) AS source_visits,
         (SELECT count(*) FROM stop_visits v WHERE v.routeid = m.route_id AND v.stop_id = m.destination) AS destination_visits
  FROM missing m
), hidden AS (
  SELECT DISTINCT p.routeid, s.stop_id
  FROM matched_pings p JOIN counted c ON c.route_id = p.routeid
  JOIN stops s ON (s.stop_id = c.source AND c.source_visits = 0) OR (s.stop_id = c.destination AND c.destination_visits = 0)
  WHERE round_even(""" + haversine_sql("p.latitude", "p.longitude", "s.lat_stop", "s.lon_stop") + """ * 1000, 0) / 1000 < 0.03
), located AS (
  SELECT stop_id FROM stops WHERE lat_stop IS NOT NULL AND lon_stop IS NOT NULL
)
SELECT route_id, source, destination, source_visits, destination_visits,
       CASE WHEN route_id NOT IN (SELECT routeid FROM dispatch WHERE routeid IS NOT NULL) THEN 'no_session'
            WHEN route_id NOT IN (SELECT routeid FROM matched_pings WHERE routeid IS NOT NULL AND "timestamp" IS NOT NULL) THEN 'no_pings'
            WHEN source NOT IN (FROM located) OR destination NOT IN (FROM located) THEN 'unknown_stop'
            WHEN (route_id, source) IN (FROM hidden) OR (route_id, destination) IN (FROM hidden) THEN 'hidden_stop'
            WHEN source_visits = 0 OR destination_visits = 0 THEN 'not_visited'
            ELSE 'different_hours' END AS reason
FROM counted"""
