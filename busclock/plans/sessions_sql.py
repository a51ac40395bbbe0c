"""Reference SQL (DuckDB) for the session reports; at-stop pings found by brute force."""

from busclock.plans.pipeline_sql import TYPED_FEEDS_CTES, haversine_sql

S = "vehicle_no, routeid, sessionstarttime, sessionendtime"

SESSIONS_CTES = TYPED_FEEDS_CTES + """, sessions AS (
  SELECT DISTINCT userid AS vehicle_no, routeid, sessionstarttime, sessionendtime FROM dispatch
  WHERE sessionstarttime IS NOT NULL AND sessionendtime IS NOT NULL AND sessionstarttime <= sessionendtime
    AND sessionendtime <= sessionstarttime + 86400000
), sp AS (
  SELECT s.vehicle_no, s.routeid, s.sessionstarttime, s.sessionendtime, g."timestamp", g.latitude, g.longitude
  FROM sessions s JOIN gps g ON g.vehicle_no = s.vehicle_no AND g."timestamp" BETWEEN s.sessionstarttime AND s.sessionendtime
), vp AS (
  SELECT * FROM gps WHERE "timestamp" IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
                      AND NOT (latitude = 0 AND longitude = 0)
), tokens AS (
  SELECT DISTINCT route_id, stop_id FROM (SELECT route_id, unnest(string_split(seq, ' ')) AS stop_id FROM routes)
  WHERE stop_id <> ''
)"""

AT_STOP_CTES = SESSIONS_CTES + """, spn AS (
  SELECT row_number() OVER () AS rid, * FROM sp
), near AS (
  SELECT p.rid, st.stop_id, """ + haversine_sql("p.latitude", "p.longitude", "st.lat_stop", "st.lon_stop") + """ AS km
  FROM spn p JOIN stops st ON st.lat_stop IS NOT NULL AND st.lon_stop IS NOT NULL
  WHERE p.latitude IS NOT NULL AND p.longitude IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY p.rid ORDER BY km, st.stop_id) = 1
), at_stop AS (
  SELECT p.vehicle_no, p.routeid, p.sessionstarttime, p.sessionendtime, p."timestamp", n.stop_id
  FROM spn p JOIN near n ON n.rid = p.rid WHERE round_even(n.km * 1000, 0) / 1000 < 0.03
), ap AS (
  SELECT DISTINCT * FROM at_stop
), runs AS (
  SELECT *, sum(CASE WHEN prev IS DISTINCT FROM stop_id THEN 1 ELSE 0 END)
              OVER (PARTITION BY """ + S + """ ORDER BY "timestamp", stop_id ROWS UNBOUNDED PRECEDING) AS run
  FROM (SELECT *, lag(stop_id) OVER (PARTITION BY """ + S + """ ORDER BY "timestamp", stop_id) AS prev FROM ap)
), visits AS (
  SELECT """ + S + """, stop_id, min("timestamp") AS arrived, max("timestamp") AS departed, count(*) AS pings,
         (max("timestamp") - min("timestamp")) / 1000 AS dwell_seconds
  FROM runs GROUP BY """ + S + """, run, stop_id
), edge_times AS (
  SELECT v.vehicle_no, v.routeid, v.sessionstarttime, v.sessionendtime, v.stop_id AS source, v.next_stop AS destination,
         v.departed, v.next_arrived AS arrived, (v.next_arrived - v.departed) / 60000 AS minutes
  FROM (SELECT *, lead(stop_id) OVER w AS next_stop, lead(arrived) OVER w AS next_arrived
        FROM visits WINDOW w AS (PARTITION BY """ + S + """ ORDER BY arrived, departed, stop_id)) v
  WHERE EXISTS (SELECT 1 FROM edges e WHERE e.route_id = v.routeid AND e.source = v.stop_id AND e.destination = v.next_stop)
), headways AS (
  SELECT routeid, stop_id, vehicle_no, arrived, prev_vehicle_no, prev_arrived, (arrived - prev_arrived) / 60000 AS headway_minutes
  FROM (SELECT *, lag(vehicle_no) OVER w AS prev_vehicle_no, lag(arrived) OVER w AS prev_arrived
        FROM (SELECT DISTINCT routeid, stop_id, vehicle_no, arrived FROM visits)
        WINDOW w AS (PARTITION BY routeid, stop_id ORDER BY arrived, vehicle_no))
  WHERE prev_arrived IS NOT NULL
)"""

STOP_DWELL_TIMES_SQL = "WITH " + AT_STOP_CTES + "\nSELECT * FROM visits"
SESSION_EDGE_TIMES_SQL = "WITH " + AT_STOP_CTES + "\nSELECT * FROM edge_times"
HEADWAYS_SQL = "WITH " + AT_STOP_CTES + "\nSELECT * FROM headways"
HEADWAY_REGULARITY_SQL = "WITH " + AT_STOP_CTES + """
SELECT routeid, stop_id, make_timestamp((arrived // 3600000) * 3600000 * 1000) AS hour_start, count(*) AS headways,
       avg(headway_minutes) AS mean_minutes,
       CASE WHEN avg(headway_minutes) <> 0 THEN stddev_pop(headway_minutes) / avg(headway_minutes) END AS cv
FROM headways GROUP BY routeid, stop_id, arrived // 3600000"""

ROUTE_COVERAGE_SQL = "WITH " + AT_STOP_CTES + """, sizes AS (
  SELECT route_id, count(*) AS n FROM tokens GROUP BY route_id
), seen AS (
  SELECT a.vehicle_no, a.routeid, a.sessionstarttime, a.sessionendtime, count(DISTINCT a.stop_id) AS visited
  FROM at_stop a JOIN tokens t ON t.route_id = a.routeid AND t.stop_id = a.stop_id
  GROUP BY a.vehicle_no, a.routeid, a.sessionstarttime, a.sessionendtime
)
SELECT s.vehicle_no, s.routeid, s.sessionstarttime, s.sessionendtime, coalesce(z.n, 0) AS route_stops,
       coalesce(v.visited, 0) AS visited, CASE WHEN coalesce(z.n, 0) > 0 THEN coalesce(v.visited, 0) / z.n END AS coverage
FROM sessions s LEFT JOIN sizes z ON z.route_id = s.routeid
LEFT JOIN seen v ON v.vehicle_no = s.vehicle_no AND v.routeid IS NOT DISTINCT FROM s.routeid
 AND v.sessionstarttime = s.sessionstarttime AND v.sessionendtime = s.sessionendtime"""

SESSION_PING_STATS_SQL = "WITH " + SESSIONS_CTES + """, agg AS (
  SELECT """ + S + """, count(*) AS pings,
         sum(CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0) THEN 1 ELSE 0 END) AS valid_pings,
         min("timestamp") AS first_ping, max("timestamp") AS last_ping
  FROM sp GROUP BY """ + S + """
), gaps AS (
  SELECT """ + S + """, max(g) / 1000 AS max_gap_seconds
  FROM (SELECT *, "timestamp" - lag("timestamp") OVER (PARTITION BY """ + S + """ ORDER BY "timestamp") AS g
        FROM (SELECT DISTINCT """ + S + """, "timestamp" FROM sp))
  GROUP BY """ + S + """
)
SELECT s.vehicle_no, s.routeid, s.sessionstarttime, s.sessionendtime, coalesce(a.pings, 0) AS pings,
       coalesce(a.valid_pings, 0) AS valid_pings, a.first_ping, a.last_ping, g.max_gap_seconds
FROM sessions s
LEFT JOIN agg a ON a.vehicle_no = s.vehicle_no AND a.routeid IS NOT DISTINCT FROM s.routeid
 AND a.sessionstarttime = s.sessionstarttime AND a.sessionendtime = s.sessionendtime
LEFT JOIN gaps g ON g.vehicle_no = s.vehicle_no AND g.routeid IS NOT DISTINCT FROM s.routeid
 AND g.sessionstarttime = s.sessionstarttime AND g.sessionendtime = s.sessionendtime"""

SESSION_ROUTE_MISMATCH_SQL = "WITH " + AT_STOP_CTES + """
SELECT * FROM (
  SELECT a.vehicle_no, a.routeid, a.sessionstarttime, a.sessionendtime, count(*) AS at_stop_pings,
         avg(CASE WHEN t.stop_id IS NOT NULL THEN 1.0 ELSE 0.0 END) AS on_route_share
  FROM at_stop a LEFT JOIN tokens t ON t.route_id = a.routeid AND t.stop_id = a.stop_id
  GROUP BY a.vehicle_no, a.routeid, a.sessionstarttime, a.sessionendtime)
WHERE at_stop_pings >= 20 AND on_route_share < 0.5"""

TRIP_SEGMENTATION_SQL = "WITH " + AT_STOP_CTES + """, terms AS (
  SELECT route_id, string_split(seq, ' ')[1] AS first_stop, string_split(seq, ' ')[-1] AS last_stop
  FROM routes WHERE seq IS NOT NULL
), iv AS (
  SELECT v.*, t.first_stop, t.last_stop,
         row_number() OVER (PARTITION BY v.vehicle_no, v.routeid, v.sessionstarttime, v.sessionendtime
                            ORDER BY v.arrived, v.departed, v.stop_id) AS i
  FROM visits v JOIN terms t ON t.route_id = v.routeid
), tv AS (
  SELECT *, lead(stop_id) OVER w AS to_stop, lead(arrived) OVER w AS to_arrived, lead(i) OVER w AS to_i
  FROM iv WHERE stop_id = first_stop OR stop_id = last_stop
  WINDOW w AS (PARTITION BY vehicle_no, routeid, sessionstarttime, sessionendtime ORDER BY i)
)
SELECT vehicle_no, routeid, sessionstarttime, sessionendtime,
       CAST(row_number() OVER (PARTITION BY vehicle_no, routeid, sessionstarttime, sessionendtime ORDER BY departed, i) AS INTEGER) AS trip_no,
       stop_id AS from_stop, to_stop, departed, to_arrived AS arrived, to_i - i - 1 AS stops_between
FROM tv WHERE to_i IS NOT NULL AND to_i - i > 1"""

SESSIONS_WITHOUT_PINGS_SQL = "WITH " + SESSIONS_CTES + """
SELECT vehicle_no, routeid, sessionstarttime, sessionendtime FROM sessions s
WHERE NOT EXISTS (SELECT 1 FROM gps g WHERE g.vehicle_no = s.vehicle_no AND g."timestamp" IS NOT NULL
                  AND g."timestamp" BETWEEN s.sessionstarttime AND s.sessionendtime)"""

OVERLAPPING_SESSIONS_SQL = "WITH " + SESSIONS_CTES + """
SELECT a.vehicle_no, a.sessionstarttime AS a_start, a.sessionendtime AS a_end, a.routeid AS a_route,
       b.sessionstarttime AS b_start, b.sessionendtime AS b_end, b.routeid AS b_route,
       (least(a.sessionendtime, b.sessionendtime) - greatest(a.sessionstarttime, b.sessionstarttime)) / 1000 AS overlap_seconds
FROM sessions a JOIN sessions b ON a.vehicle_no = b.vehicle_no
 AND a.sessionstarttime <= b.sessionendtime AND b.sessionstarttime <= a.sessionendtime
 AND (a.sessionstarttime < b.sessionstarttime
      OR (a.sessionstarttime = b.sessionstarttime AND (a.sessionendtime < b.sessionendtime
          OR (a.sessionendtime = b.sessionendtime AND ((a.routeid IS NULL AND b.routeid IS NOT NULL) OR a.routeid < b.routeid)))))"""

VEHICLE_UTILIZATION_SQL = "WITH " + SESSIONS_CTES + """, d AS (
  SELECT vehicle_no, day, greatest(sessionstarttime, day * 86400000) AS cs, least(sessionendtime, (day + 1) * 86400000) AS ce
  FROM (SELECT *, unnest(generate_series(sessionstarttime // 86400000, sessionendtime // 86400000)) AS day FROM sessions)
), m AS (
  SELECT *, max(ce) OVER (PARTITION BY vehicle_no, day ORDER BY cs, ce ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM d
), isl AS (
  SELECT *, sum(CASE WHEN reach IS NULL OR cs > reach THEN 1 ELSE 0 END)
              OVER (PARTITION BY vehicle_no, day ORDER BY cs, ce ROWS UNBOUNDED PRECEDING) AS island
  FROM m
), lens AS (
  SELECT vehicle_no, day, island, max(ce) - min(cs) AS len, count(*) AS n FROM isl GROUP BY vehicle_no, day, island
)
SELECT vehicle_no, CAST(make_timestamp(day * 86400000 * 1000) AS DATE) AS day, sum(n) AS sessions, sum(len) / 3600000 AS hours
FROM lens GROUP BY vehicle_no, day"""

HOURLY_FLEET_ACTIVITY_SQL = "WITH " + SESSIONS_CTES + """, dh AS (
  SELECT h, count(DISTINCT vehicle_no) AS dispatched
  FROM (SELECT vehicle_no, unnest(generate_series(sessionstarttime // 3600000, sessionendtime // 3600000)) AS h FROM sessions)
  GROUP BY h
), ph AS (
  SELECT "timestamp" // 3600000 AS h, count(DISTINCT vehicle_no) AS reporting, count(*) AS pings FROM vp GROUP BY 1
)
SELECT make_timestamp(coalesce(dh.h, ph.h) * 3600000 * 1000) AS hour_start, coalesce(dispatched, 0) AS dispatched,
       coalesce(reporting, 0) AS reporting, coalesce(pings, 0) AS pings
FROM dh FULL OUTER JOIN ph ON dh.h = ph.h"""

DISPATCH_ROUTE_DAILY_SQL = "WITH " + SESSIONS_CTES + """
SELECT routeid, CAST(make_timestamp((sessionstarttime // 86400000) * 86400000 * 1000) AS DATE) AS day, count(*) AS sessions,
       count(DISTINCT vehicle_no) AS vehicles, sum((sessionendtime - sessionstarttime) / 3600000) AS service_hours
FROM sessions WHERE routeid IS NOT NULL GROUP BY routeid, sessionstarttime // 86400000"""

OFF_SESSION_PINGS_SQL = "WITH " + SESSIONS_CTES + """, tagged AS (
  SELECT p.vehicle_no, CAST(make_timestamp(p."timestamp" * 1000) AS DATE) AS day,
         EXISTS (SELECT 1 FROM sessions s WHERE s.vehicle_no = p.vehicle_no
                 AND p."timestamp" BETWEEN s.sessionstarttime AND s.sessionendtime) AS inside
  FROM vp p
)
SELECT vehicle_no, day, count(*) FILTER (WHERE inside) AS inside, count(*) FILTER (WHERE NOT inside) AS outside
FROM tagged GROUP BY vehicle_no, day"""
