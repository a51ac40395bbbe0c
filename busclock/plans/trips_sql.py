"""Reference SQL (DuckDB) for the trip reports, by brute force over the visits of each trip."""

from busclock.plans.pipeline_sql import haversine_sql
from busclock.plans.sessions_sql import AT_STOP_CTES, TRIP_SEGMENTATION_SQL

TRIP_VISITS_CTES = "WITH " + AT_STOP_CTES + ", trips AS (" + TRIP_SEGMENTATION_SQL.replace("WITH " + AT_STOP_CTES + ", terms", "WITH terms") + """
), trip_visits AS (
  SELECT t.vehicle_no, t.routeid, t.sessionstarttime, t.sessionendtime, t.trip_no, v.stop_id, v.arrived, v.departed,
         row_number() OVER (PARTITION BY t.vehicle_no, t.routeid, t.sessionstarttime, t.sessionendtime, t.trip_no ORDER BY v.arrived) AS i
  FROM trips t JOIN visits v
    ON v.vehicle_no = t.vehicle_no AND v.routeid = t.routeid AND v.sessionstarttime = t.sessionstarttime AND v.sessionendtime = t.sessionendtime
   AND v.departed >= t.departed AND v.arrived <= t.arrived
)"""

RIDE_TIME_MATRIX_SQL = TRIP_VISITS_CTES + """
SELECT u.stop_id AS source, w.stop_id AS destination, count(*) AS rides, median((w.arrived - u.departed) / 60000) AS median_minutes
FROM trip_visits u JOIN trip_visits w
  ON u.vehicle_no = w.vehicle_no AND u.routeid = w.routeid AND u.sessionstarttime = w.sessionstarttime
 AND u.sessionendtime = w.sessionendtime AND u.trip_no = w.trip_no AND u.i < w.i AND u.stop_id <> w.stop_id
WHERE NOT EXISTS (
  SELECT 1 FROM trip_visits x
  WHERE x.vehicle_no = u.vehicle_no AND x.routeid = u.routeid AND x.sessionstarttime = u.sessionstarttime
    AND x.sessionendtime = u.sessionendtime AND x.trip_no = u.trip_no AND x.i > u.i AND x.i < w.i AND x.stop_id IN (u.stop_id, w.stop_id))
GROUP BY ALL"""

ROUTE_PUNCTUALITY_SQL = TRIP_VISITS_CTES + """
SELECT routeid, CAST(departed % 86400000 // 3600000 AS INTEGER) AS hour_of_day, count(*) AS trips,
       quantile_cont((arrived - departed) / 60000, 0.1) AS p10_minutes,
       quantile_cont((arrived - departed) / 60000, 0.5) AS median_minutes,
       quantile_cont((arrived - departed) / 60000, 0.9) AS p90_minutes
FROM trips GROUP BY ALL"""

EDGE_SPEED_PROFILE_SQL = "WITH " + AT_STOP_CTES + """
SELECT e.routeid, e.source, e.destination, CAST(e.departed % 86400000 // 3600000 AS INTEGER) AS hour_of_day, count(*) AS measurements,
       median(""" + haversine_sql("a.lat_stop", "a.lon_stop", "b.lat_stop", "b.lon_stop") + """ / (e.minutes / 60)) AS median_kmh
FROM edge_times e JOIN stops a ON a.stop_id = e.source JOIN stops b ON b.stop_id = e.destination
WHERE e.minutes > 0 GROUP BY ALL"""
