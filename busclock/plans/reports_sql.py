"""Reference SQL (DuckDB) for the exact summary reports."""

from busclock.plans.pipeline_sql import MATCHED_PINGS_CTES
from busclock.plans.sessions_sql import AT_STOP_CTES

EDGE_HOURLY_SUMMARY_SQL = "WITH " + MATCHED_PINGS_CTES + """
SELECT route_id, source, destination, metric_year, metric_month, metric_day, metric_hour, count(*) AS pairs,
       min(time_taken) AS min_minutes, avg(time_taken) AS avg_minutes, max(time_taken) AS max_minutes,
       count(DISTINCT vehicle_no) AS vehicles
FROM travel_times WHERE time_taken > 0
GROUP BY route_id, source, destination, metric_year, metric_month, metric_day, metric_hour"""

BUSIEST_STOPS_TOP_K_SQL = "WITH " + AT_STOP_CTES + """, s AS (
  SELECT stop_id, count(*) AS vehicle_days FROM (SELECT DISTINCT stop_id, vehicle_no, arrived // 86400000 FROM visits)
  GROUP BY stop_id
)
SELECT CAST(row_number() OVER (ORDER BY vehicle_days DESC, stop_id) AS INTEGER) AS rank, stop_id, vehicle_days
FROM s ORDER BY vehicle_days DESC, stop_id LIMIT 20"""

SLOWEST_EDGES_TOP_K_SQL = "WITH " + AT_STOP_CTES + """, g AS (
  SELECT source, destination, count(*) AS measurements, median(minutes) AS median_minutes
  FROM edge_times WHERE minutes > 0 GROUP BY source, destination HAVING count(*) >= 5
)
SELECT CAST(row_number() OVER (ORDER BY median_minutes DESC, source, destination) AS INTEGER) AS rank, source,
       destination, measurements, median_minutes
FROM g ORDER BY median_minutes DESC, source, destination LIMIT 20"""

TRAVEL_TIME_ANOMALIES_SQL = "WITH " + AT_STOP_CTES + """, m AS (
  SELECT source, destination, median(minutes) AS m FROM edge_times GROUP BY source, destination HAVING count(*) >= 10
), d AS (
  SELECT e.source, e.destination, median(abs(e.minutes - m.m)) AS d
  FROM edge_times e JOIN m ON m.source = e.source AND m.destination = e.destination GROUP BY e.source, e.destination
)
SELECT e.*, m.m AS median_minutes, d.d AS mad_minutes
FROM edge_times e JOIN m ON m.source = e.source AND m.destination = e.destination
JOIN d ON d.source = e.source AND d.destination = e.destination
WHERE e.minutes > m.m + 5 * greatest(d.d, 0.5)"""

STOP_DWELL_PROFILE_SQL = "WITH " + AT_STOP_CTES + """
SELECT stop_id, CAST((arrived % 86400000) // 3600000 AS INTEGER) AS hour_of_day, count(*) AS visits,
       median(dwell_seconds) AS median_dwell_seconds, avg(CASE WHEN pings = 1 THEN 1.0 ELSE 0.0 END) AS single_ping_share
FROM visits GROUP BY stop_id, (arrived % 86400000) // 3600000"""
