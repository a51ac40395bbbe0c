"""Reference SQL (DuckDB) for the full session-ping join and its preview."""

from busclock.plans.pipeline_sql import TYPED_FEEDS_CTES

SESSION_PINGS_FULL_SQL = "WITH " + TYPED_FEEDS_CTES + """
SELECT s.sessionstarttime, s.sessionendtime, s.routeid, p.longitude, p.latitude, p."timestamp", p.vehicle_no
FROM dispatch s FULL OUTER JOIN gps p
  ON p.vehicle_no = s.userid AND p."timestamp" BETWEEN s.sessionstarttime AND s.sessionendtime"""

SESSION_PING_PREVIEW_SQL = SESSION_PINGS_FULL_SQL + """
ORDER BY sessionstarttime NULLS LAST, sessionendtime NULLS LAST, routeid NULLS LAST, vehicle_no NULLS LAST,
         "timestamp" NULLS LAST, latitude NULLS LAST, longitude NULLS LAST
LIMIT 10"""
