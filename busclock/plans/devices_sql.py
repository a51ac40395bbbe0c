"""Reference SQL (DuckDB) for the device reports."""

from busclock.plans.pipeline_sql import TYPED_FEEDS_CTES, haversine_sql

VALID_PINGS_CTES = TYPED_FEEDS_CTES + """, vp AS (
  SELECT * FROM gps WHERE "timestamp" IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
                      AND NOT (latitude = 0 AND longitude = 0)
)"""

GPS_GAP_REPORT_SQL = "WITH " + VALID_PINGS_CTES + """, t AS (
  SELECT DISTINCT vehicle_no, imei, "timestamp" FROM vp
), l AS (
  SELECT *, lag("timestamp") OVER (PARTITION BY vehicle_no, imei ORDER BY "timestamp") AS prev FROM t
)
SELECT vehicle_no, imei, prev AS gap_start, "timestamp" AS gap_end, ("timestamp" - prev) / 1000 AS gap_seconds
FROM l WHERE "timestamp" - prev > 300000"""

DEVICE_ACTIVITY_PERIODS_SQL = "WITH " + VALID_PINGS_CTES + """, t AS (
  SELECT DISTINCT vehicle_no, imei, "timestamp" FROM vp
), l AS (
  SELECT *, CASE WHEN lag("timestamp") OVER w IS NULL OR "timestamp" - lag("timestamp") OVER w > 900000
                 THEN 1 ELSE 0 END AS new
  FROM t WINDOW w AS (PARTITION BY vehicle_no, imei ORDER BY "timestamp")
), n AS (
  SELECT *, sum(new) OVER (PARTITION BY vehicle_no, imei ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING) AS period_no FROM l
)
SELECT vehicle_no, imei, CAST(period_no AS INTEGER) AS period_no, min("timestamp") AS first_ping,
       max("timestamp") AS last_ping, count(*) AS pings
FROM n GROUP BY vehicle_no, imei, period_no"""

_POSITIONS = """, t AS (
  SELECT DISTINCT vehicle_no, imei, "timestamp", latitude, longitude FROM vp
)"""

VEHICLE_DAILY_DISTANCE_SQL = "WITH " + VALID_PINGS_CTES + _POSITIONS + """, l AS (
  SELECT *, CAST(make_timestamp("timestamp" * 1000) AS DATE) AS day,
         lag("timestamp") OVER w AS pt, lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon
  FROM t WINDOW w AS (PARTITION BY vehicle_no, imei, CAST(make_timestamp("timestamp" * 1000) AS DATE)
                      ORDER BY "timestamp", latitude, longitude)
), s AS (
  SELECT *, """ + haversine_sql("plat", "plon", "latitude", "longitude") + """ AS km FROM l
)
SELECT vehicle_no, imei, day,
       coalesce(sum(CASE WHEN pt IS NOT NULL AND "timestamp" > pt AND km / (("timestamp" - pt) / 3600000) <= 120
                         THEN km END), 0.0) AS km,
       count(*) AS pings
FROM s GROUP BY vehicle_no, imei, day"""

SPEED_OUTLIERS_SQL = "WITH " + VALID_PINGS_CTES + _POSITIONS + """, l AS (
  SELECT *, lag("timestamp") OVER w AS prev_timestamp, lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon
  FROM t WINDOW w AS (PARTITION BY vehicle_no, imei ORDER BY "timestamp", latitude, longitude)
), s AS (
  SELECT *, """ + haversine_sql("plat", "plon", "latitude", "longitude") + """
            / (("timestamp" - prev_timestamp) / 3600000) AS implied_kmh
  FROM l WHERE prev_timestamp IS NOT NULL AND "timestamp" > prev_timestamp
)
SELECT vehicle_no, imei, "timestamp", latitude, longitude, prev_timestamp, implied_kmh FROM s WHERE implied_kmh > 120"""
