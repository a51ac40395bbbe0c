"""Reference SQL (DuckDB dialect) for the travel-time chain, used to test the Spark jobs.

The statements read the raw feed tables as views named ``gps_pings``,
``dispatch_sessions``, ``stop_feeds`` and ``route_feeds``. They state each
result plainly, by brute force: every ping is compared with every stop.
"""


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Haversine km in DuckDB, the same operations as the Spark expression."""
    return (f"(6371.0 * (2.0 * asin(least(1.0, sqrt("
            f"sin((radians({lat2}) - radians({lat1})) / 2) * sin((radians({lat2}) - radians({lat1})) / 2)"
            f" + cos(radians({lat1})) * cos(radians({lat2})) * "
            f"(sin((radians({lon2}) - radians({lon1})) / 2) * sin((radians({lon2}) - radians({lon1})) / 2)))))))")


JSON_NUMBER_SQL = """CASE WHEN json_type({v}) IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN ({v}->>'$')::DOUBLE
     WHEN json_type({v}) = 'VARCHAR' AND regexp_full_match({v}->>'$', '[+-]?[0-9]+(\\.[0-9]+)?') THEN ({v}->>'$')::DOUBLE END"""

TYPED_FEEDS_CTES = r"""
dispatch AS (
  SELECT userid,
         CASE WHEN regexp_full_match(sessionstarttime, '-?[0-9]+') THEN TRY_CAST(sessionstarttime AS BIGINT) END AS sessionstarttime,
         CASE WHEN regexp_full_match(sessionendtime, '-?[0-9]+') THEN TRY_CAST(sessionendtime AS BIGINT) END AS sessionendtime,
         routeid,
         CASE WHEN regexp_full_match("count", '-?[0-9]+') THEN TRY_CAST("count" AS BIGINT) END AS "count"
  FROM dispatch_sessions
), gps AS (
  SELECT vehicle_no, imei,
         CASE WHEN regexp_full_match("timestamp", '[0-9]+') THEN TRY_CAST("timestamp" AS BIGINT) END AS "timestamp",
         CASE WHEN regexp_full_match(regexp_replace(latitude, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN CAST(regexp_replace(latitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS latitude,
         CASE WHEN regexp_full_match(regexp_replace(longitude, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN CAST(regexp_replace(longitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS longitude,
         speed, heading, fix, received_at
  FROM gps_pings
), stop_docs AS (
  SELECT feed_id, published_at,
         CASE WHEN json_type(body::JSON) = 'ARRAY' THEN (body::JSON)->0 ELSE body::JSON END AS d
  FROM stop_feeds
), stop_entries AS (
  SELECT feed_id, published_at, e.id AS pos, e.key AS stop_id, e.value AS rec,
         e.value->>'name' AS name,
         """ + JSON_NUMBER_SQL.format(v="(e.value->'lat')") + """ AS lat_stop,
         """ + JSON_NUMBER_SQL.format(v="(e.value->'lon')") + """ AS lon_stop
  FROM stop_docs, json_each(d->'BUS') e
), stops AS (
  SELECT stop_id, name, lat_stop, lon_stop FROM stop_entries
  QUALIFY row_number() OVER (PARTITION BY stop_id ORDER BY published_at DESC, feed_id DESC, pos DESC) = 1
), route_entries AS (
  SELECT feed_id, published_at, e.id AS pos, e.key AS route_id, e.value AS rec
  FROM route_feeds, json_each(body::JSON) e
), route_latest AS (
  SELECT * FROM route_entries
  QUALIFY row_number() OVER (PARTITION BY route_id ORDER BY published_at DESC, feed_id DESC, pos DESC) = 1
), routes AS (
  SELECT r.route_id, r.rec->>'name' AS name,
         CASE WHEN json_type(r.rec->'seq') = 'ARRAY' THEN coalesce((
           SELECT string_agg(CASE WHEN i.type = 'VARCHAR' THEN i.value->>'$' ELSE i.value::VARCHAR END, ' ' ORDER BY i.id)
           FROM json_each(r.rec->'seq') i), '') END AS seq
  FROM route_latest r
), edges AS (
  SELECT route_id, tokens[i] AS source, tokens[i + 1] AS destination, CAST(i AS BIGINT) AS seq_no
  FROM (SELECT route_id, string_split(seq, ' ') AS tokens FROM routes WHERE seq IS NOT NULL) t,
       unnest(range(1, len(tokens))) u(i)
)"""

MATCHED_PINGS_CTES = TYPED_FEEDS_CTES + """, pairs AS (
  SELECT row_number() OVER () AS rid, s.sessionstarttime, s.sessionendtime, s.routeid,
         p.longitude, p.latitude, p."timestamp", p.vehicle_no
  FROM dispatch s LEFT JOIN gps p
    ON p.vehicle_no = s.userid AND p."timestamp" BETWEEN s.sessionstarttime AND s.sessionendtime
), candidates AS (
  SELECT p.rid, st.stop_id, st.name, st.lat_stop, st.lon_stop,
         """ + haversine_sql("p.latitude", "p.longitude", "st.lat_stop", "st.lon_stop") + """ AS km
  FROM pairs p JOIN stops st ON st.lat_stop IS NOT NULL AND st.lon_stop IS NOT NULL
  WHERE p.latitude IS NOT NULL AND p.longitude IS NOT NULL
), nearest AS (
  SELECT * FROM candidates QUALIFY row_number() OVER (PARTITION BY rid ORDER BY km, stop_id) = 1
), matched_pings AS (
  SELECT p.sessionstarttime, p.sessionendtime, p.routeid, p.longitude, p.latitude, p."timestamp",
         p.vehicle_no, n.stop_id, n.name, n.lat_stop, n.lon_stop, round_even(n.km * 1000, 0) / 1000 AS distance
  FROM pairs p LEFT JOIN nearest n ON n.rid = p.rid
), stop_visits AS (
  SELECT "timestamp" AS timestamp_val, stop_id, name, distance, routeid, vehicle_no, TRUE AS is_stop,
         CAST(hour(make_timestamp("timestamp" * 1000)) AS INTEGER) AS metric_hour,
         CAST(month(make_timestamp("timestamp" * 1000)) AS INTEGER) AS metric_month,
         CAST(day(make_timestamp("timestamp" * 1000)) AS INTEGER) AS metric_day,
         CAST(year(make_timestamp("timestamp" * 1000)) AS INTEGER) AS metric_year
  FROM matched_pings WHERE distance < 0.03
), travel_times AS (
  SELECT a.vehicle_no, e.route_id, e.destination, e.source, a.metric_year, a.metric_month, a.metric_day,
         a.metric_hour, (b.timestamp_val - a.timestamp_val) / 1000 / 60 AS time_taken
  FROM edges e
  JOIN stop_visits a ON a.routeid = e.route_id AND a.stop_id = e.source
  JOIN stop_visits b ON b.routeid = e.route_id AND b.stop_id = e.destination AND b.vehicle_no = a.vehicle_no
   AND b.metric_year = a.metric_year AND b.metric_month = a.metric_month AND b.metric_day = a.metric_day
   AND b.metric_hour = a.metric_hour
)"""

INGEST_DISPATCH_SQL = "WITH " + TYPED_FEEDS_CTES + "\nSELECT * FROM dispatch"
INGEST_GPS_SQL = "WITH " + TYPED_FEEDS_CTES + "\nSELECT * FROM gps"
CONVERT_STOPS_SQL = "WITH " + TYPED_FEEDS_CTES + "\nSELECT stop_id, name, lat_stop, lon_stop FROM stops"
ROUTE_EDGES_SQL = "WITH " + TYPED_FEEDS_CTES + "\nSELECT * FROM edges"
MATCHED_PINGS_SQL = "WITH " + MATCHED_PINGS_CTES + "\nSELECT * FROM matched_pings"
STOP_VISITS_SQL = "WITH " + MATCHED_PINGS_CTES + "\nSELECT * FROM stop_visits"
TRAVEL_TIMES_SQL = "WITH " + MATCHED_PINGS_CTES + "\nSELECT * FROM travel_times"

CONVERT_ROUTES_SQL = "WITH " + TYPED_FEEDS_CTES + """
SELECT """ + ",\n       ".join(
    (f"CASE WHEN json_type(rec->'{f}') = 'ARRAY' THEN coalesce((SELECT string_agg(CASE WHEN i.type = 'VARCHAR' "
     f"THEN i.value->>'$' ELSE i.value::VARCHAR END, ' ' ORDER BY i.id) FROM json_each(rec->'{f}') i), '') END AS {c}")
    if c in ("seq", "sf", "o", "polyindicesforstops") else
    (f"CASE WHEN json_type(rec->'{f}') = 'VARCHAR' THEN rec->>'{f}' WHEN json_type(rec->'{f}') = 'NULL' THEN NULL "
     f"ELSE (rec->'{f}')::VARCHAR END AS {c}")
    for c, f in [(c, {"iscomplete": "isComplete", "isfreeride": "isFreeRide", "islive": "isLive",
                      "mticketenabled": "mTicketEnabled", "routepassenabled": "routePassEnabled",
                      "polyindicesforstops": "polyIndicesForStops"}.get(c, c))
                 for c in ["ag", "di", "f", "il", "iscomplete", "l", "lu", "name", "poly", "rd", "rr", "seq", "sf",
                           "sid", "so", "unactive", "o", "distance", "isfreeride", "islive", "mticketenabled",
                           "routepassenabled", "polyindicesforstops"]]) + """, route_id
FROM route_latest"""

INGEST_FEEDS_SQL = "WITH " + TYPED_FEEDS_CTES + """
SELECT 'dispatch' AS "table", count(*) AS "rows" FROM dispatch
UNION ALL SELECT 'gps', count(*) FROM gps
UNION ALL SELECT 'stops', count(*) FROM stops
UNION ALL SELECT 'routes', count(*) FROM routes"""
