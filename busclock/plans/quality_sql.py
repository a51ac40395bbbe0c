"""Reference SQL (DuckDB) for the data-quality jobs, over the raw feed views."""

from busclock.plans.pipeline_sql import TYPED_FEEDS_CTES

_PARSED_GPS = r"""
WITH t AS (
  SELECT *, regexp_replace(latitude, '^\s+|\s+$', '', 'g') AS tl, regexp_replace(longitude, '^\s+|\s+$', '', 'g') AS tn
  FROM gps_pings
), p AS (
  SELECT *, CASE WHEN regexp_full_match(tl, '[+-]?[0-9]+(\.[0-9]+)?') THEN tl::DOUBLE END AS la,
            CASE WHEN regexp_full_match(tn, '[+-]?[0-9]+(\.[0-9]+)?') THEN tn::DOUBLE END AS lo
  FROM t
)"""

GPS_QUARANTINE_SQL = _PARSED_GPS + r"""
SELECT * FROM (
  SELECT vehicle_no, imei, "timestamp", latitude, longitude, speed, heading, fix, received_at,
         list_sort(list_filter([
           CASE WHEN "timestamp" IS NULL OR NOT regexp_full_match("timestamp", '[0-9]+') THEN 'bad_timestamp' END,
           CASE WHEN la IS NULL OR lo IS NULL THEN 'bad_coordinate' END,
           CASE WHEN la = 0 AND lo = 0 THEN 'no_fix' END,
           CASE WHEN la < -90 OR la > 90 OR lo < -180 OR lo > 180 THEN 'out_of_range' END], lambda x: x IS NOT NULL)) AS reasons
  FROM p) WHERE len(reasons) > 0"""

DISPATCH_QUARANTINE_SQL = "WITH " + TYPED_FEEDS_CTES + r""", d AS (
  SELECT *, CASE WHEN regexp_full_match(sessionstarttime, '-?[0-9]+') THEN TRY_CAST(sessionstarttime AS BIGINT) END AS s,
            CASE WHEN regexp_full_match(sessionendtime, '-?[0-9]+') THEN TRY_CAST(sessionendtime AS BIGINT) END AS e
  FROM dispatch_sessions
)
SELECT * FROM (
  SELECT userid, sessionstarttime, sessionendtime, routeid, "count",
         list_sort(list_filter([
           CASE WHEN s IS NULL THEN 'bad_start' END, CASE WHEN e IS NULL THEN 'bad_end' END,
           CASE WHEN e < s THEN 'end_before_start' END,
           CASE WHEN routeid IS NULL OR routeid = '' THEN 'no_route' END,
           CASE WHEN routeid <> '' AND routeid NOT IN (SELECT route_id FROM routes) THEN 'unknown_route' END],
           lambda x: x IS NOT NULL)) AS reasons
  FROM d) WHERE len(reasons) > 0"""

STOP_FEED_QUARANTINE_SQL = "WITH " + TYPED_FEEDS_CTES + """
SELECT * FROM (
  SELECT feed_id, stop_id,
         list_sort(list_distinct(list_filter(flatten(list([
           CASE WHEN lat_stop IS NULL OR lon_stop IS NULL THEN 'missing_coordinate' END,
           CASE WHEN lat_stop = 0 AND lon_stop = 0 THEN 'zero_coordinate' END,
           CASE WHEN name IS NULL THEN 'missing_name' END]))
           || CASE WHEN count(*) > 1 THEN ['repeated_in_document'] ELSE [] END, lambda x: x IS NOT NULL))) AS reasons
  FROM stop_entries GROUP BY feed_id, stop_id) WHERE len(reasons) > 0"""

ROUTE_FEED_QUARANTINE_SQL = "WITH " + TYPED_FEEDS_CTES + """, per_entry AS (
  SELECT feed_id, route_id,
         [CASE WHEN (rec->'seq') IS NULL OR json_type(rec->'seq') = 'NULL' OR json_array_length(rec->'seq') = 0 THEN 'no_seq' END,
          CASE WHEN json_type(rec->'seq') = 'ARRAY' AND json_array_length(rec->'seq') = 1 THEN 'single_stop' END,
          CASE WHEN json_type(rec->'seq') = 'ARRAY' AND (SELECT bool_or(i.type <> 'VARCHAR' OR i.value->>'$' = '')
                                                         FROM json_each(rec->'seq') i) THEN 'bad_item' END,
          CASE WHEN json_type(rec->'seq') = 'ARRAY' AND (SELECT bool_or(i.type = 'VARCHAR' AND i.value->>'$' <> ''
                                                                AND i.value->>'$' NOT IN (SELECT stop_id FROM stops))
                                                         FROM json_each(rec->'seq') i) THEN 'unknown_stop' END] AS codes
  FROM route_entries
)
SELECT * FROM (
  SELECT feed_id, route_id,
         list_sort(list_distinct(list_filter(flatten(list(codes))
           || CASE WHEN count(*) > 1 THEN ['repeated_in_document'] ELSE [] END, lambda x: x IS NOT NULL))) AS reasons
  FROM per_entry GROUP BY feed_id, route_id) WHERE len(reasons) > 0"""

GPS_DEDUP_SQL = """
SELECT vehicle_no, imei, "timestamp", latitude, longitude, speed, heading, fix,
       min(received_at) AS received_at, count(*) AS copies
FROM gps_pings GROUP BY vehicle_no, imei, "timestamp", latitude, longitude, speed, heading, fix"""

UNREGISTERED_DEVICES_SQL = """
SELECT vehicle_no, imei, count(*) AS pings, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM gps_pings WHERE vehicle_no NOT IN (SELECT userid FROM dispatch_sessions)
GROUP BY vehicle_no, imei"""
