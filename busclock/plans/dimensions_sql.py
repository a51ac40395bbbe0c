"""Reference SQL (DuckDB) for the merged stop and route dimensions and the stop history."""

from busclock.plans.pipeline_sql import TYPED_FEEDS_CTES

STOP_DIMENSION_MERGE_SQL = "WITH " + TYPED_FEEDS_CTES + """
SELECT stop_id, name, lat_stop, lon_stop, feed_id, published_at FROM stop_entries
QUALIFY row_number() OVER (PARTITION BY stop_id ORDER BY published_at DESC, feed_id DESC, pos DESC) = 1"""

ROUTE_DIMENSION_MERGE_SQL = "WITH " + TYPED_FEEDS_CTES + """
SELECT r.route_id, r.rec->>'name' AS name,
       CASE WHEN json_type(r.rec->'seq') = 'ARRAY' THEN coalesce((
         SELECT string_agg(CASE WHEN i.type = 'VARCHAR' THEN i.value->>'$' ELSE i.value::VARCHAR END, ' ' ORDER BY i.id)
         FROM json_each(r.rec->'seq') i), '') END AS seq,
       CASE WHEN json_type(r.rec->'seq') = 'ARRAY' THEN CAST(json_array_length(r.rec->'seq') AS INTEGER) END AS n_stops,
       r.feed_id, r.published_at
FROM route_latest r"""

STOP_HISTORY_SQL = "WITH " + TYPED_FEEDS_CTES + """, per_doc AS (
  SELECT * FROM stop_entries QUALIFY row_number() OVER (PARTITION BY feed_id, stop_id ORDER BY pos DESC) = 1
), flagged AS (
  SELECT *, lag(name) OVER w AS pn, lag(lat_stop) OVER w AS pa, lag(lon_stop) OVER w AS po,
         row_number() OVER w AS rn
  FROM per_doc WINDOW w AS (PARTITION BY stop_id ORDER BY published_at, feed_id)
), versions AS (
  SELECT * FROM flagged
  WHERE rn = 1 OR name IS DISTINCT FROM pn OR lat_stop IS DISTINCT FROM pa OR lon_stop IS DISTINCT FROM po
)
SELECT stop_id, feed_id, name, lat_stop, lon_stop, published_at AS valid_from,
       lead(published_at) OVER w AS valid_to, lead(feed_id) OVER w IS NULL AS is_current
FROM versions WINDOW w AS (PARTITION BY stop_id ORDER BY published_at, feed_id)"""
