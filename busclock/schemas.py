"""Declared schemas of the raw feeds and of every table the jobs produce."""

from pyspark.sql import types as T

S, L, D, I, B, TS, DT = (T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType(),
                         T.BooleanType(), T.TimestampType(), T.DateType())


def struct(*fields):
    """Build a nullable StructType from (name, type) pairs."""
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_GPS = struct(("vehicle_no", S), ("imei", S), ("timestamp", S), ("latitude", S),
                 ("longitude", S), ("speed", S), ("heading", S), ("fix", S),
                 ("received_at", TS))
RAW_DISPATCH = struct(("userid", S), ("sessionstarttime", S), ("sessionendtime", S),
                      ("routeid", S), ("count", S))
RAW_FEED = struct(("feed_id", L), ("published_at", TS), ("body", S))

GPS = struct(("vehicle_no", S), ("imei", S), ("timestamp", L), ("latitude", D),
             ("longitude", D), ("speed", S), ("heading", S), ("fix", S), ("received_at", TS))
DISPATCH = struct(("userid", S), ("sessionstarttime", L), ("sessionendtime", L),
                  ("routeid", S), ("count", L))
STOPS = struct(("stop_id", S), ("name", S), ("lat_stop", D), ("lon_stop", D))

# The route table's 24 text columns, in table order; the JSON field each one
# comes from is the camel-case spelling in ROUTE_JSON_FIELDS.
ROUTE_COLUMNS = ["ag", "di", "f", "il", "iscomplete", "l", "lu", "name", "poly", "rd", "rr",
                 "seq", "sf", "sid", "so", "unactive", "o", "distance", "isfreeride", "islive",
                 "mticketenabled", "routepassenabled", "polyindicesforstops", "route_id"]
ROUTE_JSON_FIELDS = {"iscomplete": "isComplete", "isfreeride": "isFreeRide", "islive": "isLive",
                     "mticketenabled": "mTicketEnabled", "routepassenabled": "routePassEnabled",
                     "polyindicesforstops": "polyIndicesForStops"}
ROUTE_LIST_COLUMNS = ["seq", "sf", "o", "polyindicesforstops"]
ROUTES = struct(*[(c, S) for c in ROUTE_COLUMNS])

SESSION_PINGS = struct(("sessionstarttime", L), ("sessionendtime", L), ("routeid", S),
                       ("longitude", D), ("latitude", D), ("timestamp", L), ("vehicle_no", S))
MATCHED_PINGS = struct(*[(f.name, f.dataType) for f in SESSION_PINGS.fields],
                       ("stop_id", S), ("name", S), ("lat_stop", D), ("lon_stop", D),
                       ("distance", D))
ROUTE_EDGES = struct(("route_id", S), ("source", S), ("destination", S), ("seq_no", L))
STOP_VISITS = struct(("timestamp_val", L), ("stop_id", S), ("name", S), ("distance", D),
                     ("routeid", S), ("vehicle_no", S), ("is_stop", B), ("metric_hour", I),
                     ("metric_month", I), ("metric_day", I), ("metric_year", I))
TRAVEL_TIMES = struct(("vehicle_no", S), ("route_id", S), ("destination", S), ("source", S),
                      ("metric_year", I), ("metric_month", I), ("metric_day", I),
                      ("metric_hour", I), ("time_taken", D))


def names(schema):
    """Column names of a schema, in order."""
    return [f.name for f in schema.fields]
