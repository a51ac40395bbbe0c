"""Helpers shared by the tests: raw feed frames from Python rows and multiset comparison."""

import collections
import datetime
import json
import math

from busclock import schemas


def raw_frames(spark, pings, sessions, stop_docs, route_docs):
    """Raw feed DataFrames from Python rows (every raw field as text)."""
    t0 = datetime.datetime(2024, 1, 1, 12, 0, 0)
    gps = spark.createDataFrame(
        [(v, "990000000000001", None if ts is None else str(ts), None if la is None else str(la),
          None if lo is None else str(lo), "10", "90", "3D", t0) for v, ts, la, lo in pings], schemas.RAW_GPS)
    dispatch = spark.createDataFrame(
        [(u, None if s is None else str(s), None if e is None else str(e), r, "1") for u, s, e, r in sessions],
        schemas.RAW_DISPATCH)
    stops = spark.createDataFrame([(i + 1, t0 + datetime.timedelta(hours=i), json.dumps(d) if not isinstance(d, str) else d)
                                   for i, d in enumerate(stop_docs)], schemas.RAW_FEED)
    routes = spark.createDataFrame([(i + 1, t0 + datetime.timedelta(hours=i), json.dumps(d) if not isinstance(d, str) else d)
                                    for i, d in enumerate(route_docs)], schemas.RAW_FEED)
    return dispatch, gps, stops, routes


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 7)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def multiset(rows):
    """Rows as a multiset of normalised tuples (floats to 7 decimals)."""
    return collections.Counter(tuple(_norm(x) for x in r) for r in rows)
