"""Other ways of matching pings to stops: every valid ping, or only the stops of the ping's route."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busclock import schemas
from busclock.functions.geo import haversine_km_prepared, round_km, unit_xyz_km
from busclock.operators.broadcasting import broadcast_if_small
from busclock.operators.intervals import join_sessions
from busclock.operators.nearest import CUBE, CUBE_KM, HALF_KM, ROUNDING_KM, attach_stop_details, located_stops, nearest_stop
from busclock.plans.pipeline import Feeds
from busclock.plans.sessions import route_stop_tokens
from busclock.sources.feeds import valid_pings
from busclock.sources.tables import saved


def nearest_stop_all_pings(gps: DataFrame, stops: DataFrame) -> DataFrame:
    """Every valid ping row, in a session or not, with its nearest stop and rounded distance."""
    m = nearest_stop(valid_pings(gps), stops)
    return m.select("vehicle_no", "imei", "timestamp", "latitude", "longitude", "received_at", "stop_id",
                    round_km("distance_km").alias("distance"))


def route_candidates(routes: DataFrame, stops: DataFrame) -> DataFrame:
    """Per route, its located stops (tokens of its seq) as a candidate list, with what distances are computed from."""
    t = route_stop_tokens(routes)
    loc = broadcast_if_small(located_stops(stops))
    lat, lon = F.radians("lat_stop"), F.radians("lon_stop")
    stop = F.struct("stop_id", lat.alias("rlat"), lon.alias("rlon"), F.cos(lat).alias("clat"),
                    *[c.alias(n) for n, c in zip("xyz", unit_xyz_km("lat_stop", "lon_stop"))])
    return t.join(loc, "stop_id").groupBy(F.col("route_id").alias("_cr")).agg(F.collect_list(stop).alias("_cands"))


def nearby_candidates(places: DataFrame, candidates: DataFrame) -> DataFrame:
    """Per route and cube of space in ``places``: the route's stops that can be the nearest to a point in the cube.

    A point is at most half a diagonal from the cube's centre, so its nearest
    stop is no more than a diagonal farther from the centre than the centre's own.
    """
    centre = [(F.col(c) + 0.5) * CUBE_KM for c in CUBE]
    km = lambda s: F.sqrt(sum((s[n] - c) * (s[n] - c) for n, c in zip("xyz", centre)))
    far = places.join(candidates, F.col("routeid") == F.col("_cr")).withColumn("_kms", F.transform("_cands", km))
    reach = F.array_min("_kms") + 2 * HALF_KM + ROUNDING_KM
    far = far.withColumn("_reach", F.explode(F.array(reach)))
    near = F.filter("_cands", lambda s, i: F.get("_kms", i) <= F.col("_reach"))
    slim = F.transform(near, lambda s: F.struct(*[s[n].alias(n) for n in ("stop_id", "rlat", "rlon", "clat")]))
    return far.select(F.col("routeid").alias("_ir"), *[F.col(c).alias("_i" + c) for c in CUBE], slim.alias("_near"))


def route_restricted_matching(dispatch: DataFrame, gps: DataFrame, stops: DataFrame, routes: DataFrame) -> DataFrame:
    """Matched pings where the candidates are only the stops of the session's own route.

    A ping is measured against the few stops of its route that can be the
    nearest in its cube of space, which are found once for all pings in it.
    """
    cubes = {c: F.floor(x / CUBE_KM) for c, x in zip(CUBE, unit_xyz_km("latitude", "longitude"))}
    pairs = saved(join_sessions(dispatch, gps, "left").withColumns(cubes), "session-pings")
    places = pairs.select("routeid", *CUBE).dropna().distinct()
    index = saved(nearby_candidates(places, broadcast_if_small(route_candidates(routes, stops))), "route-stops")
    m = pairs.join(broadcast_if_small(index), reduce(lambda a, b: a & b, [F.col(c) == F.col("_i" + c) for c in CUBE], F.col("routeid") == F.col("_ir")), "left")
    rlat, rlon = F.radians("latitude"), F.radians("longitude")
    m = m.withColumns({"_rlat": rlat, "_rlon": rlon, "_clat": F.cos(rlat)})
    best = F.array_min(F.transform("_near", lambda s: F.struct(
        haversine_km_prepared(F.col("_rlat"), F.col("_rlon"), F.col("_clat"), s["rlat"], s["rlon"], s["clat"]).alias("d"), s["stop_id"].alias("stop_id"))))
    # Exploding the one result keeps its two fields from being planned as two computations.
    m = m.select(*schemas.names(schemas.SESSION_PINGS), F.explode(F.array(best)).alias("_b")).withColumns(
        {"stop_id": F.col("_b.stop_id"), "_km": F.col("_b.d")}).drop("_b")
    m = attach_stop_details(m, stops)
    return m.select(*schemas.names(schemas.SESSION_PINGS), "stop_id", "name", "lat_stop", "lon_stop",
                    round_km("_km").alias("distance"))


def nearest_stop_all_pings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feeds(spark, data_dir)
    return nearest_stop_all_pings(f.gps, f.stops)


def route_restricted_matching_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feeds(spark, data_dir)
    return route_restricted_matching(f.dispatch, f.gps, f.stops, f.routes)
