"""Exact nearest-stop matching at scale, with or without a limit on the distance.

Space is cut into small cubes over 3-D coordinates (km) of the sphere, so there
are no poles or antimeridian to care for. An index lists for each cube the few
stops that can be the nearest to a point inside it. Each point looks up its own
cube and measures one distance per listed stop; the points are neither
shuffled nor repeated while the index is small enough to broadcast (checked).

With a limit, the index follows from the stops alone: a stop is listed in the
cubes within its reach. Without one, it is made for the cubes in which points
lie. Any stop near a cube bounds how far its nearest stop can be, and only stops
within that bound are compared. Ties go to the smallest stop id.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from busclock.functions.geo import haversine_km_prepared, unit_xyz_km
from busclock.operators.broadcasting import DEFAULT_BROADCAST_ROWS
from busclock.sources.tables import saved

# Added to coordinates so that none is negative; more than the Earth's radius.
SHIFT_KM = 6400.0
# Edge of the cubes of points without a distance limit, and half their diagonal.
CUBE_KM = 0.1
HALF_KM = CUBE_KM * 3 ** 0.5 / 2
# Edges of the cubes in which stops near a bound are looked up. The last is
# wider than twice the Earth, so some edge suits every bound.
EDGES_KM = [0.2 * 2 ** i for i in range(18)]
# Kilometres that rounding errors of a distance stay below.
ROUNDING_KM = 1e-6
CUBE = ["_cx", "_cy", "_cz"]
PLACE = ["_x", "_y", "_z"]


def located_stops(stops: DataFrame) -> DataFrame:
    """Stops with both coordinates set: stop_id, lat_stop, lon_stop."""
    return (stops.where(F.col("lat_stop").isNotNull() & F.col("lon_stop").isNotNull())
            .select("stop_id", "lat_stop", "lon_stop"))


def _placed(df: DataFrame, lat: str, lon: str) -> DataFrame:
    """Add the 3-D coordinates ``PLACE``."""
    return df.withColumns({name: c + SHIFT_KM for name, c in zip(PLACE, unit_xyz_km(lat, lon))})


def _candidates(located: DataFrame) -> DataFrame:
    """Stops with coordinates and ``stop``: the id and what its distance to a point is computed from."""
    lat, lon = F.radians("lat_stop"), F.radians("lon_stop")
    return _placed(located, "lat_stop", "lon_stop").select(
        *PLACE, F.struct("stop_id", lat.alias("rlat"), lon.alias("rlon"), F.cos(lat).alias("clat")).alias("stop"))


def _spread(df: DataFrame, reach, edge) -> DataFrame:
    """Repeat each row for every cube of that ``edge`` which comes within ``reach`` of it on all axes."""
    for place, cube in zip(PLACE, CUBE):
        df = df.withColumn(cube, F.explode(F.sequence(F.floor((F.col(place) - reach) / edge), F.floor((F.col(place) + reach) / edge))))
    return df


def _chord(a: list, b: list) -> Column:
    return F.sqrt(reduce(lambda s, t: s + t, [(p - q) * (p - q) for p, q in zip(a, b)]))


def _limited_index(located: DataFrame, max_km: float, edge: float) -> DataFrame:
    """Per cube of that ``edge``: the stops that a point inside can have within ``max_km``."""
    near = _spread(_candidates(located), F.lit(max_km + ROUNDING_KM), F.lit(edge))
    return near.groupBy(*CUBE).agg(F.collect_list("stop").alias("_near"))


def _open_index(places: DataFrame, located: DataFrame, spare: int) -> DataFrame:
    """Per cube that holds one of ``places``: every stop that can be the nearest to a point inside.

    With ``spare`` stops in hand, the list still holds the nearest one after
    that many stops were left out.
    """
    edges = F.array(*[F.struct(F.lit(i).alias("level"), F.lit(e).alias("km")) for i, e in enumerate(EDGES_KM)])
    stops = _candidates(located).withColumn("_edge", F.explode(edges)).withColumns(
        {c: F.floor(F.col(p) / F.col("_edge.km")) for c, p in zip(CUBE, PLACE)}).withColumn("_level", F.col("_edge.level"))
    keys = ["_level", *CUBE]
    cubes = (places.select(*[F.floor(F.col(p) / CUBE_KM).alias("_own" + p) for p in PLACE]).distinct()
             .withColumns({p: (F.col("_own" + p) + 0.5) * CUBE_KM for p in PLACE}))
    own = ["_own" + p for p in PLACE]
    # Two stops of each larger cube, if it has two, serve as landmarks: the nearest stop is no farther than they are.
    mark = F.struct("stop.stop_id", *PLACE)
    marks = stops.groupBy(*keys).agg(F.min(mark).alias("_a"), F.max(mark).alias("_b"))
    to = lambda m: _chord([F.col(p) for p in PLACE], [F.col(f"{m}.{p}") for p in PLACE])
    bound = F.when(F.col("_a.stop_id") != F.col("_b.stop_id"), F.greatest(to("_a"), to("_b"))) if spare else F.least(to("_a"), to("_b"))
    seen = cubes.withColumn("_edge", F.explode(edges)).withColumns(
        {c: F.floor(F.col(p) / F.col("_edge.km")) for c, p in zip(CUBE, PLACE)}).withColumn("_level", F.col("_edge.level"))
    reach = (seen.join(marks, keys).groupBy(*own, *PLACE).agg(F.min(bound).alias("_bound")).where(F.col("_bound").isNotNull())
             .withColumn("_reach", F.col("_bound") + 2 * HALF_KM + ROUNDING_KM))
    fit = F.filter(edges, lambda e: e["km"] >= 2 * F.col("_reach"))[0]
    search = _spread(reach.withColumn("_fit", fit).withColumn("_level", F.col("_fit.level")), F.col("_reach"), F.col("_fit.km"))
    there = stops.select(*keys, "stop", F.struct(*PLACE).alias("_at"))
    found = (search.join(there, keys).withColumn("_km", to("_at")).where(F.col("_km") <= F.col("_reach")))
    by_distance = Window.partitionBy(*own).orderBy("_km").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    found = found.withColumn("_least", F.nth_value("_km", spare + 1).over(by_distance))
    found = found.where(F.col("_least").isNull() | (F.col("_km") <= F.col("_least") + 2 * HALF_KM + ROUNDING_KM))
    return found.groupBy(*[F.col(o).alias(c) for o, c in zip(own, CUBE)]).agg(F.collect_list("stop").alias("_near"))


def nearest_stop(points: DataFrame, stops: DataFrame, lat: str = "latitude", lon: str = "longitude",
                 max_km: float = None, out_id: str = "stop_id", out_km: str = "distance_km",
                 broadcast_rows: int = DEFAULT_BROADCAST_ROWS, exclude_id: str = None, near_only: bool = False,
                 places: DataFrame = None) -> DataFrame:
    """Add the nearest located stop (``out_id``) and its haversine distance in km (``out_km``).

    Points with a null coordinate get nulls. With ``max_km`` only stops within
    that distance count, and ``near_only`` drops the points that have none.
    ``exclude_id`` names a column whose stop is never a candidate (to find a
    stop's nearest other stop). Without ``max_km`` the points are read once more
    to see where they lie; ``places`` may name a cheaper table with the same
    coordinate columns that covers them.
    """
    located = located_stops(stops)
    has_point = F.col(lat).isNotNull() & F.col(lon).isNotNull()
    if max_km is None:
        edge = CUBE_KM
        held = _placed((points if places is None else places).where(has_point), lat, lon)
        index = saved(_open_index(held, located, 1 if exclude_id else 0), "nearest-stops")
        rows = index.agg(F.sum(F.size("_near"))).first()[0] or 0
    else:
        edge = max(4 * max_km, 1e-3)
        index = _limited_index(located, max_km, edge)
        rows = 8 * located.count()
    index = index.select(*[F.col(c).alias("_i" + c) for c in CUBE], "_near")
    # Points without coordinates match nothing: any key below 0 will do, and different ones spread them when they
    # are shuffled. Keys that are never null also keep Spark from computing them twice, once to filter nulls out.
    nowhere = F.lit(-1) if rows <= broadcast_rows else -1 - F.pmod(F.xxhash64(*points.columns), F.lit(1 << 20))
    keys = [F.coalesce(F.floor((c + SHIFT_KM) / edge), nowhere) for c in unit_xyz_km(lat, lon)]
    if rows <= broadcast_rows:
        index = F.broadcast(index)
    found = points.withColumns({**dict(zip(CUBE, keys)), "_rlat": F.radians(lat), "_rlon": F.radians(lon)}).withColumn("_clat", F.cos("_rlat"))
    found = found.join(index, reduce(lambda a, b: a & b, [F.col(c) == F.col("_i" + c) for c in CUBE]), "inner" if near_only else "left")
    listed = F.filter("_near", lambda s: s["stop_id"] != F.col(exclude_id)) if exclude_id else F.col("_near")
    best = F.array_min(F.transform(listed, lambda s: F.struct(
        haversine_km_prepared(F.col("_rlat"), F.col("_rlon"), F.col("_clat"), s["rlat"], s["rlon"], s["clat"]).alias("km"), s["stop_id"].alias("id"))))
    # Exploding the one result keeps filters on it from being planned as a second computation of all distances.
    found = found.select(*[F.col(f"`{c}`") for c in points.columns], F.explode(F.array(best)).alias("_best"))
    if max_km is not None:
        near = F.col("_best.km") <= max_km
        found = found.where(near) if near_only else found.withColumn("_best", F.when(near, F.col("_best")))
    return found.withColumns({out_id: F.col("_best.id"), out_km: F.col("_best.km")}).drop("_best")


def attach_stop_details(df: DataFrame, stops: DataFrame, key: str = "stop_id",
                        broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Left equi-join on ``stop_id`` adding name, lat_stop and lon_stop (broadcast when small)."""
    dim = stops.select(F.col("stop_id").alias("_sid"), "name", "lat_stop", "lon_stop")
    if dim.count() <= broadcast_rows:
        dim = F.broadcast(dim)
    return df.join(dim, F.col(key) == F.col("_sid"), "left").drop("_sid")


def argmin(df: DataFrame, keys, value: str, by: str, out: str = None) -> DataFrame:
    """Per ``keys``, the ``value`` with the least ``by``; null and NaN ``by`` are skipped.

    Ties go to the smallest ``value``. The reduction is a partial aggregate.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    clean = df.where(F.col(by).isNotNull() & ~F.isnan(F.col(by)))
    return clean.groupBy(*keys).agg(F.min(F.struct(F.col(by), F.col(value)))[value].alias(out or value))
