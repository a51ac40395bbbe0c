"""Matching pings to the stops of their own route."""

import random

from pyspark.sql import functions as F

from busclock.operators.nearest import CUBE, CUBE_KM
from busclock.functions.geo import haversine_km, unit_xyz_km
from busclock.plans.matching import nearby_candidates, route_candidates


def test_cubes_list_every_stop_that_can_be_nearest_and_few_others(spark):
    rnd = random.Random(5)
    stops = spark.createDataFrame([(f"s{i:02d}", 41.0 + rnd.random() / 20, 29.0 + rnd.random() / 20) for i in range(40)], "stop_id string, lat_stop double, lon_stop double")
    routes = spark.createDataFrame([("a", " ".join(f"s{i:02d}" for i in range(0, 30))), ("b", " ".join(f"s{i:02d}" for i in range(20, 40)))], "route_id string, seq string")
    places = [(i, "ab"[i % 2], 41.0 + rnd.random() / 20, 29.0 + rnd.random() / 20) for i in range(300)] + [(300, "a", 10.0, -60.0), (301, "b", 0.0, 0.0)]
    points = spark.createDataFrame(places, "id int, routeid string, latitude double, longitude double").withColumns(
        {c: F.floor(x / CUBE_KM) for c, x in zip(CUBE, unit_xyz_km("latitude", "longitude"))})
    listed = nearby_candidates(points.select("routeid", *CUBE).distinct(), route_candidates(routes, stops))
    found = points.join(listed, [points[c] == listed["_i" + c] for c in CUBE] + [points["routeid"] == listed["_ir"]]).select("id", F.col("_near.stop_id").alias("near"))
    near = {r["id"]: r["near"] for r in found.collect()}
    tokens = routes.select("route_id", F.explode(F.split("seq", " ")).alias("stop_id")).join(stops, "stop_id")
    best = points.join(tokens, F.col("routeid") == F.col("route_id")).groupBy("id").agg(
        F.min(F.struct(haversine_km("latitude", "longitude", "lat_stop", "lon_stop"), "stop_id"))["stop_id"].alias("stop_id")).collect()
    assert len(best) == 302 and all(r["stop_id"] in near[r["id"]] for r in best)
    assert sum(map(len, near.values())) < 5 * len(near)
