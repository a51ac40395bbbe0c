"""The grid nearest-stop join equals a brute-force search, also near the poles and the antimeridian."""

import math
import random

from pyspark.sql import functions as F

from busclock.operators.nearest import argmin, nearest_stop


def _hav(lat1, lon1, lat2, lon2):
    r = math.radians
    a = math.sin((r(lat2) - r(lat1)) / 2) ** 2 + math.cos(r(lat1)) * math.cos(r(lat2)) * math.sin((r(lon2) - r(lon1)) / 2) ** 2
    return 6371.0 * 2 * math.asin(min(1.0, math.sqrt(a)))


def _brute(points, stops, exclude=None):
    out = []
    for pid, la, lo in points:
        cands = [(_hav(la, lo, sl, so), sid) for sid, sl, so in stops if sid != (pid if exclude else None)]
        out.append((pid, min(cands)[1] if cands else None))
    return out


def _random_world(seed, n_stops=300, n_points=400):
    rnd = random.Random(seed)
    stops, points = [], []
    centres = [(89.5, 10.0), (-89.7, -170.0), (0.0, 179.9), (0.0, -179.9), (45.0, 7.0)]
    for i in range(n_stops):
        if i % 3 == 0:
            la, lo = rnd.uniform(-90, 90), rnd.uniform(-180, 180)
        else:
            c = centres[i % len(centres)]
            la = max(-90.0, min(90.0, c[0] + rnd.gauss(0, 0.3)))
            lo = ((c[1] + rnd.gauss(0, 0.5) + 180) % 360) - 180
        stops.append((f"S{i:04d}", round(la, 6), round(lo, 6)))
    for j in range(n_points):
        if j % 4 == 0:
            la, lo = rnd.uniform(-90, 90), rnd.uniform(-180, 180)
        else:
            s = stops[rnd.randrange(n_stops)]
            la = max(-90.0, min(90.0, s[1] + rnd.gauss(0, 0.02)))
            lo = ((s[2] + rnd.gauss(0, 0.05) + 180) % 360) - 180
        points.append((j, round(la, 6), round(lo, 6)))
    return stops, points


def test_grid_equals_brute_force(spark):
    for seed in (1, 2):
        stops, points = _random_world(seed)
        s = spark.createDataFrame(stops, "stop_id string, lat_stop double, lon_stop double")
        p = spark.createDataFrame(points, "pid long, latitude double, longitude double")
        got = {r["pid"]: r["stop_id"] for r in nearest_stop(p, s).collect()}
        assert got == dict(_brute(points, stops))


def test_radius_only_keeps_exact_matches(spark):
    stops, points = _random_world(3)
    s = spark.createDataFrame(stops, "stop_id string, lat_stop double, lon_stop double")
    p = spark.createDataFrame(points, "pid long, latitude double, longitude double")
    full = {r["pid"]: (r["stop_id"], r["distance_km"]) for r in nearest_stop(p, s).collect()}
    near = {r["pid"]: r["stop_id"] for r in nearest_stop(p, s, max_km=1.0).collect()}
    for pid, (sid, km) in full.items():
        assert near[pid] == (sid if km <= 1.0 else None)


def test_ties_nulls_and_exclusion(spark):
    s = spark.createDataFrame([("B", 10.0, 10.0), ("A", 10.0, 10.0), ("C", 10.001, 10.0), ("N", None, 1.0)],
                              "stop_id string, lat_stop double, lon_stop double")
    p = spark.createDataFrame([(1, 10.0, 10.0), (2, None, 10.0)], "pid long, latitude double, longitude double")
    got = {r["pid"]: r["stop_id"] for r in nearest_stop(p, s).collect()}
    assert got == {1: "A", 2: None}
    own = s.where(F.col("lat_stop").isNotNull()).withColumnRenamed("stop_id", "me")
    other = {r["me"]: r["o"] for r in nearest_stop(own, s, lat="lat_stop", lon="lon_stop", out_id="o",
                                                   exclude_id="me").collect()}
    assert other == {"A": "B", "B": "A", "C": "A"}


def test_empty_stop_table(spark):
    s = spark.createDataFrame([], "stop_id string, lat_stop double, lon_stop double")
    p = spark.createDataFrame([(1, 10.0, 10.0)], "pid long, latitude double, longitude double")
    assert [r["stop_id"] for r in nearest_stop(p, s).collect()] == [None]


def test_argmin_skips_missing(spark):
    df = spark.createDataFrame([("k", "a", 2.0), ("k", "b", 1.0), ("k", "c", None), ("k", "d", float("nan"))],
                               "k string, v string, d double")
    assert argmin(df, "k", "v", "d").collect()[0]["v"] == "b"
