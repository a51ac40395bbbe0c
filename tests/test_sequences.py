"""Stitched per-device sequences, polyline decoding, graph algorithms and route edges."""

import heapq
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from busclock.operators.edges import route_edges
from busclock.operators.graph import bounded_shortest_paths, connected_components
from busclock.operators.sequences import running_count, with_previous
from tests.helpers import multiset


def test_with_previous_and_running_count(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["d0", "d1", None]), 1_772_400_000_000 + rnd.randrange(0, 20 * 3_600_000)) for _ in range(500)]
    df = spark.createDataFrame(rows, "dev string, ts long").distinct()
    got = with_previous(df, ["dev"], ["ts"], ["ts"], "ts")
    want = df.withColumn("prev_ts", F.lag("ts").over(Window.partitionBy("dev").orderBy("ts")))
    assert multiset(got.select("dev", "ts", "prev_ts").collect()) == multiset(want.collect())
    flagged = df.withColumn("f", (F.col("ts") % 7) == 0)
    rc = running_count(flagged, ["dev"], ["ts"], "f", "ts", "n")
    w = Window.partitionBy("dev").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    plain = flagged.withColumn("n", F.sum(F.col("f").cast("bigint")).over(w))
    assert multiset(rc.select("dev", "ts", "f", "n").collect()) == multiset(plain.collect())


def _decode(poly):
    pts, i, lat, lon = [], 0, 0, 0
    while i < len(poly):
        vals = []
        for _ in range(2):
            shift = result = 0
            while True:
                b = ord(poly[i]) - 63
                i += 1
                result |= (b & 31) << shift
                shift += 5
                if b < 32:
                    break
            vals.append(~(result >> 1) if result & 1 else result >> 1)
        lat += vals[0]
        lon += vals[1]
        pts.append((lat / 1e5, lon / 1e5))
    return pts


def test_route_edges(spark):
    routes = spark.createDataFrame([("a", "A B C"), ("b", "A  B"), ("c", "A"), ("d", ""), ("e", None)],
                                   "route_id string, seq string")
    got = sorted(tuple(r) for r in route_edges(routes).collect())
    assert got == [("a", "A", "B", 1), ("a", "B", "C", 2), ("b", "", "B", 2), ("b", "A", "", 1)]


def test_components_and_paths(spark):
    edges = [("a", "b"), ("b", "c"), ("x", "y"), ("c", "a"), ("p", "q"), ("q", "r"), ("r", "s")]
    e = spark.createDataFrame(edges, "a string, b string")
    nodes = spark.createDataFrame([(n,) for n in "abcxypqrs"], "node string")
    got = {r["node"]: r["label"] for r in connected_components(nodes, e).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "x": "x", "y": "x", "p": "p", "q": "p", "r": "p", "s": "p"}
    w = [("o", "a", 10.0), ("a", "b", 10.0), ("o", "b", 25.0), ("b", "c", 11.0), ("o", "c", 40.0)]
    paths = {r["node"]: (r["minutes"], r["hops"]) for r in
             bounded_shortest_paths(spark.createDataFrame(w, "src string, dst string, w double"), "o", 30.0).collect()}
    dist, heap = {"o": (0.0, 0)}, [(0.0, 0, "o")]
    while heap:
        d, h, n = heapq.heappop(heap)
        for s, t, x in w:
            if s == n and d + x <= 30.0 and (t not in dist or (d + x, h + 1) < dist[t]):
                dist[t] = (d + x, h + 1)
                heapq.heappush(heap, (d + x, h + 1, t))
    assert paths == dist
