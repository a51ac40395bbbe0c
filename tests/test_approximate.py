"""Approximate and sampled reports stay within their stated error bounds."""

import collections
import math

from pyspark.sql import functions as F

from busclock.functions.timecols import DAY_MS, floor_div
from busclock.plans.reports import approx_distinct_vehicles_per_stop_day, approx_edge_travel_quantiles, \
    sample_per_group
from busclock.plans.sessions import SessionInputs, session_edge_times


def _rank_ok(values, q, got):
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(sorted(values)) if v == got]
    return any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_quantiles_and_distinct_counts(spark, sf_mid):
    f = SessionInputs(spark, sf_mid)
    times = session_edge_times(f.visits, f.edges).cache()
    values = collections.defaultdict(list)
    for r in times.where("minutes > 0").collect():
        values[(r["source"], r["destination"])].append(r["minutes"])
    for r in approx_edge_travel_quantiles(times).collect():
        v = values[(r["source"], r["destination"])]
        assert r["n"] == len(v) and _rank_ok(v, 0.5, r["p50"]) and _rank_ok(v, 0.9, r["p90"])
    visits = f.visits.cache()
    exact = {(r["stop_id"], r["day"]): r["n"] for r in visits.groupBy(
        "stop_id", F.date_from_unix_date(floor_div("arrived", DAY_MS).cast("int")).alias("day"))
        .agg(F.countDistinct("vehicle_no").alias("n")).collect()}
    got = {(r["stop_id"], r["day"]): r["vehicles"] for r in approx_distinct_vehicles_per_stop_day(visits).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert got[k] == n if n <= 10 else math.floor(0.95 * n) <= got[k] <= math.ceil(1.05 * n)


def test_sample_sizes_and_no_repeats(spark):
    rows = [("hot", i) for i in range(5000)] + [("small", i) for i in range(7)] + [("mid", i) for i in range(150)]
    df = spark.createDataFrame(rows, "g string, i long")
    s = sample_per_group(df, ["g"], 100, seed=3).collect()
    counts = collections.Counter(r["g"] for r in s)
    assert counts == {"hot": 100, "small": 7, "mid": 100}
    assert len({(r["g"], r["i"]) for r in s}) == len(s)
