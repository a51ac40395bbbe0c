"""The interval join equals a plain range join, including dirty sessions."""

import random

from pyspark.sql import functions as F

from busclock.operators.intervals import join_sessions, session_blocks
from tests.helpers import multiset

HOUR = 3_600_000


def _data(seed):
    rnd = random.Random(seed)
    base = 1_772_400_000_000
    sessions = []
    for i in range(60):
        v = f"V{rnd.randrange(5)}"
        s = base + rnd.randrange(0, 48) * HOUR + rnd.randrange(HOUR)
        e = s + rnd.randrange(0, 6 * HOUR)
        kind = i % 10
        if kind == 0:
            s = None
        elif kind == 1:
            e, s = s, e                   # ends before it starts
        elif kind == 2:
            s = s // 1000                 # start in seconds
        elif kind == 3:
            s, e = -(1 << 62), (1 << 62) + i  # a span that no integer holds
        sessions.append((v, s, e, rnd.choice(["R1", "R2", None])))
    sessions += sessions[:5]              # repeated rows
    pings = []
    for j in range(800):
        v = rnd.choice(["V0", "V1", "V2", "V3", "V4", "0000", "V1 "])
        ts = base + rnd.randrange(0, 54 * HOUR)
        if j % 50 == 0:
            ts = None
        pings.append((v, ts, 20.0 + rnd.random(), 75.0 + rnd.random()))
    pings += pings[:20]                   # repeated rows
    return sessions, pings


def test_matches_plain_join(spark):
    sessions, pings = _data(11)
    d = spark.createDataFrame(sessions, "userid string, sessionstarttime long, sessionendtime long, routeid string")
    g = spark.createDataFrame(pings, "vehicle_no string, timestamp long, latitude double, longitude double")
    cols = ["sessionstarttime", "sessionendtime", "routeid", "longitude", "latitude", "timestamp", "vehicle_no"]
    cond = (F.col("userid") == F.col("vehicle_no")) & F.col("timestamp").between(F.col("sessionstarttime"),
                                                                               F.col("sessionendtime"))
    for how in ("inner", "left", "full"):
        got = multiset(join_sessions(d, g, how).select(*cols).collect())
        want = multiset(d.join(g, cond, how).select(*cols).collect())
        assert got == want, how


def test_work_grows_in_line_with_one_vehicles_history(spark):
    """A ping meets a bounded number of sessions, whether its vehicle has a week or two years of history."""
    def met(days):
        sessions = [("V", d * 24 * HOUR + h * HOUR, d * 24 * HOUR + (h + 5) * HOUR - 1, "R") for d in range(days) for h in (4, 9, 14)]
        sessions.append(("V", 0, days * 24 * HOUR, "left open"))
        d = spark.createDataFrame(sessions, "userid string, sessionstarttime long, sessionendtime long, routeid string")
        g = spark.range(0, days * 24, 1).select(F.lit("V").alias("vehicle_no"), (F.col("id") * HOUR).alias("timestamp"))
        blocks = session_blocks(d)
        levels = blocks.select("_level").distinct()
        keys = g.crossJoin(levels).withColumn("_block", F.expr("shiftright(timestamp, _level)"))
        assert blocks.count() <= 2 * len(sessions)
        assert join_sessions(d, g, "inner", ping_cols=["vehicle_no", "timestamp"]).count() == days * (15 + 24)
        return keys.join(blocks, ["_level", "_block"]).count() / (days * 24)

    assert met(730) < 1.2 * met(14) < 8
