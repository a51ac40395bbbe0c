"""A hand-built city with known answers for the boundary cases of the travel-time chain.

All rows are made up for the test. Times are minutes after 2024-01-01 10:00
UTC; every longitude is 77.4.
"""

import pytest

from busclock.operators.intervals import join_sessions
from busclock.plans.pipeline import matched_pings, pipeline, stop_visits
from busclock.operators.edges import route_edges
from busclock.sources.documents import convert_routes, convert_stops
from busclock.sources.feeds import ingest_dispatch, ingest_gps
from tests.helpers import multiset, raw_frames

T0 = 1704103200000
LON = 77.4


def _m(minute):
    return T0 + minute * 60000


STOPS = [{"BUS": {"A": {"lat": 23.2, "lon": LON, "name": "A"}, "B": {"lat": 23.21, "lon": LON, "name": "B"},
                  "X": {"lat": 23.2101, "lon": LON, "name": "X"}, "C": {"lat": 23.22, "lon": LON, "name": "C"},
                  "D": {"lat": 23.23, "lon": LON, "name": "D"}, "E": {"lat": 23.23, "lon": LON, "name": "E"}},
          "METRO": {"M": {"lat": 23.2, "lon": LON, "name": "M"}}}]
ROUTES = [{"R1": {"name": "North line", "seq": ["A", "B", "C", "D"], "sf": [1, 2], "o": ["x"],
                  "polyIndicesForStops": [0, 4, 9, 15]},
           "R2": {"name": "Shuttle", "seq": ["A", "B", "A", "B"]},
           "R3": {"name": "Depot", "seq": ["A"]}}]
SESSIONS = [("V1", _m(0), _m(70), "R1"), ("V2", _m(0), _m(30), "R2"), ("V3", _m(0), _m(30), "R1")]
PINGS = [("V1", _m(0), 23.2, LON), ("V1", _m(1), 23.20026, LON), ("V1", _m(2), 23.200267, LON),
         ("V1", _m(10), 23.21, LON), ("V1", _m(11), 23.21009, LON), ("V1", _m(58), 23.22, LON),
         ("V1", _m(70), 23.23, LON), ("V1", _m(71), 23.23, LON), ("V2", _m(5), 23.21, LON),
         ("V2", _m(20), 23.2, LON), ("V9", _m(5), 23.2, LON)]


@pytest.fixture(scope="module")
def feeds(spark):
    return raw_frames(spark, PINGS, SESSIONS, STOPS, ROUTES)


def test_interval_join_counts(feeds):
    dispatch, gps, _, _ = feeds
    assert join_sessions(ingest_dispatch(dispatch), ingest_gps(gps), "left").count() == 10
    assert join_sessions(ingest_dispatch(dispatch), ingest_gps(gps), "full").count() == 12


def test_edges_and_visits(feeds):
    dispatch, gps, stops, routes = feeds
    assert route_edges(convert_routes(routes)).count() == 6
    m = matched_pings(ingest_dispatch(dispatch), ingest_gps(gps), convert_stops(stops))
    got = {(r["timestamp"], r["stop_id"], r["distance"]) for r in m.collect() if r["timestamp"] is not None}
    assert (_m(2), "A", 0.030) in got          # 29.7 m rounds to 0.030 and is not a visit
    assert (_m(11), "X", 0.001) in got         # the off-route stop hides B
    assert (_m(70), "D", 0.0) in got           # D and E tie; the smaller id wins
    assert stop_visits(m).count() == 8


def test_travel_times(feeds):
    dispatch, gps, stops, routes = feeds
    rows = pipeline(dispatch, gps, stops, routes).collect()
    got = multiset((r["vehicle_no"], r["route_id"], r["source"], r["destination"], r["time_taken"]) for r in rows)
    want = multiset([("V1", "R1", "A", "B", 10.0), ("V1", "R1", "A", "B", 9.0), ("V1", "R1", "B", "C", 48.0),
                     ("V2", "R2", "A", "B", -15.0), ("V2", "R2", "A", "B", -15.0), ("V2", "R2", "B", "A", 15.0)])
    assert got == want
    assert {(r["metric_year"], r["metric_month"], r["metric_day"], r["metric_hour"]) for r in rows} == {(2024, 1, 1, 10)}


def test_time_zone_does_not_matter(spark, feeds):
    dispatch, gps, stops, routes = feeds
    before = multiset(pipeline(dispatch, gps, stops, routes).collect())
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        after = multiset(pipeline(dispatch, gps, stops, routes).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
