"""Trips, rides and the GTFS export on small made-up visits."""

import datetime

from busclock import schemas
from busclock.plans import trips
from busclock.plans.undispatched import undispatched_device_routes
from busclock.sources.feeds import ingest_dispatch, ingest_gps
from busclock.sources.documents import convert_stops
from tests.helpers import raw_frames

DAY = 86_400_000
MINUTE = 60_000
VISITS = "vehicle_no string, routeid string, sessionstarttime long, sessionendtime long, stop_id string, arrived long, departed long"


def _visits(spark, stops, start=0, session=0, route="R"):
    """One visit a minute, 20 seconds long."""
    return spark.createDataFrame([("V", route, session, session + DAY, s, start + i * MINUTE, start + i * MINUTE + 20_000) for i, s in enumerate(stops)], VISITS)


def _routes(spark):
    return spark.createDataFrame([("R", "A B C D", "Ring"), ("X", None, None)], "route_id string, seq string, name string")


def test_trips_share_their_terminals(spark):
    v = trips.trip_visits(_visits(spark, "BACBDDACDCX"), _routes(spark)).collect()
    got = {}
    for r in sorted(v, key=lambda r: (r.trip_no, r.visit_no)):
        got[r.trip_no] = got.get(r.trip_no, "") + r.stop_id
    # D to D and D to A have no stop between, and the last visits reach no terminal.
    assert got == {1: "ACBD", 2: "ACD"}


def test_rides_start_and_end_at_the_nearest_visits(spark):
    v = trips.trip_visits(_visits(spark, "ABCBCD"), _routes(spark))
    got = {(r.source, r.destination): (r.rides, round(r.median_minutes * 3)) for r in trips.ride_time_matrix(v).collect()}
    seen = lambda n: 3 * n - 1  # n minutes less the 20 seconds at the source, in thirds
    assert got == {("A", "B"): (1, seen(1)), ("A", "C"): (1, seen(2)), ("A", "D"): (1, seen(5)), ("B", "C"): (2, seen(1)), ("C", "B"): (1, seen(1)),
                   ("B", "D"): (1, seen(2)), ("C", "D"): (1, seen(1))}


def test_gtfs_ids_agree_and_clocks_pass_midnight(spark):
    times = trips.stop_times(trips.trip_visits(_visits(spark, "ABDCA", start=DAY - MINUTE - 500), _routes(spark)))
    rows = sorted(times.collect(), key=lambda r: (r.trip_no, r.stop_sequence))
    assert {r.service_date for r in rows[:3]} == {datetime.date(1970, 1, 1)}
    # The first visit counts when it ends, the last when it begins.
    assert [(r.arrival_time, r.departure_time) for r in rows[:3]] == [
        ("23:59:19", "23:59:19"), ("23:59:59", "24:00:19"), ("24:00:59", "24:00:59")]
    stops = spark.createDataFrame([(s, None, 1.0, 2.0) for s in "ABCDE"], schemas.STOPS)
    feed = {name: t.collect() for name, t in trips.gtfs_tables(times, stops, _routes(spark)).items()}
    ids = lambda table, column: {r[column] for r in feed[table]}
    assert set(feed) == {"agency", "stops", "routes", "trips", "calendar_dates", "stop_times"}
    assert ids("stop_times", "trip_id") == ids("trips", "trip_id") and len(feed["trips"]) == 2
    assert ids("stop_times", "stop_id") == ids("stops", "stop_id") == set("ABCD")
    assert ids("trips", "route_id") == ids("routes", "route_id") and ids("routes", "agency_id") == ids("agency", "agency_id")
    assert ids("trips", "service_id") == ids("calendar_dates", "service_id") and len(feed["calendar_dates"]) == len(ids("trips", "service_id"))


def test_tied_routes_are_all_listed(spark):
    stops = {"BUS": {s: {"lat": 10.0 + i / 10, "lon": 20.0} for i, s in enumerate("ABC")}}
    pings = [("0000", i * MINUTE, 10.0 + "ABC".index(s) / 10, 20.0) for i, s in enumerate("AABABC")] + [("V", 0, 10.0, 20.0), ("V", MINUTE, 10.1, 20.0)]
    dispatch, gps, feeds, _ = raw_frames(spark, pings, [("V", 0, DAY, "r1")], [stops], [])
    edges = spark.createDataFrame([("r2", "A", "B", 1), ("r1", "A", "B", 1), ("r1", "A", "B", 5), ("r3", "B", "A", 1), ("R", "A", "B", 1)], schemas.ROUTE_EDGES)
    got = undispatched_device_routes(ingest_dispatch(dispatch), ingest_gps(gps), convert_stops(feeds), edges).collect()
    assert [(r.vehicle_no, r.day, r.hops, r.matched_hops, r.route_ids) for r in got] == [("0000", datetime.date(1970, 1, 1), 4, 2, ["R", "r1", "r2"])]
