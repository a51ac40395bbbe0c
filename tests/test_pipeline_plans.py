"""The chain searches for stops once and measures each distance once."""

from busclock import schemas
from busclock.plans.pipeline import Feeds, at_stop_visits, feeds_to_travel_times


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_visits_measure_each_candidate_once(spark, sf_small):
    f = Feeds(spark, sf_small)
    plan = _plan(at_stop_visits(f.dispatch, f.gps, f.stops))
    assert plan.count("ASIN(") == 1
    assert not any("ASIN(" in line for line in plan.splitlines() if "Filter" in line.split("(")[0] or "Join" in line)
    # Pings are not shuffled while sessions and stops are few.
    assert "SortMergeJoin" not in plan


def test_travel_times_read_written_visits(spark, sf_small):
    f = Feeds(spark, sf_small)
    travel = feeds_to_travel_times(f.dispatch, f.gps, f.stops, f.routes)
    assert travel.columns == schemas.names(schemas.TRAVEL_TIMES) and travel.count() > 0
    plan = _plan(travel)
    assert "ASIN(" not in plan and "gps_pings" not in plan
