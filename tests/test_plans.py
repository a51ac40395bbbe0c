"""The flagship plan stays on the JVM and never pairs all rows."""

from busclock.plans.pipeline import Feeds, pipeline


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan(spark, sf_small):
    f = Feeds(spark, sf_small)
    plan = _plan(pipeline(f.raw("dispatch_sessions"), f.raw("gps_pings"), f.raw("stop_feeds"), f.raw("route_feeds")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
    assert "BroadcastHashJoin" in plan


def test_scan_prunes_columns(spark, sf_small):
    f = Feeds(spark, sf_small)
    plan = f.gps.select("vehicle_no", "timestamp")._jdf.queryExecution().executedPlan().toString()
    assert "latitude" not in plan.split("ReadSchema:")[-1].split("\n")[0]
