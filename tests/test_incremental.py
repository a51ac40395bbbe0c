"""A day-by-day build stopped part way and resumed equals an uninterrupted build."""

from pyspark.sql import functions as F

from busclock.plans.incremental import daily_travel_times, travel_times_resumable, write_day, write_days
from busclock.plans.pipeline import Feeds, pipeline
from busclock.sources.tables import job_folder
from tests.helpers import multiset


def test_resume_after_stop(spark, sf_small):
    f = Feeds(spark, sf_small)
    out = job_folder(spark, "tests", fresh=True)
    partial = travel_times_resumable(spark, f, out, max_days=1)
    full = travel_times_resumable(spark, f, out)
    again = travel_times_resumable(spark, f, out)
    want = multiset(pipeline(f.raw("dispatch_sessions"), f.raw("gps_pings"), f.raw("stop_feeds"),
                             f.raw("route_feeds")).collect())
    assert partial.count() < sum(want.values())
    assert multiset(full.collect()) == want == multiset(again.collect())


def test_daily_replaces_one_day(spark, sf_small):
    f = Feeds(spark, sf_small)
    table = job_folder(spark, "tests", fresh=True) + "/tt"
    travel = pipeline(f.raw("dispatch_sessions"), f.raw("gps_pings"), f.raw("stop_feeds"), f.raw("route_feeds"))
    days = sorted({(r[4], r[5], r[6]) for r in travel.collect()})
    y, m, d = days[-1]
    day = f"{y:04d}-{m:02d}-{d:02d}"
    first = multiset(daily_travel_times(spark, f, day, table).collect())
    second = multiset(daily_travel_times(spark, f, day, table).collect())
    want = multiset(r for r in travel.collect() if (r[4], r[5], r[6]) == (y, m, d))
    assert first == second == want


def test_several_tasks_write_a_large_day(spark):
    path, size = job_folder(spark, "tests", fresh=True) + "/days", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "64k")
    try:
        write_days(spark.range(0, 100_000, 1, 8).select(
            "id", F.rand(1).alias("x"), F.lit(2026).alias("metric_year"), F.lit(3).alias("metric_month"), F.lit(2).alias("metric_day")), path)
    finally:
        spark.conf.set(size, before)
    written = spark.read.parquet(path)
    assert written.count() == 100_000 and len(written.inputFiles()) > 1


def test_a_day_is_written_by_the_tasks_that_pair_it(spark, tmp_path):
    """Unsorted and where they are, the rows of one day need no task that holds them all."""
    rows = spark.range(0, 1000, 1, 4).select("id", F.lit(2026).alias("metric_year"), F.lit(3).alias("metric_month"), F.lit(2).alias("metric_day"))
    for kept in (rows, rows.where("id >= 500")):
        write_day(kept, str(tmp_path / "days"), 2026, 3, 2)
    written = spark.read.parquet(str(tmp_path / "days"))
    assert written.count() == 500 and written.select("metric_year", "metric_month", "metric_day").distinct().first() == (2026, 3, 2)
    assert len(written.inputFiles()) > 1
