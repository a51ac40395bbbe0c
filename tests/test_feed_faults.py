"""Inputs that once gave incomplete or stale results."""

import collections

from pyspark.sql import types as T

from busclock.functions.parsing import parse_digits, parse_json_number
from busclock.plans.incremental import travel_times_resumable
from busclock.plans.pipeline import Feeds
from busclock.plans.quality import gps_dedup
from busclock.sources.documents import convert_stops, read_keyed_json
from busclock.sources.feeds import ingest_gps, valid_pings
from busclock.sources.sinks import read_partitioned, write_partitioned
from busclock.sources.tables import over_all_cores
from tests.helpers import multiset, raw_frames


def test_ids_read_back_as_written_and_filters_skip_folders(spark, tmp_path):
    kind = "id string, day int, n int"
    rows = [("", 1, 1), (None, 1, 2), ("007", 2, 3), ("a/b=c %", 2, 4), ("id-", None, 5)]
    write_partitioned(spark.createDataFrame(rows, kind), f"{tmp_path}/t", ["day", "id"])
    table = read_partitioned(spark, f"{tmp_path}/t", spark.createDataFrame([], kind).schema, ["day", "id"])
    assert {tuple(r) for r in table.collect()} == set(rows)
    for condition, found in [("id = '007'", 1), ("day = 2", 2), ("id = ''", 1), ("id is null", 1)]:
        scan = table.where(condition)
        assert scan.count() == found
        plan = scan._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: []" not in plan and "PartitionFilters: [" in plan
        # Only the folders that can hold such rows are listed for the scan.
        files = scan._jdf.queryExecution().executedPlan().collectLeaves().head().selectedPartitions()
        assert files.totalNumberOfFiles() == found


def test_a_large_key_is_written_by_several_tasks(spark, tmp_path):
    rows = spark.range(1000).selectExpr("if(id % 10 < 8, 'large', concat('r', id % 10)) as route", "id")
    write_partitioned(rows, f"{tmp_path}/t", "route", rows_per_file=100)
    files = lambda route: len(list((tmp_path / "t" / f"by_route=id-{route}").glob("*.parquet")))
    assert files("large") > 3 and files("r8") == files("r9") == 1
    assert read_partitioned(spark, f"{tmp_path}/t", rows.schema, "route").count() == 1000


def test_large_keys_do_not_meet_in_one_task(spark, tmp_path):
    rows = spark.range(60_000).selectExpr("concat('r', id % 60) as route", "id")
    write_partitioned(rows, f"{tmp_path}/t", "route", rows_per_file=1000)
    # A file's name begins with the number of the task that wrote it.
    tasks = collections.Counter(f.name.split("-")[1] for f in (tmp_path / "t").glob("*/*.parquet"))
    assert sum(tasks.values()) == 60 and max(tasks.values()) <= 2
    assert read_partitioned(spark, f"{tmp_path}/t", rows.schema, "route").distinct().count() == 60_000


def test_parts_dealt_to_the_cores_do_not_grow_with_the_table(spark):
    parts = lambda splits: over_all_cores(spark.range(0, 700, 1, splits)).rdd.getNumPartitions()
    cores = spark.sparkContext.defaultParallelism
    assert parts(1) >= cores and parts(cores - 1) >= 6 * parts(1) and parts(cores) == cores


def test_last_record_of_a_repeated_key_wins(spark, tmp_path):
    (tmp_path / "routes.json").write_text('{"r1": {"name": "old"}, "r2": {"name": "x"}, "r1": {"name": "new"}}')
    got = read_keyed_json(spark, str(tmp_path / "routes.json"), T.StructType([T.StructField("name", T.StringType())]))
    assert {tuple(r) for r in got.collect()} == {("r1", "new"), ("r2", "x")}


def test_numbers_are_parsed_whole(spark):
    df = spark.createDataFrame([("12\n", "+12.5"), ("12", "12.5\n")], "digits string, decimal string")
    got = df.select(parse_digits("digits"), parse_json_number("decimal")).collect()
    assert [tuple(r) for r in got] == [(None, 12.5), (12, None)]


def test_only_json_numbers_may_have_an_exponent(spark):
    body = '{"BUS": {"n": {"lat": 1e1, "lon": 2E-7}, "s": {"lat": "1e1", "lon": "2E-7"}}}'
    _, _, stops, _ = raw_frames(spark, [], [], [body], [])
    assert {(r.stop_id, r.lat_stop, r.lon_stop) for r in convert_stops(stops).collect()} == {("n", 10.0, 2e-7), ("s", None, None)}


def test_a_build_without_visits_is_empty(spark, tmp_path):
    for name, df in zip(("dispatch_sessions", "gps_pings", "stop_feeds", "route_feeds"), raw_frames(spark, [], [], [], [])):
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert travel_times_resumable(spark, Feeds(spark, str(tmp_path)), str(tmp_path / "out")).count() == 0


def test_copies_of_pings_are_sought_in_tasks_of_bounded_size(spark, sf_small):
    raw = Feeds(spark, sf_small).raw("gps_pings")
    got = gps_dedup(raw, rows_per_task=100)
    assert got.rdd.getNumPartitions() >= raw.count() // 100
    assert multiset(got.collect()) == multiset(gps_dedup(raw).collect())


def test_each_coordinate_is_parsed_once(spark, sf_small):
    plan = valid_pings(ingest_gps(Feeds(spark, sf_small).raw("gps_pings")))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE(latitude") == plan.count("RLIKE(longitude") == 1
