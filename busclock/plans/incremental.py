"""Travel times built and rebuilt one UTC day at a time.

A pair of visits never crosses an hour, so the travel times of a day depend
only on the visits of that day. The resumable build first writes all stop
visits partitioned by day, then pairs one day at a time, each day replacing
only its own partition of the travel-time table before it is recorded as
done. After a stop, done days are
skipped and an unfinished day is simply rewritten, so no row is lost or
doubled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busclock import schemas
from busclock.functions.timecols import DAY_MS, floor_div
from busclock.plans.pipeline import Feeds, at_stop_visits, travel_times
from busclock.sources.feeds import clean_sessions
from busclock.sources.sinks import read_parquet
from busclock.sources.tables import RAW_SCHEMAS, job_folder, read_if_exists, read_raw, saved

DAY_KEYS = ["metric_year", "metric_month", "metric_day"]
DAY_SCHEMA = schemas.struct(("metric_year", schemas.I), ("metric_month", schemas.I), ("metric_day", schemas.I))


def write_days(df: DataFrame, path: str) -> None:
    """Write rows partitioned by UTC day, replacing only the days present in ``df``. Several tasks write a large day."""
    (df.hint("rebalance", *DAY_KEYS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*DAY_KEYS).parquet(path))


def write_day(df: DataFrame, path: str, year: int, month: int, day: int) -> None:
    """Write rows of one UTC day, replacing that day. Every task writes the rows it has, unsorted, so it holds few of them."""
    df.drop(*DAY_KEYS).write.mode("overwrite").parquet(f"{path}/metric_year={year}/metric_month={month}/metric_day={day}")


def travel_times_resumable(spark: SparkSession, f: Feeds, out: str, max_days: int = None) -> DataFrame:
    """Build the day-partitioned travel-time table below ``out``; resumes where a stopped run left off.

    ``max_days`` stops after that many days of work (to pause a long build).
    """
    visits_path, travel_path, done_path = f"{out}/visits", f"{out}/travel_times", f"{out}/_done"
    stage = read_if_exists(spark, f"{done_path}/visits", schemas.struct(("stage", schemas.S)))
    if stage is None or stage.limit(1).count() == 0:
        write_days(at_stop_visits(f.dispatch, f.gps, f.stops), visits_path)
        spark.createDataFrame([("visits",)], "stage string").write.mode("overwrite").parquet(f"{done_path}/visits")
    visits = read_parquet(spark, visits_path, schemas.STOP_VISITS)
    days = visits.select(*DAY_KEYS).distinct()
    done = read_if_exists(spark, f"{done_path}/days", DAY_SCHEMA)
    if done is not None:
        days = days.join(done, DAY_KEYS, "left_anti")
    todo = [tuple(r) for r in days.orderBy(*DAY_KEYS).collect()]
    edges = f.edges
    for i, (y, m, d) in enumerate(todo):
        if max_days is not None and i >= max_days:
            break
        day_visits = visits.where((F.col("metric_year") == y) & (F.col("metric_month") == m) & (F.col("metric_day") == d))
        write_day(travel_times(edges, day_visits), travel_path, y, m, d)
        spark.createDataFrame([(y, m, d)], DAY_SCHEMA).write.mode("append").parquet(f"{done_path}/days")
    # Without any visit no day is written.
    written = read_if_exists(spark, travel_path, schemas.TRAVEL_TIMES)
    return (spark.createDataFrame([], schemas.TRAVEL_TIMES) if written is None else written).select(*schemas.names(schemas.TRAVEL_TIMES))


def daily_travel_times(spark: SparkSession, f: Feeds, day: str, table: str) -> DataFrame:
    """Recompute the travel times of UTC ``day`` (YYYY-MM-DD) and replace only its partition of ``table``."""
    d0 = spark.range(1).select(F.unix_date(F.to_date(F.lit(day))).alias("d")).collect()[0]["d"] * DAY_MS
    gps = f.gps.where((F.col("timestamp") >= d0) & (F.col("timestamp") < d0 + DAY_MS))
    rows = travel_times(f.edges, saved(at_stop_visits(f.dispatch, gps, f.stops), "visits"))
    y, m, dd = (int(x) for x in day.split("-"))
    # Written by its path, the day is replaced even when no row is left for it.
    write_day(rows, table, y, m, dd)
    return read_parquet(spark, table, schemas.TRAVEL_TIMES).where(
        (F.col("metric_year") == y) & (F.col("metric_month") == m) & (F.col("metric_day") == dd))


def busiest_dispatch_day(dispatch: DataFrame) -> str:
    """The UTC day on which the most usable sessions start (ties to the earliest), as YYYY-MM-DD."""
    s = clean_sessions(dispatch)
    row = (s.groupBy(floor_div("sessionstarttime", DAY_MS).alias("d")).count()
           .orderBy(F.col("count").desc(), F.col("d")).limit(1)
           .select(F.date_format(F.date_from_unix_date(F.col("d").cast("int")), "yyyy-MM-dd").alias("day")).collect())
    return row[0]["day"] if row else "1970-01-01"


def input_version(spark: SparkSession, data_dir: str) -> str:
    """A name for the state of the four raw tables: it changes when any of their files does."""
    files = None
    for name in RAW_SCHEMAS:
        found = read_raw(spark, data_dir, name).select("_metadata.file_path", "_metadata.file_modification_time", "_metadata.file_size").distinct()
        files = found if files is None else files.union(found)
    return files.agg(F.lower(F.hex(F.bit_xor(F.xxhash64(*files.columns))))).first()[0] or "empty"


def travel_times_resumable_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All travel times, built day by day; the same input goes on where a stopped run left off."""
    return travel_times_resumable(spark, Feeds(spark, data_dir), f"{job_folder(spark, 'travel_times_resumable')}/{input_version(spark, data_dir)}")


def daily_travel_times_job(spark: SparkSession, data_dir: str, day: str = None) -> DataFrame:
    """Travel times of ``day`` (by default the busiest dispatch day), replacing that day's partition."""
    f = Feeds(spark, data_dir)
    day = day or busiest_dispatch_day(f.dispatch)
    return daily_travel_times(spark, f, day, job_folder(spark, "daily_travel_times") + "/travel_times")
