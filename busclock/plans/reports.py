"""Summary reports: hourly edge statistics, top-k lists, approximate quantiles and counts, samples.

Approximate reports use mergeable sketches (``percentile_approx``, HLL
sketches), so each group's state stays small however many rows it holds.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from busclock.functions.timecols import DAY_MS, HOUR_MS, floor_div, millis_of, utc_date, utc_hour
from busclock.plans.pipeline import Feeds, pipeline
from busclock.plans.sessions import SessionInputs, session_edge_times
from busclock.sources.feeds import ingest_gps, valid_pings

HOUR_KEYS = ["metric_year", "metric_month", "metric_day", "metric_hour"]
QUANTILE_ACCURACY = 10_000


def edge_hourly_summary(travel: DataFrame) -> DataFrame:
    """Per route edge and calendar hour: count, min, mean, max of positive times, and vehicles."""
    t = travel.where(F.col("time_taken") > 0)
    return t.groupBy("route_id", "source", "destination", *HOUR_KEYS).agg(
        F.count(F.lit(1)).alias("pairs"), F.min("time_taken").alias("min_minutes"),
        F.avg("time_taken").alias("avg_minutes"), F.max("time_taken").alias("max_minutes"),
        F.countDistinct("vehicle_no").alias("vehicles"))


def top_k(df: DataFrame, order, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with a gapless rank 1..k.

    The sort-and-limit runs as a per-partition top-k and one small merge; the
    rank window then sees only those ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def busiest_stops_top_k(visits: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` stops with the most distinct (vehicle, UTC day of arrival) visits."""
    vd = visits.select("stop_id", "vehicle_no", floor_div("arrived", DAY_MS).alias("_d")).distinct()
    scores = vd.groupBy("stop_id").agg(F.count(F.lit(1)).alias("vehicle_days"))
    return top_k(scores, [F.col("vehicle_days").desc(), F.col("stop_id").asc()], k).select(
        "rank", "stop_id", "vehicle_days")


def edge_measurements(edge_times: DataFrame) -> DataFrame:
    """Positive session edge minutes."""
    return edge_times.where(F.col("minutes") > 0)


def slowest_edges_top_k(edge_times: DataFrame, k: int = 20, min_measurements: int = 5) -> DataFrame:
    """The ``k`` directed stop pairs with the highest exact median positive minutes."""
    g = edge_measurements(edge_times).groupBy("source", "destination").agg(
        F.count(F.lit(1)).alias("measurements"), F.percentile("minutes", 0.5).alias("median_minutes"))
    g = g.where(F.col("measurements") >= min_measurements)
    return top_k(g, [F.col("median_minutes").desc(), F.col("source").asc(), F.col("destination").asc()], k) \
        .select("rank", "source", "destination", "measurements", "median_minutes")


def approx_edge_travel_quantiles(edge_times: DataFrame) -> DataFrame:
    """Exact count and approximate 0.5 and 0.9 quantiles of positive minutes per stop pair."""
    g = edge_measurements(edge_times).groupBy("source", "destination").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("minutes", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"))
    return g.select("source", "destination", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_distinct_vehicles_per_stop_day(visits: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct vehicles per stop and UTC day of arrival, from HLL sketches.

    Sketches hold exact coupon lists for small counts and about 0.8 % error
    (lg_k = 14) for large ones; they merge across partitions without a
    shuffle of the distinct values.
    """
    return (visits.groupBy("stop_id", utc_date("arrived").alias("day"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("vehicle_no", lg_k)).alias("vehicles")))


def feed_delays(raw_gps: DataFrame) -> DataFrame:
    """Per raw ping with a parsable timestamp: UTC hour of arrival and delay in seconds."""
    g = ingest_gps(raw_gps).where(F.col("timestamp").isNotNull())
    return g.select(F.col("received_at"),
                    ((F.unix_micros("received_at") - F.col("timestamp") * 1000) / 1e6).alias("delay"))


def approx_feed_delay_percentiles(raw_gps: DataFrame) -> DataFrame:
    """Exact count and approximate median, 95th and 99th percentile of delay per arrival hour."""
    d = feed_delays(raw_gps)
    hour = F.timestamp_millis(floor_div(millis_of("received_at"), HOUR_MS) * HOUR_MS)
    g = d.groupBy(hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("delay", [0.5, 0.95, 0.99], QUANTILE_ACCURACY).alias("_q"))
    return g.select("hour_start", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                    F.col("_q")[2].alias("p99"))


def sample_per_group(df: DataFrame, keys, k: int, seed: int = 7, salts: int = 32) -> DataFrame:
    """A uniform random sample of ``min(k, n)`` rows from every group, without one task per group.

    Each row draws a random rank; the sample is the ``k`` smallest ranks of its
    group. They are found in two steps: the ``k`` smallest within random
    sub-groups (so a huge group is split over ``salts`` tasks), then the ``k``
    smallest of those. Every row is equally likely and never taken twice.
    """
    keys = list(keys)
    r = df.withColumns({"_u": F.rand(seed), "_salt": F.floor(F.rand(seed + 1) * salts)})
    w1 = Window.partitionBy(*keys, "_salt").orderBy("_u")
    first = r.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r")
    w2 = Window.partitionBy(*keys).orderBy("_u")
    return first.withColumn("_r", F.row_number().over(w2)).where(F.col("_r") <= k).drop("_r", "_u", "_salt")


def ping_sample_per_vehicle_day(gps: DataFrame, k: int = 100, seed: int = 7) -> DataFrame:
    """Up to ``k`` random valid pings per vehicle number and UTC day of device time."""
    p = valid_pings(gps).withColumn("_day", floor_div("timestamp", DAY_MS))
    return sample_per_group(p, ["vehicle_no", "_day"], k, seed).drop("_day")


def travel_time_anomalies(edge_times: DataFrame, min_rows: int = 10, factor: float = 5.0,
                          floor_minutes: float = 0.5) -> DataFrame:
    """Traversals slower than median + factor * max(MAD, floor) of their stop pair."""
    pair = ["source", "destination"]
    med = edge_times.groupBy(*pair).agg(F.count(F.lit(1)).alias("_n"), F.percentile("minutes", 0.5).alias("median_minutes"))
    med = med.where(F.col("_n") >= min_rows).drop("_n")
    t = edge_times.join(med, pair)
    mad = (t.groupBy(*pair).agg(F.percentile(F.abs(F.col("minutes") - F.col("median_minutes")), 0.5)
                                .alias("mad_minutes")))
    t = t.join(mad, pair)
    bound = F.col("median_minutes") + factor * F.greatest(F.col("mad_minutes"), F.lit(floor_minutes))
    return t.where(F.col("minutes") > bound).select(
        "vehicle_no", "routeid", "sessionstarttime", "sessionendtime", "source", "destination", "departed",
        "arrived", "minutes", "median_minutes", "mad_minutes")


def stop_dwell_profile(visits: DataFrame) -> DataFrame:
    """Per stop and UTC hour of day of arrival: visits, median dwell, share of single-ping visits."""
    return (visits.groupBy("stop_id", utc_hour("arrived").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("visits"), F.percentile("dwell_seconds", 0.5).alias("median_dwell_seconds"),
                 F.avg((F.col("pings") == 1).cast("double")).alias("single_ping_share")))


# ---------------------------------------------------------------- jobs


def _travel(f: Feeds) -> DataFrame:
    return pipeline(f.raw("dispatch_sessions"), f.raw("gps_pings"), f.raw("stop_feeds"), f.raw("route_feeds"))


def edge_hourly_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return edge_hourly_summary(_travel(Feeds(spark, data_dir)))


def busiest_stops_top_k_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return busiest_stops_top_k(SessionInputs(spark, data_dir).visits)


def slowest_edges_top_k_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = SessionInputs(spark, data_dir)
    return slowest_edges_top_k(session_edge_times(f.visits, f.edges))


def approx_edge_travel_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = SessionInputs(spark, data_dir)
    return approx_edge_travel_quantiles(session_edge_times(f.visits, f.edges))


def approx_distinct_vehicles_per_stop_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_vehicles_per_stop_day(SessionInputs(spark, data_dir).visits)


def approx_feed_delay_percentiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_feed_delay_percentiles(Feeds(spark, data_dir).raw("gps_pings"))


def ping_sample_per_vehicle_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ping_sample_per_vehicle_day(Feeds(spark, data_dir).gps)


def travel_time_anomalies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = SessionInputs(spark, data_dir)
    return travel_time_anomalies(session_edge_times(f.visits, f.edges))


def stop_dwell_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stop_dwell_profile(SessionInputs(spark, data_dir).visits)
