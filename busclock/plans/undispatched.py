"""Which route a device drove that no dispatch session names, from the order of the stops it passed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from busclock.functions.timecols import utc_date
from busclock.operators.broadcasting import broadcast_if_small
from busclock.plans.pipeline import Feeds, pings_at_stops
from busclock.sources.feeds import valid_pings

DEVICE_DAY = ["vehicle_no", "imei", "day"]


def stop_hops(gps: DataFrame, stops: DataFrame) -> DataFrame:
    """How often each device went straight from one stop to another on each UTC day: ``source``, ``destination``, ``n``."""
    at = (pings_at_stops(valid_pings(gps), stops).select("vehicle_no", "imei", utc_date("timestamp").alias("day"), "timestamp", "stop_id").distinct())
    before = F.lag("stop_id").over(Window.partitionBy(*DEVICE_DAY).orderBy("timestamp", "stop_id"))
    return (at.withColumn("source", before).where(F.col("source") != F.col("stop_id"))
            .groupBy(*DEVICE_DAY, "source", F.col("stop_id").alias("destination")).agg(F.count(F.lit(1)).alias("n")))


def undispatched_device_routes(dispatch: DataFrame, gps: DataFrame, stops: DataFrame, edges: DataFrame) -> DataFrame:
    """Per undispatched device and UTC day, the routes whose edges match most of its hops.

    The hops are counted per device, day and pair of stops before they meet the
    edges, so a route scores once for each pair. All routes that share the
    highest score are listed in ``route_ids``, in binary order; a day on which no
    route scores gives no row.
    """
    known = broadcast_if_small(dispatch.select(F.col("userid").alias("_known")).distinct())
    hops = stop_hops(gps.join(known, F.col("vehicle_no") == F.col("_known"), "left_anti"), stops)
    day = Window.partitionBy(*DEVICE_DAY)
    hops = hops.withColumn("hops", F.sum("n").over(day))
    index = broadcast_if_small(edges.select("route_id", "source", "destination").distinct())
    scores = hops.join(index, ["source", "destination"]).groupBy(*DEVICE_DAY, "hops", "route_id").agg(F.sum("n").alias("matched_hops"))
    best = scores.withColumn("_best", F.max("matched_hops").over(day)).where(F.col("matched_hops") == F.col("_best"))
    return best.groupBy(*DEVICE_DAY, "hops", "matched_hops").agg(F.sort_array(F.collect_list("route_id")).alias("route_ids"))


def undispatched_device_routes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feeds(spark, data_dir)
    return undispatched_device_routes(f.dispatch, f.gps, f.stops, f.edges)
