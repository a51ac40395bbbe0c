"""Data-quality jobs: quarantines of unusable feed rows, ping de-duplication, unknown devices.

Each quarantine lists the offending rows with the sorted, distinct reason
codes that apply, so they can be held back from matching and fixed upstream.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from busclock import schemas
from busclock.functions.parsing import DIGITS, PLAIN_DECIMAL, parse_decimal, parse_signed_integer
from busclock.operators.broadcasting import broadcast_if_small
from busclock.plans.pipeline import Feeds, at_stop_visits
from busclock.sources.documents import convert_stops, stop_entries
from busclock.sources.feeds import ingest_gps
from busclock.sources.tables import saved

RAW_GPS_COLUMNS = schemas.names(schemas.RAW_GPS)
PING_IDENTITY = ["vehicle_no", "imei", "timestamp", "latitude", "longitude", "speed", "heading", "fix"]

# Pings whose copies one task looks for.
DEDUP_ROWS = 1_000_000


def reason_list(*flags) -> F.Column:
    """Sorted distinct codes of the (condition, code) pairs that hold."""
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*[F.when(c, F.lit(code)) for c, code in flags]))))


def gps_reasons(raw: DataFrame) -> DataFrame:
    """Raw pings with their reason codes (possibly empty) in ``reasons``.

    The coordinates are parsed once into helper columns that every reason reads.
    """
    t = raw.withColumns({"_lat": parse_decimal("latitude"), "_lon": parse_decimal("longitude")})
    lat, lon = F.col("_lat"), F.col("_lon")
    bad_ts = F.col("timestamp").isNull() | ~F.col("timestamp").rlike(DIGITS)
    bad_coord = lat.isNull() | lon.isNull()
    no_fix = lat.isNotNull() & lon.isNotNull() & (lat == 0) & (lon == 0)
    out_of_range = ((lat.isNotNull() & ((lat < -90) | (lat > 90)))
                    | (lon.isNotNull() & ((lon < -180) | (lon > 180))))
    t = t.withColumn("reasons", reason_list((bad_ts, "bad_timestamp"), (bad_coord, "bad_coordinate"),
                                            (no_fix, "no_fix"), (out_of_range, "out_of_range")))
    return t.drop("_lat", "_lon")


def split_gps(tagged: DataFrame):
    """Pings with their ``reasons`` as (accepted typed pings, quarantined raw pings)."""
    accepted = ingest_gps(tagged.where(F.size("reasons") == 0).drop("reasons"))
    return accepted, tagged.where(F.size("reasons") > 0)


def dispatch_quarantine(raw_dispatch: DataFrame, routes: DataFrame) -> DataFrame:
    """Dispatch rows that cannot be used as given, with reasons; columns stay text."""
    known = broadcast_if_small(routes.select(F.col("route_id").alias("_known")).distinct())
    start, end = parse_signed_integer("sessionstarttime"), parse_signed_integer("sessionendtime")
    r = F.col("routeid")
    tagged = raw_dispatch.join(known, r == F.col("_known"), "left")
    reasons = reason_list((start.isNull(), "bad_start"), (end.isNull(), "bad_end"),
                          (start.isNotNull() & end.isNotNull() & (end < start), "end_before_start"),
                          (r.isNull() | (r == ""), "no_route"),
                          (r.isNotNull() & (r != "") & F.col("_known").isNull(), "unknown_route"))
    return (tagged.withColumn("reasons", reasons).where(F.size("reasons") > 0)
            .select("userid", "sessionstarttime", "sessionendtime", "routeid", "count", "reasons"))


def stop_feed_quarantine(stop_feeds: DataFrame) -> DataFrame:
    """Per document and BUS stop id: missing or zero coordinates, missing name, repeated key."""
    e = stop_entries(stop_feeds)
    codes = reason_list((F.col("lat_stop").isNull() | F.col("lon_stop").isNull(), "missing_coordinate"),
                        ((F.col("lat_stop") == 0) & (F.col("lon_stop") == 0), "zero_coordinate"),
                        (F.col("name").isNull(), "missing_name"))
    g = e.groupBy("feed_id", "stop_id").agg(F.flatten(F.collect_list(codes)).alias("_codes"),
                                            F.count(F.lit(1)).alias("_n"))
    reasons = F.array_sort(F.array_distinct(F.concat(
        F.col("_codes"), F.when(F.col("_n") > 1, F.array(F.lit("repeated_in_document")))
        .otherwise(F.array().cast("array<string>")))))
    return g.select("feed_id", "stop_id", reasons.alias("reasons")).where(F.size("reasons") > 0)


def route_items(route_feeds: DataFrame) -> DataFrame:
    """Every route entry with its ``seq`` items as variants (exact JSON types kept)."""
    entries = route_feeds.select("feed_id", F.posexplode(F.from_json("body", T.MapType(T.StringType(), T.StringType()))))
    v = entries.select("feed_id", "pos", F.col("key").alias("route_id"), F.try_parse_json("value").alias("_rec"))
    return v.select("feed_id", "pos", "route_id",
                    F.try_variant_get("_rec", "$.seq", "array<variant>").alias("items"))


def route_feed_quarantine(route_feeds: DataFrame, stops: DataFrame) -> DataFrame:
    """Per document and route id: sequences that cannot give clean edges, with reasons."""
    e = route_items(route_feeds)
    strings = F.transform("items", lambda x: F.when(F.schema_of_variant(x) == "STRING",
                                                    F.try_variant_get(x, "$", "string")))
    e = e.withColumn("_texts", strings)
    per_entry = e.select(
        "feed_id", "route_id", "_texts",
        reason_list((F.col("items").isNull() | (F.size("items") == 0), "no_seq"),
                    (F.size("items") == 1, "single_stop"),
                    (F.exists("_texts", lambda s: s.isNull() | (s == "")), "bad_item")).alias("_codes"))
    known = broadcast_if_small(stops.select(F.col("stop_id").alias("_sid")).distinct())
    tokens = (per_entry.select("feed_id", "route_id", F.explode("_texts").alias("_t"))
              .where(F.col("_t").isNotNull() & (F.col("_t") != ""))
              .join(known, F.col("_t") == F.col("_sid"), "left_anti")
              .select("feed_id", "route_id").distinct()
              .withColumn("_unknown", F.lit(True)))
    g = per_entry.groupBy("feed_id", "route_id").agg(F.flatten(F.collect_list("_codes")).alias("_codes"),
                                                     F.count(F.lit(1)).alias("_n"))
    g = g.join(tokens, ["feed_id", "route_id"], "left")
    extra = F.array_compact(F.array(F.when(F.col("_n") > 1, F.lit("repeated_in_document")),
                                    F.when(F.col("_unknown"), F.lit("unknown_stop"))))
    reasons = F.array_sort(F.array_distinct(F.concat("_codes", extra)))
    return g.select("feed_id", "route_id", reasons.alias("reasons")).where(F.size("reasons") > 0)


def gps_dedup(raw: DataFrame, rows_per_task: int = DEDUP_ROWS) -> DataFrame:
    """One row per distinct ping (eight raw fields, null equal to null): earliest arrival, copies.

    Nearly every ping is distinct, so a task holds as many groups as it has
    rows. Pings are dealt to as many tasks as keep that to about ``rows_per_task``.
    """
    tasks = max(raw.sparkSession.sparkContext.defaultParallelism, -(-raw.count() // rows_per_task))
    return raw.repartition(tasks, *PING_IDENTITY).groupBy(*PING_IDENTITY).agg(
        F.min("received_at").alias("received_at"), F.count(F.lit(1)).alias("copies"))


def unregistered_devices(raw_dispatch: DataFrame, raw_gps: DataFrame) -> DataFrame:
    """Devices whose vehicle number, as exact text, is no dispatched userid."""
    known = broadcast_if_small(raw_dispatch.select(F.col("userid").alias("_u")).distinct())
    unknown = raw_gps.join(known, F.col("vehicle_no") == F.col("_u"), "left_anti")
    return unknown.groupBy("vehicle_no", "imei").agg(F.count(F.lit(1)).alias("pings"),
                                                    F.min("received_at").alias("first_seen"),
                                                    F.max("received_at").alias("last_seen"))


# ---------------------------------------------------------------- jobs

QUARANTINE_GPS = T.StructType(schemas.RAW_GPS.fields + [T.StructField("reasons", T.ArrayType(T.StringType()))])


def gps_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected pings to their own table, and the stop visits that the other pings give.

    The reasons are found once and written with the pings; both parts read them there.
    """
    f = Feeds(spark, data_dir)
    accepted, rejected = split_gps(saved(gps_reasons(f.raw("gps_pings")), "checked-pings"))
    base = f.folder("gps_quarantine")
    rejected.select(*RAW_GPS_COLUMNS, "reasons").write.mode("overwrite").parquet(f"{base}/rejected")
    at_stop_visits(f.dispatch, accepted, f.stops).write.mode("overwrite").parquet(f"{base}/visits")
    return spark.read.schema(QUARANTINE_GPS).parquet(f"{base}/rejected")


def dispatch_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantined dispatch sessions to their own table."""
    f = Feeds(spark, data_dir)
    path = Feeds(spark, data_dir).folder("dispatch_quarantine")
    dispatch_quarantine(f.raw("dispatch_sessions"), f.routes).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def stop_feed_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stop-document report as its own table."""
    path = Feeds(spark, data_dir).folder("stop_feed_quarantine")
    stop_feed_quarantine(Feeds(spark, data_dir).raw("stop_feeds")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def route_feed_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the route-document report as its own table."""
    f = Feeds(spark, data_dir)
    path = Feeds(spark, data_dir).folder("route_feed_quarantine")
    route_feed_quarantine(f.raw("route_feeds"), f.stops).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def gps_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct pings with their earliest arrival and number of copies."""
    return gps_dedup(Feeds(spark, data_dir).raw("gps_pings"))


def unregistered_devices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices reporting a vehicle number that no dispatch row uses."""
    f = Feeds(spark, data_dir)
    return unregistered_devices(f.raw("dispatch_sessions"), f.raw("gps_pings"))
