"""Keyed JSON documents: stop and route feeds flattened into rows.

A keyed document is a JSON object whose keys are record ids. Declaring the
document as a map (rather than letting Spark infer a struct with one column
per id) keeps the schema fixed, keeps repeated keys as separate entries, and
lets ``posexplode`` number the entries in body order. Each document is parsed
by the task reading it, so parallelism comes from the number of documents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from busclock import schemas
from busclock.functions.parsing import parse_json_number

STOP_RECORD = T.StructType([T.StructField("lat", T.StringType()), T.StructField("lon", T.StringType()),
                            T.StructField("name", T.StringType())])
# A stop document is an object, or a one-element array holding one; an array
# schema accepts both spellings, an object being read as a one-element array.
STOP_DOCUMENT = T.ArrayType(T.StructType([T.StructField("BUS", T.MapType(T.StringType(), STOP_RECORD))]))

ROUTE_RECORD = T.StructType(
    [T.StructField(schemas.ROUTE_JSON_FIELDS.get(c, c),
                   T.ArrayType(T.StringType()) if c in schemas.ROUTE_LIST_COLUMNS else T.StringType())
     for c in schemas.ROUTE_COLUMNS if c != "route_id"])


def read_feed_documents(spark: SparkSession, path: str) -> DataFrame:
    """Delivered JSON files with the id and time of each document: ``feed_id``, ``published_at`` and ``body``.

    Both stand in the folder names, ``feed_id=7/published_us=1772409600000000``
    (microseconds since 1970 in UTC), so the files hold the documents unchanged.
    """
    kind = T.StructType([T.StructField("body", T.StringType()), T.StructField("feed_id", T.LongType()), T.StructField("published_us", T.LongType())])
    return (spark.read.schema(kind).option("wholetext", True).text(path)
            .select("feed_id", F.timestamp_micros("published_us").alias("published_at"), "body"))


def read_keyed_json(spark: SparkSession, path: str, record_schema, key_col: str = "route_id") -> DataFrame:
    """Read files holding one keyed JSON object each: one row per entry, key as ``key_col``."""
    docs = spark.read.text(path, wholetext=True)
    entries = docs.select(F.monotonically_increasing_id().alias("_doc"), "value").select(
        "_doc", F.posexplode(F.from_json("value", T.MapType(T.StringType(), record_schema))))
    return _last_of_each(entries, key_col)


def _last_of_each(entries: DataFrame, key_col: str) -> DataFrame:
    """One row per document and key: of a repeated key, the last record wins."""
    return (entries.groupBy("_doc", "key").agg(F.max_by("value", "pos").alias("value"))
            .select(F.col("key").alias(key_col), "value.*"))


def read_nested_keyed_json(spark: SparkSession, path: str, record_schema, root: str = "BUS",
                           key_col: str = "stop_id") -> DataFrame:
    """Like :func:`read_keyed_json` with the records one level down under ``root``.

    The root may also be wrapped in a one-element array; other members are ignored.
    """
    doc = T.ArrayType(T.StructType([T.StructField(root, T.MapType(T.StringType(), record_schema))]))
    docs = spark.read.text(path, wholetext=True)
    inner = docs.select(F.monotonically_increasing_id().alias("_doc"), F.explode(F.from_json("value", doc)).alias("d"))
    return _last_of_each(inner.select("_doc", F.posexplode(F.col("d")[root])), key_col)


def stop_entries(stop_feeds: DataFrame) -> DataFrame:
    """Every BUS entry of every stop document, with its position in the body.

    Columns: feed_id, published_at, pos, stop_id, name, lat_stop, lon_stop,
    lat_text, lon_text. Coordinates are numbers or plain decimal strings.
    """
    docs = stop_feeds.select("feed_id", "published_at",
                             F.explode(F.from_json("body", STOP_DOCUMENT)).alias("d"))
    entries = docs.select("feed_id", "published_at", F.posexplode(F.col("d.BUS")))
    return entries.select(
        "feed_id", "published_at", "pos", F.col("key").alias("stop_id"),
        F.col("value.name").alias("name"),
        parse_json_number(F.col("value.lat")).alias("lat_stop"),
        parse_json_number(F.col("value.lon")).alias("lon_stop"),
        F.col("value.lat").alias("lat_text"), F.col("value.lon").alias("lon_text"))


def latest_per_key(entries: DataFrame, key: str, cols) -> DataFrame:
    """Keep one entry per key: latest published_at, then higher feed_id, then later position.

    Uses ``max_by`` in a grouped aggregate, so the reduction is partial on the
    map side before the shuffle.
    """
    order = F.struct("published_at", "feed_id", "pos")
    payload = F.struct(*[F.col(c) for c in cols])
    return (entries.groupBy(key).agg(F.max_by(payload, order).alias("w"))
            .select(key, *[F.col("w")[c].alias(c) for c in cols]))


def convert_stops(stop_feeds: DataFrame) -> DataFrame:
    """One typed row per bus stop id, the latest publication winning."""
    winners = latest_per_key(stop_entries(stop_feeds), "stop_id", ["name", "lat_stop", "lon_stop"])
    return winners.select(*schemas.names(schemas.STOPS))


def route_entries(route_feeds: DataFrame) -> DataFrame:
    """Every route entry of every route document, lists still as arrays of text.

    Columns: feed_id, published_at, pos, route_id, and one column per record
    field under its lower-case name.
    """
    entries = route_feeds.select("feed_id", "published_at",
                                 F.posexplode(F.from_json("body", T.MapType(T.StringType(), ROUTE_RECORD))))
    fields = [F.col("value")[schemas.ROUTE_JSON_FIELDS.get(c, c)].alias(c)
              for c in schemas.ROUTE_COLUMNS if c != "route_id"]
    return entries.select("feed_id", "published_at", "pos", F.col("key").alias("route_id"), *fields)


def flatten_route_lists(routes: DataFrame) -> DataFrame:
    """Join the list fields with single spaces, a JSON null item spelled ``null``."""
    return routes.withColumns({c: F.array_join(F.col(c), " ", "null") for c in schemas.ROUTE_LIST_COLUMNS})


def convert_routes(route_feeds: DataFrame) -> DataFrame:
    """One row per route id holding the route table's 24 text fields, latest publication winning."""
    cols = [c for c in schemas.ROUTE_COLUMNS if c != "route_id"]
    winners = latest_per_key(route_entries(route_feeds), "route_id", cols)
    return flatten_route_lists(winners).select(*schemas.ROUTE_COLUMNS)
