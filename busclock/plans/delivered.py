"""The travel-time chain over the feeds as they are delivered: CSV folders and JSON files."""

from pyspark.sql import DataFrame, SparkSession

from busclock import schemas
from busclock.plans.pipeline import feeds_to_travel_times
from busclock.sources.documents import convert_routes, convert_stops, read_feed_documents
from busclock.sources.feeds import apply_mapping, ingest_dispatch, ingest_gps, read_csv_feed
from busclock.sources.sinks import read_csv, write_csv

# The dispatch export names its columns after the search that made it.
DISPATCH_EXPORT = [("userid.keyword: descending", "userid", "string"), ("sessionstarttime: descending", "sessionstarttime", "string"),
                   ("sessionendtime: descending", "sessionendtime", "string"), ("routeid.keyword: descending", "routeid", "string"),
                   ("count", "count", "string")]
GPS_EXPORT = [(f.name, f.name, f.dataType.simpleString()) for f in schemas.RAW_GPS.fields]


def _through_csv(table: DataFrame, path: str, schema) -> DataFrame:
    write_csv(table, path)
    return read_csv(table.sparkSession, path, schema)


def travel_times_from_files(spark: SparkSession, dispatch: str, gps: str, stops: str, routes: str, out: str) -> DataFrame:
    """Travel times from four folders, written below ``out`` as header CSV.

    ``dispatch`` and ``gps`` hold CSV files with a header, ``stops`` and ``routes``
    JSON files laid out as :func:`read_feed_documents` expects. The flat stop
    and route tables are written as CSV too, and the chain reads them from there.
    """
    sessions = ingest_dispatch(apply_mapping(read_csv_feed(spark, dispatch), DISPATCH_EXPORT))
    pings = ingest_gps(apply_mapping(read_csv_feed(spark, gps), GPS_EXPORT))
    flat_stops = _through_csv(convert_stops(read_feed_documents(spark, stops)), f"{out}/stops", schemas.STOPS)
    flat_routes = _through_csv(convert_routes(read_feed_documents(spark, routes)), f"{out}/routes", schemas.ROUTES)
    return _through_csv(feeds_to_travel_times(sessions, pings, flat_stops, flat_routes), f"{out}/travel_times", schemas.TRAVEL_TIMES)
