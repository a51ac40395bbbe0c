"""The travel-time chain: feeds -> typed layer -> matched pings -> visits -> travel times.

Every stage is a DataFrame function, so the chain is a single Catalyst plan;
the ``*_job`` functions run a stage over the raw feed tables in a folder,
write its table below the shared workspace and return the written rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busclock import schemas
from busclock.functions.geo import round_km
from busclock.functions.timecols import with_calendar_parts
from busclock.operators.columns import filter_at_stop, flag_at_stop
from busclock.operators.edges import route_edges as _route_edges
from busclock.operators.intervals import SessionPingJoin, join_sessions
from busclock.operators.nearest import attach_stop_details, nearest_stop
from busclock.operators.pairing import pair_edge_visits
from busclock.sources.documents import convert_routes, convert_stops
from busclock.sources.feeds import ingest_dispatch, ingest_gps
from busclock.sources.sinks import read_csv, read_partitioned, write_csv, write_partitioned
from busclock.sources.tables import job_folder, over_all_cores, read_raw, saved

AT_STOP_KM = 0.03
VISIT_FOLDERS = ["metric_year", "metric_month", "metric_day", "metric_hour", "routeid"]


class Feeds:
    """The four raw feeds of one folder and their typed forms, built lazily."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def raw(self, name: str) -> DataFrame:
        table = read_raw(self.spark, self.data_dir, name)
        return over_all_cores(table) if name == "gps_pings" else table

    def folder(self, job: str) -> str:
        """Where ``job`` writes its table of these feeds; feeds from elsewhere have another place."""
        return job_folder(self.spark, job, source=self.data_dir)

    @property
    def dispatch(self) -> DataFrame:
        return ingest_dispatch(self.raw("dispatch_sessions"))

    @property
    def gps(self) -> DataFrame:
        return ingest_gps(self.raw("gps_pings"))

    @property
    def stops(self) -> DataFrame:
        return convert_stops(self.raw("stop_feeds"))

    @property
    def routes(self) -> DataFrame:
        return convert_routes(self.raw("route_feeds"))

    @property
    def edges(self) -> DataFrame:
        return _route_edges(self.routes)


def matched_pings(dispatch: DataFrame, gps: DataFrame, stops: DataFrame) -> DataFrame:
    """Every in-session ping with its session's route, nearest stop and rounded distance.

    Sessions without pings keep one row with null ping and stop columns.
    """
    m = nearest_stop(join_sessions(dispatch, gps, "left"), stops, places=gps)
    m = attach_stop_details(m, stops)
    return m.select(*schemas.names(schemas.SESSION_PINGS), "stop_id", "name", "lat_stop", "lon_stop",
                    round_km(F.col("distance_km")).alias("distance"))


def pings_at_stops(gps: DataFrame, stops: DataFrame, radius_km: float = AT_STOP_KM) -> DataFrame:
    """Pings whose nearest stop lies within ``radius_km`` after rounding, with its ``stop_id`` and ``distance``.

    The search goes no farther than the radius and drops all other pings before
    anything is shuffled.
    """
    near = nearest_stop(gps, stops, max_km=radius_km, near_only=True)
    near = near.withColumn("distance", round_km(F.col("distance_km"))).drop("distance_km")
    return filter_at_stop(flag_at_stop(near, radius_km))


def stop_visits(matched: DataFrame, radius_km: float = AT_STOP_KM, tz: str = "UTC", keep=()) -> DataFrame:
    """Matched pings within ``radius_km`` of their stop, tagged with calendar parts of their time."""
    v = filter_at_stop(flag_at_stop(matched, radius_km))
    v = v.select(F.col("timestamp").alias("timestamp_val"), "stop_id", "name", "distance", "routeid",
                 "vehicle_no", "is_stop", *keep)
    return with_calendar_parts(v, "timestamp_val", tz).select(*schemas.names(schemas.STOP_VISITS), *keep)


def travel_times(edges: DataFrame, visits: DataFrame) -> DataFrame:
    """Minutes between a vehicle's visits to an edge's two stops within one calendar hour."""
    return pair_edge_visits(edges, visits).select(*schemas.names(schemas.TRAVEL_TIMES))


def at_stop_visits(dispatch: DataFrame, gps: DataFrame, stops: DataFrame, tz: str = "UTC", keep=()) -> DataFrame:
    """Stop visits straight from typed feeds: the pings at stops, once for each session that owns them.

    ``keep`` names further ping columns to pass on. Works on a stream of pings too.
    """
    near = pings_at_stops(gps.select("vehicle_no", "timestamp", "latitude", "longitude", *keep), stops)
    owned = SessionPingJoin(dispatch, near, ["vehicle_no", "timestamp", "stop_id", "distance", *keep]).matched()
    return stop_visits(attach_stop_details(owned, stops), AT_STOP_KM, tz, keep)


def feeds_to_travel_times(dispatch: DataFrame, gps: DataFrame, stops: DataFrame, routes: DataFrame, tz: str = "UTC") -> DataFrame:
    """Typed feeds in, travel-time rows out. The visits are written once, then paired from that table."""
    visits = saved(at_stop_visits(dispatch, gps, stops, tz), "visits")
    return travel_times(_route_edges(routes), visits)


def pipeline(dispatch_raw: DataFrame, gps_raw: DataFrame, stop_feeds: DataFrame, route_feeds: DataFrame,
             tz: str = "UTC") -> DataFrame:
    """Raw feeds in, travel-time rows out."""
    return feeds_to_travel_times(ingest_dispatch(dispatch_raw), ingest_gps(gps_raw), convert_stops(stop_feeds),
                                 convert_routes(route_feeds), tz)


# ---------------------------------------------------------------- jobs


def _written(f: Feeds, job: str, df: DataFrame, schema, by) -> DataFrame:
    """Replace the job's partitioned table by ``df`` and return the written rows."""
    path = f.folder(job)
    write_partitioned(df, path, by)
    return read_partitioned(f.spark, path, schema, by)


def matched_pings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write matched pings partitioned by route and return the written rows."""
    f = Feeds(spark, data_dir)
    rows = saved(matched_pings(f.dispatch, f.gps, f.stops), "matches")
    return _written(f, "matched_pings", rows, schemas.MATCHED_PINGS, "routeid")


def route_edges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the numbered route edges partitioned by route and return them."""
    f = Feeds(spark, data_dir)
    return _written(f, "route_edges", f.edges, schemas.ROUTE_EDGES, "route_id")


def stop_visits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write stop visits partitioned by year, month, day, hour and route, and return them."""
    f = Feeds(spark, data_dir)
    visits = saved(at_stop_visits(f.dispatch, f.gps, f.stops), "visits")
    return _written(f, "stop_visits", visits, schemas.STOP_VISITS, VISIT_FOLDERS)


def _travel_times_csv(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    f = Feeds(spark, data_dir)
    path = f.folder(job)
    write_csv(feeds_to_travel_times(f.dispatch, f.gps, f.stops, f.routes), path)
    return read_csv(spark, path, schemas.TRAVEL_TIMES)


def travel_times_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write travel times as header CSV, replacing the folder, and return the written rows."""
    return _travel_times_csv(spark, data_dir, "travel_times")


def feeds_to_travel_times_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole chain as one entry point: raw feeds in, travel-time CSV out."""
    return _travel_times_csv(spark, data_dir, "feeds_to_travel_times")


def convert_stops_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flat stop table as header CSV and return it as read back."""
    f = Feeds(spark, data_dir)
    write_csv(f.stops, f.folder("convert_stops"))
    return read_csv(spark, f.folder("convert_stops"), schemas.STOPS)


def convert_routes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flat route table as header CSV and return it as read back."""
    f = Feeds(spark, data_dir)
    write_csv(f.routes, f.folder("convert_routes"))
    return read_csv(spark, f.folder("convert_routes"), schemas.ROUTES)


def ingest_dispatch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write typed dispatch sessions partitioned by vehicle and return them."""
    f = Feeds(spark, data_dir)
    return _written(f, "ingest_dispatch", f.dispatch, schemas.DISPATCH, "userid")


def ingest_gps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write typed GPS pings partitioned by vehicle and return them."""
    f = Feeds(spark, data_dir)
    return _written(f, "ingest_gps", f.gps, schemas.GPS, "vehicle_no")


def ingest_feeds(spark: SparkSession, dispatch_raw: DataFrame, gps_raw: DataFrame, stop_feeds: DataFrame,
                 route_feeds: DataFrame, out_dir: str) -> DataFrame:
    """Write the four typed tables below ``out_dir`` (each replacing its old version).

    Returns one row per written table with the number of rows it holds,
    counted from the written table itself.
    """
    tables = [("dispatch", ingest_dispatch(dispatch_raw), "userid", schemas.DISPATCH),
              ("gps", ingest_gps(gps_raw), "vehicle_no", schemas.GPS),
              ("stops", convert_stops(stop_feeds), "stop_id", schemas.STOPS),
              ("routes", convert_routes(route_feeds), "route_id", schemas.ROUTES)]
    counts = None
    for name, df, key, schema in tables:
        path = f"{out_dir}/{name}"
        write_partitioned(df, path, key)
        c = read_partitioned(spark, path, schema, key).groupBy().count().select(
            F.lit(name).alias("table"), F.col("count").alias("rows"))
        counts = c if counts is None else counts.unionByName(c)
    return counts


def ingest_feeds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all four feeds into the typed raw layer and report the rows of each table."""
    f = Feeds(spark, data_dir)
    return ingest_feeds(spark, f.raw("dispatch_sessions"), f.raw("gps_pings"), f.raw("stop_feeds"),
                        f.raw("route_feeds"), f.folder("ingest_feeds"))
