"""Session-level analytics: dwell visits, session-aware edge times, headways, coverage, trips.

Most reports start from the usable sessions (distinct, both bounds set,
start <= end <= start + 24 h) and their at-stop pings: the session's pings
whose nearest stop of the whole network lies within 30 m (rounded).
Per-session windows are bounded by the 24-hour session length.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from busclock.functions.timecols import DAY_MS, HOUR_MS, floor_div, utc_hour_start
from busclock.operators.broadcasting import broadcast_if_small
from busclock.operators.edges import route_edges
from busclock.operators.intervals import SessionPingJoin
from busclock.operators.sequences import with_previous
from busclock.plans.pipeline import Feeds, pings_at_stops
from busclock.sources.feeds import clean_sessions, valid_pings

SESSION = ["vehicle_no", "routeid", "sessionstarttime", "sessionendtime"]


def join_on(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Join on equal ``keys`` where null equals null (session keys may hold a null route)."""
    r = right.select(*[F.col(c).alias("_k_" + c) if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col("_k_" + k))
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*["_k_" + k for k in keys])


def _as_dispatch(sessions: DataFrame) -> DataFrame:
    return sessions.select(F.col("vehicle_no").alias("userid"), "sessionstarttime", "sessionendtime", "routeid")


def session_pings(sessions: DataFrame, gps: DataFrame, ping_cols=("timestamp", "latitude", "longitude")) -> DataFrame:
    """Pairs of a usable session and each of its pings (repeats kept), session keys first."""
    j = SessionPingJoin(_as_dispatch(sessions), gps, ping_cols=list(ping_cols))
    return j.matched(multiply=False).withColumnRenamed("userid", "vehicle_no").drop("_copies")


def at_stop_pings(sessions: DataFrame, gps: DataFrame, stops: DataFrame) -> DataFrame:
    """Session pings whose nearest stop is within 30 m after rounding: session keys, timestamp, stop_id."""
    near = pings_at_stops(gps.select("vehicle_no", "timestamp", "latitude", "longitude"), stops)
    return session_pings(sessions, near, ("timestamp", "stop_id")).select(*SESSION, "timestamp", "stop_id")


def stop_dwell_times(sessions: DataFrame, gps: DataFrame, stops: DataFrame) -> DataFrame:
    """Runs of consecutive at-stop pings at one stop, per session: arrival, departure, dwell."""
    p = at_stop_pings(sessions, gps, stops).distinct()
    w = Window.partitionBy(*SESSION).orderBy("timestamp", "stop_id")
    p = p.withColumn("_new", F.coalesce(F.lag("stop_id").over(w) != F.col("stop_id"), F.lit(True)))
    p = p.withColumn("_run", F.sum(F.col("_new").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    v = p.groupBy(*SESSION, "_run", "stop_id").agg(F.min("timestamp").alias("arrived"),
                                                   F.max("timestamp").alias("departed"),
                                                   F.count(F.lit(1)).alias("pings"))
    return v.select(*SESSION, "stop_id", "arrived", "departed", "pings",
                    ((F.col("departed") - F.col("arrived")) / 1000).alias("dwell_seconds"))


def session_edge_times(visits: DataFrame, edges: DataFrame) -> DataFrame:
    """Consecutive visits of a session that form an edge of its route: departure to next arrival."""
    w = Window.partitionBy(*SESSION).orderBy("arrived", "departed", "stop_id")
    nxt = visits.withColumns({"_next_stop": F.lead("stop_id").over(w), "_next_arrived": F.lead("arrived").over(w)})
    distinct_edges = broadcast_if_small(edges.select(F.col("route_id").alias("_r"), F.col("source").alias("_s"),
                                                     F.col("destination").alias("_d")).distinct())
    pairs = nxt.join(distinct_edges, (F.col("routeid") == F.col("_r")) & (F.col("stop_id") == F.col("_s"))
                     & (F.col("_next_stop") == F.col("_d")))
    return pairs.select(*SESSION, F.col("stop_id").alias("source"), F.col("_next_stop").alias("destination"),
                        "departed", F.col("_next_arrived").alias("arrived"),
                        ((F.col("_next_arrived") - F.col("departed")) / 60000).alias("minutes"))


def headways(visits: DataFrame) -> DataFrame:
    """Time between consecutive arrivals at each stop of each route (across days)."""
    v = visits.select("routeid", "stop_id", "vehicle_no", "arrived").distinct()
    # Windowed per (route, stop, day) and stitched across days, so a busy stop
    # never becomes one ever-growing window partition.
    v = with_previous(v, ["routeid", "stop_id"], ["arrived", "vehicle_no"], ["vehicle_no", "arrived"], "arrived",
                      bucket_ms=DAY_MS)
    return (v.where(F.col("prev_arrived").isNotNull())
            .withColumn("headway_minutes", (F.col("arrived") - F.col("prev_arrived")) / 60000)
            .select("routeid", "stop_id", "vehicle_no", "arrived", "prev_vehicle_no", "prev_arrived",
                    "headway_minutes"))


def headway_regularity(hw: DataFrame) -> DataFrame:
    """Mean headway and coefficient of variation per route, stop and UTC hour of arrival."""
    g = hw.groupBy("routeid", "stop_id", utc_hour_start("arrived").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("headways"), F.avg("headway_minutes").alias("mean_minutes"),
        F.stddev_pop("headway_minutes").alias("_sd"))
    return g.select("routeid", "stop_id", "hour_start", "headways", "mean_minutes",
                    F.when(F.col("mean_minutes") != 0, F.col("_sd") / F.col("mean_minutes")).alias("cv"))


def route_stop_tokens(routes: DataFrame) -> DataFrame:
    """Distinct non-empty tokens of each route's seq: (route_id, stop_id)."""
    return (routes.select("route_id", F.explode(F.split("seq", " ", -1)).alias("stop_id"))
            .where(F.col("stop_id") != "").distinct())


def route_coverage(sessions: DataFrame, at_stop: DataFrame, routes: DataFrame) -> DataFrame:
    """Per session, the share of its route's distinct stops seen among its at-stop pings."""
    tokens = route_stop_tokens(routes)
    sizes = tokens.groupBy(F.col("route_id").alias("_r")).agg(F.count(F.lit(1)).alias("route_stops"))
    seen = (at_stop.select(*SESSION, "stop_id").distinct()
            .join(broadcast_if_small(tokens.withColumnRenamed("route_id", "_tr").withColumnRenamed("stop_id", "_ts")),
                  (F.col("routeid") == F.col("_tr")) & (F.col("stop_id") == F.col("_ts")))
            .groupBy(*SESSION).agg(F.count(F.lit(1)).alias("visited")))
    out = join_on(sessions.join(broadcast_if_small(sizes), F.col("routeid") == F.col("_r"), "left"),
                  seen, SESSION, "left")
    rs = F.coalesce(F.col("route_stops"), F.lit(0))
    return out.select(*SESSION, rs.alias("route_stops"), F.coalesce("visited", F.lit(0)).alias("visited"),
                      F.when(rs > 0, F.coalesce("visited", F.lit(0)) / rs).alias("coverage"))


def session_ping_stats(sessions: DataFrame, gps: DataFrame) -> DataFrame:
    """Per session: ping count, valid pings, first and last ping, longest silence."""
    sp = session_pings(sessions, gps)
    valid = F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & \
        ~((F.col("latitude") == 0) & (F.col("longitude") == 0))
    agg = sp.groupBy(*SESSION).agg(F.count(F.lit(1)).alias("pings"), F.sum(valid.cast("bigint")).alias("valid_pings"),
                                   F.min("timestamp").alias("first_ping"), F.max("timestamp").alias("last_ping"))
    ts = sp.select(*SESSION, "timestamp").distinct()
    w = Window.partitionBy(*SESSION).orderBy("timestamp")
    gaps = (ts.withColumn("_gap", F.col("timestamp") - F.lag("timestamp").over(w))
            .groupBy(*SESSION).agg((F.max("_gap") / 1000).alias("max_gap_seconds")))
    out = join_on(join_on(sessions, agg, SESSION, "left"), gaps, SESSION, "left")
    return out.select(*SESSION, F.coalesce("pings", F.lit(0)).alias("pings"),
                      F.coalesce("valid_pings", F.lit(0)).alias("valid_pings"), "first_ping", "last_ping",
                      "max_gap_seconds")


def session_route_mismatch(sessions: DataFrame, at_stop: DataFrame, routes: DataFrame,
                           min_pings: int = 20, max_share: float = 0.5) -> DataFrame:
    """Sessions with many at-stop pings of which most are at stops off their route."""
    tokens = broadcast_if_small(route_stop_tokens(routes).withColumnRenamed("route_id", "_tr")
                                .withColumnRenamed("stop_id", "_ts"))
    tagged = at_stop.join(tokens, (F.col("routeid") == F.col("_tr")) & (F.col("stop_id") == F.col("_ts")), "left")
    g = tagged.groupBy(*SESSION).agg(F.count(F.lit(1)).alias("at_stop_pings"),
                                     F.avg(F.col("_ts").isNotNull().cast("double")).alias("on_route_share"))
    return g.where((F.col("at_stop_pings") >= min_pings) & (F.col("on_route_share") < max_share)) \
        .select(*SESSION, "at_stop_pings", "on_route_share")


def trip_segmentation(visits: DataFrame, routes: DataFrame) -> DataFrame:
    """Terminal-to-terminal trips of each session, with at least one other stop visited between."""
    tokens = F.split("seq", " ", -1)
    terms = broadcast_if_small(routes.where(F.col("seq").isNotNull()).select(
        F.col("route_id").alias("_r"), tokens[0].alias("_first"), F.element_at(tokens, -1).alias("_last")))
    w = Window.partitionBy(*SESSION).orderBy("arrived", "departed", "stop_id")
    v = visits.join(terms, F.col("routeid") == F.col("_r")).withColumn("_i", F.row_number().over(w))
    t = v.where((F.col("stop_id") == F.col("_first")) | (F.col("stop_id") == F.col("_last")))
    wt = Window.partitionBy(*SESSION).orderBy("_i")
    t = t.withColumns({"_to": F.lead("stop_id").over(wt), "_to_arrived": F.lead("arrived").over(wt),
                       "_to_i": F.lead("_i").over(wt)})
    trips = t.where(F.col("_to_i").isNotNull() & (F.col("_to_i") - F.col("_i") > 1))
    wn = Window.partitionBy(*SESSION).orderBy("departed", "_i")
    return trips.select(*SESSION, F.row_number().over(wn).alias("trip_no"), F.col("stop_id").alias("from_stop"),
                        F.col("_to").alias("to_stop"), "departed", F.col("_to_arrived").alias("arrived"),
                        (F.col("_to_i") - F.col("_i") - 1).alias("stops_between"))


def sessions_without_pings(sessions: DataFrame, gps: DataFrame) -> DataFrame:
    """Usable sessions during which the vehicle's device sent nothing with a timestamp."""
    j = SessionPingJoin(_as_dispatch(sessions), gps, ping_cols=["timestamp"])
    return j.sessions_without_pings(multiply=False).select(F.col("userid").alias("vehicle_no"), "routeid",
                                                           "sessionstarttime", "sessionendtime")


def overlapping_sessions(sessions: DataFrame) -> DataFrame:
    """Pairs of distinct sessions of one vehicle whose ranges overlap, each pair once."""
    days = sessions.withColumn("_day", F.explode(F.sequence(floor_div("sessionstarttime", DAY_MS),
                                                            floor_div("sessionendtime", DAY_MS))))
    a = days.select(*[F.col(c).alias("a_" + c) for c in days.columns])
    b = days.select(*[F.col(c).alias("b_" + c) for c in days.columns])
    before = F.struct("a_sessionstarttime", "a_sessionendtime", "a_routeid") < \
        F.struct("b_sessionstarttime", "b_sessionendtime", "b_routeid")
    pairs = a.join(b, (F.col("a_vehicle_no") == F.col("b_vehicle_no")) & (F.col("a__day") == F.col("b__day"))
                   & (F.col("a_sessionstarttime") <= F.col("b_sessionendtime"))
                   & (F.col("b_sessionstarttime") <= F.col("a_sessionendtime")) & before)
    out = pairs.select(F.col("a_vehicle_no").alias("vehicle_no"), F.col("a_sessionstarttime").alias("a_start"),
                       F.col("a_sessionendtime").alias("a_end"), F.col("a_routeid").alias("a_route"),
                       F.col("b_sessionstarttime").alias("b_start"), F.col("b_sessionendtime").alias("b_end"),
                       F.col("b_routeid").alias("b_route")).distinct()
    return out.withColumn("overlap_seconds", (F.least("a_end", "b_end") - F.greatest("a_start", "b_start")) / 1000)


def session_days(sessions: DataFrame) -> DataFrame:
    """Each session once per UTC day it intersects, with its range clipped to that day."""
    d = sessions.withColumn("_day", F.explode(F.sequence(floor_div("sessionstarttime", DAY_MS),
                                                         floor_div("sessionendtime", DAY_MS))))
    d0 = F.col("_day") * DAY_MS
    return d.withColumns({"_cs": F.greatest("sessionstarttime", d0), "_ce": F.least("sessionendtime", d0 + DAY_MS)})


def vehicle_utilization(sessions: DataFrame) -> DataFrame:
    """Hours in service per vehicle and UTC day, overlapping sessions counted once."""
    d = session_days(sessions)
    w = Window.partitionBy("vehicle_no", "_day").orderBy("_cs", "_ce")
    reach = F.max("_ce").over(w.rowsBetween(Window.unboundedPreceding, -1))
    d = d.withColumn("_island", F.sum(F.coalesce(F.col("_cs") > reach, F.lit(True)).cast("int"))
                     .over(w.rowsBetween(Window.unboundedPreceding, 0)))
    islands = d.groupBy("vehicle_no", "_day", "_island").agg((F.max("_ce") - F.min("_cs")).alias("_len"),
                                                             F.count(F.lit(1)).alias("_n"))
    return (islands.groupBy("vehicle_no", "_day").agg(F.sum("_n").alias("sessions"),
                                                      (F.sum("_len") / 3_600_000).alias("hours"))
            .select("vehicle_no", F.date_from_unix_date(F.col("_day").cast("int")).alias("day"), "sessions", "hours"))


def hourly_fleet_activity(sessions: DataFrame, gps: DataFrame) -> DataFrame:
    """Per UTC hour: vehicles dispatched, vehicles reporting, ping rows."""
    h = sessions.select("vehicle_no", F.explode(F.sequence(floor_div("sessionstarttime", HOUR_MS),
                                                           floor_div("sessionendtime", HOUR_MS))).alias("_h"))
    dispatched = h.groupBy("_h").agg(F.countDistinct("vehicle_no").alias("dispatched"))
    p = valid_pings(gps).select("vehicle_no", floor_div("timestamp", HOUR_MS).alias("_h"))
    reporting = p.groupBy("_h").agg(F.countDistinct("vehicle_no").alias("reporting"),
                                    F.count(F.lit(1)).alias("pings"))
    out = dispatched.join(reporting, "_h", "full")
    return out.select(F.timestamp_millis(F.col("_h") * HOUR_MS).alias("hour_start"),
                      F.coalesce("dispatched", F.lit(0)).alias("dispatched"),
                      F.coalesce("reporting", F.lit(0)).alias("reporting"), F.coalesce("pings", F.lit(0)).alias("pings"))


def dispatch_route_daily(sessions: DataFrame) -> DataFrame:
    """Per route and UTC day of session start: sessions, vehicles, scheduled service hours."""
    s = sessions.where(F.col("routeid").isNotNull())
    return (s.groupBy("routeid", floor_div("sessionstarttime", DAY_MS).alias("_day"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.countDistinct("vehicle_no").alias("vehicles"),
                 F.sum((F.col("sessionendtime") - F.col("sessionstarttime")) / 3_600_000).alias("service_hours"))
            .select("routeid", F.date_from_unix_date(F.col("_day").cast("int")).alias("day"), "sessions", "vehicles",
                    "service_hours"))


def off_session_pings(sessions: DataFrame, gps: DataFrame) -> DataFrame:
    """Per vehicle number and UTC day: valid ping rows inside and outside its sessions."""
    p = valid_pings(gps)
    j = SessionPingJoin(_as_dispatch(sessions), p, ping_cols=["vehicle_no", "timestamp"])
    ins = j.pings_in_sessions().groupBy("vehicle_no", floor_div("timestamp", DAY_MS).alias("_day")).agg(F.count(F.lit(1)).alias("inside"))
    tot = p.groupBy("vehicle_no", floor_div("timestamp", DAY_MS).alias("_day")).agg(F.count(F.lit(1)).alias("_all"))
    out = tot.join(ins, ["vehicle_no", "_day"], "left")
    return out.select("vehicle_no", F.date_from_unix_date(F.col("_day").cast("int")).alias("day"),
                      F.coalesce("inside", F.lit(0)).alias("inside"),
                      (F.col("_all") - F.coalesce("inside", F.lit(0))).alias("outside"))


# ---------------------------------------------------------------- jobs


class SessionInputs(Feeds):
    """Feeds plus the usable sessions and their dwell visits."""

    @property
    def sessions(self) -> DataFrame:
        return clean_sessions(self.dispatch)

    @property
    def at_stop(self) -> DataFrame:
        return at_stop_pings(self.sessions, self.gps, self.stops)

    @property
    def visits(self) -> DataFrame:
        return stop_dwell_times(self.sessions, self.gps, self.stops)


def stop_dwell_times_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return SessionInputs(spark, data_dir).visits


def session_edge_times_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = SessionInputs(spark, data_dir)
    return session_edge_times(f.visits, f.edges)


def headways_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return headways(SessionInputs(spark, data_dir).visits)


def headway_regularity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return headway_regularity(headways(SessionInputs(spark, data_dir).visits))


def route_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = SessionInputs(spark, data_dir)
    return route_coverage(f.sessions, f.at_stop, f.routes)


def session_ping_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = SessionInputs(spark, data_dir)
    return session_ping_stats(f.sessions, f.gps)


def session_route_mismatch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = SessionInputs(spark, data_dir)
    return session_route_mismatch(f.sessions, f.at_stop, f.routes)


def trip_segmentation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = SessionInputs(spark, data_dir)
    return trip_segmentation(f.visits, f.routes)


def sessions_without_pings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = SessionInputs(spark, data_dir)
    return sessions_without_pings(f.sessions, f.gps)


def overlapping_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return overlapping_sessions(SessionInputs(spark, data_dir).sessions)


def vehicle_utilization_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vehicle_utilization(SessionInputs(spark, data_dir).sessions)


def hourly_fleet_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = SessionInputs(spark, data_dir)
    return hourly_fleet_activity(f.sessions, f.gps)


def dispatch_route_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dispatch_route_daily(SessionInputs(spark, data_dir).sessions)


def off_session_pings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = SessionInputs(spark, data_dir)
    return off_session_pings(f.sessions, f.gps)
