"""What buses did on their trips: ride times, punctuality, speeds, and the observed timetable as GTFS.

A trip runs from a visit at a terminal of the session's route to the next one,
with at least one other stop between.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from busclock.functions.geo import haversine_km
from busclock.functions.timecols import DAY_MS, utc_date, utc_hour
from busclock.operators.broadcasting import broadcast_if_small
from busclock.operators.nearest import located_stops
from busclock.plans.sessions import SESSION, SessionInputs, session_edge_times, trip_segmentation
from busclock.sources.sinks import write_csv
from busclock.sources.tables import saved

TRIP = [*SESSION, "trip_no"]


def trip_visits(visits: DataFrame, routes: DataFrame) -> DataFrame:
    """The stop visits of every trip, both terminals included, numbered from 1 in ``visit_no``.

    A visit at a terminal ends one trip and starts the next, so it can appear in
    both. All steps are windows over one session, which lasts a day at most.
    """
    tokens = F.split("seq", " ", -1)
    terminals = broadcast_if_small(routes.where(F.col("seq").isNotNull()).select(
        F.col("route_id").alias("_r"), tokens[0].alias("_first"), F.element_at(tokens, -1).alias("_last")))
    in_time = Window.partitionBy(*SESSION).orderBy("arrived", "departed", "stop_id")
    v = visits.join(terminals, F.col("routeid") == F.col("_r")).withColumn("_terminal", F.col("stop_id").isin(F.col("_first"), F.col("_last")))
    # Trip k runs from the k-th terminal visit to the next: terminals belong to the trip they end and the one they start.
    v = v.withColumns({"_place": F.row_number().over(in_time), "_leg": F.sum(F.col("_terminal").cast("int")).over(in_time)})
    v = v.withColumn("_leg", F.explode(F.when(F.col("_terminal"), F.array(F.col("_leg") - 1, F.col("_leg"))).otherwise(F.array("_leg"))))
    leg = Window.partitionBy(*SESSION, "_leg")
    whole = (F.col("_leg") > 0) & (F.sum(F.col("_terminal").cast("int")).over(leg) == 2) & (F.count(F.lit(1)).over(leg) > 2)
    return (v.withColumn("_whole", whole).where("_whole").select(
        *SESSION, F.dense_rank().over(Window.partitionBy(*SESSION).orderBy("_leg")).alias("trip_no"),
        F.row_number().over(leg.orderBy("_place")).alias("visit_no"), "stop_id", "arrived", "departed"))


def ride_time_matrix(trip_visits: DataFrame) -> DataFrame:
    """Median minutes on board between any two stops of a trip, and how many rides were seen.

    A ride leaves its source at the last visit before the destination, and ends
    at the first visit there: no visit at either stop lies between. So each
    visit meets only those up to the next visit at its own stop.
    """
    at_stop = Window.partitionBy(*TRIP, "stop_id").orderBy("visit_no")
    v = trip_visits.withColumns({"_next": F.lead("visit_no").over(at_stop), "_before": F.lag("visit_no").over(at_stop)})
    start = v.select(*TRIP, F.col("visit_no").alias("_from"), F.col("stop_id").alias("source"), F.col("departed").alias("_left"), "_next")
    end = v.select(*[F.col(c).alias("_" + c) for c in TRIP], F.col("visit_no").alias("_to"), F.col("stop_id").alias("destination"), "arrived", "_before")
    same_trip = [F.col(c) == F.col("_" + c) for c in TRIP]
    rides = start.join(end, [*same_trip, F.col("_from") < F.col("_to"), F.col("source") != F.col("destination"),
                             F.coalesce(F.col("_to") < F.col("_next"), F.lit(True)), F.coalesce(F.col("_from") > F.col("_before"), F.lit(True))])
    return rides.groupBy("source", "destination").agg(
        F.count(F.lit(1)).alias("rides"), F.median((F.col("arrived") - F.col("_left")) / 60000).alias("median_minutes"))


def route_punctuality(trips: DataFrame) -> DataFrame:
    """Spread of trip durations per route and UTC hour of departure: exact 0.1, 0.5 and 0.9 quantiles in minutes."""
    minutes = (F.col("arrived") - F.col("departed")) / 60000
    quantile = lambda q: F.percentile(minutes, q)
    return trips.groupBy("routeid", utc_hour("departed").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("trips"), quantile(0.1).alias("p10_minutes"), quantile(0.5).alias("median_minutes"), quantile(0.9).alias("p90_minutes"))


def edge_speed_profile(edge_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Median speed in km/h on every route edge by UTC hour of day, over edge times above zero."""
    at = broadcast_if_small(located_stops(stops))
    named = lambda name: at.select(F.col("stop_id").alias(name), F.col("lat_stop").alias(f"_{name}_lat"), F.col("lon_stop").alias(f"_{name}_lon"))
    km = haversine_km("_source_lat", "_source_lon", "_destination_lat", "_destination_lon")
    return (edge_times.where(F.col("minutes") > 0).join(named("source"), "source").join(named("destination"), "destination")
            .groupBy("routeid", "source", "destination", utc_hour("departed").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("measurements"), F.median(km / (F.col("minutes") / 60)).alias("median_kmh")))


def _clock(ms: Column, day: Column) -> Column:
    """Time since 00:00 UTC of ``day`` as HH:MM:SS; hours go on after 24."""
    seconds = F.floor((ms - F.unix_date(day).cast("bigint") * DAY_MS) / 1000)
    return F.format_string("%02d:%02d:%02d", F.floor(seconds / 3600), F.floor(seconds / 60) % 60, seconds % 60)


def stop_times(trip_visits: DataFrame) -> DataFrame:
    """One row per visit of a trip with its times on the clock of the day on which the trip departed.

    A trip departs when its first visit ends and arrives when its last one begins.
    """
    trip = Window.partitionBy(*TRIP).orderBy("visit_no").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    v = trip_visits.withColumns({"_last": F.max("visit_no").over(trip), "service_date": utc_date(F.first("departed").over(trip))})
    arrived = F.when(F.col("visit_no") == 1, F.col("departed")).otherwise(F.col("arrived"))
    departed = F.when(F.col("visit_no") == F.col("_last"), F.col("arrived")).otherwise(F.col("departed"))
    return v.select(*TRIP, F.md5(F.to_json(F.struct(*TRIP))).alias("trip_id"), "service_date", F.col("visit_no").alias("stop_sequence"), "stop_id",
                    _clock(arrived, F.col("service_date")).alias("arrival_time"), _clock(departed, F.col("service_date")).alias("departure_time"))


def gtfs_tables(times: DataFrame, stops: DataFrame, routes: DataFrame, agency: str = "busclock") -> dict:
    """The observed timetable as the tables of a GTFS feed, by their names.

    ``times`` come from :func:`stop_times`. The other tables list exactly the
    stops, routes, trips and days that occur there, so every id a table uses
    exists in its own.
    """
    service = F.date_format("service_date", "yyyyMMdd")
    trips = times.select("routeid", "trip_id", "service_date").distinct()
    used = times.select("stop_id").distinct()
    return {
        "agency": times.sparkSession.createDataFrame([(agency, agency, "https://example.org", "UTC")],
                                                     "agency_id string, agency_name string, agency_url string, agency_timezone string"),
        "stops": stops.join(used, "stop_id", "left_semi").select(
            "stop_id", F.coalesce("name", "stop_id").alias("stop_name"), F.col("lat_stop").alias("stop_lat"), F.col("lon_stop").alias("stop_lon")),
        "routes": routes.join(trips.select(F.col("routeid").alias("route_id")).distinct(), "route_id", "left_semi").select(
            "route_id", F.lit(agency).alias("agency_id"), F.coalesce("name", "route_id").alias("route_long_name"), F.lit(3).alias("route_type")),
        "trips": trips.select(F.col("routeid").alias("route_id"), service.alias("service_id"), "trip_id"),
        "calendar_dates": trips.select(service.alias("service_id"), service.alias("date"), F.lit(1).alias("exception_type")).distinct(),
        "stop_times": times.select("trip_id", "arrival_time", "departure_time", "stop_id", "stop_sequence"),
    }


# ---------------------------------------------------------------- jobs


def ride_time_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = SessionInputs(spark, data_dir)
    return ride_time_matrix(saved(trip_visits(f.visits, f.routes), "trip-visits"))


def route_punctuality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = SessionInputs(spark, data_dir)
    return route_punctuality(trip_segmentation(f.visits, f.routes))


def edge_speed_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = SessionInputs(spark, data_dir)
    return edge_speed_profile(session_edge_times(f.visits, f.edges), f.stops)


def gtfs_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the observed timetable as GTFS tables, one CSV folder each, and return its stop times with their trips."""
    f = SessionInputs(spark, data_dir)
    times = saved(stop_times(trip_visits(f.visits, f.routes)), "stop-times")
    for name, table in gtfs_tables(times, f.stops, f.routes).items():
        write_csv(table, f"{f.folder('gtfs_export')}/{name}")
    return times
