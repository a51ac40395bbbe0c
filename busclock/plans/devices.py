"""Device-level reports over the ping traces: gaps, activity periods, distance, speed jumps."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from busclock.functions.geo import haversine_km
from busclock.functions.timecols import DAY_MS, floor_div, utc_date
from busclock.operators.sequences import running_count, with_previous
from busclock.plans.pipeline import Feeds
from busclock.sources.feeds import valid_pings

DEVICE = ["vehicle_no", "imei"]
GAP_MS = 300_000
PERIOD_GAP_MS = 900_000
MAX_KMH = 120.0


def device_timestamps(gps: DataFrame) -> DataFrame:
    """Distinct timestamps of each device's valid pings."""
    return valid_pings(gps).select(*DEVICE, "timestamp").distinct()


def gps_gap_report(gps: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Silences longer than ``gap_ms`` between consecutive distinct timestamps of a device."""
    t = with_previous(device_timestamps(gps), DEVICE, ["timestamp"], ["timestamp"], "timestamp")
    gaps = t.where(F.col("prev_timestamp").isNotNull() & (F.col("timestamp") - F.col("prev_timestamp") > gap_ms))
    return gaps.select(*DEVICE, F.col("prev_timestamp").alias("gap_start"), F.col("timestamp").alias("gap_end"),
                       ((F.col("timestamp") - F.col("prev_timestamp")) / 1000).alias("gap_seconds"))


def device_activity_periods(gps: DataFrame, gap_ms: int = PERIOD_GAP_MS) -> DataFrame:
    """Activity periods of each device, split at silences over ``gap_ms``."""
    t = with_previous(device_timestamps(gps), DEVICE, ["timestamp"], ["timestamp"], "timestamp")
    t = t.withColumn("_new", F.col("prev_timestamp").isNull() | (F.col("timestamp") - F.col("prev_timestamp") > gap_ms))
    t = running_count(t, DEVICE, ["timestamp"], "_new", "timestamp", "period_no")
    return (t.groupBy(*DEVICE, "period_no")
            .agg(F.min("timestamp").alias("first_ping"), F.max("timestamp").alias("last_ping"),
                 F.count(F.lit(1)).alias("pings"))
            .select(*DEVICE, F.col("period_no").cast("int"), "first_ping", "last_ping", "pings"))


def device_positions(gps: DataFrame) -> DataFrame:
    """Distinct (timestamp, latitude, longitude) of each device's valid pings."""
    return valid_pings(gps).select(*DEVICE, "timestamp", "latitude", "longitude").distinct()


def vehicle_daily_distance(gps: DataFrame, max_kmh: float = MAX_KMH) -> DataFrame:
    """Kilometres per device and UTC day from consecutive same-day pings, impossible steps skipped."""
    order = ["timestamp", "latitude", "longitude"]
    p = with_previous(device_positions(gps), DEVICE, order, order, "timestamp")
    p = p.withColumn("_day", floor_div("timestamp", DAY_MS))
    km = haversine_km("prev_latitude", "prev_longitude", "latitude", "longitude")
    hours = (F.col("timestamp") - F.col("prev_timestamp")) / 3_600_000
    same_day = floor_div("prev_timestamp", DAY_MS) == F.col("_day")
    step = F.when(F.col("prev_timestamp").isNotNull() & same_day & (F.col("timestamp") > F.col("prev_timestamp"))
                  & (F.try_divide(km, hours) <= max_kmh), km)
    return (p.groupBy(*DEVICE, "_day").agg(F.coalesce(F.sum(step), F.lit(0.0)).alias("km"),
                                           F.count(F.lit(1)).alias("pings"))
            .select(*DEVICE, F.date_from_unix_date(F.col("_day").cast("int")).alias("day"), "km", "pings"))


def speed_outliers(gps: DataFrame, max_kmh: float = MAX_KMH) -> DataFrame:
    """Pings whose implied speed since the device's previous ping exceeds ``max_kmh``."""
    order = ["timestamp", "latitude", "longitude"]
    t = with_previous(device_positions(gps), DEVICE, order, order, "timestamp")
    km = haversine_km("prev_latitude", "prev_longitude", "latitude", "longitude")
    kmh = F.try_divide(km, (F.col("timestamp") - F.col("prev_timestamp")) / 3_600_000)
    t = t.where(F.col("prev_timestamp").isNotNull() & (F.col("timestamp") > F.col("prev_timestamp")))
    return (t.withColumn("implied_kmh", kmh).where(F.col("implied_kmh") > max_kmh)
            .select(*DEVICE, "timestamp", "latitude", "longitude", "prev_timestamp", "implied_kmh"))


# ---------------------------------------------------------------- jobs


def gps_gap_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return gps_gap_report(Feeds(spark, data_dir).gps)


def device_activity_periods_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return device_activity_periods(Feeds(spark, data_dir).gps)


def vehicle_daily_distance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vehicle_daily_distance(Feeds(spark, data_dir).gps)


def speed_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return speed_outliers(Feeds(spark, data_dir).gps)
