"""Typing of the raw dispatch and GPS feeds (all text) into the raw layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busclock.functions.parsing import parse_decimal, parse_digits, parse_signed_integer
from busclock.sources.sinks import CSV_READ_OPTIONS


def apply_mapping(df: DataFrame, mapping) -> DataFrame:
    """Select, rename and cast in one step: ``[(source, target, type), ...]``.

    Unlisted columns are dropped. Source names may contain dots, colons or
    spaces. A failed cast gives null (``try_cast``) instead of failing.
    """
    cols = []
    for source, target, typ in mapping:
        c = F.col("`" + source.replace("`", "``") + "`")
        cols.append((c if typ in (None, "string") else c.try_cast(typ)).alias(target))
    return df.select(*cols)


def ingest_dispatch(raw: DataFrame) -> DataFrame:
    """Typed dispatch sessions: times and count become integers, ids stay text.

    One row per input row. A time or count is the integer its text spells when
    the text is ``-?digits``; anything else becomes null. Nothing else is checked.
    """
    return raw.select(
        F.col("userid"),
        parse_signed_integer("sessionstarttime").alias("sessionstarttime"),
        parse_signed_integer("sessionendtime").alias("sessionendtime"),
        F.col("routeid"),
        parse_signed_integer("count").alias("count"))


def ingest_gps(raw: DataFrame) -> DataFrame:
    """Typed GPS pings: device time and coordinates parsed, other fields copied.

    ``timestamp`` must be decimal digits only; coordinates must be plain
    decimals after trimming white space (no decimal comma, no NaN). Range is
    not checked here.
    """
    parsed = F.struct(parse_digits("timestamp").alias("timestamp"), parse_decimal("latitude").alias("latitude"),
                      parse_decimal("longitude").alias("longitude"))
    # Exploding the one result keeps filters on it from being planned as further parsing of the same texts.
    once = raw.select("vehicle_no", "imei", F.explode(F.array(parsed)).alias("_parsed"), "speed", "heading", "fix", "received_at")
    return once.select("vehicle_no", "imei", "_parsed.timestamp", "_parsed.latitude", "_parsed.longitude",
                       "speed", "heading", "fix", "received_at")


def valid_pings(gps: DataFrame) -> DataFrame:
    """Typed pings usable as positions: timestamp and both coordinates set, not both 0."""
    return gps.where(F.col("timestamp").isNotNull() & F.col("latitude").isNotNull()
                     & F.col("longitude").isNotNull()
                     & ~((F.col("latitude") == 0) & (F.col("longitude") == 0)))


def clean_sessions(dispatch: DataFrame, max_ms: int = 86_400_000) -> DataFrame:
    """Distinct usable sessions: both times set and start <= end <= start + max_ms.

    Longer sessions are export errors. ``userid`` is reported as ``vehicle_no``.
    """
    return (dispatch
            .where(F.col("sessionstarttime").isNotNull() & F.col("sessionendtime").isNotNull()
                   & (F.col("sessionstarttime") <= F.col("sessionendtime"))
                   & (F.col("sessionendtime") <= F.col("sessionstarttime") + F.lit(max_ms)))
            .select(F.col("userid").alias("vehicle_no"), "routeid", "sessionstarttime",
                    "sessionendtime")
            .distinct())


def read_csv_feed(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read a header CSV folder with every column as text; an empty text and a missing one stay apart.

    Quoted text may hold line breaks, which makes each file one task, so a large
    feed should come in many files. A feed known to hold none may turn
    ``multiline`` off.
    """
    return spark.read.options(**CSV_READ_OPTIONS).option("multiLine", multiline).csv(path)
