"""Reading corpus tables, and storing intermediate results in the shared folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busclock.sources.tables import saved

# White space as the size and word rules of this package define it.
WORD = r"[^\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet`` as a DataFrame."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared workspace and read it back.

    Cuts the lineage: a lost executor never makes Spark repeat the steps
    before, and several readers share one computation.
    """
    return saved(df, f"corpus/{name}")


def spread_key(*columns) -> "F.Column":
    """A non-negative 63-bit hash of the columns, the same on every run."""
    return F.xxhash64(*columns).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
