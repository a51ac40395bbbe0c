"""Column-level table operators: reshaping, flattening and the at-stop flag."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def flag_at_stop(df: DataFrame, radius_km: float = 0.03, col: str = "distance", out: str = "is_stop") -> DataFrame:
    """``is_stop`` is true when the (rounded) distance is strictly below the radius; null gives false."""
    return df.withColumn(out, F.coalesce(F.col(col) < F.lit(radius_km), F.lit(False)))


def filter_at_stop(df: DataFrame, col: str = "is_stop") -> DataFrame:
    """Keep flagged rows; the flag column stays."""
    return df.where(F.col(col))
