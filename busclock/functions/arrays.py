"""List <-> text conversions for route stop sequences."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_arrays(df: DataFrame, cols, sep: str = " ") -> DataFrame:
    """Join list columns into ``sep``-separated text; a null item is spelled ``null``.

    A null list stays null and an empty list gives the empty string.
    """
    return df.withColumns({c: F.array_join(F.col(c).cast("array<string>"), sep, "null") for c in cols})


def split_sequence(df: DataFrame, col: str = "seq", sep: str = " ", out: str = None) -> DataFrame:
    """Split text on every single separator, keeping empty tokens."""
    import re
    return df.withColumn(out or col, F.split(F.col(col), re.escape(sep), -1))
