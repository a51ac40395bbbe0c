"""Route stop sequences to numbered consecutive stop pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def adjacent_pairs(df: DataFrame, key: str, array_col: str, first: str = "source",
                   second: str = "destination", number: str = "seq_no") -> DataFrame:
    """A list of n items gives n - 1 rows (item i, item i + 1, i), numbered from 1.

    Lists of fewer than two items give no rows. Row-local (no shuffle), unlike
    a ``lead`` window over exploded items.
    """
    n = F.size(F.col(array_col))
    a = df.where(F.col(array_col).isNotNull() & (n > 1))
    zipped = F.arrays_zip(F.slice(F.col(array_col), 1, n - 1).alias("a"),
                          F.slice(F.col(array_col), 2, n - 1).alias("b"))
    return (a.select(key, F.posexplode(zipped).alias("_pos", "_pair"))
            .select(key, F.col("_pair.a").alias(first), F.col("_pair.b").alias(second),
                    (F.col("_pos") + 1).cast("bigint").alias(number)))


def route_edges(routes: DataFrame) -> DataFrame:
    """Each route's ``seq`` split at every single space (empty tokens kept) into numbered edges."""
    tokens = routes.select("route_id", F.split(F.col("seq"), " ", -1).alias("_tokens"))
    return adjacent_pairs(tokens, "route_id", "_tokens")
