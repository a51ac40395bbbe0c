"""Broadcast only behind a size check; otherwise let Spark shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row limit for broadcasting a side whose size is checked at run time.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, rows: int = None) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows.

    ``rows`` may pass a count already known. Above the limit the DataFrame is
    returned unmarked and Spark plans a shuffle join (AQE may still convert it).
    """
    n = df.count() if rows is None else rows
    return F.broadcast(df) if n <= max_rows else df
