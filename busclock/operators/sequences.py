"""Per-key ordered sequences (device traces, visit chains) without unbounded window partitions.

A window over all rows of one device would put that device into a single
task, and one device may hold a large share of all rows. Rows are instead
windowed per (key, time bucket); the predecessor of a bucket's first row is
taken from the last row of the key's previous non-empty bucket, found from
one summary row per (key, bucket). Running counts are stitched the same way.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from busclock.functions.timecols import HOUR_MS, floor_div


def _join_null_safe(left: DataFrame, right: DataFrame, keys) -> DataFrame:
    """Left join on equal ``keys`` where null equals null (keys may hold nulls)."""
    r = right.select(*[F.col(c).alias("_j_" + c) if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col("_j_" + k))
        cond = c if cond is None else cond & c
    return left.join(r, cond, "left").drop(*["_j_" + k for k in keys])


def with_previous(df: DataFrame, keys, order, cols, time_col: str, bucket_ms: int = HOUR_MS,
                  prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for each of ``cols``: the value on the previous row of the key.

    Rows are ordered by ``order`` (a total order whose first column is the
    epoch-ms ``time_col``); the first row of each key gets nulls.
    """
    keys, order, cols = list(keys), list(order), list(cols)
    b = "_seq_bucket"
    t = df.withColumn(b, floor_div(time_col, bucket_ms))
    w = Window.partitionBy(*keys, b).orderBy(*order)
    for c in cols:
        t = t.withColumn(prefix + c, F.lag(c).over(w))
    t = t.withColumn("_seq_first", F.row_number().over(w) == 1)
    last = (t.groupBy(*keys, b).agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_last")))
    wb = Window.partitionBy(*keys).orderBy(b)
    carry = last.withColumn("_carry", F.lag("_last").over(wb)).drop("_last")
    t = _join_null_safe(t, carry, [*keys, b])
    for c in cols:
        t = t.withColumn(prefix + c, F.when(F.col("_seq_first"), F.col("_carry")[c]).otherwise(F.col(prefix + c)))
    return t.drop(b, "_seq_first", "_carry")


def running_count(df: DataFrame, keys, order, flag: str, time_col: str, out: str,
                  bucket_ms: int = HOUR_MS) -> DataFrame:
    """Add ``out``: the number of rows with ``flag`` true up to and including this row, per key."""
    keys, order = list(keys), list(order)
    b = "_seq_bucket"
    t = df.withColumn(b, floor_div(time_col, bucket_ms))
    w = (Window.partitionBy(*keys, b).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    t = t.withColumn("_local", F.sum(F.col(flag).cast("bigint")).over(w))
    per_bucket = t.groupBy(*keys, b).agg(F.sum(F.col(flag).cast("bigint")).alias("_n"))
    wb = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.withColumn("_before", F.coalesce(F.sum("_n").over(wb), F.lit(0))).drop("_n")
    t = _join_null_safe(t, offsets, [*keys, b])
    return t.withColumn(out, F.col("_before") + F.col("_local")).drop(b, "_local", "_before")
