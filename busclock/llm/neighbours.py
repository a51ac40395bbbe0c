"""The next row in a table's order, without sorting the table in one task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# At most this many ranges; their first rows are the only ones sent to every task.
MAX_RANGES = 1024


def _range_of(key: Column, bounds: list) -> Column:
    """How many of the sorted ``bounds`` are at most ``key`` (0 for a null key), in two short searches."""
    if not bounds:
        return F.lit(0)
    stride = max(1, int(len(bounds) ** 0.5))
    fits = lambda b: b <= key
    coarse = F.size(F.filter(F.array(*[F.lit(b) for b in bounds[stride - 1::stride]]), fits)) * stride
    fine = F.size(F.filter(F.slice(F.array(*[F.lit(b) for b in bounds]), coarse + 1, F.lit(stride)), fits))
    return F.when(key.isNull(), 0).otherwise(coarse + fine)


def with_next(df: DataFrame, key: str, value: str, own: Column, rows_per_range: int = 5000) -> DataFrame:
    """Add ``own`` and ``next``: that expression for this row and for the row after it in ascending ``key``.

    The first row follows the last. Nulls come first; rows with equal keys are
    ordered by a hash of ``value``. ``own`` is computed once per row. The
    table is split into ranges at quantiles of the integer ``key`` and each is
    sorted on its own, closed by a copy of the next range's first row. A table
    of one row follows itself; an empty table gives an empty result.
    """
    n = df.count()
    ranges = min(MAX_RANGES, n // rows_per_range + 1)
    bounds = []
    if ranges > 1:
        cuts = [i / ranges for i in range(1, ranges)]
        bounds = sorted(set(df.agg(F.percentile_approx(key, cuts, F.lit(20 * ranges))).first()[0] or []))
    ranged = df.withColumn("_range", _range_of(F.col(key), bounds)).withColumn("_last", F.lit(0))
    firsts = ranged.groupBy("_range").agg(F.min(F.struct(F.col(key), F.xxhash64(value).alias("h"))).alias("_first"))
    around = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    closes = firsts.select("_first", F.coalesce(F.lag("_range").over(Window.orderBy("_range")), F.max("_range").over(around)).alias("_closes"))
    heads = (ranged.drop("_range", "_last")
             .join(F.broadcast(closes), F.col(key).eqNullSafe(F.col("_first")[key]) & (F.xxhash64(value) == F.col("_first.h")))
             .dropDuplicates(["_closes"]).drop("_first").withColumnRenamed("_closes", "_range").withColumn("_last", F.lit(1)))
    order = Window.partitionBy("_range").orderBy("_last", F.col(key).asc_nulls_first(), F.xxhash64(value))
    return (ranged.unionByName(heads).withColumn("own", own).withColumn("next", F.lead("own").over(order))
            .where(F.col("_last") == 0).drop("_range", "_last"))
