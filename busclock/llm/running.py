"""Running totals over groups of any size, without one task per group."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Slices of one group's order. A group is summed slice by slice, so a source
# with a third of all rows still spreads over this many windows.
SLICE_BITS = 10


def with_running_total(df: DataFrame, group: str, key: str, value: str, ties: list, total: str,
                       of_group: DataFrame = None) -> DataFrame:
    """Add ``total``: the sum of ``value`` over the rows of ``group`` up to and including this one.

    Rows of a group are ordered by ``key``, a non-negative 63-bit hash, then by
    ``ties``. Null groups form one group. Slices of the key range are summed
    first (with partial sums before the shuffle); each row then needs only the
    rows of its own slice plus the total of the slices before it. The other
    columns of ``of_group``, which has one row per ``group``, are added too:
    they travel with the slice totals, so a large group is not joined by its
    name alone.
    """
    sliced = df.withColumn("_slice", F.shiftright(key, 63 - SLICE_BITS).cast("int"))
    before = Window.partitionBy("_g").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sliced.groupBy(F.col(group).alias("_g"), F.col("_slice").alias("_s")).agg(F.sum(value).alias("_sum"))
               .select("_g", "_s", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before")))
    if of_group is not None:
        offsets = offsets.join(of_group.withColumnRenamed(group, "_gg"), F.col("_g").eqNullSafe(F.col("_gg"))).drop("_gg")
    within = Window.partitionBy(group, "_slice").orderBy(key, *ties).rowsBetween(Window.unboundedPreceding, 0)
    return (sliced.join(offsets, F.col(group).eqNullSafe(F.col("_g")) & (F.col("_slice") == F.col("_s")))
            .withColumn(total, F.sum(value).over(within) + F.col("_before"))
            .drop("_g", "_s", "_before", "_slice"))
