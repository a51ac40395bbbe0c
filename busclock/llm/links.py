"""Components of links between records, and groups of sorted rows read in bulk."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busclock.operators.graph import connected_components


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest node it is connected with, for every node of the links ``a``-``b``."""
    nodes = links.select(F.col("a").alias("node")).union(links.select(F.col("b").alias("node"))).distinct()
    return connected_components(nodes, links)


def whole_groups(batches, keys: list):
    """Regroup batches of rows sorted by ``keys`` so that each yielded frame holds only whole groups.

    Far cheaper than one call per group where most groups have a few rows.
    Memory holds one batch plus one group, so callers bound the groups.
    """
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        if not len(rows):
            continue
        last = (rows[keys] == rows[keys].iloc[-1]).all(axis=1).to_numpy()
        start = len(rows) - int(last[::-1].argmin() or len(rows) * last.all())
        if start:
            yield rows.iloc[:start].reset_index(drop=True)
        rest = rows.iloc[start:].reset_index(drop=True)
    if rest is not None and len(rest):
        yield rest


def tiled(rows: DataFrame, keys: list, member, block: int) -> DataFrame:
    """Deal each group's rows to tiles so that every pair of its rows meets in one tile of at most 2 x ``block`` rows.

    Adds ``tile`` (text; null never) and ``side``: 0 for the tile's first block,
    1 for its second. Groups of up to ``block`` rows are one tile. ``member``
    is the column that decides a row's block.
    """
    sizes = rows.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("_blocks")).where("_blocks > 1")
    known = rows.join(sizes, keys, "left").withColumn("_blocks", F.coalesce("_blocks", F.lit(1)))
    own = known.withColumn("_own", F.pmod(F.xxhash64(F.lit("block"), member), F.col("_blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    return (own.withColumn("_other", other)
            .withColumn("tile", F.least("_own", "_other") * 1_000_000 + F.greatest("_own", "_other"))
            .withColumn("side", (F.col("_own") > F.col("_other")).cast("int")).drop("_blocks", "_own", "_other"))
