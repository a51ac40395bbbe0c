"""Graph algorithms over edge DataFrames, iterated over tables written each round.

Each round's result is written as Parquet below the shared workspace and read
back: that cuts the lineage (a lost executor never recomputes earlier rounds)
and gives the optimizer the real size of the table, whereas a checkpointed
plan keeps its ever-growing size estimate from round to round.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busclock.sources.tables import Scratch


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node id of its connected component.

    ``nodes`` has ``node``; ``edges`` has ``a`` and ``b`` (direction ignored).
    Each round hooks every edge's endpoints to the smaller of their labels,
    then jumps each label to its own label's label; labels only decrease and
    the fixpoint is the component minimum. Rounds are written out and go on
    until no label changes.
    """
    store = Scratch(nodes.sparkSession, "components")
    edges = store.put(edges.select("a", "b"))
    labels = store.put(nodes.select("node", F.col("node").alias("label")).distinct())
    while True:
        la = labels.select(F.col("node").alias("a"), F.col("label").alias("la"))
        lb = labels.select(F.col("node").alias("b"), F.col("label").alias("lb"))
        m = edges.join(la, "a").join(lb, "b").select("a", "b", F.least("la", "lb").alias("m"))
        proposals = (m.select(F.col("a").alias("node"), F.col("m").alias("label"))
                     .unionByName(m.select(F.col("b").alias("node"), F.col("m").alias("label"))))
        hooked = labels.unionByName(proposals).groupBy("node").agg(F.min("label").alias("label"))
        parent = hooked.select(F.col("node").alias("_p"), F.col("label").alias("_pl"))
        jumped = (hooked.join(parent, F.col("label") == F.col("_p"), "left")
                  .select("node", F.least("label", F.coalesce("_pl", "label")).alias("label")))
        new = store.put(jumped)
        changed = (new.join(labels.withColumnRenamed("label", "_old"), "node")
                   .where(F.col("label") != F.col("_old")).limit(1).count())
        store.drop(labels)
        labels = new
        if changed == 0:
            store.drop(edges)
            return labels


def bounded_shortest_paths(edges: DataFrame, origin: str, limit: float) -> DataFrame:
    """Shortest weighted paths from ``origin`` no longer than ``limit``; ties to the fewest edges.

    ``edges`` has ``src``, ``dst`` and a positive ``w``. Bellman-Ford rounds
    relax only from nodes improved in the previous round and drop any path
    longer than ``limit``, so the work stays within the reachable area.
    """
    spark = edges.sparkSession
    store = Scratch(spark, "paths")
    edges = store.put(edges.select("src", "dst", "w"))
    best = store.put(spark.createDataFrame([(origin, 0.0, 0)], "node string, minutes double, hops int"))
    frontier = best
    while True:
        cand = (frontier.join(edges, frontier["node"] == edges["src"])
                .select(F.col("dst").alias("node"), (F.col("minutes") + F.col("w")).alias("minutes"),
                        (F.col("hops") + 1).alias("hops"))
                .where(F.col("minutes") <= F.lit(limit)))
        cand = cand.groupBy("node").agg(F.min(F.struct("minutes", "hops")).alias("c"))
        cur = best.select("node", F.struct("minutes", "hops").alias("b"))
        improved = (cand.join(cur, "node", "left").where(F.col("b").isNull() | (F.col("c") < F.col("b")))
                    .select("node", F.col("c.minutes").alias("minutes"), F.col("c.hops").alias("hops")))
        improved = store.put(improved)
        if improved.limit(1).count() == 0:
            return best
        best = store.put(best.join(improved.select("node"), "node", "left_anti").unionByName(improved))
        frontier = improved
