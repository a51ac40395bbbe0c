"""Near-duplicate vectors through a pivot-permutation index.

Each vector is described by its nearest pivots. Inverted lists hold the vectors
that have two given pivots among them, so two vectors meet where they share at
least two; every pair that meets is verified by its cosine.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busclock.llm.links import components, tiled, whole_groups
from busclock.llm.tables import read_corpus, stored

# Pivots are chosen, far from each other, out of a sample of this many vectors.
SAMPLE = 4096
PIVOTS = 128
NEAREST = 5
APART = 0.8
BLOCK = 1024


def choose_pivots(vectors: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` rows of unit vectors, each the one least similar to those before it.

    No two are closer than APART: pivots within a group of near copies would
    order each copy's neighbours differently.
    """
    chosen, closest = [0], vectors @ vectors[0]
    while len(chosen) < count and closest.min() < APART:
        chosen.append(int(closest.argmin()))
        closest = np.maximum(closest, vectors @ vectors[chosen[-1]])
    return vectors[chosen]


def _postings(classes: DataFrame, pivots: dict, nearest: int) -> DataFrame:
    def post(batches):
        for batch in batches:
            out = []
            for dims, rows in batch.groupby(batch["v"].map(len)):
                x = np.stack(rows["v"].to_numpy()).astype(np.float64)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                near = np.sort(np.argsort(-(x @ pivots[dims].T), axis=1, kind="stable")[:, :nearest], axis=1)
                one = near.shape[1] == 1
                for i in range(near.shape[1]):
                    for j in range(i + (not one), near.shape[1]):
                        # Of all lists that two vectors share, the one of their two smallest shared pivots counts them.
                        out.append(pd.DataFrame({"label": rows["label"].array, "dims": dims, "p": near[:, i], "q": near[:, j],
                                                 "id": rows["id"].array, "copies": rows["copies"].array, "v": list(x),
                                                 "below": [[p for k, p in enumerate(r[:j]) if k != i] for r in near.tolist()]}))
            if out:
                yield pd.concat(out)
    return classes.mapInPandas(post, "label string, dims int, p int, q int, id bigint, copies bigint, v array<double>, below array<int>")


def _tile_links(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """Per vector with links in this tile: how many rows it links with, and the smallest id it reaches here."""
    x = np.stack(rows["v"].to_numpy())
    linked = x @ x.T >= least
    np.fill_diagonal(linked, False)
    at = np.flatnonzero(linked.any(1))
    if not len(at):
        return None
    linked = linked[np.ix_(at, at)]
    below = np.zeros((len(at), PIVOTS), np.float32)
    for i, pivots in enumerate(rows["below"].to_numpy()[at]):
        below[i, np.asarray(pivots, int)] = 1
    linked &= below @ below.T == 0
    side = rows["side"].to_numpy()[at]
    if rows["tile"].iloc[0] % 1_000_000 != rows["tile"].iloc[0] // 1_000_000:
        linked &= side[:, None] != side[None, :]
    ids, copies = rows["id"].to_numpy()[at], rows["copies"].to_numpy()[at]
    reached = ids.copy()
    while True:
        lower = np.minimum(reached, np.where(linked, reached[None, :], np.iinfo(np.int64).max).min(1))
        if (lower == reached).all():
            break
        reached = lower
    return pd.DataFrame({"id": ids, "links": linked @ copies, "reached": reached})[linked.any(1)]


def near_duplicates(df: DataFrame, key: str, vector: str, group: str, least: float = 0.98, sample: int = SAMPLE) -> DataFrame:
    """Per row of ``df``: ``key``, ``n_links``, ``component_id`` and ``kept``.

    Rows of one ``group`` link when their vectors' cosine is at least ``least``.
    Rows with a null group or key, and vectors that are null, empty, all zero or
    hold a null or non-finite number, link with nothing. Equal vectors are
    searched once and count as often as they occur. The pivots come from a
    sample of ``sample`` vectors; every vector is indexed.
    """
    fits = (F.col("_v").isNotNull() & F.col("_g").isNotNull() & F.col("_k").isNotNull()
            & F.forall("_v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("_v", lambda x: x != 0))
    rows = df.select(F.col(key).alias("_k"), F.col(vector).alias("_v"), F.col(group).cast("string").alias("_g"))
    rows = stored(rows.withColumn("_fits", F.coalesce(fits, F.lit(False))).withColumn("_h", F.xxhash64("_g", "_v")), "vectors")
    classes = stored(rows.where("_fits").groupBy(F.col("_g").alias("label"), F.col("_v").alias("v"), F.col("_h").alias("h"))
                     .agg(F.min("_k").cast("bigint").alias("id"), F.count(F.lit(1)).alias("copies")), "classes")
    drawn = {}
    for r in classes.select("v").orderBy(F.xxhash64("h", F.lit(1))).limit(sample).collect():
        drawn.setdefault(len(r.v), []).append(r.v)
    sizes = [r.n for r in classes.select(F.size("v").alias("n")).distinct().limit(1000).collect()]
    pivots = {}
    for n in sizes:
        x = np.array(drawn.get(n, np.eye(n)[:PIVOTS]), np.float64)
        pivots[n] = choose_pivots(x / np.linalg.norm(x, axis=1, keepdims=True), PIVOTS)
    lists = ["label", "dims", "p", "q"]
    posted = stored(_postings(classes.select("label", "v", "id", "copies"), pivots, NEAREST), "postings")

    def compare(batches):
        for held in whole_groups(batches, [*lists, "tile"]):
            found = [t for _, tile in held.groupby([*lists, "tile"], sort=False) if len(tile) > 1 and (t := _tile_links(tile, least)) is not None]
            if found:
                yield pd.concat(found)

    meets = stored(tiled(posted, lists, F.col("id"), BLOCK).repartition(*lists, "tile").sortWithinPartitions(*lists, "tile")
                   .mapInPandas(compare, "id bigint, links bigint, reached bigint"), "links")
    joined = components(meets.where("id <> reached").select(F.col("id").alias("a"), F.col("reached").alias("b")))
    counts = meets.groupBy("id").agg(F.sum("links").alias("links"))
    of_class = (classes.select("label", "h", "id", "copies").join(counts, "id", "left")
                .join(joined.withColumnRenamed("node", "id").withColumnRenamed("label", "component"), "id", "left")
                .select(F.col("label").alias("_g"), F.col("h").alias("_h"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("_links"),
                        F.coalesce("component", "id").alias("_component"), F.lit(True).alias("_fits")))
    return (rows.select("_k", "_g", "_h", "_fits").join(of_class, ["_g", "_h", "_fits"], "left")
            .select(F.col("_k").alias(key), F.coalesce("_links", F.lit(0)).cast("bigint").alias("n_links"),
                    F.coalesce("_component", F.col("_k").cast("bigint")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True))))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate vectors of each label among all embeddings, at a cosine of 0.98."""
    return near_duplicates(read_corpus(spark, data_dir, "embeddings"), "vec_id", "embedding", "label")
