"""Joining near-duplicate documents by the Jaccard similarity of their word shingles.

Documents with equal shingle sets form one class; links are sought between
classes. Two similar sets always share one of the shingles that come first in
a common order, and have sizes in one band, so each such shingle and band has
a tile of the classes that belong there. Within a tile hashed bitmaps bound the
overlap from above, and what passes is decided by intersecting sorted arrays.
"""

import math
import zlib
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busclock.llm.links import components, tiled, whole_groups
from busclock.llm.shingles import shingle_set
from busclock.llm.tables import read_corpus, stored
from busclock.operators.broadcasting import broadcast_if_small
from busclock.sources.tables import Scratch

# Shingles found in many documents come last in the common order, so that few
# documents meet over them. Only the order depends on this list, not the result.
COMMON_SHINGLES = 50_000
COMMON_SHARE = 0.002
BLOCK = 1024
# Shared shingles are sought, and tiles compared, in so many passes, each over
# its share of the shingles or lists: the disks then hold the shuffle of one pass at a time.
PASSES, TILE_PASSES = 8, 4
# Pairs, and words of bitmaps, that a task compares at a time.
PAIRS = 1_000_000
WORDS = 1_000_000


def common_shingles(docs: DataFrame, k: int) -> np.ndarray:
    """Up to COMMON_SHINGLES shingles that are frequent within some stretch of the table, most frequent first kept."""
    def frequent(batches):
        held, n = [], 0
        def out():
            values, counts = np.unique(np.concatenate(held), return_counts=True)
            often = counts >= max(8, COMMON_SHARE * n)
            return pd.DataFrame({"shingle": values[often].view(np.int64), "n": counts[often]})
        for batch in batches:
            for text in batch["text"]:
                held.append(shingle_set(text, k))
                n += 1
                if n == 5000:
                    yield out()
                    held, n = [], 0
        if held:
            yield out()
    found = (docs.select("text").mapInPandas(frequent, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))
             .orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES))
    return np.sort(np.array([r.shingle for r in found.select("shingle").collect()], np.int64).view(np.uint64))


def signature(shingles: np.ndarray) -> bytes:
    """Bitmap in which each shingle flips one bit; it has at least two bits per shingle, a power of two.

    Two bitmaps differ in no more bits than their sets differ in shingles.
    """
    bits = max(64, 1 << int(np.ceil(np.log2(2 * max(1, len(shingles))))))
    flips = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(flips.astype(np.uint8), bitorder="little").tobytes()


def profiles(docs: DataFrame, k: int, percent: int, common: np.ndarray) -> DataFrame:
    """Per document: ``id``, size ``n``, ``set_id`` (equal for equal sets), ``sig``, and the shingles it is found by."""
    def profile(batches):
        for batch in batches:
            rows = []
            for text in batch["text"]:
                s = shingle_set(text, k)
                n = len(s)
                first = n - -(-percent * n // 100) + 1 if n else 0
                if len(common) and n:
                    place = np.minimum(np.searchsorted(common, s), len(common) - 1)
                    late = common[place] == s
                    s_ordered = np.concatenate((s[~late], s[late]))
                else:
                    s_ordered = s
                rows.append((n, int(np.bitwise_xor.reduce(s * np.uint64(0x9E3779B97F4A7C15) ^ (s >> np.uint64(29)))) - 2**63 if n else 0,
                             signature(s), s_ordered[:first].view(np.int64)))
            out = pd.DataFrame(rows, columns=["n", "set_id", "sig", "first"])
            out.insert(0, "id", batch["id"].array)
            yield out
    return docs.select("id", "text").mapInPandas(profile, "id bigint, n int, set_id bigint, sig binary, first array<bigint>")


def size_bands(n, percent: int):
    """The two bands a size belongs to; sizes that can reach ``percent`` of similarity share at least one."""
    # A little wider than the ratio, so that rounding parts no pair at its very edge.
    width = 1.0001 * math.log(100 / percent) if percent < 100 else 1.0
    band = F.floor(F.log(n) / width).cast("int")
    return F.array(band, band + 1)


def may_link(n_a, n_b, differing, percent: int):
    """Whether sets of these sizes that differ in at least so many shingles can reach ``percent`` of similarity."""
    most = (n_a + n_b - differing) // 2
    return 100 * most >= percent * (n_a + n_b - most)


def _differing(a: bytes, b: bytes) -> int:
    """Bits in which two signatures differ, the longer one folded to the shorter's length."""
    x, y = int.from_bytes(a, "little"), int.from_bytes(b, "little")
    size = max(len(a), len(b))
    while size > min(len(a), len(b)):
        size //= 2
        low = (1 << (8 * size)) - 1
        x, y = ((x & low) ^ (x >> (8 * size)), y) if len(a) > len(b) else (x, (y & low) ^ (y >> (8 * size)))
    return (x ^ y).bit_count()


def verified(pairs: DataFrame, texts: DataFrame, k: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` of ids whose shingle sets are similar enough, by exact intersection.

    Pairs that share ``a`` are checked together, at most about BLOCK to a task's
    group, with the text of ``a`` sent once per group. Texts travel compressed.
    """
    parts = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("_parts"))
    dealt = pairs.join(parts, "a").withColumn("part", F.pmod(F.xxhash64("b"), F.col("_parts")).cast("int"))
    wanted = dealt.select("a", "part", F.col("b").alias("id"), F.lit(1).alias("other")).union(
        dealt.select("a", "part", F.col("a").alias("id"), F.lit(0).alias("other")).distinct())

    def packed(batches):
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"].array, "packed": [zlib.compress((t or "").encode("utf-8", "surrogatepass"), 1) for t in batch["text"]]})

    def check(batches):
        sets = lambda rows: [shingle_set(zlib.decompress(t).decode("utf-8", "surrogatepass"), k) for t in rows]
        own, of = None, None
        for batch in batches:
            links = []
            for a, part, i, other, s in zip(batch["a"], batch["part"], batch["id"], batch["other"], sets(batch["packed"])):
                if not other:
                    own, of = s, (a, part)
                    continue
                assert of == (a, part), "a group's first row holds its own text"
                at = np.minimum(np.searchsorted(own, s), len(own) - 1)
                both = int((own[at] == s).sum())
                if 100 * both >= percent * (len(own) + len(s) - both):
                    links.append((a, i))
            yield pd.DataFrame(links, columns=["a", "b"])

    # Few documents are in any pair: where their ids fit, the other texts stay out of the shuffle.
    needed = texts.select("id", "text").join(broadcast_if_small(wanted.select("id").distinct()), "id", "left_semi")
    found = wanted.join(needed.mapInPandas(packed, "id bigint, packed binary"), "id")
    return (found.repartition("a", "part").sortWithinPartitions("a", "part", "other")
            .mapInPandas(check, "a bigint, b bigint"))


def similar_documents(docs: DataFrame, key: str, k: int, percent: int, text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``key``, ``n_shingles`` and ``component_id``.

    Two documents link when they share at least ``percent`` % of the distinct
    shingles of ``k`` words that either has; ``component_id`` is the smallest
    key that links reach. A shorter text is one shingle; a text without words
    (or null) links with nothing. Rows that repeat a key with other texts are
    joined through it. Null keys keep a row of their own with a null component.
    """
    docs = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"))
    scratch = Scratch(docs.sparkSession, "corpus/similar")
    common = common_shingles(docs, k)
    profiled = scratch.put(profiles(docs, k, percent, common))
    shared = _shared_lists(profiled.where("n > 0 and id is not null"), percent, scratch)
    # One id stands for each class of equal sets.
    classes = scratch.put(profiled.where("n > 0 and id is not null").groupBy("set_id")
                          .agg(F.min("id").alias("rep"), F.first("n").alias("n"), F.first("sig").alias("sig")))
    known = stored(profiled.select("id", "n", "set_id"), "sizes")
    scratch.drop(profiled)

    # First the links to one class per list: they join most copies of a text
    # without looking at the pairs among them.
    size_a, size_b = classes.select(F.col("set_id").alias("centre"), F.col("rep").alias("a"), F.col("n").alias("n_a"), F.col("sig").alias("sig_a")), classes
    stars = (shared.where("set_id <> centre").select("centre", "set_id").distinct().join(size_a, "centre").join(size_b, "set_id")
             .where(100 * F.least("n", "n_a") >= percent * F.greatest("n", "n_a")))

    def bounded(batches):
        for batch in batches:
            keep = [bool(may_link(na, nb, _differing(x, y), percent)) for na, nb, x, y in
                    zip(batch["n_a"], batch["n"], batch["sig_a"], batch["sig"])]
            yield batch.loc[keep, ["a", "rep"]].rename(columns={"rep": "b"})

    near = stars.select("a", "rep", "n_a", "n", "sig_a", "sig").mapInPandas(bounded, "a bigint, b bigint")

    def checked(pairs):
        pairs = scratch.put(pairs)
        links = scratch.put(verified(pairs, docs, k, percent))
        scratch.drop(pairs)
        return links

    links = checked(near)
    # Then each class not joined so far to the most alike of another component,
    # and at last every pair that no link joins yet.
    for nearest in (True, False):
        joined = components(links)
        passes = [scratch.put(_open_pairs(shared.where(F.pmod("list", F.lit(TILE_PASSES)) == i), classes, joined, percent, nearest))
                  for i in range(TILE_PASSES)]
        links = links.union(checked(reduce(DataFrame.union, passes).distinct()))
        scratch.drop(*passes)
    merged = components(links)

    labels = stored(classes.join(merged, F.col("rep") == F.col("node"), "left").select("set_id", F.coalesce("label", "rep").alias("_component")), "components")
    scratch.drop()
    of_class = known.select("id", "n", F.when((F.col("n") > 0) & F.col("id").isNotNull(), F.col("set_id")).alias("set_id")).join(labels, "set_id", "left")
    return of_class.select(F.col("id").alias(key), F.col("n").cast("bigint").alias("n_shingles"), F.coalesce("_component", "id").alias("component_id"))


def _shared_lists(profiled: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Which classes (``set_id``) are on which ``list``, with its smallest class as ``centre``.

    A list holds the classes of one size band that one shingle finds; lists of
    one class are left out. Most shingles are found in one class only, so those
    go before the sizes are looked at.
    """
    found = []
    for i in range(PASSES):
        here = profiled.select("set_id", "n", F.explode(F.filter("first", lambda x: F.pmod(x, F.lit(PASSES)) == i)).alias("shingle"))
        met = here.groupBy("shingle").agg(F.min("set_id").alias("_min"), F.max("set_id").alias("_max")).where("_min <> _max")
        found.append(scratch.put(here.join(met.select("shingle"), "shingle").distinct()))
    banded = reduce(DataFrame.union, found).select("set_id", "shingle", F.explode(size_bands(F.col("n"), percent)).alias("band"))
    listed = banded.select("set_id", F.xxhash64("shingle", "band").alias("list"))
    lists = (listed.groupBy("list").agg(F.min("set_id").alias("centre"), F.max("set_id").alias("_max"))
             .where("centre <> _max").drop("_max"))
    shared = scratch.put(listed.join(lists, "list"))
    scratch.drop(*found)
    return shared


def _open_pairs(shared: DataFrame, classes: DataFrame, joined: DataFrame, percent: int, nearest: bool) -> DataFrame:
    """Pairs of classes in different components that share a list and whose sizes and bitmaps allow a link."""
    grouped = classes.join(joined, F.col("rep") == F.col("node"), "left").select(
        "set_id", "rep", "n", "sig", F.coalesce("label", "rep").alias("label"))
    members = shared.select("list", "set_id").join(grouped.select("set_id", "label"), "set_id")
    open_lists = (members.groupBy("list").agg(F.min("label").alias("_min"), F.max("label").alias("_max"))
                  .where("_min <> _max").select("list"))
    tiles = tiled(shared.select("list", "set_id").join(open_lists, "list"), ["list"], F.col("set_id"), BLOCK).join(grouped, "set_id")

    def compare(batches):
        for rows in whole_groups(batches, ["list", "tile"]):
            yield pd.DataFrame(_tile_pairs(rows, percent, nearest), columns=["a", "b"])

    return (tiles.select("list", "tile", "side", "label", "rep", "n", "sig").repartition("list", "tile")
            .sortWithinPartitions("list", "tile", "n").mapInPandas(compare, "a bigint, b bigint").distinct())


def _tile_pairs(rows: pd.DataFrame, percent: int, nearest: bool) -> np.ndarray:
    """Pairs of ids within the tiles of ``rows`` that no link joins yet and whose bitmaps allow a link.

    With ``nearest`` only the most alike partner of each row. In a tile of two
    blocks only rows of different sides meet; the others meet elsewhere. Every
    tile is compared at once: each row with the one after it, then the next,
    for as long as the tile lasts and, sizes being in order, the sizes allow a link.
    """
    group, tile, label, n, side = (rows[c].to_numpy(np.int64) for c in ("list", "tile", "label", "n", "side"))
    whole = tile // 1_000_000 == tile % 1_000_000
    of_class, reps = pd.factorize(rows["rep"])
    first = np.unique(of_class, return_index=True)[1]
    sizes, bitmaps = n[first], Bitmaps(rows["sig"].to_numpy()[first])
    best = np.full(len(rows), np.iinfo(np.int64).max)
    held, count, found = [], 0, [np.zeros((0, 2), np.int64)]

    def settle():
        x, y = np.concatenate([h[0] for h in held]), np.concatenate([h[1] for h in held])
        pairs, which = np.unique(np.minimum(of_class[x], of_class[y]) * len(reps) + np.maximum(of_class[x], of_class[y]), return_inverse=True)
        a, b = pairs // len(reps), pairs % len(reps)
        differing = bitmaps.differing(a, b)
        passed = may_link(sizes[a], sizes[b], differing, percent)
        if nearest:
            ok = passed[which]
            x, y, far = x[ok], y[ok], differing[which][ok] << 32
            np.minimum.at(best, x, far | y)
            np.minimum.at(best, y, far | x)
        else:
            found.append(np.stack((a[passed], b[passed]), 1))

    at, step = np.arange(len(rows)), 1
    while len(at):
        at = at[at + step < len(rows)]
        to = at + step
        on = (group[at] == group[to]) & (tile[at] == tile[to]) & (100 * n[at] >= percent * n[to])
        at, to, step = at[on], to[on], step + 1
        fits = (label[at] != label[to]) & (whole[at] | (side[at] != side[to]))
        held.append((at[fits], to[fits]))
        count += int(fits.sum())
        if count > PAIRS or not len(at):
            settle()
            held, count = [], 0
    if nearest:
        x = np.flatnonzero(best < np.iinfo(np.int64).max)
        found.append(np.stack((of_class[x], of_class[best[x] & 0xFFFFFFFF]), 1))
    return np.unique(np.sort(np.asarray(reps, np.int64)[np.concatenate(found)], axis=1), axis=0)


class Bitmaps:
    """Signatures of several classes, kept as one matrix for each length."""

    def __init__(self, signatures):
        self.length = np.array([len(s) // 8 for s in signatures], np.int64)
        self.place = np.zeros(len(signatures), np.int64)
        self.of = {}
        for size in np.unique(self.length):
            here = np.flatnonzero(self.length == size)
            self.place[here] = np.arange(len(here))
            self.of[size] = np.frombuffer(b"".join(signatures[i] for i in here), np.uint64).reshape(len(here), size)

    def differing(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Bits in which the classes ``a`` and ``b`` differ pair by pair, the longer bitmap folded to the shorter's length."""
        out = np.zeros(len(a), np.int64)
        longer = self.length[a] > self.length[b]
        a, b = np.where(longer, b, a), np.where(longer, a, b)
        kinds = self.length[a] * (1 << 32) + self.length[b]
        for kind in np.unique(kinds):
            short, long = int(kind) >> 32, int(kind) & 0xFFFFFFFF
            folded = np.bitwise_xor.reduce(self.of[long].reshape(-1, long // short, short), axis=1)
            here = np.flatnonzero(kinds == kind)
            for part in np.array_split(here, len(here) * short // WORDS + 1):
                out[part] = np.bitwise_count(self.of[short][self.place[a[part]]] ^ folded[self.place[b[part]]]).sum(1)
        return out


def similar_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share 85% of their four-word shingles."""
    return similar_documents(read_corpus(spark, data_dir, "documents"), "doc_id", 4, 85)
