"""Removing passages that occur more than once anywhere in a corpus.

Positions are compared by the rank of what follows them, at growing lengths,
and drop out as soon as they are unique. Ranks are hashes (only their equality
matters), and only anchor positions take part, which equal windows have at
equal offsets. An anchor's short gram comes first; where it repeats, the whole
context that its windows cover; where contexts of one gram differ, each window.
"""

import hashlib
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busclock.llm.anchors import anchors, window_hashes
from busclock.llm.links import whole_groups
from busclock.llm.tables import read_corpus, stored

# Different contexts of one gram that a task compares at once.
BLOCK = 4096
# An anchor's run of windows as one number: its first window and how many there are.
_COUNT_BITS = 16


def _bytes(text) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def _anchor_rows(texts: DataFrame, length: int) -> DataFrame:
    """``gram``, ``context``, ``id`` and ``run`` of every anchor."""
    def find(batches):
        for batch in batches:
            held, size = [], 0
            for i, text in zip(batch["id"], batch["text"]):
                gram, context, first, count, _ = anchors(_bytes(text), length, length // 4)
                held.append(pd.DataFrame({"gram": gram.view(np.int64), "context": context.view(np.int64), "id": i,
                                          "run": (first << _COUNT_BITS) + count}))
                size += len(gram)
                if size > 200_000:
                    yield pd.concat(held)
                    held, size = [], 0
            if held:
                yield pd.concat(held)
    return texts.mapInPandas(find, "gram bigint, context bigint, id bigint, run bigint")


def _packed(texts: DataFrame) -> DataFrame:
    """The texts compressed, for their way through a shuffle."""
    def pack(batches):
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"].array, "packed": [zlib.compress(_bytes(t).tobytes(), 1) for t in batch["text"]]})
    return texts.mapInPandas(pack, "id bigint, packed binary")


def repeated_runs(texts: DataFrame, length: int) -> DataFrame:
    """Runs of windows of ``length`` bytes that also start elsewhere: ``id`` and ``run``.

    ``texts`` has ``id`` (one per text; rows may repeat as a whole) and ``text``.
    """
    found = _anchor_rows(texts, length)
    grams = (found.groupBy("gram").agg(F.count(F.lit(1)).alias("n"), F.min("context").alias("lo"), F.max("context").alias("hi"))
             .where("n > 1").select("gram", (F.col("lo") != F.col("hi")).alias("differ")))
    repeated = stored(found.join(grams, "gram"), "anchors")
    alike = repeated.where("not differ").select("id", "run")

    contexts = stored(repeated.where("differ").groupBy("gram", "context")
                      .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "run")).alias("one")), "contexts")
    copied = repeated.where("differ").join(contexts.where("n > 1").select("gram", "context"), ["gram", "context"]).select("id", "run")

    # One text for each context; its bytes go to the task that holds the gram.
    parts = contexts.groupBy("gram").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("parts"))
    wanted = (contexts.join(parts, "gram").withColumn("part", F.pmod(F.xxhash64("context"), F.col("parts")).cast("int"))
              .groupBy(F.col("one.id").alias("id")).agg(F.collect_list(F.struct("gram", "parts", "part", "one.run", (F.col("n") > 1).alias("known"))).alias("cuts")))

    def cut(batches):
        for batch in batches:
            rows = []
            for i, packed, cuts in zip(batch["id"], batch["packed"], batch["cuts"]):
                data = zlib.decompress(packed)
                for c in cuts:
                    first, count = c["run"] >> _COUNT_BITS, c["run"] & ((1 << _COUNT_BITS) - 1)
                    rows.append((c["gram"], c["parts"], c["part"], i, c["run"], c["known"], data[first:first + count + length - 1]))
            yield pd.DataFrame(rows, columns=["gram", "parts", "part", "id", "run", "known", "bytes"])

    def compare(batches):
        for rows in whole_groups(batches, ["gram", "part"]):
            gram, part = rows["gram"].to_numpy(), rows["part"].to_numpy()
            edges = np.flatnonzero((gram[1:] != gram[:-1]) | (part[1:] != part[:-1])) + 1
            first = rows["run"].to_numpy() >> _COUNT_BITS
            hashes = [window_hashes(np.frombuffer(b, np.uint8), length, 0, len(b) - length + 1) for b in rows["bytes"]]
            out = []
            for lo, hi in zip([0, *edges], [*edges, len(rows)]):
                of = np.repeat(np.arange(lo, hi), [len(h) for h in hashes[lo:hi]])
                place = np.concatenate([np.arange(len(h)) for h in hashes[lo:hi]])
                values, back, counts = np.unique(np.concatenate(hashes[lo:hi]), return_inverse=True, return_counts=True)
                twice = counts[back] > 1
                open_ = np.flatnonzero(~twice) if rows["parts"].iloc[lo] > 1 else np.zeros(0, np.int64)
                ids = rows["id"].to_numpy()
                # Neighbouring repeated windows become one run.
                at = np.flatnonzero(twice)
                new = np.concatenate(([True], (at[1:] != at[:-1] + 1) | (of[at[1:]] != of[at[:-1]]))) if len(at) else np.zeros(0, bool)
                start = at[new]
                size = np.diff(np.concatenate((np.flatnonzero(new), [len(at)])))
                out.append(pd.DataFrame({"gram": gram[lo], "window": 0, "id": ids[of[start]], "seen": 0,
                                         "run": ((first[of[start]] + place[start]) << _COUNT_BITS) + size}))
                if rows["parts"].iloc[lo] > 1:
                    # The gram's other parts may hold the same windows.
                    out.append(pd.DataFrame({"gram": gram[lo], "window": values[back[open_]].view(np.int64), "id": ids[of[open_]],
                                             "seen": 1, "run": ((first[of[open_]] + place[open_]) << _COUNT_BITS) + 1}))
                    both = values[counts > 1].view(np.int64)
                    out.append(pd.DataFrame({"gram": gram[lo], "window": both, "id": 0, "seen": 2, "run": 0}))
            yield pd.concat(out)

    pieces = (wanted.join(_packed(texts), "id").mapInPandas(
        cut, "gram bigint, parts int, part int, id bigint, run bigint, known boolean, bytes binary"))
    judged = stored(pieces.repartition("gram", "part").sortWithinPartitions("gram", "part")
                    .mapInPandas(compare, "gram bigint, window bigint, id bigint, seen int, run bigint"), "judged")
    across = judged.where("seen > 0").groupBy("gram", "window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return (alike.union(copied).union(judged.where("seen = 0").select("id", "run"))
            .union(judged.where("seen = 1").join(across, ["gram", "window"]).select("id", "run")))


def without_repeats(docs: DataFrame, length: int = 200, text: str = "text", spans: str = "removed") -> DataFrame:
    """Add ``kept`` (binary) and ``removed`` (``array<struct<start, end>>``, byte offsets) to ``docs``.

    Every byte covered by a string of ``length`` bytes that also starts anywhere
    else, in the same text or another, is removed. Strings are judged on the
    input, so no copy of a passage stays. A null text counts as empty.
    """
    if length < 40:
        raise ValueError("repeated passages need at least 40 bytes")
    marked = docs.withColumn("_id", F.xxhash64(*[F.col(c) for c in docs.columns]))
    # Rows equal in all columns share an id, so each gets a number of its own in the search.
    texts = marked.select(F.col("_id").alias("id"), F.col(text).alias("text"))
    runs = repeated_runs(texts, length).groupBy("id").agg(F.collect_list("run").alias("_runs"))

    def keep(batches):
        for batch in batches:
            kept, removed = [], []
            for value, runs in zip(batch[text], batch["_runs"]):
                data = _bytes(value)
                if runs is None or not len(runs):
                    kept.append(data.tobytes())
                    removed.append([])
                    continue
                runs = np.asarray(runs, np.int64)
                first, count = runs >> _COUNT_BITS, runs & ((1 << _COUNT_BITS) - 1)
                depth = np.zeros(len(data) + 1, np.int64)
                np.add.at(depth, first, 1)
                np.add.at(depth, first + count + length - 1, -1)
                gone = np.concatenate(([False], np.cumsum(depth[:-1]) > 0, [False]))
                edges = np.flatnonzero(gone[1:] != gone[:-1])
                kept.append(data[~gone[1:-1]].tobytes())
                removed.append([{"start": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2])])
            batch["kept"], batch[spans] = kept, removed
            yield batch.drop(columns=["_id", "_runs"], errors="ignore")

    joined = marked.join(runs.withColumnRenamed("id", "_id"), "_id", "left")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return joined.mapInPandas(keep, f"{fields}, kept binary, `{spans}` array<struct<start: bigint, end: bigint>>")


def remove_repeats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 200-byte strings that the corpus repeats: sizes and a digest of what is left."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return without_repeats(docs).select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_bytes"),
        F.coalesce(F.aggregate("removed", F.lit(0).cast("bigint"), lambda a, s: a + s["end"] - s["start"]), F.lit(0)).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
