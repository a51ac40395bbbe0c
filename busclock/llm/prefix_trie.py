"""The trie of conversations that begin alike, and the tokens it saves.

Each conversation becomes a path of turn digests. Sorted by path and dealt out
by range, the conversations of one task are a connected part of the trie, which
is kept as balanced parentheses in bounded pieces. Only the nodes on the first
and the last path of a piece (its spines) can go on in other pieces; they are
merged afterwards, and all others are final at once.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from busclock.llm.parentheses import Parentheses
from busclock.llm.tables import WORD, stored
from busclock.operators.broadcasting import broadcast_if_small

# Bytes of a turn in a path: 12 of a hash of role and text, 4 for its number of words.
TURN = 16
# Turns of one piece, plus those of its last conversation.
PIECE_TURNS = 1 << 20
# A spine node carries its own numbers, which the merge adds up; a final node carries those of its subtree.
PIECES = ("piece bigint, spine int, node binary, parent binary, parent_conv bigint, conv bigint, depth bigint, words bigint, "
          "n_convs bigint, n_children bigint, n_leaves bigint, saved bigint, ends array<bigint>")


def conversation_paths(turns: DataFrame, conv: str, order: str, role: str, text: str, conversations: DataFrame = None) -> DataFrame:
    """``conv`` and ``path``: per conversation, 16 bytes for each of its turns in ``order`` (null first).

    Null roles and texts are empty. Turns with equal ``order`` are put in order
    of role and digest. ``conversations`` may list ids without turns, which get
    an empty path. A path is one value, so a conversation of a million turns
    takes 16 MB.
    """
    who, said = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    digest = F.concat(F.substring(F.md5(F.concat(F.length(who).cast("string"), F.lit(":"), who, said)), 1, 24),
                      F.lpad(F.hex(F.regexp_count(said, F.lit(WORD))), 8, "0"))
    taken = turns.select(F.col(conv).alias("conv"), F.struct(F.col(order).alias("at"), who.alias("who"), digest.alias("turn")).alias("t"))
    if conversations is not None:
        taken = taken.unionByName(conversations.select(F.col(conv).alias("conv")).distinct(), allowMissingColumns=True)
    return (taken.groupBy("conv").agg(F.sort_array(F.collect_list("t"))["turn"].alias("turns"))
            .select("conv", F.unhex(F.array_join("turns", "")).alias("path")))


def _spine(path: bytes) -> list:
    """An id for each prefix of a path, the empty one first."""
    digest, ids = hashlib.md5(), []
    ids.append(digest.digest())
    for at in range(0, len(path), TURN):
        digest.update(path[at:at + TURN])
        ids.append(digest.digest())
    return ids


def trie_piece(convs: np.ndarray, paths: list) -> dict:
    """The nodes of sorted conversations, in depth-first order, as columns of :data:`PIECES`."""
    n, lengths = len(paths), np.array([len(p) // TURN for p in paths])
    turns = np.frombuffer(b"".join(paths), dtype=">u8").reshape(-1, 2)
    ends = np.cumsum(lengths)
    starts = ends - lengths
    # How many turns each conversation shares with the one before.
    of = np.repeat(np.arange(n), lengths)
    depth = np.arange(len(turns)) - starts[of]
    known = (of > 0) & (depth < lengths[of - 1])
    known[known] = (turns[known] == turns[(starts[of - 1] + depth)[known]]).all(axis=1)
    news = np.append(np.flatnonzero(~known), len(turns))
    shared = np.minimum(news[np.searchsorted(news, starts)], ends) - starts
    steps = np.stack([np.append(0, lengths[:-1]) - shared, lengths - shared], axis=1).ravel()
    steps[0] = 0
    tree = Parentheses(np.concatenate([[1], np.repeat(np.arange(2 * n) % 2, steps), np.zeros(lengths[-1] + 1, int)]))
    opens, closes = tree.opens, tree.find_close(tree.opens)
    fresh = depth >= shared[of]
    depths = np.append(0, depth[fresh] + 1)
    words = np.append(0, (turns[fresh, 1] & np.uint64(0xFFFFFFFF)).astype(np.int64))
    # A node's conversations are those whose last turn is written before it closes.
    written = 1 + np.cumsum(steps)[1::2]
    first, last = np.searchsorted(written, opens + 1), np.searchsorted(written, closes, "right")
    n_convs = last - first
    smallest = np.minimum.reduceat(np.append(convs, 0), np.stack([first, last], axis=1).ravel())[::2]
    # Conversations that end at a node come first among its own.
    same = np.append(np.flatnonzero(np.append(True, steps.reshape(-1, 2)[1:].any(axis=1))), n)
    n_ends = np.where(lengths[first] == depths, same[np.searchsorted(same, first, "right")] - first, 0)
    # A node's parent is the last node before it that is one less deep.
    count = len(opens)
    by_depth = np.sort(depths * count + np.arange(count))
    parent = by_depth[np.maximum(np.searchsorted(by_depth, (depths - 1) * count + np.arange(count)) - 1, 0)] % count
    parent[0] = -1
    return {"depth": depths, "words": words, "n_convs": n_convs, "conv": smallest, "parent": parent, "first": first, "last": last, "n_ends": n_ends,
            "n_children": np.bincount(parent[1:], minlength=count), "n_leaves": tree.leaves(opens, closes),
            "size": (closes - opens + 1) // 2}


def _rows(piece: int, convs: np.ndarray, paths: list) -> pa.RecordBatch:
    """One piece as rows: its final nodes, and its two spines from the root down."""
    t = trie_piece(convs, paths)
    count = len(t["depth"])
    open_ = (t["first"] == 0) | (t["last"] == len(paths))
    below = np.concatenate([[0], np.cumsum(np.where(open_, 0, (t["n_convs"] - 1) * t["words"]))])
    saved = below[np.arange(count) + t["size"]] - below[:-1]
    # Spine nodes take over what hangs on them directly: final children and their subtrees.
    hangs = np.flatnonzero(~open_ & open_[t["parent"]])
    on = t["parent"][hangs]
    sums = {name: np.bincount(on, weights=values, minlength=count).astype(np.int64)
            for name, values in (("n_children", None), ("n_leaves", t["n_leaves"][hangs]), ("saved", saved[hangs]))}
    ids = np.full(count, None, dtype=object)
    spines = []
    for number, (at, side) in enumerate([(0, t["first"] == 0), (len(paths) - 1, t["last"] == len(paths))]):
        nodes = np.flatnonzero(side)
        ids[nodes] = _spine(paths[at])
        spines.append((number, nodes))
    final = np.flatnonzero(~open_)
    taken = np.concatenate([final, *(nodes for _, nodes in spines)])
    spine = np.concatenate([np.full(len(final), -1), *(np.full(len(nodes), number) for number, nodes in spines)])
    # A node on both spines brings its numbers only once.
    again = (spine == 1) & (t["first"][taken] == 0)
    value = lambda name: np.where(spine < 0, {**t, "saved": saved}[name][taken], np.where(again, 0, sums[name][taken]))
    parents = t["parent"][taken]
    of_spine = (parents >= 0) & open_[parents]
    counts = np.where(again, 0, t["n_ends"][taken])
    members = np.repeat(t["first"][taken] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
    columns = {
        "piece": np.full(len(taken), piece), "spine": spine, "node": pa.array(ids[taken], pa.binary()),
        "parent": pa.array(np.where(of_spine, ids[parents], None), pa.binary()),
        "parent_conv": pa.array(t["conv"][parents], pa.int64(), mask=of_spine | (parents < 0)),
        "conv": t["conv"][taken], "depth": t["depth"][taken], "words": t["words"][taken],
        "n_convs": np.where(again, 0, t["n_convs"][taken]), "n_children": value("n_children"), "n_leaves": value("n_leaves"), "saved": value("saved"),
        "ends": pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(convs[members], pa.int64()))}
    return pa.record_batch([c if isinstance(c, pa.Array) else pa.array(c, pa.int32() if n == "spine" else pa.int64()) for n, c in columns.items()],
                           list(columns))


def trie_pieces(paths: DataFrame) -> DataFrame:
    """Sort the conversations by path and write the trie piece by piece.

    Many conversations of one path are told apart by their id, so they spread
    over several tasks.
    """
    def build(batches):
        part, piece, convs, held, turns = TaskContext.get().partitionId(), 0, [], [], 0
        for batch in batches:
            for conv, path in zip(batch.column("conv").to_pylist(), batch.column("path").to_pylist()):
                convs.append(conv)
                held.append(path)
                turns += len(path) // TURN + 1
                if turns >= PIECE_TURNS:
                    yield _rows((part << 24) + piece, np.array(convs), held)
                    piece, convs, held, turns = piece + 1, [], [], 0
        if held:
            yield _rows((part << 24) + piece, np.array(convs), held)

    order = ["path", "conv"]
    dealt = paths.select(F.col("conv").cast("bigint").alias("conv"), "path").repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(dealt.mapInArrow(build, PIECES), "trie")


def merge_spines(pieces: DataFrame) -> DataFrame:
    """One row per node that lies on a spine, with the numbers of its whole subtree.

    A node's own numbers are given to one of the spines it lies on. Summed from
    the bottom of each spine up, they reach every ancestor exactly once.
    """
    spines = pieces.where("spine >= 0").drop("ends", "parent_conv")
    place = F.struct("piece", "spine")
    nodes = spines.groupBy("node").agg(
        F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.max("words").alias("words"), F.min("conv").alias("conv"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")], F.min(place).alias("owner"))
    joints = nodes.where(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("_p")).agg(F.count(F.lit(1)).alias("_joints"))
    nodes = (nodes.join(joints, F.col("node") == F.col("_p"), "left")
             .withColumn("n_children", F.col("n_children") + F.coalesce("_joints", F.lit(0)))
             .withColumn("n_leaves", F.col("n_leaves") + (F.col("n_children") == 0).cast("bigint"))
             .withColumn("saved", F.col("saved") + (F.col("n_convs") - 1) * F.col("words")).drop("_p", "_joints"))
    nodes = stored(nodes, "trie-spines")
    upwards = Window.partitionBy("piece", "spine").orderBy(F.desc("depth"))
    own = lambda c: F.when(place == F.col("owner"), F.col(c)).otherwise(0)
    sums = (spines.select("node", "piece", "spine").join(nodes.select("node", "depth", "owner", "n_leaves", "saved"), "node")
            .select("node", F.sum(own("n_leaves")).over(upwards).alias("n_leaves"), F.sum(own("saved")).over(upwards).alias("saved"))
            .groupBy("node").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved")))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv").alias("parent_conv"))
    return nodes.drop("n_leaves", "saved", "owner").join(sums, "node").join(above, "parent", "left")


def prefix_trie(paths: DataFrame) -> tuple:
    """The trie of :func:`conversation_paths`: its nodes, and which conversations end where.

    A node stands for a distinct beginning of conversations and is known by
    ``conv_id``, the smallest conversation that begins so, and ``depth``, its
    turns. Further columns: ``parent_conv_id`` (null for the root), ``n_convs``,
    ``n_children``, ``n_leaves``, and ``saved_tokens``: the words that need not be
    read again when each node's last turn is read once for all its conversations,
    over the whole subtree. The second table lists the conversations that end at
    a node in ``members``, ascending within and over its ``part`` s. Ids must be
    integers. Without conversations both tables are empty.
    """
    pieces = trie_pieces(paths)
    merged = stored(merge_spines(pieces), "trie-merged")
    spine = broadcast_if_small(merged.select(F.col("node").alias("_n"), F.col("conv").alias("_c")))
    final = (pieces.where("spine < 0").join(spine, F.col("parent") == F.col("_n"), "left")
             .withColumn("parent_conv", F.coalesce("parent_conv", "_c")))
    columns = [F.col("conv").alias("conv_id"), "depth", F.col("parent_conv").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
               F.col("saved").alias("saved_tokens")]
    ending = pieces.where(F.size("ends") > 0).join(spine, F.col("node") == F.col("_n"), "left")
    ends = ending.select(F.coalesce("_c", "conv").alias("conv_id"), "depth", F.col("piece").alias("part"), F.col("ends").alias("members"))
    return final.select(*columns).unionByName(merged.select(*columns)), ends


def member_digests(ends: DataFrame) -> DataFrame:
    """``ends_sha256`` of each node: SHA-256 of its members' ids, ascending and joined by commas.

    A digest needs its input in order, so one task reads a node's whole list, a
    part at a time and without keeping it.
    """
    def digest(batches):
        node, running = None, None
        for batch in batches:
            done = []
            for conv, depth, members in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "depth", "members"))):
                ids = ",".join(map(str, members)).encode()
                if (conv, depth) == node:
                    running.update(b"," + ids)
                else:
                    if node:
                        done.append((*node, running.hexdigest()))
                    node, running = (conv, depth), hashlib.sha256(ids)
            yield pa.RecordBatch.from_pylist([dict(zip(names, d)) for d in done], schema)
        if node:
            yield pa.RecordBatch.from_pylist([dict(zip(names, (*node, running.hexdigest())))], schema)

    names = ["conv_id", "depth", "ends_sha256"]
    schema = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("ends_sha256", pa.string())])
    return (ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "part")
            .mapInArrow(digest, "conv_id bigint, depth bigint, ends_sha256 string"))
