"""The prefix trie against a plain dictionary of prefixes."""

import hashlib
import random
import re

import numpy as np
import pytest

from busclock.llm import prefix_trie as pt
from busclock.llm.parentheses import Parentheses


def brute_force(conversations):
    """Every node of the trie of ``{id: [(role, text), ...]}``, as rows of the operator plus the members that end there."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = set()
    for node, convs in members.items():
        under = [m for m in members if m[:len(node)] == node]
        childless = [m for m in under if not any(len(o) == len(m) + 1 and o[:-1] == m for o in under)]
        words = lambda m: len(re.findall(r"[^\x20\x09-\x0D]+", m[-1][1])) if m else 0
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                  sum(len(m) == len(node) + 1 for m in under), len(childless),
                  sum((len(members[m]) - 1) * words(m) for m in under), hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def computed(spark, conversations, repartition=None):
    turns = [(c, i, r, t) for c, ts in conversations.items() for i, (r, t) in enumerate(ts)]
    df = spark.createDataFrame(turns, "id bigint, nr int, who string, said string")
    ids = spark.createDataFrame([(c,) for c in conversations], "id bigint")
    nodes, ends = pt.prefix_trie(pt.conversation_paths(df, "id", "nr", "who", "said", ids))
    digests = {(r.conv_id, r.depth): r.ends_sha256 for r in pt.member_digests(ends).collect()}
    none = hashlib.sha256(b"").hexdigest()
    got = [(*r, digests.pop((r.conv_id, r.depth), none)) for r in nodes.collect()]
    assert not digests and len(got) == len(set(got))
    return set(got)


def made_up(seed, count, turns, texts):
    """Made-up chats of few different turns, so that many begin alike and some are equal."""
    rng = random.Random(seed)
    say = lambda: (rng.choice(["user", "bot"]), " ".join(["hi"] * rng.randint(0, texts)))
    return {i * 3 - 50: [say() for _ in range(rng.randint(0, turns))] for i in range(count)}


@pytest.mark.parametrize("piece_turns", [1, 6, 1 << 20])
def test_equals_brute_force(spark, monkeypatch, piece_turns):
    import sys
    from pyspark import cloudpickle
    monkeypatch.setattr(pt, "PIECE_TURNS", piece_turns)
    cloudpickle.register_pickle_by_value(sys.modules[pt.__name__])
    try:
        for chats in (made_up(1, 60, 5, 1), made_up(2, 120, 2, 2), {7: []}, {1: [], 2: [], 5: [("a", "b c")]},
                      {i: [("u", "same words here"), ("b", "again")] for i in range(40)}):
            assert computed(spark, chats) == brute_force(chats)
    finally:
        cloudpickle.unregister_pickle_by_value(sys.modules[pt.__name__])


def test_nulls_are_empty_and_come_first(spark):
    df = spark.createDataFrame([(1, 2, "u", "b"), (1, None, None, None), (1, 1, "u", "a"), (2, 0, "", ""), (2, 5, "u", "a")],
                               "id bigint, nr int, who string, said string")
    nodes, _ = pt.prefix_trie(pt.conversation_paths(df, "id", "nr", "who", "said"))
    assert {(r.conv_id, r.depth, r.n_convs) for r in nodes.collect()} == {(1, 0, 2), (1, 1, 2), (1, 2, 2), (1, 3, 1)}


def test_without_conversations_there_are_no_nodes(spark):
    nodes, ends = pt.prefix_trie(pt.conversation_paths(spark.createDataFrame([], "id bigint, nr int, who string, said string"), "id", "nr", "who", "said"))
    assert nodes.count() == 0 and pt.member_digests(ends).count() == 0


def test_closing_places():
    rng = random.Random(3)
    for size in (1, 2, 50, 700):
        bits, stack, match, left = [], [], {}, size
        while left or stack:
            if left and (not stack or rng.random() < 0.52):
                stack.append(len(bits))
                bits.append(1)
                left -= 1
            else:
                match[stack.pop()] = len(bits)
                bits.append(0)
        tree = Parentheses(np.array(bits))
        assert tree.find_close(tree.opens).tolist() == [match[i] for i in tree.opens.tolist()]
