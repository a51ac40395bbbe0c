"""Corpus operators on small made-up texts, against brute force and exact round trips."""

import collections
import hashlib
import itertools
import random
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from busclock.llm import bpe, fingerprints, jaccard, repeats, token_counts

DOCS = "doc_id bigint, text string, lang string, source string, id int"


def words(rnd, n):
    return [rnd.choice("the of and river stone") + str(rnd.randint(0, 400)) for _ in range(n)]


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up documents: copies, near copies, a shared passage, short, blank and null texts, a repeated and a null id."""
    rnd = random.Random(3)
    base, passage = words(rnd, 300), words(rnd, 80)
    texts = [" ".join(base), " ".join(base), None, "", " \n ", "one", "ONE", "é" * 500, "a" * 700]
    for i in range(25):
        near = list(base)
        for _ in range(i):
            near[rnd.randrange(300)] = f"new{rnd.random()}"
        texts.append(" ".join(near))
        texts.append(" ".join(words(rnd, 20 + 4 * i) + passage + words(rnd, 30)))
    rows = [(i, t, "en", "s", i) for i, t in enumerate(texts)] + [(0, " ".join(base), "en", "s", 0), (None, "one", None, None, None)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def test_jaccard_components_match_all_pairs(corpus):
    rows = [(r.doc_id, re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").lower())) for r in corpus.where("doc_id is not null").collect()]
    sets = [(i, {tuple(w[j:j + 4]) for j in range(max(1, len(w) - 3))} if w else set()) for i, w in rows]
    label = {i: i for i, _ in sets}
    links = [(a, b) for (a, x), (b, y) in itertools.combinations(sets, 2) if x and y and 100 * len(x & y) >= 85 * len(x | y)]
    for _ in sets:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    want = collections.Counter((i, len(s), label[i]) for i, s in sets)
    got = jaccard.similar_documents(corpus, "doc_id", 4, 85)
    assert collections.Counter(tuple(r) for r in got.where("doc_id is not null").collect()) == want
    assert got.where("doc_id is null").collect()[0].component_id is None


def test_repeated_passages_match_all_windows(corpus):
    rows = [(r.doc_id, (r.text or "").encode()) for r in corpus.collect()]
    seen = collections.Counter(t[i:i + 200] for _, t in rows for i in range(len(t) - 199))
    want = collections.Counter()
    for key, t in rows:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - 199):
            gone[i:i + 200] |= seen[t[i:i + 200]] > 1
        want[key, bytes(np.frombuffer(t, np.uint8)[~gone])] += 1
    got = repeats.without_repeats(corpus).select("doc_id", "kept").collect()
    assert collections.Counter((r.doc_id, bytes(r.kept)) for r in got) == want


def test_bpe_agrees_with_the_library(corpus):
    library = Tokenizer.from_file(bpe.default_tokenizer())
    odd = corpus.unionByName(corpus.sparkSession.createDataFrame(
        [(900 + i, t, "en", "s", i) for i, t in enumerate(["<|endoftext|> Don't STOP", "ΑΣ ΣΑΣ 日本", "á  \x85 é\U0001f600", "<|startoftext"])], DOCS))
    for r in bpe.decode_column(bpe.encode_column(odd, bpe.default_tokenizer()), bpe.default_tokenizer()).collect():
        want = library.encode(r.text or "", add_special_tokens=False).ids
        assert r.ids == want and r.decoded == library.decode(want, skip_special_tokens=False)
    ids = {(r.doc_id, r.ids_sha256) for r in bpe.round_trip_digests(odd, bpe.default_tokenizer(), "doc_id").collect()}
    assert ids == {(r.doc_id, hashlib.sha256(" ".join(map(str, library.encode(r.text or "", add_special_tokens=False).ids)).encode()).hexdigest())
                   for r in odd.collect()}


def test_edited_counts_match_a_full_count():
    codec, rnd = bpe.load(bpe.default_tokenizer()), random.Random(5)
    for _ in range(200):
        text = "".join(rnd.choice(["ab", "the ", "x1 ", " ", "é", "don't "]) for _ in range(rnd.randint(0, 400)))
        tree = token_counts.CountTree(text, codec)
        for _ in range(4):
            at, cut, new = rnd.randint(0, len(text)), rnd.randint(0, 150), "".join(rnd.choice("a b'tz") for _ in range(8))
            tree.edit(at, cut, new)
            text = text[:at] + new + text[at + cut:]
            assert tree.total == len(codec.encode(text))


def test_syncmers_stay_where_texts_agree(spark):
    rnd = random.Random(8)
    a, b = words(rnd, 200), words(rnd, 200)
    df = spark.createDataFrame([(" ".join(a), " ".join(a[:100] + b[:100]), " ".join(b), "", "one word", None)], "a string, half string, b string, e string, s string, n string")
    row = df.select(*[fingerprints.fingerprint(F.col(c)).alias(c) for c in df.columns],
                    fingerprints.closed_syncmers(F.col("a")).alias("x"), fingerprints.closed_syncmers(F.col("half")).alias("y"))
    got = row.select("*", *[fingerprints.likeness(F.col("a"), F.col(c)).alias("l" + c) for c in df.columns]).first()
    assert got.la == 1 and 0.2 < got.lhalf < 0.5 and got.lb < 0.1 and got.le == 0 and got.e == got.n == "" and len(got.s) == 8
    early = lambda anchors: {(p.pos, p.hash) for p in anchors if p.pos <= 97}
    assert early(got.x) == early(got.y)


def test_token_stage_never_runs_two_python_steps_at_once(spark, corpus):
    ids = corpus_pipeline.tokenize(spark, corpus, "")
    assert ids._jdf.queryExecution().optimizedPlan().toString().count("MapInPandas") == 1
    codec = Tokenizer.from_file(bpe.default_tokenizer())
    texts = {r.doc_id: r.text or "" for r in corpus.where("id > 0").collect()}
    got = {r.doc_id: (r.n_tokens, list(r.ids)) for r in ids.where("doc_id > 0").collect()}
    assert got == {i: (len(e.ids), e.ids) for i, e in ((i, codec.encode(t, add_special_tokens=False)) for i, t in texts.items())}


def test_codec_passes_rows_on_in_small_portions():
    sizes = [len(rows) for rows in bpe._portions([pd.DataFrame({"text": ["a"] * 1201}), pd.DataFrame({"text": []})])]
    assert sum(sizes) == 1201 and max(sizes) <= bpe.PORTION
