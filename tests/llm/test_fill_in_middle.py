"""Fill-in-the-middle texts against a plain Python statement of the rules."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from busclock.llm import fill_in_middle as fim
from busclock.llm.rank_index import PIECE, RankIndex, boundaries, fit

TOKENS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(key, text, seed=42):
    """n, form, prefix and middle length, and output, straight from the rules."""
    text = text or ""
    units = TOKENS.findall(text)
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, None)))
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


# Made-up texts: odd white space, letters outside the basic plane, markers and near-markers.
ODD = [None, "", " ", "\n\t ", "word", " word ", "a b c d", "x\x1cy z", "\U0001f68c bus \U0001f68c", "<P> in the text",
       "ends with <", "S> starts", "<S <M", "é" * 300 + " " + "ß " * 500, "one two three four five six seven " * 400]


def test_outputs_follow_the_rules_and_can_be_undone(spark):
    rows = [(i * 7919 + j, t) for i, t in enumerate(ODD) for j in range(12)] + [(None, "a null key"), (5, "same key"), (5, "same key")]
    df = spark.createDataFrame(rows, "id bigint, text string").withColumns({"form": F.lit(1), "output": F.lit("old"), "kept": F.lit("x")})
    got = fim.fill_in_middle(df, "id").withColumn("back", fim.restored(F.col("output"), F.col("form"))).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.id, r.text)
        assert r.back == (r.text or "") and r.kept == "x"
    assert {r.form for r in got} == {"plain", "spm", "psm"}


def test_a_stored_index_gives_new_cuts_without_the_words(spark):
    df = spark.createDataFrame([(i, "some words to cut " * i) for i in range(30)], "id int, text string")
    indexed = df.withColumn("at", fim.boundary_index("text"))
    got = {r.id: r.output for r in fim.fill_in_middle(indexed, "id", index="at", seed=7).collect()}
    assert got == {i: expected(i, "some words to cut " * i, 7)[4] for i in range(30)}


def test_an_empty_table_gives_no_rows(spark):
    assert fim.fill_in_middle(spark.createDataFrame([], "id int, text string"), "id").count() == 0


@pytest.mark.parametrize("text", [
    "", "   ", "w", "ab " * 3000, "x" * 50_000 + " y " * 9000 + "z" * 70_000, " " * 2000 + "end", "é à " * 2000 + "\n",
    # A word that crosses the border between two pieces, and one that ends there.
    "a" * (PIECE + 5) + " b", "a " * (PIECE // 2) + "b c", "a" * PIECE + " b"])
def test_the_index_finds_every_boundary(text):
    want = np.cumsum([0, *map(len, TOKENS.findall(text))])
    assert boundaries(text).tolist() == want.tolist()
    index = RankIndex(fit(boundaries(text)))
    step = max(1, len(want) // 5000)
    assert [index.offset(i) for i in range(0, len(want), step)] == want[::step].tolist()


def test_query_keeps_every_document(spark, sf_small):
    got = fim.fill_documents_job(spark, sf_small).collect()
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").collect()
    want = {d.doc_id: expected(d.doc_id, d.text) for d in docs}
    assert len(got) == len(docs)
    for r, d in ((r, want[r.doc_id]) for r in got):
        assert (r.n, r.form, r.prefix_chars, r.middle_chars) == d[:4]
        assert r.output_sha256 == hashlib.sha256(d[4].encode()).hexdigest()
    texts = {d.doc_id: hashlib.sha256((d.text or "").encode()).hexdigest() for d in docs}
    assert all(r.restored_sha256 == texts[r.doc_id] for r in got)
