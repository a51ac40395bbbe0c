"""Document fingerprints from closed syncmers over words."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from busclock.llm.neighbours import with_next
from busclock.llm.tables import read_corpus

SEPARATOR = r"[\x20\x09-\x0D]+"


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _word_hashes(text: Column) -> Column:
    """Hash of each word in order; null for a null text."""
    words = F.split(F.btrim(text, F.lit(" \t\n\x0b\x0c\r")), SEPARATOR)
    return let(words, lambda ws: F.when(ws[0] != "", F.transform(ws, lambda w: F.xxhash64(w)))
               .when(ws.isNotNull(), F.array().cast("array<bigint>")))


def _anchors(words: Column, k: int, make) -> Column:
    """``make(position, hash)`` for each closed syncmer of the word hashes, null for other positions."""
    def anchors(h: Column) -> Column:
        def run(first: Column, i: Column) -> Column:
            inner = [F.get(h, i + j) for j in range(1, k - 1)]
            last = F.get(h, i + (k - 1))
            smallest = F.least(*inner) if len(inner) > 1 else inner[0] if inner else first
            # A comparison with a missing word is null, so runs past the end are never chosen.
            chosen = (last <= smallest) | ((first <= smallest) & last.isNotNull())
            return F.when(chosen, make(i, F.xxhash64(first, *inner, last)))

        whole = F.aggregate(h, F.lit(0).cast("long"), lambda a, x: F.xxhash64(a, x))
        return F.when(F.size(h) >= k, F.transform(h, run)).otherwise(F.when(F.size(h) > 0, F.array(make(F.lit(0), whole))))

    return let(words, anchors)


def closed_syncmers(text: Column, k: int = 3) -> Column:
    """Anchors of a text: ``array<struct<pos int, hash bigint>>`` in text order.

    An anchor is a run of ``k`` words whose smallest word, by hash, is its
    first or last one. That depends on the run alone, so equal passages have
    equal anchors wherever they stand. ``pos`` is the index of the run's first
    word. A text of fewer than ``k`` words is one anchor; one without words, or
    a null text, gives null.
    """
    if k < 2:
        raise ValueError("a run needs at least two words")
    return F.array_compact(_anchors(_word_hashes(text), k, lambda pos, h: F.struct(pos.alias("pos"), h.alias("hash"))))


def fingerprint(text: Column, k: int = 3, keep: int = 64) -> Column:
    """The ``keep`` smallest anchor hashes, 8 hex digits each, in ascending order.

    Which anchors are kept depends on their hashes alone, so two fingerprints
    sample the same part of what their texts share. A null text is empty and
    an empty text has the fingerprint ``""``.
    """
    digits = _anchors(_word_hashes(text), k, lambda pos, h: F.shiftrightunsigned(h, 32))
    smallest = F.slice(F.sort_array(F.array_distinct(F.array_compact(digits))), 1, keep)
    return F.coalesce(F.array_join(F.transform(smallest, lambda h: F.lpad(F.lower(F.hex(h)), 8, "0")), ""), F.lit(""))


def likeness(a: Column, b: Column, keep: int = 64) -> Column:
    """Estimated share of anchors that two fingerprints' texts have in common, 0 to 1.

    Among the ``keep`` smallest hashes of both, the share found in each. Two
    empty fingerprints are alike (1); an empty one is unlike any other (0).
    """
    parts = lambda f: F.filter(F.split(f, "(?<=\\G.{8})"), lambda h: h != "")
    both = let(F.struct(parts(a).alias("a"), parts(b).alias("b")), lambda p: let(
        F.slice(F.sort_array(F.array_union(p["a"], p["b"])), 1, keep),
        lambda least: F.size(F.array_intersect(F.array_intersect(least, p["a"]), p["b"])) / F.size(least)))
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(both)


def fingerprint_documents(df: DataFrame, text: str = "text", **options) -> DataFrame:
    """Add ``anchors`` and ``fingerprint`` of the column ``text``."""
    return df.withColumn("anchors", closed_syncmers(F.col(text), options.get("k", 3))).withColumn(
        "fingerprint", fingerprint(F.col(text), **options))


def fingerprint_edits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of a half-rewritten copy of it, and how alike they are.

    In the copy, the last half of the characters is replaced by as many (or
    all) from the start of the next document by ``doc_id``; the last document
    borrows from the first.
    """
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    own = F.struct("text", fingerprint(F.col("text")).alias("fingerprint"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    pairs = with_next(docs, "doc_id", "text", own).drop("text").withColumn("n_chars", F.length("own.text").cast("long"))
    edited = F.concat(F.col("own.text").substr(F.lit(1), (F.col("n_chars") - half).cast("int")), F.col("next.text").substr(F.lit(1), half))
    printed = (pairs.select("doc_id", "n_chars", "own.fingerprint", F.col("next.fingerprint").alias("_next"), edited.alias("_edited"))
               .select("doc_id", "n_chars", F.sha2("_edited", 256).alias("edited_sha256"), "fingerprint",
                       fingerprint(F.col("_edited")).alias("edited_fingerprint"), "_next"))
    return printed.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                          likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                          likeness(F.col("fingerprint"), F.col("_next")).alias("near_next"))
