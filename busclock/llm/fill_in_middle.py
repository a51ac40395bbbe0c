"""Fill-in-the-middle training texts: a document cut in three, its middle moved to the end.

The cuts fall between tokens. Where a token ends is read from a small index of
the text (:mod:`busclock.llm.rank_index`), which can be stored with the
document: new cuts for a further epoch then need no new pass over the words.
"""

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from busclock.llm.rank_index import RankIndex, boundaries, fit
from busclock.llm.tables import read_corpus
from busclock.schemas import struct

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


@F.pandas_udf(T.BinaryType())
def boundary_index(text: pd.Series) -> pd.Series:
    """The boundary index of each text; a null text is empty."""
    return text.map(lambda t: fit(boundaries(t or "")))


@F.pandas_udf(struct(("n", T.LongType()), ("first", T.LongType()), ("second", T.LongType())))
def _cuts(index: pd.Series, a: pd.Series, b: pd.Series) -> pd.DataFrame:
    """Number of tokens, and the offsets of the boundaries that two draws fall on, in order."""
    rows = []
    for data, x, y in zip(index, a, b):
        ranks = RankIndex(data)
        x, y = sorted((int(x) % ranks.size, int(y) % ranks.size))
        rows.append((ranks.size - 1, ranks.offset(x), ranks.offset(y)))
    return pd.DataFrame(rows, columns=["n", "first", "second"])


def _draw(key: Column, seed: int, number: int) -> Column:
    """The ``number``-th 32-bit draw (from 0) for a key, the same on every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 1 + 8 * number, 8), 16, 10).cast("bigint")


def fill_in_middle(df: DataFrame, key: str, text: str = "text", index: str = None, seed: int = 42,
                   rate: int = 50, suffix_first: int = 80) -> DataFrame:
    """Add ``n`` (tokens), ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` to every row.

    ``rate`` percent of the texts are cut at two token boundaries drawn from
    the row's ``key`` and ``seed``; of those, ``suffix_first`` percent take the
    form ``spm`` (suffix, prefix, middle) and the others ``psm``. The rest, and
    texts that are empty or contain a marker, stay as they are (``plain``), with
    null lengths. A null text is empty, a null key counts as an empty one, and
    rows that share a key share their draws. ``index`` names a column made by
    :func:`boundary_index`; without it the index is made on the way. Columns of
    the added names are replaced; other columns stay.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    draws = [_draw(F.col(key), seed, i) for i in range(4)]
    cut = df.withColumn("_index", F.col(index) if index else boundary_index(whole))
    cut = cut.withColumn("_cuts", _cuts(F.col("_index"), draws[0], draws[1])).drop("_index")
    marked = whole.contains(PREFIX) | whole.contains(SUFFIX) | whole.contains(MIDDLE)
    form = (F.when((F.col("_cuts.n") == 0) | marked | (draws[2] % 100 >= rate), "plain")
            .when(draws[3] % 100 < suffix_first, "spm").otherwise("psm"))
    first, second = F.col("_cuts.first").cast("int"), F.col("_cuts.second").cast("int")
    prefix, middle = F.substring(whole, F.lit(1), first), F.substring(whole, first + 1, second - first)
    suffix = F.substring(whole, second + 1, F.length(whole))
    cut = cut.withColumn("_form", form).withColumn(
        "_output", F.when(F.col("_form") == "plain", whole)
        .when(F.col("_form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle)))
    moved = F.col("_form") != "plain"
    return cut.withColumns({
        "n": F.col("_cuts.n"), "form": F.col("_form"), "prefix_chars": F.when(moved, F.col("_cuts.first")),
        "middle_chars": F.when(moved, F.col("_cuts.second") - F.col("_cuts.first")), "output": F.col("_output"),
    }).drop("_cuts", "_form", "_output")


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    def between(start: str, end: str = None) -> Column:
        rest = F.substring(output, F.instr(output, start) + len(start), F.length(output))
        return F.substring(rest, F.lit(1), F.instr(rest, end) - 1) if end else rest
    return (F.when(form == "plain", output)
            .when(form == "spm", F.concat(between(PREFIX, MIDDLE), between(MIDDLE), between(SUFFIX, PREFIX)))
            .otherwise(F.concat(between(PREFIX, SUFFIX), between(MIDDLE), between(SUFFIX, MIDDLE))))


def fill_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in fill-in-the-middle form, as digests of the output and of the text rebuilt from it."""
    made = fill_in_middle(read_corpus(spark, data_dir, "documents").select("doc_id", "text"), "doc_id")
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
