"""Corpus preparation in five stages: quality, near-duplicates, repeated passages, source mix, token ids.

Each stage reads what the one before it kept, and its decisions take effect.
Rows are told apart by a hash of all their columns, since ids may repeat or be
null; rows equal in every column are one document.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busclock.llm.bpe import decode_column, default_tokenizer, encode_column
from busclock.llm.jaccard import similar_documents
from busclock.llm.mixing import mix_sources
from busclock.llm.quality import score_quality, trusted_documents
from busclock.llm.repeats import without_repeats
from busclock.llm.tables import WORD, read_corpus, stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _told_apart(docs: DataFrame) -> DataFrame:
    return docs.select(*COLUMNS).withColumn("_row", F.xxhash64(*COLUMNS))


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose perplexity under trusted text stays within their language's threshold."""
    rows = _told_apart(docs)
    good = trusted_documents(read_corpus(spark, sf_dir, "labels")).select("doc_id")
    trusted = rows.select("doc_id", "_row").join(good, "doc_id", "left_semi").select("_row")
    accepted = score_quality(rows, trusted, "_row").where("accepted").select("_row").distinct()
    return rows.join(accepted, "_row", "left_semi").select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    rows = _told_apart(docs)
    first = similar_documents(rows, "_row", 5, 80).where(F.col("_row") == F.col("component_id")).groupBy("_row").agg(F.count(F.lit(1)).alias("_n"))
    kept = rows.join(first, "_row")
    once = kept.where("_n > 1").dropDuplicates(["_row"])
    return kept.where("_n = 1").unionByName(once).select(*COLUMNS)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the 200-byte strings that the corpus repeats; those with nothing left go."""
    left = without_repeats(docs.select(*COLUMNS))
    text = F.when(F.size("removed") == 0, F.col("text")).otherwise(F.try_validate_utf8(F.col("kept").cast("string")))
    # A cut can fall inside a character; its bytes are then replaced.
    whole = F.coalesce(text, F.make_valid_utf8(F.col("kept").cast("string")))
    return (left.withColumn("text", whole).withColumn("n_chars", F.length("text").cast("bigint"))
            .where((F.size("removed") == 0) | (F.btrim("text") != "")).select(*COLUMNS))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    rows = _told_apart(docs)
    sizes = stored(rows.select("_row", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size")), "sizes")
    copies = mix_sources(sizes, "_row", "size", [3, 1, 2]).where("copies > 0").groupBy("_row").agg(F.sum("copies").cast("int").alias("_copies"))
    return (rows.dropDuplicates(["_row"]).join(copies, "_row")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*COLUMNS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, with a digest of the text they decode to.

    The ids are stored before they are decoded: in one pass, each core would run
    an encoder and a decoder side by side, with the memory of both.
    """
    coded = stored(encode_column(docs.select("doc_id", "lang", "source", "text"), default_tokenizer()).drop("text"), "token-ids")
    return decode_column(coded, default_tokenizer()).select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality", reject_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("mix", mix_by_source),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written and read again by the next."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
