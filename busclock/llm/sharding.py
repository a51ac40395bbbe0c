"""Rendezvous hashing of record keys over weighted shards."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from busclock.llm.running import with_running_total
from busclock.llm.tables import read_corpus, spread_key


def rendezvous_shard(key: Column, weights: list) -> Column:
    """The shard, 0 to ``len(weights) - 1``, that wins ``key``; a null key is a key like any other.

    Every shard draws a score from the key and its own number, and the highest
    wins. A further shard changes no other score, so it only takes records into
    itself; a shard's share follows its weight.
    """
    if not weights or any(w <= 0 for w in weights):
        raise ValueError("every shard needs a positive weight")
    scores = []
    for shard, weight in enumerate(weights):
        drawn = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
        uniform = (drawn.cast("double") + 0.5) / F.lit(float(1 << 53))
        scores.append(F.struct((F.lit(-float(weight)) / F.log(uniform)).alias("score"), F.lit(-shard).alias("order")))
    best = F.greatest(*scores) if len(scores) > 1 else scores[0]
    return (-best["order"]).cast("int")


def shard_records(df: DataFrame, key: str, weights: list, slot_ties: list = ()) -> DataFrame:
    """Add ``shard`` and ``slot``, the record's gapless place from 0 within its shard.

    Slots follow a hash of the key, so a shard is also shuffled. Records that
    repeat a key share its shard and are ordered by ``slot_ties``. An empty
    table gives an empty result.
    """
    keyed = (df.withColumn("shard", rendezvous_shard(F.col(key), weights))
             .withColumn("_place", spread_key(F.lit("slot"), F.col(key))).withColumn("_one", F.lit(1).cast("long")))
    return (with_running_total(keyed, "shard", "_place", "_one", [key, *slot_ties], "_upto")
            .withColumn("slot", F.col("_upto") - 1).drop("_upto", "_one", "_place"))


def shard_documents_job(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Every document's shard by its ``doc_id``, and the shard it would have with one more.

    ``size`` is the text's UTF-8 length plus 1; a null text counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_corpus(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return (shard_records(docs, "doc_id", [1.0] * shards, ["size", "text_crc32"])
            .withColumn("grown_shard", rendezvous_shard(F.col("doc_id"), [1.0] * (shards + 1)))
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"))
