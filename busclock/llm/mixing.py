"""Mixing sources to target weights by weighted fair queueing."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from busclock.llm.running import with_running_total
from busclock.llm.tables import WORD, read_corpus, spread_key, stored

# Steps of virtual finish time in which the mix is summed to find its end.
TIME_STEPS = 4096


def source_targets(sizes: DataFrame, weights: list, share: float, most: float) -> DataFrame:
    """Targets per source from ``sizes`` (``source``, ``source_size``): one row per source.

    Sources sorted by code point, null last, take ``weights`` in turn and share
    ``share`` times all sizes by weight. A target stops at ``most`` times its
    source's size; what is left over goes to the others by weight. Sorted by
    the level at which they fill up, a source is full when the level that the
    rest would reach lies above its own.
    """
    turn = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = (sizes.withColumn("weight", F.element_at(cycle, ((F.row_number().over(turn) - 1) % len(weights) + 1).cast("int")))
               .withColumn("cap", F.lit(float(most)) * F.col("source_size")))
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    rest = by_level.rowsBetween(0, Window.unboundedFollowing)
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    levels = (weighed.withColumn("_budget", F.sum("source_size").over(everything) * F.lit(float(share)))
              .withColumn("_level", (F.col("_budget") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(rest))
              .withColumn("_open", F.col("_level") * F.col("weight") < F.col("cap")))
    first_open = F.first(F.when(F.col("_open"), F.col("_level")), ignorenulls=True).over(
        by_level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return levels.select("source", "source_size", "weight", "_budget",
                         F.least("cap", F.coalesce(first_open * F.col("weight"), F.col("cap"))).alias("target"))


def mix_sources(df: DataFrame, key: str, size: str, weights: list, share: float = 1.5, most: int = 2) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``: how often the mix takes each row (0 to ``most``).

    A source's rows are shuffled by a hash of ``key`` and queue up ``most``
    times over. A row's virtual finish time is its source's running size
    divided by the source's target, so all sources reach their targets at
    time 1. The mix is the queue in order of finish time up to its total
    budget, and ends at a whole row. Rows without words take no room: they
    come with their neighbours. An empty table gives an empty result.
    """
    sized = df.withColumn("_place", spread_key(F.lit("mix"), F.col(key)))
    sources = source_targets(sized.groupBy("source").agg(F.sum(size).alias("source_size")), weights, share, most)
    queued = with_running_total(sized, "source", "_place", size, [key, size], "_upto", sources.drop("weight"))
    timed = stored(queued.withColumn("_finish", F.transform(F.sequence(F.lit(0), F.lit(most - 1)), lambda turn: F.when(
        F.col("target") > 0, (F.col("_upto") + turn * F.col("source_size")) / F.col("target")).otherwise(F.lit(0.0)))), "mix")
    step = lambda t: F.floor(F.least(t, F.lit(2.0)) * TIME_STEPS)
    entries = timed.select("_budget", F.col(size).alias("_size"), F.explode("_finish").alias("_at"))
    steps = (entries.groupBy(step(F.col("_at")).alias("_step")).agg(F.sum("_size").alias("_sum"), F.max("_budget").alias("_budget"))
             .withColumn("_end", F.sum("_sum").over(Window.orderBy("_step").rowsBetween(Window.unboundedPreceding, 0))))
    last = (steps.where(F.col("_end") > F.col("_budget")).groupBy()
            .agg(F.min(F.struct("_step", (F.col("_end") - F.col("_sum")).alias("start"))).alias("_cut")))
    # Only the step in which the budget ends is sorted row by row.
    ordered = Window.orderBy("_at").rangeBetween(Window.unboundedPreceding, 0)
    ends = (entries.join(F.broadcast(last), step(F.col("_at")) == F.col("_cut._step"))
            .withColumn("_end", F.sum("_size").over(ordered) + F.col("_cut.start")))
    cut = ends.groupBy().agg(F.max(F.when(F.col("_end") <= F.col("_budget"), F.col("_at"))).alias("_in"), F.min("_at").alias("_out"))
    # One row: the latest finish time inside the budget, or just below the first one outside it.
    until = cut.select(F.when(F.col("_in").isNotNull(), F.col("_in")).when(F.col("_out").isNotNull(), F.col("_out") * (1 - 1e-12))
                       .otherwise(F.lit(float("inf"))).alias("_until"), F.lit(0).alias("_one"))
    return (timed.withColumn("_one", F.lit(0)).join(F.broadcast(until), "_one")
            .withColumn("copies", F.size(F.filter("_finish", lambda t: t <= F.col("_until"))))
            .drop("_place", "_upto", "_finish", "_budget", "_one", "_until"))


def mix_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed by words: sources weigh 3, 1, 2 in turn and share 150% of all words."""
    docs = read_corpus(spark, data_dir, "documents").select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    return mix_sources(stored(docs, "sizes"), "doc_id", "size", [3, 1, 2]).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken"), "source", "copies")
