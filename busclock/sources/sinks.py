"""Table writers. Every writer replaces its target and can be read back with a schema."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from busclock import schemas
from busclock.operators.broadcasting import broadcast_if_small
from busclock.sources.tables import saved

CSV_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "multiLine": "true", "lineSep": "\n"}
# A missing value is written as nothing and an empty text as two quotes. Read
# with a null marker that no text holds, the two stay apart.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\0"}
# Rows that one task writes of one partition key. Several such portions may meet in a task.
ROWS_PER_FILE = 1_000_000
# Rows of a CSV file. A text field may hold line breaks, so one task reads each file whole.
ROWS_PER_CSV = 1_000_000
# Put before text ids in folder names, which cannot tell an empty name from a missing one.
ID_PREFIX = "id-"


def _folders(schema: T.StructType, by: list) -> dict:
    """Name of the folder column of each partition column: its own for numbers and dates, a copy's for text."""
    return {c: f"by_{c}" if isinstance(schema[c].dataType, T.StringType) else c for c in by}


def write_partitioned(df: DataFrame, path: str, by, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write Parquet partitioned by ``by``, replacing the whole table.

    The rows of a key go to one task, so that it writes few files; a key with
    more than ``rows_per_file`` rows is dealt out in as many portions of that
    size. However large the table, a task gets about two such portions at most.
    ``df`` is read twice, first only for its key columns.
    """
    by = [by] if isinstance(by, str) else list(by)
    folders = _folders(df.schema, by)
    counts = saved(df.groupBy(*by).agg(F.count(F.lit(1)).alias("_rows")), "key-counts")
    rows, keys = counts.agg(F.sum("_rows"), F.count(F.lit(1))).first()
    # Many small keys are as much work as one large: writing a file takes its time.
    tasks = max(min(keys, df.sparkSession.sparkContext.defaultParallelism), (rows or 0) // rows_per_file, 1)
    kept = [c for c in df.columns if c not in by]
    named = lambda d: d.withColumns({f: F.concat(F.lit(ID_PREFIX), F.col(c)) for c, f in folders.items() if f != c})
    if rows and rows > rows_per_file:
        places = broadcast_if_small(_places(counts, by, rows, tasks, rows_per_file))
        dealt = df.join(places, reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in by]), "left")
        portion = F.pmod(F.monotonically_increasing_id(), F.col("_portions"))
        task = F.coalesce(F.floor(F.col("_start") + portion * F.col("_step")), F.pmod(F.xxhash64(*by), F.lit(tasks)))
        dealt = named(dealt.withColumn("_task", task.cast("int"))).repartitionById(tasks, "_task")
    else:
        dealt = named(df).repartition(tasks, *folders.values())
    dealt.select(*kept, *folders.values()).write.mode("overwrite").partitionBy(*folders.values()).parquet(path)


def _places(counts: DataFrame, by: list, rows: int, tasks: int, rows_per_file: int) -> DataFrame:
    """Where the rows of each key go that alone would be felt in a task: portion ``i`` to task ``_start + i * _step``.

    Hashing such keys would let several meet in one task, more of them the more
    there are. Laid end to end instead, they fill all tasks evenly. There are at most 16 for each task.
    """
    felt = counts.where(F.col("_rows") > rows / tasks / 16)
    laid = Window.orderBy(F.desc("_rows"), *by)
    share = F.sum("_rows").over(Window.partitionBy()) / tasks
    portions = F.ceil(F.col("_rows") / rows_per_file)
    return felt.select(*[F.col(c).alias(f"_{c}") for c in by], portions.alias("_portions"),
                       ((F.sum("_rows").over(laid) - F.col("_rows")) / share).alias("_start"),
                       (F.col("_rows") / portions / share).alias("_step"))


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType, by) -> DataFrame:
    """Read a table written by :func:`write_partitioned`; filters on ``by`` skip the other folders."""
    by = [by] if isinstance(by, str) else list(by)
    folders = _folders(schema, by)
    stored = T.StructType([T.StructField(folders.get(f.name, f.name), f.dataType) for f in schema.fields])
    value = lambda c: F.substring(folders[c], len(ID_PREFIX) + 1, 1 << 30).alias(c) if folders.get(c, c) != c else F.col(c)
    return spark.read.schema(stored).parquet(path).select(*[value(f.name) for f in schema.fields])


def write_csv(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_CSV) -> None:
    """Write comma-separated CSV with a header, replacing the folder.

    Quotes are doubled inside quoted fields and surrounding spaces are kept,
    so text with commas, quotes, padding or newlines reads back unchanged. A
    file has at most ``rows_per_file`` rows.
    """
    df.write.mode("overwrite").options(**CSV_OPTIONS).option("maxRecordsPerFile", rows_per_file).csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a folder written by :func:`write_csv` with a declared schema; empty text and null stay apart."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path).select(*schemas.names(schema))


def read_parquet(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a Parquet table with a declared schema, in schema column order."""
    return spark.read.schema(schema).parquet(path).select(*schemas.names(schema))
