"""Reading the raw feed tables and locating the shared output folder."""

import hashlib
import os
import uuid
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from busclock import schemas

RAW_SCHEMAS = {"gps_pings": schemas.RAW_GPS, "dispatch_sessions": schemas.RAW_DISPATCH,
               "stop_feeds": schemas.RAW_FEED, "route_feeds": schemas.RAW_FEED}

# Parts that a split is dealt into: rows take several times the room of the compressed file.
PARTS_OF_SPLIT = 8


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw feed table ``<data_dir>/<name>.parquet`` with its declared schema."""
    path = os.path.join(data_dir, f"{name}.parquet")
    schema = RAW_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def over_all_cores(df: DataFrame) -> DataFrame:
    """Deal the rows of a small input out again when it comes in fewer splits than there are cores.

    A file of a few megabytes is one split, and so one task however much is
    computed for each row. A large input has splits enough and is left alone.
    In between, the parts grow in number with the splits, so that none grows in size.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    return df.repartition(max(cores, splits * PARTS_OF_SPLIT)) if splits < cores else df


def read_if_exists(spark: SparkSession, path: str, schema=None):
    """The Parquet table at ``path``, or None where nothing has been written yet; other faults are raised."""
    try:
        return (spark.read.schema(schema) if schema is not None else spark.read).parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def workspace(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their tables and checkpoints below it so that every executor
    can reach them and a lost executor loses nothing already written.
    """
    sc = spark.sparkContext
    # The setting names the same folder in every session; Spark's own checkpoints go to a new one below it each time.
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
        # A single-machine session has no shared storage to name; its own disk is it.
        import tempfile
        path = tempfile.mkdtemp(prefix="busclock-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def job_folder(spark: SparkSession, job: str, fresh: bool = False, source: str = None) -> str:
    """Output folder of one job below the workspace.

    ``fresh`` makes a new unique one. ``source`` names the input: each input has
    its own folder, which a further run over it replaces.
    """
    base = f"{workspace(spark)}/busclock/{job}"
    if source is not None:
        base = f"{base}/{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}"
    return f"{base}/{uuid.uuid4().hex}" if fresh else base


@contextmanager
def freeing_shuffles(spark: SparkSession):
    """Within this block, an action's shuffle files are deleted once it ends.

    Otherwise they stay on the executors' disks until the driver next cleans
    its memory, so a job of many steps holds the shuffles of all of them.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the workspace and read it back.

    What several steps read is then computed once, and a lost executor never
    makes Spark repeat the steps before.
    """
    path = job_folder(df.sparkSession, name, fresh=True)
    with freeing_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Tables between the steps of one job, kept below the workspace until they are dropped."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.job = spark, job
        self.folders = {}

    def put(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to a new folder and read it back, which also cuts its lineage."""
        path = job_folder(self.spark, self.job, fresh=True)
        with freeing_shuffles(self.spark):
            df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self.folders[table] = path
        return table

    def drop(self, *tables: DataFrame):
        """Delete tables that ``put`` returned and nothing reads any more; all that are left, if none are named."""
        for table in tables or list(self.folders):
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folders.pop(table))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
