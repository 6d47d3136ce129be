"""Session helpers: a local session for development, and shared output folders.

Jobs that write (table refreshes, deletes, ingest, graph export, streams) put their
output below the folder the cluster names in ``spark.checkpoint.dir``. That folder is
shared by all executors, so a lost executor's work can be recomputed and read back
anywhere. Only when the setting is missing do we fall back to the session's
warehouse folder, which clusters also configure as shared storage.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "shelfspark",
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with the settings this library is tuned for.

    Adaptive execution stays on so that shuffle partitions coalesce, skewed join
    partitions split, and small sides become broadcasts only once their real size is
    known at run time.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "256k")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for this library's outputs and stream checkpoints."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable, keeping a configured folder if there is one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    base = shared_dir(spark)
    sc.setCheckpointDir(f"{base}/rdd-checkpoints")
    return sc.getCheckpointDir()


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder below the shared folder, for one job's output."""
    return f"{shared_dir(spark)}/shelfspark/{name}-{uuid.uuid4().hex[:12]}"


def read_output(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Rows that earlier runs of a job wrote to ``path``; none before its first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
