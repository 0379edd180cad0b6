"""Session settings the jobs are designed for, and the shared checkpoint folder."""

import uuid

from pyspark.sql import SparkSession

# Settings that make the plans behave as intended at any scale: adaptive execution
# (runtime coalescing, skew splitting, broadcast only after measuring a side), UTC
# calendar, and the Parquet reader's vectorised path.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.enableVectorizedReader": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def builder(app_name: str = "shelfmark", master: str | None = None) -> SparkSession.Builder:
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    return b.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir`` or the context's
    checkpoint directory).  Streaming checkpoints and staged files go below it."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir (a folder shared by all executors) before running this job")
    return root.rstrip("/")


def job_folder(spark: SparkSession, name: str) -> str:
    """A new folder for what one run of a job writes: its tables and, of a streaming job, the checkpoint."""
    return f"{checkpoint_root(spark)}/streams/{name}-{uuid.uuid4().hex}"


def materialize(df, compression: str = "snappy"):
    """Write ``df`` as Parquet below the shared checkpoint folder and continue from the files.

    Used where a plan fans out (one intermediate read by several branches): the
    branches then read the written rows instead of re-deriving them, and the
    lineage a lost executor would have to replay ends here.  One job writes the
    rows once (``Dataset.checkpoint`` would compute them twice).
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/shelfmark-stage/{uuid.uuid4().hex}"
    df.write.option("compression", compression).parquet(path)
    return spark.read.parquet(path)
