"""Spark session settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "deskline",
                  shuffle_partitions: int | None = None, driver_memory: str | None = None) -> SparkSession:
    """A session with UTC time, adaptive execution and skew handling on.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` to the
    data (about 128 MB of shuffle data per partition); adaptive execution
    coalesces small partitions and splits skewed ones at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """All help-desk times are UTC; parse and print them that way."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that write state (tables, stream checkpoints, marks) put it there so
    that every executor and a restarted driver see it.  When the setting is
    unset on a local session, a fresh folder is made and registered; a
    cluster session without the setting is an error, since a machine-local
    folder would lose state when an executor is lost.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        return path
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="deskline-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a folder: the one the session
    names, or on a local session without one, a fresh scratch folder.  A
    cluster session without the setting is left alone; its first
    checkpoint then fails with Spark's own message."""
    if spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None):
        return
    if spark.sparkContext.master.startswith("local"):
        shared_dir(spark)


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job; Spark's
    writers create it on first write."""
    return f"{shared_dir(spark).rstrip('/')}/deskline-runs/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str, spark: SparkSession | None = None) -> DataFrame:
    """``df`` written as Parquet under the folder of ``spark.checkpoint.dir`` and read back.

    The written files cut the lineage, survive lost executors and give the
    planner the true size of the table, so it broadcasts only small ones.
    Later steps read only the columns that they need.  They run in the session
    ``spark``, which defaults to that of ``df``.
    """
    spark = spark or df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
