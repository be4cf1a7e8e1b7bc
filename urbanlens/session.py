"""Session helpers: where jobs may write shared intermediate and output tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Written tables and streaming checkpoints go below it, never to a machine-local folder, so they
    survive the loss of an executor. Only a session with a local master and no such setting gets a
    new temporary folder of its own, which then also serves as its checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder that every executor can reach")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="urbanlens-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder when the context has none yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/rdd")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the shared root for one run of job ``name``."""
    return f"{shared_root(spark)}/urbanlens/{name}/{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, for steps that read it several times."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
