"""Where jobs put intermediate and output folders.

Intermediate data goes under the session's checkpoint folder, which on a
cluster is the shared location named by ``spark.checkpoint.dir``. Only when a
session has none (a local run or a test) is a private folder created.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Uses the folder already set on the context, else ``spark.checkpoint.dir``.
    Only a local session with neither gets a private folder; a cluster session
    without a shared checkpoint folder is an error, because a machine-local
    folder is not visible to the other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="balcao-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint folder (not created)."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df``, written once to a fresh folder and read back, for results that several steps use."""
    folder = new_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)
