"""Where jobs keep their working files.

Jobs that write (archives, appends, marts, stream checkpoints) put their files
under the shared folder the cluster names in ``spark.checkpoint.dir``.  Only a
local session without that setting gets a private temporary folder, so tests
and single-machine runs work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a temporary one only when unset locally."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fxrates-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/fxrates-work/{label}-{uuid.uuid4().hex[:12]}"


def write_once(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a fresh work folder and read back.

    For results that several later steps use: they are computed once, and a
    lost executor does not lose them.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
