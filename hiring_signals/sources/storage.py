"""Where jobs put intermediate and scratch tables.

Work tables go under the session's checkpoint directory (``spark.checkpoint.dir``
or ``SparkContext.setCheckpointDir``), which on a cluster names shared storage
that survives the loss of an executor.  Only a local-mode session without one
gets a private temporary directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for work tables")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="hiring-signals-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/hiring-signals/{name}-{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any file system that Spark reads."""
    context = spark.sparkContext
    there = context._jvm.org.apache.hadoop.fs.Path(path)
    return there.getFileSystem(context._jsc.hadoopConfiguration()).exists(there)
