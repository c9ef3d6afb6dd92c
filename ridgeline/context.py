"""Where jobs keep intermediate and delivered files.

Jobs that materialise data (containers read back by later jobs, streaming progress, tables that cut a
long lineage) write below the folder named by ``spark.checkpoint.dir``, which on a cluster must be a
file system every executor can reach.  A local session without that setting gets a private folder, so
tests and single-machine runs work without configuration; a cluster session without it is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for job files, read from the session's settings."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the whole cluster")
        root = tempfile.mkdtemp(prefix="ridgeline-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the shared root for one run of a job."""
    return f"{shared_root(spark)}/ridgeline/{name}-{uuid.uuid4().hex}"
