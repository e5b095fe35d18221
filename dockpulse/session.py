"""Session-level helpers: the shared work folder and tables written to it."""

from __future__ import annotations

import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the deployment sets it to storage that every executor reaches;
    without it a job stops here, since executors would write to their own
    disks.  In a local session (tests, a laptop) a temporary folder takes its
    place, the same one for the whole application.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not _is_local(spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = _local_folder(spark.sparkContext.applicationId)
    return root.rstrip("/")


@cache
def _local_folder(application: str) -> str:
    return tempfile.mkdtemp(prefix="dockpulse-")


def _is_local(master: str) -> bool:
    """Whether driver and executors are one process (``local-cluster`` is not)."""
    return master == "local" or master.startswith("local[")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and return it as read from there.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
