"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class NoWorkFolderError(RuntimeError):
    """Raised when a job must write but the cluster names no shared folder."""


def work_root(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Jobs that persist tables, progress or stream state write below this folder,
    which every executor can reach; a machine-local temporary folder would be
    lost with its executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise NoWorkFolderError(
            "set spark.checkpoint.dir to a folder shared by the cluster")
    return root


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder below the work root for one run of a job."""
    return os.path.join(work_root(spark), label, uuid.uuid4().hex)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the SparkContext's checkpoint folder at the work root (idempotent)."""
    root = work_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(root, "checkpoints"))
    return root


def is_small(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows, counting no further than that."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast hint for a side whose size was checked; otherwise leave it to a shuffle."""
    return F.broadcast(df) if is_small(df, max_rows) else df
