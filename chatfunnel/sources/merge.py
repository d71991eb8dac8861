"""Keyed tables that take later batches by upsert, safe to rerun or resume.

A table is a folder of versions ``v=<n>-batch=<id>``; each version is a full
copy of the table written by one Spark job, and counts only once the job's
output committer has written ``_SUCCESS`` into it. Merging a batch:

* if a complete version already carries the batch id, nothing happens (rerun);
* otherwise the current version minus the batch's ids, plus the batch (one row
  per id), is written as the next version. A stop during the write leaves an
  incomplete folder that readers ignore and the next attempt overwrites.

Paths go through the Hadoop file system of the session, so the same code works
on a local disk, HDFS or an object store.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from ..session import is_small

VERSION = re.compile(r"^v=(\d+)-batch=(.+)$")


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def complete_versions(spark: SparkSession, root: str) -> list[tuple[int, str, str]]:
    """``(version, batch_id, path)`` of every committed version, oldest first."""
    fs, jvm = _fs(spark, root)
    base = jvm.org.apache.hadoop.fs.Path(root)
    if not fs.exists(base):
        return []
    out = []
    for status in fs.listStatus(base):
        name = status.getPath().getName()
        m = VERSION.match(name)
        if m and status.isDirectory() and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append((int(m.group(1)), m.group(2), status.getPath().toString()))
    return sorted(out)


def read_current(spark: SparkSession, root: str, schema) -> DataFrame | None:
    """The latest committed version, or ``None`` for a table with none yet."""
    versions = complete_versions(spark, root)
    if not versions:
        return None
    return spark.read.schema(schema).parquet(versions[-1][2])


def merge_batch(spark: SparkSession, root: str, batch: DataFrame, key: str, batch_id: str,
                broadcast_rows: int = 1_000_000) -> DataFrame:
    """Upsert ``batch`` into the table at ``root`` by ``key`` and return the current table.

    The batch's keys are broadcast to the anti-join only when their count is
    below ``broadcast_rows``; larger batches go through a shuffle join.
    """
    if not re.fullmatch(r"[A-Za-z0-9_.-]+", batch_id):
        raise ValueError(f"batch id {batch_id!r} must be letters, digits, '.', '_' or '-'")
    schema = batch.schema
    versions = complete_versions(spark, root)
    if any(b == batch_id for _, b, _ in versions):
        return read_current(spark, root, schema)
    rows = batch.dropDuplicates([key])
    current = read_current(spark, root, schema)
    if current is None:
        merged = rows
    else:
        keys = rows.select(key)
        from pyspark.sql import functions as F
        if is_small(keys, broadcast_rows):
            keys = F.broadcast(keys)
        merged = current.join(keys, key, "left_anti").unionByName(rows)
    number = (versions[-1][0] + 1) if versions else 1
    target = f"{root.rstrip('/')}/v={number:08d}-batch={batch_id}"
    merged.write.mode("overwrite").parquet(target)
    return spark.read.schema(schema).parquet(target)
