"""Loading raw CRM files into typed, de-duplicated tables.

Every raw file is checked against the declared schema of its table: a file that
lacks a required column is rejected before anything is written, and files may
differ in column order, types and extra columns. Copies are dropped
by the table's id and the result is written below the cluster's shared work
folder. Values are kept exactly as read: no trimming, re-casing or Unicode
normalisation; rows with missing leads, blank text or missing times stay, since
reports decide what to count.

Dropping copies shuffles on the id, which is unique up to copies and so spreads
evenly whatever the skew of tenants or leads.
"""

from __future__ import annotations

import os
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import run_folder
from .schemas import MESSAGES, TABLE_SCHEMAS
from .tables import conform

TABLE_KEYS = {"messages": "message_id", "appointments": "appointment_id",
              "prospects": "prospect_id"}


def files_by_schema(raw: DataFrame, readers: int = 16) -> dict[str, list[str]]:
    """The files below ``raw`` grouped by their own schema, as JSON.

    Spark tasks read the file footers, ``readers`` files at a time; no data is read.
    """
    files = sorted(unquote(f) for f in raw.inputFiles())
    groups = defaultdict(list)
    with ThreadPoolExecutor(readers) as pool:
        for file, schema in zip(files, pool.map(lambda f: raw.sparkSession.read.parquet(f).schema.json(), files), strict=True):
            groups[schema].append(file)
    return groups


def read_raw(spark: SparkSession, paths: str | list[str], table: str) -> DataFrame:
    """Raw files of ``table``, each conformed to its declared schema (missing columns rejected).

    Columns that only the folders' names hold, as in ``tenant_id=8``, count as present
    (if the files differ, only below a single path).
    """
    roots = [paths] if isinstance(paths, str) else paths
    raw = spark.read.parquet(*roots)
    groups = files_by_schema(raw)
    if len(groups) < 2:
        return conform(raw, TABLE_SCHEMAS[table], table)

    def read(files: list[str]) -> DataFrame:
        in_folders = len(roots) == 1 and "=" in files[0]
        return (spark.read.option("basePath", roots[0]) if in_folders else spark.read).parquet(*files)
    return reduce(DataFrame.unionByName, [
        conform(read(files), TABLE_SCHEMAS[table], f"{table}, {files[0]}") for files in groups.values()])


def dedupe(df: DataFrame, table: str) -> DataFrame:
    """One row per id; copies are identical, so any copy will do."""
    return df.dropDuplicates([TABLE_KEYS[table]])


def write_messages(df: DataFrame, target: str) -> None:
    """Write messages partitioned by tenant and month of ``created_at``."""
    # Rebalancing gathers a tenant-month in few files, and still splits one that holds
    # a third of the log among many tasks.
    (df.withColumn("created_month", F.trunc(F.to_date("created_at"), "month"))
     .hint("rebalance", F.col("tenant_id"), F.col("created_month"))
     .write.mode("overwrite").option("maxRecordsPerFile", 5_000_000)
     .partitionBy("tenant_id", "created_month").parquet(target))


def read_messages(spark: SparkSession, target: str) -> DataFrame:
    """Read a message table written by :func:`write_messages`, columns in declared order."""
    schema = T.StructType([*MESSAGES.fields,
                           T.StructField("created_month", T.DateType(), True)])
    return spark.read.schema(schema).parquet(target).select(*MESSAGES.fieldNames())


def ingest_messages(spark: SparkSession, paths: str | list[str], target: str) -> DataFrame:
    """Load chat-log files into a typed message table at ``target`` and return it."""
    write_messages(dedupe(read_raw(spark, paths, "messages"), "messages"), target)
    return read_messages(spark, target)


def ingest_table(spark: SparkSession, paths: str | list[str], table: str,
                 target: str) -> DataFrame:
    """Load appointment or prospect files into a typed table at ``target`` and return it."""
    schema = TABLE_SCHEMAS[table]
    dedupe(read_raw(spark, paths, table), table).write.mode("overwrite").parquet(target)
    return spark.read.schema(schema).parquet(target)


def _raw_path(base_dir: str, table: str) -> str:
    return os.path.join(base_dir, f"{table}.parquet")


def ingest_messages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest ``<base_dir>/messages.parquet`` into a fresh table in the work folder."""
    return ingest_messages(spark, _raw_path(base_dir, "messages"),
                           run_folder(spark, "messages"))


def ingest_appointments_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest ``<base_dir>/appointments.parquet`` into a fresh table in the work folder."""
    return ingest_table(spark, _raw_path(base_dir, "appointments"), "appointments",
                        run_folder(spark, "appointments"))


def ingest_prospects_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest ``<base_dir>/prospects.parquet``; phones stay text exactly as given."""
    return ingest_table(spark, _raw_path(base_dir, "prospects"), "prospects",
                        run_folder(spark, "prospects"))

