"""Streaming activity counts from the chat log.

The chat log is read as a file stream, oldest file first. Counts must stay
exact when a row arrives days after it was sent, so no watermark drops late
rows: the state keeps every message id seen (for de-duplication) and one
running aggregate per key. Spark spreads that state over the cluster by key
hash, and the RocksDB state store keeps it on local disk, with a bounded share
of each executor's memory.

Every micro-batch opens and commits the state of all partitions, which costs the
same for one row as for a million. So a batch takes files up to a number of
bytes, not a number of files, and a log of many small files needs few batches.

Each micro-batch's updated rows are written to ``<out>/<name>/batch=<id>``;
rewriting a batch after a restart replaces the same folder, so the sink is
idempotent. A row of a later batch supersedes the same key of an earlier one,
and :func:`latest_rows` reads the table that way.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, FunnelConfig
from ..functions.text import is_sender, matches
from ..functions.timecols import event_time
from ..session import run_folder
from ..sources.schemas import MESSAGES


STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def message_stream(spark: SparkSession, base_dir: str, batch_bytes: int = 512 << 20) -> DataFrame:
    """``<base_dir>/messages.parquet`` (a file or a folder of parts) as a typed stream."""
    path = os.path.join(base_dir, "messages.parquet")
    reader = (spark.readStream.schema(MESSAGES).option("maxBytesPerTrigger", batch_bytes))
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(fs_path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", "messages.parquet").parquet(base_dir)


def _sink(out: str, name: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("_batch", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(os.path.join(out, name, f"batch={batch_id:010d}")))
    return write


def run_to_end(df: DataFrame, out: str, name: str, checkpoint: str) -> None:
    """Run ``df`` in update mode over every file available now, then stop."""
    conf = df.sparkSession.conf
    before = {key: conf.get(key, None) for key in STATE_STORE}
    try:
        # A query keeps the settings that it started with.
        for key, value in STATE_STORE.items():
            conf.set(key, value)
        query = (df.writeStream.outputMode("update").foreachBatch(_sink(out, name))
                 .option("checkpointLocation", os.path.join(checkpoint, name))
                 .trigger(availableNow=True).start())
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def latest_rows(spark: SparkSession, out: str, name: str, keys: list[str]) -> DataFrame:
    """The streamed table: for each key, its row from the latest batch that updated it."""
    rows = spark.read.parquet(os.path.join(out, name))
    values = [c for c in rows.columns if c not in (*keys, "_batch", "batch")]
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("_batch")).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def daily_activity_streams(stream: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG):
    """Two update-mode aggregates per tenant and day of ``sent_at``.

    ``counts``: distinct messages and distinct bot messages (copies dropped by
    message id). ``leads``: distinct non-null leads (copies dropped by the
    tenant-day-lead triple).
    """
    timed = stream.filter(F.col("sent_at").isNotNull()).withColumn("day", F.to_date("sent_at"))
    counts = (timed.dropDuplicates(["message_id"])
              .groupBy("tenant_id", "day")
              .agg(F.count("*").alias("messages"),
                   F.count_if(is_sender(F.col("sender_type"), cfg.bot_sender))
                   .alias("bot_messages")))
    leads = (timed.filter(F.col("lead_id").isNotNull()).select("tenant_id", "day", "lead_id")
             .dropDuplicates().groupBy("tenant_id", "day").agg(F.count("*").alias("leads")))
    return counts, leads


def stream_tenant_daily_activity(spark: SparkSession, base_dir: str,
                                 cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Run the daily activity stream to the end of the log and return its table."""
    folder = run_folder(spark, "daily-activity")
    out, checkpoint = os.path.join(folder, "tables"), os.path.join(folder, "checkpoints")
    counts, leads = daily_activity_streams(message_stream(spark, base_dir), cfg)
    run_to_end(counts, out, "counts", checkpoint)
    run_to_end(leads, out, "leads", checkpoint)
    keys = ["tenant_id", "day"]
    lead_rows = latest_rows(spark, out, "leads", keys)
    return (latest_rows(spark, out, "counts", keys).join(lead_rows, keys, "left")
            .select("tenant_id", "day", F.col("messages").cast("bigint"),
                    F.coalesce("leads", F.lit(0)).cast("bigint").alias("leads"),
                    F.col("bot_messages").cast("bigint")))


def first_ad_stream(stream: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Running earliest ad event time per tenant and lead."""
    return (stream.filter(F.col("lead_id").isNotNull() & matches(F.col("origin"),
                                                                  cfg.origin_pattern))
            .withColumn("event_at", event_time(F.col("sent_at"), F.col("created_at")))
            .filter(F.col("event_at").isNotNull())
            .groupBy("tenant_id", "lead_id").agg(F.min("event_at").alias("first_ad_at")))


def stream_new_ad_leads(spark: SparkSession, base_dir: str,
                        cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Run the first-ad stream to the end of the log; new ad leads per tenant and day.

    A late row can move a lead's first ad time to an earlier day; the lead
    table keeps only the latest (earliest-time) row per lead, so the day counts
    derived from it move with it.
    """
    folder = run_folder(spark, "new-ad-leads")
    out, checkpoint = os.path.join(folder, "tables"), os.path.join(folder, "checkpoints")
    run_to_end(first_ad_stream(message_stream(spark, base_dir), cfg), out, "first_ad",
               checkpoint)
    firsts = latest_rows(spark, out, "first_ad", ["tenant_id", "lead_id"])
    return (firsts.groupBy("tenant_id", F.to_date("first_ad_at").alias("day"))
            .agg(F.count("*").cast("bigint").alias("new_leads")))
