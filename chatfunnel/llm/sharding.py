"""Contiguous shards of documents with nearly equal sizes in bytes.

Documents are put in order of their ids. A global prefix sum of sizes, made
from per-partition totals, says where each document begins; the total cut at
equal targets gives the shards. No shard is off its target by more than the
documents that lie across its two ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatfunnel.llm.ranking import ranked


def byte_shards(docs: DataFrame, shards: int) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot for every row of `docs`.

    `size` is the text's UTF-8 bytes plus 1; a null text counts as empty.
    `slot` numbers a shard's rows from 0 without gaps, in the order of doc_id;
    rows without one come first, and repeated ones are ordered by size and
    checksum. Shards may be empty if there are few documents.
    """
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = ranked(sized, "doc_id", "size", "text_crc32", total=F.col("size"))
    everything = placed.agg(F.max(F.col("before") + F.col("size")).alias("bytes"))
    middle = F.col("before") + F.expr("size div 2")
    placed = (placed.crossJoin(F.broadcast(everything))
              .withColumn("shard", F.floor(middle / F.col("bytes") * shards).cast("int")).drop("before", "bytes"))
    heads = placed.groupBy("shard").agg(F.min("rank").alias("head"))
    return (placed.join(F.broadcast(heads), "shard")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("rank") - F.col("head")).alias("slot")))


def write_shards(docs: DataFrame, shards: int, folder: str) -> None:
    """Write the documents below `folder`, one sub-folder `shard=N` each; ids must not repeat."""
    places = byte_shards(docs, shards).select("doc_id", "shard")
    docs.join(places, "doc_id").repartitionByRange("shard", "doc_id").write.partitionBy("shard").parquet(folder)


def eight_byte_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    placed = byte_shards(spark.read.parquet(f"{base_dir}/documents.parquet"), 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
