"""Padded training batches from optimal length buckets.

A batch pads its documents to one length. A dynamic program over the histogram
of all lengths chooses the bucket bounds that waste the fewest tokens. Within
a bucket, documents fill batches up to a token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatfunnel.llm.ranking import ranked

#: Pieces of up to six letters or three digits, and single signs: close to the number of sub-word tokens.
PIECES = r"\p{L}{1,6}|\p{N}{1,3}|[^\s\p{L}\p{N}]"


def bucket_bounds(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The upper bounds, at most `buckets`, that minimise padding for `counts` documents of rising `lengths`."""
    rows = np.append(0, np.cumsum(counts)).astype(float)
    best, choices = np.where(rows > 0, np.inf, 0.0), []
    for _ in range(min(buckets, len(lengths))):
        longer, choice = best.copy(), np.arange(len(rows))
        for j in range(1, len(rows)):
            cost = best[:j] + lengths[j - 1] * (rows[j] - rows[:j])
            i = int(cost.argmin())
            if cost[i] < best[j]:
                longer[j], choice[j] = cost[i], i
        best = longer
        choices.append(choice)
    bounds, j = [], len(lengths)
    for choice in reversed(choices):
        if choice[j] < j:
            bounds.append(int(lengths[j - 1]))
            j = int(choice[j])
    return bounds[::-1]


def length_histogram(lengths: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Rising lengths and their counts; from 2,048 on, lengths within a thousandth share the longest one's place."""
    step = F.greatest(F.lit(1), F.pow(F.lit(2), F.floor(F.log2("n_tokens")) - 10)).cast("long")
    rows = (lengths.groupBy(step.alias("step"), F.floor(F.col("n_tokens") / step).alias("bin"))
            .agg(F.max("n_tokens").alias("longest"), F.count("*").alias("n")).orderBy("longest").collect())
    return np.array([r["longest"] for r in rows], np.int64), np.array([r["n"] for r in rows], np.int64)


def packed(docs: DataFrame, buckets: int = 16, batch_tokens: int = 65536, length: Column | None = None, key: str = "doc_id") -> DataFrame:
    """The key, n_tokens, bucket, padded_length, batch and slot for every row of `docs`.

    `length` counts a document's tokens; by default it estimates them from the
    text. Null and empty texts count as one token, the end mark. A batch is
    named by bucket and batch number; its rows times its padded length stay
    within `batch_tokens`, but for a single document that is longer by itself.
    `slot` is the row's place in the batch. Ties in length follow `key`.
    """
    length = F.regexp_count("text", F.lit(PIECES)) + 1 if length is None else length
    sized = docs.select(key, F.greatest(F.coalesce(length, F.lit(1)), F.lit(1)).cast("long").alias("n_tokens"))
    placed = ranked(sized, "n_tokens", key).checkpoint()
    bounds = bucket_bounds(*length_histogram(placed), buckets) or [1]
    bucket = sum(((F.col("n_tokens") > x).cast("int") for x in bounds), F.lit(0))
    placed = placed.withColumn("bucket", bucket)
    heads = placed.groupBy("bucket").agg(F.min("rank").alias("head"))
    padded = F.element_at(F.array(*[F.lit(x).cast("long") for x in bounds]), F.col("bucket") + 1)
    rows = F.greatest(F.lit(1).cast("long"), F.floor(F.lit(batch_tokens) / F.col("padded_length")))
    place = F.col("rank") - F.col("head")
    return (placed.join(F.broadcast(heads), "bucket").withColumn("padded_length", padded)
            .select(key, "n_tokens", "bucket", "padded_length", F.floor(place / rows).alias("batch"), (place % rows).alias("slot")))


def padded_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The batch of every document, in 16 length buckets of 65,536 tokens a batch."""
    return packed(spark.read.parquet(f"{base_dir}/documents.parquet"))
