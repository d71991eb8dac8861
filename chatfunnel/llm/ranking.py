"""A global order over all rows, with running totals, that no single task sorts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranked(rows: DataFrame, *order: str, total: Column | None = None) -> DataFrame:
    """Add `rank`, the row's place from 0 in the order of the named columns, and `before`.

    `before` sums `total` over all rows that come earlier. The rows are dealt
    out by ranges of the order; each range is summed alone, and the totals of
    earlier ranges, one row each, are added. The ranges are checkpointed first,
    so that every later pass sees the same ones. Pass only the columns needed.
    Rows that are equal in `order` follow each other in any order.
    """
    parts = rows.withColumn("total", F.lit(0).cast("long") if total is None else total).repartitionByRange(*order).withColumn("part", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = (parts.groupBy("part").agg(F.count("*").alias("n"), F.sum("total").alias("total"))
            .select("part", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_earlier") for c in ("n", "total")]))
    within = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (parts.withColumn("rank", F.count("*").over(within)).withColumn("before", F.sum("total").over(within))
            .join(F.broadcast(sums), "part")
            .withColumn("rank", F.col("rank") - 1 + F.col("n_earlier"))
            .withColumn("before", F.col("before") - F.col("total") + F.col("total_earlier"))
            .drop("part", "total", "n_earlier", "total_earlier"))
