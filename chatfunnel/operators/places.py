"""Places and exact medians within groups of any size.

A window over a group sorts it in one task. Here the rows are dealt out by ranges
of the group and its order, each range is counted alone, and what earlier ranges
of the same group hold is added, so a group may be as large as the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir


def with_running_total(rows: DataFrame, group: list[str], order: list[str], weight: str) -> DataFrame:
    """Add ``upto``: the sum of ``weight`` over the group's rows up to this one, in ``order``.

    Groups must not be null. Rows that are equal in ``order`` follow each other in any order.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    # The ranges are checkpointed, so that both passes below see the same ones.
    parts = rows.repartitionByRange(*group, *order).withColumn("part", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = parts.groupBy(*group, "part").agg(F.sum(weight).alias("held")).select(
        *group, "part", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("earlier"))
    within = Window.partitionBy(*group, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (parts.withColumn("upto", F.sum(weight).over(within)).join(sums, [*group, "part"])
            .withColumn("upto", F.col("upto") + F.col("earlier")).drop("part", "earlier"))


def exact_medians(rows: DataFrame, group: list[str], value: str, times: str | None = None) -> DataFrame:
    """Per group with a value: ``median``, the mean of the two middle values for an even count.

    A row counts once, or as often as the column ``times`` says.
    """
    counts = rows.filter(F.col(value).isNotNull()).groupBy(*group, value).agg(F.sum(F.col(times) if times else F.lit(1)).alias("n"))
    placed = with_running_total(counts, group, [value], "n")
    totals = placed.groupBy(*group).agg(F.sum("n").alias("total"))
    middles = F.explode(F.array(F.floor((F.col("total") + 1) / 2), F.floor((F.col("total") + 2) / 2)))
    holds = (F.col("middle") <= F.col("upto")) & (F.col("middle") > F.col("upto") - F.col("n"))
    return (placed.join(totals, group).select("*", middles.alias("middle")).filter(holds)
            .groupBy(*group).agg(F.avg(value).alias("median")))
