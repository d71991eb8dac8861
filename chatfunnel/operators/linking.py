"""Group leads that are the same person: connected components over shared phones.

Every lead of a phone is linked to the phone's smallest lead, so a test number
shared by a huge number of leads costs one link each and is combined before the
shuffle. Links are followed however long the chains are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import phone_key
from .components import component_labels


def phone_edges(prospects: DataFrame) -> DataFrame:
    """Distinct ``(lead_id, key)`` pairs with a non-empty phone key."""
    return (prospects.filter(F.col("lead_id").isNotNull())
            .select("lead_id", phone_key(F.col("phone")).alias("key"))
            .filter(F.col("key").isNotNull()).distinct())


def phone_linked_leads(prospects: DataFrame) -> DataFrame:
    """``(lead_id, group_id, group_size)``: group_id is the smallest lead of the component."""
    edges = phone_edges(prospects).checkpoint()
    lowest = edges.groupBy("key").agg(F.min("lead_id").alias("b"))
    labels = component_labels(edges.join(lowest, "key").select(F.col("lead_id").alias("a"), "b"))
    groups = (edges.select("lead_id").distinct().join(labels.withColumnRenamed("node", "lead_id"), "lead_id", "left")
              .select("lead_id", F.coalesce("component", "lead_id").alias("group_id")))
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "group_id").select("lead_id", "group_id", F.col("group_size").cast("bigint"))
