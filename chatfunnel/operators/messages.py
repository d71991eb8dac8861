"""Filters over the chat log.

These are narrow operators: each keeps rows as read (copies stay copies) and
adds no shuffle, so they fuse into the scan's whole-stage code and their
equality and null predicates reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, FunnelConfig
from ..functions.text import has_content, is_sender, matches
from ..functions.timecols import event_time

MESSAGE_COLUMNS = ["message_id", "lead_id", "tenant_id", "content", "sender_type",
                   "origin", "sent_at", "created_at"]


def lead_messages(messages: DataFrame) -> DataFrame:
    """Messages that belong to a lead, of every tenant."""
    return messages.filter(F.col("lead_id").isNotNull())


def tenant_messages(messages: DataFrame, tenant_id: int | None) -> DataFrame:
    """A tenant's messages with a lead; ``tenant_id=None`` keeps every tenant."""
    out = lead_messages(messages)
    if tenant_id is not None:
        out = out.filter(F.col("tenant_id") == F.lit(tenant_id))
    return out


def conversation_events(messages: DataFrame, tenant_id: int | None) -> DataFrame:
    """A tenant's messages with real content (non-empty after stripping spaces)."""
    return tenant_messages(messages, tenant_id).filter(has_content(F.col("content")))


def bot_events(messages: DataFrame, tenant_id: int | None,
               cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """A tenant's real-content messages sent by the bot."""
    return conversation_events(messages, tenant_id).filter(
        is_sender(F.col("sender_type"), cfg.bot_sender))


def is_ad(cfg: FunnelConfig = DEFAULT_CONFIG):
    return matches(F.col("origin"), cfg.origin_pattern)


def ad_messages(messages: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Messages with a lead that came from a click-to-chat ad, for every tenant."""
    return lead_messages(messages).filter(is_ad(cfg))


def timed_messages(messages: DataFrame) -> DataFrame:
    """Messages with ``event_at`` = sent time, else stored time; rows with neither dropped."""
    return (messages.withColumn("event_at", event_time(F.col("sent_at"), F.col("created_at")))
            .filter(F.col("event_at").isNotNull()))


def ad_cohort(messages: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct leads that ever sent an ad message, any tenant, any or no time."""
    return ad_messages(messages, cfg).select("lead_id").distinct()


def window_start(messages: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row: ``t0``, the earliest event time of any ad message; null when none."""
    return ad_messages(messages, cfg).agg(
        F.min(event_time(F.col("sent_at"), F.col("created_at"))).alias("t0"))


def cohort_size(messages: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row: distinct ad leads with a known event time, blacklisted ones included."""
    return (timed_messages(ad_messages(messages, cfg))
            .agg(F.count_distinct("lead_id").alias("n")))


def cohort_messages(messages: DataFrame, tenant_id: int,
                    cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """All of a tenant's lead messages from ad-cohort leads, whatever their time."""
    return tenant_messages(messages, tenant_id).join(ad_cohort(messages, cfg), "lead_id",
                                                     "left_semi").select(MESSAGE_COLUMNS)


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message_id; re-delivered copies are identical, so any copy will do."""
    return messages.dropDuplicates(["message_id"])
