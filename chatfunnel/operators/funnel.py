"""Per-lead funnel flags and stage counts.

Messages are classified once (real content, bot sender, project mention) and
reduced to one row per lead with ``bool_or``; partial aggregation happens on
the map side, so a lead holding a large share of the chat log still sends only
one row per task into the shuffle. Flags, bookings and verdicts are then
joined on ``lead_id`` at lead grain, never at message grain.

Operators take ``group`` columns: ``[]`` for one tenant's report and
``["tenant_id"]`` for every tenant at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, FunnelConfig
from ..functions.numeric import rounded_ratio
from ..functions.text import has_content, is_sender
from ..functions.timecols import event_time
from .bookings import bot_appointments
from .catalogue import active_projects
from .mentions import TEXT_KEYS, matched_texts, with_text_keys
from .messages import is_ad, tenant_messages

COHORT_STAGES = [
    (1, "CTWA Leads (source of truth)", None),
    (2, "With Conversation", "has_convo"),
    (3, "Bot Engaged", "has_bot"),
    (4, "Project Mention", "has_proj"),
    (5, "Bot + Project Mention", "has_bot_proj"),
    (6, "Appointment Booked", "has_appt"),
]

PERIOD_METRICS = [
    (1, "Leads with Convos"),
    (2, "Bot Engaged"),
    (3, "Leads with Project Mention"),
    (4, "Leads with Bot Convos & Project Mention"),
    (5, "CTWA"),
    (6, "CTWA with Bot Convos"),
    (7, "Appointments Booked by Bot"),
    (8, "Leads with Meetings Booked by Bot"),
]

FLAG_COLUMNS = ["has_convo", "has_bot", "has_proj", "has_bot_proj", "has_appt"]


def classify_messages(messages: DataFrame, projects: DataFrame, tenant_id: int | None,
                      cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The tenant's lead messages with never-null ``is_convo``, ``is_bot``, ``is_mention``.

    Content is dropped after classification, so later shuffles carry only keys,
    times and flags. ``tenant_id=None`` classifies every tenant against its own
    catalogue.
    """
    msgs = tenant_messages(messages, tenant_id)
    conv = msgs.filter(has_content(F.col("content")))
    matched = matched_texts(conv, active_projects(projects, tenant_id), cfg).withColumn(
        "_hit", F.lit(True))
    is_convo = has_content(F.col("content"))
    keyed = with_text_keys(msgs).select(
        "message_id", "lead_id", "tenant_id", "sent_at", "created_at", "origin", *TEXT_KEYS[1:],
        is_convo.alias("is_convo"),
        (is_convo & is_sender(F.col("sender_type"), cfg.bot_sender)).alias("is_bot"))
    return (keyed.join(matched, TEXT_KEYS, "left")
            .withColumn("is_mention", F.coalesce(F.col("_hit"), F.lit(False)) & F.col("is_convo"))
            .drop("_hit", "tkey", "tchk"))


def lead_message_flags(classified: DataFrame, group: list[str]) -> DataFrame:
    """One row per ``group + lead_id``: ``has_convo``, ``has_bot``, ``has_proj``."""
    return classified.groupBy(*group, "lead_id").agg(
        F.bool_or("is_convo").alias("has_convo"), F.bool_or("is_bot").alias("has_bot"),
        F.bool_or("is_mention").alias("has_proj"))


def assemble_flags(leads: DataFrame, flags: DataFrame, booked: DataFrame,
                   blacklist: DataFrame, group: list[str]) -> DataFrame:
    """Left-join message flags, bookings and verdicts to ``leads``; missing flags are false."""
    out = (leads.join(flags, [*group, "lead_id"], "left")
           .join(booked.withColumn("_appt", F.lit(True)), "lead_id", "left")
           .join(blacklist, "lead_id", "left"))
    false = F.lit(False)
    return out.select(
        *group, "lead_id",
        F.coalesce("has_convo", false).alias("has_convo"),
        F.coalesce("has_bot", false).alias("has_bot"),
        F.coalesce("has_proj", false).alias("has_proj"),
        (F.coalesce("has_bot", false) & F.coalesce("has_proj", false)).alias("has_bot_proj"),
        F.coalesce("_appt", false).alias("has_appt"),
        F.coalesce("is_blacklisted", false).alias("is_blacklisted"))


def stage_counts(flags: DataFrame, group: list[str]) -> DataFrame:
    """Raw, blacklisted and clean counts of the six cohort stages (always six rows per group)."""
    aggs = []
    for order, _, flag in COHORT_STAGES:
        has = F.lit(True) if flag is None else F.col(flag)
        aggs += [F.count_if(has).alias(f"raw{order}"),
                 F.count_if(has & F.col("is_blacklisted")).alias(f"bl{order}"),
                 F.count_if(has & ~F.col("is_blacklisted")).alias(f"clean{order}")]
    wide = flags.groupBy(*group).agg(*aggs)
    return wide.select(*group, F.inline(F.array(*[
        F.struct(F.lit(order).alias("sort_order"), F.lit(stage).alias("stage"),
                 F.col(f"raw{order}").alias("raw"), F.col(f"bl{order}").alias("blacklisted"),
                 F.col(f"clean{order}").alias("clean"))
        for order, stage, _ in COHORT_STAGES])))


def cohort_funnel_rows(counts: DataFrame, group: list[str]) -> DataFrame:
    """Stage counts with ``pct_of_cohort`` and ``pct_of_prev`` (exact, one decimal)."""
    from pyspark.sql.window import Window

    order = Window.partitionBy(*group).orderBy("sort_order")
    first = F.first("clean").over(order)
    prev = F.lag("clean").over(order)
    return counts.select(
        *group, F.col("sort_order").cast("int").alias("sort_order"), "stage",
        F.col("clean").cast("bigint").alias("leads"),
        F.col("blacklisted").cast("bigint").alias("blacklisted"),
        rounded_ratio(F.col("clean"), first).alias("pct_of_cohort"),
        rounded_ratio(F.col("clean"), prev).alias("pct_of_prev"))


def windowed(df: DataFrame, ts: Column, start: Column) -> DataFrame:
    """Rows with ``ts >= start``: an open window with no end; a null start keeps nothing."""
    return df.filter(ts >= start)


def ad_rows(classified_or_messages: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Ad rows with a lead and their event time ``event_at`` (may be null)."""
    return (classified_or_messages.filter(F.col("lead_id").isNotNull() & is_ad(cfg))
            .withColumn("event_at", event_time(F.col("sent_at"), F.col("created_at"))))


def period_counts_row(flags: DataFrame, group: list[str]) -> DataFrame:
    """Clean-lead counts per period flag, one row per group."""
    clean = ~F.col("is_blacklisted")
    return flags.groupBy(*group).agg(
        F.count_if(F.col("has_convo") & clean).alias("convo"),
        F.count_if(F.col("has_bot") & clean).alias("bot"),
        F.count_if(F.col("has_proj") & clean).alias("proj"),
        F.count_if(F.col("has_bot_proj") & clean).alias("bot_proj"),
        F.count_if(F.col("has_appt") & clean).alias("appt"))


def booked_in_window(appointments: DataFrame, start: Column, cfg: FunnelConfig) -> DataFrame:
    return windowed(bot_appointments(appointments, cfg), F.col("created_at"), start)
