"""Chat activity: sessions, reply latency, rolling activity, profiles and data quality.

A single lead may hold a large share of the chat log (internal test leads do),
so no operator here sorts a lead's whole history in one task. Timelines are
cut into buckets of an hour, or of a session's gap: ordered work runs at most
within a lead's bucket, and only bucket summaries (some thousand rows per lead
and year) are ordered per lead. Counting operators deduplicate by ``message_id`` first, which shuffles on
a key that cannot be skewed, and then aggregate with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, FunnelConfig
from ..functions.text import has_content, is_sender, matches
from ..functions.timecols import event_time, month_of
from ..session import ensure_checkpoint_dir
from .bookings import bot_appointments
from .messages import distinct_messages
from .places import exact_medians

BUCKET_SECONDS = 3600


def _micros(ts: str):
    return F.unix_micros(F.col(ts).cast("timestamp"))


def _timeline(messages: DataFrame, **flags: Column) -> DataFrame:
    """One row per message_id with a lead and a sent time: that time in microseconds, and ``flags``.

    Texts are reduced to flags before copies are dropped: rows of fixed width need
    no sort for that, and take far less memory.
    """
    rows = messages.select("message_id", "tenant_id", "lead_id", "sent_at",
                           *[flag.alias(name) for name, flag in flags.items()])
    return (distinct_messages(rows)
            .filter(F.col("lead_id").isNotNull() & F.col("sent_at").isNotNull())
            .withColumn("us", F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00")
                                               .cast("timestamp_ntz"), F.col("sent_at"))))


def conversation_sessions(messages: DataFrame, gap_seconds: int = 1800,
                          cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sessions per (tenant, lead): a new session starts after more than ``gap_seconds``
    of silence; equal times stay together.

    Time is cut into spans no longer than the gap, so all messages of a lead in one
    span belong to one session and are summed up without being sorted. Only these
    sums are put in order per lead, to find the silences between them.
    """
    gap = gap_seconds * 1_000_000
    lead = ["tenant_id", "lead_id"]
    spans = (_timeline(messages, is_bot=is_sender(F.col("sender_type"), cfg.bot_sender),
                       is_ad=matches(F.col("origin"), cfg.origin_pattern))
             .groupBy(*lead, (F.col("us") - F.pmod("us", F.lit(gap + 1))).alias("span"))
             .agg(F.min("sent_at").alias("start_at"), F.max("sent_at").alias("end_at"),
                  F.count("*").alias("messages"), F.count_if("is_bot").alias("bot_messages"),
                  F.bool_or("is_ad").alias("from_ad")))
    by_time = Window.partitionBy(*lead).orderBy("span")
    silence = F.timestamp_diff("MICROSECOND", F.lag("end_at").over(by_time), F.col("start_at"))
    so_far = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (spans.withColumn("starts", F.coalesce(silence > F.lit(gap), F.lit(True)))
            .withColumn("session_start", F.last(F.when(F.col("starts"), F.col("start_at")), True).over(so_far))
            .groupBy(*lead, "session_start")
            .agg(F.max("end_at").alias("session_end"),
                 F.sum("messages").cast("bigint").alias("messages"),
                 F.sum("bot_messages").cast("bigint").alias("bot_messages"),
                 F.bool_or("from_ad").alias("from_ad")))


def bot_reply_latency(messages: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per tenant and month of the inbound message: inbound, replied, replied within an
    hour, and the median latency of replies in seconds.

    The reply to an inbound message is the earliest bot message of the same
    tenant and lead sent strictly later: looked up inside the lead-hour, else in
    the first later bucket that has a bot message.
    """
    lead = ["tenant_id", "lead_id"]
    rows = (_timeline(messages, is_in=is_sender(F.col("sender_type"), cfg.lead_sender),
                      is_bot=is_sender(F.col("sender_type"), cfg.bot_sender))
            .withColumn("bucket", F.floor(F.col("us") / F.lit(BUCKET_SECONDS * 1_000_000))))
    later_in_bucket = (Window.partitionBy(*lead, "bucket").orderBy("us")
                       .rangeBetween(1, Window.unboundedFollowing))
    rows = rows.withColumn("next_bot_us", F.min(F.when(F.col("is_bot"), F.col("us")))
                           .over(later_in_bucket))
    # One row per lead-hour; the earliest bot message of any strictly later bucket.
    later_buckets = (Window.partitionBy(*lead).orderBy("bucket")
                     .rowsBetween(1, Window.unboundedFollowing))
    marks = (rows.groupBy(*lead, "bucket")
             .agg(F.min(F.when(F.col("is_bot"), F.col("us"))).alias("first_bot_us"))
             .withColumn("after_bucket_us", F.min("first_bot_us").over(later_buckets))
             .select(*lead, "bucket", "after_bucket_us"))
    inbound = rows.filter("is_in")
    replies = (inbound.join(marks, [*lead, "bucket"], "left")
               .withColumn("reply_us", F.coalesce("next_bot_us", "after_bucket_us"))
               .withColumn("latency", (F.col("reply_us") - F.col("us")).cast("double")
                           / F.lit(1_000_000.0)))
    # One row per latency: the counts and the median both come from these.
    ensure_checkpoint_dir(messages.sparkSession)
    month = ["tenant_id", "month"]
    latencies = (replies.groupBy("tenant_id", month_of(F.col("sent_at")).alias("month"), "latency")
                 .agg(F.count("*").alias("times")).checkpoint())

    def counted(where) -> Column:
        return F.coalesce(F.sum(F.when(where, F.col("times"))), F.lit(0)).cast("bigint")
    return (latencies.groupBy(*month)
            .agg(counted(F.lit(True)).alias("inbound"), counted(F.col("latency").isNotNull()).alias("replied"),
                 counted(F.col("latency") <= F.lit(3600.0)).alias("replied_1h"))
            .join(exact_medians(latencies, month, "latency", "times"), month, "left")
            .select(*month, "inbound", "replied", "replied_1h", F.col("median").alias("median_latency")))


def rolling_active_leads(messages: DataFrame, days: int = 30) -> DataFrame:
    """Per tenant and calendar day (first to last conversation day, gaps included):
    distinct leads with a conversation in the trailing ``days`` days.

    Each active lead-day covers ``[day, day + days - 1]``; a lead's covering
    intervals are merged, turned into +1/-1 events and summed per tenant day.
    """
    conv = (messages.filter(F.col("lead_id").isNotNull() & F.col("sent_at").isNotNull()
                            & has_content(F.col("content")))
            .select("tenant_id", "lead_id", F.to_date("sent_at").alias("day")).distinct())
    lead = Window.partitionBy("tenant_id", "lead_id").orderBy("day")
    runs = (conv.withColumn("new_run", F.coalesce(
        F.datediff("day", F.lag("day").over(lead)) > F.lit(days), F.lit(True)))
            .withColumn("run", F.sum(F.col("new_run").cast("int")).over(
                lead.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .groupBy("tenant_id", "lead_id", "run")
            .agg(F.min("day").alias("start"), F.max("day").alias("last")))
    events = runs.select("tenant_id", F.col("start").alias("day"), F.lit(1).alias("delta")) \
        .unionByName(runs.select("tenant_id", F.date_add("last", days).alias("day"),
                                 F.lit(-1).alias("delta")))
    deltas = events.groupBy("tenant_id", "day").agg(F.sum("delta").alias("delta"))
    spans = conv.groupBy("tenant_id").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = spans.select("tenant_id", F.explode(F.sequence("first", "last")).alias("day"))
    by_day = Window.partitionBy("tenant_id").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (calendar.join(deltas, ["tenant_id", "day"], "left")
            .withColumn("leads", F.sum(F.coalesce("delta", F.lit(0))).over(by_day))
            .select("tenant_id", "day", F.col("leads").cast("bigint")))


def lead_activity_summary(messages: DataFrame, mentioned_ids: DataFrame, booked: DataFrame,
                          cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """One profile row per (tenant, lead) over its distinct messages."""
    msgs = distinct_messages(messages.filter(F.col("lead_id").isNotNull()))
    flagged = msgs.join(mentioned_ids.withColumn("_men", F.lit(True)), "message_id", "left")
    convo = has_content(F.col("content"))
    profile = flagged.groupBy("tenant_id", "lead_id").agg(
        F.min(event_time(F.col("sent_at"), F.col("created_at"))).alias("first_at"),
        F.max(event_time(F.col("sent_at"), F.col("created_at"))).alias("last_at"),
        F.count("*").alias("messages"),
        F.count_if(convo).alias("conversations"),
        F.count_if(convo & is_sender(F.col("sender_type"), cfg.bot_sender)).alias("bot_messages"),
        F.count_if(F.coalesce("_men", F.lit(False))).alias("mentions"),
        F.bool_or(matches(F.col("origin"), cfg.origin_pattern)).alias("from_ad"))
    return (profile.join(booked.withColumn("booked", F.lit(True)), "lead_id", "left")
            .select("tenant_id", "lead_id", "first_at", "last_at",
                    *[F.col(c).cast("bigint") for c in
                      ("messages", "conversations", "bot_messages", "mentions")],
                    "from_ad", F.coalesce("booked", F.lit(False)).alias("booked")))


def message_quality_report(messages: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Per tenant validation counts of the raw chat log."""
    rows = messages.groupBy("tenant_id").agg(F.count("*").alias("rows"))
    once = distinct_messages(messages)
    late = F.timestamp_diff("MICROSECOND", F.col("sent_at"), F.col("created_at")) > F.lit(
        late_seconds * 1_000_000)
    known = F.col("sender_type").isin("bot", "lead", "agent")
    counts = once.groupBy("tenant_id").agg(
        F.count("*").alias("distinct_ids"),
        F.count_if(F.col("lead_id").isNull()).alias("null_lead"),
        F.count_if(~has_content(F.col("content"))).alias("blank_content"),
        F.count_if(F.col("sent_at").isNull()).alias("null_sent"),
        F.count_if(F.col("sent_at").isNull() & F.col("created_at").isNull()).alias("no_time"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late"),
        F.count_if(~F.coalesce(known, F.lit(False))).alias("odd_sender"))
    cols = ["rows", "distinct_ids", "null_lead", "blank_content", "null_sent", "no_time", "late",
            "odd_sender"]
    return rows.join(counts, "tenant_id").select("tenant_id",
                                                 *[F.col(c).cast("bigint") for c in cols])


def monthly_exclusion_share(messages: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Per tenant and month: conversation leads, blacklisted ones, clean ones and the share."""
    lead_months = (messages.filter(F.col("lead_id").isNotNull() & F.col("sent_at").isNotNull()
                                   & has_content(F.col("content")))
                   .select("tenant_id", "lead_id", month_of(F.col("sent_at")).alias("month"))
                   .distinct())
    marked = verdicts.filter("is_blacklisted").select("lead_id").withColumn("_bl", F.lit(True))
    counts = (lead_months.join(marked, "lead_id", "left").groupBy("tenant_id", "month")
              .agg(F.count("*").alias("leads"), F.count_if(F.col("_bl")).alias("blacklisted")))
    return counts.select(
        "tenant_id", "month", F.col("leads").cast("bigint"),
        F.col("blacklisted").cast("bigint"),
        (F.col("leads") - F.col("blacklisted")).cast("bigint").alias("clean"),
        (F.col("blacklisted").cast("double") / F.col("leads").cast("double")).alias("share"))


def first_ad_contacts(messages: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Earliest known event time of each (tenant, lead)'s ad messages to that tenant."""
    return (messages.filter(F.col("lead_id").isNotNull()
                            & matches(F.col("origin"), cfg.origin_pattern))
            .withColumn("event_at", event_time(F.col("sent_at"), F.col("created_at")))
            .filter(F.col("event_at").isNotNull())
            .groupBy("tenant_id", "lead_id").agg(F.min("event_at").alias("first_ad_at")))


def weekly_ad_cohorts(messages: DataFrame, appointments: DataFrame, verdicts: DataFrame,
                      days: int = 30, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per tenant and week of first ad contact: clean leads and those booked within ``days``."""
    marked = verdicts.filter("is_blacklisted").select("lead_id")
    pairs = first_ad_contacts(messages, cfg).join(marked, "lead_id", "left_anti")
    bookings = bot_appointments(appointments, cfg).select("lead_id", "created_at")
    horizon = F.col("first_ad_at") + F.make_dt_interval(F.lit(days))
    booked = (pairs.join(bookings, "lead_id")
              .filter((F.col("created_at") >= F.col("first_ad_at"))
                      & (F.col("created_at") <= horizon))
              .select("tenant_id", "lead_id").distinct().withColumn("_b", F.lit(True)))
    out = (pairs.join(booked, ["tenant_id", "lead_id"], "left")
           .groupBy("tenant_id", F.trunc(F.to_date("first_ad_at"), "week").alias("week"))
           .agg(F.count("*").alias("leads"), F.count_if(F.col("_b")).alias("booked_30d")))
    return out.select("tenant_id", "week", F.col("leads").cast("bigint"),
                      F.col("booked_30d").cast("bigint"),
                      (F.col("booked_30d").cast("double") / F.col("leads").cast("double"))
                      .alias("rate"))


def booking_delay_quantiles(messages: DataFrame, appointments: DataFrame,
                            accuracy: int = 10_000,
                            cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per tenant: pairs with a later bot booking, and approximate p50 and p90 of the delay
    in days from first ad contact to the first booking at or after it."""
    pairs = first_ad_contacts(messages, cfg)
    bookings = bot_appointments(appointments, cfg).select("lead_id", "created_at")
    delays = (pairs.join(bookings, "lead_id")
              .filter(F.col("created_at") >= F.col("first_ad_at"))
              .groupBy("tenant_id", "lead_id", "first_ad_at")
              .agg(F.min("created_at").alias("booked_at"))
              .withColumn("delay", F.timestamp_diff("MICROSECOND", F.col("first_ad_at"),
                                                    F.col("booked_at")).cast("double")
                          / F.lit(86_400_000_000.0)))
    q = F.percentile_approx("delay", F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    return (delays.groupBy("tenant_id").agg(F.count("*").alias("pairs"), q.alias("q"))
            .select("tenant_id", F.col("pairs").cast("bigint"),
                    F.col("q")[0].alias("p50_days"), F.col("q")[1].alias("p90_days")))


def orphan_bookings(messages: DataFrame, appointments: DataFrame,
                    cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per month: bot bookings whose lead never sent a message, their leads and share."""
    chat_leads = messages.filter(F.col("lead_id").isNotNull()).select("lead_id").distinct()
    bookings = (bot_appointments(appointments, cfg)
                .select("appointment_id", "lead_id", month_of(F.col("created_at")).alias("month"))
                .distinct())
    orphans = bookings.join(chat_leads, "lead_id", "left_anti").withColumn("_o", F.lit(True))
    flagged = bookings.join(orphans.select("appointment_id", "lead_id", "month", "_o"),
                            ["appointment_id", "lead_id", "month"], "left")
    counts = flagged.groupBy("month").agg(
        F.count_distinct(F.when(F.col("_o"), F.col("appointment_id"))).alias("bookings"),
        F.count_distinct(F.when(F.col("_o"), F.col("lead_id"))).alias("leads"),
        F.count_distinct("appointment_id").alias("all_bookings"))
    return counts.select("month", F.col("bookings").cast("bigint"),
                         F.col("leads").cast("bigint"),
                         (F.col("bookings").cast("double")
                          / F.col("all_bookings").cast("double")).alias("share"))
