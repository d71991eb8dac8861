"""What brings bookings about: quick answers, channels, agents and paid ads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, FunnelConfig
from ..functions.numeric import safe_divide
from ..functions.text import has_content, normalized_sender, strip_spaces
from ..functions.timecols import event_time, month_of
from .activity import first_ad_contacts
from .bookings import bot_appointments
from .exclusions import drop_blacklisted

LEAD = ["tenant_id", "lead_id"]
OWN_SENDERS = ["lead", "prospecto"]
AGENT_SENDERS = ["agent", "asesor"]


def _said(messages: DataFrame) -> DataFrame:
    return messages.filter("lead_id is not null and sent_at is not null").select(
        *LEAD, "sent_at", normalized_sender(F.col("sender_type")).alias("sender"))


def reply_speed_conversion(messages: DataFrame, appointments: DataFrame, verdicts: DataFrame,
                           cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per tenant, month of first contact and speed of the bot's first reply: clean leads and those booked in 30 days.

    ``speed`` is ``hour``, ``day``, ``later`` or ``never``. A booking of any source counts.
    """
    said, after = _said(messages), lambda **span: F.col("first_at") + F.make_dt_interval(**{k: F.lit(v) for k, v in span.items()})
    first = drop_blacklisted(said.filter(F.col("sender").isin(OWN_SENDERS)).groupBy(*LEAD)
                             .agg(F.min("sent_at").alias("first_at")), verdicts)
    bot = said.filter(F.col("sender") == cfg.bot_sender).withColumn("day", F.to_date("sent_at"))
    # Only messages of the day of first contact are compared one by one; later days are reduced
    # to their first reply before the join, so that a very busy lead brings few rows to it.
    same_day = (bot.join(first.withColumn("day", F.to_date("first_at")), [*LEAD, "day"])
                .filter("sent_at > first_at").select(*LEAD, "sent_at"))
    later = (bot.groupBy(*LEAD, "day").agg(F.min("sent_at").alias("sent_at")).join(first, LEAD)
             .filter(F.col("day") > F.to_date("first_at")).select(*LEAD, "sent_at"))
    replies = same_day.unionByName(later).groupBy(*LEAD).agg(F.min("sent_at").alias("reply_at"))
    booked = (first.join(appointments.select("lead_id", "created_at"), "lead_id")
              .filter((F.col("created_at") >= F.col("first_at")) & (F.col("created_at") <= after(days=30)))
              .select(*LEAD).distinct().withColumn("has_booked", F.lit(True)))
    speed = (F.when(F.col("reply_at").isNull(), "never").when(F.col("reply_at") <= after(hours=1), "hour")
             .when(F.col("reply_at") <= after(hours=24), "day").otherwise("later"))
    return (first.join(replies, LEAD, "left").join(booked, LEAD, "left")
            .groupBy("tenant_id", month_of(F.col("first_at")).alias("month"), speed.alias("speed"))
            .agg(F.count("*").alias("leads"), F.count_if("has_booked").alias("booked"))
            .withColumn("rate", F.col("booked") / F.col("leads")))


def bot_autonomy(messages: DataFrame, appointments: DataFrame, verdicts: DataFrame,
                 cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per tenant and month: the bot's bookings, and those reached before any agent wrote to the lead."""
    agent_at = F.when(F.col("sender").isin(AGENT_SENDERS), F.col("sent_at"))
    chats = _said(messages).groupBy(*LEAD).agg(F.min("sent_at").alias("first_at"), F.min(agent_at).alias("agent_at"))
    bookings = drop_blacklisted(bot_appointments(appointments, cfg).dropDuplicates(["appointment_id"]), verdicts)
    return (bookings.join(chats, "lead_id").filter("first_at <= created_at")
            .groupBy("tenant_id", month_of(F.col("created_at")).alias("month"))
            .agg(F.count("*").alias("bookings"), F.count_if(F.expr("agent_at is null or agent_at > created_at")).alias("alone"))
            .withColumn("share", F.col("alone") / F.col("bookings")))


def booking_attribution(messages: DataFrame, appointments: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Per tenant, month and channel: bookings whose lead first came through it, and last before booking.

    Only what a lead itself wrote through a named channel counts, up to the booking.
    """
    bookings = drop_blacklisted(appointments.filter("lead_id is not null").dropDuplicates(["appointment_id"])
                                .select("appointment_id", "lead_id", F.col("created_at").alias("at")), verdicts)
    touches = (messages.filter(has_content(F.col("origin")) & normalized_sender(F.col("sender_type")).isin(OWN_SENDERS))
               .select(*LEAD, "message_id", event_time(F.col("sent_at"), F.col("created_at")).alias("at"),
                       F.lower(strip_spaces(F.col("origin"))).alias("channel"))
               .filter("at is not null").join(bookings.select("lead_id").distinct(), "lead_id", "left_semi")
               .withColumn("day", F.to_date("at")))
    place = F.struct("at", "message_id")
    days = touches.groupBy(*LEAD, "day").agg(F.max_by("channel", place).alias("last_of_day"),
                                             F.min_by("channel", place).alias("first_of_day"), F.min("at").alias("from_at"))
    first = days.groupBy(*LEAD).agg(F.min("from_at").alias("first_at"), F.min_by("first_of_day", "day").alias("first_channel"))
    credited = bookings.join(first, "lead_id").filter("first_at <= at").withColumn("day", F.to_date("at"))
    # The latest touch is one of the booking's own day, else the last one of the latest day before.
    # Each window holds a day of one lead, or one row per day, never a busy lead's whole log.
    key = [*LEAD, "day"]
    on_day = (touches.join(credited.select(*key).distinct(), key, "left_semi")
              .select(*key, "at", "message_id", "channel", F.lit(None).cast("bigint").alias("appointment_id"))
              .unionByName(credited.select(*key, "at", "appointment_id"), allowMissingColumns=True)
              .withColumn("own_day", F.last("channel", True).over(
                  Window.partitionBy(*key).orderBy("at", F.col("message_id").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)))
              .filter("appointment_id is not null").select("tenant_id", "appointment_id", "own_day"))
    before = (days.select(*key, "last_of_day").join(credited.select(*key).distinct(), key, "full")
              .withColumn("earlier_day", F.last("last_of_day", True).over(
                  Window.partitionBy(*LEAD).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)))
              .select(*key, "earlier_day"))
    touched = (credited.join(on_day, ["tenant_id", "appointment_id"]).join(before, key)
               .select("tenant_id", month_of(F.col("at")).alias("month"), F.inline(F.array(
                   F.struct(F.col("first_channel").alias("channel"), F.lit(True).alias("is_first")),
                   F.struct(F.coalesce("own_day", "earlier_day").alias("channel"), F.lit(False).alias("is_first"))))))
    return touched.groupBy("tenant_id", "month", "channel").agg(
        F.count_if("is_first").alias("first_touch"), F.count_if(F.expr("not is_first")).alias("last_touch"))


def ad_return(messages: DataFrame, appointments: DataFrame, verdicts: DataFrame, accounts: DataFrame,
              sales: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per account and month of first ad contact: what the ad leads cost and what their bookings are worth.

    Blacklisted leads cost money too, but their bookings do not count. ``sales`` is
    the result of :func:`~chatfunnel.operators.economics.sale_economics`.
    """
    last_booked = (drop_blacklisted(bot_appointments(appointments, cfg), verdicts)
                   .groupBy("lead_id").agg(F.max("created_at").alias("booked_at")))
    months = (first_ad_contacts(messages, cfg).join(last_booked, "lead_id", "left")
              .groupBy(F.col("tenant_id").alias("account_id"), month_of(F.col("first_ad_at")).alias("month"))
              .agg(F.count("*").alias("ad_leads"), F.count_if(F.expr("booked_at >= first_ad_at")).alias("booked"))
              .withColumn("year", F.year("month")))
    gain = safe_divide(F.col("booked").cast("double"), F.col("appts_per_sale")) * F.col("net_per_sale")
    return (months.join(accounts.select("account_id", "cost_per_lead", "appts_per_sale"), "account_id")
            .join(sales.select("account_id", "year", "net_per_sale"), ["account_id", "year"], "left")
            .withColumn("cost", F.col("ad_leads") * F.col("cost_per_lead")).withColumn("gain", gain)
            .select("account_id", "month", "ad_leads", "cost", "booked",
                    safe_divide(F.col("cost"), F.col("booked").cast("double")).alias("cost_per_booking"),
                    "gain", (F.col("gain") - F.col("cost")).alias("net")))
