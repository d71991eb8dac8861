"""How leads move on: ordered steps to a booking, waiting leads, and related projects."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, FunnelConfig
from ..functions.text import is_sender, normalized_sender
from ..functions.timecols import ts_literal
from ..session import ensure_checkpoint_dir
from .bookings import bot_appointments
from .catalogue import active_projects
from .mentions import TEXT_KEYS, matched_texts, mention_pair_rows, with_text_keys
from .messages import conversation_events
from .places import exact_medians, with_running_total

LEAD = ["tenant_id", "lead_id"]
OWN_SENDERS = ["lead", "prospecto"]


def _clean(rows: DataFrame, verdicts: DataFrame) -> DataFrame:
    return rows.join(verdicts.filter("is_blacklisted").select("lead_id"), "lead_id", "left_anti")


def first_booking_since(named: DataFrame, bookings: DataFrame) -> DataFrame:
    """``at_4``: a lead's earliest booking at or after ``at_3``, for each tenant where there is one.

    A lead's bookings hold for all its tenants. Both are put into one order of time
    and read once, latest first, so that no booking is paired with every tenant.
    """
    events = named.select("lead_id", "tenant_id", F.col("at_3").alias("at"), F.lit(None).cast("timestamp_ntz").alias("booked")).unionByName(
        bookings.select("lead_id", F.lit(None).cast("bigint").alias("tenant_id"), F.col("created_at").alias("at"), F.col("created_at").alias("booked")).distinct())
    # The default frame includes rows of the same time.
    since = Window.partitionBy("lead_id").orderBy(F.desc("at"))
    return events.withColumn("at_4", F.min("booked").over(since)).filter("tenant_id is not null and at_4 is not null").select(*LEAD, "at_4")


def ordered_lead_journey(messages: DataFrame, appointments: DataFrame, projects: DataFrame,
                         verdicts: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per tenant, the clean leads that reach each of four steps in order, and the time it takes.

    The steps are a conversation, a bot message, a project mention and a booking by
    the bot, each at or after the one before; a missing step ends the journey. One
    message can be several steps. ``share`` is relative to the previous step.
    """
    talks = _clean(conversation_events(messages, None).filter(F.col("sent_at").isNotNull()), verdicts)
    # No bot message comes before a lead's first message, so the earliest one is the second step.
    steps = talks.groupBy(*LEAD).agg(
        F.min("sent_at").alias("at_1"),
        F.min(F.when(is_sender(F.col("sender_type"), cfg.bot_sender), F.col("sent_at"))).alias("at_2"))
    bot = steps.filter("at_2 is not null").select(*LEAD, "at_2")
    # Which projects a message names does not matter here, so it stays one row however many they are.
    matched = matched_texts(conversation_events(messages, None), active_projects(projects, None), cfg)
    named = (with_text_keys(talks).join(matched, TEXT_KEYS, "left_semi").select(*LEAD, F.col("sent_at").alias("at"))
             .join(bot, LEAD).filter("at >= at_2").groupBy(*LEAD).agg(F.min("at").alias("at_3")))
    booked = first_booking_since(named, bot_appointments(appointments, cfg))
    # Several counts follow; the search for mentions must not run again for each.
    ensure_checkpoint_dir(messages.sparkSession)
    reached = steps.join(named, LEAD, "left").join(booked, LEAD, "left").checkpoint()
    rows = reached.select("tenant_id", F.inline(F.array(*[
        F.struct(F.lit(k).alias("step"), F.col(f"at_{k}").isNotNull().alias("reached"),
                 (F.timestamp_diff("MICROSECOND", F.col(f"at_{k - 1}"), F.col(f"at_{k}")) if k > 1
                  else F.lit(None).cast("bigint")).alias("taken")) for k in range(1, 5)])))
    counts = rows.groupBy("tenant_id", "step").agg(F.count_if("reached").alias("leads"))
    previous = counts.select("tenant_id", (F.col("step") + 1).alias("step"), F.col("leads").alias("previous"))
    return (counts.join(previous, ["tenant_id", "step"], "left")
            .join(exact_medians(rows, ["tenant_id", "step"], "taken"), ["tenant_id", "step"], "left")
            .select("tenant_id", "step", "leads", F.try_divide("leads", "previous").alias("share"),
                    (F.col("median") / 3_600_000_000).alias("median_hours")))


def follow_up_queue(messages: DataFrame, appointments: DataFrame, verdicts: DataFrame,
                    cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each tenant's clean leads with messages that nobody has answered before ``as_of``, longest wait first.

    Any known sender but the lead answers. ``booked`` tells whether the lead had
    any appointment by then.
    """
    as_of, sender = ts_literal(cfg.as_of), normalized_sender(F.col("sender_type"))
    said = conversation_events(messages, None).filter(F.col("sent_at") < as_of).select(
        *LEAD, "message_id", "sent_at", sender.isin(OWN_SENDERS).alias("own")).filter("own is not null")
    answered = said.filter("not own").groupBy(*LEAD).agg(F.max("sent_at").alias("answered_at"))
    waiting = (said.filter("own").join(answered, LEAD, "left").filter("answered_at is null or sent_at > answered_at")
               .groupBy(*LEAD).agg(F.min("sent_at").alias("waiting_since"), F.count_distinct("message_id").alias("unanswered")))
    booked = appointments.filter(F.col("created_at") < as_of).select("lead_id").distinct().withColumn("booked", F.lit(True))
    rows = _clean(waiting, verdicts).join(booked, "lead_id", "left").withColumn("one", F.lit(1))
    return (with_running_total(rows, ["tenant_id"], ["waiting_since", "lead_id"], "one")
            .select("tenant_id", F.col("upto").cast("int").alias("position"), "lead_id", "waiting_since",
                    "unanswered", F.coalesce("booked", F.lit(False)).alias("booked")))


def related_projects(messages: DataFrame, projects: DataFrame, verdicts: DataFrame,
                     cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Pairs of a tenant's projects that the same clean leads ask about in separate messages.

    A lead links two projects if one of its messages names the first without the
    second, and another the second without the first. So the messages that name
    both are counted per lead and pair, and both projects must have more than those.
    """
    # Three counts follow; the search for mentions must not run again for each.
    ensure_checkpoint_dir(messages.sparkSession)
    named = _clean(mention_pair_rows(messages, projects, cfg).select(*LEAD, "message_id", "project_id"), verdicts).checkpoint()
    asked = named.groupBy(*LEAD, "project_id").agg(F.count("*").alias("n"))
    # A lead's projects are part of one tenant's catalogue, so these lists stay short.
    held = asked.groupBy(*LEAD).agg(F.collect_list(F.struct("project_id", "n")).alias("asked"))
    lists = named.groupBy(*LEAD, "message_id").agg(F.sort_array(F.collect_set("project_id")).alias("together")).filter(F.size("together") > 1)

    def pairs(rows: DataFrame, column: str, key) -> DataFrame:
        """Both orders of every two entries of a list."""
        return (rows.select("*", F.explode(column).alias("a")).select("*", F.explode(column).alias("b"))
                .filter(key(F.col("a")) != key(F.col("b"))))
    # Equal lists of one lead are counted before they are taken apart.
    both = (pairs(lists.groupBy(*LEAD, "together").agg(F.count("*").alias("times")), "together", lambda x: x)
            .groupBy(*LEAD, F.col("a").alias("project_id"), F.col("b").alias("other_id")).agg(F.sum("times").alias("both")))
    links = (pairs(held, "asked", lambda x: x["project_id"])
             .select(*LEAD, F.col("a.project_id"), F.col("b.project_id").alias("other_id"), F.least("a.n", "b.n").alias("fewer"))
             .join(both, [*LEAD, "project_id", "other_id"], "left").filter(F.col("fewer") > F.coalesce("both", F.lit(0))))
    asking = asked.groupBy("project_id").agg(F.count_distinct("lead_id").alias("asking"))
    return (links.groupBy("tenant_id", "project_id", "other_id").agg(F.count_distinct("lead_id").alias("leads"))
            .join(asking, "project_id").select("tenant_id", "project_id", "other_id", "leads", (F.col("leads") / F.col("asking")).alias("share")))
