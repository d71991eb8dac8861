"""The monthly activity calendar: six distinct-count metrics per period.

Metrics (``sort_order``, label, key):

1. conversation messages, lead
2. bot messages, lead
3. project mentions, lead
4. project mentions in a month where the lead also got a bot message, lead
5. bot bookings, appointment id
6. bot bookings, lead

Cells: one per report month (time in that calendar month), ``last_30d``
(time at or after ``as_of`` minus the trailing days, no upper end) and
``lifetime`` (every event, null times included). Messages are timed by
``sent_at`` only and bookings by ``created_at``.

Eight ``COUNT(DISTINCT)`` columns would make Spark copy every event eight
times (``Expand``). Instead each key is reduced to one row of period flags
(lead-month first, then lead: both map-side combinable, so a hot lead costs one
row per task) and the cells are ``count_if`` over those rows.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, FunnelConfig
from ..functions.timecols import date_literal, month_of, ts_literal
from .bookings import bot_appointments

METRICS = [
    (1, "Leads with Convos"),
    (2, "Leads with Bot Convos"),
    (3, "Leads with Project Mention"),
    (4, "Leads with Bot Convos & Project Mention"),
    (5, "Appointments Booked by Bot"),
    (6, "Leads with Meetings Booked by Bot"),
]
MESSAGE_METRICS = {1: "conv", 2: "bot", 3: "men", 4: "both"}


def cutoff(cfg: FunnelConfig) -> Column:
    return ts_literal(cfg.as_of - timedelta(days=cfg.trailing_days))


def cell_names(cfg: FunnelConfig) -> list[str]:
    return [*cfg.month_columns, "last_30d", "lifetime"]


def _period_flags(prefix: str, month: Column, flag: Column, recent: Column,
                  cfg: FunnelConfig) -> list[Column]:
    cols = [F.bool_or(flag & (month == date_literal(m))).alias(f"{prefix}_{name}")
            for m, name in zip(cfg.months, cfg.month_columns)]
    return cols + [F.bool_or(recent).alias(f"{prefix}_last_30d"),
                   F.bool_or(flag).alias(f"{prefix}_lifetime")]


LEAD_MONTH_FLAGS = ["conv", "conv_r", "bot", "bot_r", "men", "men_r"]


def lead_month_flags(classified: DataFrame, group: list[str],
                     cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per ``group + lead_id + month``: which message metrics occur, in all and recently.

    ``month`` is the first day of the ``sent_at`` month (null without a time).
    Rows of disjoint message sets merge with :func:`merge_lead_months`.
    """
    recent = F.col("sent_at") >= cutoff(cfg)
    month = month_of(F.col("sent_at"))
    return classified.groupBy(*group, "lead_id", month.alias("month")).agg(
        F.bool_or("is_convo").alias("conv"),
        F.bool_or(F.col("is_convo") & recent).alias("conv_r"),
        F.bool_or("is_bot").alias("bot"),
        F.bool_or(F.col("is_bot") & recent).alias("bot_r"),
        F.bool_or("is_mention").alias("men"),
        F.bool_or(F.col("is_mention") & recent).alias("men_r"))


def merge_lead_months(rows: DataFrame, group: list[str]) -> DataFrame:
    """One row per ``group + lead_id + month`` from lead-month rows of several batches."""
    return rows.groupBy(*group, "lead_id", "month").agg(
        *[F.bool_or(c).alias(c) for c in LEAD_MONTH_FLAGS])


def key_flags_from_lead_months(lead_months: DataFrame, group: list[str],
                               cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per ``group + lead_id``: period flags of metrics 1 to 4 from merged lead-month rows."""
    has_month = F.col("month").isNotNull()
    lead_months = (lead_months
                   .withColumn("both", F.col("men") & F.col("bot") & has_month)
                   .withColumn("both_r", F.col("men_r") & F.col("bot") & has_month))
    aggs = []
    for prefix in MESSAGE_METRICS.values():
        aggs += _period_flags(prefix, F.col("month"), F.col(prefix),
                              F.col(f"{prefix}_r"), cfg)
    return lead_months.groupBy(*group, "lead_id").agg(*aggs)


def message_key_flags(classified: DataFrame, group: list[str],
                      cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per ``group + lead_id``: period flags of metrics 1 to 4."""
    return key_flags_from_lead_months(lead_month_flags(classified, group, cfg), group, cfg)


def booking_key_flags(bookings: DataFrame, group: list[str], key: str,
                      cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per ``group + key`` of bot bookings (``appointment_id`` or ``lead_id``): period flags.

    ``lead_id`` is kept so verdicts can be joined; an appointment id always
    belongs to one lead.
    """
    ts = F.col("created_at")
    keys = [*group, key] if key == "lead_id" else [*group, key, "lead_id"]
    return bookings.groupBy(*keys).agg(
        *_period_flags("bk", month_of(ts), F.lit(True), ts >= cutoff(cfg), cfg))


def _count_cells(flags: DataFrame, group: list[str], prefixes: dict[int, str],
                 cfg: FunnelConfig) -> DataFrame:
    cells = cell_names(cfg)
    wide = flags.groupBy(*group).agg(*[
        F.count_if(F.col(f"{prefix}_{cell}")).alias(f"{prefix}_{cell}")
        for prefix in prefixes.values() for cell in cells])
    label = dict(METRICS)
    rows = F.inline(F.array(*[
        F.struct(F.lit(order).cast("int").alias("sort_order"), F.lit(label[order]).alias("metric"),
                 *[F.col(f"{prefix}_{cell}").cast("bigint").alias(cell) for cell in cells])
        for order, prefix in prefixes.items()]))
    return wide.select(*group, rows)


def calendar_rows(msg_flags: DataFrame, bookings_by_group: DataFrame, marked: DataFrame,
                  group: list[str], cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Calendar rows from per-lead message flags and bookings, minus ``marked`` leads."""
    msg_flags = msg_flags.join(marked, "lead_id", "left_anti")
    appt_flags = booking_key_flags(bookings_by_group, group, "appointment_id", cfg).join(
        marked, "lead_id", "left_anti")
    lead_appt_flags = booking_key_flags(bookings_by_group, group, "lead_id", cfg).join(
        marked, "lead_id", "left_anti")
    rows = (_count_cells(msg_flags, group, MESSAGE_METRICS, cfg)
            .unionByName(_count_cells(appt_flags, group, {5: "bk"}, cfg))
            .unionByName(_count_cells(lead_appt_flags, group, {6: "bk"}, cfg)))
    return rows.filter(F.col("lifetime") > 0)


def monthly_calendar(classified: DataFrame, bookings_by_group: DataFrame, blacklist: DataFrame,
                     group: list[str], cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The calendar rows per group: metrics with at least one clean event.

    ``classified`` holds the group's lead messages with ``is_convo``,
    ``is_bot`` and ``is_mention``; ``bookings_by_group`` the bot bookings
    credited to each group; ``blacklist`` verdicts per lead.
    """
    marked = blacklist.filter("is_blacklisted").select("lead_id")
    return calendar_rows(message_key_flags(classified, group, cfg), bookings_by_group, marked,
                         group, cfg)


def tenant_bookings(appointments: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Bot bookings of any tenant's leads, for a single-tenant calendar."""
    return bot_appointments(appointments, cfg).select("appointment_id", "lead_id", "created_at")


def bookings_per_tenant(messages: DataFrame, appointments: DataFrame,
                        cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Bot bookings credited to every tenant their lead has any message to."""
    lead_tenants = (messages.filter(F.col("lead_id").isNotNull())
                    .select("lead_id", "tenant_id").distinct())
    return tenant_bookings(appointments, cfg).join(lead_tenants, "lead_id")


def metric_events(classified: DataFrame, bookings: DataFrame, same_month: DataFrame) -> DataFrame:
    """The long event table the calendar counts, before exclusions, one row per membership."""
    label = dict(METRICS)
    lead_key = F.concat(F.lit("lead:"), F.col("lead_id").cast("string"))

    def events(rows: DataFrame, order: int, key: Column, ts: str) -> DataFrame:
        return rows.select(F.lit(order).cast("int").alias("sort_order"),
                           F.lit(label[order]).alias("metric"), "lead_id",
                           F.col(ts).alias("ts"), key.alias("record_key"))

    return (events(classified.filter("is_convo"), 1, lead_key, "sent_at")
            .unionByName(events(classified.filter("is_bot"), 2, lead_key, "sent_at"))
            .unionByName(events(classified.filter("is_mention"), 3, lead_key, "sent_at"))
            .unionByName(events(same_month, 4, lead_key, "sent_at"))
            .unionByName(events(bookings, 5, F.concat(F.lit("appointment:"),
                                                      F.col("appointment_id").cast("string")),
                                "created_at"))
            .unionByName(events(bookings, 6, lead_key, "created_at")))
