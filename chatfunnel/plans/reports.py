"""The four funnel reports, for one tenant or for every tenant at once.

* :func:`monthly_bot_metrics` - the activity calendar (six metrics by month,
  trailing 30 days and lifetime), blacklisted leads excluded.
* :func:`ad_cohort_funnel` - the all-time funnel of leads that ever came
  from an ad, with blacklisted counts and stage percentages.
* :func:`ad_observed_period` - how long ad traffic has run and its lead rate.
* :func:`ad_period_funnel` - eight counts over the open window that starts
  at the first ad message ever.

Each function takes a :class:`~chatfunnel.sources.tables.Tables` and returns
a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, FunnelConfig
from ..functions.numeric import rounded_ratio
from ..functions.timecols import event_time, ts_literal
from ..operators import calendar, exclusions, funnel, messages as msg
from ..operators.bookings import booked_leads, bot_appointments
from ..sources.tables import Tables


def tenant_blacklist(t: Tables, tenant_id: int | None) -> DataFrame:
    """Verdicts for the tenant's known leads (every tenant's leads for ``None``)."""
    if tenant_id is None:
        return exclusions.lead_blacklist_all(t.messages, t.appointments, t.prospects,
                                             t.blocked_leads, t.lead_reviews, t.phone_rules)
    return exclusions.lead_blacklist(t.messages, t.appointments, t.prospects, t.blocked_leads,
                                     t.lead_reviews, t.phone_rules, tenant_id)


# Monthly activity calendar ---------------------------------------------------------------

def tenant_classified(t: Tables, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The tenant's lead messages with their content flags."""
    return funnel.classify_messages(t.messages, t.projects, cfg.tenant_id, cfg)


def monthly_bot_metrics(t: Tables, cfg: FunnelConfig = DEFAULT_CONFIG,
                        classified: DataFrame | None = None,
                        blacklist: DataFrame | None = None) -> DataFrame:
    """One tenant's activity calendar; bookings of any tenant's leads count.

    ``classified`` and ``blacklist`` may be passed in already computed (as
    :func:`tenant_classified` and :func:`tenant_blacklist` give them) when
    several reports share them.
    """
    classified = classified if classified is not None else tenant_classified(t, cfg)
    blacklist = blacklist if blacklist is not None else tenant_blacklist(t, cfg.tenant_id)
    rows = calendar.monthly_calendar(classified, calendar.tenant_bookings(t.appointments, cfg),
                                     blacklist, [], cfg)
    return rows.select("sort_order", "metric", *calendar.cell_names(cfg))


def all_tenant_monthly_metrics(t: Tables, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every tenant's calendar; a booking counts for each tenant its lead wrote to."""
    classified = funnel.classify_messages(t.messages, t.projects, None, cfg)
    rows = calendar.monthly_calendar(
        classified, calendar.bookings_per_tenant(t.messages, t.appointments, cfg),
        tenant_blacklist(t, None), ["tenant_id"], cfg)
    return rows.select("tenant_id", "sort_order", "metric", *calendar.cell_names(cfg))


def approx_monthly_metrics(t: Tables, cfg: FunnelConfig = DEFAULT_CONFIG,
                           rsd: float = 0.01) -> DataFrame:
    """Every tenant's calendar with HyperLogLog++ distinct counts.

    The event table is reduced in one aggregation per tenant and metric with
    sketch buffers, instead of the exact plan's two shuffles on the key. With
    ``rsd`` 0.01 a cell stays within a few percent of the exact count; an empty
    cell is exactly 0 because a sketch of no values is empty. Row presence is
    exact: a metric row exists when it has a clean event.
    """
    classified = funnel.classify_messages(t.messages, t.projects, None, cfg)
    bot_months = (classified.filter("is_bot")
                  .select("tenant_id", "lead_id",
                          F.trunc(F.to_date("sent_at"), "month").alias("_m"))
                  .filter(F.col("_m").isNotNull()).distinct())
    same_month = (classified.filter("is_mention")
                  .withColumn("_m", F.trunc(F.to_date("sent_at"), "month"))
                  .join(bot_months, ["tenant_id", "lead_id", "_m"], "left_semi"))
    bookings = calendar.bookings_per_tenant(t.messages, t.appointments, cfg)
    lead_key = F.col("lead_id")
    events = (classified.filter("is_convo").select("tenant_id", F.lit(1).alias("sort_order"),
                                                  "lead_id", lead_key.alias("k"), "sent_at")
              .unionByName(classified.filter("is_bot").select(
                  "tenant_id", F.lit(2).alias("sort_order"), "lead_id", lead_key.alias("k"),
                  "sent_at"))
              .unionByName(classified.filter("is_mention").select(
                  "tenant_id", F.lit(3).alias("sort_order"), "lead_id", lead_key.alias("k"),
                  "sent_at"))
              .unionByName(same_month.select("tenant_id", F.lit(4).alias("sort_order"),
                                             "lead_id", lead_key.alias("k"), "sent_at"))
              .unionByName(bookings.select("tenant_id", F.lit(5).alias("sort_order"), "lead_id",
                                           F.col("appointment_id").alias("k"),
                                           F.col("created_at").alias("sent_at")))
              .unionByName(bookings.select("tenant_id", F.lit(6).alias("sort_order"), "lead_id",
                                           lead_key.alias("k"),
                                           F.col("created_at").alias("sent_at"))))
    marked = tenant_blacklist(t, None).filter("is_blacklisted").select("lead_id")
    clean = events.join(marked, "lead_id", "left_anti")
    month = F.trunc(F.to_date("sent_at"), "month")
    cells = [F.approx_count_distinct(F.when(month == F.lit(m.isoformat()).cast("date"),
                                            F.col("k")), rsd).alias(name)
             for m, name in zip(cfg.months, cfg.month_columns)]
    cells.append(F.approx_count_distinct(F.when(F.col("sent_at") >= calendar.cutoff(cfg),
                                                F.col("k")), rsd).alias("last_30d"))
    cells.append(F.approx_count_distinct("k", rsd).alias("lifetime"))
    label = F.create_map(*[x for order, name in calendar.METRICS
                           for x in (F.lit(order), F.lit(name))])
    out = clean.groupBy("tenant_id", "sort_order").agg(*cells)
    return out.select("tenant_id", F.col("sort_order").cast("int").alias("sort_order"),
                      label[F.col("sort_order")].alias("metric"),
                      *[F.col(c).cast("bigint").alias(c) for c in calendar.cell_names(cfg)])


# Ad-cohort funnel ------------------------------------------------------------------------

def cohort_lead_flags(t: Tables, cfg: FunnelConfig = DEFAULT_CONFIG,
                      classified: DataFrame | None = None,
                      blacklist: DataFrame | None = None) -> DataFrame:
    """One row of funnel flags per ad-cohort lead (cohort of any tenant) for the tenant."""
    classified = classified if classified is not None else tenant_classified(t, cfg)
    blacklist = blacklist if blacklist is not None else tenant_blacklist(t, cfg.tenant_id)
    flags = funnel.lead_message_flags(classified, [])
    return funnel.assemble_flags(msg.ad_cohort(t.messages, cfg), flags,
                                 booked_leads(t.appointments, cfg), blacklist, [])


def stage_counts(t: Tables, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Raw, blacklisted and clean counts of the tenant's six cohort stages."""
    out = funnel.stage_counts(cohort_lead_flags(t, cfg), [])
    return out.select(F.col("sort_order").cast("int"), "stage",
                      *[F.col(c).cast("bigint") for c in ("raw", "blacklisted", "clean")])


def ad_cohort_funnel(t: Tables, cfg: FunnelConfig = DEFAULT_CONFIG,
                     classified: DataFrame | None = None,
                     blacklist: DataFrame | None = None) -> DataFrame:
    """Six stage rows of the tenant's all-time ad-cohort funnel."""
    flags = cohort_lead_flags(t, cfg, classified, blacklist)
    return funnel.cohort_funnel_rows(funnel.stage_counts(flags, []), [])


def all_tenant_cohort_funnels(t: Tables, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Six stage rows per tenant; each cohort is built from ads sent to that tenant."""
    classified = funnel.classify_messages(t.messages, t.projects, None, cfg)
    cohort = (msg.ad_messages(t.messages, cfg).select("tenant_id", "lead_id").distinct())
    flags = funnel.assemble_flags(cohort, funnel.lead_message_flags(classified, ["tenant_id"]),
                                  booked_leads(t.appointments, cfg), tenant_blacklist(t, None),
                                  ["tenant_id"])
    return funnel.cohort_funnel_rows(funnel.stage_counts(flags, ["tenant_id"]), ["tenant_id"])


def origin_split_funnel(t: Tables, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The tenant's six-stage funnel for ad leads and for all other leads."""
    classified = funnel.classify_messages(t.messages, t.projects, cfg.tenant_id, cfg)
    flags = funnel.lead_message_flags(classified, [])
    segment = (flags.select("lead_id")
               .join(msg.ad_cohort(t.messages, cfg).withColumn("_ad", F.lit(True)), "lead_id",
                     "left")
               .select("lead_id", F.when(F.col("_ad"), F.lit("ad")).otherwise(F.lit("other"))
                       .alias("segment")))
    rows = funnel.assemble_flags(segment, flags.join(segment, "lead_id"),
                                 booked_leads(t.appointments, cfg),
                                 tenant_blacklist(t, cfg.tenant_id), ["segment"])
    counts = funnel.stage_counts(rows, ["segment"])
    # The twelve report cells, so a segment without leads still shows zeros.
    cells = t.spark.createDataFrame(
        [(seg, order) for seg in ("ad", "other") for order, _, _ in funnel.COHORT_STAGES],
        "segment string, sort_order int")
    return (cells.join(counts, ["segment", "sort_order"], "left")
            .select("segment", F.col("sort_order").cast("int"),
                    F.coalesce("clean", F.lit(0)).cast("bigint").alias("leads"),
                    F.coalesce("blacklisted", F.lit(0)).cast("bigint").alias("blacklisted")))


# Observed period -------------------------------------------------------------------------

def ad_observed_period(t: Tables, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row: distinct ad leads, days and hours since the first ad, leads per day."""
    ads = msg.timed_messages(msg.ad_messages(t.messages, cfg))
    agg = ads.agg(F.count_distinct("lead_id").alias("leads"), F.min("event_at").alias("first"))
    micros = F.timestamp_diff("MICROSECOND", F.col("first"), ts_literal(cfg.as_of))
    hour, day = 3_600_000_000, 86_400_000_000
    # Whole days and hours round down; before the first ad all of them are negative.
    whole = lambda x, unit: F.call_function("div", x - F.pmod(x, F.lit(unit)), F.lit(unit)).cast("int")
    return agg.select(
        F.lit("Observed Period").alias("metric"), F.col("leads").cast("bigint").alias("leads"),
        whole(micros, day).alias("days"), whole(micros % day, hour).alias("hours"),
        (rounded_ratio(F.col("leads"), F.abs(micros), scale=day) * F.signum(micros)).alias("leads_per_day"))


# Period funnel ---------------------------------------------------------------------------

def _period_flags(t: Tables, cfg: FunnelConfig, tenant_id: int | None,
                  classified: DataFrame | None = None, blacklist: DataFrame | None = None):
    """Windowed lead flags, windowed ad leads, windowed bookings and verdicts.

    For one tenant the window starts at the first ad message of any tenant (a
    scalar subquery); for every tenant at once it starts at each tenant's own
    first ad message, joined on ``tenant_id`` (one row per tenant).
    """
    group = [] if tenant_id is not None else ["tenant_id"]
    if classified is None:
        classified = funnel.classify_messages(t.messages, t.projects, tenant_id, cfg)
    classified = classified.withColumn("event_at",
                                       event_time(F.col("sent_at"), F.col("created_at")))
    bookings = bot_appointments(t.appointments, cfg)
    if tenant_id is not None:
        t0 = msg.window_start(t.messages, cfg).scalar()
        in_window = funnel.windowed(classified, F.col("event_at"), t0)
        ad_leads = funnel.windowed(funnel.ad_rows(t.messages, cfg), F.col("event_at"),
                                   t0).select("lead_id").distinct()
        booked = funnel.windowed(bookings, F.col("created_at"), t0)
        starts = None
    else:
        # A tenant whose ad messages all lack a time has an empty window, and eight zeros.
        starts = (msg.ad_messages(t.messages, cfg).groupBy("tenant_id")
                  .agg(F.min(event_time(F.col("sent_at"), F.col("created_at"))).alias("t0")))
        in_window = classified.join(starts, "tenant_id").filter(F.col("event_at") >= F.col("t0"))
        ad_leads = (funnel.ad_rows(t.messages, cfg).join(starts, "tenant_id")
                    .filter(F.col("event_at") >= F.col("t0"))
                    .select("tenant_id", "lead_id").distinct())
        lead_tenants = msg.lead_messages(t.messages).select("tenant_id", "lead_id").distinct()
        booked = (bookings.join(lead_tenants, "lead_id").join(starts, "tenant_id")
                  .filter(F.col("created_at") >= F.col("t0")))
    active = in_window.select(*group, "lead_id").distinct()
    flags = funnel.lead_message_flags(in_window, group)
    booked_leads_w = booked.select(*group, "lead_id").distinct().withColumn("_appt", F.lit(True))
    blacklist = blacklist if blacklist is not None else tenant_blacklist(t, tenant_id)
    rows = (active.join(flags, [*group, "lead_id"], "left")
            .join(booked_leads_w, [*group, "lead_id"], "left")
            .join(blacklist, "lead_id", "left"))
    false = F.lit(False)
    lead_flags = rows.select(
        *group, "lead_id",
        F.coalesce("has_convo", false).alias("has_convo"),
        F.coalesce("has_bot", false).alias("has_bot"),
        F.coalesce("has_proj", false).alias("has_proj"),
        (F.coalesce("has_bot", false) & F.coalesce("has_proj", false)).alias("has_bot_proj"),
        F.coalesce("_appt", false).alias("has_appt"),
        F.coalesce("is_blacklisted", false).alias("is_blacklisted"))
    return group, lead_flags, ad_leads, booked, blacklist, starts


def period_lead_flags(t: Tables, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Windowed funnel flags per lead active with the tenant since the first ad message."""
    return _period_flags(t, cfg, cfg.tenant_id)[1]


def period_stage_counts(t: Tables, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The five clean-lead counts of the period funnel in one row."""
    flags = period_lead_flags(t, cfg)
    return funnel.period_counts_row(flags, []).select(
        *[F.col(c).cast("bigint") for c in ("convo", "bot", "proj", "bot_proj", "appt")])


def cohort_bot_overlap(t: Tables, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Clean leads active in the window that talked with the bot and sent a windowed ad."""
    _, flags, ad_leads, _, _, _ = _period_flags(t, cfg, cfg.tenant_id)
    return (flags.filter(F.col("has_bot") & ~F.col("is_blacklisted"))
            .join(ad_leads, "lead_id", "left_semi").agg(F.count("*").cast("bigint").alias("n")))


def clean_appointment_count(t: Tables, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct windowed bot bookings of leads the tenant's blacklist does not mark."""
    t0 = msg.window_start(t.messages, cfg).scalar()
    booked = funnel.windowed(bot_appointments(t.appointments, cfg), F.col("created_at"), t0)
    clean = exclusions.drop_blacklisted(booked, tenant_blacklist(t, cfg.tenant_id))
    return clean.agg(F.count_distinct("appointment_id").cast("bigint").alias("n"))


def _period_rows(group, lead_flags, ad_leads, booked, blacklist, starts) -> DataFrame:
    counts = funnel.period_counts_row(lead_flags, group)
    clean = ~F.col("is_blacklisted")
    ad_count = ad_leads.groupBy(*group).agg(F.count("*").alias("ctwa"))
    overlap = (lead_flags.filter(F.col("has_bot") & clean)
               .join(ad_leads, [*group, "lead_id"], "left_semi")
               .groupBy(*group).agg(F.count("*").alias("ctwa_bot")))
    marked = blacklist.filter("is_blacklisted").select("lead_id")
    appts = (booked.join(marked, "lead_id", "left_anti").groupBy(*group)
             .agg(F.count_distinct("appointment_id").alias("appts")))
    if group:
        wide = (starts.select(*group).join(counts, group, "left").join(ad_count, group, "left")
                .join(overlap, group, "left").join(appts, group, "left"))
    else:
        # Global aggregates are one row each; combine them as scalar subqueries.
        wide = counts.select(*counts.columns, ad_count.scalar().alias("ctwa"),
                             overlap.scalar().alias("ctwa_bot"), appts.scalar().alias("appts"))
    cols = ["convo", "bot", "proj", "bot_proj", "ctwa", "ctwa_bot", "appts", "appt"]
    return wide.select(*group, F.inline(F.array(*[
        F.struct(F.lit(order).cast("int").alias("sort_order"), F.lit(label).alias("metric"),
                 F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("n"))
        for (order, label), c in zip(funnel.PERIOD_METRICS, cols)])))


def ad_period_funnel(t: Tables, cfg: FunnelConfig = DEFAULT_CONFIG,
                     classified: DataFrame | None = None,
                     blacklist: DataFrame | None = None) -> DataFrame:
    """Eight counts of the tenant over the open window from the first ad message ever."""
    return _period_rows(*_period_flags(t, cfg, cfg.tenant_id, classified, blacklist))


def all_tenant_period_funnels(t: Tables, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Eight counts per tenant with an ad message, from that tenant's first ad message."""
    return _period_rows(*_period_flags(t, cfg, None))


# Calendar events -------------------------------------------------------------------------

def metric_events(t: Tables, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The tenant's labelled calendar events before exclusions, copies kept."""
    classified = funnel.classify_messages(t.messages, t.projects, cfg.tenant_id, cfg)
    month = F.trunc(F.to_date("sent_at"), "month")
    bot_months = (classified.filter("is_bot").select("lead_id", month.alias("_m"))
                  .filter(F.col("_m").isNotNull()).distinct())
    same_month = (classified.filter("is_mention").withColumn("_m", month)
                  .join(bot_months, ["lead_id", "_m"], "left_semi"))
    return calendar.metric_events(classified, calendar.tenant_bookings(t.appointments, cfg),
                                  same_month)
