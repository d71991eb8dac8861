"""Runnable jobs: every report of the library as a function of ``(spark, base_dir)``.

``base_dir`` is a folder holding the CRM tables as ``<name>.parquet``. Each job
reads the tables it needs with their declared schemas and returns a DataFrame;
nothing is collected. Most take a :class:`~chatfunnel.config.FunnelConfig` as a
third argument, for another tenant, other patterns or the present time.

The reports that others read are written as tables, each run in a new folder
below the cluster's shared work folder, and returned in their order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .config import DEFAULT_CONFIG as CFG, FunnelConfig
from .operators import (activity, attribution, bookings, calendar, catalogue, chat_texts, economics, exclusions, forecast,
                        journey, linking, mentions, messages as msg)
from .plans import bundle, incremental, models, reports
from .plans.published import publish
from .session import run_folder
from .sources.tables import Tables, load_tables


def _t(spark: SparkSession, base_dir: str) -> Tables:
    return load_tables(spark, base_dir)


def _published(spark: SparkSession, report: DataFrame, name: str, order: list[str],
               partition_by: list[str] | None = None) -> DataFrame:
    return publish(report, run_folder(spark, name), order, partition_by)


# Message filters ---------------------------------------------------------------------------

def tenant_messages(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """The tenant's messages that belong to a lead, copies kept."""
    return msg.tenant_messages(_t(spark, base_dir).messages, cfg.tenant_id)


def conversation_events(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """The tenant's messages with real content."""
    return msg.conversation_events(_t(spark, base_dir).messages, cfg.tenant_id)


def bot_events(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """The tenant's real-content messages sent by the bot."""
    return msg.bot_events(_t(spark, base_dir).messages, cfg.tenant_id, cfg)


def ad_messages(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """Click-to-chat ad messages of every tenant."""
    return msg.ad_messages(_t(spark, base_dir).messages, cfg)


def timed_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages with one event time; rows with no time dropped."""
    return msg.timed_messages(_t(spark, base_dir).messages)


def window_start(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """The first ad message's event time, across all tenants."""
    return msg.window_start(_t(spark, base_dir).messages, cfg)


def cohort_size(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """Distinct timed ad leads, blacklisted ones included."""
    return msg.cohort_size(_t(spark, base_dir).messages, cfg).select(
        F.col("n").cast("bigint"))


def ad_cohort(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """Distinct leads that ever sent an ad message."""
    return msg.ad_cohort(_t(spark, base_dir).messages, cfg)


def cohort_messages(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """The tenant's messages from ad-cohort leads, at any time."""
    return msg.cohort_messages(_t(spark, base_dir).messages, cfg.tenant_id, cfg)


def active_projects(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """The tenant's mentionable catalogue entries."""
    return catalogue.active_projects(_t(spark, base_dir).projects, cfg.tenant_id)


def bot_appointments(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """Bot bookings of known leads, any tenant."""
    return bookings.bot_appointments(_t(spark, base_dir).appointments, cfg)


def booked_leads(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """Distinct leads with a bot booking."""
    return bookings.booked_leads(_t(spark, base_dir).appointments, cfg)


# Exclusions --------------------------------------------------------------------------------

def phone_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per lead, whether a contact phone is blocked."""
    t = _t(spark, base_dir)
    return exclusions.phone_flags(t.prospects, t.phone_rules)


def lead_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Block list and review verdicts reduced to one row per lead."""
    t = _t(spark, base_dir)
    return exclusions.lead_rules(t.blocked_leads, t.lead_reviews)


def lead_universe(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """Leads known to the tenant."""
    t = _t(spark, base_dir)
    return exclusions.lead_universe(t.messages, t.appointments, cfg.tenant_id)


def lead_blacklist(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """One exclusion verdict per lead known to the tenant."""
    return reports.tenant_blacklist(_t(spark, base_dir), cfg.tenant_id)


def lead_blacklist_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """The exclusion verdict of every lead of every tenant."""
    return reports.tenant_blacklist(_t(spark, base_dir), None)


def exclude_blacklisted_messages(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """The tenant's lead messages minus those of blacklisted leads."""
    t = _t(spark, base_dir)
    rows = msg.tenant_messages(t.messages, cfg.tenant_id)
    return exclusions.drop_blacklisted(rows, reports.tenant_blacklist(t, cfg.tenant_id)).select(
        msg.MESSAGE_COLUMNS)


def blacklist_reasons(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """Counts of the tenant's excluded leads per rule."""
    t = _t(spark, base_dir)
    return exclusions.blacklist_reasons(t.messages, t.appointments, t.prospects,
                                        t.blocked_leads, t.lead_reviews, t.phone_rules,
                                        cfg.tenant_id)


def phone_linked_leads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leads grouped into people by shared phone numbers."""
    return linking.phone_linked_leads(_t(spark, base_dir).prospects)


# Mentions ----------------------------------------------------------------------------------

def substring_mentions(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """The tenant's messages containing an active project name."""
    t = _t(spark, base_dir)
    return mentions.substring_mentions(t.messages, t.projects, cfg.tenant_id, cfg)


def fuzzy_mentions(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """The tenant's messages naming an active project approximately."""
    t = _t(spark, base_dir)
    return mentions.fuzzy_mentions(t.messages, t.projects, cfg.tenant_id, cfg)


def project_mentions(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """The tenant's messages mentioning an active project either way."""
    t = _t(spark, base_dir)
    return mentions.project_mentions(t.messages, t.projects, cfg.tenant_id, cfg)


def same_month_mentions(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """Mentions whose lead got a bot message in the same month."""
    t = _t(spark, base_dir)
    return mentions.same_month_mentions(t.messages, t.projects, cfg.tenant_id, cfg)


def mention_pairs(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """Every (message, project) mention of every tenant with kind and score."""
    t = _t(spark, base_dir)
    return mentions.mention_pairs(t.messages, t.projects, cfg)


def unmentioned_projects(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """Active catalogue entries never mentioned by their tenant's messages."""
    t = _t(spark, base_dir)
    return mentions.unmentioned_projects(t.messages, t.projects, cfg)


def approx_fuzzy_mentions(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """Messages of every tenant with an approximate similarity match, scored natively."""
    t = _t(spark, base_dir)
    return mentions.approx_fuzzy_mentions(t.messages, t.projects, cfg)


def project_demand_monthly(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """Per tenant, project and month: clean leads and their messages mentioning it."""
    t = _t(spark, base_dir)
    return mentions.project_demand_monthly(t.messages, t.projects,
                                           reports.tenant_blacklist(t, None), cfg)


def top_projects_per_tenant(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """Each tenant's five most-mentioned projects by distinct clean leads."""
    t = _t(spark, base_dir)
    return mentions.top_projects(t.messages, t.projects, reports.tenant_blacklist(t, None),
                                 5, cfg)


# Funnel flags and counts -------------------------------------------------------------------

def message_flags(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """Per lead of the tenant: conversation, bot message and mention flags."""
    from .operators import funnel
    t = _t(spark, base_dir)
    classified = funnel.classify_messages(t.messages, t.projects, cfg.tenant_id, cfg)
    return funnel.lead_message_flags(classified, [])


def cohort_lead_flags(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """Funnel flags per ad-cohort lead with its verdict."""
    return reports.cohort_lead_flags(_t(spark, base_dir), cfg)


def stage_counts(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """Raw, blacklisted and clean counts of the six cohort stages."""
    return reports.stage_counts(_t(spark, base_dir), cfg)


def period_lead_flags(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """Windowed funnel flags per lead active since the first ad message."""
    return reports.period_lead_flags(_t(spark, base_dir), cfg)


def period_stage_counts(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """The five clean-lead counts of the period funnel."""
    return reports.period_stage_counts(_t(spark, base_dir), cfg)


def cohort_bot_overlap(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """Clean windowed leads that talked to the bot and sent a windowed ad."""
    return reports.cohort_bot_overlap(_t(spark, base_dir), cfg)


def clean_appointment_count(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """Distinct windowed bot bookings of clean leads."""
    return reports.clean_appointment_count(_t(spark, base_dir), cfg)


def origin_split_funnel(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """The tenant's funnel split into ad leads and other leads."""
    return reports.origin_split_funnel(_t(spark, base_dir), cfg)


def metric_events(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """The labelled event table the tenant's calendar counts."""
    return reports.metric_events(_t(spark, base_dir), cfg)


# The four reports --------------------------------------------------------------------------

def monthly_bot_metrics(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """The tenant's monthly activity calendar."""
    return _published(spark, reports.monthly_bot_metrics(_t(spark, base_dir), cfg), "monthly_bot_metrics", ["sort_order"])


def ad_cohort_funnel(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """The tenant's all-time ad-cohort funnel."""
    return _published(spark, reports.ad_cohort_funnel(_t(spark, base_dir), cfg), "ad_cohort_funnel", ["sort_order"])


def ad_observed_period(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """How long ad traffic has run and its daily lead rate."""
    return _published(spark, reports.ad_observed_period(_t(spark, base_dir), cfg), "ad_observed_period", ["metric"])


def ad_period_funnel(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """The tenant's eight period-funnel counts."""
    return _published(spark, reports.ad_period_funnel(_t(spark, base_dir), cfg), "ad_period_funnel", ["sort_order"])


def all_tenant_monthly_metrics(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """Every tenant's monthly activity calendar."""
    return _published(spark, reports.all_tenant_monthly_metrics(_t(spark, base_dir), cfg), "all_tenant_monthly_metrics", ["tenant_id", "sort_order"], ["tenant_id"])


def approx_monthly_metrics(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """Every tenant's calendar with sketch-based distinct counts."""
    return reports.approx_monthly_metrics(_t(spark, base_dir), cfg)


def all_tenant_cohort_funnels(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """Every tenant's ad-cohort funnel."""
    return reports.all_tenant_cohort_funnels(_t(spark, base_dir), cfg)


def all_tenant_period_funnels(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """Every tenant's period funnel."""
    return reports.all_tenant_period_funnels(_t(spark, base_dir), cfg)


# Chat activity -----------------------------------------------------------------------------

def conversation_sessions(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """Chat sessions split by 30 minutes of silence."""
    return activity.conversation_sessions(_t(spark, base_dir).messages, 1800, cfg)


def bot_reply_latency(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """Per tenant and month: lead messages the bot answered, and how fast."""
    return activity.bot_reply_latency(_t(spark, base_dir).messages, cfg)


def ordered_lead_journey(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """Per tenant: leads that reach conversation, bot, project mention and booking in that order, and how fast."""
    t = _t(spark, base_dir)
    return journey.ordered_lead_journey(t.messages, t.appointments, t.projects,
                                        reports.tenant_blacklist(t, None), cfg)


def follow_up_queue(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """Each tenant's clean leads that still wait for an answer, longest wait first."""
    t = _t(spark, base_dir)
    return journey.follow_up_queue(t.messages, t.appointments, reports.tenant_blacklist(t, None), cfg)


def related_projects(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """For each project, the tenant's other projects that the same leads ask about."""
    t = _t(spark, base_dir)
    return journey.related_projects(t.messages, t.projects, reports.tenant_blacklist(t, None), cfg)


def rolling_active_leads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tenant and day: distinct conversation leads over the trailing 30 days."""
    return activity.rolling_active_leads(_t(spark, base_dir).messages, 30)


def lead_activity_summary(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """One profile row per lead and tenant."""
    t = _t(spark, base_dir)
    mentioned = mentions.mention_pairs(t.messages, t.projects, cfg).select(
        "message_id").distinct()
    return activity.lead_activity_summary(t.messages, mentioned,
                                          bookings.booked_leads(t.appointments, cfg), cfg)


def message_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tenant validation counts of the raw chat log."""
    return _published(spark, activity.message_quality_report(_t(spark, base_dir).messages), "message_quality_report", ["tenant_id"])


def monthly_exclusion_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tenant and month: conversation leads before and after exclusion."""
    t = _t(spark, base_dir)
    return activity.monthly_exclusion_share(t.messages, reports.tenant_blacklist(t, None))


def weekly_ad_cohorts(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """Per tenant and week of first ad contact: clean leads booked within 30 days."""
    t = _t(spark, base_dir)
    return activity.weekly_ad_cohorts(t.messages, t.appointments,
                                      reports.tenant_blacklist(t, None), 30, cfg)


def booking_delay_quantiles(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """Per tenant: approximate median and p90 days from first ad to booking."""
    t = _t(spark, base_dir)
    return activity.booking_delay_quantiles(t.messages, t.appointments, 10_000, cfg)


def orphan_bookings(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """Bot bookings per month of leads that never wrote."""
    t = _t(spark, base_dir)
    return activity.orphan_bookings(t.messages, t.appointments, cfg)


# Unit economics ----------------------------------------------------------------------------

def _blocked_ids(t: Tables) -> DataFrame:
    return exclusions.blocked_lead_ids(t.blocked_leads, t.lead_reviews, t.prospects,
                                       t.phone_rules)


def _rates(t: Tables, cfg: FunnelConfig) -> DataFrame:
    return economics.tenant_month_rates(t.messages, t.appointments, _blocked_ids(t), cfg)


def _sales(t: Tables) -> DataFrame:
    return economics.sale_economics(economics.annual_margin(t.revenue, t.accounts), t.accounts)


def _projection(t: Tables, cfg: FunnelConfig) -> DataFrame:
    return economics.monthly_projection(_rates(t, cfg), _sales(t), t.accounts)


def _time_value(t: Tables) -> DataFrame:
    return economics.time_value(t.activity, economics.annual_margin(t.revenue, t.accounts),
                                t.accounts)


def annual_margin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Annual profit and net margin per account."""
    t = _t(spark, base_dir)
    return economics.annual_margin(t.revenue, t.accounts)


def sale_economics(spark: SparkSession, base_dir: str) -> DataFrame:
    """What one assisted sale leaves an account per year."""
    return _sales(_t(spark, base_dir))


def tenant_month_rates(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """Per tenant and month: clean conversation leads, bookings and the rate."""
    return _published(spark, _rates(_t(spark, base_dir), cfg), "tenant_month_rates", ["tenant_id", "month"])


def monthly_projection(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """Projected monthly sales, gain and net result per account."""
    return _projection(_t(spark, base_dir), cfg)


def time_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Value of the hours the bot saved per account and month."""
    return _time_value(_t(spark, base_dir))


def first_sale_progress(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """Leads needed for one sale and the progress toward it."""
    t = _t(spark, base_dir)
    return economics.first_sale_progress(_rates(t, cfg), t.accounts)


def currency_views(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """The monthly projection in every display currency."""
    t = _t(spark, base_dir)
    return economics.convert_currency(_projection(t, cfg), t.fx_rates, economics.MONEY_COLUMNS).select(
        "account_id", "month", "currency", "marketing", "gain", "net_before_fee",
        "net_after_fee", "appts", "sales")


def coverage_summary(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """Fee coverage by sales and by saved time, side by side."""
    t = _t(spark, base_dir)
    return economics.coverage_summary(_projection(t, cfg), _sales(t), _time_value(t))


def break_even_lead_volume(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """Monthly lead volume at which the net after fee is zero."""
    t = _t(spark, base_dir)
    return economics.break_even_lead_volume(_projection(t, cfg), _rates(t, cfg), _sales(t), t.accounts)


def value_presentation_figures(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """Every figure of the value presentation per account and month, and whether it rests on assumptions."""
    t = _t(spark, base_dir)
    # Most figures start from the monthly rates: they are counted once, as a table.
    rates = tenant_month_rates(spark, base_dir, cfg)
    figures = economics.value_figures(
        _time_value(t), economics.annual_margin(t.revenue, t.accounts), _sales(t), rates,
        economics.first_sale_progress(rates, t.accounts), economics.monthly_projection(rates, _sales(t), t.accounts), t.accounts)
    return _published(spark, figures, "value_presentation_figures", ["account_id", "month", "figure"])


# What brings bookings ----------------------------------------------------------------------

def reply_speed_conversion(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """Whether leads that the bot answers sooner book more often."""
    t = _t(spark, base_dir)
    return attribution.reply_speed_conversion(t.messages, t.appointments, reports.tenant_blacklist(t, None), cfg)


def bot_autonomy(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """How many of its bookings the bot reaches before any agent joins the chat."""
    t = _t(spark, base_dir)
    return attribution.bot_autonomy(t.messages, t.appointments, reports.tenant_blacklist(t, None), cfg)


def booking_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bookings credited to the first and to the latest channel of their leads."""
    t = _t(spark, base_dir)
    return attribution.booking_attribution(t.messages, t.appointments, reports.tenant_blacklist(t, None))


def ad_return(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """What an account's ad leads cost and what their bookings are worth, by month of first ad contact."""
    t = _t(spark, base_dir)
    return attribution.ad_return(t.messages, t.appointments, reports.tenant_blacklist(t, None), t.accounts, _sales(t), cfg)


# Texts -------------------------------------------------------------------------------------

def chat_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chats of leads that agreed to it, as training text without their names, addresses and numbers."""
    t = _t(spark, base_dir)
    return chat_texts.chat_corpus(t.messages, t.contact_messages, t.lead_profiles)


def lead_question_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """What leads ask about, per tenant and month."""
    return chat_texts.lead_question_topics(_t(spark, base_dir).messages)


# Loading and merging -----------------------------------------------------------------------

def ingest_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chat-log files loaded into a typed table, one row per message."""
    from .sources import ingest
    return ingest.ingest_messages_job(spark, base_dir)


def ingest_appointments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Booking files loaded into a typed table, one row per appointment."""
    from .sources import ingest
    return ingest.ingest_appointments_job(spark, base_dir)


def ingest_prospects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contact files loaded into a typed table, phones kept as text."""
    from .sources import ingest
    return ingest.ingest_prospects_job(spark, base_dir)


# Streams -----------------------------------------------------------------------------------

def stream_tenant_daily_activity(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """Streamed daily messages, leads and bot messages per tenant, late rows included."""
    from .streaming import activity as stream
    return stream.stream_tenant_daily_activity(spark, base_dir, cfg)


def stream_new_ad_leads(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """Streamed count of leads whose first ad message fell on each day."""
    from .streaming import activity as stream
    return stream.stream_new_ad_leads(spark, base_dir, cfg)


# Incremental calendar ----------------------------------------------------------------------

def incremental_monthly_metrics(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """The tenant's calendar built batch by batch (one created_at day each) in a fresh folder.

    The folder lies below the cluster's shared work folder; to resume a
    stopped run, call :func:`chatfunnel.plans.incremental.run` with its folder.
    """
    root = run_folder(spark, "incremental-monthly-metrics")
    return incremental.run(_t(spark, base_dir), root, cfg)


def incremental_monthly_metrics_all_tenants(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """Every tenant's calendar built batch by batch in a fresh folder, to refresh all accounts daily."""
    root = run_folder(spark, "incremental-monthly-metrics-all-tenants")
    return incremental.run(_t(spark, base_dir), root, cfg, all_tenants=True)


def report_bundle(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """Refresh the tenant's four reports as tables in a fresh folder; one row per table."""
    root = run_folder(spark, "report-bundle")
    return bundle.refresh_reports(_t(spark, base_dir), os.path.join(root, "reports"),
                                  os.path.join(root, "work"), cfg)


# Models and forecasts ----------------------------------------------------------------------

def booking_propensity(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """Scores of odd-id leads from a booking model trained on even-id leads."""
    t = _t(spark, base_dir)
    return models.booking_propensity(t.messages, t.projects, t.prospects, t.appointments, cfg)


def lead_rejection_classifier(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """Per lead: review verdict, rejection score and review-queue flag."""
    t = _t(spark, base_dir)
    return models.lead_rejection_scores(t.messages, t.lead_reviews, t.prospects, t.projects, cfg)


def lead_volume_forecast(spark: SparkSession, base_dir: str, cfg: FunnelConfig = CFG) -> DataFrame:
    """Each tenant's conversation leads forecast for the three months from as_of."""
    return forecast.lead_volume_forecast(_t(spark, base_dir).messages, cfg)
