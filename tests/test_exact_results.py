"""Results worked out by hand, on rows made up for the test."""

from datetime import date, datetime, timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from chatfunnel.functions.numeric import rounded_ratio
from chatfunnel.operators.activity import bot_reply_latency
from chatfunnel.operators.economics import tenant_month_rates
from chatfunnel.operators.forecast import lead_volume_forecast
from chatfunnel.operators.linking import phone_linked_leads
from chatfunnel.config import DEFAULT_CONFIG
from chatfunnel.plans.reports import ad_observed_period, all_tenant_period_funnels
from chatfunnel.sources import schemas
from chatfunnel.sources.tables import load_tables

MESSAGES = ("message_id long, lead_id long, tenant_id long, content string, sender_type string, origin string, "
            "sent_at timestamp_ntz, created_at timestamp_ntz")


def messages(spark, rows):
    return spark.createDataFrame([(i, lead, 8, "hola", "lead", "CTWA", at, at) for i, (lead, at) in enumerate(rows)], MESSAGES)


@pytest.mark.parametrize("a, b, want", [(171454, 300007, 57.1), (23, 80, 28.8), (1, 2000, 0.1), (0, 5, 0.0), (3, 0, None), (3, None, None)])
def test_percentages_round_once(spark, a, b, want):
    row = spark.createDataFrame([(a, b)], "a long, b long").select(rounded_ratio(F.col("a"), F.col("b")).alias("x")).first()
    assert row.x == want


def test_observed_period_counts_whole_days(spark):
    cfg = DEFAULT_CONFIG
    first = datetime.fromordinal(cfg.as_of.toordinal() - 30).replace(hour=cfg.as_of.hour, minute=cfg.as_of.minute, second=cfg.as_of.second, microsecond=10_000)
    found = ad_observed_period(SimpleNamespace(messages=messages(spark, [(1, first), (2, first), (2, cfg.as_of)])), cfg).first()
    assert (found.leads, found.days, found.hours, found.leads_per_day) == (2, 29, 23, 0.1)


def test_observed_period_before_the_first_ad(spark):
    first = DEFAULT_CONFIG.as_of + timedelta(hours=1)
    found = ad_observed_period(SimpleNamespace(messages=messages(spark, [(1, first), (2, first)]))).first()
    assert (found.leads, found.days, found.hours, found.leads_per_day) == (2, -1, -1, -48.0)


def test_month_with_only_blacklisted_leads_stays(spark):
    rows = messages(spark, [(1, datetime(2026, 1, 5)), (2, datetime(2026, 2, 5)), (3, datetime(2026, 2, 6))])
    booked = spark.createDataFrame([(1, 2, "assistant", datetime(2026, 2, 7)), (2, 1, "assistant", datetime(2026, 1, 7))],
                                   "appointment_id long, lead_id long, source string, created_at timestamp_ntz")
    got = tenant_month_rates(rows, booked, spark.createDataFrame([(1,), (1,)], "lead_id long")).orderBy("month").collect()
    assert [tuple(r) for r in got] == [(8, date(2026, 1, 1), 0, 0, None), (8, date(2026, 2, 1), 2, 1, 0.5)]


def test_forecast_fits_all_months(spark):
    rows = messages(spark, [(10 * m + k, datetime(2025, 6 + m, 3)) for m in range(7) for k in range(m + 1)])
    cfg = DEFAULT_CONFIG.__class__(as_of=datetime(2026, 1, 15))
    got = lead_volume_forecast(rows, cfg).orderBy("month").first()
    assert got.history_months == 7 and got.forecast_leads == pytest.approx(8)


def test_long_phone_chains_are_one_group(spark):
    order = [1, *range(300, 1, -1)]
    rows = [(2 * i + k, lead, f"999{i:08d}") for i, pair in enumerate(zip(order, order[1:])) for k, lead in enumerate(pair)]
    rows.append((9999, 500, "99988888888"))
    got = phone_linked_leads(spark.createDataFrame(rows, "prospect_id long, lead_id long, phone string")).collect()
    assert {tuple(r) for r in got} == {(i, 1, 300) for i in order} | {(500, 500, 1)}


def test_reply_latency(spark):
    """Lead messages of two leads: replies after 2 s, 4 s and 2 hours, one without a reply, and a copy."""
    said = [(1, 1, "lead", 0), (2, 1, "bot", 2), (3, 2, " Lead", 0), (3, 2, " Lead", 0), (4, 2, "bot", 4), (5, 1, "lead", 10), (6, 1, "BOT ", 7210), (7, 2, "lead", 20)]
    rows = [(i, lead, 8, "x", who, None, datetime(2026, 3, 1, 23, 30) + timedelta(seconds=s), None) for i, lead, who, s in said]
    assert [tuple(r) for r in bot_reply_latency(spark.createDataFrame(rows, MESSAGES)).collect()] == [(8, date(2026, 3, 1), 4, 3, 2, 4.0)]


def test_tenant_whose_ads_have_no_time_gets_zeros(spark, tmp_path):
    none = {"appointments": schemas.APPOINTMENTS, "prospects": schemas.PROSPECTS, "projects": schemas.PROJECTS,
            "blocked_leads": schemas.BLOCKED_LEADS, "lead_reviews": schemas.LEAD_REVIEWS, "phone_rules": schemas.PHONE_RULES}
    for name, schema in none.items():
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    messages(spark, [(1, None)]).write.parquet(str(tmp_path / "messages.parquet"))
    got = all_tenant_period_funnels(load_tables(spark, str(tmp_path))).collect()
    assert sorted((r.tenant_id, r.sort_order, r.n) for r in got) == [(8, k, 0) for k in range(1, 9)]
