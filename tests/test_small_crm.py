"""The four reports over a small chat log made up for the test, with results worked out by hand."""

import tempfile
from datetime import datetime

import pytest

from chatfunnel.config import FunnelConfig
from chatfunnel.plans import reports
from chatfunnel.sources import schemas
from chatfunnel.sources.tables import load_tables

CFG = FunnelConfig(as_of=datetime(2026, 6, 15, 12))


def d(month, day, *time):
    return datetime(2026, month, day, *time)


# lead, tenant, content, sender, origin, sent, created
MESSAGES = [
    (101, 8, "info de TORRE AZUL", "lead", "organic", datetime(2026, 1, 31, 23, 59, 59), None),
    (101, 8, "buenas", " Bot ", "organic", d(2, 1), None),  # a second later, but in the next month
    (101, 8, "sigo aqui", "lead", "CTWA", d(5, 10), None),  # an old lead joins the cohort
    (102, 8, "precio tore azul", "lead", "fb_ctwa", d(5, 1, 9, 30), None),  # first ad message; a misspelt name
    (102, 8, "buenas", "bot", None, d(5, 16, 12), None),  # exactly thirty days before the report
    (103, 8, "   ", "bot", "CTWA", d(5, 3), None),  # blank, but in the cohort
    (104, 9, "buenas", "bot", "CTWA", d(5, 4), None),  # another tenant
    (105, 8, "una consola", "bot", "CTWA", None, d(5, 5)),  # holds a project's name inside a word
    (106, 8, "\t", "lead", "organic", d(6, 1), None),  # a tab is content
    (107, 8, "Villa Sur, Los Pinos, Monte Real", None, "organic", d(6, 20), None),  # no project on sale; after the report
    (109, 8, "torre-azul?", "lead", "CTWA", None, None),  # no time at all
    (901, 8, "Torre Azul", "bot", "CTWA", d(5, 6), None),  # blocked by id despite a good review
    (902, 8, "buenas", "lead", "CTWA", d(5, 7), None),  # blocked by review
    (903, 8, "buenas", "bot", "organic", d(5, 8), None),  # blocked by phone
    (904, 8, "buenas", "lead", "organic", d(5, 9), None),  # blocked by one of two phones
    (905, 9, "buenas", "lead", "CTWA", d(5, 11), None),
    (None, 8, "buenas", "bot", "CTWA", d(4, 1), None),  # must not start the ad period
]
TABLES = {
    "messages": (schemas.MESSAGES, [(i, *row) for i, row in enumerate(MESSAGES)]),
    "appointments": (schemas.APPOINTMENTS, [
        (1, 102, "Via ASSISTANT", d(5, 17)), (2, 102, "assistant", d(6, 2)), (3, 108, "assistant", d(5, 20)),
        (4, 104, "assistant", d(3, 10)), (5, 106, "manual", d(6, 3)), (6, 901, "assistant", d(5, 21)),
        (7, None, "assistant", d(5, 22))]),
    "prospects": (schemas.PROSPECTS, [
        (1, 101, "99900000101"), (2, 102, None), (3, 903, "99900000903"), (4, 904, "99900000904"),
        (5, 904, "3300000904"), (6, None, "3900000000")]),
    "projects": (schemas.PROJECTS, [
        (1, 8, "Torre Azul", 1, None, d(1, 1)), (2, 8, "Sol", 1, None, d(1, 1)), (3, 8, "Villa Sur", 0, None, d(1, 1)),
        (4, 8, "Los Pinos", 1, d(1, 1), d(1, 1)), (5, 9, "Monte Real", 1, None, d(1, 1)), (6, 8, " ", 1, None, d(1, 1))]),
    "blocked_leads": (schemas.BLOCKED_LEADS, [(901, "spam"), (905, "spam")]),
    "lead_reviews": (schemas.LEAD_REVIEWS, [(902, False, "off_topic"), (901, True, "confirmed")]),
    "phone_rules": (schemas.PHONE_RULES, [("33", "prefix"), ("39", "prefix"), ("99900000903", "exact")]),
}


@pytest.fixture(scope="module")
def crm(spark):
    folder = tempfile.mkdtemp(prefix="small-crm-")
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return load_tables(spark, folder)


def rows(found, *columns):
    return [tuple(r) for r in found.orderBy("sort_order").select(*columns).collect()]


def test_monthly_calendar(crm):
    found = reports.monthly_bot_metrics(crm, CFG)
    assert rows(found, "sort_order", *CFG.month_columns, "last_30d", "lifetime") == [
        (1, 1, 1, 0, 0, 2, 2, 3, 6),
        (2, 0, 1, 0, 0, 1, 0, 1, 3),
        (3, 1, 0, 0, 0, 1, 0, 0, 4),
        (4, 0, 0, 0, 0, 1, 0, 0, 1),
        (5, 0, 0, 1, 0, 2, 1, 3, 4),
        (6, 0, 0, 1, 0, 2, 1, 2, 3)]


def test_ad_cohort_funnel(crm):
    assert rows(reports.ad_cohort_funnel(crm, CFG), "sort_order", "leads", "blacklisted", "pct_of_cohort", "pct_of_prev") == [
        (1, 7, 2, 100.0, None),
        (2, 4, 2, 57.1, 57.1),
        (3, 3, 1, 42.9, 75.0),
        (4, 4, 1, 57.1, 133.3),
        (5, 3, 1, 42.9, 75.0),
        (6, 2, 1, 28.6, 66.7)]


def test_ad_observed_period(crm):
    found = reports.ad_observed_period(crm, CFG).select("leads", "days", "hours", "leads_per_day").first()
    assert tuple(found) == (8, 45, 2, 0.2)


def test_ad_period_funnel(crm):
    assert [n for n, in rows(reports.ad_period_funnel(crm, CFG), "n")] == [5, 2, 2, 2, 8, 2, 3, 1]
