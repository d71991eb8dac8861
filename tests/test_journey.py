"""Journeys, queues and related projects on a small chat log made up for the test, with results worked out by hand."""

import random
import statistics
from datetime import datetime

from chatfunnel.operators import journey
from chatfunnel.operators.places import exact_medians
from chatfunnel.sources.schemas import APPOINTMENTS, MESSAGES, PROJECTS

SAID = [
    # lead 1 goes all the way; lead 2 names a project only before the bot speaks; lead 3 stops at the bot
    (1, 1, "hola", "lead", 1), (2, 1, "hola, soy el bot", " Bot ", 3), (3, 1, "info de Torre Azul", "lead", 4), (3, 1, "info de Torre Azul", "lead", 4),
    (4, 2, "Torre Azul?", "lead", 1), (5, 2, "te ayudo", "bot", 2),
    (6, 3, "hola", "prospecto", 1), (7, 3, "hola", "bot", 6), (8, 3, "sigo aqui", "Lead", 7), (9, 3, "alguien?", "lead", 8), (10, 3, "eco", None, 9),
    # lead 4 asks about both projects apart, lead 5 only in one list, lead 6 is blocked
    (11, 4, "Torre Azul", "lead", 2), (12, 4, "Casa Luna", "lead", 3), (13, 5, "Torre Azul o Casa Luna", "lead", 3),
    (14, 6, "Torre Azul", "lead", 1), (15, 6, "Casa Luna", "lead", 1), (16, 4, "Torre Azul y Casa Luna", "lead", 4), (17, 1, "   ", "lead", 9),
]


def at(hour):
    return datetime(2026, 5, 1, hour)


def tables(spark):
    messages = spark.createDataFrame([(i, lead, 8, text, who, None, at(h), at(h)) for i, lead, text, who, h in SAID], MESSAGES)
    projects = spark.createDataFrame([(1, 8, "Torre Azul", 1, None, at(0)), (2, 8, "Casa Luna", 1, None, at(0))], PROJECTS)
    booked = spark.createDataFrame([(1, 1, "assistant", at(2)), (2, 1, "assistant", at(10)), (3, 2, "assistant", at(9)), (4, 4, "manual", at(1))], APPOINTMENTS)
    verdicts = spark.createDataFrame([(6, True), (1, False)], "lead_id long, is_blacklisted boolean")
    return messages, projects, booked, verdicts


def test_ordered_journey(spark):
    messages, projects, booked, verdicts = tables(spark)
    got = journey.ordered_lead_journey(messages, booked, projects, verdicts).orderBy("step").collect()
    assert [tuple(r) for r in got] == [(8, 1, 5, None, None), (8, 2, 3, 0.6, 2.0), (8, 3, 1, 1 / 3, 1.0), (8, 4, 1, 1.0, 6.0)]


def test_journey_searches_mentions_once(spark, capsys):
    messages, projects, booked, verdicts = tables(spark)
    journey.ordered_lead_journey(messages, booked, projects, verdicts).explain()
    assert "ArrowEvalPython" not in capsys.readouterr().out


def test_first_booking_of_a_lead_with_several_tenants(spark):
    named = spark.createDataFrame([(1, 8, at(3)), (2, 8, at(5)), (3, 8, at(9)), (1, 9, at(1))], "tenant_id long, lead_id long, at_3 timestamp_ntz")
    bookings = spark.createDataFrame([(8, at(2)), (8, at(5)), (8, at(5)), (8, at(7)), (9, at(0))], "lead_id long, created_at timestamp_ntz")
    got = journey.first_booking_since(named, bookings).orderBy("tenant_id").collect()
    assert [tuple(r) for r in got] == [(1, 8, at(5)), (2, 8, at(5))]


def test_follow_up_queue(spark):
    messages, _, booked, verdicts = tables(spark)
    got = journey.follow_up_queue(messages, booked, verdicts).orderBy("position").collect()
    assert [tuple(r) for r in got] == [(8, 1, 4, at(2), 3, True), (8, 2, 5, at(3), 1, False), (8, 3, 1, at(4), 1, True), (8, 4, 3, at(7), 2, False)]


def test_related_projects(spark):
    messages, projects, _, verdicts = tables(spark)
    got = journey.related_projects(messages, projects, verdicts).orderBy("project_id").collect()
    # Torre Azul is named by leads 1, 2, 4 and 5, Casa Luna by 4 and 5.
    assert [tuple(r) for r in got] == [(8, 1, 2, 1, 0.25), (8, 2, 1, 1, 0.5)]


def test_exact_medians(spark):
    random.seed(1)
    rows = [(random.choice("aab"), random.choice([1, 2, 3, 50, 700, random.randrange(900)])) for _ in range(501)] + [("c", None), ("d", 4), ("d", 5)]
    got = exact_medians(spark.createDataFrame(rows, "g string, x long").repartition(5), ["g"], "x").collect()
    assert {r.g: r.median for r in got} == {g: statistics.median(x for k, x in rows if k == g) for g in "abd"}


def test_related_projects_searches_mentions_once(spark, capsys):
    messages, projects, _, verdicts = tables(spark)
    journey.related_projects(messages, projects, verdicts).explain()
    assert "ArrowEvalPython" not in capsys.readouterr().out
