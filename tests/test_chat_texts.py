"""Chats as training text, and topics of what leads ask; chats, names and numbers are made up for the test."""

import os
import random
from datetime import datetime

from pyspark.sql import functions as F

from chatfunnel import jobs
from chatfunnel.operators import attribution, chat_texts
from chatfunnel.sources.schemas import APPOINTMENTS, LEAD_PROFILES, MESSAGES


def at(day, hour=0):
    return datetime(2026, 5, day, hour)


def test_chats_of_leads_that_agreed_are_masked(spark):
    messages = spark.createDataFrame([
        (3, 1, 8, "Soy JOSE, de la Peña", " Lead ", None, at(2), None), (1, 1, 8, "hola josefa", "bot", None, None, at(1)),
        (1, 1, 8, "hola josefa", "bot", None, None, at(1)), (4, 1, 8, "sin hora", "Asesor", None, None, None), (5, 1, 8, "  ", "lead", None, at(3), None),
        (6, 2, 8, "no", "lead", None, at(1), None), (7, 3, 8, "no", "lead", None, at(1), None), (8, 4, 8, "no", "lead", None, at(1), None),
        (9, None, 8, "no", "lead", None, at(1), None), (10, 5, 8, "José?", "bot\t", None, at(1), None)], MESSAGES)
    contacts = spark.createDataFrame([
        (2, 1, 8, "jose.pena@correo.example o +591 700-12.345, carnet 123456; vivo en la 12", "prospecto", None, at(2), None)], MESSAGES)
    profiles = spark.createDataFrame([
        (1, 1, "José de la Pena", True), (2, 1, None, None), (3, 2, "Ana", True), (4, 2, "Ana", False), (5, 3, " 7 ", True), (6, 4, "Eva", None),
        (7, 5, "Io", True), (8, None, "Ana", True)], LEAD_PROFILES)
    got = chat_texts.chat_corpus(messages, contacts, profiles)
    chats = sorted([[tuple(t) for t in r.turns] for r in got.collect()], key=len)
    assert got.columns == ["turns"]
    assert chats == [[(None, "José?")], [
        ("bot", "hola josefa"), ("lead", "[email] o +[number], carnet 123456; vivo en la 12"),
        ("lead", "Soy [name], de la [name]"), ("agent", "sin hora")]]


def test_no_address_or_long_number_stays(spark, data_root):
    chats = jobs.chat_corpus(spark, os.path.join(data_root, "sf0.001"))
    left = chats.select(F.explode("turns.text").alias("text")).filter("text like '%@%' or text rlike '[0-9]{7}'")
    assert chats.count() > 0 and left.count() == 0


def test_topics_find_groups_of_questions(spark):
    random.seed(4)
    groups = ["precio cuesta cuánto", "mascotas aceptan perros", "parqueo garaje auto", "visita agendar mañana"]
    rows, truth = [], {}
    for i in range(400):
        words = random.choice(groups).split()
        text = " ".join([words[0], *random.sample(words[1:], random.randrange(1, 3)), f"proyecto{i}"])
        truth[text] = words[0]
        rows.append((i, i % 50, 8, text + "?", "lead", None, at(1 + i % 9), None))
    rows += [(999, 1, 8, "precio", "bot", None, at(1), None), (1000, 1, 8, None, "lead", None, at(1), None), (1001, None, 8, "precio", "lead", None, at(1), None)]
    messages = spark.createDataFrame(rows, MESSAGES)
    got = chat_texts.lead_question_topics(messages, topics=4).collect()
    assert len(got) == 4 and sum(r.messages for r in got) == 400
    assert {g.split()[0] for g in groups} == {r.words.split()[0] for r in got}
    assert all(r.cohesion > 0.95 and r.leads <= 50 for r in got)
    assert chat_texts.lead_question_topics(messages.limit(0)).count() == 0
    assert chat_texts.lead_question_topics(messages.filter("message_id = 1")).count() == 1


def test_each_clause_is_searched_for_words_once(spark, capsys):
    messages = spark.createDataFrame([(1, 1, 8, "Hola, ¿qué precio? El precio de la 12", "lead", None, at(1), None)], MESSAGES)
    clauses = chat_texts._clauses(messages)
    clauses.explain()
    assert capsys.readouterr().out.count("regexp_extract_all") == 1
    assert [r.words for r in clauses.collect()] == [["hola"], ["precio", "qué"], ["precio"]]
    assert [r.words for r in chat_texts._clauses(messages, ["precio"]).collect()] == [["precio"], ["precio"]]


def test_latest_channel_before_a_booking(spark):
    said = [(1, 1, "web", 1, 5), (2, 1, " Ads ", 2, 5), (3, 1, "referral", 3, 5), (4, 1, "late", 3, 9), (5, 1, " ", 3, 6), (6, 2, "web", 4, 1), (7, 3, "web", 1, 1)]
    messages = spark.createDataFrame([(i, lead, 8, "x", "lead", origin, at(day, hour), None) for i, lead, origin, day, hour in said], MESSAGES)
    booked = spark.createDataFrame([(1, 1, "manual", at(3, 7)), (1, 1, "manual", at(3, 7)), (2, 1, None, at(3, 4)), (3, 1, None, at(20)), (4, 2, "crm", at(4)),
                                    (5, 3, "crm", at(5))], APPOINTMENTS)
    verdicts = spark.createDataFrame([(3, True)], "lead_id long, is_blacklisted boolean")
    got = attribution.booking_attribution(messages, booked, verdicts).orderBy("channel").collect()
    assert [tuple(r)[2:] for r in got] == [("ads", 0, 1), ("late", 0, 1), ("referral", 0, 1), ("web", 3, 0)]
