"""Mention search on small made-up rows, checked against brute force."""

import itertools
import os
import random
import re
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from chatfunnel.config import DEFAULT_CONFIG
from chatfunnel.functions.text import word_trigrams
from chatfunnel.operators import mentions
from chatfunnel.operators.similarity import best_run_overlap
from chatfunnel.sources.schemas import MESSAGES, PROJECTS

T0 = datetime(2026, 3, 1, 10, 0)


def _messages(spark, texts):
    rows = [(i, 100 + i, 8, t, "lead", None, T0, T0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, MESSAGES)


def _projects(spark, names):
    rows = [(i, 8, n, 1, None, T0) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, PROJECTS)


def test_substring_examples(spark):
    msgs = _messages(spark, ["una consola", "info de TORRE AZUL", "precio tore azul", "   ",
                             "100% seguro", "a_b"])
    projs = _projects(spark, ["Sol", "Torre Azul", "0%", "a\\_b"])
    got = {r.content for r in mentions.substring_mentions(msgs, projs, 8).collect()}
    assert got == {"una consola", "info de TORRE AZUL", "100% seguro", "a_b"}


def test_fuzzy_against_brute_force(spark):
    texts = ["quiero info de torres del sol", "precio tore azul", "la torre azul", "nada",
             "Jardines del Valle 2", "jardin valle", "torrre azul!!", "azul torre"]
    names = ["Torre Azul", "Jardines del Valle", "Sol"]
    msgs, projs = _messages(spark, texts), _projects(spark, names)
    got = {r.content for r in mentions.fuzzy_mentions(msgs, projs, 8).collect()}
    grams = spark.createDataFrame([(t,) for t in texts + names], "t string").select(
        "t", word_trigrams(F.col("t")).alias("g")).collect()
    g = {r.t: list(r.g) for r in grams}
    want = set()
    for t, n in itertools.product(texts, names):
        shared, total = best_run_overlap(sorted(set(g[n])), g[t])
        if shared * 5 >= total * 3:
            want.add(t)
    assert got == want


def test_approximate_search_keeps_precision_and_recall(spark, data_root):
    from chatfunnel.sources.tables import load_tables
    t = load_tables(spark, os.path.join(data_root, "sf0.001"))
    exact = {r.message_id for r in mentions.mention_pair_rows(t.messages, t.projects)
             .filter("fuzzy").select("message_id").distinct().collect()}
    approx = {r.message_id for r in
              mentions.approx_fuzzy_mentions(t.messages, t.projects).collect()}
    assert len(approx & exact) >= 0.95 * len(exact)
    assert len(approx & exact) >= 0.99 * len(approx)


def _contains(text, name):
    """Whether the text contains the name, ``%`` and ``_`` being wildcards and a backslash an escape."""
    parts = re.findall(r"(?s)\\.|.", name.lower())
    pattern = "".join({"%": ".*", "_": "."}.get(x, re.escape(x[-1])) for x in parts)
    return re.search(pattern, text.lower(), re.DOTALL) is not None


@pytest.mark.parametrize("limit", [1_000_000, 0])
def test_pairs_against_all_texts_and_names(spark, limit):
    """Broadcast and shuffled index, with short names, wildcards and names without letters."""
    random.seed(4)
    words = ["torre", "tore", "azul", "AZUL", "del", "valle", "Sol", "consola", "Águila", "aguila", "q1", "%", "100%", "-", "ñ", "jardines", "jardin", "mar"]
    names = ["Torre Azul", " Sol", "Sol", "Q1", "%", "a_u", "ja%nes", "Jardines del Valle", "Águila", "ñ", "x\\%", "To\\rre", "Mar del Sol", "- -", "10_\\%"]
    texts = sorted({" ".join(random.choice(words) for _ in range(random.choice([1, 2, 3, 8, 30]))) for _ in range(150)})
    cfg = replace(DEFAULT_CONFIG, broadcast_row_limit=limit)
    got = {(r.message_id, r.project_id, r.substring, r.score)
           for r in mentions.mention_pairs(_messages(spark, texts), _projects(spark, names), cfg).collect()}
    g = {r.t: r.g for r in spark.createDataFrame([(t,) for t in {*texts, *names}], "t string").select("t", word_trigrams(F.col("t")).alias("g")).collect()}
    want = set()
    for (i, text), (k, name) in itertools.product(enumerate(texts), enumerate(names)):
        shared, total = best_run_overlap(g[name], g[text])
        if _contains(text, name) or shared * 5 >= total * 3:
            want.add((i, k, _contains(text, name), shared / total))
    assert got == want


def test_padded_name_is_found(spark):
    msgs = _messages(spark, ["torre " + "torre " * 40 + "azul", "torre muy grande y azul"])
    got = mentions.approx_fuzzy_mentions(msgs, _projects(spark, ["Torre Azul"])).collect()
    assert [r.message_id for r in got] == [0]


def test_threshold_is_exact(spark):
    assert DEFAULT_CONFIG.threshold_fraction.numerator * 5 == \
        DEFAULT_CONFIG.threshold_fraction.denominator * 3
