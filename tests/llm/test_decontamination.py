"""Benchmark overlap against a brute-force search, on rows made up for the test."""

import random
import re

from chatfunnel.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items, size):
    windows = {}
    for item, text in items:
        w = words(text)
        for k in range(max(len(w) - size + 1, min(len(w), 1))):
            windows.setdefault(tuple(w[k:k + size]), set()).add("" if item is None else str(item))
    out = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for window, ids in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= ids
        out.append((doc, len(w), len(hit), sorted(found)))
    return out


def check(spark, docs, items, size):
    table = spark.createDataFrame([(*d, 7) for d in docs], "doc_id long, text string, overlap int").repartition(3)
    got = decontamination.with_overlap(table, spark.createDataFrame(items, "item_id long, text string"), size).collect()
    got = [(r.doc_id, r.overlap.n_words, sum(s.end - s.start for s in r.overlap.spans), r.overlap["items"]) for r in got]
    assert sorted(got, key=repr) == sorted(brute(docs, items, size), key=repr)


def some_rows():
    random.seed(3)
    items = [(i, " ".join(random.choices(["a", "b", "É1", "C"], k=random.randrange(9)))) for i in range(12)]
    items += [(None, "lone wolf"), (50, None), (51, ""), (52, "a b a b a b"), (52, "a b a b a b"), (60, "!?")]
    docs = [(i, random.choice([" ", ", ", "\n"]).join(random.choices(["A", "b", "É1", "c", "x"], k=random.randrange(60)))) for i in range(40)]
    return [*docs, (90, None), (91, ""), (None, "the LONE-wolf ran"), docs[3]], items


def test_matches_brute_force(spark):
    check(spark, *some_rows(), 4)


def test_blocks_give_the_same_result(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 60)
    check(spark, *some_rows(), 4)


def test_comparing_in_pieces_gives_the_same_result(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "PIECE", 7)
    check(spark, *some_rows(), 4)


def test_empty_tables(spark):
    docs, items = some_rows()
    check(spark, docs, [], 4)
    check(spark, [], items, 4)
