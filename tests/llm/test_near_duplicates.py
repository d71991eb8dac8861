"""Near-duplicate groups against a brute-force comparison, on rows made up for the test."""

import random

import pytest

from chatfunnel.llm import near_duplicates


def shingles(text, size):
    w = (text or "").encode().lower().split()
    return {tuple(w[k:k + size]) for k in range(max(len(w) - size + 1, min(len(w), 1)))}


def brute(rows, size, percent):
    ids = sorted({i for i, _ in rows if i is not None})
    sets = {i: shingles(t, size) for i, t in rows if i is not None}
    label = {i: i for i in ids}
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] | sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in ids:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return [(i, len(shingles(t, size)), label.get(i), i is None or label[i] == i) for i, t in rows]


@pytest.mark.parametrize("block_docs", [1500, 4])
def test_matches_brute_force(spark, monkeypatch, block_docs):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", block_docs)
    random.seed(2)
    rows = []
    for group in range(12):
        base = [f"w{random.randrange(500)}" for _ in range(random.choice([2, 3, 40, 200]))]
        for _ in range(random.randrange(1, 14)):
            text = [w if random.random() > random.choice([0, 0.01, 0.03]) else "edit" + str(random.random()) for w in base]
            rows.append((len(rows) * 7 % 101, " ".join(text).upper() if group % 2 else "\n".join(text)))
    rows = list(dict(rows).items())
    rows += [(200, None), (201, ""), (202, " \t"), (None, rows[0][1]), (203, "é"), (204, "É"), rows[5]]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, bands string").repartition(3)
    got = near_duplicates.near_duplicates(docs, 3, 85).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(brute(rows, 3, 85), key=repr)


def test_empty_table(spark):
    assert near_duplicates.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
