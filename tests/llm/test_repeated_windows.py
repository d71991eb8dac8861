"""Passage removal against a brute-force search, on rows made up for the test."""

import random

from chatfunnel.llm import repeated_windows


def brute(rows, size):
    texts = [(i, (t or "").encode().split()) for i, t in rows]
    first = {}
    for i, words in texts:
        for k in range(len(words) - size + 1):
            if i is not None:
                key = tuple(words[k:k + size])
                first[key] = min(first.get(key, i), i)
    out = []
    for i, words in texts:
        gone = set()
        for k in range(len(words) - size + 1):
            if i is not None and first[tuple(words[k:k + size])] < i:
                gone.update(range(k, k + size))
        out.append((i, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    return out


def test_matches_brute_force(spark):
    random.seed(5)
    passages = [" ".join(random.choices("abcdefgh", k=k)) for k in (3, 5, 9, 30)]
    rows = [(i, "  ".join(random.choice([*passages, *"xyzé\xa0"]) for _ in range(random.randrange(12)))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, passages[3]), (103, passages[3]), (None, passages[3]), (104, "\n\t ")]
    rows.append(rows[7])
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, spans string").repartition(3)
    got = repeated_windows.without_spans(docs, repeated_windows.repeated_spans(docs, 4)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(brute(rows, 4), key=repr)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_windows.without_spans(docs, repeated_windows.repeated_spans(docs)).count() == 0
