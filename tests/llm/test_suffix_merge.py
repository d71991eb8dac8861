"""Byte passage removal against a brute-force search, on rows made up for the test."""

import hashlib
import random

from chatfunnel.llm import suffix_merge


def brute(rows, size):
    first = {}
    for i, text in rows:
        data = (text or "").encode()
        for k in range(len(data) - size + 1 if i is not None else 0):
            first[data[k:k + size]] = min(first.get(data[k:k + size], i), i)
    out = []
    for i, text in rows:
        data, gone = (text or "").encode(), set()
        for k in range(len(data) - size + 1 if i is not None else 0):
            if first[data[k:k + size]] < i:
                gone.update(range(k, k + size))
        kept = bytes(x for k, x in enumerate(data) if k not in gone)
        out.append((i, len(data), len(gone), sum(k - 1 not in gone for k in gone), hashlib.sha256(kept).hexdigest()))
    return out


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(suffix_merge, "RANGE_BYTES", 700)
    random.seed(13)
    passages = ["".join(random.choices("abé \0", k=k)) for k in (5, 11, 12, 40)]
    rows = [(i * 13 % 61, "".join(random.choice([*passages, *"xyz"]) for _ in range(random.randrange(14)))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, passages[3]), (103, passages[3]), (None, passages[3]), rows[7]]
    rows += [(106, "a" * 9000), (104, "b" + "a" * 7000), (105, "ab" * 3000)]  # every place is an anchor
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, spans string").repartition(4)
    got = suffix_merge.without_bytes(docs, suffix_merge.repeated_bytes(docs, 12)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(brute(rows, 12), key=repr)
    assert suffix_merge.without_bytes(docs.limit(0), suffix_merge.repeated_bytes(docs.limit(0), 12)).count() == 0
