"""Shards and batches, on rows made up for the test."""

import itertools
import random
import zlib
from collections import Counter, defaultdict

import numpy as np

from chatfunnel.llm import packing, sharding


def some_docs(spark, n=300):
    random.seed(4)
    rows = [(i * 37 % 1009, "né " * int(random.paretovariate(0.8)), 1, 2) for i in range(n)]
    rows += [(None, "x", 1, 2), (None, None, 1, 2), (5000, "", 1, 2), (5000, "", 1, 2), (5001, None, 1, 2)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, rank int, total int").repartition(5)


def test_shards_are_contiguous_balanced_and_whole(spark, tmp_path):
    rows, docs = some_docs(spark)
    got = sharding.byte_shards(docs, 8).collect()
    text = Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, *_ in rows)
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in got) == text
    shards = defaultdict(list)
    for r in got:
        shards[r.shard].append(r)
    ends = []
    target, longest = sum(r["size"] for r in got) / 8, max(r["size"] for r in got)
    for _, held in sorted(shards.items()):
        assert sorted(r.slot for r in held) == list(range(len(held)))
        assert abs(sum(r["size"] for r in held) - target) <= longest
        ids = [r.doc_id if r.doc_id is not None else -1 for r in held]
        ends += [min(ids), max(ids)]
    assert ends == sorted(ends) and set(shards) <= set(range(8))
    whole = docs.where("doc_id < 5000")
    sharding.write_shards(whole, 3, str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).drop("shard").exceptAll(whole).count() == 0


def test_bounds_are_optimal():
    random.seed(6)
    for _ in range(30):
        lengths = np.array(sorted(random.sample(range(1, 60), random.randrange(1, 8))))
        counts = np.array([random.randrange(1, 30) for _ in lengths])
        buckets = random.randrange(1, 5)
        waste = lambda bounds: sum(c * (min(b for b in bounds if b >= n) - n) for n, c in zip(lengths, counts))
        tried = [waste(x) for k in range(1, buckets + 1) for x in itertools.combinations(lengths, k) if x[-1] == lengths[-1]]
        bounds = packing.bucket_bounds(lengths, counts, buckets)
        assert len(bounds) <= buckets and waste(bounds) == min(tried)


def test_batches_hold_every_document_within_the_budget(spark):
    rows, docs = some_docs(spark)
    got = packing.packed(docs, 5, 64).collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
    batches = defaultdict(list)
    for r in got:
        assert r.n_tokens <= r.padded_length
        batches[r.bucket, r.batch].append(r)
    assert len({b for b, _ in batches}) <= 5
    for held in batches.values():
        assert sorted(r.slot for r in held) == list(range(len(held)))
        assert len({r.padded_length for r in held}) == 1
        assert len(held) == 1 or len(held) * held[0].padded_length <= 64
    for (bucket, batch), held in batches.items():
        full = max(1, 64 // held[0].padded_length)
        assert len(held) == full or (bucket, batch + 1) not in batches


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.packed(docs).count() == sharding.byte_shards(docs, 8).count() == 0
