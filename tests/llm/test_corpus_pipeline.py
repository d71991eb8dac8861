"""The whole pipeline over the smallest documents, and stage by stage."""

import os
import random

import pytest

import corpus_pipeline


def test_stages_keep_the_columns_and_end_in_batches(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, base).checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        assert left and left <= ids and (name == "personal data") == (left == ids)
        ids = left
    result = corpus_pipeline.run(spark, base)
    assert {r.doc_id for r in result.collect()} == ids
    assert result.columns == [*docs.columns, "n_tokens", "bucket", "padded_length", "batch", "slot"]
    assert {tuple(r) for r in result.select(docs.columns).collect()} == {tuple(r) for r in docs.collect()}


def test_texts_that_remain(spark, tmp_path):
    """Repeated and missing ids, columns that the stages use themselves, a copied benchmark and a made-up password."""
    random.seed(8)
    words = [a + b for a in "the of and to in is was".split() for b in ("", "er", "ing", "ed", "ly", "est")]
    prose = [" ".join(random.choices(words, k=80)) for _ in range(6)]
    item = " ".join(prose[4].split()[20:35])
    texts = [(1, prose[0]), (1, prose[1]), (2, prose[0]), (None, prose[0]), (None, prose[2]), (3, prose[2] + " end"), (3, f"{prose[3]} password=Zk4Wp8Vx then Zk4Wp8Vx"), (4, prose[4]), (5, "too short"), (6, None)]
    extra = "doc_id long, text string, quality string, overlap int, private boolean, bucket string, n_chars long"
    spark.createDataFrame([(*r, "q", 7, True, "b", 0) for r in texts], extra).coalesce(1).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("a", item)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    masked = f"{prose[3]} password=<secret> then <secret>"
    assert sorted((r.text, r.n_chars) for r in got) == sorted((x, len(x)) for x in (prose[0], prose[1], prose[2], masked))
    assert {(r.quality, r.overlap, r.private) for r in got} == {("q", 7, True)} and len({(r.batch, r.bucket, r.slot) for r in got}) == 4


@pytest.mark.parametrize("k", range(5))
def test_stages_take_odd_rows(spark, data_root, k):
    base = os.path.join(data_root, "sf0.001")
    rows = [(1, None, None, None, None), (None, "a b", None, "s", 3), (2, "", "en", None, 0), (2, "", "en", None, 0), (3, "x " * 60, "en", "s", 120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    stage = corpus_pipeline.STAGES[k][1]
    assert stage(spark, docs, base).count() <= len(rows)
    assert stage(spark, docs.limit(0), base).count() == 0


def test_short_benchmark_items_remove_only_documents_that_repeat_them_whole(spark, tmp_path):
    short = "how many legs does a grown spider have"
    items = [("1", "yes"), ("2", short), ("3", " ".join(f"w{i}" for i in range(12)))]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    texts = ["yes " * 12, "we said yes", f"so {short}?", short[:-5], " ".join(f"w{i}" for i in range(1, 11)), " ".join(f"w{i}" for i in range(9))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.free_of_benchmarks(spark, docs, str(tmp_path)).collect()} == {0, 1, 3, 5}
