"""Site-aware quality, on held-out labels and on rows made up for the test."""

import os

import pytest
from pyspark.sql import functions as F

from chatfunnel.llm import site_quality


def test_held_out_accuracy(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    labels = spark.read.parquet(f"{base}/labels.parquet").select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    held_out = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0
    judged = site_quality.site_judged(docs, labels.where(~held_out))
    assert judged.count() == docs.count()
    junk = spark.read.parquet(f"{base}/labels.parquet").where("quality = 0").select("doc_id", F.lit(True).alias("junk"))
    share = judged.join(labels.where(held_out), "doc_id").join(junk, "doc_id", "left").agg(
        F.avg(F.when(F.col("good"), F.col("kept").cast("int"))).alias("good_kept"),
        F.avg(F.when(~F.col("good"), F.col("kept").cast("int"))).alias("bad_kept"),
        F.avg(F.when(F.col("junk"), F.col("kept").cast("int"))).alias("junk_kept")).first()
    assert share.good_kept > 0.97 and share.junk_kept < 0.03
    assert share.bad_kept < 0.2  # toxic texts are rare in so few labels


def test_sparse_sites_lean_on_the_corpus(spark):
    rows = [(i, "good words here" if i % 10 else "junk $$", "big" if i < 200 else f"s{i}", None) for i in range(230)]
    rows += [(500, None, None, "x"), (None, "", "big", "y"), rows[3]]
    docs = spark.createDataFrame([(*r, 0.1) for r in rows], "doc_id long, text string, source string, lang string, p double")
    labels = spark.createDataFrame([(i, i % 10 > 0) for i in range(100)] + [(5, None), (None, True)], "doc_id long, good boolean")
    got = {r.doc_id: r for r in site_quality.site_judged(docs, labels).collect()}
    assert len(got) == 232
    assert got[3].kept and not got[10].kept and got[221].kept and not got[220].kept
    assert got[221].site_share == pytest.approx(got[3].site_share, abs=0.1)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a", "s", "l"), (2, None, "s", None)], "doc_id long, text string, source string, lang string")
    none = spark.createDataFrame([], "doc_id long, good boolean")
    assert all(r.kept for r in site_quality.site_judged(docs, none).collect())
    assert site_quality.site_judged(docs.limit(0), none).count() == 0
