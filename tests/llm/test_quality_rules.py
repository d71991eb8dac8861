"""Quality measures against a brute-force count, on rows made up for the test."""

import random
import re

import pytest

from chatfunnel.llm import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    n = len(words)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again),
            n < 50 or 100 * len(again) > 50 * n)


@pytest.mark.parametrize("packed_words", [1 << 14, 4])
def test_measures_match_brute_force(spark, monkeypatch, packed_words):
    monkeypatch.setattr(quality_rules, "PACKED_WORDS", packed_words)
    random.seed(8)
    pick = lambda k: random.choice([" ", "\n", " \t", "\n\n"]).join(random.choices(["a", "b", "né", "#x|", "\xa0", "𝒳y"], k=k))
    rows = [(i, pick(random.randrange(120))) for i in range(80)]
    rows += [(100, None), (101, ""), (102, " \n "), (None, pick(70)), (103, "a a a a"), (104, "a b c a b c a"), rows[3]]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, quality int")
    none = spark.createDataFrame([], "doc_id long")
    got = [(r.doc_id, r.quality.n_words, r.quality.word_chars, r.quality.n_symbols, r.quality.n_dup_lines, r.quality.n_repeat_words, r.quality.base_failed)
           for r in quality_rules.judged(docs, none).collect()]
    assert sorted(got, key=repr) == sorted(((i, *brute(t)) for i, t in rows), key=repr)


def test_long_text_with_one_repeated_window(spark):
    text = "one two three " + " ".join(map(str, range(300_000))) + " one two three"
    row = quality_rules.judged(spark.createDataFrame([(1, text)], "doc_id long, text string"), spark.createDataFrame([], "doc_id long")).first()
    assert row.quality.n_repeat_words == 6


def test_score_tells_trusted_style_from_junk(spark):
    random.seed(9)
    words = [f"w{i}" for i in range(200)]
    clean = [(i, " ".join(random.choices(words, k=80))) for i in range(120)]
    junk = [(200 + i, " ".join(f"{w}$$$" for w in random.choices(words, k=80))) for i in range(60)]
    trusted = spark.createDataFrame([(i,) for i in [*range(40), 7, 7]], "doc_id long")
    docs = spark.createDataFrame(clean + junk, "doc_id long, text string")
    kept = {r.doc_id for r in quality_rules.judged(docs, trusted).where("quality.kept").collect()}
    assert kept == {i for i, _ in clean}


def test_all_trusted_documents_are_counted(spark):
    docs = spark.range(60_000).selectExpr("id as doc_id", "concat('w', id % 100) as text")
    assert set(quality_rules.log_ratios(docs, docs)) == {0.0}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert quality_rules.judged(docs, docs.select("doc_id")).count() == 0
