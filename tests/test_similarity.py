"""The best-run search against an exhaustive search over every run of the trigram sequence."""

import time

import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chatfunnel.functions.text import word_trigrams
from chatfunnel.operators.similarity import best_run_overlap

GRAMS = st.sampled_from(["  a", " ab", "abc", "bc ", "  x", " xy", "xyz", "yz "])


def exhaustive(name, text):
    a = set(name)
    if not a or not text:
        return 0.0
    best = 0.0
    for i in range(len(text)):
        for j in range(i, len(text)):
            run = set(text[i:j + 1])
            best = max(best, len(run & a) / len(run | a))
    return best


@settings(max_examples=400, deadline=None)
@given(st.lists(GRAMS, max_size=5), st.lists(GRAMS, max_size=12))
def test_best_run_is_the_exhaustive_maximum(name, text):
    shared, total = best_run_overlap(name, text)
    assert abs(shared / total - exhaustive(name, text)) < 1e-12


def test_examples():
    # "torre" inside "torres": the run without the final trigram scores 5 of 6.
    name = ["  t", " to", "tor", "orr", "rre", "re "]
    text = ["  t", " to", "tor", "orr", "rre", "res", "es "]
    assert best_run_overlap(name, text) == (5, 6)
    assert best_run_overlap([], text) == (0, 1)


def test_trigrams_of_padded_words(spark):
    texts = ["two words", "", "¡Ñandú-7!", " a  \n b\t", "x", "...", "𝒳yz ab", "ab_c", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", word_trigrams(F.col("t")).alias("g")).collect()
    for text, found in rows:
        words = regex.findall(r"[\p{L}\p{Nd}]+", (text or "").lower())
        assert found == [f"  {w} "[i:i + 3] for w in words for i in range(len(w) + 1)]


def test_repetitive_text_takes_linear_time():
    name = ["  t", " to", "tor", "orr", "rre", "re ", "  a", " az", "azu", "zul", "ul "]
    text = name[:6] * 7000 + ["  x"] * 100
    start = time.perf_counter()
    assert best_run_overlap(name, text) == (6, 11)
    assert time.perf_counter() - start < 0.5
