"""Phrase mining against a plain count of all phrases, on texts made up for the test."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from chatfunnel.llm import phrases


def plain(rows, least, most, contained):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        small = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", small):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    found = {}
    for key, a in counts.items():
        if len(key) > 2 and a >= least:
            cuts = [(counts[key[:k + 1]], counts[(key[0], *key[k + 1:])], k) for k in range(1, len(key) - 1)]
            score, _, left, right = min((1000000 * a * a // (x * y), k, x, y) for x, y, k in cuts)
            longer = max((n for other, n in counts.items() if len(other) == 4 > len(key) and other[0] == key[0] and n >= least
                          and key[1:] in (other[1:3], other[2:4])), default=0)
            if 100 * longer < contained * a:
                found.setdefault(key[0], []).append((-score, -a, " ".join(key[1:]).encode(), left, right))
    return [(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
            for lang, top in found.items() for rank, (score, a, p, left, right) in enumerate(sorted(top)[:most], 1)]


@pytest.fixture(scope="module")
def rows():
    random.seed(5)
    vocabulary = [f"w{i}" for i in range(40)] + ["É", "é", "The", "the", "x\x00y", "-"]
    texts = []
    for i in range(300):
        words = [random.choice(vocabulary[:random.choice([5, 46])]) + random.choice(["", "", "", "", ",", "\n", ".", "\t"]) for _ in range(random.choice([0, 1, 2, 60]))]
        texts.append((random.choice([None, "und", "en", "en", "en", "", "fr"]), " ".join(words + ["new york city"] * (i % 3 == 0))))
    return texts + [("en", None), ("de", None), ("de", "once")] + [("en", "same words again and again")] * 12


@pytest.mark.parametrize("sample", [0.001, 0.3, 1.0])
def test_matches_a_plain_count(spark, monkeypatch, rows, sample):
    monkeypatch.setattr(phrases, "SAMPLE", sample)
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n long, phrase string").repartition(4)
    got = phrases.collocations(docs, 10, 40, 50)
    assert sorted(map(tuple, got.collect())) == sorted(plain(rows, 10, 40, 50))


def test_a_shared_bit_does_not_hide_a_phrase():
    def bitmap(*found):
        bits = np.zeros(1 << phrases.BITS, bool)
        for level in found:
            bits[level.hashes & np.uint64((1 << phrases.BITS) - 1)] = True
        return np.packbits(bits, bitorder="little")
    texts = pa.array(["en"]).dictionary_encode(), pa.array(["one two three"])
    words, pairs, _ = phrases.levels(*texts, None, None)[1]
    # Other phrases had set the pairs' bits before any of the words was known, so nothing longer was counted then.
    known, before = bitmap(words, pairs), bitmap(pairs)
    assert not phrases.levels(*texts, known, before)[1][2].old.any()
    assert phrases.levels(*texts, known, known)[1][2].old.all()


def test_long_texts_are_cut_between_pieces(monkeypatch):
    monkeypatch.setattr(phrases, "SLICE_BYTES", 10)
    for text in ("a b. c d e f g h i j k l. m", "no end at all in this text", "x.y.z.a.b.c.d.e.f", "", ".", "a b c d e f g h."):
        cut = list(phrases.parts(text))
        assert "".join(cut) == text and all(x[-1] in phrases.ENDS for x in cut[:-1])


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
