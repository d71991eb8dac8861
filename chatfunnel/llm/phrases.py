"""Phrases whose words stand together more often than apart, by Toivonen's search.

A phrase can only be frequent if every shorter phrase inside it is. A sample of
the documents proposes what may be frequent. One pass over all documents then
counts the proposals exactly, together with their negative border: the phrases
that were not proposed although everything inside them was. Where the border
turns out to be frequent, the sample failed; what it found joins the known
phrases, and a further pass counts what now has only known parts and was not
counted yet. The search ends when a pass finds nothing new to extend, after three at most.

These passes count hashes, and keep the known phrases as one bitmap of fixed
size: phrases that share a hash or a bit can only be counted for nothing. A last
pass counts the frequent phrases themselves, so the result is exact. Counts
travel as sums over `SLICE_BYTES` of text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatfunnel.llm import hashing

#: Words are runs of anything but spaces and tabs within a piece; these characters end a piece.
ENDS = ".,;:!?\n\x0b\x0c\r"
BREAKS = np.isin(np.arange(256), list(ENDS.encode()))
INSIDE = hashing.alphabet((0x20, 0x20), (0x09, 0x09)) & ~BREAKS
LONGEST = 3
SLICE_BYTES = 2 << 20
#: Size of the bitmap of known phrases, as a power of two bits.
BITS = 26
SAMPLE = 0.1
#: Phrases that make up more than one in `COMMON` of all words: at most so many of each length, small enough to broadcast.
COMMON = 20_000
LOW = np.int64((1 << 32) - 1)
#: Phrases of the greatest length have odd hashes, others even ones; these bits of each byte belong to the others.
SHORTER = np.uint8(0b01010101)


def extended(prefix: np.ndarray, word: np.ndarray, size: int) -> np.ndarray:
    """The hash of a phrase of `size` words from that of all but its last word, and that of its last word."""
    return hashing.mix(prefix * np.uint64(hashing.BASES[1]) + word) >> np.uint64(1) << np.uint64(1) | np.uint64(size == LONGEST)


def language_hashes(langs: pa.Array) -> np.ndarray:
    """The hash that a language's phrases begin with."""
    return np.array([int.from_bytes(blake2b(x.encode(), digest_size=8).digest(), "little") for x in langs.to_pylist()], np.uint64)


def holds(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bits of these hashes are set."""
    at = hashes & np.uint64((1 << BITS) - 1)
    return bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 > 0


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each value among the distinct ones, and these."""
    found = pa.array(values).dictionary_encode()
    return found.indices.to_numpy().astype(np.int64), found.dictionary.to_numpy()


class Level(NamedTuple):
    """The distinct phrases of one length in some texts: language, words, hash, number of occurrences, and whether both parts were known before."""

    lang: np.ndarray
    words: list[np.ndarray]
    hashes: np.ndarray
    counts: np.ndarray
    old: np.ndarray


def levels(langs: pa.DictionaryArray, texts: pa.Array, known: np.ndarray | None, before: np.ndarray | None) -> tuple[pa.Array, list[Level]]:
    """The words of some texts, and their phrases of one to three words whose parts are all `known`. Without `known` all are."""
    words = hashing.find_words(texts, INSIDE, lower=True)
    ends = np.append(0, np.cumsum(words.ends - words.starts))
    held = pa.LargeStringArray.from_buffers(len(words.starts), pa.py_buffer(ends), pa.py_buffer(words.data[INSIDE[words.data]])).dictionary_encode()
    hashes = hashing.find_words(held.dictionary, INSIDE).hashes()
    # `phrase` holds the number of the phrase that starts at each word.
    phrase, keys = distinct(langs.indices.to_numpy().astype(np.int64)[words.rows] << 32 | held.indices.to_numpy())
    lang, last = keys >> 32, keys & LOW
    found = [Level(lang, [last], extended(language_hashes(langs.dictionary)[lang], hashes[last], 1), np.bincount(phrase, minlength=len(keys)), np.full(len(keys), before is not None))]
    piece = np.cumsum(BREAKS[words.data])[words.starts] + words.rows
    goes_on = piece[1:] == piece[:-1]
    for size in range(2, LONGEST + 1):
        level = found[-1]
        able, was_able = (holds(x, level.hashes) if x is not None else np.full(len(level.lang), default) for x, default in ((known, True), (before, False)))
        # A bit can be set by another phrase, so a phrase was extended before only if its own parts were known then, too.
        was_able &= level.old
        at = np.flatnonzero(goes_on)
        at = at[able[phrase[at]] & able[phrase[at + 1]]]
        places, keys = distinct(phrase[at] << 32 | phrase[at + 1])
        first, second = keys >> 32, keys & LOW
        last = level.words[-1][second]
        found.append(Level(level.lang[first], [*(x[first] for x in level.words), last], extended(level.hashes[first], hashes[last], size),
                           np.bincount(places, minlength=len(keys)), was_able[first] & was_able[second]))
        phrase = np.full(len(phrase), -1)
        phrase[at] = places
        goes_on = (phrase[1:] >= 0) & (phrase[:-1] >= 0)
    return held.dictionary, found


def parts(text: str) -> Iterator[str]:
    """A long text cut between pieces, into parts of about `SLICE_BYTES` characters."""
    at = 0
    while at < len(text):
        stop = at + SLICE_BYTES
        if stop < len(text):
            stop = max(text.rfind(c, at, stop) for c in ENDS) + 1 or min((x for c in ENDS if (x := text.find(c, stop)) >= 0), default=len(text)) + 1
        yield text[at:stop]
        at = stop


def cut_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.DictionaryArray, pa.Array]]:
    """Languages and texts, about `SLICE_BYTES` at a time."""
    for batch in hashing.slices(batches, "text", SLICE_BYTES):
        langs, texts = batch.column("lang").dictionary_encode(), batch.column("text")
        if batch.num_rows == 1 and texts.nbytes > 2 * SLICE_BYTES:
            yield from ((langs, pa.array([part])) for part in parts(texts[0].as_py()))
        else:
            yield langs, texts


def frequent_bits(docs: DataFrame, least: int, known: np.ndarray | None = None, before: np.ndarray | None = None) -> np.ndarray:
    """The bitmap of phrases found at least so often, among those with parts `known` now and not `before`. Phrases with one hash count as one here."""
    shared = docs.sparkSession.sparkContext.broadcast((known, before))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, texts in cut_batches(batches):
            for level in levels(langs, texts, *shared.value)[1]:
                yield pa.RecordBatch.from_arrays([pa.array(level.hashes[~level.old].view(np.int64)), pa.array(level.counts[~level.old])], ["hash", "n"])
    bit = F.col("hash").bitwiseAND(F.lit((1 << BITS) - 1))
    bits = (docs.mapInArrow(run, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
            .groupBy(F.shiftright(bit, 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(hash & 63 as int))")).alias("bits")).toArrow())
    shared.unpersist()
    found = np.zeros(1 << BITS - 6, np.int64)
    found[bits.column("word").to_numpy()] = bits.column("bits").to_numpy()
    return found.view(np.uint8)


def counts_of(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """lang, phrase and n of the phrases in the bitmap; the phrase without words counts all words of its language."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, texts in cut_batches(batches):
            words, found = levels(langs, texts, shared.value, None)
            totals = np.bincount(found[0].lang, found[0].counts, len(langs.dictionary)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([langs.dictionary, pa.array([""] * len(totals)), pa.array(totals)], ["lang", "phrase", "n"])
            for level in found:
                at = np.flatnonzero(holds(shared.value, level.hashes))
                spelled = pc.binary_join_element_wise(*[words.take(pa.array(x[at])) for x in level.words], pa.scalar(" ", pa.large_string()))
                yield pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(level.lang[at])), spelled.cast(pa.string()), pa.array(level.counts[at])], ["lang", "phrase", "n"])
    counts = docs.mapInArrow(run, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n")).checkpoint()
    shared.unpersist()
    return counts


def frequent_phrases(docs: DataFrame, least: int) -> DataFrame:
    """lang, phrase and n of every phrase of one to three words found at least so often, and each language's word count under the empty phrase."""
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    known, before, frequent = frequent_bits(docs.sample(SAMPLE, seed=1), max(1, int(least * SAMPLE))), None, 0
    while True:
        found = frequent_bits(docs, least, known, before)
        frequent = frequent | found
        if not (found & ~known & SHORTER).any():
            return counts_of(docs, frequent).where((F.col("n") >= least) | (F.col("phrase") == ""))
        known, before = known | found, known


def with_counts(cuts: DataFrame, counts: DataFrame, part: str, name: str) -> DataFrame:
    """Add how often a part occurs. The commonest parts, which very many phrases share, are joined where the phrases are."""
    most = counts.where(F.col("phrase") == "").agg(F.sum("n")).first()[0] or 0
    counts = counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name))
    common, rest = (counts.where((F.col(part) != "") & x) for x in (F.col(name) * COMMON > most, F.col(name) * COMMON <= most))
    return (cuts.join(F.broadcast(common), ["lang", part])
            .unionByName(cuts.join(F.broadcast(common), ["lang", part], "left_anti").join(rest, ["lang", part])))


def collocations(docs: DataFrame, least: int = 10, most: int = 2000, contained: int = 50) -> DataFrame:
    """The `most` phrases of each language whose words belong together most: lang, rank, phrase, a, l, r, n, score.

    A-Z are lower-cased. Phrases have two or three words, stay within a piece
    of text between punctuation marks or line ends, and occur `least` times or
    more (a). Of a phrase's cuts in two, with l and r occurrences of the parts,
    the one with the lowest 1,000,000 * a * a / (l * r), rounded down, gives the
    score; the earlier of equal ones counts. A phrase is left out if a longer
    frequent one holds it in `contained` percent of its occurrences or more.
    n is the language's number of words. Null texts have none; a null language
    is `und`. Ties in rank go to the more frequent, then the smaller phrase.
    """
    counts = frequent_phrases(docs, least)
    phrase = counts.withColumn("w", F.split("phrase", " ")).where(F.size("w") > 1).withColumnRenamed("n", "a")

    def joined(start: int, size: int | Column) -> Column:
        return F.array_join(F.slice("w", start, size), " ")
    cuts = phrase.select("lang", "phrase", "a", F.posexplode(F.transform(F.sequence(F.lit(1), F.size("w") - 1), lambda k: F.struct(
        F.array_join(F.slice("w", 1, k), " ").alias("left"), F.array_join(F.slice("w", k + 1, F.size("w")), " ").alias("right")))).alias("k", "cut")).select("lang", "phrase", "a", "k", "cut.*")
    score = F.expr("(1000000 * cast(a as decimal(18, 0)) * cast(a as decimal(18, 0))) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    scored = (with_counts(with_counts(cuts, counts, "left", "l"), counts, "right", "r").withColumn("score", score)
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    longer = (phrase.where(F.size("w") == LONGEST).select("lang", F.explode(F.array(joined(1, 2), joined(2, 2))).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < contained * F.col("a"), F.lit(True)))
    best = [F.desc("score"), F.desc("a"), "phrase"]
    for keys in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(64))], ["lang"]):
        kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best)).cast("long")).where(F.col("rank") <= most)
    totals = counts.where(F.col("phrase") == "").select("lang", "n")
    return kept.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def phrase_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of a folder's documents."""
    return collocations(spark.read.parquet(f"{base_dir}/documents.parquet"))
