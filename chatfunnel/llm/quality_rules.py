"""Rule-based text quality, with a likelihood ratio between trusted and raw text.

Words and word pairs are hashed into buckets and counted over the whole corpus
and over trusted documents. A bucket's log ratio says how much more often
trusted text uses it than the corpus does; thin evidence is drawn towards zero.
A document's score is the mean log ratio of its words and pairs, so length has
no influence, and one threshold judges every document.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 1 << 16
#: Expected occurrences that are added to both counts of a bucket.
PRIOR = 10
SPACE = r"[\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    """Runs of anything but ASCII white space; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def gram_buckets(hashes: Column) -> Column:
    """The hash buckets, from 0, of all words and of all pairs of neighbouring words."""
    low = lambda h: h.bitwiseAND(BUCKETS - 1).cast("int")
    pairs = F.transform(hashes, lambda h, i: low(h.bitwiseXOR(F.shiftleft(F.get(hashes, i + 1), 1))))
    return F.concat(F.transform(hashes, low), F.slice(pairs, 1, F.greatest(F.size(hashes) - 1, F.lit(0))))


def word_hashes(words: Column) -> Column:
    """A 64-bit hash of each word."""
    return F.transform(words, lambda w: F.xxhash64(w))


def log_ratios(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """Per bucket, the log of trusted over expected occurrences. `trusted` holds the doc_ids of trusted documents."""
    # Only ids are held in memory, a share in each task. `spread` deals out rows without an id, which match nothing.
    chosen = trusted.select("doc_id", F.lit(0).cast("long").alias("spread"), F.lit(1).alias("is_trusted")).distinct()
    spread = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(0).alias("spread")
    texts = docs.select("doc_id", spread, "text").join(chosen.hint("shuffle_hash"), ["doc_id", "spread"], "left")
    grams = _one(word_hashes(words_of(F.col("text"))), gram_buckets)
    rows = texts.select("is_trusted", F.explode(grams).alias("gram")).groupBy("gram").agg(F.count("*").alias("n"), F.count("is_trusted").alias("t")).collect()
    share = sum(r["t"] for r in rows) / max(1, sum(r["n"] for r in rows))
    ratios = [0.0] * BUCKETS
    for r in rows:
        ratios[r["gram"]] = math.log((r["t"] + PRIOR) / (r["n"] * share + PRIOR))
    return ratios


def mean_ratio(hashes: Column, ratios: list[float]) -> Column:
    """The mean log ratio of a document's words and word pairs; 0 without any."""
    table = F.split(F.lit(",".join(f"{x:.3g}" for x in ratios)), ",").cast("array<double>")
    total = F.aggregate(gram_buckets(hashes), F.lit(0.0), lambda n, x: n + F.get(table, x))
    return F.when(F.size(hashes) > 0, total / (2 * F.size(hashes) - 1)).otherwise(0.0)


#: Texts with more words keep whole hashes when repeated windows are looked for.
PACKED_WORDS = 1 << 14


def repeated_words(hashes: Column) -> Column:
    """How many words lie in three-word windows that the text holds more than once.

    In a text of up to `PACKED_WORDS` words the low bits of a window's hash make
    room for its place, so that sorting plain numbers brings equal windows
    together; 50 bits stay at least. Longer texts sort pairs of hash and place.
    """
    windows = F.slice(F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2))), 1, F.greatest(F.size(hashes) - 2, F.lit(0)))
    packed = lambda x: F.struct(x.bitwiseAND(-PACKED_WORDS).alias("hash"), x.bitwiseAND(PACKED_WORDS - 1).alias("place"))

    def covered(placed: Column, pair) -> Column:
        same = lambda x, k: F.coalesce(pair(x)["hash"] == pair(F.get(placed, k))["hash"], F.lit(False))
        again = F.filter(placed, lambda x, k: same(x, k + 1) | same(x, k - 1))
        places = F.sort_array(F.transform(again, lambda x: pair(x)["place"]))
        return _one(places, lambda at: F.aggregate(F.transform(at, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - x, F.lit(3)))), F.lit(0).cast("long"), lambda n, x: n + x))

    def counted(windows: Column) -> Column:
        numbers = F.sort_array(F.transform(windows, lambda h, i: h.bitwiseAND(-PACKED_WORDS).bitwiseOR(i)))
        pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.cast("long").alias("place"))))
        return (F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0)
                .when(F.size(windows) <= PACKED_WORDS, _one(numbers, lambda x: covered(x, packed)))
                .otherwise(_one(pairs, lambda x: covered(x, lambda y: y))))

    return _one(windows, counted)


def _one(value: Column, use) -> Column:
    """`use(value)` with the value computed once per row, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def judged(docs: DataFrame, trusted: DataFrame, threshold: float = -0.08, min_words: int = 50, max_repeated: int = 50) -> DataFrame:
    """Add the struct `quality` to documents: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, score, kept.

    A document fails the base rules with fewer than `min_words` words, or if
    more than `max_repeated` percent of them lie in repeated three-word
    windows. It is kept if it passes them and its score reaches `threshold`.
    Null and empty texts have no words and fail. A column of the name `quality`
    is replaced, other columns stay. Without trusted documents all scores
    are 0.
    """
    ratios = log_ratios(docs, trusted)
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def measures(words: Column) -> Column:
        return F.struct(F.size(words).cast("long").alias("n_words"), F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                        _one(word_hashes(words), lambda h: F.struct(repeated_words(h).cast("long").alias("repeated"), mean_ratio(h, ratios).alias("score"))).alias("hashed"))

    found = docs.withColumn("quality", _one(words_of(F.col("text")), measures))
    n_words, repeated, score = (F.col(f"quality.{c}") for c in ("n_words", "hashed.repeated", "hashed.score"))
    failed = (n_words < min_words) | (100 * repeated > max_repeated * n_words)
    return found.withColumn("quality", F.struct(
        n_words.alias("n_words"), F.col("quality.word_chars").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _one(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated.alias("n_repeat_words"), failed.alias("base_failed"), score.alias("score"), (~failed & (score >= threshold)).alias("kept")))


def trusted_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The doc_ids that reviewers labelled as good."""
    return spark.read.parquet(f"{base_dir}/labels.parquet").where("quality = 1 and doc_id is not null").select("doc_id")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rule measures and the verdict of every document."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return judged(docs, trusted_documents(spark, base_dir)).select("doc_id", "quality.*")
