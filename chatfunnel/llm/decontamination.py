"""Benchmark passages inside documents, by a prefix-filtered set join.

An item's windows of `size` words are the sets to be contained. A document can
hold a window only if it holds the window's rarest word, so that one word is
the join key. A matching word must then leave room for the whole window before
and after it (length and position bounds), and the words at exactly that place
must equal the window by two independent 64-bit hashes. Rarity is counted over
all documents, so the join key is as selective as the corpus allows.

Items are looked up in blocks of bounded size, each against all documents; a
usual benchmark is one block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatfunnel.llm import hashing

#: Words are runs of digits, lower-cased letters and everything beyond ASCII.
LETTERS = hashing.alphabet((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
#: Text bytes of the items that are looked up at once.
BLOCK_BYTES = 32 << 20
#: Pairs of a word's place and an item's window that are compared at once.
PIECE = 1 << 19
OVERLAP = "struct<n_words:bigint,spans:array<struct<start:int,end:int>>,items:array<string>>"


class Windows(NamedTuple):
    """Distinct item windows: hashes, lengths, their words, and the items that hold each."""

    keys: np.ndarray
    lengths: np.ndarray
    words: np.ndarray
    items: list[list[str]]


def item_windows(ids: list, texts: pa.Array, size: int, shortest: int = 1) -> Windows:
    """Every distinct window of the items; an item with fewer words than `size`, but at least `shortest`, is one window."""
    words = hashing.find_words(texts, LETTERS, lower=True)
    hashes, counts = words.hashes(), np.diff(words.first)
    short = np.flatnonzero((counts >= max(1, shortest)) & (counts < size))
    starts, rows = hashing.window_starts(words.first, size)
    starts, rows = np.append(starts, words.first[:-1][short]), np.append(rows, short)
    lengths = np.minimum(counts[rows], size)
    keys = np.stack([hashing.run_hashes(hashes, starts, starts + lengths, x) for x in hashing.BASES], 1)
    keys, at, back = np.unique(keys, axis=0, return_index=True, return_inverse=True)
    items: list[set] = [set() for _ in at]
    for window, row in zip(back.reshape(-1).tolist(), rows.tolist(), strict=True):
        items[window].add("" if ids[row] is None else str(ids[row]))
    places = starts[at][:, None] + np.arange(size)
    inside = np.arange(size) < lengths[at][:, None]
    held = hashes[np.where(inside, places, starts[at][:, None])] if len(at) else np.zeros((0, size), np.uint64)
    return Windows(keys, lengths[at], held, [sorted(x) for x in items])


def word_counts(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often all documents hold each word of a sorted vocabulary of hashes."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in hashing.slices(batches, "text"):
            total += np.bincount(found_in(vocabulary, hashing.find_words(batch.column("text"), LETTERS, lower=True).hashes())[1], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["word", "n"])

    counts = np.zeros(len(vocabulary), np.int64)
    for row in docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        counts[row["word"]] = row["n"]
    return counts


def found_in(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values are among the sorted keys: their positions, and the positions of their keys."""
    maybe = np.zeros(1 << 16, bool)
    maybe[(keys >> np.uint64(48)).astype(np.int64)] = True
    at = np.flatnonzero(maybe[(values >> np.uint64(48)).astype(np.int64)])
    where = np.searchsorted(keys, values[at])
    hit = keys[np.minimum(where, len(keys) - 1)] == values[at] if len(keys) else np.zeros(0, bool)
    return at[hit], where[hit]


def _marked(windows: Windows, counts: np.ndarray, vocabulary: np.ndarray):
    """Add to each document's overlap what it shares with the windows."""
    rarity = counts[np.searchsorted(vocabulary, windows.words)]
    offset = rarity.argmin(1)
    prefix = windows.words[np.arange(len(offset)), offset]
    order = np.argsort(prefix, kind="stable")
    tokens, begins, sizes = np.unique(prefix[order], return_index=True, return_counts=True)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in hashing.slices(batches, "text"):
            words = hashing.find_words(batch.column("text"), LETTERS, lower=True)
            hashes = words.hashes()
            places, token = found_in(tokens, hashes)
            hits = [np.zeros((0, 4), np.int64)]
            # A common word leads to many windows at each of its places, so these are compared in pieces of bounded size.
            ends = np.cumsum(sizes[token])
            cuts = np.unique(np.searchsorted(ends, np.arange(0, ends[-1] if len(ends) else 0, PIECE)))
            for low, high in pairwise([*cuts.tolist(), len(places)]):
                size = sizes[token[low:high]]
                upto = np.cumsum(size)
                entry = order[np.arange(upto[-1]) - np.repeat(upto - size - begins[token[low:high]], size)]
                place = np.repeat(places[low:high], size)
                rows = np.searchsorted(words.first, place, "right") - 1
                starts = place - offset[entry]
                stops = starts + windows.lengths[entry]
                fits = np.flatnonzero((starts >= words.first[rows]) & (stops <= words.first[rows + 1]))
                for k, base in enumerate(hashing.BASES):
                    fits = fits[hashing.run_hashes(hashes, starts[fits], stops[fits], base) == windows.keys[entry[fits], k]]
                first = words.first[rows[fits]]
                hits.append(np.stack([rows[fits], starts[fits] - first, stops[fits] - first, entry[fits]], 1))
            hits = np.concatenate(hits)
            overlaps = [{"n_words": n, "spans": [], "items": []} for n in np.diff(words.first).tolist()]
            for old, new in zip(batch.column("overlap").to_pylist(), overlaps, strict=True):
                new.update({k: old[k] for k in ("spans", "items")} if old else {})
            for row, start, stop in hits[:, :3].tolist():
                overlaps[row]["spans"].append({"start": start, "end": stop})
            for row, window in np.unique(hits[:, [0, 3]], axis=0).tolist():
                overlaps[row]["items"] += windows.items[window]
            for x in overlaps:
                x["spans"], x["items"] = joined(x["spans"]), sorted(set(x["items"]))
            at = batch.schema.get_field_index("overlap")
            yield batch.set_column(at, "overlap", pa.array(overlaps, OVERLAP_ARROW))
    return run


OVERLAP_ARROW = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), ("items", pa.list_(pa.string()))])


def joined(spans: list[dict]) -> list[dict]:
    """Overlapping or touching spans as maximal ones, in order."""
    out: list[dict] = []
    for span in sorted(spans, key=lambda x: x["start"]):
        if out and span["start"] <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], span["end"])
        else:
            out.append(dict(span))
    return out


def with_overlap(docs: DataFrame, items: DataFrame, size: int = 10, shortest: int = 1) -> DataFrame:
    """Add `overlap` to documents: n_words, the word spans that repeat an item, and the ids of those items.

    Null or empty texts have no words and no overlap, on either side. An item
    without an id counts under an empty one; repeated items count once. An item
    with fewer words than `size` must be repeated as a whole; one with fewer than
    `shortest` is not looked for. A column of the name `overlap` is replaced,
    other columns stay.
    """
    total = items.agg(F.sum(F.octet_length("text")).alias("n")).first()["n"] or 0
    blocks = total // BLOCK_BYTES + 1
    found = docs.withColumn("overlap", F.lit(None).cast(OVERLAP))
    schema = found.schema
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text").toArrow()
        windows = item_windows(rows["item_id"].to_pylist(), rows["text"].cast(pa.string()).combine_chunks(), size, shortest)
        vocabulary = np.unique(windows.words)
        found = found.mapInArrow(_marked(windows, word_counts(docs, vocabulary), vocabulary), schema)
        if blocks > 1:
            found = found.checkpoint()
    return found


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, how many words repeat a benchmark item, and which items."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    found = with_overlap(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    n_hit = F.aggregate("overlap.spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return found.select("doc_id", "overlap.n_words", n_hit.alias("n_hit"), F.size("overlap.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
