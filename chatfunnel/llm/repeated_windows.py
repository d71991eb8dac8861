"""Removal of word passages that an earlier document already holds.

Every window of `size` consecutive words gets a Rabin-Karp hash. The hashes
are dealt out by value, so all copies of a window meet in one task, which
answers for each copy whether a document with a smaller id holds the window
too. Flagged windows of a document merge into maximal removal intervals.

What travels is a few bytes per window: hashes of one chunk of documents go
together as compressed arrays, and of a window that a chunk holds many times
only the copies of its first document. A window that very many documents share
therefore costs one entry per chunk.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatfunnel.llm import hashing

#: Text bytes that one task holds at once, on either side of the exchange.
CHUNK_BYTES = 16 << 20
#: Bytes of a hash that travel; the bucket number holds some more bits of it.
PRINT_BYTES = 7
ENTRIES = "bucket int, chunk long, prints binary, docs binary, places binary"
FOUND = "chunk long, docs binary, places binary"
SPANS = "doc_id long, spans array<struct<start:int,end:int>>"


def text_buckets(docs: DataFrame, text: str = "text") -> int:
    """How many buckets keep the windows of one bucket near the size of a chunk."""
    total = docs.agg(F.sum(F.octet_length(text)).alias("n")).first()["n"] or 0
    return total // CHUNK_BYTES + 1


def _entries(size: int, buckets: int):
    """Map side: the window hashes of each chunk of documents, dealt into buckets."""
    def chunk_rows(chunk: int, parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        bucket, prints, docs, places = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.argsort(prints, kind="stable")
        begins = np.flatnonzero(np.diff(prints[order], prepend=prints[order[:1]] + np.uint64(1)))
        least = np.repeat(np.minimum.reduceat(docs[order], begins), np.diff(begins, append=len(order)))
        later = np.zeros(len(docs), bool)
        later[order] = docs[order] > least
        rows = [(chunk % buckets, chunk, b"", hashing.pack(docs[later]), hashing.pack(places[later]))]
        first = np.flatnonzero(~later)
        first = first[np.argsort(bucket[first], kind="stable")]
        for part in np.split(first, np.flatnonzero(np.diff(bucket[first])) + 1):
            held = np.ascontiguousarray(prints[part].view(np.uint8).reshape(-1, 8)[:, :PRINT_BYTES])
            rows.append((int(bucket[part[0]]), chunk, held.tobytes(), hashing.pack(docs[part]), hashing.pack(places[part])))
        return pa.RecordBatch.from_arrays(
            [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), (pa.int32(), pa.int64(), *[pa.binary()] * 3), strict=True)],
            ["bucket", "chunk", "prints", "docs", "places"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, parts, held = TaskContext.get().partitionId() << 32, [], 0
        for batch in hashing.slices(batches, "text"):
            words = hashing.find_words(batch.column("text"))
            starts, rows = hashing.window_starts(words.first, size)
            if not len(starts):
                continue
            hashes = words.hashes()
            top, prints = (hashing.run_hashes(hashes, starts, starts + size, x) for x in hashing.BASES)
            bucket = ((top >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            parts.append((bucket, prints & np.uint64((1 << 8 * PRINT_BYTES) - 1), ids[rows], (starts - words.first[rows]).astype(np.int32)))
            held += len(words.data)
            if held >= CHUNK_BYTES:
                yield chunk_rows(chunk, parts)
                chunk, parts, held = chunk + 1, [], 0
        if parts:
            yield chunk_rows(chunk, parts)
    return run


def _judged(bucket: pa.Table) -> pa.Table:
    """Reduce side: of one bucket's windows, those that a smaller document id holds too."""
    done, prints, docs, places, chunks = [], [], [], [], []
    for row in bucket.to_pylist():
        if not row["prints"]:
            done.append((row["chunk"], row["docs"], row["places"]))
            continue
        held = np.frombuffer(row["prints"], np.uint8).reshape(-1, PRINT_BYTES)
        wide = np.zeros((len(held), 8), np.uint8)
        wide[:, :PRINT_BYTES] = held
        prints.append(wide.reshape(-1).view(np.uint64))
        docs.append(hashing.unpack(row["docs"]))
        places.append(hashing.unpack(row["places"]))
        chunks.append(row["chunk"])
    if len(prints) > 1:
        sizes = [len(x) for x in prints]
        owner = np.repeat(np.arange(len(sizes)), sizes)
        prints, docs, places = map(np.concatenate, (prints, docs, places))
        order = np.argsort(prints, kind="stable")
        begins = np.flatnonzero(np.diff(prints[order], prepend=prints[order[:1]] + np.uint64(1)))
        least = np.repeat(np.minimum.reduceat(docs[order], begins), np.diff(begins, append=len(order)))
        later = np.zeros(len(docs), bool)
        later[order] = docs[order] > least
        for i in np.unique(owner[later]):
            mine = np.flatnonzero(later & (owner == i))
            done.append((chunks[i], hashing.pack(docs[mine]), hashing.pack(places[mine])))
    columns = list(zip(*done, strict=True)) or [[], [], []]
    return pa.table([pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.binary(), pa.binary()), strict=True)], ["chunk", "docs", "places"])


def merged_spans(size: int):
    """One chunk's flagged windows as maximal intervals per document."""
    def run(found: pa.Table) -> pa.Table:
        docs, places = (np.concatenate([hashing.unpack(x.as_py()) for x in found.column(c)]) for c in ("docs", "places"))
        order = np.lexsort((places, docs))
        return span_table(docs[order], places[order], size)
    return run


def span_table(docs: np.ndarray, places: np.ndarray, size: int) -> pa.Table:
    """Windows of `size`, sorted by document and place, merged into one list of intervals per document."""
    opens = np.ones(len(docs), bool)
    opens[1:] = (docs[1:] != docs[:-1]) | (places[1:] > places[:-1] + size)
    opens = np.flatnonzero(opens)
    ends = places[np.append(opens[1:], len(docs))[:len(opens)] - 1] + size
    owners = docs[opens]
    heads = np.flatnonzero(np.diff(owners, prepend=owners[:1] - 1))
    spans = pa.StructArray.from_arrays([pa.array(places[opens], pa.int32()), pa.array(ends, pa.int32())], ["start", "end"])
    lists = pa.ListArray.from_arrays(pa.array(np.append(heads, len(owners)), pa.int32()), spans)
    return pa.table([pa.array(owners[heads], pa.int64()), lists], ["doc_id", "spans"])


def repeated_spans(docs: DataFrame, size: int = 13) -> DataFrame:
    """The word intervals of each document that an earlier document repeats: doc_id, spans(start, end).

    Words are runs of anything but ASCII white space; `size` consecutive ones
    make a window. A word is in an interval if a window that covers it also
    starts in a document with a smaller doc_id. Documents without such words
    have no row. Null or short texts have no windows; rows without a doc_id
    take no part. Rows that share a doc_id are one document: they are not
    compared with each other, and get the union of their intervals.
    """
    buckets = text_buckets(docs)
    return (docs.where("doc_id is not null and text is not null").select("doc_id", "text")
            .mapInArrow(_entries(size, buckets), ENTRIES)
            .groupBy("bucket").applyInArrow(_judged, FOUND)
            .groupBy("chunk").applyInArrow(merged_spans(size), SPANS)
            .groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias("spans")))


def without_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Each document's remaining words: doc_id, n_words, n_removed, kept (words joined by one space)."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in hashing.slices(batches, "text"):
            rows = []
            for text, cuts in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
                words, at, kept = (text or "").encode().split(), 0, []
                for cut in sorted(cuts or (), key=lambda x: x["start"]):
                    kept += words[at:cut["start"]]
                    at = max(at, cut["end"])
                kept += words[at:]
                rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            n_words, n_removed, kept = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_words), pa.array(n_removed), pa.array(kept)],
                                             ["doc_id", "n_words", "n_removed", "kept"])
    return (docs.select("doc_id", "text").join(spans, "doc_id", "left")
            .mapInArrow(run, "doc_id long, n_words long, n_removed long, kept string"))


def passages_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document once passages of 13 words that an earlier one holds are gone."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return without_spans(docs, repeated_spans(docs)).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
