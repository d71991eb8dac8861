"""Removal of byte passages that an earlier document already holds, by sorting suffixes.

To find equal strings of `size` bytes, not every suffix has to be sorted. Each
string has an anchor: of its short grams, the one with the smallest hash. Equal
strings have the same anchor at the same distance, so suffixes that begin at
anchors are enough, each with the few bytes before it that its strings reach.
And of these only those whose gram several documents hold, which a first, small
exchange of gram hashes tells.

Each chunk of documents sorts its anchored suffixes into runs and sends them
front-coded: how many bytes a suffix shares with the one before, then the rest.
The order is by the anchor's hash range first, as that splits evenly, then by
bytes. The runs of one range meet in one task, where a loser tree merges them.
The tree knows how much each waiting suffix shares with the last one that left,
so known prefixes are never compared again. Shared prefixes on the right and
shared contexts on the left then tell which whole strings are equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatfunnel.llm import hashing
from chatfunnel.llm.repeated_windows import FOUND, SPANS, merged_spans

#: Text bytes that one map task sorts at once.
CHUNK_BYTES = 16 << 20
#: Text bytes whose anchored suffixes meet in one task, on average.
RANGE_BYTES = 8 << 20
GRAMS = "range int, chunk long, prints binary, docs binary, places binary"
RUNS = "range int, chunk long, shared binary, ahead binary, behind binary, rest binary, before binary, docs binary, places binary"
POSITION = np.uint64((1 << 32) - 1)


class Suffixes(NamedTuple):
    """Suffixes at anchors, one row each.

    The strings of an anchor cover `behind` bytes before it and `ahead` bytes
    from it on. `after` holds the latter, `before` the former from right to
    left; both are filled up with zeros.
    """

    home: np.ndarray
    after: np.ndarray
    before: np.ndarray
    ahead: np.ndarray
    behind: np.ndarray
    docs: np.ndarray
    places: np.ndarray

    def take(self, rows: np.ndarray) -> Suffixes:
        return Suffixes(*(x[rows] for x in self))


def gram_size(size: int) -> int:
    """Bytes of an anchor's gram, for strings of `size` bytes."""
    return max(1, size // 3)


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every `width` neighbours."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:])


def as_strings(rows: np.ndarray) -> np.ndarray:
    """Rows of bytes as values that numpy can sort."""
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").reshape(-1)


class Anchors(NamedTuple):
    """The anchors of some texts: gram hash, byte position, reach of the strings, document and place in its text."""

    hashes: np.ndarray
    at: np.ndarray
    ahead: np.ndarray
    behind: np.ndarray
    docs: np.ndarray
    places: np.ndarray

    def home(self, ranges: int) -> np.ndarray:
        """The range of hashes that each gram belongs to."""
        return ((hashing.mix(self.hashes) >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int32)


def find_anchors(batch: pa.RecordBatch, size: int) -> Anchors:
    """The anchors of all strings of `size` bytes in some texts."""
    data, offsets = hashing.text_bytes(batch.column("text"))
    starts, rows = hashing.window_starts(offsets, size)
    if not len(starts):
        return Anchors(np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 5)
    gram = gram_size(size)
    at = np.arange(len(data) - gram + 1)
    hashes = hashing.run_hashes(hashing.BYTE_VALUES[data], at, at + gram)
    anchors = (sliding_least(hashes & ~POSITION | at.astype(np.uint64), size - gram + 1)[starts] & POSITION).astype(np.int64)
    opens = np.flatnonzero(np.diff(anchors, prepend=-1))
    at, first, last = anchors[opens], starts[opens], starts[np.append(opens[1:], len(starts)) - 1]
    owners = rows[opens]
    return Anchors(hashes[at], at, last + size - at, at - first, batch.column("doc_id").to_numpy(zero_copy_only=False)[owners], at - offsets[owners])


def anchored(data: np.ndarray, found: Anchors, size: int, ranges: int) -> Suffixes:
    """The suffixes of `data` that begin at the anchors."""
    reach = size - gram_size(size)
    padded = np.concatenate([np.zeros(reach, np.uint8), data, np.zeros(size, np.uint8)])
    after = np.lib.stride_tricks.sliding_window_view(padded, size)[found.at + reach] * (np.arange(size) < found.ahead[:, None])
    before = np.lib.stride_tricks.sliding_window_view(padded, reach)[found.at][:, ::-1] * (np.arange(reach) < found.behind[:, None])
    return Suffixes(found.home(ranges), after, before, *found[2:])


def record_batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    """Rows of a range, a chunk and packed columns."""
    names = [x.split()[0] for x in schema.split(", ")]
    kinds = (pa.int32(), pa.int64(), *[pa.binary()] * (len(names) - 2))
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)


def found_table(rows: list[tuple[int, bytes, bytes]]) -> pa.Table:
    """Rows of a chunk and packed documents and places."""
    columns = list(zip(*rows, strict=True)) or [[], [], []]
    return pa.table([pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.binary(), pa.binary()), strict=True)], ["chunk", "docs", "places"])


def in_order(docs: np.ndarray, places: np.ndarray) -> tuple[bytes, bytes]:
    """Documents and places, sorted and packed."""
    order = np.lexsort((places, docs))
    return hashing.pack(docs[order]), hashing.pack(places[order])


def held_by_several(prints: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order by print and document; in it, which prints several documents hold, and which rows are the first or last of a print."""
    order = np.lexsort((docs, prints))
    heads = np.flatnonzero(np.diff(prints[order], prepend=prints[order[:1]] + prints.dtype.type(1)))
    tails = np.append(heads[1:], len(order)) - 1
    edge = np.zeros(len(order), bool)
    edge[heads] = edge[tails] = True
    return order, np.repeat(docs[order[heads]] < docs[order[tails]], tails - heads + 1), edge


def gram_runs(size: int, ranges: int):
    """Map side: the hashes of each chunk's anchor grams.

    Of a gram that several documents of the chunk hold, only the first and the last travel.
    """
    def chunk_rows(chunk: int, parts: list[Anchors]) -> pa.RecordBatch:
        found = Anchors(*map(np.concatenate, zip(*parts, strict=True)))
        order, several, edge = held_by_several(found.hashes, found.docs)
        known, sent = order[several], order[~several | edge]
        home, prints = found.home(ranges)[sent], found.hashes[sent].astype(np.uint32)
        order = np.lexsort((prints, home))
        home, prints, sent = home[order], prints[order], sent[order]
        rows = [(chunk % ranges, chunk, b"", *in_order(found.docs[known], found.places[known]))]
        for part in np.split(np.arange(len(sent)), np.flatnonzero(np.diff(home)) + 1):
            rows.append((int(home[part[0]]), chunk, *map(hashing.pack, (prints[part], found.docs[sent[part]], found.places[sent[part]]))))
        return record_batch(rows, GRAMS)
    return in_chunks(lambda batch: find_anchors(batch, size), chunk_rows, size)


def in_chunks(find, chunk_rows, size: int):
    """Run `find` on slices of documents, and `chunk_rows` on its results for about CHUNK_BYTES of text."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, parts, held = TaskContext.get().partitionId() << 32, [], 0
        for batch in hashing.slices(batches, "text"):
            found = find(batch.filter(batch.column("doc_id").is_valid()))
            if not len(found.docs):
                continue
            parts.append(found)
            held += len(found.docs) * gram_size(size)  # near the bytes of text, and more where anchors crowd
            if held >= CHUNK_BYTES:
                yield chunk_rows(chunk, parts)
                chunk, parts, held = chunk + 1, [], 0
        if parts:
            yield chunk_rows(chunk, parts)
    return run


def _shared_grams(held: pa.Table) -> pa.Table:
    """Reduce side: the anchors of one range whose gram several documents hold."""
    rows = held.to_pylist()
    done = [(r["chunk"], r["docs"], r["places"]) for r in rows if not r["prints"]]
    rows = [r for r in rows if r["prints"]]
    if rows:
        prints, docs, places = ([hashing.unpack(r[c]) for r in rows] for c in ("prints", "docs", "places"))
        owners = np.repeat(np.arange(len(rows)), [len(x) for x in docs])
        prints, docs, places = map(np.concatenate, (prints, docs, places))
        order, several, _ = held_by_several(prints, docs)
        hits = np.sort(order[several])
        for part in np.split(hits, np.flatnonzero(np.diff(owners[hits])) + 1):
            if len(part):
                done.append((rows[owners[part[0]]]["chunk"], *in_order(docs[part], places[part])))
    return found_table(done)


def _by_document(found: pa.Table) -> pa.Table:
    """One chunk's anchors as packed places of each document."""
    docs, places = (np.concatenate([hashing.unpack(x.as_py()) for x in found.column(c)]) for c in ("docs", "places"))
    order = np.lexsort((places, docs))
    docs, places = docs[order], places[order]
    heads = np.flatnonzero(np.diff(docs, prepend=docs[:1] - 1))
    return pa.table([pa.array(docs[heads], pa.int64()), pa.array([hashing.pack(x) for x in np.split(places, heads[1:])] if len(docs) else [], pa.binary())], ["doc_id", "anchors"])


def squeeze(data: bytes) -> bytes:
    """Text bytes, compressed behind their length."""
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def expand(packed: bytes) -> bytes:
    """What `squeeze` was given."""
    return pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), codec="zstd", asbytes=True)


def both_ends(docs: np.ndarray, places: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[bytes, bytes]:
    """The first and the last string found around each anchor; they overlap, so they cover all between."""
    return hashing.pack(np.repeat(docs, 2)), hashing.pack(np.stack([places - high, places - low], 1).reshape(-1))


def shared_bytes(rows: np.ndarray) -> np.ndarray:
    """How many bytes each row has in common with the one before."""
    differ = rows[1:] != rows[:-1]
    return np.append(0, np.where(differ.any(1), differ.argmax(1), rows.shape[1]))[:len(rows)]


def sorted_runs(size: int, ranges: int):
    """Map side: each chunk's anchored suffixes as sorted, front-coded runs, one for each range.

    Of suffixes that agree in all that their strings reach, only those of the
    first document travel; the others are known to repeat it.
    """
    def chunk_rows(chunk: int, parts: list[Suffixes]) -> pa.RecordBatch:
        found = Suffixes(*map(np.concatenate, zip(*parts, strict=True)))
        whole = as_strings(np.concatenate([found.after, found.before], 1))
        found = found.take(np.lexsort((found.docs, found.behind, found.ahead, whole, found.home)))
        fresh = np.ones(len(found.docs), bool)
        fresh[1:] = np.any([(x[1:] != x[:-1]).reshape(len(x) - 1, -1).any(1) for x in found[:5]], 0)
        later = found.docs > found.docs[np.flatnonzero(fresh)][np.cumsum(fresh) - 1]
        known, found = found.take(later), found.take(~later)
        rows = [(chunk % ranges, chunk, *[b""] * 5, *both_ends(known.docs, known.places, size - known.ahead, known.behind))]
        for part in np.split(np.arange(len(found.docs)), np.flatnonzero(np.diff(found.home)) + 1):
            run = found.take(part)
            shared, column = shared_bytes(run.after), np.arange(size)
            rest = run.after[(column >= shared[:, None]) & (column < run.ahead[:, None])]
            before = run.before[np.arange(run.before.shape[1]) < run.behind[:, None]]
            rows.append((int(run.home[0]), chunk, *map(hashing.pack, (shared, run.ahead, run.behind)), squeeze(rest.tobytes()), squeeze(before.tobytes()), hashing.pack(run.docs), hashing.pack(run.places)))
        return record_batch(rows, RUNS)

    def find(batch: pa.RecordBatch) -> Suffixes:
        batch = batch.filter(batch.column("anchors").is_valid())
        found, (data, offsets) = find_anchors(batch, size), hashing.text_bytes(batch.column("text"))
        shared = np.zeros(len(data), bool)
        for start, end, packed in zip(offsets, offsets[1:], batch.column("anchors").to_pylist(), strict=False):
            for places in map(hashing.unpack, packed):
                shared[start + places[places < end - start]] = True
        return anchored(data, Anchors(*(x[shared[found.at]] for x in found)), size, ranges)
    return in_chunks(find, chunk_rows, size)


def merge_runs(runs: list[tuple[bytes, bytes, bytes]], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge front-coded runs (shared, ahead, rest): the run of each suffix in order, and what it shares with the one before."""
    width = 1 << (len(runs) - 1).bit_length()
    keys, known, places, at = [b""] * width, [-1] * width, [0] * width, [0] * width
    order: list[int] = []
    common: list[int] = []

    def advance(run: int) -> None:
        """The run's next suffix; what it shares with the one before, which has just left, is known."""
        shared, ahead, rest = runs[run]
        if places[run] == len(shared):
            known[run] = -1
            return
        same = shared[places[run]]
        end = at[run] + max(0, ahead[places[run]] - same)
        keys[run] = (keys[run][:same] + rest[at[run]:end]).ljust(size, b"\0")
        known[run], at[run] = same, end
        places[run] += 1

    def beaten(a: int, b: int) -> tuple[int, int]:
        """(winner, loser); the loser then knows what it shares with the winner."""
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        i, x, y = known[a], keys[a], keys[b]
        if i < 0:
            return a, b
        if x == y:
            i = size
        while i < size and x[i] == y[i]:
            i += 1
        winner, loser = (a, b) if i == size or x[i] < y[i] else (b, a)
        known[loser] = i
        return winner, loser

    for run in range(len(runs)):
        advance(run)
    winners, losers = [*[0] * width, *range(width)], [0] * width
    for node in range(width - 1, 0, -1):
        winners[node], losers[node] = beaten(winners[2 * node], winners[2 * node + 1])
    best = winners[1]
    while known[best] >= 0:
        order.append(best)
        common.append(known[best])
        advance(best)
        node = (best + width) >> 1
        while node:
            best, losers[node] = beaten(best, losers[node])
            node >>= 1
    return np.array(order), np.array(common)


def repeats(common: np.ndarray, before: np.ndarray, ahead: np.ndarray, behind: np.ndarray, docs: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For sorted suffixes: the least and the greatest distance before the anchor at which a string begins that a smaller document id has too.

    Where there is none, the least exceeds the greatest.
    """
    low, high = np.full(len(docs), size), np.full(len(docs), -1)
    begins = np.flatnonzero(common < gram_size(size))
    spread = np.maximum.reduceat(docs, begins) > np.minimum.reduceat(docs, begins)
    rows = np.flatnonzero(np.repeat(spread, np.diff(begins, append=len(docs))))  # anchors of several documents
    if not len(rows):
        return low, high
    by_left = np.argsort(as_strings(before[rows]), kind="stable")
    left_common = shared_bytes(before[rows][by_left])
    left = np.empty(len(rows), np.int64)
    for back in range(before.shape[1] + 1):
        left[by_left] = np.cumsum(left_common < back)
        use = np.flatnonzero((size - ahead[rows] <= back) & (back <= behind[rows]))
        if not len(use):
            continue
        string = np.cumsum(common < size - back)[rows[use]] * (len(rows) + 1) + left[use]
        order = np.argsort(string, kind="stable")
        heads = np.flatnonzero(np.diff(string[order], prepend=-1))
        mine = docs[rows[use[order]]]
        later = mine > np.repeat(np.minimum.reduceat(mine, heads), np.diff(heads, append=len(order)))
        hit = rows[use[order[later]]]
        low[hit], high[hit] = np.minimum(low[hit], back), back
    return low, high


def _judged(size: int):
    """Reduce side: the strings of one range that a smaller document id has too."""
    reach = size - gram_size(size)

    def run(held: pa.Table) -> pa.Table:
        rows = held.to_pylist()
        done = [(r["chunk"], r["docs"], r["places"]) for r in rows if not r["shared"]]
        rows = [r for r in rows if r["shared"]]
        if rows:
            shared, ahead, behind, docs, places = ([hashing.unpack(r[c]) for r in rows] for c in ("shared", "ahead", "behind", "docs", "places"))
            order, common = merge_runs([(s.astype(np.uint8).tobytes(), a.astype(np.uint8).tobytes(), expand(r["rest"])) for s, a, r in zip(shared, ahead, rows, strict=True)], size)
            owners = np.argsort(order, kind="stable")  # the rank of each suffix, run by run
            ranked = np.argsort(owners)
            ahead, behind, docs, places = map(np.concatenate, (ahead, behind, docs, places))
            before = np.zeros((len(docs), reach), np.uint8)
            before[np.arange(reach) < behind[:, None]] = np.frombuffer(b"".join(expand(r["before"]) for r in rows), np.uint8)
            low, high = (x[owners] for x in repeats(common, before[ranked], ahead[ranked], behind[ranked], docs[ranked], size))
            ends = np.cumsum([len(x) for x in shared])
            for row, start, end in zip(rows, [0, *ends], ends, strict=False):
                hit = start + np.flatnonzero(high[start:end] >= 0)
                if len(hit):
                    done.append((row["chunk"], *both_ends(docs[hit], places[hit], low[hit], high[hit])))
        return found_table(done)
    return run


def repeated_bytes(docs: DataFrame, size: int = 50) -> DataFrame:
    """The byte intervals of each document that an earlier document repeats: doc_id, spans(start, end).

    A byte is in an interval if `size` bytes (2 to 255) that cover it also begin
    in a document with a smaller doc_id. Null and shorter texts have none; rows
    without a doc_id take no part; rows that share one are one document and get
    the union of their intervals.
    """
    docs = docs.select("doc_id", "text")
    ranges = (docs.agg(F.sum(F.octet_length("text")).alias("n")).first()["n"] or 0) // RANGE_BYTES + 1
    anchors = (docs.mapInArrow(gram_runs(size, ranges), GRAMS)
               .groupBy("range").applyInArrow(_shared_grams, FOUND)
               .groupBy("chunk").applyInArrow(_by_document, "doc_id long, anchors binary")
               .groupBy("doc_id").agg(F.collect_list("anchors").alias("anchors")))
    # A left join, like the one that removes the passages, so that both read one exchange of the texts.
    return (docs.join(anchors, "doc_id", "left").mapInArrow(sorted_runs(size, ranges), RUNS)
            .groupBy("range").applyInArrow(_judged(size), FOUND)
            .groupBy("chunk").applyInArrow(merged_spans(size), SPANS)
            .groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias("spans")))


def without_bytes(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and kept_sha256 of the remaining bytes."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in hashing.slices(batches, "text"):
            rows = []
            for text, cuts in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
                data, at, runs, kept = (text or "").encode(), 0, 0, []
                for cut in sorted(cuts or (), key=lambda x: x["start"]):
                    runs += cut["start"] > at or not runs
                    kept.append(data[at:cut["start"]])
                    at = max(at, min(cut["end"], len(data)))
                kept = b"".join([*kept, data[at:]])
                rows.append((len(data), len(data) - len(kept), runs, hashlib.sha256(kept).hexdigest()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, zip(*rows, strict=True))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])
    return docs.select("doc_id", "text").join(spans, "doc_id", "left").mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def byte_passages_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document once passages of 50 bytes that an earlier one holds are gone."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return without_bytes(docs, repeated_bytes(docs))
