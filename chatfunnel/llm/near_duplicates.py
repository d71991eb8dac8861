"""Near-duplicate documents by min-max hashing.

A document is its set of word shingles. Each permutation of the shingles gives
two values, its minimum and its maximum, so a signature of a given length takes
half the hash evaluations. `ROWS` values make a band; documents that agree on a
band are candidates. With 30 bands of 4, a pair at 80 % similarity is missed
once in seven million, one at 85 % once in four billion.

Documents with equal sets are one class from then on, whatever their number.
Classes that share a band gather around the smallest document of the band, and
each such group compares its full shingle sets exactly, all against all, as one
matrix product. Large groups are split into blocks, every pair of blocks being
a task of its own. A group leaves a spanning set of links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatfunnel.llm import hashing
from chatfunnel.operators.components import component_labels

PERMUTATIONS, ROWS = 60, 4
FACTORS = hashing.mix(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64)) | np.uint64(1)
#: Documents and shingles that one block of a group holds at most, but for a single longer document.
BLOCK_DOCS, BLOCK_SHINGLES = 1500, 2_000_000
SIGNATURES = "doc_id long, n_shingles long, set_id long, bands array<long>"


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, sorted within each; where each text's begin; a hash of each whole set."""
    words = hashing.find_words(texts, lower=True)
    hashes, counts = words.hashes(), np.diff(words.first)
    starts, rows = hashing.window_starts(words.first, size)
    short = np.flatnonzero((counts > 0) & (counts < size))
    found = np.append(hashing.run_hashes(hashes, starts, starts + size), hashing.run_hashes(hashes, words.first[short], words.first[short + 1]))
    rows = np.append(rows, short)
    order = np.argsort(found, kind="stable")
    order = order[np.argsort(rows[order].astype(np.uint16 if len(texts) < 1 << 16 else np.int64), kind="stable")]
    found, rows = found[order], rows[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (rows[1:] != rows[:-1])
    found, rows = found[new], rows[new]
    first = np.searchsorted(rows, np.arange(len(texts) + 1))
    return found, first, hashing.run_hashes(found, first[:-1], first[1:], hashing.BASES[1]).view(np.int64)


def _signed(size: int):
    """Each document's set size, set hash and bands."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in hashing.slices(batches, "text"):
            found, first, sets = shingle_sets(batch.column("text"), size)
            counts = np.diff(first)
            begins = first[:-1][counts > 0]
            values = np.empty((2 * PERMUTATIONS, len(begins)), np.uint64)
            for i, factor in enumerate(FACTORS if len(begins) else ()):
                permuted = found * factor
                values[i] = np.minimum.reduceat(permuted, begins)
                values[PERMUTATIONS + i] = np.maximum.reduceat(permuted, begins)
            bands = np.arange(len(values) // ROWS, dtype=np.uint64)[:, None]
            for row in range(ROWS):
                bands = hashing.mix(bands * np.uint64(hashing.BASES[0]) + values[row::ROWS])
            ends = np.cumsum(np.where(counts > 0, len(bands), 0))
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(np.ascontiguousarray(bands.T).reshape(-1).view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts), pa.array(sets), lists], ["doc_id", "n_shingles", "set_id", "bands"])
    return run


def _dealt(size: int):
    """The shingle set of each candidate, once for every pair of blocks that it belongs to."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in hashing.slices(batches, "text"):
            found, first, sets = shingle_sets(batch.column("text"), size)
            out = []
            for i, row in enumerate(batch.select(["doc_id", "set_id", "hubs"]).to_pylist()):
                if sets[i] != row["set_id"]:
                    continue
                held = found[first[i]:first[i + 1]].tobytes()
                for hub in row["hubs"]:
                    own, blocks = row["doc_id"] % hub["blocks"], hub["blocks"]
                    out += [(hub["hub"], min(own, k) * blocks + max(own, k), row["doc_id"], held) for k in range(blocks)]
            columns = zip(*out, strict=True) if out else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)],
                                             ["hub", "block", "doc_id", "shingles"])
    return run


def _linked(percent: int):
    """The links within one group, by exact set sizes; one link to a smaller document for each linked one."""
    def run(group: pa.Table) -> pa.Table:
        docs = group.column("doc_id").to_numpy()
        sets = [np.frombuffer(x.as_py(), np.uint64) for x in group.column("shingles")]
        labels = linked_labels(docs, sets, percent)
        moved = labels != docs
        return pa.table({"a": docs[moved], "b": labels[moved]})
    return run


def linked_labels(docs: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each document the smallest one that links of at least `percent` similarity lead to."""
    sizes = np.array([len(x) for x in sets])
    rows = np.repeat(np.arange(len(sets)), sizes)
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rows, column = rows[counts[column] > 1], column[counts[column] > 1]
    column = np.unique(column, return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    width = max(1, (8 << 20) // len(sets))
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, (at, at + width)))
        held = np.zeros((len(sets), min(width, int(column[-1]) + 1 - at)), np.float32)
        held[rows[part], column[part] - at] = 1
        shared += held @ held.T
    np.fill_diagonal(shared, sizes)
    linked = 100 * shared.astype(np.int64) >= percent * (sizes[:, None] + sizes - shared.astype(np.int64))
    labels = docs.copy()
    while True:
        lower = np.array([labels[x].min() for x in linked])
        if (lower == labels).all():
            return labels
        labels = lower


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every document.

    Words are runs of anything but ASCII white space, A-Z lower-cased. A
    document is the set of its shingles of `size` words; one with fewer words
    is its whole sequence. Two are linked if their sets have at least `percent`
    of their union in common; component_id is the smallest doc_id that links
    lead to, and the document that has it is kept. Null and empty texts are
    linked with nothing. Rows without a doc_id are kept and have no
    component_id. Rows that share a doc_id are one document to the links.
    """
    docs = docs.select("doc_id", "text")
    signed = docs.mapInArrow(_signed(size), SIGNATURES).checkpoint()
    classes = (signed.where("doc_id is not null and n_shingles > 0").groupBy("set_id", "n_shingles")
               .agg(F.min("doc_id").alias("first_id"), F.any_value("bands").alias("bands")).checkpoint())
    banded = classes.select("first_id", "set_id", "n_shingles", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("first_id").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = banded.join(hubs, "band").select("hub", "first_id", "set_id", "n_shingles").distinct().checkpoint()
    blocks = members.groupBy("hub").agg(F.greatest(F.ceil(F.count("*") / BLOCK_DOCS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"))
    dealt = members.join(blocks, "hub").groupBy(F.col("first_id").alias("doc_id"), "set_id").agg(F.collect_list(F.struct("hub", "blocks")).alias("hubs"))
    links = (docs.join(dealt, "doc_id").mapInArrow(_dealt(size), "hub long, block long, doc_id long, shingles binary")
             .groupBy("hub", "block").applyInArrow(_linked(percent), "a long, b long"))
    labels = component_labels(links).withColumnRenamed("node", "first_id")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first_id", "doc_id"))
    return (signed.drop("bands").join(classes.drop("bands"), ["set_id", "n_shingles"], "left").join(labels, "first_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles, directly or through others."""
    return near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"), size=3, percent=85)
