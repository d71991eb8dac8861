"""Words and rolling hashes over Arrow text columns, as numpy arrays.

Work is vectorised over all texts of a slice. Memory is about 60 times the
bytes of a slice, which is a megabyte or one text, whichever is larger.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
#: Two odd multipliers, for two independent hashes of one window.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
LONG_WORD = 512


def alphabet(*outside: tuple[int, int]) -> np.ndarray:
    """Which of the 256 byte values belong to words; `outside` lists the ranges that do not."""
    inside = np.ones(256, bool)
    for low, high in outside:
        inside[low:high + 1] = False
    return inside


#: Words are runs of anything but ASCII white space.
NON_SPACE = alphabet((0x20, 0x20), (0x09, 0x0D))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every other."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASES[0]))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(base, -1, 1 << 64)
    return tuple(np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size, x, np.uint64))]) for x in (base, inverse))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = BASES[0]) -> np.ndarray:
    """Rabin-Karp hashes of values[start:end] for many runs at once, from one prefix sum."""
    powers, inverses = _powers(base, 1 << max(20, int(len(values)).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each text starts and the last ends. Null is empty."""
    texts = pc.fill_null(texts, "") if texts.null_count else texts
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8)[offsets[0]:offsets[-1]] if held else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


class Words(NamedTuple):
    """The words of some texts: byte ranges, and the index of each text's first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        found = run_hashes(BYTE_VALUES[self.data], self.starts, self.ends)
        for i in np.flatnonzero(self.ends - self.starts > LONG_WORD):
            word = self.data[self.starts[i]:self.ends[i]].tobytes()
            found[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return found


def find_words(texts: pa.Array, inside: np.ndarray = NON_SPACE, *, lower: bool = False) -> Words:
    """The words of each text: maximal runs of the bytes marked in `inside`. `lower` turns A-Z into a-z."""
    data, offsets = text_bytes(texts)
    data = LOWER[data] if lower else data
    marked = inside[data]
    starts, ends = marked.copy(), marked.copy()
    starts[1:] &= ~marked[:-1]
    ends[:-1] &= ~marked[1:]
    filled = np.diff(offsets) > 0
    at = offsets[:-1][filled]
    starts[at] = marked[at]
    at = offsets[1:][filled] - 1
    ends[at] = marked[at]
    starts = np.flatnonzero(starts)
    return Words(data, starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets))


def window_starts(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For runs first[i] to first[i + 1]: the start of every window of `size` that fits into one run, and its run."""
    counts = np.maximum(np.diff(first) - size + 1, 0)
    rows = np.repeat(np.arange(len(counts)), counts)
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts - first[:-1], counts), rows


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces with at most `limit` bytes of text, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        ends, at = np.cumsum(sizes), 0
        while at < batch.num_rows:
            stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + limit, "right")))
            yield batch.slice(at, stop - at)
            at = stop


def pack(values: np.ndarray) -> bytes:
    """Integers as compressed bytes; runs that rise slowly take about one byte a value."""
    steps = np.diff(values.astype(np.int64), prepend=0)
    planes = np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(packed: bytes) -> np.ndarray:
    """What `pack` was given, as 64-bit integers."""
    size = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], size * 8, codec="zstd", asbytes=True), np.uint8)
    return np.cumsum(np.ascontiguousarray(planes.reshape(8, -1).T).reshape(-1).view(np.int64))
