"""Word hashes of whole Arrow text columns, computed with numpy inside a task.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Every word gets a 64-bit polynomial hash, and word
windows get a rolling (Rabin-Karp) hash of their words' hashes.  Two different
windows of a corpus of n windows share a hash with a chance near n**2 / 2**65.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at a time, and bytes of text that one slice of a batch aims at.
PIECE = 1 << 19
SLICE_BYTES = 1 << 19

_RANDOM = np.random.Generator(np.random.PCG64(20240229))
#: One random odd number for each byte value; the second table folds A-Z to a-z.
EXACT = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64) | np.uint64(1)
FOLDED = EXACT.copy()
FOLDED[65:91] = EXACT[97:123]

_BASE = 0x9E3779B97F4A7C15
_WINDOW_BASE = 0xD6E8FEB86659FD93

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _powers(base: int) -> np.ndarray:
    steps = np.full(PIECE + 1, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_POWERS: dict[str, np.ndarray] = {}


def _power_tables() -> tuple[np.ndarray, np.ndarray]:
    if not _POWERS:
        _POWERS["up"] = _powers(_BASE)
        _POWERS["down"] = _powers(pow(_BASE, -1, 2**64))
    return _POWERS["up"], _POWERS["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def freed[Result](result: Result) -> Result:
    """``result``, once the memory that its computation no longer needs is back with the system.

    A Python worker lives on after its task, and the C library would keep the
    memory of freed arrays for it, which adds up over an executor's workers.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc has it; other libraries keep less
    if trim:
        trim(0)
    return result


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``size`` bytes of text; a longer text comes alone."""
    total = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
        total += int(ends[-1])
    if total > size:
        freed(None)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts and the last ends."""
    column = pc.fill_null(column, "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], dtype=kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    held = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return held[offsets[0] : offsets[-1]], offsets - offsets[0]


def segment_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray = EXACT) -> np.ndarray:
    """A 64-bit hash of the bytes of each segment; segments are in order and do not overlap."""
    up, down = _power_tables()
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        base = int(starts[i])
        j = int(np.searchsorted(ends, base + PIECE, side="right"))
        if j <= i:  # one segment longer than a piece
            folded = table[data[base : int(ends[i])]]
            out[i] = int.from_bytes(blake2b(folded.tobytes(), digest_size=8).digest(), "little")
            i += 1
            continue
        size = int(ends[j - 1]) - base
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(table[data[base : base + size]] * up[:size], out=sums[1:])
        s = starts[i:j] - base
        out[i:j] = (sums[ends[i:j] - base] - sums[s]) * down[s]
        i = j
    return mix(out)


class Words(NamedTuple):
    """Words of many texts: text ``i`` holds the words ``bounds[i]`` to ``bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray, space: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every run of bytes outside ``space``; none crosses from one text into the next."""
    solid = ~space[data]
    follows = np.zeros(len(solid) + 1, dtype=bool)
    follows[1:] = solid
    follows[offsets] = False
    starts = np.flatnonzero(solid & ~follows[:-1])
    leads = np.zeros(len(solid) + 1, dtype=bool)
    leads[:-1] = solid
    leads[offsets] = False
    return starts, np.flatnonzero(solid & ~leads[1:]) + 1


def word_hashes(column: pa.Array, fold_case: bool = False) -> Words:
    """Hash every word of every text; ``fold_case`` treats A-Z as a-z."""
    data, offsets = text_bytes(column)
    starts, ends = find_words(data, offsets)
    hashes = segment_hashes(data, starts, ends, FOLDED if fold_case else EXACT)
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Rolling hash of every window of ``size`` consecutive words, by its first word."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    block, width, done, have = hashes, 1, None, 0
    while True:
        if size & width:
            if done is None:
                done, have = block, width
            else:
                left = len(hashes) - have - width + 1
                done = done[:left] * np.uint64(pow(_WINDOW_BASE, width, 2**64)) + block[have : have + left]
                have += width
        if have == size:
            return mix(done[:count])
        block = block[:-width] * np.uint64(pow(_WINDOW_BASE, width, 2**64)) + block[width:]
        width *= 2


def pack(hashes: np.ndarray) -> bytes:
    """Sorted hashes as byte planes of their differences, whose high planes compress to nothing."""
    return np.diff(hashes, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)
