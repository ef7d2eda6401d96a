"""Benchmark passages inside documents, found despite small edits.

A copy with few edits shares a least number of q-grams with the original, and
they lie on nearby diagonals: places in the text less places in the item.  So
shared q-grams are counted in overlapping bands of diagonals and overlapping
windows of the text, and only regions with enough of them are aligned, from their
q-grams to both sides, as far as each number of edits allows.  No copy is missed,
wherever it starts.  Texts are compared as lower-case bytes without ASCII
punctuation and spaces.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchlens.llm.words import mix, slices, text_bytes
from merchlens.sources.tables import read_table

#: Bytes in a q-gram, and distance of the document positions whose q-grams are looked up.
GRAM = 12
STEP = 4
#: Shortest part of an item that counts as a copy, and edits allowed for each hundred bytes of it.
STRETCH = 60
EDIT_PERCENT = 5
#: A copy of twice the length has a half with no larger share of edits, so longer ones need no search of their own.
REACH = 2 * STRETCH
MOST_EDITS = (REACH - 1) * EDIT_PERCENT // 100
#: Half the width of a band of diagonals; those of one copy lie less far apart.
BAND = MOST_EDITS + 1
#: Shared q-grams counted at a time, and aligned at a time.
PAIRS, SEEDS = 1 << 20, 2048
#: Benchmark text searched at a time; a larger benchmark takes several passes.
PASS_BYTES = 16 << 20

FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32
KEPT = np.ones(256, dtype=bool)
KEPT[:128] = [chr(c).isalnum() for c in range(128)]


def _grams(data: np.ndarray, step: int) -> np.ndarray:
    """Hashes of the q-grams that start at every ``step``-th byte."""
    count = (len(data) - GRAM) // step + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    data = np.ascontiguousarray(data)
    low = np.ndarray((count,), "<u8", data, 0, (step,))
    high = np.ndarray((count,), "<u4", data, 8, (step,))
    return mix(low ^ mix(high.astype(np.uint64) + np.uint64(1)))


def least_grams(length: int, edits: int) -> int:
    """Q-grams looked up that a copy of ``length`` bytes still shares after so many edits."""
    return (length - edits - GRAM + 1) // STEP - edits * -(-GRAM // STEP)


def whole_edits(length: int) -> int:
    """Edits allowed in an item shorter than a stretch, so that a copy still shares a q-gram; -1 if none is sure to."""
    for edits in range(length * EDIT_PERCENT // 100, -1, -1):
        if least_grams(length, edits) > 0:
            return edits
    return -1


class Index(NamedTuple):
    """Letters of a benchmark's items, one after another, and the places of their q-grams, ordered by hash."""

    items: list
    starts: np.ndarray
    lengths: np.ndarray
    budgets: np.ndarray
    needs: np.ndarray
    letters: np.ndarray
    grams: np.ndarray
    position: np.ndarray
    present: np.ndarray


def _padded(parts: list[np.ndarray]) -> np.ndarray:
    edge = np.zeros(REACH + MOST_EDITS, np.uint8)
    return np.concatenate([edge, *parts, edge])


def build_index(item_ids: list, texts: list) -> Index:
    items, parts = [], []
    for item, text in zip(item_ids, texts):
        data = FOLD[np.frombuffer((text or "").encode(), np.uint8)]
        data = data[KEPT[data]]
        if whole_edits(len(data)) >= 0:
            items.append(item)
            parts.append(data)
    lengths = np.array([len(x) for x in parts], dtype=np.int64)
    starts = REACH + MOST_EDITS + np.cumsum(lengths) - lengths
    grams = np.concatenate([np.zeros(0, np.uint64), *[_grams(x, 1) for x in parts]])
    position = np.concatenate([np.zeros(0, np.int64), *[np.arange(a, a + n - GRAM + 1) for a, n in zip(starts, lengths)]])
    order = np.argsort(grams, kind="stable")
    present = np.zeros(1 << 22, dtype=bool)
    present[(grams >> np.uint64(42)).astype(np.int64)] = True
    budgets = np.array([whole_edits(n) for n in lengths.tolist()], dtype=np.int64)
    shortest = min(least_grams(n, n * EDIT_PERCENT // 100) for n in range(STRETCH, REACH))
    needs = np.array([shortest if n >= STRETCH else least_grams(n, e) for n, e in zip(lengths.tolist(), budgets.tolist())], dtype=np.int64)
    return Index(items, starts, lengths, budgets, needs, _padded(parts), grams[order], position[order], present)


def furthest(item: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of each row of ``item`` matched from its start with 0 to MOST_EDITS edits, and bytes of ``text`` used more.

    A row of ``text`` begins MOST_EDITS bytes before the place where the match starts.
    """
    rows, width = item.shape
    shifts = 2 * MOST_EDITS + 1
    # Where the first difference is from each byte on, for each shift of the text.
    stop = np.full((rows, shifts, width + 1), width, dtype=np.int16)
    for shift in range(shifts):
        differs = np.where(item != text[:, shift : shift + width], np.arange(width, dtype=np.int16), np.int16(width))
        stop[:, shift, :width] = np.minimum.accumulate(differs[:, ::-1], axis=1)[:, ::-1]
    every, each = np.arange(rows), np.arange(shifts)
    never = -2 * width
    far = np.full((rows, shifts + 2), never)
    far[:, MOST_EDITS + 1] = stop[:, MOST_EDITS, 0]
    reached, more = [], []
    for edits in range(MOST_EDITS + 1):
        if edits:
            # One byte changed, one more in the text, or one less.
            at = np.minimum(np.maximum(np.maximum(far[:, 1:-1], far[:, 2:]) + 1, far[:, :-2]), width)
            far[:, 1:-1] = np.where(at < 0, never, stop[every[:, None], each, np.maximum(at, 0)])
        best = np.argmax(far, axis=1)
        reached.append(far[every, best])
        more.append(best - 1 - MOST_EDITS)
    return np.stack(reached), np.stack(more)


def _search(data: np.ndarray, index: Index) -> list[tuple[int, int, int, int]]:
    """Item, start, end and edits of every item that one text holds a stretch of."""
    grams = _grams(data, STEP)
    maybe = np.flatnonzero(index.present[(grams >> np.uint64(42)).astype(np.int64)])
    low = np.searchsorted(index.grams, grams[maybe], side="left")
    count = np.searchsorted(index.grams, grams[maybe], side="right") - low
    if not count.any():
        return []
    text = _padded([data])
    found: dict[int, tuple[int, int, int]] = {}
    edge, total = REACH + MOST_EDITS, np.cumsum(count)
    cuts = np.searchsorted(total, np.arange(PAIRS, total[-1], PAIRS))
    for part in np.split(np.arange(len(maybe)), cuts):
        low_, count_ = low[part], count[part]
        position = index.position[np.repeat(low_ - np.cumsum(count_) + count_, count_) + np.arange(count_.sum())]
        place = np.repeat(maybe[part] * STEP, count_) + edge
        for item, start, end, edits in _copies(text, *_regions(place, position, index, bool(len(cuts))), index):
            a, b, c = found.get(item, (start, end, edits))
            found[item] = min(a, start), max(b, end), min(c, edits)
    return [(item, max(a - edge, 0), min(b - edge, len(data)), edits) for item, (a, b, edits) in found.items()]


def _regions(place: np.ndarray, position: np.ndarray, index: Index, in_parts: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shared q-grams of the regions that have enough for a copy: place, position and their region's number of them.

    A region is a band of diagonals in a window of the text; each q-gram lies in
    two bands and two windows.  Of q-grams in a row, one in every stretch is
    returned.  If the text is counted in parts, those near the edges of a part stay.
    """
    item = np.searchsorted(index.starts, position, side="right") - 1
    diagonal = place - position + len(index.letters)
    window, band, bands = place // REACH, diagonal // BAND, int(diagonal.max(initial=0)) // BAND + 2
    held = np.zeros(len(place), np.int64)
    for earlier, lower in ((0, 0), (0, 1), (1, 0), (1, 1)):
        region = (item * (int(window.max(initial=0)) + 2) + window + earlier) * bands + band + lower
        inverse, size = np.unique(region, return_inverse=True, return_counts=True)[1:]
        held = np.maximum(held, size[inverse])
    enough = held >= index.needs[item]
    if in_parts:
        enough |= (place < place[0] + 2 * REACH) | (place > place[-1] - 2 * REACH)
    order = np.flatnonzero(enough)
    order = order[np.lexsort([place[order], diagonal[order]])]
    row = np.stack([diagonal, place // STRETCH, item, place - STEP])[:, order]
    follows = np.zeros(len(order), bool)
    follows[1:] = (row[:3, 1:] == row[:3, :-1]).all(0) & (row[3, 1:] == place[order[:-1]])
    order = order[~follows]
    return place[order], position[order], held[order]


def _copies(text: np.ndarray, place: np.ndarray, position: np.ndarray, held: np.ndarray, index: Index) -> Iterator[tuple[int, int, int, int]]:
    """Item, start, end and edits of copies around the given q-grams.

    Those of the fullest regions come first.  Once a stretch of the text is found to copy an item, its other
    q-grams of that item are left, so that repetitive text isn't aligned with itself at every shift.
    """
    stretch = np.unique(np.stack([np.searchsorted(index.starts, position, side="right"), place // STRETCH]), axis=1, return_inverse=True)[1].ravel()
    order = np.lexsort([-held, stretch])
    place, position, stretch = place[order], position[order], stretch[order]
    rank = np.arange(len(order)) - np.searchsorted(stretch, stretch)
    copied = np.zeros(len(order), bool)
    first, last = 0, 1
    while first <= rank.max(initial=-1):
        left = np.flatnonzero((rank >= first) & (rank < last) & ~copied[stretch])
        for some in np.split(left, range(SEEDS, len(left), SEEDS)):
            for k, *copy in _extend(text, place[some], position[some], index):
                copied[stretch[some[k]]] = True
                yield tuple(copy)
        first, last = last, 2 * last + 1


def _extend(text: np.ndarray, place: np.ndarray, position: np.ndarray, index: Index) -> Iterator[tuple[int, int, int, int, int]]:
    """Number, item, start, end and edits of the copies around q-grams shared at ``place`` and ``position``."""
    item = np.searchsorted(index.starts, position, side="right") - 1
    length = index.lengths[item]
    # With so few edits, a stretch has a run of GRAM + STEP - 1 equal bytes; most chance matches are shorter.
    near = np.arange(STEP - 1)
    sides = [(place[:, None] + k, position[:, None] + k) for k in (GRAM + near, -1 - near)]
    run = sum(np.logical_and.accumulate(text[a] == index.letters[b], axis=1).sum(axis=1) for a, b in sides)
    held = (run >= STEP - 1) | (length < STRETCH)
    number = np.flatnonzero(held)
    place, position, item, length = place[held], position[held], item[held], length[held]
    own, other = np.arange(REACH), np.arange(-MOST_EDITS, REACH + MOST_EDITS)
    right, right_more = furthest(index.letters[position[:, None] + GRAM + own], text[place[:, None] + GRAM + other])
    left, left_more = furthest(index.letters[position[:, None] - 1 - own], text[place[:, None] - 1 - other])
    before = position - index.starts[item]
    left, right = np.minimum(left, before), np.minimum(right, length - before - GRAM)
    best = np.full(len(place), -1)
    start, end, fewest = np.zeros((3, len(place)), dtype=np.int64)
    for a in range(MOST_EDITS + 1):
        for b in range(MOST_EDITS + 1 - a):
            size, edits = left[a] + GRAM + right[b], a + b
            copy = np.where(length < STRETCH, (size == length) & (edits <= index.budgets[item]), (size >= STRETCH) & (100 * edits <= EDIT_PERCENT * size))
            # An edit must gain some bytes, or copies would seem to run on past their ends.
            better = copy & (size - STEP * edits > best)
            best[better] = (size - STEP * edits)[better]
            start[better] = (place - left[a] - left_more[a])[better]
            end[better] = (place + GRAM + right[b] + right_more[b])[better]
            fewest[better] = edits
    for k in np.flatnonzero(best >= 0):
        yield int(number[k]), int(item[k]), int(start[k]), int(end[k]), int(fewest[k])


def find_passages(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """``doc_id``, ``item_id``, ``start``, ``end`` and ``edits`` of every benchmark item found.

    A document holds an item when it holds any 60 bytes or more of it in a row,
    or all of a shorter item, with at most 5 % edits (one edit from 28 bytes on,
    two from 41).  ``start`` and ``end`` are code points around the parts found;
    ``edits`` is the fewest in one of them.  Items under 15 letters or digits
    identify nothing and are not searched; null and empty texts hold nothing.
    Items without an id are found too: a document has one row with a null
    ``item_id`` for all of them.
    """
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text")).where("text is not null")
    passes = int((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES) + 1
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = None
    for n in range(passes):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == n).toArrow()
        hits = _one_pass(texts, docs.sparkSession.sparkContext.broadcast(build_index(part["item"].to_pylist(), part["text"].to_pylist())))
        found = hits if found is None else found.union(hits)
    return found.groupBy("doc_id", "item_id").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.min("edits").alias("edits")
    )


def _one_pass(texts: DataFrame, index) -> DataFrame:
    def search(batches):
        for batch in slices(batches, "text"):
            data, offsets = text_bytes(batch["text"])
            folded = FOLD[data]
            kept = KEPT[folded]
            small = folded[kept]
            at = np.concatenate([[0], np.cumsum(kept)])[offsets]
            rows = []
            for i in range(batch.num_rows):
                hits = _search(small[at[i] : at[i + 1]], index.value)
                if hits:
                    own = data[offsets[i] : offsets[i + 1]]
                    places = np.flatnonzero(kept[offsets[i] : offsets[i + 1]])
                    points = np.cumsum((own & 0xC0) != 0x80)
                    rows += [
                        (batch["id"][i].as_py(), index.value.items[s], int(points[places[a]]) - 1, int(points[places[b - 1]]), edits)
                        for s, a, b, edits in hits
                    ]
            names = ("doc_id", "item_id", "start", "end", "edits")
            yield pa.record_batch({name: pa.array([r[k] for r in rows], pa.int64()) for k, name in enumerate(names)})

    return texts.mapInArrow(search, "doc_id long, item_id long, start long, end long, edits long")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and number of edits."""
    return find_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "benchmark")
    )
