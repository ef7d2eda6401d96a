"""Documents linked by the Jaccard similarity of their word-shingle sets.

Sets are folded into parity sketches by XOR, so a shingle that two sets share
cancels out of their difference.  Sets of similar size share a band, whose
sketches have more 64-bit parts than two linked sets can differ in shingles:
linked sets therefore agree on a whole part, and an equi-join on parts finds
every link.  Shingles known to be common (found in a sample) are left out of the
sketches, which only brings linked sets closer, so that documents that share no
more than a common passage do not become candidates.  Candidates are compared by the Hamming distance of one-bit
sketches, which is at most the number of shingles they differ in, then exactly.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchlens.llm.components import components
from merchlens.llm.screen import likely_matches
from merchlens.llm.words import freed, mix, pack, slices, unpack, window_hashes, word_hashes
from merchlens.session import checkpointed
from merchlens.sources.tables import read_table

#: Ratio of the largest to the smallest set size in a band.
BAND_RATIO = 1.3
#: Shingles of one comparison block; a larger candidate group is compared block by block.
BLOCK_SHINGLES = 4_000_000
#: Texts sampled for common shingles, and in how many of them a shingle is common.
SAMPLE_ROWS, COMMON_FROM = 8000, 3
#: Sets whose parts a task links before it sends them on.
LOCAL_ROWS = 2500
#: Sketch parts joined by one task.
BUCKET_KEYS = 2_000_000


class Similarity:
    """Exact threshold ``percent``: linked when 100 * intersection >= percent * union."""

    def __init__(self, percent: int):
        self.percent = percent
        edges = [1]
        while edges[-1] < 2**40:
            edges.append(max(edges[-1] + 1, int(edges[-1] * BAND_RATIO)))
        self.edges = np.array(edges)

    def difference(self, total):
        """Most shingles by which two linked sets of ``total`` shingles together can differ."""
        return total * (100 - self.percent) // (100 + self.percent)

    def bands(self, n: int) -> list[int]:
        """The set's own band, and the next one if a linked larger set can lie there."""
        own = int(np.searchsorted(self.edges, n, side="right")) - 1
        return [own, own + 1] if 100 * n >= self.percent * self.edges[own + 1] else [own]

    def most(self, band: int) -> int:
        """Most shingles by which a set of this band can differ from a linked set no larger than the band's largest."""
        return int(self.difference(2 * (int(self.edges[band + 1]) - 1)))

    def parts(self, band: int) -> int:
        """Parts of a sketch: more than can differ, with three tenths to spare for empty ones."""
        return (self.most(band) + 1) * 13 // 10 + 1

    def keys(self, size: int, shingles: np.ndarray) -> np.ndarray:
        """Hashes of the sketch parts, in each of its bands, of a set of ``size``; ``shingles`` are its rarer ones.

        Many sets have empty parts, which say little.  They are left out while
        more other parts remain than linked sets can differ in.
        """
        out = []
        for band in self.bands(size):
            sketch = np.zeros(self.parts(band), np.uint64)
            np.bitwise_xor.at(sketch, ((shingles >> np.uint64(16)) % np.uint64(len(sketch))).astype(np.int64), shingles)
            use = np.flatnonzero(sketch)
            if len(use) <= self.most(band):
                use = np.arange(len(sketch))
            out.append(mix(mix(sketch[use]) ^ mix(use.astype(np.uint64) << np.uint64(8) | np.uint64(band))))
        return np.unique(np.concatenate(out))


def _common_shingles(texts: DataFrame, size: int) -> np.ndarray:
    """Shingles that several texts of a bounded sample hold, sorted.

    Copies of one text don't make its shingles common: groups of copies would
    then all have empty sketches, and meet.  Copies mostly share their smallest
    shingle, so a shingle is common only if no more than half of the texts that
    hold it agree on theirs.
    """

    def shingles(batches):
        for batch in slices(batches, "text"):
            sets = [np.zeros(0, np.uint64), *_sets(batch["text"], size)]
            lows = np.concatenate([np.repeat(found[:1], len(found)) for found in sets])
            yield pa.record_batch({"shingle": pa.array(np.concatenate(sets).view(np.int64)), "low": pa.array(lows.view(np.int64))})

    rows = texts.count()
    sample = texts.where(F.pmod(F.xxhash64("id"), F.lit(rows // SAMPLE_ROWS + 1)) == 0).limit(2 * SAMPLE_ROWS)
    held = sample.select("text").mapInArrow(shingles, "shingle long, low long").groupBy("shingle", "low").count()
    found = held.groupBy("shingle").agg(F.sum("count").alias("texts"), F.max("count").alias("alike"))
    found = found.where((F.col("texts") >= COMMON_FROM) & (2 * F.col("alike") <= F.col("texts")))
    return np.sort(found.select("shingle").toArrow()["shingle"].to_numpy().view(np.uint64))


def _without(found: np.ndarray, common: np.ndarray) -> np.ndarray:
    if not len(common):
        return found
    return found[common[np.minimum(np.searchsorted(common, found), len(common) - 1)] != found]


def parity_sketch(shingles: np.ndarray, parts: int) -> np.ndarray:
    """``parts`` 64-bit words in which every shingle flips one bit."""
    bit = (shingles >> np.uint64(16)) % np.uint64(parts) * np.uint64(64) + (shingles & np.uint64(63))
    odd = np.bincount(bit.astype(np.int64), minlength=64 * parts).astype(np.uint8) & 1
    return np.packbits(odd).view(np.uint64)


def _sets(column: pa.Array, size: int):
    """The distinct shingles of each text, sorted; a shorter text is one shingle."""
    words = word_hashes(column, fold_case=True)
    found = window_hashes(words.hashes, size)
    for a, b in zip(words.bounds[:-1], words.bounds[1:]):
        if b - a >= size:
            yield np.unique(found[a : b - size + 1])
        else:
            yield window_hashes(words.hashes[a:b], int(b - a)) if b > a else np.zeros(0, np.uint64)


def _digest(shingles: np.ndarray) -> bytes:
    return blake2b(shingles.tobytes(), digest_size=16).digest()


def _group_links(table: pa.Table, shingle: int, similarity: Similarity) -> pa.Table:
    """Links between the known components of some sets, from each to the smallest one that the sets connect it with."""
    table = table.combine_chunks()
    known, sets = table["known"].to_pylist(), {}
    for part in slices(iter(table.append_column("row", pa.array(range(table.num_rows))).to_batches()), "text"):
        for row, digest, found in zip(part["row"].to_pylist(), part["digest"].to_pylist(), _sets(part["text"], shingle)):
            if _digest(found) == digest:  # else another row with the same id
                sets[digest] = found, known[row]
    if not sets:
        return pa.table({"a": pa.array([], pa.binary()), "b": pa.array([], pa.binary())})
    digests = sorted(sets, key=lambda d: (len(sets[d][0]), d))
    lists = [sets[d][0] for d in digests]
    sizes = np.array([len(x) for x in lists])
    parts = max(4, int(similarity.difference(2 * int(np.median(sizes)))))
    sketches = np.stack([parity_sketch(x, parts) for x in lists])
    known = sorted({c for _, c in sets.values()})
    number = {c: i for i, c in enumerate(known)}
    own = np.array([number[sets[d][1]] for d in digests])
    parent = own.copy()
    for i in range(len(lists) - 1):
        end = int(np.searchsorted(sizes, sizes[i] * 100 // similarity.percent, side="right"))
        near = i + 1 + np.flatnonzero(parent[i + 1 : end] != parent[i])
        if not len(near):
            continue
        apart = np.bitwise_count(sketches[near] ^ sketches[i]).sum(axis=1)
        for j in near[apart <= similarity.difference(sizes[near] + sizes[i])]:
            if parent[j] == parent[i]:
                continue
            shared = len(np.intersect1d(lists[i], lists[j], assume_unique=True))
            if 100 * shared >= similarity.percent * (sizes[i] + sizes[j] - shared):
                low, high = sorted((parent[i], parent[j]))
                parent[parent == high] = low
    links = sorted({(a, b) for a, b in zip(own.tolist(), parent.tolist()) if a != b})
    return pa.table({"a": pa.array([known[a] for a, _ in links], pa.binary()), "b": pa.array([known[b] for _, b in links], pa.binary())})


def _forest(links: np.ndarray) -> np.ndarray:
    """As few links as connect the same nodes: from each node to the smallest that it is connected with."""
    nodes, ends = np.unique(links, return_inverse=True)
    a, b = ends.reshape(-1, 2).T
    low = np.arange(len(nodes))
    while (low[a] != low[b]).any():
        least = np.minimum(low[a], low[b])
        for end in (low[a], low[b]):
            np.minimum.at(low, end, least)
        while (low[low] != low).any():
            low = low[low]
    return np.stack([nodes, nodes[low]], axis=1)[nodes != nodes[low]]


def _stars(keys: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys (sorted), the smallest node of each, and links from the other nodes to it."""
    order = np.lexsort((nodes, keys))
    keys, nodes = keys[order], nodes[order]
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]) != 0)
    hubs = np.repeat(nodes[first], np.diff(np.append(first, len(keys))))
    links = np.stack([nodes, hubs], axis=1)[nodes != hubs]
    return keys[first], nodes[first], np.unique(links, axis=0) if len(links) else links


def _numbered(nodes: np.ndarray) -> tuple[bytes, bytes]:
    """The distinct nodes (LOCAL_ROWS at most) and each node's number among them."""
    held, numbers = np.unique(nodes, return_inverse=True)
    return pack(held.view(np.uint64)), numbers.astype(np.uint16).tobytes()


def _linked_by_parts(sets: DataFrame, total: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all ``node`` values sharing a value of ``keys``.

    Every task links the nodes it holds and sends on one node per key, so a key
    that a large share of all sets have costs one entry per task.
    """
    buckets = total // BUCKET_KEYS + 1

    def local(batches):
        for batch in (whole.slice(at, LOCAL_ROWS) for whole in batches for at in range(0, whole.num_rows, LOCAL_ROWS)):
            lists = batch["keys"]
            keys, nodes, links = _stars(
                lists.flatten().to_numpy().view(np.uint64), np.repeat(batch["node"].to_numpy(), lists.value_lengths().to_numpy())
            )
            edges = np.array([(b << 64) // buckets for b in range(1, buckets)], dtype=np.uint64)
            cuts = np.searchsorted(keys, edges)
            rows = [(b, pack(k), *_numbered(n)) for b, (k, n) in enumerate(zip(np.split(keys, cuts), np.split(nodes, cuts))) if len(k)]
            links = _forest(links.reshape(-1, 2))
            if len(links):
                rows.append((int(links[0, 0]) % buckets, None, links.tobytes(), None))
            kinds = (pa.int64(), pa.binary(), pa.binary(), pa.binary())
            yield pa.record_batch({c: pa.array([r[i] for r in rows], kinds[i]) for i, c in enumerate(("bucket", "keys", "nodes", "numbers"))})

    def join(table):
        keys, nodes, links = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros((0, 2), np.int64)]
        for packed, held, numbers in zip(*(table[c].to_pylist() for c in ("keys", "nodes", "numbers"))):
            if packed is None:
                links.append(np.frombuffer(held, np.int64).reshape(-1, 2))
            else:
                keys.append(unpack(packed))
                nodes.append(unpack(held).view(np.int64)[np.frombuffer(numbers, np.uint16)])
        links.append(_stars(np.concatenate(keys), np.concatenate(nodes))[2].reshape(-1, 2))
        found = _forest(np.concatenate(links))
        return pa.table({"a": pa.array(found[:, 0], pa.int64()), "b": pa.array(found[:, 1], pa.int64())})

    # The sets are checkpointed: a task that runs again after a lost executor forms the same batches and the same links.
    sent = sets.select("node", "keys").mapInArrow(local, "bucket long, keys binary, nodes binary, numbers binary")
    return sent.groupBy("bucket").applyInArrow(lambda table: freed(join(table)), "a long, b long")


def similar_documents(
    docs: DataFrame, shingle: int = 3, percent: int = 90, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Two texts link when their sets of lower-cased ``shingle``-word shingles have
    a Jaccard similarity of at least ``percent`` / 100; the component is the
    smallest id reachable over links, the row's own included.  A text with fewer
    words counts as one shingle.  A null or blank text has none and links with
    nothing.  Rows with a null id are returned with a null component.
    """
    similarity = Similarity(percent)

    def sign(batches):
        for batch in slices(batches, "text"):
            sizes, digests, keys = [], [], []
            for found in _sets(batch["text"], shingle):
                sizes.append(len(found))
                digests.append(_digest(found) if len(found) else None)
                keys.append(similarity.keys(len(found), _without(found, common.value)).view(np.int64) if len(found) else np.zeros(0, np.int64))
            ends = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
            yield pa.record_batch({
                "id": batch["id"],
                "n": pa.array(sizes, pa.int64()),
                "digest": pa.array(digests, pa.binary()),
                "keys": pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys))),
            })

    own = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    common = docs.sparkSession.sparkContext.broadcast(_common_shingles(own, shingle))
    signed = checkpointed(own.mapInArrow(sign, "id long, n long, digest binary, keys array<bigint>"))

    # Equal sets are one node of the search.
    sets = signed.where("digest is not null and id is not null")
    firsts = sets.groupBy("digest").agg(F.min("id").alias("first"), F.first("n").alias("n"))
    total = sets.agg(F.coalesce(F.sum(F.size("keys")), F.lit(0))).first()[0]
    groups = components(_linked_by_parts(sets.withColumn("node", _node()), total))
    linked = _verified(own, firsts, groups, shingle, similarity)

    members = firsts.join(linked, F.col("digest") == F.col("node"), "left").withColumn("component", F.coalesce("component", "digest"))
    lowest = linked.join(firsts, F.col("digest") == F.col("node")).groupBy("component").agg(F.min("first").alias("lowest"))
    members = members.join(lowest, "component", "left").select(F.col("digest").alias("of"), F.coalesce("lowest", "first").alias("component_id"))
    return signed.join(members, F.col("digest") == F.col("of"), "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
    )


def _node():
    """A set's number in the search for candidates: half of its digest."""
    return F.conv(F.hex(F.substring("digest", 1, 7)), 16, 10).cast("long")


def _verified(own: DataFrame, firsts: DataFrame, groups: DataFrame, shingle: int, similarity: Similarity) -> DataFrame:
    """``node`` and ``component`` of the sets that are linked exactly, compared within candidate groups.

    A group too large for one task is cut into blocks.  The sets of each block
    are linked first, then one set of each component found.  Sets outside the
    group's largest component are at last compared with the whole group, so a
    large group of copies is never compared with itself block by block.
    """
    def compare(table):
        return _group_links(table, shingle, similarity)

    def links(texts, placed):
        """Links among the sets that share a ``group`` and ``place``; ``known`` is a set's component so far."""
        return texts.join(placed, "id").groupBy("group", "place").applyInArrow(compare, "a binary, b binary")

    def in_blocks(sets):
        """``sets`` with a ``block`` of bounded size, of the ``blocks`` of their group."""
        blocks = sets.groupBy("group").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("blocks"))
        return sets.join(blocks, "group").withColumn("block", F.pmod(F.xxhash64("digest"), "blocks"))

    members = checkpointed(in_blocks(
        firsts.withColumn("node", _node()).join(groups, "node")
        .select("digest", F.col("first").alias("id"), "n", F.col("component").alias("group"))
    ))
    # Most texts are in no group; they aren't shuffled.
    candidates = likely_matches(own, members, "id")
    found = components(links(candidates, members.select("id", "digest", "group", F.col("block").alias("place"), F.col("digest").alias("known"))))
    large = members.where("blocks > 1")
    if large.isEmpty():
        return found

    texts = checkpointed(likely_matches(own, large, "id").join(large.select("id").distinct(), "id", "left_semi"))

    def with_known():
        return large.join(found.select(F.col("node").alias("digest"), "component"), "digest", "left").withColumn(
            "known", F.coalesce("component", "digest")
        )

    def joined(more):
        return components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))

    heads = in_blocks(with_known().where("known = digest").drop("blocks", "block"))
    found = joined(links(texts, heads.select("id", "digest", "group", F.col("block").alias("place"), "known")))

    sets = checkpointed(with_known())
    held = sets.groupBy("group", "known").agg(F.sum("n").alias("held"))
    main = held.groupBy("group").agg(F.max(F.struct("held", "known")).alias("main")).select("group", F.col("main.known").alias("main"))
    sets = sets.drop("blocks", "block").join(main, "group")
    core, rest = (checkpointed(in_blocks(sets.where(which))) for which in ("known = main", "known != main"))

    def placed(one, others, low, high):
        """The sets of ``one``, once for each block of ``others`` in their group."""
        counts = others.select("group", F.col("blocks").alias("others")).distinct()
        other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("others") - 1)).alias("other")
        place = F.struct(F.expr(low).alias("low"), F.expr(high).alias("high")).alias("place")
        return one.join(counts, "group").select("*", other).select("id", "digest", "group", place, "known")

    # Blocks of the largest component have negative numbers; they meet the other blocks, which also meet each other.
    return joined(links(
        texts,
        placed(core, rest, "-1 - block", "other").union(placed(rest, core, "-1 - other", "block"))
        .union(placed(rest, rest, "least(block, other)", "greatest(block, other)")),
    ))


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document: three-word shingles, similarity 0.9."""
    return similar_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"))
