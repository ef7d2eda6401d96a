"""The prefix trie of conversations: what they share from their first turn on.

A node is a distinct sequence of first turns; its members are the conversations
that start with it.  Texts are replaced by 64-bit turn ids (among n distinct turns
two share one with a chance near n**2 / 2**65), and conversations are sorted by
their ids over range shards.  In a shard the members of every node are neighbours,
so padded blocks of turn ids show, column by column, where a row departs from the
one before it, and each depth is summed up at those places.  Only the nodes on the
path of a shard's first or last row can go on in the next one; they are put
together afterwards.

The conversations to compare have ``conv_id`` and ``turns``, an array of structs
with ``role`` and ``text``.  Null roles, texts, turns and arrays count as empty,
and a conversation without turns belongs to the root alone.  Rows that share an id
are members of their own.  Rows without an id take no part.  An empty table gives
no rows.  Other columns are ignored.  A single conversation's ids (12 bytes a turn)
have to fit in a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from merchlens.session import stored

#: Turns in a shard, which a task holds in memory, and columns of a padded block.
SHARD_TURNS, COLUMNS = 1_000_000, 64
#: Nodes shared between shards that may be sent to every executor (about 50 bytes each).
MOST_BROADCAST = 1_000_000

PAD = -(2**63)
NO_ENDS = sha256(b"").hexdigest()
SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODE = (
    "shard int, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string, node binary, parent binary, words long, last_turns long, end_ids string"
)
NODE_FIELDS = [field.split()[0] for field in NODE.split(", ")]


def gather_turns(rows: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns`` of a table with a row for each turn, in the order of ``turn`` (null first), role and text."""
    text = [F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")]
    turns = F.sort_array(F.collect_list(F.struct("turn", *text)))
    gathered = rows.where("conv_id is not null").groupBy("conv_id").agg(turns.alias("turns"))
    return gathered.select("conv_id", F.transform("turns", lambda turn: turn.dropFields("turn")).alias("turns"))


def _turn_ids(conversations: DataFrame) -> DataFrame:
    def text(turn, name):
        return F.coalesce(turn[name], F.lit(""))

    ids = F.transform("turns", lambda turn: F.xxhash64(text(turn, "role"), text(turn, "text")))
    words = F.transform("turns", lambda turn: F.regexp_count(text(turn, "text"), F.lit(r"[^\x20\x09-\x0D]+")))
    whole = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.coalesce("turns", F.expr("array()")).alias("turns"))
    return whole.select("conv_id", ids.alias("ids"), words.alias("words"))


def _block(ids: np.ndarray, first: np.ndarray, sizes: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray]:
    """Turns ``start`` to ``start + COLUMNS`` of each row, padded, and which of them exist."""
    steps = np.arange(start, min(start + COLUMNS, sizes.max()))
    inside = steps < sizes[:, None]
    padded = np.full(inside.shape, PAD)
    padded[inside] = ids[(first[:, None] + steps)[inside]]
    return padded, inside


def sort_rows(ids: np.ndarray, first: np.ndarray, sizes: np.ndarray, convs: np.ndarray) -> np.ndarray:
    """The order of rows by their turn ids, shorter ones first, and then by conversation."""
    rank = np.full(len(sizes), -1)
    for start in range((sizes.max() - 1) // COLUMNS * COLUMNS, -1, -COLUMNS):
        rows = np.flatnonzero(sizes > start)
        padded = _block(ids, first[rows], sizes[rows], start)[0]
        order = np.lexsort([rank[rows], *padded.T[::-1]])
        rest = rank[rows][order]
        changed = (padded[order][1:] != padded[order][:-1]).any(1) | (rest[1:] != rest[:-1])
        rank[rows[order]] = np.append(0, np.cumsum(changed))
    return np.lexsort([convs, rank])


def shared_turns(ids: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many first turns each sorted row has in common with the row before it; -1 for the first row."""
    shared, departed = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), bool)
    departed[0] = True
    for start in range(0, sizes.max(), COLUMNS):
        rows = np.flatnonzero(sizes > start)
        padded, inside = _block(ids, first[rows], sizes[rows], start)
        changes = np.ones(padded.shape, bool)
        changes[1:] = padded[1:] != padded[:-1]
        changes[:, 0] |= departed[rows]
        changes = np.logical_or.accumulate(changes, axis=1)
        shared[rows] += (~changes & inside).sum(1)
        departed[rows] = changes[:, -1]
    shared[0] = -1
    return shared


def _shard_nodes(shard: int, convs: np.ndarray, ids: np.ndarray, words: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The nodes of one shard, depth by depth.

    Sums hold for the shard alone, as if no earlier one had any of its nodes.
    Nodes that may go on elsewhere have a ``node`` key, and their ends as text.
    """
    order = sort_rows(ids, first, sizes, convs)
    convs, first, sizes = convs[order], first[order], sizes[order]
    shared, before, spoken = shared_turns(ids, first, sizes), np.roll(sizes, 1), np.append(0, np.cumsum(words))
    last, rows = len(convs) - 1, np.arange(len(convs))
    paths = {0: blake2b(digest_size=16), last: blake2b(digest_size=16)}
    above = keys = None
    for depth in range(sizes.max() + 1):
        rows = rows[sizes[rows] >= depth]
        starts = np.flatnonzero(shared[rows] < depth)
        ends = np.append(starts[1:], len(rows))
        size, common = sizes[rows], shared[rows]
        sums = [
            (size > depth) & (common <= depth),
            (common < depth) | (common != before[rows]),
            np.where(common >= depth, spoken[first[rows] + np.maximum(common, 0)] - spoken[first[rows] + max(depth - 1, 0)], 0),
        ]
        lowest = np.minimum.reduceat(convs[rows], starts)
        over = np.searchsorted(above[0], rows[starts], side="right") - 1 if depth else None

        held = keys
        keys = np.full(len(starts), None)
        for row, path in paths.items():
            if sizes[row] >= depth:
                path.update(ids[first[row] + depth - 1].tobytes() if depth else b"")
                keys[np.searchsorted(rows[starts], row, side="right") - 1] = path.digest()

        finished, texts = np.full(len(starts), None), np.full(len(starts), None)
        ended = np.add.reduceat(size == depth, starts, dtype=np.int64)
        for at in np.flatnonzero(ended):
            text = ",".join(map(str, convs[rows[starts[at] : starts[at] + ended[at]]].tolist()))
            if keys[at] is None:
                finished[at] = sha256(text.encode()).hexdigest()
            else:
                texts[at] = text

        open_parent = held[over] if depth else np.full(1, None)
        known = above[1][over] if depth else np.zeros(1, np.int64)
        on_last = rows[ends - 1] == last
        columns = [
            np.full(len(starts), shard, np.int32), np.full(len(starts), depth), lowest,
            pa.array(known, mask=np.array([key is not None for key in open_parent]) | (depth == 0)), ends - starts,
            *[np.add.reduceat(values, starts, dtype=np.int64) for values in sums],
            pa.array(finished, pa.string()), pa.array(keys, pa.binary()), pa.array(open_parent, pa.binary()),
            words[first[rows[starts]] + depth - 1].astype(np.int64) if depth else np.zeros(1, np.int64),
            pa.array(np.full(len(starts), sizes[last]), mask=~on_last), pa.array(texts, pa.string()),
        ]
        yield pa.record_batch(columns, NODE_FIELDS)
        above = rows[starts], lowest


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = [batch for batch in batches if batch.num_rows]
    if parts:
        table = pa.Table.from_batches(parts).combine_chunks()
        ids, words = table["ids"].combine_chunks(), table["words"].combine_chunks()
        sizes = pc.list_value_length(ids).to_numpy().astype(np.int64)
        yield from _shard_nodes(
            table["shard"][0].as_py(), table["conv_id"].to_numpy(), ids.flatten().to_numpy(), words.flatten().to_numpy(), np.cumsum(sizes) - sizes, sizes,
        )


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash over each node's sorted pieces of text, read as a stream."""
    node, digest = None, None
    for batch in batches:
        for key, text in zip(batch["node"].to_pylist(), batch["end_ids"].to_pylist()):
            if key == node:
                digest.update(b"," + text.encode())
                continue
            if digest:
                yield pa.record_batch([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])
            node, digest = key, sha256(text.encode())
    if digest:
        yield pa.record_batch([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def _put_together(parts: DataFrame) -> DataFrame:
    """One row for each node that shards share.

    A shard takes its first row for a departure at every depth.  The turns that this
    row has in common with the last row of the shard before it (``joint``) are no
    new nodes, so what they added is taken back and their words count as saved.
    """
    along = Window.partitionBy("node").orderBy("shard")
    again = parts.withColumn("before", F.lag("last_turns").over(along)).where("before is not null")
    shard = Window.partitionBy("shard")
    again = again.withColumn("joint", F.max("depth").over(shard))
    again = again.withColumn("goes_on", F.max(F.expr("int(depth = joint and before = joint)")).over(shard)).select(
        "node", "parent", "depth", F.lit(None).cast("long").alias("conv_id"), F.lit(0).alias("n_convs"),
        (-F.expr("int(depth < joint)")).alias("n_children"), (-F.col("goes_on")).alias("n_leaves"),
        F.sum("words").over(shard.orderBy(F.desc("depth"))).alias("saved_tokens"),
    )
    return parts.select(again.columns).union(again).groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(name).alias(name) for name in SUMS]
    )


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """A row for each node of the trie.

    ``conv_id`` is its smallest member and ``parent_conv_id`` its parent's (null for
    the root), ``depth`` its number of turns.  ``n_convs`` counts its members,
    ``n_children`` its children and ``n_leaves`` the childless nodes in its subtree.
    ``saved_tokens`` are the words of its subtree that need no second reading when
    shared turns are read once.  ``ends_sha256`` is the hash of the ids of the members
    that end here, in ascending order and joined by commas; one task reads those of a
    node as a stream, since such a hash has no parallel form.
    """
    spark = conversations.sparkSession
    rows = stored(_turn_ids(conversations), "turn-ids")
    turns = rows.agg(F.coalesce(F.sum(F.size("ids") + 1), F.lit(0))).first()[0]
    shards = max(2 * spark.sparkContext.defaultParallelism, turns // SHARD_TURNS + 1)
    ranges = rows.repartitionByRange(shards, "ids", "conv_id").withColumn("shard", F.spark_partition_id())
    nodes = stored(ranges.mapInArrow(_nodes, NODE), "trie-nodes")

    parts = nodes.where("node is not null")
    ends = parts.where("end_ids is not null").repartition("node").sortWithinPartitions("node", "shard").select("node", "end_ids")
    ends = ends.mapInArrow(_hash_ends, "node binary, ends_sha256 string")
    joined = stored(_put_together(parts).join(ends, "node", "left"), "shared-nodes")
    heads = joined.select(F.col("node").alias("parent"), F.col("conv_id").alias("head"))
    if heads.count() <= MOST_BROADCAST:
        heads = F.broadcast(heads)
    columns = ["depth", "conv_id", "parent_conv_id", *SUMS, "ends_sha256", "parent"]
    every = nodes.where("node is null").select(columns).union(joined.withColumn("parent_conv_id", F.lit(None).cast("long")).select(columns))
    return every.join(heads, "parent", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "head").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"),
    )
