"""Communities of merchants that share customers, by modularity.

With ``W`` the weight of all links, a community's share of the links inside it
is compared with what its merchants' weights alone would give; the sum of the
differences is the split's modularity.  Merchants move one by one to the
community where that sum grows most, then whole communities do, until no move
helps.

The links stay in Spark, which sums them for a block of merchants: singly within the
block, by community outside it.  A block's merchants can therefore be moved one
after another with exact gains.  Only numbers per merchant and one block's sums,
both bounded by the number of merchants, reach the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchlens.session import checkpointed

#: Merchants moved between two passes over the links.
BLOCK_MERCHANTS = 512
#: Least gain in modularity for which a merchant moves.
LEAST_GAIN = 1e-10


def _table(links: DataFrame, **columns: np.ndarray) -> DataFrame:
    return links.sparkSession.createDataFrame(pa.table(columns))


def _place(links: DataFrame, nodes: np.ndarray, member: np.ndarray, block: slice) -> tuple[np.ndarray, np.ndarray]:
    """Weights of a block's links: to each node of the block, and to each community outside it."""
    held = nodes[block]
    outside = np.ones(len(nodes), dtype=bool)
    outside[block] = False
    # Nodes of the block have places from 0 on, communities follow them.
    place = np.where(outside, len(held) + member, np.arange(len(nodes)) - (block.start or 0))
    sums = (
        links.where(F.col("source").between(int(held[0]), int(held[-1])) & (F.col("source") != F.col("target")))
        .join(F.broadcast(_table(links, target=nodes, place=place)), "target")
        .groupBy("source", "place").agg(F.sum("weight").alias("weight")).toArrow()
    )
    weights = np.zeros((len(held), len(held) + len(nodes)))
    weights[np.searchsorted(held, sums["source"].to_numpy()), sums["place"].to_numpy()] = sums["weight"].to_numpy()
    return weights[:, : len(held)], weights[:, len(held) :]


def settle(links: DataFrame, nodes: np.ndarray, member: np.ndarray) -> np.ndarray:
    """``member`` after moving single nodes until no move raises the modularity.

    ``links`` has every link in both directions (``source, target, weight``);
    ``nodes`` are sorted, and ``member`` is the community of each, a number
    below their count.
    """
    sums = links.groupBy("source").agg(F.sum("weight").alias("weight")).toArrow()
    degree = np.zeros(len(nodes))
    degree[np.searchsorted(nodes, sums["source"].to_numpy())] = sums["weight"].to_numpy()
    total = degree.sum() / 2
    member, settled, start = member.copy(), 0, 0
    while total and settled < len(nodes):
        block = slice(start, min(start + BLOCK_MERCHANTS, len(nodes)))
        inside, outside = _place(links, nodes, member, block)
        own, moved, again = member[block], False, True  # a view: moves are seen in member
        held = np.bincount(member, degree, len(nodes))
        while again:
            again = False
            for i in np.flatnonzero(degree[block]):
                now, weight = own[i], degree[block][i]
                near = outside[i] + np.bincount(own, inside[i], len(nodes))
                gain = (near - near[now]) / total - weight * (held - held[now] + weight) / (2 * total**2)
                gain[now] = 0
                best = int(gain.argmax())
                if gain[best] > LEAST_GAIN:
                    held[now] -= weight
                    held[best] += weight
                    own[i] = best
                    again = moved = True
        settled = block.stop - block.start if moved else settled + block.stop - block.start
        start = block.stop % len(nodes)
    return member


def _modularity(between: DataFrame) -> float:
    """Modularity of a split, given the weights between and inside its communities."""
    sums = between.groupBy("source").agg(
        F.sum("weight").alias("all"), F.coalesce(F.sum(F.when(F.col("source") == F.col("target"), F.col("weight"))), F.lit(0.0)).alias("inside")
    ).toArrow()
    every, inside = sums["all"].to_numpy(), sums["inside"].to_numpy()
    return float((inside / every.sum() - (every / every.sum()) ** 2).sum()) if len(every) else 0.0


def communities(links: DataFrame, nodes: np.ndarray, member: np.ndarray) -> tuple[float, np.ndarray]:
    """Modularity and communities of a split that no move of a node or of a whole community improves.

    It starts from ``member`` and only gets better.
    """
    while True:
        member = np.unique(settle(links, nodes, member), return_inverse=True)[1]
        labels = np.arange(member.max(initial=-1) + 1)
        ends = [F.broadcast(_table(links, **{end: nodes, f"{end}_of": member})) for end in ("source", "target")]
        between = checkpointed(
            links.join(ends[0], "source").join(ends[1], "target")
            .groupBy(F.col("source_of").alias("source"), F.col("target_of").alias("target")).agg(F.sum("weight").alias("weight"))
        )
        joined = settle(between, labels, labels)
        if (joined == labels).all():
            return _modularity(between), member
        member = joined[member]


def merchant_communities(affinity: DataFrame, merchants: DataFrame) -> DataFrame:
    """``merchant_id, community, n_merchants`` for the merchants of an affinity table.

    The search starts once from the merchants' listed groups (those without one
    stand alone) and once from single merchants; the better split is returned,
    so it is never worse than the groups.  A merchant without links stays alone.
    """
    affinity = checkpointed(affinity.select("merchant_a", "merchant_b", "affinity"))
    links = affinity.where("merchant_a != merchant_b").toDF("source", "target", "weight")
    nodes = np.sort(affinity.select("merchant_a").distinct().toArrow()["merchant_a"].to_numpy())
    linked = set(links.select("source").distinct().toArrow()["source"].to_pylist())
    listed = merchants.where(F.col("merchant_group").isNotNull()).select("merchant_id", "merchant_group").toArrow()
    group = {m: g for m, g in zip(listed["merchant_id"].to_pylist(), listed["merchant_group"].to_pylist()) if m in linked}
    first = {}
    grouped = [first.setdefault(group[m], i) if m in group else i for i, m in enumerate(nodes.tolist())]
    starts = (np.array(grouped, dtype=np.int64), np.arange(len(nodes)))
    _, best = max((communities(links, nodes, start) for start in starts), key=lambda split: split[0])
    _, lowest, of, size = np.unique(best, return_index=True, return_inverse=True, return_counts=True)
    return _table(affinity, merchant_id=nodes, community=nodes[lowest][of], n_merchants=size[of])
