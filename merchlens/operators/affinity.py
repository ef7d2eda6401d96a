"""Merchant affinity: how strongly two merchants share customers.

For merchants ``a`` and ``b`` let ``n(a)`` be the distinct customers of ``a``
and ``n(a, b)`` the customers of both.  The affinity of a pair is::

    n(a, b) / (n(a) + n(b))    for a != b   (half the Dice coefficient, <= 0.5)
    n(a) / n(a) = 1.0          on the diagonal

Both orders of a pair are emitted; pairs with no shared customer have no row.
Transaction counts play no part.

Plan shape (for ``pairs`` partitioned by customer, see
:func:`merchlens.operators.activity.distinct_pairs`):

1. collect each customer's merchants into one list -- no shuffle, the pairs
   already share the customer partitioning, and a list holds at most one
   entry per merchant;
2. explode the list twice into the customer's ordered merchant pairs and
   count per ``(a, b)``; the generated rows stream straight into a map-side
   partial count, so the ``sum(m_u^2)`` pair rows are never shuffled or
   sorted, only one partial count per pair and task;
3. attach ``n(a)`` and ``n(b)`` with two equi-joins against the per-merchant
   reach, one row per merchant, which adaptive execution broadcasts once its
   measured size is known to be small.

A customer with very many merchants is handled in one task, but after
de-duplication a customer has at most one entry per merchant, so its pairs
are bounded by the square of the merchant count and are consumed by the
partial count as they are produced.  No join is needed for the pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchlens.operators.activity import merchant_reach


def merchant_lists(pairs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``(keys, customer_id, merchants)``: each customer's distinct merchants as a list."""
    return pairs.groupBy(*keys, "customer_id").agg(F.collect_list("merchant_id").alias("merchants"))


def co_shopping_pairs(pairs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Every customer's ordered merchant pairs, diagonal included (``m * m`` rows)."""
    lists = merchant_lists(pairs, keys)
    firsts = lists.select(*keys, "customer_id", "merchants", F.explode("merchants").alias("merchant_a"))
    return firsts.select(*keys, "customer_id", "merchant_a", F.explode("merchants").alias("merchant_b"))


def pair_reach(pairs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Distinct shared customers per ordered merchant pair, diagonal included."""
    return (
        co_shopping_pairs(pairs, keys)
        .groupBy(*keys, "merchant_a", "merchant_b")
        .agg(F.count(F.lit(1)).alias("shared_customers"))
    )


def attach_reach(
    pair_counts: DataFrame, reach: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``reach_sum`` and ``affinity`` to ``(keys, a, b, shared_customers)``.

    Equi-joins on each end replace an ``a = m OR b = m`` join condition, which
    Spark could only plan as a nested loop.  The diagonal takes ``n(a)`` once.
    """
    reach_a = reach.select(*keys, F.col("merchant_id").alias("merchant_a"), F.col("reach").alias("reach_a"))
    reach_b = reach.select(*keys, F.col("merchant_id").alias("merchant_b"), F.col("reach").alias("reach_b"))
    joined = pair_counts.join(reach_a, [*keys, "merchant_a"]).join(reach_b, [*keys, "merchant_b"])
    reach_sum = F.when(
        F.col("merchant_a") == F.col("merchant_b"), F.col("reach_a")
    ).otherwise(F.col("reach_a") + F.col("reach_b"))
    return joined.select(
        *keys,
        "merchant_a",
        "merchant_b",
        F.col("shared_customers").cast("long").alias("shared_customers"),
        reach_sum.cast("long").alias("reach_sum"),
        (F.col("shared_customers").cast("double") / reach_sum.cast("double")).alias("affinity"),
    )


def merchant_affinity(pairs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Affinity for every co-used merchant pair of de-duplicated ``pairs``.

    ``keys`` computes independent affinities per key value (for example one
    per snapshot) in the same plan.
    """
    return attach_reach(pair_reach(pairs, keys), merchant_reach(pairs, keys), keys)
