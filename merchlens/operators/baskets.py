"""Market-basket analysis: monthly baskets, frequent itemsets and association rules.

A basket is the set of distinct items (merchants, or categories) one customer
used in one calendar month.  ``N`` counts every basket, one-item baskets too.
An itemset is frequent when it occurs in at least ``ceil(min_support * N)``
baskets, computed in double precision (so 7 baskets of 100 fail a support of
0.07).  A rule ``X => y`` has one consequent item, ``confidence =
freq(X + y) / freq(X)`` with an inclusive threshold, ``support = freq(X + y) / N``
and ``lift = confidence / (freq(y) / N)``.

Mining uses MLlib's parallel FP-growth.  Sweeping a grid of thresholds does
not refit per cell: one fit at the lowest support covers every cell, and the
cells are then filters on exact itemset counts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth, FPGrowthModel, PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from merchlens.functions.columns import jvm_double_text, month_key, render_array
from merchlens.session import checkpointed

#: The customer segments, in the order runs are reported.
SEGMENTS = ("Accelerate", "Decelerate", "Constant", "Dropped")
#: The population made of every segment, mined on its own baskets and N.
OVERALL = "Overall"
POPULATIONS = (*SEGMENTS, OVERALL)
#: Threshold grid of the rule sweep.
SUPPORT_GRID = (0.001, 0.0001, 0.00001, 0.000001)
CONFIDENCE_GRID = (0.5, 0.6, 0.7, 0.75, 0.8)


def monthly_baskets(rows: DataFrame, item_col: str = "merchant_id", keys: Sequence[str] = ()) -> DataFrame:
    """One basket per ``(keys, month_id, customer_id)``: sorted distinct non-null items."""
    kept = rows.where(F.col("customer_id").isNotNull() & F.col(item_col).isNotNull())
    return (
        kept.withColumn("month_id", month_key("txn_date"))
        .groupBy(*keys, "month_id", "customer_id")
        .agg(F.sort_array(F.collect_set(item_col)).alias("items"))
        .withColumn("n_items", F.size("items"))
    )


def population_baskets(rows: DataFrame, item_col: str = "merchant_id") -> DataFrame:
    """Baskets of every segment and of Overall, from one aggregation.

    Each row is counted towards its own segment and towards Overall, so a
    customer whose rows in one month carry two segments has a basket in each.
    """
    tagged = rows.withColumn(
        "population",
        F.explode(F.array(F.when(F.col("segment").isin(*SEGMENTS), F.col("segment")), F.lit(OVERALL))),
    ).where(F.col("population").isNotNull())
    return monthly_baskets(tagged, item_col, keys=["population"])


def basket_counts(spark: SparkSession, pop_baskets: DataFrame) -> DataFrame:
    """``N`` per population, with a 0 row for a population without baskets."""
    counts = pop_baskets.groupBy("population").agg(F.count(F.lit(1)).alias("n_baskets"))
    names = spark.createDataFrame([(p, i) for i, p in enumerate(POPULATIONS)], "population string, _order int")
    return (
        names.join(counts, "population", "left")
        .select("population", F.coalesce("n_baskets", F.lit(0)).cast("long").alias("n_baskets"), "_order")
        .orderBy("_order")
        .drop("_order")
    )


def fit(baskets: DataFrame, min_support: float, min_confidence: float = 0.0,
        num_partitions: int | None = None) -> FPGrowthModel:
    """Fit FP-growth on the ``items`` column (items must be distinct per basket).

    Mining is spread over ``num_partitions``, by default as many as shuffles have.
    """
    parts = num_partitions or int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fp = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence, numPartitions=parts)
    return fp.fit(baskets.select("items"))


def frequent_itemsets(model: FPGrowthModel) -> DataFrame:
    """``(items ascending, freq)`` of a fitted model."""
    return model.freqItemsets.select(F.sort_array("items").alias("items"), F.col("freq").cast("long").alias("freq"))


def association_rules(model: FPGrowthModel) -> DataFrame:
    """Single-consequent rules with sorted antecedent, confidence, support and lift."""
    return model.associationRules.select(
        F.sort_array("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        "confidence",
        "support",
        "lift",
    )


def rules_from_itemsets(itemsets: DataFrame, min_confidence: float, keys: Sequence[str] = ()) -> DataFrame:
    """Rules derived from stored ``(keys, items, freq)`` itemsets, without re-mining.

    Every itemset ``S`` of two or more items yields one candidate per item
    ``y``: ``X = S - {y}``.  ``X`` is itself frequent (every subset of a
    frequent set is), so one equi-join on the sorted antecedent array finds
    ``freq(X)``.  Output: ``keys, antecedent, consequent, freq_xy, freq_x,
    confidence``.
    """
    cands = (
        itemsets.where(F.size("items") >= 2)
        .select(*keys, F.col("freq").alias("freq_xy"), "items", F.explode("items").alias("consequent"))
        .withColumn("antecedent", F.array_remove("items", F.col("consequent")))
        .drop("items")
    )
    ante = itemsets.select(*keys, F.col("items").alias("antecedent"), F.col("freq").alias("freq_x"))
    confidence = F.col("freq_xy").cast("double") / F.col("freq_x").cast("double")
    return (
        cands.join(ante, [*keys, "antecedent"])
        .withColumn("confidence", confidence)
        .where(F.col("confidence") >= F.lit(min_confidence))
        .select(*keys, "antecedent", "consequent", "freq_xy", "freq_x", "confidence")
    )


def apply_rules(pairs: DataFrame, rules: DataFrame) -> DataFrame:
    """Merchants that ``rules`` suggest to customers who use the whole antecedent but not the consequent.

    ``pairs`` are distinct customer-merchant pairs.  An antecedent is indexed
    by its merchant with the fewest customers, so a customer is only checked
    against the rules of merchants they use, and a popular merchant brings up
    just the rules that have no rarer one.  Rules with the same antecedent are
    checked once.  Output: ``customer_id, merchant_id``, the highest
    ``confidence`` and ``lift`` of the rules that agree, and their number.
    """
    antecedents = rules.groupBy("antecedent").agg(
        F.collect_list(F.struct("consequent", "confidence", "lift")).alias("suggestions")
    )
    reach = pairs.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("reach"))
    rarest = (
        antecedents.select("antecedent", F.explode("antecedent").alias("merchant_id"))
        .join(reach, "merchant_id")
        .groupBy("antecedent")
        .agg(F.min_by("merchant_id", F.struct("reach", "merchant_id")).alias("merchant_id"))
    )
    used = pairs.groupBy("customer_id").agg(F.collect_list("merchant_id").alias("used"))
    matches = (
        pairs.join(rarest.join(antecedents, "antecedent"), "merchant_id")
        .drop("merchant_id")
        .join(used, "customer_id")
        .where(F.size(F.array_except("antecedent", "used")) == 0)
    )
    return (
        matches.select("customer_id", "used", F.explode("suggestions").alias("rule"))
        .where(~F.array_contains("used", F.col("rule.consequent")))
        .groupBy("customer_id", F.col("rule.consequent").alias("merchant_id"))
        .agg(
            F.max("rule.confidence").alias("confidence"),
            F.max("rule.lift").alias("lift"),
            F.count(F.lit(1)).alias("n_rules"),
        )
    )


def count_itemsets(baskets: DataFrame, itemsets: DataFrame) -> DataFrame:
    """``items`` and ``freq``: how many baskets hold each of the given (distinct) ``itemsets``, if any does.

    An itemset is indexed by its item that the fewest baskets hold, so a basket
    is only checked against the itemsets of its own items, and a popular item
    brings up just those that have no rarer one.
    """
    held = baskets.select("items", F.explode("items").alias("item"))
    reach = held.groupBy("item").agg(F.count(F.lit(1)).alias("reach"))
    rarest = (
        itemsets.select(F.col("items").alias("itemset"), F.explode("items").alias("item"))
        .join(reach, "item", "left")  # an item that no basket holds is the rarest
        .groupBy("itemset")
        .agg(F.min_by("item", F.struct(F.coalesce("reach", F.lit(0)), "item")).alias("item"))
    )
    return (
        held.join(rarest, "item")
        .where(F.size(F.array_except("itemset", "items")) == 0)
        .groupBy(F.col("itemset").alias("items"))
        .agg(F.count(F.lit(1)).alias("freq"))
    )


def rule_holdout(rules: DataFrame, itemsets: DataFrame, baskets: DataFrame) -> DataFrame:
    """``rules`` with their counts, confidence and lift in other ``baskets`` than they were mined from.

    ``itemsets`` are those the rules come from, so they include every
    antecedent, consequent and whole rule.  A rule whose antecedent is in no
    basket has no confidence there, and one whose consequent is in none no lift.
    """
    counts = checkpointed(count_itemsets(baskets, itemsets))
    total = baskets.count()

    def found(items, name):
        return counts.select(F.col("items").alias(items), F.col("freq").alias(name))

    counted = (
        rules.withColumn("_both", F.array_sort(F.array_append("antecedent", F.col("consequent"))))
        .withColumn("_one", F.array("consequent"))
        .join(found("antecedent", "_antecedents"), "antecedent", "left")
        .join(found("_both", "_boths"), "_both", "left")
        .join(found("_one", "_consequents"), "_one", "left")
        .withColumn("test_antecedent", F.coalesce("_antecedents", F.lit(0)))
        .withColumn("test_both", F.coalesce("_boths", F.lit(0)))
        .withColumn("test_confidence", F.col("test_both") / F.nullif("test_antecedent", F.lit(0)))
    )
    return counted.select(
        "antecedent", "consequent", "confidence", "lift", "test_antecedent", "test_both", "test_confidence",
        (F.col("test_confidence") / (F.col("_consequents") / F.lit(float(total or 1)))).alias("test_lift"),
    )


def customer_sequences(baskets: DataFrame) -> DataFrame:
    """Each customer's monthly baskets as one ``sequence`` of item sets in time order."""
    months = F.sort_array(F.collect_list(F.struct("month_id", "items")))
    return baskets.groupBy("customer_id").agg(months.getField("items").alias("sequence"))


def frequent_sequences(sequences: DataFrame, min_support: float) -> DataFrame:
    """``(pattern, freq)`` of every pattern that at least ``ceil(min_support * N)`` sequences follow.

    A pattern is a list of item sets that different baskets of a sequence
    contain in this order, with any number of other baskets between them.
    Patterns of every length are mined, by MLlib's PrefixSpan.
    """
    span = PrefixSpan(minSupport=min_support, maxPatternLength=2**31 - 1, sequenceCol="sequence")
    found = span.findFrequentSequentialPatterns(sequences.select("sequence"))
    return found.select(F.transform("sequence", lambda items: F.sort_array(items)).alias("pattern"), F.col("freq").cast("long").alias("freq"))


def rule_lines(rules: DataFrame) -> DataFrame:
    """``[a,b] => [c], confidence`` text; the confidence in JVM double form."""
    cons = F.col("consequent")
    cons_arr = cons if isinstance(rules.schema["consequent"].dataType, T.ArrayType) else F.array(cons)
    line = F.concat(
        render_array(F.sort_array("antecedent")),
        F.lit(" => "),
        render_array(cons_arr),
        F.lit(", "),
        jvm_double_text("confidence"),
    )
    return rules.withColumn("line", line)


def min_count(min_support: float, n: int) -> int:
    """Smallest basket count of a frequent itemset: ``ceil(min_support * N)`` in doubles."""
    return int(math.ceil(float(min_support) * float(n)))


def sweep_itemsets(
    pop_baskets: DataFrame, counts: dict[str, int], supports: Sequence[float], num_partitions: int | None = None
) -> DataFrame:
    """Frequent itemsets of every population, each mined at its own lowest support.

    Returns ``(population, items, freq)``; finer cells are filters on ``freq``.
    """
    schema = "population string, items array<bigint>, freq bigint"
    found = pop_baskets.sparkSession.createDataFrame([], schema)
    for population, n in counts.items():
        if n > 0:
            needed = min(min_count(s, n) for s in supports)
            # ceil(((needed - 0.5) / n) * n) == needed for needed >= 1.
            own = pop_baskets.where(F.col("population") == population)
            model = fit(own, max(needed - 0.5, 0.0) / n, num_partitions=num_partitions)
            found = found.union(frequent_itemsets(model).select(F.lit(population), "items", "freq"))
    return found


def _grid_cells(supports: Sequence[float], confidences: Sequence[float]) -> list[tuple[float, float]]:
    return [(float(s), float(c)) for c in confidences for s in supports]


def sweep_rules(
    itemsets: DataFrame,
    counts: dict[str, int],
    supports: Sequence[float],
    confidences: Sequence[float],
    render: bool = False,
) -> DataFrame:
    """Rules of every population and grid cell from the combined itemsets.

    A rule belongs to cell ``(s, c)`` when ``freq(X + y) >= ceil(s * N)`` and
    ``confidence >= c``.  The grid is a literal array exploded per rule (a
    few cells), not a join.  With ``render``, the rule's text
    (``antecedent_text``, ``consequent_text`` and the ``line``) is built once
    per rule, before the rule is repeated for its cells.
    """
    n_map = F.create_map(*[x for p, n in counts.items() for x in (F.lit(p), F.lit(int(n)))])
    rules = rules_from_itemsets(itemsets, min(confidences), keys=["population"])
    singles = itemsets.where(F.size("items") == 1).select(
        "population", F.col("items")[0].alias("consequent"), F.col("freq").alias("freq_y")
    )
    cells = F.array(*[F.struct(F.lit(s).alias("min_support"), F.lit(c).alias("min_confidence"))
                      for s, c in _grid_cells(supports, confidences)])
    n = n_map[F.col("population")].cast("double")
    base = rules.join(singles, ["population", "consequent"])
    text: list[str] = []
    if render:
        base = rule_lines(base).select(
            "*",
            render_array("antecedent").alias("antecedent_text"),
            render_array(F.array("consequent")).alias("consequent_text"),
        )
        text = ["antecedent_text", "consequent_text", "line"]
    with_cells = (
        base.withColumn("cell", F.explode(cells))
        .select("*", "cell.min_support", "cell.min_confidence")
        .where(
            (F.col("freq_xy") >= F.ceil(F.col("min_support") * n))
            & (F.col("confidence") >= F.col("min_confidence"))
        )
    )
    return with_cells.select(
        "population",
        "min_support",
        "min_confidence",
        "antecedent",
        "consequent",
        "confidence",
        (F.col("freq_xy").cast("double") / n).alias("support"),
        (F.col("confidence") / (F.col("freq_y").cast("double") / n)).alias("lift"),
        *text,
    )


def sweep_summary(
    spark: SparkSession,
    itemsets: DataFrame,
    rules: DataFrame,
    counts: dict[str, int],
    supports: Sequence[float],
    confidences: Sequence[float],
) -> DataFrame:
    """Baskets, frequent itemsets and rules per population and cell: every cell, zeros kept."""
    grid = spark.createDataFrame(
        [(p, s, c, int(counts.get(p, 0))) for p in POPULATIONS for s, c in _grid_cells(supports, confidences)],
        "population string, min_support double, min_confidence double, n_baskets bigint",
    )
    n_map = F.create_map(*[x for p, n in counts.items() for x in (F.lit(p), F.lit(int(n)))])
    supp = F.array(*[F.lit(float(s)) for s in supports])
    n_sets = (
        itemsets.withColumn("min_support", F.explode(supp))
        .where(F.col("freq") >= F.ceil(F.col("min_support") * n_map[F.col("population")].cast("double")))
        .groupBy("population", "min_support")
        .agg(F.count(F.lit(1)).alias("n_itemsets"))
    )
    n_rules = rules.groupBy("population", "min_support", "min_confidence").agg(F.count(F.lit(1)).alias("n_rules"))
    return (
        grid.join(n_sets, ["population", "min_support"], "left")
        .join(n_rules, ["population", "min_support", "min_confidence"], "left")
        .select(
            "population",
            "min_support",
            "min_confidence",
            "n_baskets",
            F.coalesce("n_itemsets", F.lit(0)).cast("long").alias("n_itemsets"),
            F.coalesce("n_rules", F.lit(0)).cast("long").alias("n_rules"),
        )
    )


def named_rules(rules: DataFrame, merchants: DataFrame) -> DataFrame:
    """Rules with merchant names in place of ids (the id's text when no name is known).

    Antecedent ids are exploded with their position, looked up with an
    equi-join against the merchant table, and collected back in id order.
    """
    names = merchants.select(F.col("merchant_id").alias("_id"), F.col("merchant_name").alias("_name"))
    exploded = rules.select("antecedent", "consequent", "confidence", F.posexplode("antecedent").alias("_pos", "_id"))
    looked = exploded.join(names, "_id", "left").withColumn(
        "_name", F.coalesce(F.col("_name"), F.col("_id").cast("string"))
    )
    ante = looked.groupBy("antecedent", "consequent", "confidence").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("_pos", "_name"))), lambda x: x["_name"]).alias("antecedent_names")
    )
    cons = ante.join(names.withColumnRenamed("_id", "consequent"), "consequent", "left")
    return cons.select(
        "antecedent",
        "consequent",
        "antecedent_names",
        F.coalesce(F.col("_name"), F.col("consequent").cast("string")).alias("consequent_name"),
        "confidence",
    )


_LINE_RE = r"^\[(.*)\] => \[(.*)\], (.*)$"


def rename_rule_lines(lines: DataFrame, merchants: DataFrame) -> DataFrame:
    """Rewrite ``[a,b] => [c], conf`` lines with merchant names in place of ids.

    ``lines`` has a ``value`` column plus any run columns, which are carried.
    Names are joined by ',' in the line's item order; an unknown id or a null
    name keeps the id; the confidence text is unchanged.  Every input line
    keeps its own row, equal lines included.
    """
    carried = [c for c in lines.columns if c != "value"]
    keyed = lines.withColumn("_line", F.monotonically_increasing_id())
    parts = keyed.select(
        "_line",
        *carried,
        F.regexp_extract("value", _LINE_RE, 1).alias("_ante"),
        F.regexp_extract("value", _LINE_RE, 2).alias("_cons"),
        F.regexp_extract("value", _LINE_RE, 3).alias("_conf"),
    )
    items = parts.select(
        "_line",
        F.explode(
            F.array_union(
                F.transform(F.split("_ante", ","), lambda x, i: F.struct(F.lit(0).alias("side"), i.alias("pos"), x.alias("id"))),
                F.transform(F.split("_cons", ","), lambda x, i: F.struct(F.lit(1).alias("side"), i.alias("pos"), x.alias("id"))),
            )
        ).alias("e"),
    ).select("_line", "e.side", "e.pos", "e.id")
    names = merchants.select(F.col("merchant_id").cast("string").alias("id"), F.col("merchant_name").alias("_name"))
    named = items.join(names, "id", "left").withColumn("_name", F.coalesce("_name", "id"))
    regrouped = named.groupBy("_line").agg(
        F.sort_array(F.collect_list(F.struct("side", "pos", "_name"))).alias("_e")
    )
    def side(s: int):
        return F.array_join(F.transform(F.filter("_e", lambda x: x["side"] == s), lambda x: x["_name"]), ",")

    rebuilt = regrouped.select(
        "_line",
        F.concat(F.lit("["), side(0), F.lit("] => ["), side(1), F.lit("], ")).alias("_head"),
    )
    return parts.join(rebuilt, "_line").select(*carried, F.concat("_head", "_conf").alias("line"))
