"""Basket and rule jobs over the transaction feed.

Feed lines keep a customer and a merchant key that matches ``merchant_map``
exactly; the item is the mapped merchant id (or, for category rules, the
category code).  Rule runs are written as ``[a,b] => [c], confidence`` lines
under ``[<population>/]Sup=<s>_Conf=<c>/FPGrowth``, the thresholds in JVM
number form (``1.0E-4``).
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchlens.functions.text import jvm_double_str
from merchlens.operators import activity as act
from merchlens.operators import baskets as bk
from merchlens.session import checkpointed, new_work_dir
from merchlens.sources import sinks, tables

log = logging.getLogger(__name__)


def mapped_feed(spark: SparkSession, root: str) -> DataFrame:
    """Feed lines with a customer and an exactly mapped merchant id."""
    return act.map_merchant_keys(tables.card_txns(spark, root), tables.merchant_map(spark, root))


def cross_border_feed(spark: SparkSession, root: str) -> DataFrame:
    return mapped_feed(spark, root).where(F.col("cross_border") == 1)


def run_folder(min_support: float, min_confidence: float) -> str:
    """``Sup=<s>_Conf=<c>`` with both numbers as the JVM prints doubles."""
    return f"Sup={jvm_double_str(min_support)}_Conf={jvm_double_str(min_confidence)}"


def monthly_baskets(spark: SparkSession, root: str) -> DataFrame:
    """One basket of distinct merchants per customer and month, all segments and borders."""
    return bk.monthly_baskets(mapped_feed(spark, root))


def _population_counts(spark: SparkSession, pop_baskets: DataFrame) -> dict[str, int]:
    return {r["population"]: int(r["n_baskets"]) for r in bk.basket_counts(spark, pop_baskets).collect()}


def basket_counts_by_population(spark: SparkSession, root: str) -> DataFrame:
    """Cross-border basket count ``N`` for each segment and Overall (five rows)."""
    return bk.basket_counts(spark, bk.population_baskets(cross_border_feed(spark, root)))


def overall_baskets(spark: SparkSession, root: str) -> DataFrame:
    return bk.monthly_baskets(cross_border_feed(spark, root))


def frequent_itemsets(spark: SparkSession, root: str, min_support: float = 1e-4) -> DataFrame:
    """Frequent merchant itemsets of the Overall cross-border baskets."""
    model = bk.fit(overall_baskets(spark, root), min_support)
    return bk.frequent_itemsets(model)


def association_rules(spark: SparkSession, root: str, min_support: float = 1e-4,
                      min_confidence: float = 0.5) -> DataFrame:
    """Single-consequent rules of the Overall cross-border baskets."""
    model = bk.fit(overall_baskets(spark, root), min_support, min_confidence)
    return bk.association_rules(model)


def derive_rules(itemsets: DataFrame, min_confidence: float = 0.5) -> DataFrame:
    """Rules from a stored ``(items, freq)`` itemset table, without re-mining."""
    return bk.rules_from_itemsets(itemsets, min_confidence).select("antecedent", "consequent", "confidence")


def format_rule_lines(spark: SparkSession, root: str, min_support: float = 1e-4,
                      min_confidence: float = 0.5) -> DataFrame:
    """The Overall rules rendered as ``[a,b] => [c], confidence`` lines."""
    return bk.rule_lines(association_rules(spark, root, min_support, min_confidence)).select("line")


def named_rules(spark: SparkSession, root: str, min_support: float = 1e-4,
                min_confidence: float = 0.5) -> DataFrame:
    """The Overall rules with merchant names in place of ids."""
    rules = association_rules(spark, root, min_support, min_confidence)
    return bk.named_rules(rules, tables.merchants(spark, root))


def rule_recommendations(spark: SparkSession, root: str, min_support: float = 1e-4,
                         min_confidence: float = 0.5) -> DataFrame:
    """Unused merchants that the Overall rules suggest to each customer.

    The rules come from cross-border baskets; a customer's merchants are those
    of the whole feed.  Customers without a suggestion have no row.
    """
    rules = checkpointed(association_rules(spark, root, min_support, min_confidence))
    return bk.apply_rules(act.distinct_pairs(mapped_feed(spark, root)), rules)


def rule_holdout(spark: SparkSession, root: str, last_month: int = 202312, min_support: float = 1e-4) -> DataFrame:
    """How the rules mined from the baskets up to ``last_month`` hold in the baskets after it.

    Rules of any confidence are kept, to show which thresholds are worth using.
    """
    baskets = checkpointed(overall_baskets(spark, root))
    model = bk.fit(baskets.where(F.col("month_id") <= last_month), min_support)
    return bk.rule_holdout(bk.association_rules(model), bk.frequent_itemsets(model), baskets.where(F.col("month_id") > last_month))


def category_sequences(spark: SparkSession, root: str, min_support: float = 0.1) -> DataFrame:
    """Category sequences that many customers follow from month to month."""
    baskets = bk.monthly_baskets(tables.card_txns(spark, root), "category")
    sequences = bk.customer_sequences(baskets).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return checkpointed(bk.frequent_sequences(sequences, min_support))
    finally:
        sequences.unpersist()


_LINE_RE = r"^\[(.*)\] => \[(.*)\], (.*)$"


def read_rule_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Saved rule lines as ``(antecedent, consequent, confidence)`` text columns."""
    lines = spark.read.text(folder)
    return lines.select(
        F.concat(F.lit("["), F.regexp_extract("value", _LINE_RE, 1), F.lit("]")).alias("antecedent"),
        F.concat(F.lit("["), F.regexp_extract("value", _LINE_RE, 2), F.lit("]")).alias("consequent"),
        F.regexp_extract("value", _LINE_RE, 3).cast("double").alias("confidence"),
    )


def mine_rule_run(
    spark: SparkSession,
    rows: DataFrame,
    out_root: str,
    min_support: float,
    min_confidence: float,
    item_col: str = "merchant_id",
) -> str:
    """Mine one population's rules and publish them as that run's rule lines.

    Returns the run's ``FPGrowth`` folder.  Mining finishes (the lines are
    written to a staging folder) before the run's folder is replaced, and no
    other run is touched.
    """
    baskets = bk.monthly_baskets(rows, item_col).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = baskets.count()
        log.info("rule run %s: %d baskets", run_folder(min_support, min_confidence), n)
        target = f"{out_root.rstrip('/')}/{run_folder(min_support, min_confidence)}/FPGrowth"
        staged = sinks.new_staging_dir(out_root)
        if n == 0:
            spark.createDataFrame([], "value string").write.text(staged)
        else:
            model = bk.fit(baskets, min_support, min_confidence)
            lines = bk.rule_lines(bk.association_rules(model))
            sinks.write_lines(lines, "line", staged)
        sinks.publish(spark, staged, target)
        return target
    finally:
        baskets.unpersist()


def rule_mining_run(
    spark: SparkSession,
    root: str,
    segment: str = "Accelerate",
    min_support: float = 1e-4,
    min_confidence: float = 0.75,
    out_root: str | None = None,
) -> DataFrame:
    """Mine one segment's cross-border rules and save them as the run's rule lines.

    Returns the saved lines, read back and split into their three fields.
    """
    out_root = out_root or new_work_dir(spark, f"rules_{segment}")
    rows = cross_border_feed(spark, root).where(F.col("segment") == F.lit(segment))
    folder = mine_rule_run(spark, rows, out_root, min_support, min_confidence)
    return read_rule_lines(spark, folder)


def category_rule_mining(
    spark: SparkSession,
    root: str,
    segment: str = "Accelerate",
    min_support: float = 0.5,
    min_confidence: float = 0.000001,
    out_root: str | None = None,
) -> DataFrame:
    """Rules between merchant categories for one segment, every border.

    The thresholds default to the category job's settings: support 0.5 and
    confidence 1e-6.  At that support few category sets are frequent, so an
    empty result is normal.
    """
    out_root = out_root or new_work_dir(spark, f"category_rules_{segment}")
    rows = tables.card_txns(spark, root).where(
        (F.col("segment") == F.lit(segment)) & F.col("customer_id").isNotNull() & F.col("category").isNotNull()
    )
    folder = mine_rule_run(spark, rows, out_root, min_support, min_confidence, item_col="category")
    return read_rule_lines(spark, folder)


class RuleSweep:
    """Rules of every population over a threshold grid, from one FP-growth fit."""

    def __init__(self, spark: SparkSession, root: str,
                 supports: Sequence[float] = bk.SUPPORT_GRID,
                 confidences: Sequence[float] = bk.CONFIDENCE_GRID):
        self.spark = spark
        self.supports = tuple(supports)
        self.confidences = tuple(confidences)
        baskets = bk.population_baskets(cross_border_feed(spark, root))
        self.baskets = baskets.persist(StorageLevel.MEMORY_AND_DISK)
        self.counts = _population_counts(spark, self.baskets)
        itemsets = bk.sweep_itemsets(self.baskets, self.counts, self.supports)
        self.itemsets = itemsets.persist(StorageLevel.MEMORY_AND_DISK)
        self.rules = bk.sweep_rules(self.itemsets, self.counts, self.supports, self.confidences)

    def summary(self) -> DataFrame:
        return bk.sweep_summary(self.spark, self.itemsets, self.rules, self.counts,
                                self.supports, self.confidences)

    def rendered(self) -> DataFrame:
        """The sweep rules with text antecedent and consequent, and each rule's line."""
        rules = bk.sweep_rules(self.itemsets, self.counts, self.supports, self.confidences, render=True)
        return rules.select(
            "population", "min_support", "min_confidence",
            F.col("antecedent_text").alias("antecedent"),
            F.col("consequent_text").alias("consequent"),
            "confidence", "support", "lift", "line",
        )

    def write(self, out_root: str) -> dict[tuple[str, float, float], str]:
        """Publish every population and cell as rule lines; returns the cell folders."""
        return self.write_lines(self.rendered(), out_root)

    def write_lines(self, rendered: DataFrame, out_root: str) -> dict[tuple[str, float, float], str]:
        """Publish ``rendered`` sweep rows (with ``line``) as one folder per population and cell."""
        cells = [(p, s, c) for p in bk.POPULATIONS for c in self.confidences for s in self.supports]
        run_id = {cell: i for i, cell in enumerate(cells)}
        ids = F.create_map(*[x for cell, i in run_id.items() for x in (F.lit(_cell_key(*cell)), F.lit(i))])
        lines = rendered.select(F.col("line").alias("value"), ids[_cell_key_col()].alias("run"))
        targets = {i: f"{out_root.rstrip('/')}/{p}/{run_folder(s, c)}/FPGrowth" for (p, s, c), i in run_id.items()}
        sinks.write_runs(self.spark, lines, "run", targets, sinks.new_staging_dir(out_root))
        return {cell: targets[i] for cell, i in run_id.items()}

    def release(self) -> None:
        self.itemsets.unpersist()
        self.baskets.unpersist()


def _cell_key(population: str, min_support: float, min_confidence: float) -> str:
    return f"{population}|{jvm_double_str(min_support)}|{jvm_double_str(min_confidence)}"


def _cell_key_col():
    return F.concat_ws(
        "|", "population", F.col("min_support").cast("string"), F.col("min_confidence").cast("string")
    )


def segment_rule_sweep(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Rules per population and threshold cell; every cell is also written as rule lines.

    The sweep's rows are checkpointed once, so the written lines and the
    returned table come from the same computation.
    """
    sweep = RuleSweep(spark, root)
    try:
        rows = checkpointed(sweep.rendered())
    finally:
        sweep.release()
    sweep.write_lines(rows, out_root or new_work_dir(spark, "rule_sweep"))
    return rows.drop("line")


def rule_sweep_summary(spark: SparkSession, root: str) -> DataFrame:
    """Baskets, frequent itemsets and rules per population and threshold cell.

    The summary (one row per population and cell) is checkpointed so the
    cached baskets and itemsets can be released before returning.
    """
    sweep = RuleSweep(spark, root)
    try:
        return checkpointed(sweep.summary())
    finally:
        sweep.release()


def export_named_rule_lines(
    spark: SparkSession,
    runs: dict[tuple[str, float, float], str],
    merchants: DataFrame,
    out_root: str,
) -> DataFrame:
    """Rewrite saved rule-line runs with merchant names into a parallel folder tree.

    ``runs`` maps ``(population, min_support, min_confidence)`` to the folder
    holding that run's lines.  Returns ``(population, min_support,
    min_confidence, line)``, one row per input line.
    """
    keyed = [
        spark.read.text(folder).select(
            "value",
            F.lit(p).alias("population"),
            F.lit(float(s)).alias("min_support"),
            F.lit(float(c)).alias("min_confidence"),
        )
        for (p, s, c), folder in runs.items()
    ]
    lines = keyed[0]
    for frame in keyed[1:]:
        lines = lines.unionByName(frame)
    renamed = bk.rename_rule_lines(lines, merchants)
    order = list(runs)
    ids = F.create_map(*[x for i, cell in enumerate(order) for x in (F.lit(_cell_key(*cell)), F.lit(i))])
    tagged = renamed.select(F.col("line").alias("value"), ids[_cell_key_col()].alias("run"))
    targets = {i: f"{out_root.rstrip('/')}/{p}/{run_folder(s, c)}/FPGrowth" for i, (p, s, c) in enumerate(order)}
    sinks.write_runs(spark, tagged, "run", targets, sinks.new_staging_dir(out_root))
    parts = [
        spark.read.text(targets[i]).select(
            F.lit(p).alias("population"), F.lit(float(s)).alias("min_support"),
            F.lit(float(c)).alias("min_confidence"), F.col("value").alias("line"))
        for i, (p, s, c) in enumerate(order)
    ]
    out = parts[0]
    for frame in parts[1:]:
        out = out.unionByName(frame)
    return out


# Reference SQL.  Baskets are enumerated into all their subsets, so the
# itemset counts are exact brute force, independent of FP-growth.

_MONTH_SQL = "CAST(substr(replace(t.txn_date, '-', ''), 1, 6) AS INTEGER)"

MONTHLY_BASKETS_SQL = f"""
SELECT {_MONTH_SQL} AS month_id, t.customer_id,
       list_sort(list(DISTINCT m.merchant_id)) AS items,
       CAST(count(DISTINCT m.merchant_id) AS INTEGER) AS n_items
FROM card_txns t JOIN merchant_map m ON t.merchant_key = m.merchant_key
WHERE t.customer_id IS NOT NULL
GROUP BY 1, 2
"""

_POP_BASKETS_CTE = f"""
rows AS (
  SELECT t.customer_id, m.merchant_id, {_MONTH_SQL} AS month_id, t.segment
  FROM card_txns t JOIN merchant_map m ON t.merchant_key = m.merchant_key
  WHERE t.customer_id IS NOT NULL AND t.cross_border = 1
),
pop_rows AS (
  SELECT segment AS population, customer_id, merchant_id, month_id FROM rows
  WHERE segment IN ('Accelerate', 'Decelerate', 'Constant', 'Dropped')
  UNION ALL
  SELECT 'Overall', customer_id, merchant_id, month_id FROM rows
),
baskets AS (
  SELECT population, row_number() OVER () AS bid, list_sort(list(DISTINCT merchant_id)) AS items
  FROM pop_rows GROUP BY population, month_id, customer_id
),
n AS (SELECT population, count(*) AS n FROM baskets GROUP BY 1)"""

BASKET_COUNTS_BY_POPULATION_SQL = f"""WITH {_POP_BASKETS_CTE},
pops AS (SELECT * FROM (VALUES ('Accelerate'), ('Decelerate'), ('Constant'), ('Dropped'), ('Overall')) v(population))
SELECT pops.population, CAST(coalesce(n.n, 0) AS BIGINT) AS n_baskets
FROM pops LEFT JOIN n ON pops.population = n.population
"""


def _itemsets_cte(population_filter: str) -> str:
    """Subsets of every basket of the chosen populations, counted per population."""
    return f"""
sel AS (SELECT * FROM baskets WHERE {population_filter}),
subsets(population, bid, items, last) AS (
  SELECT population, bid, [items[i]], i
  FROM (SELECT population, bid, items, unnest(range(1, len(items) + 1)) AS i FROM sel)
  UNION ALL
  SELECT population, bid, list_append(sitems, bitems[j]), j
  FROM (SELECT s.population, s.bid, s.items AS sitems, b.items AS bitems,
               unnest(range(s.last + 1, len(b.items) + 1)) AS j
        FROM subsets s JOIN sel b ON s.bid = b.bid)
),
counted AS (
  SELECT population, items, count(*) AS freq FROM subsets GROUP BY population, items
)"""


def _rules_select(min_support: float, min_confidence: float) -> str:
    return f"""
frequent AS (
  SELECT c.population, c.items, c.freq, n.n FROM counted c JOIN n ON c.population = n.population
  WHERE c.freq >= ceil(CAST({min_support!r} AS DOUBLE) * n.n)
),
cands AS (
  SELECT population, freq AS fxy, n, y AS consequent, list_filter(items, lambda x: x <> y) AS antecedent
  FROM (SELECT population, items, freq, n, unnest(items) AS y FROM frequent WHERE len(items) >= 2)
),
rules AS (
  SELECT c.population, c.antecedent, c.consequent,
         CAST(c.fxy AS DOUBLE) / x.freq AS confidence,
         CAST(c.fxy AS DOUBLE) / c.n AS support,
         (CAST(c.fxy AS DOUBLE) / x.freq) / (CAST(y.freq AS DOUBLE) / c.n) AS lift
  FROM cands c
  JOIN frequent x ON x.population = c.population AND x.items = c.antecedent
  JOIN frequent y ON y.population = c.population AND y.items = [c.consequent]
  WHERE CAST(c.fxy AS DOUBLE) / x.freq >= {min_confidence!r}
)"""


FREQUENT_ITEMSETS_SQL = f"""WITH RECURSIVE {_POP_BASKETS_CTE}, {_itemsets_cte("population = 'Overall'")}
SELECT c.items, CAST(c.freq AS BIGINT) AS freq FROM counted c JOIN n ON c.population = n.population
WHERE c.freq >= ceil(CAST(0.0001 AS DOUBLE) * n.n)
"""

ASSOCIATION_RULES_SQL = f"""WITH RECURSIVE {_POP_BASKETS_CTE}, {_itemsets_cte("population = 'Overall'")},
{_rules_select(0.0001, 0.5)}
SELECT antecedent, consequent, confidence, support, lift FROM rules
"""

RULE_RECOMMENDATIONS_SQL = f"""WITH RECURSIVE {_POP_BASKETS_CTE}, {_itemsets_cte("population = 'Overall'")},
{_rules_select(0.0001, 0.5)},
used AS (
  SELECT t.customer_id, list(DISTINCT m.merchant_id) AS merchants
  FROM card_txns t JOIN merchant_map m ON t.merchant_key = m.merchant_key WHERE t.customer_id IS NOT NULL GROUP BY 1
)
SELECT u.customer_id, r.consequent AS merchant_id, max(r.confidence) AS confidence, max(r.lift) AS lift,
       CAST(count(*) AS BIGINT) AS n_rules
FROM used u JOIN rules r ON list_has_all(u.merchants, r.antecedent) AND NOT list_contains(u.merchants, r.consequent)
GROUP BY 1, 2
"""

RULE_HOLDOUT_SQL = f"""WITH RECURSIVE {_POP_BASKETS_CTE.replace("FROM pop_rows GROUP", "FROM pop_rows WHERE month_id <= 202312 GROUP")},
{_itemsets_cte("population = 'Overall'")},
{_rules_select(0.0001, 0.0)},
tests AS (SELECT list(DISTINCT merchant_id) AS items FROM rows WHERE month_id > 202312 GROUP BY month_id, customer_id),
held AS (
  SELECT r.antecedent, r.consequent, any_value(r.confidence) AS confidence, any_value(r.lift) AS lift,
         CAST(count(*) FILTER (list_has_all(t.items, r.antecedent)) AS BIGINT) AS test_antecedent,
         CAST(count(*) FILTER (list_has_all(t.items, r.antecedent) AND list_contains(t.items, r.consequent)) AS BIGINT) AS test_both,
         count(*) FILTER (list_contains(t.items, r.consequent)) AS consequents, count(t.items) AS n
  FROM rules r LEFT JOIN tests t ON TRUE GROUP BY 1, 2
)
SELECT antecedent, consequent, confidence, lift, test_antecedent, test_both, test_both / nullif(test_antecedent, 0) AS test_confidence,
       test_both / nullif(test_antecedent, 0) / nullif(consequents / n, 0) AS test_lift
FROM held
"""

FORMAT_RULE_LINES_SQL = f"""WITH RECURSIVE {_POP_BASKETS_CTE}, {_itemsets_cte("population = 'Overall'")},
{_rules_select(0.0001, 0.5)}
SELECT '[' || array_to_string(antecedent, ',') || '] => [' || consequent || '], ' || CAST(confidence AS VARCHAR) AS line
FROM rules
"""

NAMED_RULES_SQL = f"""WITH RECURSIVE {_POP_BASKETS_CTE}, {_itemsets_cte("population = 'Overall'")},
{_rules_select(0.0001, 0.5)},
ex AS (
  SELECT antecedent, consequent, unnest(antecedent) AS x, unnest(range(1, len(antecedent) + 1)) AS pos FROM rules
),
names AS (
  SELECT ex.antecedent, ex.consequent,
         list(coalesce(m.merchant_name, CAST(ex.x AS VARCHAR)) ORDER BY ex.pos) AS antecedent_names
  FROM ex LEFT JOIN merchants m ON m.merchant_id = ex.x
  GROUP BY ex.antecedent, ex.consequent
)
SELECT r.antecedent, r.consequent, n.antecedent_names,
       coalesce(m.merchant_name, CAST(r.consequent AS VARCHAR)) AS consequent_name, r.confidence
FROM rules r JOIN names n ON n.antecedent = r.antecedent AND n.consequent = r.consequent
LEFT JOIN merchants m ON m.merchant_id = r.consequent
"""

RULE_MINING_RUN_SQL = f"""WITH RECURSIVE {_POP_BASKETS_CTE}, {_itemsets_cte("population = 'Accelerate'")},
{_rules_select(0.0001, 0.75)}
SELECT '[' || array_to_string(antecedent, ',') || ']' AS antecedent, '[' || consequent || ']' AS consequent, confidence
FROM rules
"""

_GRID_SQL = """
grid AS (
  SELECT * FROM (VALUES (0.001), (0.0001), (0.00001), (0.000001)) s(min_support),
                (VALUES (0.5), (0.6), (0.7), (0.75), (0.8)) c(min_confidence)
)"""

SEGMENT_RULE_SWEEP_SQL = f"""WITH RECURSIVE {_POP_BASKETS_CTE}, {_itemsets_cte("TRUE")},
{_rules_select(0.000001, 0.5)}, {_GRID_SQL}
SELECT r.population, CAST(g.min_support AS DOUBLE) AS min_support, CAST(g.min_confidence AS DOUBLE) AS min_confidence,
       '[' || array_to_string(r.antecedent, ',') || ']' AS antecedent, '[' || r.consequent || ']' AS consequent,
       r.confidence, r.support, r.lift
FROM rules r JOIN n ON n.population = r.population, grid g
WHERE round(r.support * n.n) >= ceil(CAST(g.min_support AS DOUBLE) * n.n)
  AND r.confidence >= CAST(g.min_confidence AS DOUBLE)
"""

RULE_SWEEP_SUMMARY_SQL = f"""WITH RECURSIVE {_POP_BASKETS_CTE}, {_itemsets_cte("TRUE")},
{_rules_select(0.000001, 0.5)}, {_GRID_SQL},
pops AS (SELECT * FROM (VALUES ('Accelerate'), ('Decelerate'), ('Constant'), ('Dropped'), ('Overall')) v(population)),
cells AS (SELECT p.population, CAST(g.min_support AS DOUBLE) AS min_support,
                 CAST(g.min_confidence AS DOUBLE) AS min_confidence, coalesce(n.n, 0) AS n
          FROM pops p LEFT JOIN n ON n.population = p.population, grid g)
SELECT c.population, c.min_support, c.min_confidence, CAST(c.n AS BIGINT) AS n_baskets,
       CAST((SELECT count(*) FROM counted k WHERE k.population = c.population
             AND c.n > 0 AND k.freq >= ceil(c.min_support * c.n)) AS BIGINT) AS n_itemsets,
       CAST((SELECT count(*) FROM rules r WHERE r.population = c.population
             AND round(r.support * c.n) >= ceil(c.min_support * c.n)
             AND r.confidence >= c.min_confidence) AS BIGINT) AS n_rules
FROM cells c
"""

CATEGORY_RULE_MINING_SQL = f"""WITH RECURSIVE
rows AS (
  SELECT t.customer_id, t.category, {_MONTH_SQL} AS month_id FROM card_txns t
  WHERE t.segment = 'Accelerate' AND t.customer_id IS NOT NULL AND t.category IS NOT NULL
),
baskets AS (
  SELECT 'Accelerate' AS population, row_number() OVER () AS bid, list_sort(list(DISTINCT category)) AS items
  FROM rows GROUP BY month_id, customer_id
),
n AS (SELECT population, count(*) AS n FROM baskets GROUP BY 1),
{_itemsets_cte("TRUE")},
{_rules_select(0.5, 0.000001)}
SELECT '[' || array_to_string(antecedent, ',') || ']' AS antecedent, '[' || consequent || ']' AS consequent, confidence
FROM rules
"""
