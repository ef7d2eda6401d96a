"""Streaming jobs over the transaction feed.

The feed arrives as Parquet files in a landing folder.  Every job reads it with the feed's declared schema through
Structured Streaming, keeps its progress in a checkpoint folder, and can be
stopped and resumed: a resumed run continues with the files it has not yet
processed and never applies a micro-batch twice.

Runs use ``availableNow`` triggers: process everything that has landed,
in bounded micro-batches, then stop; schedule them as often as needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchlens.functions.columns import month_key, parse_txn_date
from merchlens.operators import affinity as aff
from merchlens.operators.activity import monthly_activity
from merchlens.sources.tables import CARD_TXNS_SCHEMA
from merchlens.streaming.keyed import BatchFolders, KeyedTable

#: Feed files taken per micro-batch, as bytes on disk.  A batch has a fixed cost for its state and its commits, so small
#: files are taken together.
BYTES_PER_BATCH = 256 * 2**20

#: A month closes this many days after its last day ends.
CLOSE_AFTER_DAYS = 30

VALID_COLUMNS = [
    "customer_id", "merchant_id", "txn_count", "txn_amount", "txn_date", "segment", "month_id", "cross_border",
]


def feed_stream(spark: SparkSession, landing: str, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
    """The landing folder's feed files as a stream, oldest files first."""
    return (
        spark.readStream.schema(CARD_TXNS_SCHEMA)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(landing)
    )


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def classify(stream: DataFrame, merchant_map: DataFrame) -> DataFrame:
    """Attach the mapped merchant id, the parsed day and a rejection ``reason`` (null if valid).

    The merchant map is a bounded dimension joined to each micro-batch
    (broadcast when small); keys must match exactly.
    """
    mm = merchant_map.select("merchant_key", F.col("merchant_id").alias("_mapped_id"))
    joined = stream.join(mm, "merchant_key", "left")
    day = parse_txn_date("txn_date")
    reason = (
        F.when(F.col("customer_id").isNull(), F.lit("missing customer_id"))
        .when(day.isNull(), F.lit("invalid txn_date"))
        .when(F.col("_mapped_id").isNull(), F.lit("unmapped merchant_key"))
    )
    return joined.withColumn("_day", day).withColumn("reason", reason)


def valid_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(
        "customer_id",
        F.col("_mapped_id").alias("merchant_id"),
        "txn_count",
        "txn_amount",
        F.col("_day").alias("txn_date"),
        "segment",
        (F.year("_day") * 100 + F.month("_day")).cast("int").alias("month_id"),
        "cross_border",
    )


def ingest_feed(
    spark: SparkSession, landing: str, merchant_map: DataFrame, out_root: str, checkpoint_root: str
) -> tuple[str, str]:
    """Land valid lines by segment, month and border flag; quarantine the rest.

    Valid rows go to ``<out>/valid`` partitioned by ``segment``, ``month_id``
    and ``cross_border``; invalid lines, with every source column and a
    ``reason``, to ``<out>/quarantine``.  Both are file sinks, whose commit
    log makes each micro-batch land exactly once across restarts.
    """
    classified = classify(feed_stream(spark, landing), merchant_map)
    valid_q = (
        valid_rows(classified)
        .writeStream.format("parquet")
        .partitionBy("segment", "month_id", "cross_border")
        .option("path", f"{out_root}/valid")
        .option("checkpointLocation", f"{checkpoint_root}/valid")
        .trigger(availableNow=True)
        .start()
    )
    _run(valid_q)
    bad = classified.where(F.col("reason").isNotNull()).select(*CARD_TXNS_SCHEMA.fieldNames(), "reason")
    bad_q = (
        bad.writeStream.format("parquet")
        .option("path", f"{out_root}/quarantine")
        .option("checkpointLocation", f"{checkpoint_root}/quarantine")
        .trigger(availableNow=True)
        .start()
    )
    _run(bad_q)
    return f"{out_root}/valid", f"{out_root}/quarantine"


def read_ingested(spark: SparkSession, valid_folder: str) -> DataFrame:
    """The landed valid rows (only files the sink committed)."""
    return spark.read.parquet(valid_folder).select(*VALID_COLUMNS)


def _mapped_lines(stream: DataFrame, merchant_map: DataFrame) -> DataFrame:
    kept = stream.where(F.col("customer_id").isNotNull() & F.col("merchant_key").isNotNull())
    return kept.join(merchant_map.select("merchant_key", "merchant_id"), "merchant_key")


MONTHLY_KEYS = ["customer_id", "merchant_id", "month_id"]


def upsert_monthly_activity(
    spark: SparkSession, landing: str, merchant_map: DataFrame, table_root: str, checkpoint: str
) -> KeyedTable:
    """Keep monthly activity per customer and merchant current from the stream.

    Each micro-batch is summed by key, and the sums are added to the stored
    rows of these keys.  The table itself holds the running totals, so there is
    no second copy of them in a state store, with files for each partition and
    batch.  A late line updates its own transaction month, however late it
    arrives.
    """
    table = KeyedTable(spark, table_root, MONTHLY_KEYS)
    query = (
        feed_stream(spark, landing)
        .writeStream.foreachBatch(lambda batch, batch_id: table.add(monthly_activity(_mapped_lines(batch, merchant_map)), batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return table


def _close_column(month: F.Column) -> F.Column:
    """When a ``yyyyMM`` month closes: 00:00 of the next month's first day plus the grace days."""
    first_of_next = F.add_months(F.to_date(F.concat(month.cast("string"), F.lit("01")), "yyyyMMdd"), 1)
    return F.to_timestamp_ntz(F.date_add(first_of_next, CLOSE_AFTER_DAYS).cast("string"))


#: Stands for the posting clock before the first line.
CLOCK_START = "0001-01-01 00:00:00"


def stream_monthly_baskets(
    spark: SparkSession, landing: str, merchant_map: DataFrame, out_root: str, checkpoint: str, complete_until: str | None = None
) -> tuple[str, str]:
    """Monthly baskets, each published once after its month closes; returns the folders of baskets and late lines.

    A month closes ``CLOSE_AFTER_DAYS`` after it ends, in ``posted_at``'s own
    clock.  A run takes in all that has landed, in any order, and then publishes
    the months whose close lies up to the latest ``posted_at`` so far.  If lines
    posted earlier may still land, ``complete_until`` holds the clock back to
    the time up to which the feed is complete (as ``yyyy-MM-dd HH:mm:ss``).
    Mapped lines that make no basket go to the late lines with a ``reason``:
    posted at or after the close, posted in time but landed after publication,
    or without a date.

    Each batch stores its on-time customer-merchant pairs by month, so a month
    is built by one grouping over its own pairs, and published months are not
    read again.  All folders of a batch are written once, so a replayed batch
    finds them.  A publication is first recorded with the batches it covers; if
    a run stops before its baskets are complete, the next one builds them first.
    """
    pairs, late, latest = (BatchFolders(spark, f"{out_root}/{name}", "batch_id") for name in ("pairs", "late", "latest"))
    baskets, closings = (BatchFolders(spark, f"{out_root}/{name}", "publication") for name in ("baskets", "closings"))

    def publish(number: int) -> None:
        closing = spark.read.parquet(closings.path(number)).first()
        close = _close_column(F.col("month_id"))
        after, upto = (F.lit(closing[name]).cast("timestamp_ntz") for name in ("after", "upto"))
        stored = spark.read.schema("customer_id long, merchant_id long, batch_id long, month_id int").parquet(pairs.root)
        due = stored.where((F.col("batch_id") <= closing["last_batch"]) & (close > after) & (close <= upto))
        items = F.sort_array(F.collect_set("merchant_id"))
        baskets.write_once(due.groupBy("month_id", "customer_id").agg(items.alias("items")).withColumn("n_items", F.size("items")), number)

    earlier = closings.numbers()
    for number in set(earlier) - set(baskets.numbers()):
        publish(number)
    clock = spark.read.parquet(closings.path(earlier[-1])).first()["upto"] if earlier else CLOCK_START

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        latest.write_once(batch.agg(F.max("posted_at").cast("string").alias("posted_at")), batch_id)
        lines = _mapped_lines(batch, merchant_map).withColumn("month_id", month_key("txn_date"))
        close = _close_column(F.col("month_id"))
        reason = (
            F.when(close.isNull() | F.col("posted_at").isNull(), "missing txn_date or posted_at")
            .when(F.col("posted_at") >= close, "posted after the close")
            .when(close <= F.lit(clock).cast("timestamp_ntz"), "landed after publication")
        )
        lines = lines.withColumn("reason", reason)
        late.write_once(lines.where("reason is not null"), batch_id)
        on_time = lines.where("reason is null").select("month_id", "customer_id", "merchant_id").distinct()
        pairs.write_once(on_time.hint("rebalance", "month_id"), batch_id, ["month_id"])
        batch.unpersist()

    query = (
        feed_stream(spark, landing)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    batches = pairs.numbers()
    seen = spark.read.parquet(latest.root).agg(F.max("posted_at")).first()[0] if batches else None
    upto = min(seen or CLOCK_START, complete_until or "9999")
    if upto > clock or (batches and not earlier):
        number = len(earlier)
        closing = spark.range(1).select(F.lit(clock).alias("after"), F.lit(upto).alias("upto"), F.lit(batches[-1]).alias("last_batch"))
        closings.write_once(closing, number)
        publish(number)
    return baskets.root, late.root


def stream_merchant_reach(
    spark: SparkSession, landing: str, merchant_map: DataFrame, table_root: str, checkpoint: str
) -> KeyedTable:
    """Running distinct customers per merchant, upserted into a keyed table each batch.

    Streaming de-duplication keeps one state entry per customer–merchant
    pair; only first sightings reach the per-merchant count.
    """
    table = KeyedTable(spark, table_root, ["merchant_id"])
    counts = (
        _mapped_lines(feed_stream(spark, landing), merchant_map)
        .select("customer_id", "merchant_id")
        .dropDuplicates(["customer_id", "merchant_id"])
        .groupBy("merchant_id")
        .agg(F.count(F.lit(1)).alias("reach"))
    )
    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: table.upsert(batch, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return table


class PairCounts:
    """Shared-customer counts per ordered merchant pair, maintained per micro-batch.

    A micro-batch delivers, per customer, the merchants it uses for the
    first time (``new``) and those it used before (``old``).  The pairs that
    did not co-occur before are ``new x (old + new)`` and ``old x new``; they
    are exploded JVM-side and counted into that batch's delta,
    ``<root>/deltas/batch=<n>`` (only the pairs the batch touched).  Every
    ``base_every`` batches the deltas are folded into a full base version
    ``<root>/counts/v=<n>``, bounded by the square of the merchant count, so
    storage per batch stays proportional to what the batch changed.  The
    current table is the latest base plus the deltas after it.  Each delta
    and base is written once, from a fresh attempt folder moved into place
    when complete; a replayed batch finds it committed and skips it.
    """

    def __init__(self, spark: SparkSession, root: str, base_every: int = 20):
        self.spark = spark
        self.base_every = base_every
        self.deltas = BatchFolders(spark, f"{root}/deltas", "batch")
        self.bases = BatchFolders(spark, f"{root}/counts", "v")

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Add one batch of ``(customer_id, new_merchants, old_merchants)`` rows."""
        # Read twice below; kept, so the stateful step that makes it runs once.
        changes = changes.persist()
        with_new = changes.select(
            F.explode("new_merchants").alias("merchant_a"),
            F.concat("new_merchants", "old_merchants").alias("others"),
        )
        forward = with_new.select("merchant_a", F.explode("others").alias("merchant_b"))
        backward = changes.select(F.explode("old_merchants").alias("merchant_a"), "new_merchants").select(
            "merchant_a", F.explode("new_merchants").alias("merchant_b")
        )
        delta = forward.unionByName(backward).groupBy("merchant_a", "merchant_b").agg(
            F.count(F.lit(1)).alias("shared_customers")
        )
        self.deltas.write_once(delta, batch_id)
        changes.unpersist()
        if self.base_every and batch_id > 0 and batch_id % self.base_every == 0:
            self.bases.write_once(self._counts_upto(batch_id), batch_id)

    def _counts_upto(self, upto: int | None) -> DataFrame:
        bases = [v for v in self.bases.numbers() if upto is None or v <= upto]
        deltas = [d for d in self.deltas.numbers() if (not bases or d > bases[-1]) and (upto is None or d <= upto)]
        parts = [self.spark.read.parquet(self.bases.path(bases[-1]))] if bases else []
        parts += [self.spark.read.parquet(self.deltas.path(d)) for d in deltas]
        if not parts:
            return self.spark.createDataFrame([], "merchant_a bigint, merchant_b bigint, shared_customers bigint")
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        return rows.groupBy("merchant_a", "merchant_b").agg(F.sum("shared_customers").cast("long").alias("shared_customers"))

    def current_counts(self) -> DataFrame:
        return self._counts_upto(None)

    def affinity(self) -> DataFrame:
        counts = self.current_counts()
        reach = counts.where(F.col("merchant_a") == F.col("merchant_b")).select(
            F.col("merchant_a").alias("merchant_id"), F.col("shared_customers").alias("reach")
        )
        return aff.attach_reach(counts, reach)


def stream_merchant_affinity(
    spark: SparkSession,
    landing: str,
    merchant_map: DataFrame,
    state_root: str,
    checkpoint: str,
    base_every: int = 20,
) -> PairCounts:
    """Maintain merchant affinity over the whole feed as it streams in.

    Each customer's merchants live in the streaming state store, with the time
    of the batch that first saw them.  A batch reports, per customer that it
    brings a new merchant, the new ones (those of its own time) and the ones
    seen before, so the pair table is updated from the batch alone, never from
    a scan of past batches.
    """
    store = PairCounts(spark, state_root, base_every)
    # In a stream the current time is the batch's, the same for all of its rows and when it is replayed.
    first_seen = (
        _mapped_lines(feed_stream(spark, landing), merchant_map)
        .select("customer_id", "merchant_id", F.current_timestamp().alias("at"))
        .dropDuplicates(["customer_id", "merchant_id"])
    )
    merchants = first_seen.groupBy("customer_id").agg(F.collect_list(F.struct("merchant_id", "at")).alias("seen"))
    changes = merchants.withColumn("now", F.current_timestamp()).select(
        "customer_id",
        F.expr("filter(seen, s -> s.at = now).merchant_id").alias("new_merchants"),
        F.expr("filter(seen, s -> s.at != now).merchant_id").alias("old_merchants"),
    )
    query = (
        changes.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: store.apply(batch, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return store
