"""Streaming jobs: stopped half-way and resumed, they end where a batch job would."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from merchlens.plans.affinity import FEED_MERCHANT_AFFINITY_SQL
from merchlens.plans.revenue import MONTHLY_ACTIVITY_SQL
from merchlens.sources import tables
from merchlens.streaming import feed

from compare import assert_same_rows


class Landing:
    """The small feed landed one posted month per folder, in posting order."""

    def __init__(self, spark, root, files=1):
        self.files = files
        self.dir = tempfile.mkdtemp(prefix="merchlens-landing-")
        self.glob = os.path.join(self.dir, "*")
        lines = tables.card_txns(spark, root).withColumn("_m", F.date_format("posted_at", "yyyyMM"))
        self.lines = lines
        self.months = sorted(r[0] for r in lines.select("_m").distinct().collect())
        self.done = 0

    def land(self, upto):
        for i in range(self.done, upto):
            chunk = self.lines.where(F.col("_m") == self.months[i]).drop("_m")
            chunk.repartition(self.files).write.parquet(os.path.join(self.dir, f"m{i:05d}"))
        self.done = upto

    def halves(self):
        self.land(len(self.months) // 2)
        yield
        self.land(len(self.months))
        yield


def _dirs():
    base = tempfile.mkdtemp(prefix="merchlens-stream-")
    return os.path.join(base, "out"), os.path.join(base, "ckpt")


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "odd")


def test_ingest_resumes_without_loss_or_repeats(spark, root):
    landing, (out, ckpt) = Landing(spark, root), _dirs()
    mm = tables.merchant_map(spark, root)
    for _ in landing.halves():
        valid, quarantine = feed.ingest_feed(spark, landing.glob, mm, out, ckpt)
    expected = """
    WITH d AS (
      SELECT t.*, m.merchant_id AS mapped_id,
             CASE WHEN regexp_full_match(t.txn_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    THEN CAST(try_strptime(t.txn_date, '%Y-%m-%d') AS DATE)
                  WHEN regexp_full_match(t.txn_date, '[0-9]{8}')
                    THEN CAST(try_strptime(t.txn_date, '%Y%m%d') AS DATE) END AS day
      FROM card_txns t LEFT JOIN merchant_map m ON t.merchant_key = m.merchant_key
    )
    SELECT customer_id, mapped_id, txn_count, txn_amount, day, segment,
           CAST(year(day) * 100 + month(day) AS INTEGER), cross_border
    FROM d WHERE customer_id IS NOT NULL AND day IS NOT NULL AND mapped_id IS NOT NULL
    """
    good = assert_same_rows(feed.read_ingested(spark, valid), root, expected)
    bad = spark.read.parquet(quarantine)
    total = spark.read.parquet(os.path.join(root, "card_txns.parquet")).count()
    assert good + bad.count() == total
    assert bad.where(F.col("reason").isNull()).count() == 0


def test_upserted_monthly_activity_equals_batch(spark, root):
    landing, (out, ckpt) = Landing(spark, root), _dirs()
    mm = tables.merchant_map(spark, root)
    for _ in landing.halves():
        table = feed.upsert_monthly_activity(spark, landing.glob, mm, out, ckpt)
    assert_same_rows(table.current().select(*feed.MONTHLY_KEYS, "txn_count", "txn_amount"), root, MONTHLY_ACTIVITY_SQL)


def test_monthly_totals_are_kept_in_the_table_only(spark):
    (out, ckpt), landing = _dirs(), tempfile.mkdtemp(prefix="merchlens-landing-")
    mm = spark.createDataFrame([("M-1", 1), ("M-2", 2)], "merchant_key string, merchant_id long")
    # Made up for the test: a key in both batches, one in the first only, a late line, and a null date.
    batches = [
        [("M-1", "2024-01-05", 1, "1.50"), ("M-1", "2024-01-05", 1, "1.50"), ("M-2", "2024-01-09", 4, "2.00"), ("M-1", None, 1, "0.10")],
        [("M-1", "2024-02-05", 3, "9.00"), ("M-1", "2024-01-31", 5, "-0.25"), ("M-1", None, 2, "0.20")],
    ]
    for i, lines in enumerate(batches):
        rows = spark.createDataFrame([(7, *line) for line in lines], "customer_id long, merchant_key string, txn_date string, txn_count long, amount string")
        rows.withColumn("txn_amount", F.col("amount").cast("decimal(18,2)")).drop("amount").write.parquet(f"{landing}/m{i}")
        table = feed.upsert_monthly_activity(spark, f"{landing}/*", mm, out, ckpt)
    got = {tuple(map(str, r)) for r in table.current().select(*feed.MONTHLY_KEYS, "txn_count", "txn_amount").collect()}
    assert got == {
        ("7", "1", "202401", "7", "2.75"), ("7", "2", "202401", "4", "2.00"), ("7", "1", "202402", "3", "9.00"), ("7", "1", "None", "3", "0.30"),
    }
    assert table.current().schema["txn_amount"].dataType.simpleString() == "decimal(28,2)"
    assert spark.read.parquet(f"{out}/batch_id=1").count() == 3
    assert not os.path.exists(f"{ckpt}/state")


def test_streamed_reach_equals_batch(spark, root):
    landing, (out, ckpt) = Landing(spark, root), _dirs()
    mm = tables.merchant_map(spark, root)
    for _ in landing.halves():
        table = feed.stream_merchant_reach(spark, landing.glob, mm, out, ckpt)
    sql = """
    SELECT m.merchant_id, CAST(count(DISTINCT t.customer_id) AS BIGINT)
    FROM card_txns t JOIN merchant_map m ON t.merchant_key = m.merchant_key
    WHERE t.customer_id IS NOT NULL GROUP BY 1
    """
    assert_same_rows(table.current().select("merchant_id", "reach"), root, sql)


def test_small_files_are_taken_in_one_batch(spark, root):
    landing, (out, ckpt) = Landing(spark, root), _dirs()
    landing.land(len(landing.months))
    feed.stream_merchant_reach(spark, landing.glob, tables.merchant_map(spark, root), out, ckpt)
    assert len(landing.months) > 4
    assert [name for name in os.listdir(out) if name.startswith("batch_id=")] == ["batch_id=0"]


@pytest.mark.parametrize("base_every", [20, 2, 1])
def test_streamed_affinity_equals_batch(spark, root, base_every):
    landing, (out, ckpt) = Landing(spark, root), _dirs()
    mm = tables.merchant_map(spark, root)
    for _ in landing.halves():
        store = feed.stream_merchant_affinity(spark, landing.glob, mm, out, ckpt, base_every=base_every)
    assert_same_rows(store.affinity(), root, FEED_MERCHANT_AFFINITY_SQL)


@pytest.mark.parametrize("files", [1, 3])
def test_closed_month_baskets_and_late_lines(spark, data_dir, files):
    root = os.path.join(data_dir, "sf0.001")
    landing, (out, ckpt) = Landing(spark, root, files), _dirs()
    mm = tables.merchant_map(spark, root)
    for _ in landing.halves():
        baskets, late = feed.stream_monthly_baskets(spark, landing.glob, mm, out, ckpt)
    sql = """
    WITH l AS (
      SELECT t.customer_id, m.merchant_id, t.posted_at,
             CAST(substr(replace(t.txn_date, '-', ''), 1, 6) AS INTEGER) AS month_id
      FROM card_txns t JOIN merchant_map m ON t.merchant_key = m.merchant_key
      WHERE t.customer_id IS NOT NULL
    ),
    c AS (
      SELECT *, CAST(strptime(CAST(month_id AS VARCHAR) || '01', '%Y%m%d')
                     + INTERVAL 1 MONTH + INTERVAL 30 DAY AS TIMESTAMP) AS close_at FROM l
    )
    SELECT month_id, customer_id, list_sort(list(DISTINCT merchant_id)),
           CAST(count(DISTINCT merchant_id) AS INTEGER)
    FROM c WHERE posted_at < close_at GROUP BY 1, 2
    """
    assert_same_rows(spark.read.parquet(baskets).select("month_id", "customer_id", "items", "n_items"), root, sql)
    late_rows = spark.read.parquet(late)
    assert late_rows.count() > 0


def _land(spark, folder, lines):
    rows = spark.createDataFrame([(7, *line) for line in lines], "customer_id long, merchant_key string, txn_date string, posted string")
    typed = [
        (F.to_timestamp_ntz("posted") if f.name == "posted_at" else F.col(f.name) if f.name in rows.columns else F.lit(None))
        .cast(f.dataType).alias(f.name)
        for f in feed.CARD_TXNS_SCHEMA
    ]
    rows.select(*typed).write.parquet(folder)


def test_a_month_stays_open_until_the_feed_is_complete(spark, monkeypatch):
    """Made-up lines of one posted month over three files and runs, the newest first; a stopped publication is made up for."""
    base = tempfile.mkdtemp(prefix="merchlens-complete-")
    mm = spark.createDataFrame([("k1", 1), ("k2", 2), ("k3", 3)], "merchant_key string, merchant_id long")
    run = lambda until: feed.stream_monthly_baskets(spark, f"{base}/landing/*", mm, f"{base}/out", f"{base}/ckpt", until)
    posted = [("k1", "2024-01-05", "2024-01-06"), ("k1", "2024-02-05", "2024-03-20")], [("k2", "2024-01-07", "2024-03-01")], [("k3", "2024-01-09", "2024-02-29")]
    for number, lines in enumerate(posted):
        _land(spark, f"{base}/landing/{number}", lines)
        baskets, late = run("2024-02-29 00:00:00")
        assert spark.read.parquet(baskets).count() == 0
    write = feed.BatchFolders.write_once
    with monkeypatch.context() as stopped, pytest.raises(RuntimeError, match="stopped"):
        def fail(folders, rows, number, by=()):
            if folders.root.endswith("/baskets"):
                raise RuntimeError("stopped")
            write(folders, rows, number, by)

        stopped.setattr(feed.BatchFolders, "write_once", fail)
        run(None)
    for _ in range(2):
        run(None)
        assert [(r.month_id, r["items"]) for r in spark.read.parquet(baskets).collect()] == [(202401, [1, 2, 3])]
    assert spark.read.parquet(late).count() == 0


def test_lines_landing_out_of_order_are_kept_or_quarantined(spark):
    """Made-up lines: each ends in its month's basket or, with a reason, among the late lines."""
    base = tempfile.mkdtemp(prefix="merchlens-order-")
    mm = spark.createDataFrame([("k1", 1), ("k2", 2), ("k3", 3)], "merchant_key string, merchant_id long")
    files = [
        [("k1", "2024-01-05", "2024-01-06"), ("k1", "2024-02-05", "2024-02-20")],
        # Posted before the last file's newest line, but January is still open.
        [("k2", "2024-01-07", "2024-01-08")],
        # Posted after January's close, which publishes January.
        [("k1", "2024-03-01", "2024-03-02"), ("k3", "2024-01-09", "2024-03-02"), ("k3", "2024-02-09", None)],
        # In time by its posting, but January is out.
        [("k3", "2024-01-10", "2024-01-11"), ("k1", "2024-06-01", "2024-06-02")],
    ]
    for number, lines in enumerate(files):
        _land(spark, f"{base}/landing/{number}", lines)
        baskets, late = feed.stream_monthly_baskets(spark, f"{base}/landing/*", mm, f"{base}/out", f"{base}/ckpt")
    got = {r.month_id: r["items"] for r in spark.read.parquet(baskets).collect()}
    assert got == {202401: [1, 2], 202402: [1], 202403: [1]}
    reasons = sorted((r.txn_date, r.reason) for r in spark.read.parquet(late).collect())
    assert reasons == [("2024-01-09", "posted after the close"), ("2024-01-10", "landed after publication"), ("2024-02-09", "missing txn_date or posted_at")]
