"""Keyed tables that streaming jobs upsert into, one micro-batch at a time.

Without a transactional table format, an upsert is stored as a log: each
micro-batch writes the *full current values* of the keys it changed into
its own folder ``<root>/batch_id=<n>``, and the table's current state is the
newest row of every key.  Two properties make this safe when a query is
stopped and resumed from its checkpoint:

* writing batch ``n`` is skipped when its folder is already committed
  (``_SUCCESS``), so a replayed batch is never applied twice;
* rows hold full values rather than increments, so even a half-written
  retry that repeats rows cannot double-count: equal rows for one key and
  batch are identical.

Reading resolves the latest row per key with one aggregation
(``max_by`` over the batch id), which partial-aggregates per task.  Every
``compact_every`` batches the resolved table is written as a base version
under ``<root>/_base/v=<n>``; reads then take that base plus only the batches
after it (the batch folders are pruned by their partition value), so the
cost of a read stays bounded as the log grows.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchlens.sources.sinks import Files, new_staging_dir, publish


class BatchFolders:
    """Folders ``<root>/<name>=<n>``, each written once.

    A folder is written under a staging name and moved into place when
    complete, so readers never see a part of it and a replayed batch, which
    finds it there, leaves it alone.
    """

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = name
        self.files = Files(spark)

    def path(self, number: int) -> str:
        return f"{self.root}/{self.name}={number}"

    def numbers(self) -> list[int]:
        """Numbers of the complete folders, ascending."""
        found = (re.fullmatch(rf"{self.name}=([0-9]+)", entry) for entry in self.files.names(self.root))
        return sorted(n for n in (int(m[1]) for m in found if m) if self.files.exists(f"{self.path(n)}/_SUCCESS"))

    def write_once(self, rows: DataFrame, number: int, partition_by: Sequence[str] = ()) -> None:
        if not self.files.exists(f"{self.path(number)}/_SUCCESS"):
            staged = new_staging_dir(self.root)
            rows.write.partitionBy(*partition_by).parquet(staged)
            publish(self.spark, staged, self.path(number))


class KeyedTable:
    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], compact_every: int = 50):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.compact_every = compact_every
        self.files = Files(spark)

    def committed(self, batch_id: int) -> bool:
        return self.files.exists(f"{self.root}/batch_id={batch_id}/_SUCCESS")

    def upsert(self, changed: DataFrame, batch_id: int) -> None:
        """Record the current values of the keys ``changed`` holds (idempotent per batch)."""
        if not self.committed(batch_id):
            changed.write.mode("append").parquet(f"{self.root}/batch_id={batch_id}")
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self.compact(batch_id)

    def add(self, amounts: DataFrame, batch_id: int) -> None:
        """Upsert the keys of ``amounts`` with their stored values, if any, plus these (idempotent per batch)."""
        if batch_id > 0:
            values = [c for c in amounts.columns if c not in self.keys]
            both = amounts.withColumn("_new", F.lit(True)).unionByName(
                self._resolve(batch_id - 1).select(*self.keys, *values).withColumn("_new", F.lit(False))
            )
            sums = both.groupBy(*self.keys).agg(F.max("_new").alias("_new"), *[F.sum(c).alias(c) for c in values])
            amounts = sums.where("_new").select(
                *self.keys, *[F.col(c).cast(amounts.schema[c].dataType).alias(c) for c in values]
            )
        self.upsert(amounts, batch_id)

    def _bases(self) -> list[int]:
        return sorted(
            int(name[2:])
            for name in self.files.names(f"{self.root}/_base")
            if re.fullmatch(r"v=[0-9]+", name) and self.files.exists(f"{self.root}/_base/{name}/_SUCCESS")
        )

    def compact(self, upto: int) -> None:
        """Write the table as of batch ``upto`` as a base version (once)."""
        if upto in self._bases():
            return
        snapshot = self._resolve(upto)
        snapshot.write.mode("append").parquet(f"{self.root}/_base/v={upto}")

    def _resolve(self, upto: int | None) -> DataFrame:
        log = self.spark.read.parquet(self.root)
        values = [c for c in log.columns if c not in (*self.keys, "batch_id")]
        bases = [b for b in self._bases() if upto is None or b <= upto]
        if bases:
            base = self.spark.read.parquet(f"{self.root}/_base/v={bases[-1]}").withColumn(
                "batch_id", F.lit(bases[-1]).cast(log.schema["batch_id"].dataType)
            )
            log = log.where(F.col("batch_id") > bases[-1]).unionByName(base.select(*log.columns))
        if upto is not None:
            log = log.where(F.col("batch_id") <= upto)
        # By column: numbers are aggregated by hash, a struct of them only after a sort.
        return log.groupBy(*self.keys).agg(*[F.max_by(c, "batch_id").alias(c) for c in values])

    def current(self) -> DataFrame:
        """The newest row of every key."""
        return self._resolve(None)
