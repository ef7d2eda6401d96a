"""Writers for the exports the jobs produce, and a safe way to replace a run.

Writers never delete anything: they fail when the target exists.  A run whose
output must be *replaced* is first written to a fresh staging folder next to
the target; only once that write has succeeded is the staged folder moved
into place, and any earlier output is moved aside to a sibling named
``_replaced-<id>-<name>``, which readers skip, rather than deleted.  Other runs' folders are never
touched.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_single_csv(df: DataFrame, path: str, order_by: list[str] | None = None) -> None:
    """One CSV part file with a header (for bounded exports such as a merchant matrix).

    Rows are gathered into one partition and, when ``order_by`` is given,
    sorted there, so the file is in that order.
    """
    one = df.repartition(1)
    if order_by:
        one = one.sortWithinPartitions(*order_by)
    one.write.mode("errorifexists").option("header", "true").csv(path)


#: CSV options that keep every character of a text field, spaces included.
KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_tsv(df: DataFrame, path: str, quote_all: bool = False, compression: str = "none") -> None:
    """Headerless tab-separated text, written in parallel; text fields keep their spaces."""
    writer = df.write.mode("errorifexists").option("sep", "\t").option("header", "false").options(**KEEP_SPACES)
    writer = writer.option("compression", compression)
    if quote_all:
        writer = writer.option("quoteAll", "true")
    writer.csv(path)


def read_tsv(spark: SparkSession, path: str | list[str], schema: str) -> DataFrame:
    """Read headerless TSV written by :func:`write_tsv`, failing on a malformed line."""
    return (
        spark.read.schema(schema)
        .option("sep", "\t")
        .option("mode", "FAILFAST")
        .option("multiLine", "true")
        .options(**KEEP_SPACES)
        .csv(path)
    )


def write_lines(df: DataFrame, line: Column | str, path: str) -> None:
    """One text line per row."""
    col = F.col(line) if isinstance(line, str) else line
    df.select(col.alias("value")).write.mode("errorifexists").text(path)


class Files:
    """Folder operations on the session's Hadoop file system (local, HDFS, object stores)."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, path):
        return path.getFileSystem(self._conf)

    def exists(self, p: str) -> bool:
        jp = self._path(p)
        return bool(self._fs(jp).exists(jp))

    def mkdirs(self, p: str) -> None:
        jp = self._path(p)
        self._fs(jp).mkdirs(jp)

    def names(self, p: str) -> list[str]:
        """Names of the entries directly under folder ``p`` (empty if it does not exist)."""
        jp = self._path(p)
        fs = self._fs(jp)
        if not fs.exists(jp):
            return []
        return [status.getPath().getName() for status in fs.listStatus(jp)]

    def rename(self, src: str, dst: str) -> None:
        s, d = self._path(src), self._path(dst)
        self.mkdirs(str(d.getParent()))
        if not self._fs(s).rename(s, d):
            raise OSError(f"could not move {src} to {dst}")


def publish(spark: SparkSession, staged: str, target: str) -> None:
    """Move a fully written ``staged`` folder to ``target``, keeping any old output aside."""
    fs = Files(spark)
    if fs.exists(target):
        folder, _, name = target.rstrip("/").rpartition("/")
        fs.rename(target, f"{folder}/_replaced-{uuid.uuid4().hex[:12]}-{name}")
    fs.rename(staged, target)


def publish_or_empty(spark: SparkSession, staged: str, target: str) -> None:
    """Publish ``staged``; when a partitioned write left no such folder, publish an empty one."""
    fs = Files(spark)
    if not fs.exists(staged):
        fs.mkdirs(staged)
    publish(spark, staged, target)


def write_runs(
    spark: SparkSession,
    lines: DataFrame,
    run_col: str,
    targets: Mapping[int, str],
    staging_root: str,
) -> None:
    """Write many runs' text lines in one job, then publish each run's folder.

    ``lines`` holds a string column ``value`` and an int ``run_col`` naming
    the run; ``targets`` maps every run id to its final folder.  All runs are
    written by one partitioned write into ``staging_root`` (which must not
    exist), then each run's folder is moved into place; a run without lines
    gets an empty folder, so readers see an empty run, not a missing one.
    """
    # One shuffle by run first, so a run is one file rather than one of every
    # task; rebalancing splits a run too large for one task over several.
    (
        lines.select("value", run_col)
        .hint("rebalance", run_col)
        .write.mode("errorifexists")
        .partitionBy(run_col)
        .text(staging_root)
    )
    # Moves are metadata operations on distinct folders; issue them concurrently.
    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(lambda item: publish_or_empty(spark, f"{staging_root}/{run_col}={item[0]}", item[1]),
                      targets.items()))


def new_staging_dir(base: str) -> str:
    return f"{base.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"
