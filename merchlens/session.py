"""Spark session settings and shared working folders.

Every job in this package is a plain DataFrame plan; the settings below are the
ones that matter for those plans at scale:

* adaptive query execution re-sizes shuffles, turns joins against small,
  measured sides into broadcast joins and splits skewed join partitions;
* ANSI mode stays on, so bad casts fail instead of turning into nulls;
* the session time zone is pinned to UTC so day and month keys never move.

Jobs that must cut lineage or leave files behind (exports, saved models,
streaming checkpoints) write below the shared folder named by
``spark.checkpoint.dir``.  On a cluster that setting must name storage every
executor can reach; it is only filled in here for local sessions.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings applied by :func:`build_session`; callers may override any of them.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

#: Optional setting naming a folder for job outputs; defaults to a folder
#: below the checkpoint directory.
OUTPUT_DIR_CONF = "spark.merchlens.outputDir"


def build_session(
    app_name: str = "merchlens",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings in :data:`DEFAULT_CONF`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting one only for local runs.

    The cluster's own ``spark.checkpoint.dir`` always wins.  A local session
    without one gets a fresh folder under the system temp directory; a cluster
    session without one is an error, because a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage that "
            "every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="merchlens-ckpt-"))
    return sc.getCheckpointDir()


def shared_root(spark: SparkSession) -> str:
    """Folder that holds job outputs: the output setting, else the checkpoint dir."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    checkpoint = ensure_checkpoint_dir(spark)
    # The checkpoint directory Spark returns is a per-application subfolder.
    return os.path.dirname(checkpoint.rstrip("/")) + "/merchlens-output"


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path for one run of one job (not yet created)."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` materialized to the reliable checkpoint folder, lineage cut.

    Used where a result is read more than once or must not change if a task
    is retried (sampled range boundaries, thresholds counted before a join).
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a fresh working folder and read back, lineage cut.

    Smaller on disk than a checkpoint, and read by column.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
