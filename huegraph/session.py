"""Session helpers: building a session, shared work folders and lineage cuts.

Every job that stores intermediate state (round snapshots, partial
histograms, stream checkpoints) puts it under the session's
``spark.checkpoint.dir``, which on a cluster must name a shared, fault
tolerant file system (HDFS, S3, ...). The helpers here read that setting and
only fall back to a private temporary folder when Spark runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "huegraph", shuffle_partitions: int = 2000,
                  extra: dict | None = None, driver_memory: str = "8g") -> SparkSession:
    """A session with the settings the jobs are written for.

    AQE coalesces small shuffles and splits skewed join partitions at run time;
    it merges shuffle partitions but never adds any, so the default is set for
    large inputs and small ones are merged (tests pass a small number). Times
    are kept in UTC so that dates derived from timestamps are UTC dates.
    ``driver_memory`` matters in local mode, where the driver JVM runs every task.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    Uses the session's ``spark.checkpoint.dir`` (or the context's checkpoint
    folder). Only a local-mode session without one gets a private temporary
    folder; a cluster session without one is an error, because a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running huegraph jobs")
    folder = tempfile.mkdtemp(prefix="huegraph-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the work root for one run of a job."""
    return f"{work_root(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store ``df`` as Parquet under the shared work root and continue from the stored rows.

    Used by iterative jobs so that each round starts from stored rows rather
    than from an ever growing plan; the rows survive the loss of an executor.
    A reliable ``checkpoint()`` would compute the plan twice (once for the
    action, once to write the checkpoint); one Parquet write computes it once
    and also resets the optimizer's size estimates.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, "cut")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
