"""Session helpers: building a session and finding shared working folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.newsflow.work.dir"


def build_session(master: str | None = None, app_name: str = "newsflow",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Return a session with the settings the jobs assume: UTC, AQE on, no UI, RocksDB state.

    The master and the number of shuffle partitions stay as the cluster or ``spark-submit``
    sets them unless they are given.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Checkpoints go once nothing refers to them any more.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Streaming deduplication keeps every key it has seen; RocksDB keeps that state
        # on local disk with a bounded memory footprint instead of on the JVM heap.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder: ``spark.checkpoint.dir``, else one under ``spark.newsflow.work.dir``.

    Raises when the session names neither: jobs must not fall back to a
    machine-local folder that other executors cannot see.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        current, work = spark.sparkContext.getCheckpointDir(), spark.conf.get(WORK_DIR_CONF, None)
        if current:
            return current
        if not work:
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
        configured = work.rstrip("/") + "/checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def work_root(spark: SparkSession) -> str:
    """Folder for job outputs: ``spark.newsflow.work.dir``, else under the checkpoint folder."""
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark) + "/newsflow"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the work root for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
