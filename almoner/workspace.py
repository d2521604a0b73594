"""Manage the shared directory used for checkpoints and as the default location for job output."""

import tempfile
import uuid
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Configure ``DataFrame.checkpoint`` to use shared storage and return the checkpoint path.

    Checkpoints must survive executor loss, so ``spark.checkpoint.dir`` may only be left unset in
    local mode, where a temporary directory is used instead.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if shared_dir:
        # Spark only applies this setting automatically if it was set before the session started.
        if (
            current_dir is None
            or urlparse(shared_dir).path.rstrip("/") + "/" not in current_dir
        ):
            sc.setCheckpointDir(shared_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(Path(tempfile.mkdtemp(prefix="almoner-")).as_uri())
    return sc.getCheckpointDir()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the root of the shared directory, for data that later applications reuse."""
    return ensure_checkpoint_dir(spark).rpartition("/")[0]


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and have Spark delete its upstream shuffle files immediately.

    Otherwise the files stay on the executors' disks until the driver runs garbage collection,
    and a job with several large shuffles needs disk space for all of them at once.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        # The setting is read when a query is created, so force a new query with select("*").
        return df.select("*").checkpoint()
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)


def release_checkpoint(df: DataFrame) -> None:
    """Delete the files of a checkpoint that this run created and will not read again.

    Spark would also delete them, but only after garbage collection on the driver.
    """
    spark = df.sparkSession
    checkpoint_dir = df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    path = spark._jvm.org.apache.hadoop.fs.Path(checkpoint_dir)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
