"""Session helpers: building a session and finding shared work folders."""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "emberlake",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution on and the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    A local session without the setting gets a folder of its own; a cluster session without it
    is an error, because a machine-local folder is not visible to every executor.
    """
    configured = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(
        CHECKPOINT_KEY, None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a shared folder before running jobs")
    folder = tempfile.mkdtemp(prefix="emberlake-checkpoints-")
    spark.conf.set(CHECKPOINT_KEY, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root for one run's staging or output."""
    root = checkpoint_root(spark)
    return f"{root}/{purpose}-{uuid.uuid4().hex}"


@dataclass
class Step:
    """Rows of an intermediate step and the folder that was made for them."""

    rows: DataFrame
    folder: str

    def drop(self) -> None:
        """Delete the folder, once nothing reads it any more."""
        context = self.rows.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def stored(rows: DataFrame, purpose: str) -> Step:
    """Write the rows to a new shared folder, so that later steps start from there.

    The shuffle files of the step that made them are dropped as soon as it has ended.
    """
    spark, folder = rows.sparkSession, fresh_folder(rows.sparkSession, purpose)
    before = spark.conf.get(CLEANUP_KEY, "false")
    spark.conf.set(CLEANUP_KEY, "true")
    try:
        rows.write.parquet(folder)
    finally:
        spark.conf.set(CLEANUP_KEY, before)
    return Step(spark.read.schema(rows.schema).parquet(folder), folder)
