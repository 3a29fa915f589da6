"""Session helpers: UTC, ANSI, adaptive execution, and a shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "stocklens", master: str | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the operators assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_CONF.items():
        if key.startswith("spark.sql.") and key != "spark.sql.execution.arrow.pyspark.enabled":
            try:
                spark.conf.set(key, value)
            except Exception:
                pass


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for written intermediate tables and stream checkpoints.

    This is the folder the cluster names in ``spark.checkpoint.dir`` (or the
    one set on the SparkContext). When neither is set, a folder under the
    session's warehouse location is used on a cluster, and a fresh local
    folder in local mode (as in tests); it is then registered as the
    checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context_dir = spark.sparkContext._jsc.sc().getCheckpointDir().getOrElse(None)
    except Exception:
        context_dir = None
    if configured and not context_dir:
        spark.sparkContext.setCheckpointDir(configured)
    configured = configured or context_dir
    if not configured:
        if spark.sparkContext.master.startswith("local"):
            configured = tempfile.mkdtemp(prefix="stocklens-ckpt-")
        else:
            warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
            configured = f"{warehouse}/_stocklens_checkpoints/{uuid.uuid4().hex[:12]}"
        spark.sparkContext.setCheckpointDir(configured)
    return str(configured).rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(hpath).isDirectory())


__all__ = ["build_session", "configure", "checkpoint_root", "run_folder", "path_exists",
           "is_folder"]
