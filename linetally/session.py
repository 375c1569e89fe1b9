"""Session helpers: a local session for trials and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app_name: str = "linetally") -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.checkpoint.compress", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their outputs, growing tables and stream checkpoints below it,
    so every executor sees them. Only a local session without the setting gets
    a fresh temporary folder, which is shared by construction there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="linetally-")
    sc.setCheckpointDir(os.path.join(root, "checkpoints"))
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable, writing below the shared folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{work_root(spark)}/checkpoints")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path that does not exist yet, below the shared work folder."""
    return f"{work_root(spark)}/linetally/{name}-{uuid.uuid4().hex}"


def saved_once(df: DataFrame) -> DataFrame:
    """``df`` saved as Parquet in the shared work folder and read back, so that it is computed once."""
    path = new_folder(df.sparkSession, "computed")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int, row_bytes: int = 200) -> DataFrame:
    """Mark ``df`` for a broadcast join if ``rows`` rows stay under the session's broadcast threshold.

    For tables of one row per partition or file split, whose number is known beforehand. Larger
    ones are joined in the ordinary way.
    """
    limit = df.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return F.broadcast(df) if rows * row_bytes <= limit else df
