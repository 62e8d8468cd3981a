"""Spark session settings and the shared working folder for staged results."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for: adaptive execution with skew splitting and
# partition coalescing, and no web UI.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "pumpwatch", **conf: str) -> SparkSession:
    """Create or get a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def _checkpoint_root(spark: SparkSession) -> str | None:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    return None


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Register the shared checkpoint folder with the context if it is not yet."""
    if spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        return
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        spark.sparkContext.setCheckpointDir(root)
        return
    work_dir(spark, "checkpoint")


def checkpointed(df):
    """``df`` materialised in the shared checkpoint folder, its lineage cut.

    Used where one intermediate result feeds several later steps, so that a
    lost executor does not recompute it from the raw tables.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's staged tables, under the shared checkpoint folder.

    The cluster names the shared folder in ``spark.checkpoint.dir``. Only a
    local session without that setting gets a temporary folder of its own,
    which is also registered as its checkpoint folder.
    """
    root = _checkpoint_root(spark)
    if root is None:
        if not is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="pumpwatch-")
        spark.sparkContext.setCheckpointDir(os.path.join(root, "checkpoints"))
    return f"{root.rstrip('/')}/pumpwatch/{name}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared working folder and read back.

    For a table that several branches of a job read: its lineage ends here, and each
    branch scans only the columns it uses.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
