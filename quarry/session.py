"""Table loading and the shared working folder for written intermediate tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` stored as `<base_dir>/<name>.parquet`."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def limit_batches(spark: SparkSession, size: str = "4m") -> None:
    """From here on Python tasks of this session get their rows in batches of
    at most `size` bytes (or one row), so their memory doesn't follow the
    length of the texts."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)


def _configured_base(spark: SparkSession) -> str | None:
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure reliable checkpoints have a folder (see `work_dir`)."""
    if not spark.sparkContext.getCheckpointDir():
        base = _configured_base(spark)
        if base:
            spark.sparkContext.setCheckpointDir(base)
        else:
            work_dir(spark, "checkpoint")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for tables, sinks and stream checkpoints written by a job.

    It lives under the cluster's shared `spark.checkpoint.dir`, so it survives
    the loss of any executor.  Only a local session without that setting gets
    a private temporary folder, which then also becomes its checkpoint folder.
    """
    base = _configured_base(spark)
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
        base = tempfile.mkdtemp(prefix="quarry-")
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir() or base
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
