"""Scratch storage for intermediate results in the cluster's shared checkpoint folder."""

import tempfile
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from waymark.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = files.make_temporary_folder(spark, tempfile.gettempdir(), "waymark")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a shared folder that is deleted when the application exits."""
    return files.make_temporary_folder(
        spark, get_checkpoint_root(spark), f"waymark-{label}"
    )


def temporary_folder(spark: SparkSession, label: str) -> AbstractContextManager[str]:
    """Create a shared folder that is deleted when the ``with`` block exits."""
    return files.passing_folder(spark, get_checkpoint_root(spark), f"waymark-{label}")


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` and truncate its lineage. The checkpoint survives executor loss."""
    get_checkpoint_root(df.sparkSession)
    return df.checkpoint()
