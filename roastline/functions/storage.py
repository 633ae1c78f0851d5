"""Where jobs keep intermediate and published tables.

Lineage is cut with ``DataFrame.checkpoint()`` or with tables written to the shared
folder the cluster names in ``spark.checkpoint.dir``. Only a local session without
that setting gets a fresh private folder; a cluster session must name one.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="roastline-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def warehouse_dir(spark: SparkSession) -> str:
    """Root for published tables: ``roastline.warehouse.dir`` or under the checkpoint folder."""
    configured = spark.conf.get("roastline.warehouse.dir", None)
    if configured:
        return configured
    return os.path.join(checkpoint_dir(spark), "warehouse")


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by a reliable checkpoint (survives executor loss)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
