"""Session settings the jobs rely on, applied to a live session."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects; they can be changed on a running session.
RUNTIME_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on (UTC session zone, AQE)."""
    for key, value in RUNTIME_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` as the cluster names it, or else the
    checkpoint folder already set on the context. Only a session that runs inside
    one process, as in tests, gets a private temporary folder; on a cluster the
    executors could not share it, so a missing setting is an error there.
    """
    context = spark.sparkContext
    current = context.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or current
    if not root:
        if not re.match(r"local(\[|$)", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tillwatch-ckpt-")
    if current is None:
        context.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a table under the checkpoint root and read back.

    Cuts the lineage: what follows neither recomputes ``df`` nor depends on the
    executors that made it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_library(spark: SparkSession) -> None:
    """Make this package's classes and functions travel to Python workers by value.

    Stateful processors and other Python callbacks are pickled with the code of
    this package included, so executors need no installed copy of it.
    """
    from pyspark import cloudpickle

    import tillwatch

    cloudpickle.register_pickle_by_value(tillwatch)
