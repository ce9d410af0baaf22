"""Writers for job outputs: labelled monitor outcomes and plain tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.schemas import CHANNEL_LABELS, ORDER_RESULT


def label_column():
    """``payed`` for main-channel outcomes, ``timeoutorder`` for side-channel ones."""
    return (F.when(F.col("channel") == "main", CHANNEL_LABELS["main"])
             .otherwise(CHANNEL_LABELS["side"]))


def write_labelled(outcomes: DataFrame, path: str, mode: str = "append") -> None:
    """Write outcomes under ``label=payed`` and ``label=timeoutorder`` folders of ``path``."""
    outcomes.withColumn("label", label_column()).write.mode(mode).partitionBy("label").parquet(path)


def write_split(outcomes: DataFrame, main_path: str, side_path: str, mode: str = "append") -> None:
    """Write main-channel and side-channel outcomes to two separate folders."""
    outcomes.where(F.col("channel") == "main").write.mode(mode).parquet(main_path)
    outcomes.where(F.col("channel") != "main").write.mode(mode).parquet(side_path)


def write_table(df: DataFrame, path: str, partition_by=None, mode: str = "overwrite") -> None:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    w.parquet(path)


def read_labelled(spark, path: str) -> DataFrame:
    """Read back outcomes written by :func:`write_labelled` (the label column dropped)."""
    return spark.read.schema(ORDER_RESULT).parquet(path).drop("label")


def sub(path: str, name: str) -> str:
    return os.path.join(path, name)
