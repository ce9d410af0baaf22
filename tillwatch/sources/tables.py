"""Reading the input tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillwatch import schemas as S

# Tables read with a fixed schema; others are read with the schema their files carry.
FIXED_SCHEMAS = {
    "order_events": S.ORDER_EVENTS,
    "order_feed_lines": S.ORDER_FEED_LINES,
    "user_feed": S.USER_FEED,
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one parquet table ``<base_dir>/<name>.parquet``."""
    reader = spark.read
    if name in FIXED_SCHEMAS:
        reader = reader.schema(FIXED_SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))
