"""Newline-delimited text as a table or a stream: one row per line, column ``value``.

A replayable, partitioned replacement for a single socket reader: producers append
files to a folder, batch jobs read the folder, live jobs read it as a stream. Only a line
feed ends a line; one carriage return directly before it belongs to the line end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def ingest_lines(spark: SparkSession, path: str, streaming: bool = False,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read text files under ``path`` as rows of ``value STRING``, in batch or as a stream."""
    reader = (spark.readStream if streaming else spark.read).option("lineSep", "\n")
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path).withColumn("value", F.regexp_replace("value", r"\r\z", ""))
