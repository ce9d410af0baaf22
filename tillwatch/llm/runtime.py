"""What the corpus operators share: session settings, and Python tasks that leave ids as they are."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.session import configure, ship_library

# Texts differ in length a thousandfold, so the rows handed to Python at once are bounded by number and by size.
BATCH_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "4000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(16 << 20),
}


def prepare(spark: SparkSession) -> None:
    """Apply the settings that the corpus jobs rely on to a live session."""
    configure(spark)
    ship_library(spark)
    for key, value in BATCH_CONF.items():
        spark.conf.set(key, value)


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))


def map_texts(texts: DataFrame, start: Callable[[], Callable], schema: str) -> DataFrame:
    """Rows that Python makes of ``texts`` (a column ``id`` and others), each with the id of its source row.

    Each task calls ``start()`` once. What it returns gets every Arrow batch and gives the sources' places in
    the batch (None: every row once, in order) and the result's columns by name. Ids never become Python or
    pandas values, which cannot hold large ones beside a null.
    """
    def run(batches):
        describe = start()
        for batch in batches:
            places, columns = describe(batch)
            ids = batch.column("id")
            ids = ids if places is None else ids.take(pa.array(places, pa.int64()))
            yield pa.RecordBatch.from_pydict({"id": ids, **columns})

    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, {schema}")
