"""Serving a finished table as a file stream, in ingest-batch order.

The table lands in legs: consecutive ranges of its ordering column, each appended to the
folder that the stream reads, by as many tasks as the range needs. The stream takes in a leg
as one micro-batch, in which the order of files does not matter, and stops. The next leg
resumes it from its checkpoint.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows of a leg, which bounds what a stateful operator is handed for one key at a time.
ROWS_PER_LEG = 20_000_000
# Rows of a landed file. A file is read by one task, so a leg needs several for every core.
ROWS_PER_FILE = 500_000
# At least one restart from the checkpoint is part of every replay.
MIN_LEGS = 2


def consecutive_ranges(df: DataFrame, order: Column, n: int) -> list[Column]:
    """Conditions that cut ``df`` into up to ``n`` ranges of about equal size; rows without a place come first."""
    quantiles = df.select(order.alias("o")).approxQuantile("o", [i / n for i in range(1, n)], 0.001)
    cuts = sorted({math.floor(q) for q in quantiles})
    if not cuts:
        return [F.lit(True)]
    return [order.isNull() | (order <= cuts[0]),
            *[(order > low) & (order <= high) for low, high in zip(cuts, cuts[1:])],
            order > cuts[-1]]


def replay(table: DataFrame, order: Column, landing: str, run_leg: Callable[[], None],
           closing: DataFrame | None = None) -> None:
    """Land ``table`` leg by leg and call ``run_leg`` after each; ``closing`` rows join the last leg.

    The range conditions reach the Parquet scan, so a leg of a table in arrival order reads only its own row groups.
    """
    legs = consecutive_ranges(table, order, max(MIN_LEGS, -(-table.count() // ROWS_PER_LEG)))
    for leg in legs:
        table.where(leg).write.option("maxRecordsPerFile", ROWS_PER_FILE).mode("append").parquet(landing)
        if closing is not None and leg is legs[-1]:
            closing.write.mode("append").parquet(landing)
        run_leg()
