"""How orders move from one event to the next.

The log is cut into ranges of ``seq``, so a window holds one range of one order and a hot
order is split. Where an order goes on in a later range, the step between the two comes from
a small table of each range's first and last event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.operators.matching import distinct_seq
from tillwatch.operators.reconcile import seq_chunk


def order_steps(events: DataFrame, n_chunks: int | None = None) -> DataFrame:
    """``order_id, before, after``: each event (``event_type, event_time``) with the one before it in its order."""
    chunk = seq_chunk(events, None, n_chunks)
    rows = distinct_seq(events.select("order_id", "seq", "event_type", "event_time")).select(
        "order_id", "seq", (F.lit(0).cast("bigint") if chunk is None else chunk).alias("chunk"),
        F.struct("event_type", "event_time").alias("event"))
    inside = Window.partitionBy("order_id", "chunk").orderBy("seq")
    steps = rows.select("order_id", F.lag("event").over(inside).alias("before"), F.col("event").alias("after"))
    if chunk is not None:
        ends = rows.groupBy("order_id", "chunk").agg(F.min_by("event", "seq").alias("first"),
                                                     F.max_by("event", "seq").alias("last"))
        across = Window.partitionBy("order_id").orderBy("chunk")
        steps = steps.union(ends.select("order_id", F.lag("last").over(across), "first"))
    return steps.where(F.col("before").isNotNull())


def event_transitions(events: DataFrame, n_chunks: int | None = None) -> DataFrame:
    """Per pair of consecutive event types: how often, in how many orders, how often back in event
    time, and the mean gap in seconds."""
    gap = F.col("after.event_time").cast("decimal(20,0)") - F.col("before.event_time").cast("decimal(20,0)")
    steps = order_steps(events, n_chunks).select(
        "order_id", F.col("before.event_type").alias("from_type"), F.col("after.event_type").alias("to_type"),
        gap.alias("gap"))
    per_order = steps.groupBy("from_type", "to_type", "order_id").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("gap") < 0, 1)).alias("back"), F.sum("gap").alias("gap"))
    return per_order.groupBy("from_type", "to_type").agg(
        F.sum("n").alias("transitions"), F.count(F.lit(1)).alias("orders"), F.sum("back").alias("backwards"),
        (F.sum(F.col("gap").cast("decimal(38,0)")).cast("double") / F.sum("n")).alias("mean_gap_s"))
