"""Starts the live monitor from a finished log instead of streaming the log through it.

What the basic monitor remembers of an order after a log depends only on the rows since the order
was last quiet, that is since the watermark had passed every timer its earlier rows could set.
Quiet points come from one row per order and ingest batch; only rows after an order's last one are
applied one by one. Most orders are quiet at the end of the log and leave nothing but their highest
sequence number, by which copies of old rows are known.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch import schemas as S
from tillwatch.functions.arith import wrap_affine
from tillwatch.session import saved
from tillwatch.streaming.monitor import NO_WATERMARK, OrderState

OPEN_STATE = ("order_id long, paid boolean, timer long, max_seq long, pending_t array<long>, pending_wb array<long>")


def _rows_since_quiet(rows: DataFrame, watermark: int) -> DataFrame:
    """Rows of orders with open timers, from the first ingest batch on that can still matter."""
    timer = F.when(F.col("event_type") == "create", wrap_affine(F.col("event_time"), S.PAYMENT_TIMEOUT_S, 1000)).otherwise(
        wrap_affine(F.col("event_time"), 0, 1000))
    # A timer fires once the watermark has reached it and has risen since it was set.
    passed = F.greatest(timer, F.col("w_before") + 1)
    batches = saved(rows.groupBy("order_id", "batch_no", "w_before").agg(F.max(passed).alias("passed")), "order-batches")
    still_open = batches.groupBy("order_id").agg(F.max("passed").alias("last")).where(F.col("last") > watermark)
    earlier = Window.partitionBy("order_id").orderBy("batch_no").rowsBetween(Window.unboundedPreceding, -1)
    quiet = F.coalesce(F.max("passed").over(earlier) <= F.col("w_before"), F.lit(True))
    since = (batches.join(still_open, "order_id", "left_semi").withColumn("quiet", quiet).where("quiet")
                    .groupBy("order_id").agg(F.max("batch_no").alias("since")))
    return rows.join(since, "order_id").where("batch_no >= since")


def _apply_rows(watermark: int):
    """Applies rows in order, holding one order's state at a time, however many rows it has."""
    def run(batches):
        order, state = None, None

        def result(states):
            columns = zip(*[(o, *s.to_row()) for o, s in states]) if states else [[]] * 6
            types = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)],
                                              ["order_id", "paid", "timer", "max_seq", "pending_t", "pending_wb"])

        for batch in batches:
            done = []
            for order_id, seq, kind, time, before in zip(*[batch.column(c).to_pylist() for c in (
                    "order_id", "seq", "event_type", "event_time", "w_before")]):
                if state is None or order_id != order:
                    if state is not None:
                        done.append((order, state))
                    order, state = order_id, OrderState(delay_aware=False)
                if state.max_seq is not None and seq <= state.max_seq:
                    continue  # a copy
                state.fire(before)
                state.apply(kind, time, before)
                state.max_seq = seq
            for _, s in done:
                s.fire(watermark)
            yield result(done)
        if state is not None:
            state.fire(watermark)
            yield result([(order, state)])
    return run


def state_after(events: DataFrame, watermarks: DataFrame) -> DataFrame:
    """The basic monitor's state of every order after all of ``events``: ``order_id, paid, timer, max_seq,
    pending_t, pending_wb``. ``watermarks`` has ``batch_no, w_before, w_after``."""
    last = watermarks.join(events.agg(F.max("batch_no").alias("batch_no")), "batch_no").first()
    watermark = last["w_after"] if last else NO_WATERMARK
    rows = events.where(F.col("event_type").isin("create", "pay")).join(watermarks, "batch_no").select(
        "order_id", "seq", "event_type", "event_time", "batch_no", F.coalesce("w_before", F.lit(NO_WATERMARK)).alias("w_before"))
    in_order = (_rows_since_quiet(rows, watermark).select("order_id", "seq", "event_type", "event_time", "w_before")
                .repartition("order_id").sortWithinPartitions("order_id", "seq"))
    left = saved(in_order.mapInArrow(_apply_rows(watermark), OPEN_STATE), "open-orders").drop("max_seq")
    seen = rows.groupBy("order_id").agg(F.max("seq").alias("max_seq"))
    none = F.array().cast("array<long>")
    return seen.join(left, "order_id", "left").select(
        "order_id", F.coalesce("paid", F.lit(False)).alias("paid"), F.coalesce("timer", F.lit(0)).cast("long").alias("timer"),
        "max_seq", F.coalesce("pending_t", none).alias("pending_t"), F.coalesce("pending_wb", none).alias("pending_wb"))
