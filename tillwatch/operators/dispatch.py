"""Delivery plan: which paid orders still stand, from which store, and when their delivery slot begins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.temporal import US_PER_DAY, at_time_of_day, wall_clock_to_instant
from tillwatch.operators.matching import PAID_ON_TIME, PAY_BEFORE_ORDER, classified_orders


def dispatch_plan(events: DataFrame, order_times: DataFrame, stores: DataFrame) -> DataFrame:
    """One row per order to deliver: ``order_id, store_id, promised_on, slot_start``.

    An order is delivered if it was paid in time, or paid before its create arrived, and never cancelled or
    refunded. Its earliest time record counts. Without a known store, date or slot it stays in the plan with
    no start, so that somebody looks at it.
    """
    paid = classified_orders(events).where(F.col("grp").isin(PAID_ON_TIME, PAY_BEFORE_ORDER)).select("order_id")
    withdrawn = events.where(F.col("event_type").isin("cancel", "refund")).select("order_id").distinct()
    records = order_times.groupBy("order_id").agg(
        *[F.min_by(c, "rec_id").alias(c) for c in ("store_id", "promised_on", "slot_start_us")])
    known = stores.select(F.col("store_id").alias("known_store"), "zone")
    slot = F.when(F.col("slot_start_us").between(0, US_PER_DAY - 1), F.col("slot_start_us"))
    return (paid.join(withdrawn, "order_id", "left_anti").join(records, "order_id")
                .join(known, F.col("store_id") == F.col("known_store"), "left")
                .select("order_id", F.col("known_store").alias("store_id"), "promised_on",
                        wall_clock_to_instant(at_time_of_day(F.col("promised_on"), slot), F.col("zone")).alias("slot_start")))
