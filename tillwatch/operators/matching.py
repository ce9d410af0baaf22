"""One-answer-per-order matching of each order's first create with its first pay.

Where the monitor's state machine can report an order several times, these
operators put every order that has a create or a pay in exactly one group:
paid on time, paid late, unpaid, paid without create, or paid before create.
All of them come from one partial-aggregated ``groupBy(order_id)``, so a hot
order costs one combined row per map task, not a shuffle of its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch import schemas as S
from tillwatch.operators.reconcile import lifecycle_rows

PAID_ON_TIME = "paid_on_time"
PAID_LATE = "paid_late"
UNPAID = "unpaid"
PAY_WITHOUT_ORDER = "pay_without_order"
PAY_BEFORE_ORDER = "pay_before_order"


def distinct_seq(events: DataFrame) -> DataFrame:
    """One row per delivered event. Rows sharing ``seq`` are identical copies, so a
    distinct over the projected columns keeps one per seq; project first. Being keyed
    on the whole row, it stays a hash aggregation whatever the column types."""
    return events.distinct()


def first_create_and_pay(events: DataFrame, with_tx: bool = False, with_counts: bool = False) -> DataFrame:
    """Per order: seq and event_time of its first create (``c_seq``, ``c_time``) and first
    pay (``p_seq``, ``p_time``) by seq.

    With ``with_tx`` it also carries ``p_tx``, the first pay's tx_id; a string value
    makes Spark aggregate by sorting, so it is only taken when asked for. With
    ``with_counts`` it carries ``creates`` and ``pays``, which count copies of a row once
    and so cost a shuffle of all rows; the firsts are the same with copies as without.
    """
    cols = ["seq", "order_id", "event_type", "event_time"] + (["tx_id"] if with_tx else [])
    rows = lifecycle_rows(events).select(*cols)
    is_c = F.col("event_type") == "create"
    c_key, p_key = F.when(is_c, F.col("seq")), F.when(~is_c, F.col("seq"))
    aggs = [F.min(c_key).alias("c_seq"), F.min_by("event_time", c_key).alias("c_time"),
            F.min(p_key).alias("p_seq"), F.min_by("event_time", p_key).alias("p_time")]
    if with_counts:
        rows = distinct_seq(rows)
        aggs += [F.sum(is_c.cast("long")).alias("creates"), F.sum((~is_c).cast("long")).alias("pays")]
    if with_tx:
        aggs.append(F.min_by("tx_id", p_key).alias("p_tx"))
    return rows.groupBy("order_id").agg(*aggs)


def _before_deadline(p_time: Column, c_time: Column, timeout_s: int) -> Column:
    # p < c + timeout, compared without 64-bit overflow
    return p_time.cast("decimal(20,0)") < c_time.cast("decimal(20,0)") + F.lit(timeout_s)


def match_group(timeout_s: int = S.PAYMENT_TIMEOUT_S) -> Column:
    """The one group an order falls in, from the ``c_seq, c_time, p_seq, p_time`` columns."""
    has_c, has_p = F.col("c_seq").isNotNull(), F.col("p_seq").isNotNull()
    both = has_c & has_p
    create_first = both & (F.col("c_seq") < F.col("p_seq"))
    return (F.when(create_first & _before_deadline(F.col("p_time"), F.col("c_time"), timeout_s), PAID_ON_TIME)
             .when(create_first, PAID_LATE)
             .when(both, PAY_BEFORE_ORDER)
             .when(has_c, UNPAID)
             .when(has_p, PAY_WITHOUT_ORDER))


def classified_orders(events: DataFrame, timeout_s: int = S.PAYMENT_TIMEOUT_S, with_tx: bool = False,
                      with_counts: bool = False) -> DataFrame:
    return first_create_and_pay(events, with_tx, with_counts).withColumn("grp", match_group(timeout_s))


def _paid_columns(df: DataFrame, extra=()) -> DataFrame:
    return df.select(
        "order_id",
        F.col("c_time").alias("create_time"),
        F.col("p_time").alias("pay_time"),
        (F.col("p_time") - F.col("c_time")).alias("latency_s"),
        F.col("p_tx").alias("tx_id"),
        *extra)


def orders_paid_on_time(events: DataFrame, timeout_s: int = S.PAYMENT_TIMEOUT_S) -> DataFrame:
    """Create, then a first pay strictly before the deadline."""
    return _paid_columns(classified_orders(events, timeout_s, True).where(F.col("grp") == PAID_ON_TIME))


def orders_paid_late(events: DataFrame, timeout_s: int = S.PAYMENT_TIMEOUT_S) -> DataFrame:
    """Create, then a first pay at or after the deadline."""
    return _paid_columns(classified_orders(events, timeout_s, True).where(F.col("grp") == PAID_LATE))


def paid_orders(events: DataFrame, timeout_s: int = S.PAYMENT_TIMEOUT_S) -> DataFrame:
    """Both paid groups together, with an ``on_time`` flag (no tx_id)."""
    df = classified_orders(events, timeout_s).where(F.col("grp").isin(PAID_ON_TIME, PAID_LATE))
    return df.select(
        "order_id", F.col("c_time").alias("create_time"), F.col("p_time").alias("pay_time"),
        (F.col("p_time") - F.col("c_time")).alias("latency_s"),
        (F.col("grp") == PAID_ON_TIME).alias("on_time"))


def orders_unpaid(events: DataFrame, timeout_s: int = S.PAYMENT_TIMEOUT_S) -> DataFrame:
    """Created and never paid, with the payment deadline (epoch seconds)."""
    return classified_orders(events, timeout_s, with_counts=True).where(F.col("grp") == UNPAID).select(
        "order_id",
        F.col("c_time").alias("create_time"),
        (F.col("c_time") + F.lit(timeout_s)).alias("deadline"),
        "creates")


def payments_without_order(events: DataFrame) -> DataFrame:
    """Paid and never created."""
    return classified_orders(events, with_tx=True, with_counts=True).where(F.col("grp") == PAY_WITHOUT_ORDER).select(
        "order_id",
        F.col("p_time").alias("pay_time"),
        F.col("p_tx").alias("tx_id"),
        "pays")


def payments_before_order(events: DataFrame) -> DataFrame:
    """First pay arrived before the first create; flags creates stamped after the pay."""
    return classified_orders(events, with_tx=True).where(F.col("grp") == PAY_BEFORE_ORDER).select(
        "order_id",
        F.col("p_time").alias("pay_time"),
        F.col("c_time").alias("create_time"),
        F.col("p_tx").alias("tx_id"),
        (F.col("c_time") > F.col("p_time")).alias("create_delayed"))


def orders_overdue_as_of(events: DataFrame, as_of_epoch_s: int,
                         timeout_s: int = S.PAYMENT_TIMEOUT_S) -> DataFrame:
    """Orders that, from the rows arrived by ``as_of``, are created, unpaid and past their deadline."""
    known = events.where(F.col("arrived_at") <= F.timestamp_seconds(F.lit(as_of_epoch_s)))
    unpaid = classified_orders(known, timeout_s).where(F.col("grp") == UNPAID)
    due = unpaid.select("order_id", F.col("c_time").alias("create_time"), (F.col("c_time") + timeout_s).alias("deadline"))
    return due.where(F.col("deadline") <= F.lit(as_of_epoch_s)).select(
        "order_id", "create_time", "deadline",
        (F.lit(as_of_epoch_s) - F.col("deadline")).alias("overdue_s"))
