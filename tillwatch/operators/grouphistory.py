"""The history of each order's matching group: which group it was in, from when to when.

With the periods as a table, the orders that were unpaid (or paid late, ...) at any past moment are
a filter, where matching again would read the whole log up to that moment.

An order's group changes only when a create or a pay arrives that comes before all known ones in the
log. Such rows are found in two steps, first within each hour of arrival and then over the order, so
an order with a large share of the log is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch import schemas as S
from tillwatch.functions.temporal import US_PER_HOUR, US_PER_SECOND
from tillwatch.operators.matching import PAY_WITHOUT_ORDER, UNPAID, match_group
from tillwatch.operators.reconcile import lifecycle_rows


def _known_firsts(events: DataFrame) -> DataFrame:
    """Per order and instant at which they change: the first create and first pay known from then on
    (``c_seq, c_time, p_seq, p_time``), with ``at``, the instant in microseconds."""
    rows = lifecycle_rows(events).where(F.col("arrived_at").isNotNull()).select(
        "order_id", "event_type", "seq", "event_time", F.unix_micros("arrived_at").alias("at"))
    hour = F.floor(F.col("at") / F.lit(US_PER_HOUR))
    earlier = (Window.partitionBy("order_id", "event_type", hour).orderBy("at", "seq")
                     .rowsBetween(Window.unboundedPreceding, -1))
    lowest = F.min("seq").over(earlier)
    leading = rows.withColumn("lowest", lowest).where(F.col("lowest").isNull() | (F.col("seq") < F.col("lowest")))

    row, is_create = F.struct("seq", "event_time"), F.col("event_type") == "create"
    changes = leading.groupBy("order_id", "at").agg(F.min(F.when(is_create, row)).alias("c"),
                                                    F.min(F.when(~is_create, row)).alias("p"))
    so_far = Window.partitionBy("order_id").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return changes.select("order_id", "at", F.min("c").over(so_far).alias("c"), F.min("p").over(so_far).alias("p")).select(
        "order_id", "at", F.col("c.seq").alias("c_seq"), F.col("c.event_time").alias("c_time"),
        F.col("p.seq").alias("p_seq"), F.col("p.event_time").alias("p_time"))


def _not_before(second: Column, at: Column) -> Column:
    """The later of an epoch second and an instant, in microseconds; NULL for a second beyond all timestamps."""
    is_later = second > F.floor(at / F.lit(US_PER_SECOND))
    return F.when(is_later, F.try_multiply(second, F.lit(US_PER_SECOND))).when(~is_later, at)


def group_history(events: DataFrame, timeout_s: int = S.PAYMENT_TIMEOUT_S) -> DataFrame:
    """Longest unbroken periods of each order in one group: ``order_id, grp, valid_from, valid_to``.

    A period starts with ``valid_from`` and ends before ``valid_to``, which is NULL if it still holds when
    the last row of the log arrives. An order is unpaid from its payment deadline on, and a pay lacks an
    order from its own time on; until then such an order is in no group. Copies of a row count once.
    """
    last = events.agg(F.max(F.unix_micros("arrived_at")).alias("us")).first()["us"]
    in_order = Window.partitionBy("order_id").orderBy("at")
    known = _known_firsts(events).select("*", match_group(timeout_s).alias("grp"), F.lead("at").over(in_order).alias("until"))
    start = (F.when(F.col("grp") == UNPAID, _not_before(F.try_add("c_time", F.lit(timeout_s)), F.col("at")))
              .when(F.col("grp") == PAY_WITHOUT_ORDER, _not_before(F.col("p_time"), F.col("at")))
              .otherwise(F.col("at")))
    held = known.select("order_id", "grp", start.alias("at"), "until").where(
        (F.col("at") <= F.lit(last)) & (F.col("until").isNull() | (F.col("at") < F.col("until"))))

    # Neighbouring stretches in the same group are one period.
    goes_on = (F.lag("grp").over(in_order) == F.col("grp")) & (F.lag("until").over(in_order) == F.col("at"))
    numbered = held.withColumn("starts", F.when(goes_on, 0).otherwise(1)).withColumn("period", F.sum("starts").over(in_order))
    return numbered.groupBy("order_id", "period", "grp").agg(F.min("at").alias("at"), F.max_by("until", "at").alias("until")).select(
        "order_id", "grp", F.timestamp_micros("at").alias("valid_from"), F.timestamp_micros("until").alias("valid_to"))


def in_group_at(periods: DataFrame, grp: str, instant: Column) -> DataFrame:
    """The orders that were in ``grp`` at an instant, from the table of periods."""
    return periods.where((F.col("grp") == grp) & (F.col("valid_from") <= instant)
                         & (F.col("valid_to").isNull() | (F.col("valid_to") > instant))).select("order_id")
