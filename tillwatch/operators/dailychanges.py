"""Nightly reconciliation that reads only the new day: what its rows change in the outcomes reported so far.

A day's run starts from what the run before it saved of each open order: its last create or pay, unless
that row settled the order, and the timers still pending. The last row alone decides how the order goes
on, so it is put before the day's rows and the finished-log reconciliation runs over those few. Settled
orders leave nothing behind.

A store folder holds ``days`` (one folder for each attempt at a day) and ``finished``, which names the
attempt that counts. A run that was stopped leaves an attempt that nothing names, and its day is worked
out again.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch import schemas as S
from tillwatch.functions.temporal import US_PER_DAY
from tillwatch.operators.reconcile import last_timer_changes, lifecycle_rows, row_effects
from tillwatch.session import scratch_path

FINISHED = "day_no int, place string"
# Each pending timer is a row with its time in ms as ``val``. The one that the order's last row set also has that row (is_pay, t).
# Stores made by earlier versions keep the last row apart, without ``val``.
STATE = "order_id long, val long, is_pay boolean, t long"
# What the day did to each timer, beside the state: outcomes emitted, whether it was reported as due before, the last row before.
DAY = "paid long, paid_late long, was_due boolean, was_pay boolean"
CHANGES = "day date, order_id long, status string, change long"


def _finished_days(spark: SparkSession, store: str) -> dict[int, str]:
    path = os.path.join(store, "finished")
    spark.createDataFrame([], FINISHED).write.mode("ignore").parquet(path)
    return {r.day_no: r.place for r in spark.read.schema(FINISHED).parquet(path).collect()}


def _day_end(day_no: int) -> int:
    return (day_no + 1) * US_PER_DAY // 1000


def _next_state(before: DataFrame, effects: DataFrame, first_seq: int, previous: int | None) -> DataFrame:
    """The timers after the day's rows, and those that the rows took away, without ``val``."""
    # Other timers than those of last rows join as rows that set them before the day.
    known = before.where("val is not null and is_pay is null").select(
        "order_id", F.lit(first_seq - 1).alias("seq"), F.col("val").alias("v"),
        *[F.lit(False).alias(c) for c in ("is_last", f"e_{S.BASIC.name}", f"noop_{S.BASIC.name}")])
    earlier, status = F.col("seq") < first_seq, F.col(f"status_{S.BASIC.name}")
    goes_on = F.col("is_last") & ~F.col(f"e_{S.BASIC.name}")
    timers = last_timer_changes(
        effects.unionByName(known, allowMissingColumns=True), [S.BASIC],
        *[F.max(F.when(goes_on, F.col(c))).alias(c) for c in ("is_pay", "t")],
        *[F.count_if(status == s).alias(s) for s in (S.PAID, S.PAID_LATE)],
        F.max(earlier).alias("was_set"), F.max(F.when(earlier, F.col("is_pay"))).alias("was_pay"))
    was_due = F.col("was_set") & (F.col("val") <= _day_end(previous)) if previous is not None else F.lit(False)
    return timers.select("order_id", F.when(F.col(f"is_add_{S.BASIC.name}"), F.col("val")).alias("val"), "is_pay", "t",
                         S.PAID, S.PAID_LATE, F.coalesce(was_due, F.lit(False)).alias("was_due"), "was_pay")


def _changes(state: DataFrame, day_no: int) -> DataFrame:
    """What changed in the orders' outcomes, with the timers due by the end of the day fired: the first of a paid
    order lacks its create, others are unpaid."""
    state = state.withColumn("due", F.coalesce(F.col("val") <= _day_end(day_no), F.lit(False)))
    # Most open orders only wait: their last create and its timer are as they were reported.
    waits = ~F.col("is_pay") & ~F.col("was_pay") & (F.col("due") == F.col("was_due")) & (F.col(S.PAID) + F.col(S.PAID_LATE) == 0)
    orders = state.where(~F.coalesce(waits, F.lit(False))).groupBy("order_id").agg(
        F.sum(S.PAID).alias(S.PAID), F.sum(S.PAID_LATE).alias(S.PAID_LATE),
        (F.count_if("due") - F.count_if("was_due")).alias("fired"),
        *[F.coalesce(F.max(pay) & F.max(due), F.lit(False)).cast("long").alias(lone)
          for pay, due, lone in (("is_pay", "due", "lone"), ("was_pay", "was_due", "was_lone"))])
    lone = F.col("lone") - F.col("was_lone")
    changes = {S.PAID: F.col(S.PAID), S.PAID_LATE: F.col(S.PAID_LATE), S.PAY_WITHOUT_CREATE: lone, S.UNPAID: F.col("fired") - lone}
    return orders.select("order_id", F.inline(F.array(*[
        F.struct(F.lit(status).alias("status"), n.alias("change")) for status, n in changes.items()]))).where("change != 0")


def _add_day(events: DataFrame, store: str, day, previous: tuple[int, str] | None, chunk_rows: int | None) -> str:
    """Work out one day from its rows and the state saved by the previous one; returns the attempt's place."""
    spark = events.sparkSession
    rows = events.where(F.col("day_no") == day.day_no).select("order_id", "seq", "event_type", "event_time")
    before = (spark.read.schema(STATE).parquet(os.path.join(store, "days", previous[1], "state")) if previous
              else spark.createDataFrame([], STATE))
    carried = before.where("is_pay is not null").select("order_id", F.lit(day.lo - 1).alias("seq"),
                                                        F.when(F.col("is_pay"), "pay").otherwise("create"), "t")
    effects = row_effects(rows.union(carried), [S.BASIC], chunk_rows=chunk_rows, stats=(day.lo - 1, day.hi, day.n))

    place = f"{day.day_no}-{uuid.uuid4().hex[:12]}"
    folder = os.path.join(store, "days", place)
    _next_state(before, effects, day.lo, previous and previous[0]).write.parquet(os.path.join(folder, "state"))
    changes = _changes(spark.read.schema(f"{STATE}, {DAY}").parquet(os.path.join(folder, "state")), day.day_no)
    changes.select(F.date_from_unix_date(F.lit(day.day_no)).alias("day"), "order_id", "status", "change").write.parquet(
        os.path.join(folder, "changes"))
    return place


def report_new_days(events: DataFrame, store: str, chunk_rows: int | None = None) -> None:
    """Add to ``store`` the outcome changes of every UTC day of arrival that came after those it has.

    Run it once a day is complete: rows that turn up later for a finished day are not looked at. Copies of
    a row count once. Outcomes are those of the basic profile, with timers fired up to the end of the day.
    """
    spark = events.sparkSession
    finished = _finished_days(spark, store)
    previous = max(finished.items(), default=None)
    if previous:
        events = events.where(F.col("arrived_at") >= F.timestamp_micros(F.lit((previous[0] + 1) * US_PER_DAY)))
    day_no = F.floor(F.unix_micros("arrived_at") / F.lit(US_PER_DAY)).cast("int")
    days = (events.where("arrived_at is not null").groupBy(day_no.alias("day_no"))
                  .agg(F.min("seq").alias("lo"), F.max("seq").alias("hi"), F.count(F.lit(1)).alias("n")).collect())
    # One folder for each day, so that a day's run reads its own rows only.
    by_day = scratch_path(spark, "events-by-day")
    (lifecycle_rows(events.where("arrived_at is not null")).select("order_id", "seq", "event_type", "event_time", day_no.alias("day_no"))
        .write.partitionBy("day_no").parquet(by_day))
    events = spark.read.schema("order_id long, seq long, event_type string, event_time long, day_no int").parquet(by_day)
    for day in sorted(days):
        place = _add_day(events, store, day, previous, chunk_rows)
        spark.range(0, 1, 1, 1).select(F.lit(day.day_no).alias("day_no"), F.lit(place).alias("place")).write.mode("append").parquet(
            os.path.join(store, "finished"))
        previous = (day.day_no, place)


def outcome_changes(spark: SparkSession, store: str) -> DataFrame:
    """All changes reported so far: ``day, order_id, status, change``. Their sum up to a day is that day's count."""
    places = [os.path.join(store, "days", p, "changes") for p in _finished_days(spark, store).values()]
    return spark.read.schema(CHANGES).parquet(*places) if places else spark.createDataFrame([], CHANGES)
