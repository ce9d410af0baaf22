"""Dashboards built on the reconciliation outcomes and the matching groups."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch import schemas as S
from tillwatch.functions.temporal import epoch_day, epoch_instant
from tillwatch.operators import matching as M
from tillwatch.operators.matching import distinct_seq
from tillwatch.operators.reconcile import lifecycle_rows, order_outcomes, order_outcomes_by_profile


def order_first_day(events: DataFrame) -> DataFrame:
    """Per order: UTC date of the event time of its first create-or-pay row by seq."""
    return (lifecycle_rows(events).groupBy("order_id")
            .agg(F.min_by("event_time", "seq").alias("t"))
            .select("order_id", epoch_day(F.col("t")).alias("day")))


def outcome_counts_daily(events: DataFrame, profile="basic", **kw) -> DataFrame:
    """Per first-event day and status: emitted outcomes and distinct orders."""
    per = order_outcomes(events, profile, **kw).groupBy("order_id", "status").agg(F.count(F.lit(1)).alias("n"))
    return (per.join(order_first_day(events), "order_id")
               .groupBy("day", "status")
               .agg(F.sum("n").alias("outcomes"), F.count(F.lit(1)).alias("orders")))


def lower_median_by(df: DataFrame, key: str, value: str) -> DataFrame:
    """Exact lower median (value at rank ceil(n/2)) of ``value`` per ``key``.

    Works on the ``(key, value)`` histogram, so its window holds one row per
    distinct value of a key rather than every row.
    """
    hist = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(key).orderBy(value)
    hist = hist.select(key, value, "n",
                       F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
                       F.sum("n").over(Window.partitionBy(key)).alias("total"))
    return (hist.where((F.col("cum") >= F.ceil(F.col("total") / 2)) & (F.col("cum") - F.col("n") < F.ceil(F.col("total") / 2)))
                .select(key, F.col(value).alias("median")))


def payment_latency_daily(events: DataFrame, timeout_s: int = S.PAYMENT_TIMEOUT_S) -> DataFrame:
    """Per creation day: paid orders, on time and late, and create-to-pay latency statistics."""
    paid = M.paid_orders(events, timeout_s).withColumn("day", epoch_day(F.col("create_time")))
    stats = paid.groupBy("day").agg(
        F.count(F.lit(1)).alias("paid_orders"),
        F.count(F.when(F.col("on_time"), 1)).alias("on_time"),
        F.count(F.when(~F.col("on_time"), 1)).alias("late"),
        F.avg("latency_s").alias("mean_latency_s"),
        F.max("latency_s").alias("max_latency_s"))
    med = lower_median_by(paid, "day", "latency_s")
    return stats.join(med, "day").select(
        "day", "paid_orders", "on_time", "late", "mean_latency_s",
        F.col("median").alias("median_latency_s"), "max_latency_s")


def payment_latency_quantiles(events: DataFrame, quantiles=(0.5, 0.9, 0.99),
                              accuracy: int = 10_000, timeout_s: int = S.PAYMENT_TIMEOUT_S) -> DataFrame:
    """Approximate latency quantiles over all paid orders, one pass (rank error ~1/accuracy)."""
    paid = M.paid_orders(events, timeout_s)
    qs = list(quantiles)
    arr = paid.agg(F.percentile_approx("latency_s", qs, accuracy).alias("v"))
    return arr.select(F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"),
                                            F.col("v").alias("latency_s")))) \
        .select(F.col("quantile").cast("double"), F.col("latency_s").cast("long")) \
        .where(F.col("latency_s").isNotNull())


def conversion_rate_daily(events: DataFrame, timeout_s: int = S.PAYMENT_TIMEOUT_S) -> DataFrame:
    """Per day of the first create: created orders and the share in each matching group."""
    df = M.classified_orders(events, timeout_s).where(F.col("c_seq").isNotNull())
    g = F.col("grp")
    out = df.groupBy(epoch_day(F.col("c_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("created"),
        F.count(F.when(g == M.PAID_ON_TIME, 1)).alias("on_time"),
        F.count(F.when(g == M.PAID_LATE, 1)).alias("late"),
        F.count(F.when(g == M.UNPAID, 1)).alias("unpaid"),
        F.count(F.when(g == M.PAY_BEFORE_ORDER, 1)).alias("pay_first"))
    return out.withColumn("on_time_rate", F.col("on_time") / F.col("created"))


def order_lifecycle_summary(events: DataFrame, timeout_s: int = S.PAYMENT_TIMEOUT_S) -> DataFrame:
    """One line per order: event counts by type, first and last event time, matching group."""
    rows = distinct_seq(events.select("seq", "order_id", "event_type", "event_time"))
    is_c = F.coalesce(F.col("event_type") == "create", F.lit(False))
    is_p = F.coalesce(F.col("event_type") == "pay", F.lit(False))
    c_key, p_key = F.when(is_c, F.col("seq")), F.when(is_p, F.col("seq"))
    per = rows.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(is_c, 1)).alias("creates"),
        F.count(F.when(is_p, 1)).alias("pays"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        F.min(c_key).alias("c_seq"), F.min_by("event_time", c_key).alias("c_time"),
        F.min(p_key).alias("p_seq"), F.min_by("event_time", p_key).alias("p_time"))
    return per.select(
        "order_id", "events", "creates", "pays",
        (F.col("events") - F.col("creates") - F.col("pays")).alias("others"),
        "first_event", "last_event", M.match_group(timeout_s).alias("grp"))


def unpaid_rate_by_store(events: DataFrame, order_times: DataFrame, stores: DataFrame,
                         timeout_s: int = S.PAYMENT_TIMEOUT_S) -> DataFrame:
    """Per store: created orders and the share that ended unpaid."""
    order_store = (order_times.groupBy("order_id")
                   .agg(F.min_by("store_id", "rec_id").alias("store_id"))
                   .where(F.col("store_id").isNotNull()))
    created = M.classified_orders(events, timeout_s).where(F.col("c_seq").isNotNull()).select("order_id", "grp")
    dim = stores.select("store_id", "store_name")
    df = created.join(order_store, "order_id").join(dim, "store_id")
    out = df.groupBy("store_id", "store_name").agg(
        F.count(F.lit(1)).alias("created"),
        F.count(F.when(F.col("grp") == M.UNPAID, 1)).alias("unpaid"))
    return out.withColumn("unpaid_rate", F.col("unpaid") / F.col("created"))


def unpaid_orders_by_zone_hour(events: DataFrame, order_times: DataFrame, stores: DataFrame,
                               timeout_s: int = S.PAYMENT_TIMEOUT_S) -> DataFrame:
    """Unpaid orders by their store's time zone and the local hour of the first create. Orders
    without a known store are counted together under NULL."""
    order_store = order_times.groupBy("order_id").agg(F.min_by("store_id", "rec_id").alias("store_id"))
    unpaid = M.classified_orders(events, timeout_s).where(F.col("grp") == M.UNPAID).select("order_id", "c_time")
    df = (unpaid.join(order_store, "order_id", "left")
                .join(stores.select("store_id", "zone"), "store_id", "left"))
    hour = F.hour(F.convert_timezone(F.lit("UTC"), "zone", epoch_instant(F.col("c_time")).cast("timestamp_ntz")))
    return df.groupBy("zone", hour.alias("hour")).agg(F.count(F.lit(1)).alias("unpaid"))


def refunds_due(events: DataFrame, timeout_s: int = S.PAYMENT_TIMEOUT_S) -> DataFrame:
    """Orders with more payments than refunds and the one payment that the shop may keep.

    Pays of an order that share a transaction id are one payment; a pay without an id is one of
    its own. A payment may be kept if the order exists and was not paid late.
    """
    rows = distinct_seq(events.where(F.col("event_type").isin("create", "pay", "refund"))
                              .select("seq", "order_id", "event_type", "event_time", "tx_id"))
    is_p, is_c = F.col("event_type") == "pay", F.col("event_type") == "create"
    c_key, p_key = F.when(is_c, F.col("seq")), F.when(is_p, F.col("seq"))
    tx = F.when(is_p & (F.col("tx_id") != ""), F.col("tx_id"))
    # First by transaction, so that an order's payments are never gathered in one row.
    per_tx = rows.groupBy("order_id", tx.alias("tx")).agg(
        F.count(F.when(is_p, 1)).alias("pays"), F.count(F.when(F.col("event_type") == "refund", 1)).alias("refunds"),
        F.min(c_key).alias("c_seq"), F.min_by("event_time", c_key).alias("c_time"),
        F.min(p_key).alias("p_seq"), F.min_by("event_time", p_key).alias("p_time"))
    per = per_tx.groupBy("order_id").agg(
        F.sum(F.when(F.col("tx").isNull(), F.col("pays")).otherwise(1)).alias("payments"),
        F.sum("refunds").alias("refunds"),
        F.min_by("c_time", "c_seq").alias("c_time"), F.min("c_seq").alias("c_seq"),
        F.min_by("p_time", "p_seq").alias("p_time"), F.min("p_seq").alias("p_seq"))
    per = per.withColumn("grp", M.match_group(timeout_s))
    kept = F.when(F.col("grp").isin(M.PAID_ON_TIME, M.PAY_BEFORE_ORDER), 1).otherwise(0)
    return per.select("order_id", "grp", "payments", "refunds",
                      (F.col("payments") - F.col("refunds") - kept).alias("due")).where("due > 0")


def outcomes_by_source(outcomes: DataFrame, carried: DataFrame) -> DataFrame:
    """Per source and status: the orders the source carried, those that received the status, and
    how often. ``carried`` holds each pair ``source, order_id`` once; an order counts in full at
    every source that carried it."""
    per_order = outcomes.groupBy("order_id", "status").agg(F.count(F.lit(1)).alias("n"))
    found = carried.join(per_order, "order_id").groupBy("source", "status").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("n").alias("outcomes"))
    totals = carried.groupBy("source").agg(F.count(F.lit(1)).alias("carried"))
    return found.join(totals, "source").select("source", "status", "carried", "orders", "outcomes")


def outcomes_by_side(**sides: DataFrame) -> DataFrame:
    """How often each order receives each status in several ``(order_id, status)`` frames: ``order_id`` and ``<side>_<status>``."""
    rows = reduce(DataFrame.union, [df.select("order_id", "status", F.lit(side).alias("side")) for side, df in sides.items()])
    return rows.groupBy("order_id").agg(*[
        F.count_if((F.col("side") == side) & (F.col("status") == status)).alias(f"{side}_{status}")
        for side in sides for status in S.STATUSES])


def outcome_diff(counts: DataFrame, a: str, b: str) -> DataFrame:
    """Orders whose outcomes differ between two sides: ``order_id, <a>_statuses, <b>_statuses``.

    ``counts`` has one row for each order with its outcomes counted by side and status. Only
    differing orders are expanded into status arrays, sorted by code point.
    """
    def expand(side):
        return F.concat(*[F.array_repeat(F.lit(status), F.col(f"{side}_{status}").cast("int")) for status in sorted(S.STATUSES)])
    differs = reduce(or_, [F.col(f"{a}_{status}") != F.col(f"{b}_{status}") for status in S.STATUSES])
    return counts.where(differs).select("order_id", expand(a).alias(f"{a}_statuses"), expand(b).alias(f"{b}_statuses"))


def profile_diff(events: DataFrame, **kw) -> DataFrame:
    """Orders whose outcomes differ between the basic and delay-aware profiles."""
    return outcome_diff(order_outcomes_by_profile(events, ("basic", "delay_aware"), **kw), "basic", "delay_aware")


# Candidate payment deadlines, in seconds, for the sensitivity report.
CANDIDATE_DEADLINES_S = (300, 600, 900, 1200, 1800, 3600)


def payment_deadline_sensitivity(events: DataFrame, deadlines=CANDIDATE_DEADLINES_S) -> DataFrame:
    """For candidate payment deadlines: of the orders whose first pay followed their first
    create, how many paid strictly within each deadline, to choose the deadline."""
    firsts = M.first_create_and_pay(events)
    paid = firsts.where(F.col("c_seq").isNotNull() & F.col("p_seq").isNotNull() & (F.col("c_seq") < F.col("p_seq")))
    lat = F.col("p_time").cast("decimal(20,0)") - F.col("c_time").cast("decimal(20,0)")
    row = paid.agg(F.count(F.lit(1)).alias("n"),
                   *[F.count(F.when(lat < F.lit(d), 1)).alias(f"d{d}") for d in deadlines])
    pairs = F.array(*[F.struct(F.lit(d).cast("int").alias("deadline_s"), F.col(f"d{d}").alias("on_time"))
                      for d in deadlines])
    out = row.select("n", F.inline(pairs))
    return out.select("deadline_s", F.col("n").alias("paid_orders"), "on_time",
                      (F.col("n") - F.col("on_time")).alias("late"),
                      (F.col("on_time") / F.col("n")).alias("on_time_share"))
