"""Reports over the typed order log: volumes, lateness, data quality and heavy orders.

Each report is a partial-aggregated ``groupBy``; none gathers an order's or an
hour's rows in one place. "A seq counts once" is one shuffle by ``seq``
(:func:`distinct_seq`), which spreads evenly whatever the order skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch import schemas as S
from tillwatch.functions.arith import wrap_affine
from tillwatch.functions.temporal import epoch_hour_start, epoch_instant, utc_date
from tillwatch.operators.matching import distinct_seq

ACTING_TYPES = ("create", "pay")
KNOWN_TYPES = ("create", "pay", "modify", "cancel", "refund")


def _is(t: str) -> Column:
    return F.coalesce(F.col("event_type") == t, F.lit(False))


def filter_lifecycle_events(events: DataFrame) -> DataFrame:
    """Exact ``create`` and ``pay`` events, one row per seq, for batch matching."""
    return distinct_seq(events.where(F.col("event_type").isin(*ACTING_TYPES))
                        .select("seq", "order_id", "event_type", "tx_id", "event_time"))


def with_deadline(events: DataFrame, timeout_s: int = S.PAYMENT_TIMEOUT_S) -> DataFrame:
    """Each event's expiry in ms: ``timeout_s`` after a create, the pay's own time for a pay."""
    return distinct_seq(events.select("seq", "order_id", "event_type", "event_time")).select(
        "seq", "order_id", "event_type", "event_time",
        F.when(_is("create"), wrap_affine(F.col("event_time"), timeout_s, 1000))
         .when(_is("pay"), wrap_affine(F.col("event_time"), 0, 1000)).alias("deadline_ms"))


def with_event_time(events: DataFrame) -> DataFrame:
    """Adds ``event_ts``, the instant of the epoch-second ``event_time``."""
    return distinct_seq(events.select("seq", "order_id", "event_type", "event_time")).select(
        "seq", "order_id", "event_type", "event_time",
        epoch_instant(F.col("event_time")).alias("event_ts"))


def top_orders_by_events(events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` orders with the most distinct events, ties by order_id."""
    per_order = distinct_seq(events.select("seq", "order_id", "event_time")).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"))
    top = per_order.orderBy(F.col("events").desc(), F.col("order_id").asc()).limit(k)
    # The ranking window sees only the k rows already selected.
    w = Window.orderBy(F.col("events").desc(), F.col("order_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "order_id", "events", "first_event", "last_event")


def heavy_orders(events: DataFrame, min_share: float = 0.01, report_share: float = 0.005) -> DataFrame:
    """Orders holding at least ``min_share`` of the distinct events, in bounded memory.

    Candidates come from Spark's frequent-items sketch (Misra-Gries summaries
    merged across partitions, at most ``1/report_share`` keys); their exact
    counts and the total then come from one aggregation in which every other
    order falls into a single null bucket.
    """
    rows = distinct_seq(events.select("seq", "order_id"))
    found = rows.stat.freqItems(["order_id"], support=report_share).first()
    candidates = [c for c in (found[0] if found else []) if c is not None]
    key = F.when(F.col("order_id").isin(candidates), F.col("order_id")) if candidates else F.lit(None).cast("bigint")
    counts = rows.groupBy(key.alias("cand")).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy()
    counts = counts.withColumn("total", F.sum("n").over(w))
    return counts.where(F.col("cand").isNotNull() & (F.col("n") >= F.col("total") * F.lit(report_share))) \
        .select(F.col("cand").alias("order_id"), F.col("n").alias("est_events"))


def distinct_orders_hourly(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per event-time hour: exact distinct events and an HLL++ estimate of distinct orders."""
    return (distinct_seq(events.select("seq", "order_id", "event_time"))
            .groupBy(epoch_hour_start(F.col("event_time")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.approx_count_distinct("order_id", rsd).alias("orders")))


def arrival_lag_hourly(events: DataFrame) -> DataFrame:
    """Per arrival hour: how far arrival trails event time (``lag_us``)."""
    rows = distinct_seq(events.select("seq", "event_time", "arrived_at"))
    us = F.unix_micros("arrived_at")
    lag = us - wrap_affine(F.col("event_time"), 0, 1_000_000)
    rows = rows.select(F.timestamp_micros(us - F.pmod(us, F.lit(3_600_000_000))).alias("hour"),
                       lag.alias("lag_us"))
    return rows.groupBy("hour").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("lag_us") > 1_000_000, 1)).alias("behind_1s"),
        F.count(F.when(F.col("lag_us") > 60_000_000, 1)).alias("behind_60s"),
        F.count(F.when(F.col("lag_us") < 0, 1)).alias("ahead"),
        F.max("lag_us").alias("max_lag_us"),
        (F.sum(F.col("lag_us").cast("decimal(38,0)")).cast("double")
         / (F.count(F.lit(1)) * F.lit(1_000_000.0))).alias("mean_lag_s"))


def hourly_activity(events: DataFrame, zone: str = "Asia/Shanghai") -> DataFrame:
    """Activity by hour of day (0-23) of the event time as wall clock in ``zone``."""
    rows = distinct_seq(events.select("seq", "order_id", "event_type", "event_time"))
    local = F.from_utc_timestamp(epoch_instant(F.col("event_time")), zone)
    per = (rows.groupBy(F.hour(local).alias("hour"), "order_id")
               .agg(F.count(F.lit(1)).alias("events"),
                    F.count(F.when(_is("create"), 1)).alias("creates"),
                    F.count(F.when(_is("pay"), 1)).alias("pays")))
    return per.groupBy("hour").agg(
        F.sum("events").alias("events"), F.sum("creates").alias("creates"),
        F.sum("pays").alias("pays"), F.count(F.lit(1)).alias("orders"))


def event_type_variants(events: DataFrame) -> DataFrame:
    """Every stored spelling of event_type, its volume and whether the matchers act on it."""
    per = (distinct_seq(events.select("seq", "order_id", "event_type"))
           .groupBy("event_type", "order_id").agg(F.count(F.lit(1)).alias("n")))
    return per.groupBy("event_type").agg(
        F.sum("n").alias("events"), F.count(F.lit(1)).alias("orders")).select(
        "event_type", "events", "orders",
        F.coalesce(F.col("event_type").isin(*ACTING_TYPES), F.lit(False)).alias("acts"))


def order_log_quality_daily(events: DataFrame) -> DataFrame:
    """Per arrival day: replays, unusable types, clock skew and late arrival."""
    day = utc_date(F.col("arrived_at")).alias("day")
    raw = events.groupBy(utc_date(F.col("arrived_at")).alias("day")).agg(F.count(F.lit(1)).alias("rows"))
    us = F.unix_micros("arrived_at")
    stamped_us = wrap_affine(F.col("event_time"), 0, 1_000_000)
    dedup = distinct_seq(events.select("seq", "event_type", "event_time", "arrived_at")).select(
        day, F.col("event_type"), us.alias("us"), stamped_us.alias("st"))
    good = F.coalesce(F.col("event_type").isin(*KNOWN_TYPES), F.lit(False))
    clean = dedup.groupBy("day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(~good, 1)).alias("ignored_types"),
        F.count(F.when(F.col("st") > F.col("us"), 1)).alias("future_stamped"),
        F.count(F.when(F.col("us") - F.col("st") > 60_000_000, 1)).alias("late_60s"))
    return raw.join(clean, "day").select(
        "day", "rows", "events", (F.col("rows") - F.col("events")).alias("replays"),
        "ignored_types", "future_stamped", "late_60s")


def batch_watermarks(events: DataFrame, lag_ms: int = 1001) -> DataFrame:
    """Per present batch_no: distinct rows, the running max event time ``m`` and the
    watermark after it, plus ``prev_m``, the running max after the previous present batch.

    The per-batch table has one row per ingest batch, so its single ordered window
    grows with the time span of the log, not with its volume.
    """
    per_batch = (distinct_seq(events.select("seq", "batch_no", "event_time"))
                 .groupBy("batch_no").agg(F.count(F.lit(1)).alias("rows"),
                                          F.max("event_time").alias("batch_max")))
    w = Window.orderBy("batch_no")
    per_batch = per_batch.withColumn("m", F.max("batch_max").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return per_batch.select(
        "batch_no", "rows", "m",
        (wrap_affine(F.col("m"), 0, 1000) - F.lit(lag_ms)).alias("watermark_ms"),
        F.lag("m").over(w).alias("prev_m"))


def late_rows(events: DataFrame, lag_ms: int = 1001) -> DataFrame:
    """Distinct rows that arrive at or behind the watermark left by the previous present batch."""
    marks = batch_watermarks(events, lag_ms).select("batch_no", "prev_m")
    rows = distinct_seq(events.select(*[c for c in events.columns]))
    rows = rows.join(marks, "batch_no")
    wm_prev = wrap_affine(F.col("prev_m"), 0, 1000) - F.lit(lag_ms)
    return rows.where(F.col("prev_m").isNotNull()
                      & (wrap_affine(F.col("event_time"), 0, 1000) <= wm_prev)) \
        .withColumn("watermark_ms", wm_prev)


def late_rows_per_batch(events: DataFrame, lag_ms: int = 1001) -> DataFrame:
    """Per ingest batch: rows, late rows, the watermark after the batch and the worst lateness."""
    marks = batch_watermarks(events, lag_ms)
    late = (late_rows(events, lag_ms)
            .groupBy("batch_no")
            .agg(F.count(F.lit(1)).alias("late_rows"),
                 F.max(F.col("prev_m") - F.col("event_time")).alias("max_behind_s")))
    return marks.join(late, "batch_no", "left").select(
        F.col("batch_no").cast("int").alias("batch_no"), "rows",
        F.coalesce(F.col("late_rows"), F.lit(0)).cast("long").alias("late_rows"),
        "watermark_ms", "max_behind_s")


def disorder_delay_recommendation(events: DataFrame, max_rate: float = 0.001,
                                  max_delay_s: int = 86400) -> DataFrame:
    """Smallest allowed-disorder delay (whole seconds) keeping late rows at or under ``max_rate``.

    A row is late for delay d iff ``d <= prev_m - event_time - 1``; the late count
    of every candidate delay follows from one histogram of that lateness, with at
    most ``max_delay_s + 2`` buckets.
    """
    marks = batch_watermarks(events).select("batch_no", "prev_m")
    rows = distinct_seq(events.select("seq", "batch_no", "event_time")).join(marks, "batch_no")
    lateness = F.when(F.col("prev_m").isNull(), F.lit(-1)).otherwise(
        F.least(F.greatest(F.col("prev_m") - F.col("event_time") - 1, F.lit(-1)), F.lit(max_delay_s)))
    hist = rows.groupBy(lateness.alias("L")).agg(F.count(F.lit(1)).alias("n"))
    # The histogram has at most max_delay_s + 2 rows, so one ordered window over it is bounded.
    whole = Window.partitionBy()
    w_desc = Window.orderBy(F.col("L").desc()).rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.select("L", "n", F.sum("n").over(w_desc).alias("ge"), F.sum("n").over(whole).alias("total"))
    # Candidate delays are 0 and L + 1 for each present lateness L; late(d) = rows with L >= d.
    cands = hist.where((F.col("L") + 1 >= 1) & (F.col("L") + 1 <= max_delay_s)).select(
        (F.col("L") + 1).alias("d"), (F.col("ge") - F.col("n")).alias("late"), "total", F.lit(0).alias("prio"))
    zero = hist.groupBy().agg(F.lit(0).alias("d"),
                              F.coalesce(F.sum(F.when(F.col("L") >= 0, F.col("n"))), F.lit(0)).alias("late"),
                              F.max("total").alias("total"), F.lit(0).alias("prio"))
    fallback = hist.groupBy().agg(F.lit(max_delay_s).alias("d"),
                                  F.coalesce(F.sum(F.when(F.col("L") >= max_delay_s, F.col("n"))), F.lit(0)).alias("late"),
                                  F.max("total").alias("total"), F.lit(1).alias("prio"))
    allc = zero.unionByName(cands).where(F.col("late") <= F.col("total") * F.lit(max_rate)).unionByName(fallback)
    best = allc.where(F.col("total").isNotNull()).agg(F.min(F.struct("prio", "d", "late", "total")).alias("b"))
    return best.where(F.col("b").isNotNull()).select(
        F.col("b.d").cast("int").alias("delay_s"), F.col("b.late").cast("long").alias("late_rows"),
        F.col("b.total").cast("long").alias("events"))
