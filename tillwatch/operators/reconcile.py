"""Finished-log reconciliation of creates and pays per order.

Every order runs a small state machine over its create and pay rows in arrival
(``seq``) order: a ``paid`` flag, the remembered ``timer`` and a set of pending
timers; after the last row the pending timers fire. The outcomes are ``paid``,
``paid_late``, ``unpaid``, ``pay_without_create`` and, in the delay-aware
profile, ``paid_create_delayed``.

How it runs on Spark
--------------------
The fold is not evaluated row by row. Whether row *i* emits depends on the row
before it only through a step function of one bit, ``h_i = g_i(h_{i-1})``, where
``g_i`` is *reset* (0), *flip* or *keep* and is fixed by row *i* and row *i-1*
alone. The value of such a chain is the parity of the flips since the last
reset, so each row's outcome is a prefix count and a prefix max — plain window
aggregates. The pending timer set is the set of values whose last add/remove is
an add, a ``max_by`` per (order, value).

Skew: a single order (a health-check probe, say) may hold a large share of the
log. Windows are therefore partitioned by ``(order_id, chunk)``, where ``chunk``
cuts the seq axis into ranges for orders of more than one chunk's rows, and the
prefix values are carried across their chunks through a small per-chunk table
scanned per order. All other orders are one chunk each. No task ever holds more
than one chunk of one order's rows, and no array of rows is built.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch import schemas as S
from tillwatch.functions.arith import wrap_affine
from tillwatch.session import saved

# Step functions of the emission chain.
_KEEP, _RESET, _FLIP = 0, 1, 2

DEFAULT_CHUNK_ROWS = 1 << 20


def lifecycle_rows(events: DataFrame) -> DataFrame:
    """Rows whose event_type is exactly ``create`` or ``pay`` (case and spaces matter)."""
    return events.where(F.col("event_type").isin("create", "pay"))


def seq_stats(rows: DataFrame, seq: str = "seq") -> tuple:
    """(min, max, count) of the seq column: one small aggregate to the driver."""
    st = rows.agg(F.min(seq).alias("lo"), F.max(seq).alias("hi"), F.count(F.lit(1)).alias("n")).first()
    return (st["lo"], st["hi"], st["n"]) if st is not None else (None, None, 0)


def seq_chunk(rows: DataFrame, chunk_rows: int | None, n_chunks: int | None, stats=None) -> Column:
    """Assign each row a seq-range chunk so that no (order, chunk) is large (None: one chunk).

    The range is cut into ``ceil(rows / chunk_rows)`` equal-width pieces from one
    small statistics pass (min, max and count of seq); the chunk count can be
    forced with ``n_chunks``.
    """
    lo, hi, n = stats if stats is not None else seq_stats(rows)
    if not n or lo is None:
        return None
    if n_chunks is None:
        n_chunks = max(1, math.ceil(n / (chunk_rows or DEFAULT_CHUNK_ROWS)))
    width = max(1, -(-(hi - lo + 1) // n_chunks))
    if n_chunks == 1:
        return None
    return F.floor((F.col("seq") - F.lit(lo)) / F.lit(width)).cast("bigint")


def _large_orders(rows: DataFrame, chunk_rows: int) -> list[int]:
    """Orders of more than ``chunk_rows`` rows, of which a log has at most one for every ``chunk_rows`` rows."""
    sizes = rows.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    return [r.order_id for r in sizes.where((F.col("n") > chunk_rows) & F.col("order_id").isNotNull()).select("order_id").collect()]


def _keep(df: DataFrame, cached: list) -> DataFrame:
    """Persist ``df`` (memory, spilling to disk) and fill the cache now, before two
    branches read it."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    df.count()
    cached.append(df)
    return df


def order_outcomes(events: DataFrame, profile="basic", timeout_s: int = S.PAYMENT_TIMEOUT_S,
                   chunk_rows: int | None = None, n_chunks: int | None = None, stats=None) -> DataFrame:
    """Outcome statuses of a finished order log: ``(order_id, status)``, one row per emission.

    ``events`` needs ``order_id, seq, event_type, event_time`` (epoch seconds).
    Rows sharing a seq are copies and count once. Only exact ``create`` and
    ``pay`` rows act. ``stats`` may pass (min seq, max seq, rows) from a cheaper
    source, such as the raw table, instead of a pass over ``events``.
    """
    prof = S.get_profile(profile)
    # Emissions and timers both read the per-row result, so the windows run once for them.
    rows = saved(row_effects(events, [prof], timeout_s, chunk_rows, n_chunks, stats), "reconcile-rows")
    return _outcomes_from_rows(rows, prof)


def order_outcomes_by_profile(events: DataFrame, profiles=("basic", "delay_aware"),
                              timeout_s: int = S.PAYMENT_TIMEOUT_S, chunk_rows: int | None = None,
                              n_chunks: int | None = None, stats=None) -> DataFrame:
    """How often each order receives each status in several profiles: ``order_id`` and ``<profile>_<status>``.

    The counts are those of :func:`order_outcomes`. All profiles come from one pass over the rows: they
    differ only in each row's step function.
    """
    profs = [S.get_profile(p) for p in profiles]
    rows = row_effects(events, profs, timeout_s, chunk_rows, n_chunks, stats)
    emitted = {p.name: [S.PAID, S.PAID_LATE] + [S.PAID_CREATE_DELAYED] * p.delay_aware for p in profs}
    timers = last_timer_changes(
        rows, profs, *[F.max(F.when(F.col("is_last"), leaves_paid(p))).alias(f"ends_paid_{p.name}") for p in profs],
        *[F.count_if(F.col(f"status_{name}") == status).alias(f"{name}_{status}") for name in emitted for status in emitted[name]])
    aggregates, counts = [], []
    for p in profs:
        # Timers of rows without an order never fire.
        fires = F.col(f"is_add_{p.name}") & F.col("order_id").isNotNull()
        # After a last pay, all pending timers lack their create in the delay-aware profile, and the first in the basic one.
        may_lack = fires if p.delay_aware else fires & F.col("val").isNotNull()
        aggregates += [F.max(f"ends_paid_{p.name}").alias(f"ends_paid_{p.name}"), F.count_if(fires).alias(f"pending_{p.name}"),
                       (F.count_if(may_lack) if p.delay_aware else F.max(may_lack.cast("long"))).alias(f"lone_{p.name}"),
                       *[F.sum(f"{p.name}_{status}").alias(f"{p.name}_{status}") for status in emitted[p.name]]]
        lone = F.when(F.col(f"ends_paid_{p.name}"), F.coalesce(f"lone_{p.name}", F.lit(0))).otherwise(0)
        found = {status: F.lit(0) for status in S.STATUSES} | {status: F.col(f"{p.name}_{status}") for status in emitted[p.name]} | {
            S.PAY_WITHOUT_CREATE: lone, S.UNPAID: F.col(f"pending_{p.name}") - lone}
        counts += [n.alias(f"{p.name}_{status}") for status, n in found.items()]
    return timers.groupBy("order_id").agg(*aggregates).select("order_id", *counts)


def row_effects(events: DataFrame, profs: list[S.Profile], timeout_s: int = S.PAYMENT_TIMEOUT_S,
                chunk_rows: int | None = None, n_chunks: int | None = None, stats=None) -> DataFrame:
    """What each create and pay does: its own timer ``v``, that of the row before it ``p_v``, whether it is its
    order's last row, and per profile whether it emits (``e_``) or leaves the state as it was (``noop_``).

    Save the result if it is read more than once."""
    acting = lifecycle_rows(events).select(
        "order_id", "seq",
        (F.col("event_type") == "pay").alias("is_pay"),
        F.col("event_time").alias("t"))
    if n_chunks is not None:
        return _chunk_effects(acting, seq_chunk(acting, chunk_rows, n_chunks, stats), profs, timeout_s)
    # Only large orders are cut, and only their rows carry values from one chunk to the next.
    most = chunk_rows or DEFAULT_CHUNK_ROWS
    large = _large_orders(acting, most) if stats is None or (stats[2] or 0) > most else []
    if not large:
        return _chunk_effects(acting, None, profs, timeout_s)
    is_large = F.coalesce(F.col("order_id").isin(large), F.lit(False))
    cut = _chunk_effects(acting.where(is_large), seq_chunk(acting, chunk_rows, None, stats), profs, timeout_s)
    return _chunk_effects(acting.where(~is_large), None, profs, timeout_s).union(cut)


def _chunk_effects(acting: DataFrame, chunk: Column | None, profs: list[S.Profile], timeout_s: int) -> DataFrame:
    """The rows of :func:`row_effects` for orders cut into chunks (saved as a table), or for whole orders if ``chunk`` is None."""
    cached = []
    unb = Window.unboundedPreceding
    w_row = Window.partitionBy("order_id", "chunk").orderBy("seq")
    w_run = w_row.rowsBetween(unb, Window.currentRow)
    w_before = w_row.rowsBetween(unb, -1)
    w_chunk = Window.partitionBy("order_id").orderBy("chunk")
    w_chunk_before = w_chunk.rowsBetween(unb, -1)

    single_chunk = chunk is None
    acting = acting.withColumn("chunk", F.lit(0).cast("bigint") if single_chunk else chunk)

    # Own timer value v (ms): the pay's time, or the create's deadline.
    rows = acting.select(
        "order_id", "chunk", "seq", "is_pay", "t",
        F.when(F.col("is_pay"), wrap_affine(F.col("t"), 0, 1000))
         .otherwise(wrap_affine(F.col("t"), timeout_s, 1000)).alias("v"))
    rows = rows.withColumn("pos", F.col("v") > 0)

    # Copies share seq and sit next to each other in (order, chunk, seq) order.
    rows = (rows.withColumn("_dup", F.lag("seq").over(w_row) == F.col("seq"))
                .where(F.col("_dup").isNull() | ~F.col("_dup")).drop("_dup"))

    # In-chunk neighbours and the sign of the last pay before each row.
    rows = rows.select(
        "*",
        F.lag("is_pay").over(w_row).alias("l_is_pay"),
        F.lag("pos").over(w_row).alias("l_pos"),
        F.lag("v").over(w_row).alias("l_v"),
        F.lag("seq").over(w_row).isNull().alias("first_in_chunk"),
        (F.lead("is_pay").over(w_row).isNull() & F.col("seq").isNotNull()).alias("last_in_chunk"),
        F.last(F.when(F.col("is_pay"), F.col("pos")), ignorenulls=True)
         .over(w_before).alias("l_last_pay_pos"))

    if single_chunk:
        # Every order is one chunk: nothing is carried between chunks.
        rows = rows.select("*", F.lit(None).cast("boolean").alias("c_last_pay_pos"), F.lit(True).alias("last_chunk"))
    else:
        # The windowed rows feed both the chunk table and the join back: keep them
        # (memory, spilling to disk) so the log is scanned and shuffled once. Lost
        # blocks are recomputed from lineage; the cache is dropped once the per-row
        # result below is written.
        rows = _keep(rows, cached)
        # Per chunk: its last row and last pay, carried to the next chunk of the order.
        # max_by over primitive columns keeps this a hash aggregation.
        c1 = (rows.groupBy("order_id", "chunk")
                  .agg(F.max_by("is_pay", "seq").alias("last_is_pay"),
                       F.max_by("pos", "seq").alias("last_pos"),
                       F.max_by("v", "seq").alias("last_v"),
                       F.max_by("pos", F.when(F.col("is_pay"), F.col("seq"))).alias("last_pay_pos")))
        c1 = c1.select(
            "order_id", "chunk",
            F.lag(F.struct(F.col("last_is_pay").alias("is_pay"), F.col("last_pos").alias("pos"),
                           F.col("last_v").alias("v"))).over(w_chunk).alias("prev_last"),
            F.last("last_pay_pos", ignorenulls=True).over(w_chunk_before).alias("c_last_pay_pos"),
            F.lead("chunk").over(w_chunk).isNull().alias("last_chunk"))
        rows = rows.join(c1, ["order_id", "chunk"], "left")

    fic = F.col("first_in_chunk")
    if single_chunk:
        p_is_pay, p_pos, p_v, has_prev = F.col("l_is_pay"), F.col("l_pos"), F.col("l_v"), ~fic
    else:
        p_is_pay = F.when(fic, F.col("prev_last.is_pay")).otherwise(F.col("l_is_pay"))
        p_pos = F.when(fic, F.col("prev_last.pos")).otherwise(F.col("l_pos"))
        p_v = F.when(fic, F.col("prev_last.v")).otherwise(F.col("l_v"))
        has_prev = ~fic | F.col("prev_last").isNotNull()
    last_pay_neg = F.coalesce(F.coalesce(F.col("l_last_pay_pos"), F.col("c_last_pay_pos")) == F.lit(False),
                              F.lit(False))
    rows = rows.select(
        "order_id", "chunk", "seq", "is_pay", "t", "v", (F.col("last_in_chunk") & F.col("last_chunk")).alias("is_last"),
        p_is_pay.alias("p_is_pay"), p_pos.alias("p_pos"), p_v.alias("p_v"),
        has_prev.alias("has_prev"), last_pay_neg.alias("last_pay_neg"))

    # Each profile's step function, then its flip count and last reset, as running aggregates.
    standard = (F.when(~F.col("has_prev"), _RESET)
                 .when(F.col("is_pay"), F.when(F.col("p_pos"), _FLIP).otherwise(_RESET))
                 .otherwise(F.when(F.col("p_is_pay"), _FLIP).otherwise(_RESET)))
    steps = []
    for prof in profs:
        n = prof.name
        if prof.delay_aware:
            # A create after a lone pay with a non-positive timer is swallowed (state
            # unchanged) or merely sets a timer; either way it never emits and hands
            # the chain value through. The pay that ends such a run emits iff the run
            # was live and its last create's deadline is positive.
            in_neg_run = ~F.col("is_pay") & F.col("last_pay_neg")
            ends_neg_run = (F.col("is_pay") & F.col("has_prev") & ~F.col("p_is_pay")
                            & F.col("last_pay_neg"))
            step = (F.when(in_neg_run, _KEEP)
                     .when(ends_neg_run, F.when(F.col("p_pos"), _KEEP).otherwise(_RESET))
                     .otherwise(standard))
        else:
            in_neg_run = F.lit(False)
            step = standard
        steps += [step.alias(f"step_{n}"), in_neg_run.alias(f"neg_{n}")]
    rows = rows.select("*", *steps)
    rows = rows.select("*", *[F.sum((F.col(f"step_{p.name}") == _FLIP).cast("int")).over(w_run)
                               .alias(f"nc_{p.name}") for p in profs])
    rows = rows.select("*", *[F.max(F.when(F.col(f"step_{p.name}") == _RESET, F.col(f"nc_{p.name}")))
                               .over(w_run).alias(f"z_{p.name}") for p in profs])

    if single_chunk:
        rows = rows.select("*", *[x for p in profs for x in (
            F.lit(0).cast("long").alias(f"nc_off_{p.name}"), F.lit(None).cast("long").alias(f"z_off_{p.name}"))])
    else:
        rows = _keep(rows, cached)
        c2 = rows.groupBy("order_id", "chunk").agg(*[x for p in profs for x in (
            F.sum((F.col(f"step_{p.name}") == _FLIP).cast("long")).alias(f"cnt_{p.name}"),
            F.max(F.when(F.col(f"step_{p.name}") == _RESET, F.col(f"nc_{p.name}"))).alias(f"zl_{p.name}"))])
        c2 = c2.select("order_id", "chunk", *[f"zl_{p.name}" for p in profs],
                       *[F.coalesce(F.sum(f"cnt_{p.name}").over(w_chunk_before), F.lit(0)).alias(f"nc_off_{p.name}")
                         for p in profs])
        c2 = c2.select("order_id", "chunk", *[f"nc_off_{p.name}" for p in profs],
                       *[F.max(F.col(f"nc_off_{p.name}") + F.col(f"zl_{p.name}")).over(w_chunk_before)
                         .alias(f"z_off_{p.name}") for p in profs])
        rows = rows.join(c2, ["order_id", "chunk"], "left")

    flags = []
    for p in profs:
        n = p.name
        offset = F.coalesce(f"nc_off_{n}", F.lit(0))
        nc = offset + F.col(f"nc_{n}")
        z = F.greatest(offset + F.col(f"z_{n}"), F.col(f"z_off_{n}"))
        h = F.pmod(nc - z, F.lit(2)) == 1
        flags += [(h & ~F.col(f"neg_{n}")).alias(f"e_{n}"), (F.col(f"neg_{n}") & ~h).alias(f"noop_{n}")]
    rows = rows.select("order_id", "seq", "is_pay", "t", "v", "p_v", "is_last", *flags)
    if single_chunk:
        return rows
    rows = saved(rows, "reconcile-chunks")
    for df in cached:
        df.unpersist()
    return rows


def row_status(prof: S.Profile) -> Column:
    """The status that a row of :func:`row_effects` emits, if it does."""
    t_ms = wrap_affine(F.col("t"), 0, 1000)
    create_status = F.when(F.col("p_v") < t_ms, S.PAID_CREATE_DELAYED).otherwise(S.PAID) if prof.delay_aware else F.lit(S.PAID)
    return F.when(F.col(f"e_{prof.name}"), F.when(F.col("is_pay"), F.when(F.col("p_v") > t_ms, S.PAID).otherwise(S.PAID_LATE))
                                            .otherwise(create_status))


def row_outcomes(rows: DataFrame, prof: S.Profile) -> DataFrame:
    """``(order_id, status)`` of every row that emits, from :func:`row_effects`."""
    return rows.where(F.col(f"e_{prof.name}")).select("order_id", row_status(prof).alias("status"))


def leaves_paid(prof: S.Profile) -> Column:
    """Whether the order's ``paid`` flag is set after a row of :func:`row_effects`."""
    return ~F.col(f"e_{prof.name}") & (F.col("is_pay") | F.col(f"noop_{prof.name}"))


def last_timer_changes(rows: DataFrame, profs: list[S.Profile], *more: Column) -> DataFrame:
    """Per order and timer value ``val``, whether the last row that touched it set it or took it away (``is_add_<profile>``).

    ``more`` are further aggregates over the rows of :func:`row_effects` that touched the value, with their ``status_<profile>``.
    """
    touched = {p.name: F.when(F.col(f"e_{p.name}"), F.col("p_v")).otherwise(F.col("v")) for p in profs}
    # Nearly always, all profiles touch the same value.
    rows = rows.select("*", F.explode(F.array_distinct(F.array(*touched.values()))).alias("val"))
    own = {name: F.col("val").eqNullSafe(value) for name, value in touched.items()}
    rows = rows.select("*", *[F.when(own[p.name], row_status(p)).alias(f"status_{p.name}") for p in profs])
    return rows.groupBy("order_id", "val").agg(*[
        F.max_by(~F.col(f"e_{p.name}"), F.when(own[p.name] & ~F.col(f"noop_{p.name}"), F.col("seq"))).alias(f"is_add_{p.name}")
        for p in profs], *more)


def _outcomes_from_rows(rows: DataFrame, prof: S.Profile) -> DataFrame:
    """Row emissions plus the end-of-log timer firings of one profile."""
    row_out = row_outcomes(rows, prof)
    pending = last_timer_changes(rows, [prof]).where(f"is_add_{prof.name}").select("order_id", "val")

    # paid flag after the last row of each order.
    final = rows.where("is_last").select("order_id", leaves_paid(prof).alias("paid"))
    if prof.delay_aware:
        fire = pending.join(final, "order_id").select(
            "order_id",
            F.when(F.col("paid"), S.PAY_WITHOUT_CREATE).otherwise(S.UNPAID).alias("status"))
    else:
        first = pending.groupBy("order_id").agg(F.min("val").alias("min_val")).join(final, "order_id")
        fire = pending.join(first, "order_id").select(
            "order_id",
            F.when(F.col("paid") & (F.col("val") == F.col("min_val")), S.PAY_WITHOUT_CREATE)
             .otherwise(S.UNPAID).alias("status"))
    return row_out.unionByName(fire)


def with_messages(outcomes: DataFrame, profile="basic") -> DataFrame:
    """Add ``result_msg`` and ``channel`` to ``(order_id, status)`` rows."""
    prof = S.get_profile(profile)
    msg = F.create_map(*[F.lit(x) for kv in prof.messages.items() for x in kv])
    return outcomes.select(
        "order_id", "status",
        F.element_at(msg, F.col("status")).alias("result_msg"),
        F.when(F.col("status").isin(*sorted(prof.main_statuses)), "main").otherwise("side").alias("channel"))


def reconcile_orders(events: DataFrame, profile="basic", timeout_s: int = S.PAYMENT_TIMEOUT_S,
                     chunk_rows: int | None = None, n_chunks: int | None = None, stats=None) -> DataFrame:
    """Every monitor outcome of a finished log: ``order_id, status, result_msg, channel``."""
    return with_messages(order_outcomes(events, profile, timeout_s, chunk_rows, n_chunks, stats), profile)
