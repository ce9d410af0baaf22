"""Live order timeout monitor: a keyed stateful processor over the order event stream.

Per order it keeps ``paid``, the remembered ``timer``, the highest applied ``seq``
and the pending timers, each with the watermark that was current when it was
registered. Orders are handled in groups (see ``blocks``): a group's state lists its
orders with pending timers, and holds all others in one compact table.
Rows apply in seq order, late rows too.
After each ingest batch the event-time watermark W is the highest event time
so far minus the allowed disorder minus 1 ms; when W has risen, pending timers
at or below it fire in ascending order. A timer registered while already
behind W waits for W to rise again.

Ingest batches and micro-batches
--------------------------------
When a micro-batch is exactly one ingest batch, Spark's own watermark is that
W, and Spark event-time timers wake orders that receive no further rows. When
a micro-batch carries several ingest batches (a replay of a finished log, or a
trigger that falls behind), rows may carry ``w_before`` / ``w_after``: the
watermark in force before and after their ingest batch. The processor then
fires timers between the ingest batches of one order exactly as a per-batch
run would. Orders without later rows fire up to the latest watermark that any row of
their group had before it, and what is due after that waits for Spark's timer, which
does not change what is emitted.

Replays are dropped per order: seq rises with arrival, so a row whose seq is
at or below the order's highest applied seq is a copy.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Row
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import (ExpiredTimerInfo, StatefulProcessor,
                                                       StatefulProcessorHandle, TimerValues)

from tillwatch import schemas as S
from tillwatch.streaming.blocks import named, put_orders, take_orders, tuples, unpacked

NO_WATERMARK = -(1 << 62)
# Later than any watermark.
NEVER = 1 << 80
# The watermark passes this time only when the input has ended. Timers beyond it, of events stamped in a
# finer unit than seconds, wait for a later row of their order or for the end.
END_OF_INPUT_MS = 9_100_000_000_000_000

LONGS = T.ArrayType(T.LongType())
OPEN_ORDER = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("paid", T.BooleanType()),
    T.StructField("timer", T.LongType()),
    T.StructField("max_seq", T.LongType()),
    T.StructField("pending_t", LONGS),
    T.StructField("pending_wb", LONGS),
])
# ``quiet`` is a table of the orders without pending timers: order, highest seq, paid.
STATE_SCHEMA = T.StructType([
    T.StructField("open", T.ArrayType(OPEN_ORDER)),
    T.StructField("quiet", T.BinaryType()),
    T.StructField("wake", T.LongType()),
])
QUIET_COLUMNS = 3

EVENT_ROWS = pa.schema([("order_id", pa.int64()), ("batch_no", pa.int64()), ("seq", pa.int64()), ("event_type", pa.string()),
                        ("event_time", pa.int64()), ("w_before", pa.int64()), ("w_after", pa.int64())])
STATE_ROWS = pa.schema([("order_id", pa.int64()), ("paid", pa.bool_()), ("timer", pa.int64()), ("max_seq", pa.int64()),
                        ("pending_t", pa.list_(pa.int64())), ("pending_wb", pa.list_(pa.int64()))])

# Outcomes of a group, side by side.
OUTPUT_SCHEMA = T.StructType([T.StructField("order_id", LONGS), T.StructField("status", T.ArrayType(T.StringType()))])
OUTCOMES_PER_ROW = 10_000


class OrderState:
    """The per-order monitor state and its transitions (plain Python, one order at a time)."""

    # No pending timer is due before the watermark ``due``.
    __slots__ = ("delay_aware", "paid", "timer", "max_seq", "pending", "due")

    def __init__(self, delay_aware: bool, row=None):
        self.delay_aware = delay_aware
        if row is None:
            self.paid, self.timer, self.max_seq, self.pending, self.due = False, 0, None, {}, NEVER
        else:
            self.paid, self.timer, self.max_seq = bool(row[0]), int(row[1]), row[2]
            self.pending = dict(zip(row[3] or [], row[4] or []))
            self.due = self._first_due()

    def _first_due(self) -> int:
        return min([max(t, wb + 1) for t, wb in self.pending.items()]) if self.pending else NEVER

    def to_row(self):
        ts = sorted(self.pending)
        return (self.paid, self.timer, self.max_seq, ts, [self.pending[t] for t in ts])

    def _reset(self):
        self.pending.pop(self.timer, None)
        self.paid, self.timer = False, 0

    def _add(self, t: int, wb: int):
        # A value already pending keeps its first registration.
        self.pending.setdefault(t, wb)
        self.due = min(self.due, max(t, wb + 1))
        self.timer = t

    def apply(self, typ, t_s: int, wb: int) -> str | None:
        """Apply one create or pay row, which has one outcome at most; other types do nothing."""
        tm = t_s * 1000
        if typ == "create":
            if self.paid:
                if self.delay_aware:
                    if self.timer > 0:
                        status = S.PAID if self.timer >= tm else S.PAID_CREATE_DELAYED
                        self._reset()
                        return status
                    return None
                self._reset()
                return S.PAID
            self._add(tm + S.PAYMENT_TIMEOUT_S * 1000, wb)
            return None
        if typ == "pay":
            if self.timer > 0:
                status = S.PAID if self.timer > tm else S.PAID_LATE
                self._reset()
                return status
            self.paid = True
            self._add(tm, wb)
        return None

    def fire(self, w: int | None) -> list[str]:
        """Fire pending timers due at watermark ``w`` (all of them when ``w`` is None)."""
        out = []
        if w is not None and w < self.due:
            return out
        for t in sorted(t for t, wb in self.pending.items() if w is None or t <= w and w > wb):
            del self.pending[t]
            if self.paid:
                out.append(S.PAY_WITHOUT_CREATE)
                self.timer = 0
                if not self.delay_aware:
                    self.paid = False
            else:
                out.append(S.UNPAID)
                self.paid, self.timer = False, 0
        self.due = self._first_due()
        return out

    def wake_times(self) -> set[int]:
        """Event times at which Spark should wake this order: a timer becomes due when
        W >= t and W exceeds the watermark at its registration, or the input ends."""
        return {min(max(t, wb + 1), END_OF_INPUT_MS) for t, wb in self.pending.items()}


class OrderMonitorProcessor(StatefulProcessor):
    """``transformWithState`` processor of groups of orders: blocks of ``EVENT_ROWS`` in, lists of outcomes out.

    A null ``w_before`` stands for the stream's own watermark. Per group and micro-batch it reads the state
    once, writes it once and keeps one Spark timer, for the order that is due first.
    """

    def __init__(self, profile="basic"):
        self.profile = S.get_profile(profile)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("orders", STATE_SCHEMA)

    def _load(self, orders) -> tuple[dict[int, OrderState], np.ndarray, int | None]:
        """The states of ``orders`` and of all orders with pending timers; the table of the others; the Spark timer."""
        opened, quiet, wake = self.state.get() or ([], b"", None)
        states = {o[0]: OrderState(self.profile.delay_aware, tuple(o)[1:]) for o in opened}
        known, others = take_orders(quiet, QUIET_COLUMNS, orders)
        for order_id, (max_seq, paid) in known.items():
            states[order_id] = OrderState(self.profile.delay_aware, (paid, 0, max_seq, [], []))
        return states, others, wake

    def _save(self, states: dict[int, OrderState], others: np.ndarray, wake: int | None) -> None:
        opened = [(order_id, *st.to_row()) for order_id, st in states.items() if st.pending]
        quiet = [(order_id, st.max_seq, st.paid) for order_id, st in states.items() if not st.pending]
        due = min((t for st in states.values() if st.pending for t in st.wake_times()), default=None)
        self.state.update((opened, put_orders(others, quiet), due))
        if due != wake:
            if wake is not None:
                self.handle.deleteTimer(wake)
            if due is not None:
                self.handle.registerTimer(due)

    def _emit(self, key, outcomes: list[tuple[int, str]]) -> Iterator[Row]:
        for i in range(0, len(outcomes), OUTCOMES_PER_ROW):
            orders, statuses = zip(*outcomes[i:i + OUTCOMES_PER_ROW])
            yield Row(order_id=named(key, orders), status=list(statuses))

    def handleInitialState(self, key, initialState: Row, timerValues: TimerValues) -> None:
        """Take over the states of orders from a block of ``STATE_ROWS``."""
        table = unpacked([initialState], STATE_ROWS)
        states, others, wake = self._load(table["order_id"].to_numpy())
        for order_id, *row in tuples(table):
            states[order_id] = OrderState(self.profile.delay_aware, row)
        self._save(states, others, wake)

    def _apply(self, table: pa.Table, states: dict[int, OrderState], live_wm: int) -> list[tuple[int, str]]:
        """Outcomes of the rows of ``table``, which come by order, ingest batch and seq."""
        outcomes = []
        st = order = batch = applied = last = None
        before = after = NO_WATERMARK
        for order_id, batch_no, seq, kind, time, w_before, w_after in tuples(table):
            if st is None or order_id != order:
                if st is not None and after >= st.due:
                    outcomes += [(order, s) for s in st.fire(after)]
                order, batch, after = order_id, None, NO_WATERMARK
                st = states.get(order_id)
                if st is None:
                    st = states[order_id] = OrderState(self.profile.delay_aware)
                applied = last = st.max_seq
            if seq == last or applied is not None and seq <= applied:
                continue  # a copy
            if batch_no != batch:
                batch, before = batch_no, live_wm if w_before is None else w_before
                # The watermark after the batch before this one was not above it.
                if before >= st.due:
                    outcomes += [(order_id, s) for s in st.fire(before)]
                after = before if w_after is None else w_after
            status = st.apply(kind, time, before)
            if status is not None:
                outcomes.append((order_id, status))
            last = seq
            if st.max_seq is None or seq > st.max_seq:
                st.max_seq = seq
        if st is not None and after >= st.due:
            outcomes += [(order, s) for s in st.fire(after)]
        return outcomes

    def handleInputRows(self, key, rows, timerValues: TimerValues) -> Iterator[Row]:
        spark_wm = timerValues.getCurrentWatermarkInMs()
        live_wm = spark_wm if spark_wm > 0 else NO_WATERMARK
        table = unpacked(rows, EVENT_ROWS).sort_by([(c, "ascending") for c in ("order_id", "batch_no", "seq")])
        states, others, wake = self._load(np.unique(table["order_id"].to_numpy()))
        outcomes = self._apply(table, states, live_wm)
        reached = pc.max(table["w_before"]).as_py()
        if reached is not None:
            outcomes += [(order_id, s) for order_id, st in states.items() if reached >= st.due for s in st.fire(reached)]
        self._save(states, others, wake)
        yield from self._emit(key, outcomes)

    def handleExpiredTimer(self, key, timerValues: TimerValues,
                           expiredTimerInfo: ExpiredTimerInfo) -> Iterator[Row]:
        watermark = timerValues.getCurrentWatermarkInMs()
        states, others, _ = self._load(np.array([], np.int64))
        due = watermark if watermark < END_OF_INPUT_MS else None
        outcomes = [(order_id, s) for order_id, st in states.items() for s in st.fire(due)]
        self._save(states, others, None)
        yield from self._emit(key, outcomes)

    def close(self) -> None:
        pass


# Matches of a group, side by side.
PAID_ON_TIME_SCHEMA = T.StructType([
    T.StructField("order_id", LONGS),
    T.StructField("create_time", LONGS),
    T.StructField("pay_time", LONGS),
    T.StructField("tx_id", T.ArrayType(T.StringType())),
])
MATCH_ROWS = pa.schema([("order_id", pa.int64()), ("seq", pa.int64()), ("event_type", pa.string()),
                        ("event_time", pa.int64()), ("tx_id", pa.string())])
# ``orders`` is a table: order, stage, time of the first create, highest seq.
FIRSTS_SCHEMA = T.StructType([T.StructField("orders", T.BinaryType())])
FIRSTS_COLUMNS = 4
NEW, CREATED, PAID_FIRST, DECIDED = range(4)


class PaidOnTimeProcessor(StatefulProcessor):
    """Emit an order once its first create and first pay (by seq) have both arrived and
    the pay came after the create and before its deadline. Rows arrive in seq order, so
    the first create or pay seen is the first by seq; after the decision only a marker stays.
    Takes groups of orders as blocks of ``MATCH_ROWS``."""

    def __init__(self, timeout_s: int = S.PAYMENT_TIMEOUT_S):
        self.timeout_s = timeout_s

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("firsts", FIRSTS_SCHEMA)

    def handleInputRows(self, key, rows, timerValues: TimerValues) -> Iterator[Row]:
        table = unpacked(rows, MATCH_ROWS).sort_by([("order_id", "ascending"), ("seq", "ascending")])
        row = self.state.get()
        known, others = take_orders(row[0] if row else None, FIRSTS_COLUMNS, np.unique(table["order_id"].to_numpy()))
        matches, changed, order = [], [], None
        stage = created = applied = top = None
        for order_id, seq, kind, time, tx_id in tuples(table):
            if order_id != order:
                if order is not None:
                    changed.append((order, stage, created, top))
                order = order_id
                stage, created, top = known.get(order_id, (NEW, 0, None))
                applied = top
            if applied is not None and seq <= applied:
                continue  # a copy
            top = seq if top is None else max(top, seq)
            if stage == NEW:
                stage, created = (CREATED, time) if kind == "create" else (PAID_FIRST, 0)
            elif stage == CREATED and kind == "pay":
                stage = DECIDED
                if time < created + self.timeout_s:
                    matches.append((order_id, created, time, tx_id))
            elif stage == PAID_FIRST and kind == "create":
                stage = DECIDED  # never on time
        if order is not None:
            changed.append((order, stage, created, top))
        self.state.update((put_orders(others, changed),))
        if matches:
            orders, creates, pays, tx_ids = zip(*matches)
            yield Row(order_id=named(key, orders), create_time=list(creates), pay_time=list(pays), tx_id=list(tx_ids))

    def close(self) -> None:
        pass
