"""Record schemas and the two order-monitor profiles."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The typed order event log as delivered (one row per delivered event).
ORDER_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("tx_id", T.StringType()),
    T.StructField("event_time", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("batch_no", T.IntegerType()),
])

# Raw text lines of the order socket feed.
ORDER_FEED_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("batch_no", T.IntegerType()),
])

# Partial user records, one JSON object per message.
USER_FEED = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

# A parsed order event, as the matchers consume it.
ORDER_EVENT = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("tx_id", T.StringType()),
    T.StructField("event_time", T.LongType()),
])

# One outcome of the order monitor.
ORDER_RESULT = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("result_msg", T.StringType()),
    T.StructField("channel", T.StringType()),
])

RESULT_COLUMNS = ["order_id", "status", "result_msg", "channel"]

PAID = "paid"
PAID_LATE = "paid_late"
PAID_CREATE_DELAYED = "paid_create_delayed"
UNPAID = "unpaid"
PAY_WITHOUT_CREATE = "pay_without_create"
STATUSES = (PAID, PAID_LATE, PAID_CREATE_DELAYED, UNPAID, PAY_WITHOUT_CREATE)

# Payment deadline after a create, in seconds.
PAYMENT_TIMEOUT_S = 900


@dataclass(frozen=True)
class Profile:
    """How a monitor matches creates with pays and what it reports.

    ``delay_aware`` adds the ``paid_create_delayed`` outcome, lets a create that
    follows an expired lone pay pass silently, and keeps ``paid`` set when a lone
    pay's timer fires.
    """

    name: str
    delay_ms: int          # allowed disorder of the event-time watermark, in ms
    delay_aware: bool
    messages: dict         # status -> result_msg, spaces and punctuation exact
    main_statuses: frozenset

    def channel(self, status: str) -> str:
        return "main" if status in self.main_statuses else "side"

    @property
    def watermark_lag_ms(self) -> int:
        """W = highest event time (ms) minus this amount."""
        return self.delay_ms + 1


# Result messages of the basic monitor, as it prints them.
BASIC = Profile(
    name="basic",
    delay_ms=1000,
    delay_aware=False,
    messages={
        PAID: "payed successfully",
        PAID_LATE: "this order is timeout",
        UNPAID: "order timeout ... ",
        PAY_WITHOUT_CREATE: "payed but no create ...",
    },
    main_statuses=frozenset({PAID}),
)

# Result messages of the delay-aware monitor, as it prints them.
DELAY_AWARE = Profile(
    name="delay_aware",
    delay_ms=2000,
    delay_aware=True,
    messages={
        PAID: " 支付成功 。。。",
        PAID_CREATE_DELAYED: " 支付成功 ,但是订单事件延迟 。。。",
        PAID_LATE: " 支付超时 。。。 ",
        PAY_WITHOUT_CREATE: "支付成功，下单事件未到达 。。。",
        UNPAID: "订单取消 。。。",
    },
    main_statuses=frozenset({PAID, PAID_CREATE_DELAYED}),
)

PROFILES = {p.name: p for p in (BASIC, DELAY_AWARE)}


def get_profile(profile) -> Profile:
    if isinstance(profile, Profile):
        return profile
    return PROFILES[profile]


# Labels under which monitor outputs are written, by channel.
CHANNEL_LABELS = {"main": "payed", "side": "timeoutorder"}
