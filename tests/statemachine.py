"""A direct, row-at-a-time statement of the order monitor rules, for checking the Spark jobs.

It follows the rules literally: rows apply per order in seq order to a state of
(paid, timer, pending set); the streaming variant fires timers between batches.
"""

from collections import defaultdict

MSG = {
    "basic": {"paid": "payed successfully", "paid_late": "this order is timeout",
              "unpaid": "order timeout ... ", "pay_without_create": "payed but no create ..."},
    "delay_aware": {"paid": " 支付成功 。。。", "paid_create_delayed": " 支付成功 ,但是订单事件延迟 。。。",
                    "paid_late": " 支付超时 。。。 ", "pay_without_create": "支付成功，下单事件未到达 。。。",
                    "unpaid": "订单取消 。。。"},
}


class OrderState:
    def __init__(self, profile):
        self.da = profile == "delay_aware"
        self.paid = False
        self.timer = 0
        self.pending = set()

    def reset(self):
        self.pending.discard(self.timer)
        self.paid = False
        self.timer = 0

    def apply(self, typ, t):
        tm = t * 1000
        if typ == "create":
            if self.paid:
                if self.da:
                    if self.timer > 0:
                        status = "paid" if self.timer >= tm else "paid_create_delayed"
                        self.reset()
                        return [status]
                    return []
                self.reset()
                return ["paid"]
            v = tm + 900000
            self.pending.add(v)
            self.timer = v
            return []
        if typ == "pay":
            if self.timer > 0:
                status = "paid" if self.timer > tm else "paid_late"
                self.reset()
                return [status]
            self.paid = True
            self.pending.add(tm)
            self.timer = tm
            return []
        return []

    def fire_upto(self, limit=None):
        out = []
        for v in sorted(self.pending):
            if limit is not None and v > limit:
                break
            self.pending.discard(v)
            if self.paid:
                out.append("pay_without_create")
                self.timer = 0
                if not self.da:
                    self.paid = False
            else:
                out.append("unpaid")
                self.paid = False
                self.timer = 0
        return out


def reconcile(rows, profile="basic"):
    """rows: iterable of (order_id, seq, event_type, event_time). Returns sorted (order_id, status)."""
    seen = set()
    by_order = defaultdict(list)
    for order_id, seq, typ, t in rows:
        if seq in seen:
            continue
        seen.add(seq)
        by_order[order_id].append((seq, typ, t))
    out = []
    for order_id, rs in by_order.items():
        st = OrderState(profile)
        for _, typ, t in sorted(rs):
            out += [(order_id, s) for s in st.apply(typ, t)]
        out += [(order_id, s) for s in st.fire_upto()]
    return sorted(out)


def monitor(rows, profile="basic", lag_ms=None, flush=True, states=False):
    """Streaming monitor: rows (order_id, seq, event_type, event_time, batch_no).

    Batches apply in batch_no order, rows in seq order; after each batch the
    watermark W = max event_time so far * 1000 - lag; if W rose, due timers fire.
    """
    if lag_ms is None:
        lag_ms = 1001 if profile == "basic" else 2001
    seen = set()
    batches = defaultdict(list)
    for order_id, seq, typ, t, b in rows:
        if seq in seen:
            continue
        seen.add(seq)
        batches[b].append((seq, order_id, typ, t))
    st = {}
    out = []
    wm = None
    max_t = None
    for b in sorted(batches):
        for seq, order_id, typ, t in sorted(batches[b]):
            s = st.setdefault(order_id, OrderState(profile))
            out += [(order_id, x) for x in s.apply(typ, t)]
            max_t = t if max_t is None else max(max_t, t)
        new_wm = max_t * 1000 - lag_ms
        if wm is None or new_wm > wm:
            wm = new_wm
            for order_id, s in st.items():
                out += [(order_id, x) for x in s.fire_upto(wm)]
    if flush:
        for order_id, s in st.items():
            out += [(order_id, x) for x in s.fire_upto()]
    if states:
        return sorted(out), st
    return sorted(out)
