"""Daily outcome changes against applying all rows anew for every day, on a log made up for the test."""

import copy
import datetime as dt
import random
from collections import Counter

import pytest

from statemachine import OrderState
from tillwatch import schemas as S
from tillwatch.operators import dailychanges
from tillwatch.session import scratch_path

DAY = 86_400
FIRST = 1_772_409_600 // DAY  # 2026-03-02


def _log():
    rng, rows = random.Random(11), []
    for seq in rng.sample(range(5000), 900):
        arrival = (FIRST + rng.choice([0, 1, 2, 4])) * DAY + rng.choice([0, rng.randrange(DAY), DAY - 1])
        stamp = rng.choice([arrival, arrival - rng.randrange(3 * DAY), arrival + rng.randrange(DAY), -7, 0, arrival - 900])
        order = rng.choice([1, rng.randrange(150)])  # order 1 holds half of all rows
        rows += [(seq, order, rng.choice(["create", "create", "pay", "pay", "cancel", None]), stamp, arrival)] * rng.choice([1, 1, 2])
    return rows


def _events(spark, rows):
    return spark.createDataFrame([(s, o, k, "", t, dt.datetime.fromtimestamp(a, dt.timezone.utc), 1) for s, o, k, t, a in rows],
                                 S.ORDER_EVENTS)


def _expected(rows):
    states, emitted, before, out = {}, Counter(), Counter(), Counter()
    for day in sorted({r[4] // DAY for r in rows}):
        for _, order, kind, t, _ in sorted(({r[0]: r for r in rows if r[4] // DAY == day}).values(), key=lambda r: r[0]):
            emitted.update((order, s) for s in states.setdefault(order, OrderState("basic")).apply(kind, t))
        now = emitted + Counter((o, s) for o, st in states.items() for s in copy.deepcopy(st).fire_upto((day + 1) * DAY * 1000))
        for key in now.keys() | before.keys():
            if now[key] != before[key]:
                out[(day, *key)] = now[key] - before[key]
        before = now
    return dict(out)


def _reported(spark, store):
    rows = dailychanges.outcome_changes(spark, store).collect()
    got = {((r.day - dt.date(1970, 1, 1)).days, r.order_id, r.status): r.change for r in rows}
    assert len(got) == len(rows)
    return got


@pytest.mark.parametrize("chunk_rows", [None, 60])
def test_changes_equal_full_runs(spark, chunk_rows):
    rows, store = _log(), scratch_path(spark, "changes")
    dailychanges.report_new_days(_events(spark, rows), store, chunk_rows)
    expected = _expected(rows)
    assert _reported(spark, store) == expected and min(expected.values()) < 0


def test_goes_on_after_a_stop_and_counts_no_day_twice(spark, monkeypatch):
    rows, store = _log(), scratch_path(spark, "changes")
    add_day, calls = dailychanges._add_day, []

    def stopped_in_third_day(*args):
        place = add_day(*args)
        calls.append(place)
        if len(calls) == 3:
            raise KeyboardInterrupt  # all of the day is written, but not yet named as finished
        return place

    monkeypatch.setattr(dailychanges, "_add_day", stopped_in_third_day)
    with pytest.raises(KeyboardInterrupt):
        dailychanges.report_new_days(_events(spark, rows), store)
    assert _reported(spark, store) == {k: n for k, n in _expected(rows).items() if k[0] < FIRST + 2}
    # The two finished days are not read again: their rows can be gone.
    dailychanges.report_new_days(_events(spark, [r for r in rows if r[4] // DAY >= FIRST + 2]), store)
    dailychanges.report_new_days(_events(spark, rows), store)
    assert len(calls) == 5 and _reported(spark, store) == _expected(rows)


def test_empty_log(spark):
    store = scratch_path(spark, "changes")
    dailychanges.report_new_days(_events(spark, []), store)
    assert _reported(spark, store) == {}


def test_open_orders_are_one_row_and_reports_go_on_from_earlier_stores(spark):
    """Orders made up for the test: 1 waits for days, 2 has two timers, 3 is paid late, 4 pays without an order, 5 has no time."""
    start = FIRST * DAY
    rows = [(1, 1, "create", start, start), (2, 2, "create", start, start), (3, 2, "create", start + 5, start),
            (4, 3, "create", start, start), (5, 4, "pay", start, start), (6, 5, "create", None, start), (7, 5, "pay", None, start),
            (8, 3, "pay", start + DAY, start + DAY), (9, 4, "create", start + DAY, start + DAY), (10, 6, "cancel", start, start + 2 * DAY)]
    store = scratch_path(spark, "changes")
    dailychanges.report_new_days(_events(spark, [r for r in rows if r[4] == start]), store)
    (place,) = dailychanges._finished_days(spark, store).values()
    state = spark.read.schema(dailychanges.STATE).parquet(f"{store}/days/{place}/state")
    assert sorted(((r.order_id, r.is_pay) for r in state.collect() if r.val), key=str) == [
        (1, False), (2, False), (2, None), (3, False), (4, True)]

    # The same day as earlier versions kept it: last rows apart from the timers.
    apart = state.where("is_pay is not null").selectExpr("order_id", "cast(null as long) as val", "is_pay", "t").union(
        state.where("val is not null").selectExpr("order_id", "val", "cast(null as boolean)", "cast(null as long)"))
    earlier = scratch_path(spark, "changes")
    apart.write.parquet(f"{earlier}/days/{place}/state")
    dailychanges.outcome_changes(spark, store).write.parquet(f"{earlier}/days/{place}/changes")
    spark.read.parquet(f"{store}/finished").write.parquet(f"{earlier}/finished")
    for folder in (store, earlier):
        dailychanges.report_new_days(_events(spark, rows), folder)
    assert _reported(spark, store) == _reported(spark, earlier) == {
        (FIRST, 1, S.UNPAID): 1, (FIRST, 2, S.UNPAID): 2, (FIRST, 3, S.UNPAID): 1, (FIRST, 4, S.PAY_WITHOUT_CREATE): 1,
        (FIRST + 1, 3, S.UNPAID): -1, (FIRST + 1, 3, S.PAID_LATE): 1,
        (FIRST + 1, 4, S.PAY_WITHOUT_CREATE): -1, (FIRST + 1, 4, S.PAID): 1}
