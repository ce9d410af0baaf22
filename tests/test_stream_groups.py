"""Streams that keep their state by groups of orders or numbers, with made-up events."""

import os
from types import SimpleNamespace

import pyarrow as pa
from pyspark.sql import Row
from pyspark.sql import functions as F

from tillwatch import schemas as S
from tillwatch.session import scratch_path, ship_library
from tillwatch.streaming import jobs as J
from tillwatch.streaming.blocks import in_blocks
from tillwatch.streaming.monitor import EVENT_ROWS, NO_WATERMARK, OrderMonitorProcessor
from tillwatch.streaming.seen import drop_numbered_replays

BASE = 1558430000
ORDERS = 300


def _events(spark):
    """A create and a pay of each order; every third pay is late. Rows without an order make one more."""
    ids = [*range(ORDERS), None]
    rows = [(2 * i, o, "create", "", BASE, None, 0) for i, o in enumerate(ids)]
    rows += [(2 * i + 1, o, "pay", f"t{i}", BASE + (1000 if i % 3 == 0 else 10), None, 0) for i, o in enumerate(ids)]
    return spark.createDataFrame(rows, S.ORDER_EVENTS)


def _stream(spark, rows, job):
    """What ``job`` writes for two deliveries of the same rows, and its checkpoint."""
    ship_library(spark)
    J.use_rocksdb(spark)
    run = scratch_path(spark, "stream-groups")
    landing, out, ckpt = (os.path.join(run, n) for n in ("landing", "out", "ckpt"))
    for _ in range(2):
        rows.write.mode("append").parquet(landing)
        J.run_to_end(J.start_append(job(J.read_landing(spark, landing, S.ORDER_EVENTS)), out, ckpt))
    return spark.read.parquet(out), ckpt


def _groups(spark, ckpt, name):
    return spark.read.format("statestore").option("stateVarName", name).load(ckpt).count()


def test_monitor_keeps_few_states(spark):
    got, ckpt = _stream(spark, _events(spark), lambda rows: J.monitor_events(rows, groups=2))
    late = [o for o in [*range(ORDERS), None] if (ORDERS if o is None else o) % 3 == 0]
    paid = got.where("status = 'paid'").select("order_id").collect()
    assert sorted(r[0] for r in paid) == [o for o in range(ORDERS) if o not in late]
    others = {r[0] for r in got.where("status != 'paid'").collect()}
    assert others == set(late)
    assert _groups(spark, ckpt, "orders") == 3  # Two, and one of the rows without an order.


def test_paid_on_time_keeps_few_states(spark):
    got, ckpt = _stream(spark, _events(spark), lambda rows: J.paid_on_time(rows, groups=2))
    assert sorted(tuple(r) for r in got.collect()) == [
        (o, BASE, BASE + 10, 10, f"t{o}") for o in range(ORDERS) if o % 3]
    assert _groups(spark, ckpt, "firsts") == 3


def test_numbers_far_apart_keep_few_states(spark):
    rows = _events(spark).withColumn("seq", F.col("seq") * 10**12 - 10**14)
    got, ckpt = _stream(spark, rows, lambda stream: drop_numbered_replays(stream, "seq", groups=2))
    assert sorted(map(str, got.collect())) == sorted(map(str, rows.collect()))
    assert _groups(spark, ckpt, "seen") == 2


def test_orders_the_watermark_has_passed_do_not_stay_open():
    passed = (BASE + 5000) * 1000
    rows = [(1, 0, 1, "create", BASE, NO_WATERMARK, BASE * 1000), (2, 7, 2, "create", BASE + 5000, passed, passed)]
    block = pa.RecordBatch.from_pylist([dict(zip(EVENT_ROWS.names, r)) for r in rows], EVENT_ROWS).serialize().to_pybytes()
    saved = []
    state = SimpleNamespace(get=lambda: None, update=saved.append)
    monitor = OrderMonitorProcessor()
    monitor.init(SimpleNamespace(getValueState=lambda *_: state, registerTimer=lambda _: None))
    found = list(monitor.handleInputRows((0,), iter([Row(block=block)]), SimpleNamespace(getCurrentWatermarkInMs=lambda: 0)))
    assert found == [Row(order_id=[1], status=[S.UNPAID])]
    assert [order[0] for order in saved[0][0]] == [2]


def test_gathered_groups_make_one_block_each(spark):
    rows = spark.range(0, 1000, 1, 7).select(F.col("id").alias("order_id"))
    blocks = in_blocks(rows, pa.schema([("order_id", pa.int64())]), groups=20, gather=True).collect()
    assert sorted(b.order_group for b in blocks) == list(range(20))
    assert sum(pa.ipc.read_record_batch(pa.py_buffer(b.block), pa.schema([("order_id", pa.int64())])).num_rows for b in blocks) == 1000


def test_quarantine_remembers_malformed_lines_only(spark):
    run = scratch_path(spark, "test-quarantine")
    landing, out, ckpt = (os.path.join(run, n) for n in ("landing", "out", "ckpt"))
    schema = "line_no long, value string"
    # Invented lines, every tenth malformed, all delivered twice.
    lines = spark.createDataFrame([(i, f"{i},pay,,5" if i % 10 else f"{i};pay") for i in range(200)] * 2, schema)
    lines.write.parquet(landing)
    J.run_to_end(J.start_append(J.quarantine_lines(J.read_landing(spark, landing, schema)), out, ckpt))
    expected = [(i, f"{i};pay") for i in range(0, 200, 10)]
    assert sorted((r.line_no, r.value) for r in spark.read.parquet(out).collect()) == expected
    assert spark.read.format("statestore").load(ckpt).count() == len(expected)


def test_replays_keep_state_in_few_partitions(spark):
    from tillwatch.plans.streams import _few_partitions
    name, usual = "spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set(name, "5000")
        with _few_partitions(spark):
            assert int(spark.conf.get(name)) == 4 * spark.sparkContext.defaultParallelism
        assert spark.conf.get(name) == "5000"
    finally:
        spark.conf.set(name, usual)
