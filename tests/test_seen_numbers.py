"""Dropping repeated rows of a numbered stream across restarts, and what it remembers."""

import datetime
import os

from pyspark.sql import functions as F

from tillwatch import schemas as S
from tillwatch.session import scratch_path, ship_library
from tillwatch.streaming import jobs as J
from tillwatch.streaming.seen import BLOCK, drop_numbered_replays


def test_each_number_once_and_small_state(spark):
    ship_library(spark)
    J.use_rocksdb(spark)
    run = scratch_path(spark, "seen-numbers")
    landing, out, ckpt = (os.path.join(run, n) for n in ("landing", "out", "ckpt"))
    when = datetime.datetime(2019, 5, 21, 1, 2, 3, 456789)

    def deliver(rows):
        rows.write.mode("append").parquet(landing)
        stream = drop_numbered_replays(J.read_landing(spark, landing, S.ORDER_EVENTS), "seq")
        J.run_to_end(J.start_append(stream, out, ckpt))

    def events(numbers):
        return spark.createDataFrame([(n, 2**62 + 1, "pay", None, None, when, 1) for n in numbers], S.ORDER_EVENTS)

    def many(first, last):  # Made-up events, as many as fill whole blocks.
        return spark.range(first, last).select(
            F.col("id").alias("seq"), F.lit(1).cast("long").alias("order_id"), F.lit("create").alias("event_type"),
            F.lit("").alias("tx_id"), F.col("id").alias("event_time"), F.lit(when).alias("arrived_at"),
            F.lit(0).alias("batch_no"))

    odd = [-1, -BLOCK, 2**62, 2**62 + 1, None]
    deliver(events(odd + odd).union(many(BLOCK, 3 * BLOCK)))
    # After a restart: copies of old rows, and numbers far behind those already read.
    deliver(events([*odd, 5, 5, BLOCK - 1]).union(many(2 * BLOCK, 4 * BLOCK)))

    got = spark.read.schema(S.ORDER_EVENTS).parquet(out)
    few = got.where("event_type = 'pay'").collect()
    assert sorted((r.seq is None, r.seq or 0) for r in few) == sorted((n is None, n or 0) for n in [*odd, 5, BLOCK - 1])
    assert {tuple(r)[1:] for r in few} == {(2**62 + 1, "pay", None, None, when, 1)}
    rest = got.where("event_type = 'create'")
    assert (rest.count(), rest.agg(F.count_distinct("seq")).first()[0]) == (3 * BLOCK, 3 * BLOCK)

    state = spark.read.format("statestore").option("stateVarName", "seen").load(ckpt)
    sizes = [r[0] for r in state.select(F.length("value.flags")).collect()]
    assert len(sizes) == 6 and max(sizes) < 60
