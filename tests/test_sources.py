import os

import pytest
from pyspark.sql import functions as F

from tillwatch.operators.feedparse import parse_order_events
from tillwatch.operators.reconcile import reconcile_orders
from tillwatch.session import scratch_path
from tillwatch.sources.lines import ingest_lines
from tillwatch.streaming.jobs import route_outcomes

# The basic monitor's sample log, in arrival order, as text lines.
SAMPLE = """34729,create,,1558430842
34730,create,,1558430843
34729,pay,sd76f87d6,1558430844
34730,modify,3hu3k2432,1558430845
34731,create,,1558430846
34731,pay,35jue34we,1558430849
34732,create,,1558430852
34733,create,,1558430855
34734,create,,1558430859
34734,create,,1558431000
34733,pay,,1558431000
34732,pay,,1558449999
"""


def write_lines(spark, text):
    path = scratch_path(spark, "lines")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.txt"), "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_text_lines_to_outcomes(spark):
    lines = ingest_lines(spark, write_lines(spark, SAMPLE))
    lines = lines.withColumn("seq", F.monotonically_increasing_id())
    events = parse_order_events(lines, on_error="fail")
    main, side = route_outcomes(reconcile_orders(events, "basic"))
    assert sorted((r.order_id, r.status) for r in main.collect()) == [
        (34729, "paid"), (34731, "paid"), (34733, "paid")]
    assert sorted((r.order_id, r.status) for r in side.collect()) == [
        (34730, "unpaid"), (34732, "paid_late"), (34734, "unpaid"), (34734, "unpaid")]


def test_fail_mode_stops_on_malformed_line(spark):
    lines = ingest_lines(spark, write_lines(spark, "1,create,,5\n1,create\n"))
    with pytest.raises(Exception, match="malformed order line"):
        parse_order_events(lines, on_error="fail").collect()
    assert parse_order_events(lines).count() == 1


def test_text_stream(spark):
    path = write_lines(spark, SAMPLE)
    stream = ingest_lines(spark, path, streaming=True)
    q = stream.writeStream.format("memory").queryName("lines_probe").trigger(availableNow=True).start()
    q.awaitTermination()
    assert spark.table("lines_probe").count() == 12


def test_order_lines_stream_restarts_and_matches_batch(spark, sf0001):
    from tillwatch.operators.feedparse import parse_order_lines
    from tillwatch.plans.streams import stream_order_lines
    from tillwatch.streaming.jobs import run_to_end

    lines = spark.read.parquet(os.path.join(sf0001, "order_feed_lines.parquet"))
    run = scratch_path(spark, "lines-stream")
    landing, out, ckpt = (os.path.join(run, n) for n in ("landing", "out", "ckpt"))
    mid = lines.approxQuantile("batch_no", [0.5], 0.0)[0]
    lines.where(F.col("batch_no") <= mid).write.mode("append").parquet(landing)
    run_to_end(stream_order_lines(spark, landing, out, ckpt))
    lines.where(F.col("batch_no") > mid).write.mode("append").parquet(landing)
    run_to_end(stream_order_lines(spark, landing, out, ckpt))
    got = spark.read.parquet(out).where(F.col("valid").cast("string") == "true").select("line_no", "order_id", "event_type", "tx_id", "event_time")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, parse_order_lines(lines).collect()))


def test_only_a_line_feed_ends_a_line(spark):
    # Text made up for this test.
    path = write_lines(spark, "")
    with open(os.path.join(path, "part-0.txt"), "wb") as fh:
        fh.write(b"a\rb\nc\r\nd\r\r\n\n")
    assert sorted(r.value for r in ingest_lines(spark, path).collect()) == ["", "a\rb", "c", "d\r"]
