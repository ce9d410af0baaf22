"""The live monitor over a folder to which producers append text files of feed lines.

Each call takes in the files that are new, as one micro-batch of any number of ingest batches:
files in a folder ``batch_no=N`` belong to one ingest batch, every other file is one of its own, in
order of modification time. Within an ingest batch, lines count in order of file name and place.

Only a line feed ends a line; one carriage return directly before it is dropped, and a byte-order
mark stays in its line. Lines have no numbers, so every line counts. Lines that fail to parse go to
the folder ``quarantine`` and change nothing else.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch import schemas as S
from tillwatch.functions.arith import wrap_affine
from tillwatch.operators.feedparse import split_line
from tillwatch.session import configure, saved, ship_library
from tillwatch.streaming import jobs as J

EVENTS = "seq long, order_id long, event_type string, event_time long, batch_no long, w_before long, w_after long"
# How far the feed has been taken in: the next line and ingest batch, and the highest event time so far.
PROGRESS = "lines long, batches long, highest long"


def numbered_lines(files: DataFrame) -> DataFrame:
    """``path, arrived, place, value`` of each line of whole files (``path, arrived, content``)."""
    lines = F.split(F.regexp_replace("content", r"\n\z", ""), "\n")
    return (files.where("content != ''").select("path", "arrived", F.posexplode(lines).alias("place", "value"))
                 .withColumn("value", F.regexp_replace("value", r"\r\z", "")))


def _batches_of(parsed: DataFrame, before, lag_ms: int) -> DataFrame:
    """One row per file: its ingest batch, the number of its first line, and the watermarks around the batch."""
    files = parsed.groupBy("path", "arrived").agg(
        F.count(F.lit(1)).alias("lines"), F.max(F.when(F.col("reason").isNull(), F.col("_event_time"))).alias("top"))
    given = F.regexp_extract("path", r"/batch_no=(\d+)/", 1).try_cast("long")
    files = files.withColumn("group", F.struct(
        F.coalesce(given, F.lit(-1)).alias("given"), F.when(given.isNull(), F.col("arrived")).alias("arrived"),
        F.when(given.isNull(), F.col("path")).alias("path")))
    # These windows see one row per new file, not the lines.
    earlier_files = Window.orderBy("group", "path").rowsBetween(Window.unboundedPreceding, -1)
    by_batch = Window.orderBy("group")
    highest = F.max("top").over(by_batch.rangeBetween(Window.unboundedPreceding, 0))
    files = files.select(
        "path", (F.coalesce(F.sum("lines").over(earlier_files), F.lit(0)) + before.lines).alias("first"),
        (F.dense_rank().over(by_batch) - 1 + before.batches).alias("batch_no"),
        F.greatest(highest, F.lit(before.highest).cast("long")).alias("highest"))
    earlier_batches = Window.orderBy("batch_no").rangeBetween(Window.unboundedPreceding, -1)
    previous = F.coalesce(F.max("highest").over(earlier_batches), F.lit(before.highest).cast("long"))
    return files.select("*", *[(wrap_affine(top, 0, 1000) - lag_ms).alias(name)
                               for name, top in (("w_before", previous), ("w_after", F.col("highest")))])


def land_text_lines(spark: SparkSession, folder: str, run_dir: str, lag_ms: int) -> None:
    """Parse the files that are new in ``folder`` and append their events to the table ``landing`` of ``run_dir``.

    Every micro-batch notes how far it came, so the next one reads no old line. One that is repeated after a
    stop replaces what it had written.
    """
    def append(batch: DataFrame, batch_id: int) -> None:
        def path(table: str) -> str:
            return os.path.join(run_dir, table, f"micro_batch={batch_id}")

        notes = spark.read.schema(PROGRESS + ", micro_batch long").parquet(os.path.join(run_dir, "progress"))
        before = notes.where(F.col("micro_batch") < batch_id).agg(
            F.coalesce(F.max("lines"), F.lit(0)).alias("lines"), F.coalesce(F.max("batches"), F.lit(0)).alias("batches"),
            F.max("highest").alias("highest")).first()
        parsed = saved(split_line(numbered_lines(batch)), "feed-lines")
        files = saved(_batches_of(parsed, before, lag_ms), "feed-files")
        parsed.where("reason is not null").select("path", "place", "value", "reason").write.mode("overwrite").parquet(
            path("quarantine"))
        (parsed.where("reason is null").join(files, "path")
               .select((F.col("first") + F.col("place")).alias("seq"), F.col("_order_id").alias("order_id"),
                       F.col("_event_type").alias("event_type"), F.col("_event_time").alias("event_time"),
                       F.col("batch_no").cast("long").alias("batch_no"), "w_before", "w_after")
               .write.mode("overwrite").parquet(path("landing")))
        files.agg(F.lit(before.lines + parsed.count()).alias("lines"),
                  F.coalesce(F.max("batch_no") + 1, F.lit(before.batches)).cast("long").alias("batches"),
                  F.coalesce(F.max("highest"), F.lit(before.highest).cast("long")).alias("highest")
                  ).write.mode("overwrite").parquet(path("progress"))

    spark.createDataFrame([], PROGRESS).write.mode("ignore").parquet(os.path.join(run_dir, "progress", "micro_batch=-1"))
    # By default every folder is listed by a task of its own, which takes far longer than the listing.
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", 4 * spark.sparkContext.defaultParallelism)
    # Whole files keep the order of their lines and a byte-order mark, which the line reader does not.
    files = (spark.readStream.text(folder, wholetext=True, recursiveFileLookup=True)
                  .select(F.col("_metadata.file_path").alias("path"),
                          F.col("_metadata.file_modification_time").alias("arrived"), F.col("value").alias("content")))
    J.run_to_end(files.writeStream.foreachBatch(append).option("checkpointLocation", os.path.join(run_dir, "landing-ckpt"))
                      .trigger(availableNow=True).start())


def monitor_text_lines(spark: SparkSession, folder: str, run_dir: str, profile="basic", end_of_input: bool = False) -> DataFrame:
    """Take in the text files that are new in ``folder`` and return all outcomes so far.

    Call it again, with the same ``run_dir``, when more files have come: orders and timers go on from there.
    ``end_of_input`` says that none will come, and fires every timer that is left.
    """
    configure(spark)
    ship_library(spark)
    J.use_rocksdb(spark)
    prof = S.get_profile(profile)
    landing, out = os.path.join(run_dir, "landing"), os.path.join(run_dir, "out")
    land_text_lines(spark, folder, run_dir, prof.watermark_lag_ms)
    if end_of_input:
        end = spark.createDataFrame([(-1, -1, "end", 0, None, None, None)], EVENTS)
        end.write.mode("ignore").parquet(os.path.join(landing, "micro_batch=-1"))
    events = J.read_landing(spark, landing, EVENTS)
    J.run_to_end(J.start_monitor(J.monitor_events(events, prof), out, os.path.join(run_dir, "ckpt"), prof))
    return J.read_monitor_output(spark, out, prof)
