"""Mixes the sources of a corpus to target weights, in words.

A source's target is its weighted share of all words, but at most ``MAX_EPOCHS`` times its own
words; what a small source cannot take goes to the others by weight. A source gives complete
epochs first. The words still missing come from documents drawn without replacement by
Efraimidis and Spirakis: each draws an exponential key that its quality weight scales down, and
the smallest keys are taken until the budget is filled.

No source is sorted as a whole. Keys fall into buckets whose word totals show which buckets are
taken in full; only the one in which the budget ends is sorted.

Only DataFrame functions are used. A word is a run of characters other than space and the
controls tab to carriage return. Null and empty texts have no words and take none. A null source
is a source of its own, last in order. Draws depend on the row alone, so a rerun gives the same
mix; rows that repeat are drawn each, one after the other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillwatch.session import saved

# Weights of the sources in code point order, repeating.
SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
WORD = r"[^\x20\x09-\x0D]+"
SOURCE = ["no_source", "source"]


def quality_weight() -> Column:
    """How much more often than an unlabelled document one with labels ``quality, toxic`` is drawn."""
    return F.when(F.col("toxic") == 1, 0.25).when(F.col("quality") == 1, 2.0).when(F.col("quality") == 0, 0.5).otherwise(1.0)


def measured(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             source_col: str = "source", seed: int = 1) -> DataFrame:
    """``id, no_source, source, size, weight, key`` of every row of ``docs``; the lowest of an id's weights counts."""
    source, text = F.col(source_col).cast("string"), F.col(text_col)
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), text), 11) + 0.5) / float(1 << 53)
    sized = docs.select(F.col(id_col).alias("id"), source.isNull().alias("no_source"),
                        F.coalesce(source, F.lit("")).alias("source"), draw.alias("draw"),
                        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    weights = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("id")).agg(
        F.min(quality_weight()).alias("weight"))
    return sized.join(weights, "id", "left").select(
        "id", *SOURCE, "size", F.coalesce("weight", F.lit(1.0)).alias("weight"),
        (-F.log("draw") / F.coalesce("weight", F.lit(1.0))).alias("key"))


def source_targets(sizes: DataFrame, weights=SOURCE_WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Adds ``target`` to one row per source (``no_source, source, source_size``).

    All sources below their limit get the same number of words per unit of weight. With the sources in the order
    in which they reach their limits, that number is the largest of what remains per open weight at each of them.
    """
    place = F.row_number().over(Window.orderBy(*SOURCE)) - 1
    limited = sizes.withColumn("share", F.get(F.array(*map(F.lit, weights)), place % len(weights))).withColumn(
        "limit", F.col("source_size") * max_epochs)
    by_limit = Window.orderBy(F.col("limit") / F.col("share"), *SOURCE)
    full = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    still_open = F.sum("share").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    everywhere = Window.partitionBy()
    level = limited.withColumn("level", (F.sum("source_size").over(everywhere) - full) / still_open)
    target = F.least(F.col("limit").cast("double"), F.max("level").over(everywhere) * F.col("share"))
    return level.select(*SOURCE, "source_size", target.alias("target"))


def mix(rows: DataFrame, rows_per_bucket: int = 10_000) -> DataFrame:
    """``rows`` (a written table as :func:`measured` gives it) with ``source_size, target, taken``."""
    n, lightest = rows.agg(F.count(F.lit(1)), F.min("weight")).first()
    buckets = 1 + n // rows_per_bucket
    # Even for the lightest documents; a heavier one is at most as much likelier in a bucket as it weighs more.
    bucket = F.floor((1 - F.exp(-F.col("key") * (lightest or 1.0))) * buckets)
    rows = rows.withColumn("bucket", F.least(bucket, F.lit(buckets - 1)))

    filled = rows.groupBy(*SOURCE, "bucket").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy(*SOURCE).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    filled = saved(filled.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0))), "bucket-words")
    targets = source_targets(filled.groupBy(*SOURCE).agg(F.sum("words").alias("source_size")))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("epochs", epochs).withColumn(
        "budget", F.col("target") - F.col("epochs") * F.col("source_size"))
    # The bucket in which the budget ends; -1 where complete epochs are enough.
    last = F.max(F.when((F.col("budget") > 0) & (F.col("before") <= F.col("budget")), F.struct("bucket", "before")))
    plan = saved(filled.join(targets, SOURCE).groupBy(*SOURCE, "source_size", "target", "epochs", "budget")
                       .agg(last.alias("last"))
                       .select(*SOURCE, "source_size", "target", "epochs", F.coalesce("last.bucket", F.lit(-1)).alias("last"),
                               (F.col("budget") - F.coalesce("last.before", F.lit(0))).alias("room")), "source-targets")

    planned = rows.join(plan, SOURCE)
    whole = planned.where("bucket != last").withColumn("drawn", F.col("bucket") < F.col("last"))
    in_order = Window.partitionBy(*SOURCE).orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    edge = planned.where("bucket = last").withColumn("first", F.sum("size").over(in_order) <= F.col("room"))
    # What the first document too many leaves open goes to later ones that fit.
    taken_first = F.coalesce(F.sum(F.when(F.col("first"), F.col("size"))).over(Window.partitionBy(*SOURCE)), F.lit(0))
    edge = edge.withColumn("gap", F.col("room") - taken_first)
    fits = ~F.col("first") & (F.col("size") <= F.col("gap"))
    filler = fits & (F.sum(F.when(fits, F.col("size")).otherwise(0)).over(in_order) <= F.col("gap"))
    edge = edge.withColumn("drawn", F.col("first") | filler).drop("first", "gap")
    return whole.unionByName(edge).withColumn(
        "taken", F.col("size") * (F.col("epochs") + F.col("drawn").cast("long"))).select(
        *rows.columns[:-1], "source_size", "target", "taken")


def mix_sources(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", **columns) -> DataFrame:
    """``id_col, size, source_size, target, taken`` for every row of ``docs``: its words, those of its source, the
    source's target, and how many words the mix takes from the row, repeats counted."""
    rows = saved(measured(docs, labels, id_col, **columns), "drawn-keys")
    return mix(rows).select(F.col("id").alias(id_col), "size", "source_size", "target", "taken")
