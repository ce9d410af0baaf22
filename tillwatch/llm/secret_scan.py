"""Incremental secret scanning over a ledger of contents that were already scanned.

Every stored version of a document is addressed by the SHA-256 of its text. The
ledger records which (content, rule version) pairs were scanned and what was
found, so a later run reads only new contents and contents that a new rule
version has not seen. Findings are joined back to every path holding the content.

Only DataFrame functions are used. Positions count code points from 0; the end is
exclusive. A null text is an empty text and has no findings. Rows that repeat a
path and text repeat in the result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillwatch.session import saved


@dataclass(frozen=True)
class SecretRule:
    """One kind of secret: leftmost non-overlapping matches of ``pattern`` whose group
    ``value_group`` has ``min_chars`` characters or more. A match that is too short still
    uses up its text. ``hints`` are lower-case words of which a text needs one to match;
    without hints every text is searched."""

    kind: str
    version: int
    pattern: str
    value_group: int
    min_chars: int
    hints: tuple[str, ...] = ()


RULES = (
    SecretRule("assign", 1, r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               2, 6, ("password", "passwd", "secret", "token", "apikey", "api_key")),
    SecretRule("access", 1, "AKIA[A-Z0-9]+", 0, 20, ("akia",)),
    # Shorter runs of hexadecimal digits fill ordinary words; a run is matched whole, so they can be passed over.
    SecretRule("hex", 1, "(?<![0-9a-f])[0-9a-f]{24,}+", 0, 24),
)

SCANNED = "blob string, kind string, version int"
FINDINGS = "blob string, kind string, version int, start long, end long"


def _any_rule(rules, make) -> Column:
    """``make(rule)`` of the rule that the row's kind names."""
    chosen = None
    for rule in rules:
        is_rule = F.col("kind") == rule.kind
        chosen = F.when(is_rule, make(rule)) if chosen is None else chosen.when(is_rule, make(rule))
    return chosen


def _matches(rule: SecretRule) -> Column:
    hinted = F.array_contains("todo", rule.kind)
    if rule.hints:
        lower = F.lower("text")
        found = lower.contains(rule.hints[0])
        for hint in rule.hints[1:]:
            found = found | lower.contains(hint)
        hinted = hinted & found
    return F.when(hinted, F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0)))


def find_secrets(blobs: DataFrame, rules=RULES) -> DataFrame:
    """Findings of ``blobs`` (``blob, text, todo``: content address, text, kinds to search)."""
    kinds = F.explode(F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"),
                                         _matches(r).alias("found")) for r in rules]))
    hits = (blobs.select("blob", "text", kinds.alias("rule")).select("blob", "text", "rule.*")
                 .where(F.size("found") > 0))
    # The text between matches gives each match its position.
    between = _any_rule(rules, lambda r: F.split("text", r.pattern, -1))
    each = hits.select("blob", "kind", "version", F.posexplode(F.arrays_zip("found", between.alias("before"))))
    each = each.where(F.col("col.found").isNotNull()).select(
        "blob", "kind", "version", "pos", F.length("col.found").cast("long").alias("width"),
        F.length("col.before").cast("long").alias("gap"),
        _any_rule(rules, lambda r: F.length(F.regexp_extract(F.col("col.found"), r.pattern, r.value_group))
                  >= r.min_chars).alias("long_enough"))
    # A content given by several rows has each match once; dropped here, since matches are much smaller than texts.
    each = each.dropDuplicates(["blob", "kind", "pos"])
    upto = Window.partitionBy("blob", "kind").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("width")).over(upto)
    return (each.withColumn("end", end).where("long_enough")
                .select("blob", "kind", "version", (F.col("end") - F.col("width")).alias("start"), "end"))


def scan_versions(versions: DataFrame, ledger: str, path_col: str = "path", text_col: str = "text",
                  rules=RULES) -> DataFrame:
    """Scan what the ledger folder has not seen and return every path's findings.

    Returns ``path_col, blob, spans`` for each row of ``versions``; ``spans`` is an array of
    ``start, rank, kind, end`` ordered by start, then by the order of ``rules``. Findings are
    stored before their contents are marked as scanned, so an interrupted run is repeated
    in full and repeats in the findings table do not show.
    """
    spark = versions.sparkSession
    done_path, found_path = f"{ledger}/scanned", f"{ledger}/findings"
    for path, schema in ((done_path, SCANNED), (found_path, FINDINGS)):
        spark.createDataFrame([], schema).write.mode("append").parquet(path)
    text = F.coalesce(F.col(text_col), F.lit(""))
    addressed = versions.select(F.col(path_col).alias("path"), F.sha2(text, 256).alias("blob"), text.alias("text"))
    paths = saved(addressed.select("path", "blob"), "content-addresses")

    wanted = F.explode(F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"))
                                 for r in rules]))
    one_path = paths.groupBy("blob").agg(F.min("path").alias("path"))
    unseen = (one_path.select("blob", "path", wanted.alias("rule")).select("blob", "path", "rule.*")
                      .join(spark.read.schema(SCANNED).parquet(done_path), ["blob", "kind", "version"], "left_anti"))
    unseen = saved(unseen.groupBy("blob", "path").agg(F.collect_set("kind").alias("todo")), "unseen-contents")
    new = addressed.alias("a").join(
        unseen.alias("u"), (F.col("a.blob") == F.col("u.blob")) & F.col("a.path").eqNullSafe(F.col("u.path")))
    find_secrets(new.select("u.blob", "a.text", "u.todo"), rules).write.mode("append").parquet(found_path)
    (unseen.select("blob", F.explode("todo").alias("kind"))
           .select("blob", "kind", _any_rule(rules, lambda r: F.lit(r.version)).alias("version"))
           .write.mode("append").parquet(done_path))

    current = F.array(*[F.lit(f"{r.kind} {r.version}") for r in rules])
    rank = _any_rule(rules, lambda r: F.lit(rules.index(r)))
    spans = (spark.read.schema(FINDINGS).parquet(found_path)
                  .where(F.array_contains(current, F.concat_ws(" ", "kind", "version"))).distinct()
                  .groupBy("blob").agg(F.sort_array(F.collect_list(
                      F.struct("start", rank.alias("rank"), "kind", "end"))).alias("spans")))
    empty = F.array().cast("array<struct<start:bigint,rank:int,kind:string,end:bigint>>")
    return (paths.join(spans, "blob", "left")
                 .select(F.col("path").alias(path_col), "blob", F.coalesce("spans", empty).alias("spans")))


def span_digests(found: DataFrame, path_col: str) -> DataFrame:
    """Counts per kind, the spans as ``kind:start:end`` text and its SHA-256, per row of ``found``."""
    listed = F.concat_ws(",", F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(path_col, count("assign"), count("access"), count("hex"),
                        F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans"))
