"""Audits how document filters interact: what each removes at its place in every order of application.

Every document becomes a truth-table word with one bit for each subset of the filters, set if
the document survives that subset: 32 bits for five filters. Positional popcounts over the
words, added up by carry-save adders, give the survivors of every subset per part of the corpus
and label. All figures of all filter orders follow from these counts, so documents are read once.

A word of text is a run of characters other than space and the controls tab to carriage return;
a null text is empty. Rows that repeat an id count each, and none is a copy of another with its
own id. A row without an id is no copy and has no label. An id with several labels counts as good
or toxic if one of them says so. A null part is the empty string.
"""

from __future__ import annotations

import hashlib
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.runtime import map_texts
from tillwatch.session import saved

UPPER = bytes(range(65, 91))
SYMBOLS = b"#$%&*|"

# Filter -> what fails it. "copy" compares documents; the others look at one text.
FILTERS = {
    "A": "under 200 words",
    "B": "under half of the words are distinct",
    "C": "over 2 percent of the characters are ASCII capitals",
    "D": "holds a symbol of markup or code",
    "E": "copy of a document with a smaller id",
}
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def text_failures(text: str | None) -> int:
    """Bits of the filters that the text fails by itself."""
    content = (text or "").encode()
    words = content.split()
    capitals = len(content) - len(content.translate(None, UPPER))
    fails = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * capitals > 2 * len(text or ""),
             len(content.translate(None, SYMBOLS)) < len(content))
    return sum(1 << bit for bit, failed in enumerate(fails) if failed)


def failures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """``id, part, failed`` for every row of ``docs``: the bits of all filters that it fails."""
    def start():
        def judge(batch):
            texts = batch.column("text").to_pylist()
            digests = [hashlib.blake2b((t or "").encode(), digest_size=16).digest() for t in texts]
            return None, {"part": batch.column("part"), "failed": pa.array(map(text_failures, texts), pa.int32()),
                          "digest": pa.array(digests, pa.binary())}
        return judge

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"))
    judged = saved(map_texts(texts, start, "part string, failed int, digest binary"), "judged-texts")
    # Written first: a join of two plain tables can split a text that a large share of the documents has.
    first = saved(judged.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
                        .where("n > 1").select("digest", "first"), "first-copies")
    is_copy = F.coalesce(F.col("id") > F.col("first"), F.lit(False))
    return judged.join(first, "digest", "left").select(
        "id", "part", (F.col("failed") + F.when(is_copy, 1 << list(FILTERS).index("E")).otherwise(0)).alias("failed"))


def truth_words(filters: int) -> np.ndarray:
    """For each set of failed filters, the word whose bit ``s`` tells whether subset ``s`` lets the document pass."""
    sets = np.arange(1 << filters)
    return (((sets[:, None] & sets) == 0) << sets.astype(np.uint64)).sum(axis=1, dtype=np.uint64)


def positional_popcount(words: np.ndarray, bits: int) -> np.ndarray:
    """How many of ``words`` have each bit set.

    A carry-save adder turns three words of equal weight into one of that weight and one of twice the weight,
    for all bit positions at once; the few words left at each weight are counted bit by bit.
    """
    counts, weight, places = np.zeros(bits, dtype=np.int64), 1, np.arange(bits, dtype=np.uint64)
    while len(words):
        carries = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third:2 * third], words[2 * third:3 * third]
            carries.append((a & b) | (c & (a ^ b)))
            words = np.concatenate([a ^ b ^ c, words[3 * third:]])
        counts += weight * (words[:, None] >> places & np.uint64(1)).sum(axis=0, dtype=np.int64)
        words, weight = np.concatenate(carries) if carries else words[:0], 2 * weight
    return counts


def subset_survivors(judged: DataFrame, filters: int) -> DataFrame:
    """``part, subset, survivors, good, toxic``: documents of each part that pass each subset of the filters.

    ``judged`` has ``part, failed`` and the flags ``is_good, is_toxic``.
    """
    def count(batches):
        table, subsets = truth_words(filters), 1 << filters
        for batch in batches:
            words = table[batch["failed"].to_numpy()]
            for part, rows in batch.groupby("part").indices.items():
                own, good, toxic = words[rows], batch["is_good"].to_numpy()[rows], batch["is_toxic"].to_numpy()[rows]
                yield pd.DataFrame({"part": part, "subset": np.arange(subsets),
                                    "survivors": positional_popcount(own, subsets),
                                    "good": positional_popcount(own[good], subsets),
                                    "toxic": positional_popcount(own[toxic], subsets)})

    counted = judged.select("part", "failed", "is_good", "is_toxic").mapInPandas(
        count, "part string, subset int, survivors long, good long, toxic long")
    return counted.groupBy("part", "subset").agg(*[F.sum(c).alias(c) for c in ("survivors", "good", "toxic")])


def order_report(survivors: DataFrame, names: str) -> DataFrame:
    """``part, filter_order, step`` and ``COUNTS`` for each order of the filters ``names`` (one letter each),
    from the survivors of every subset."""
    everything = (1 << len(names)) - 1

    def report(counts: pd.DataFrame) -> pd.DataFrame:
        left, good, toxic = counts.sort_values("subset")[["survivors", "good", "toxic"]].to_numpy().T
        rows, removed_in_all = [], dict.fromkeys(names, 0)
        for order in permutations(names):
            before = 0
            for step, name in enumerate(order, 1):
                bit = 1 << names.index(name)
                after, removed = before | bit, left[before] - left[before | bit]
                rows.append((counts["part"].iloc[0], "".join(order), step, left[after], removed,
                             left[0] - left[bit] - removed, left[everything - bit] - left[everything],
                             good[before] - good[after], toxic[before] - toxic[after]))
                removed_in_all[name] += removed
                before = after
        return pd.DataFrame([(*row, removed_in_all[row[1][row[2] - 1]]) for row in rows],
                            columns=["part", "filter_order", "step", *COUNTS])

    # A group is one row for each subset, however many documents the part has.
    return survivors.groupBy("part").applyInPandas(
        report, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS))


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  part_col: str = "source") -> DataFrame:
    """What each of ``FILTERS`` does at each step of every order, per part of the corpus.

    Columns: ``kept`` after the step, ``removed`` by it, ``redundant`` (fail the filter, but were removed
    before), ``unique_fails`` (fail no other filter), ``good_lost`` and ``toxic_lost`` (removed here with that
    label), ``shapley`` (removed by this filter, summed over all orders). ``labels`` has ``doc_id, quality, toxic``.
    """
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("id")).agg(
        F.max(F.col("quality") == 1).alias("is_good"), F.max(F.col("toxic") == 1).alias("is_toxic"))
    judged = failures(docs, id_col, text_col, part_col).join(marks, "id", "left").select(
        "part", "failed", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("is_good", "is_toxic")])
    return order_report(subset_survivors(judged, len(FILTERS)), "".join(FILTERS))
