"""Finds passages of benchmark questions and answers in documents.

All word windows of the benchmark go into one Aho-Corasick automaton that reads each
document once. Texts are compared as lower-case words joined by single spaces; every hit
is mapped back to its place in the original text.

A word is a run of ASCII letters and digits and of any characters beyond ASCII. A window
is ``window`` consecutive words of an item; an item with fewer words is one window. Null
and empty texts have no words. Items that repeat count once per id; an item without an id
marks words and is not listed.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.session import saved

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# The same rule on UTF-8: letters to lower case, everything that is no word character to a space.
_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                  for b in range(256))
# Windows in one automaton. A larger benchmark is read in several passes, so a worker never holds more.
MAX_WINDOWS = 200_000
MATCH = "struct<n_words:long, words:array<struct<start:int,end:int>>, items:array<string>>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_TO_WORDS).split()


def benchmark_windows(items, window: int) -> Iterator[tuple[str, int, str | None]]:
    """``(pattern, words, item id)`` of each window of ``(item id, text)`` pairs."""
    for item_id, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            part = words[i:i + window]
            # One character per byte: the automaton then works on any script alike.
            yield b" ".join([b"", *part, b""]).decode("latin-1"), len(part), None if item_id is None else str(item_id)


def _automaton(windows):
    found = ahocorasick.Automaton()
    for pattern, width, item in windows:
        known = found.get(pattern, None)
        if known is None:
            found.add_word(pattern, (width, {item}))
        else:
            known[1].add(item)
    if len(found):
        found.make_automaton()
    return found


def _match(text: str | None, automaton) -> dict:
    words = words_of(text)
    hit, items = set(), set()
    if words and len(automaton):
        line = b" ".join([b"", *words, b""])
        ends = None
        for end, (width, ids) in automaton.iter(line.decode("latin-1")):
            if ends is None:
                ends = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
            last = int(np.searchsorted(ends, end))
            hit.update(range(last - width, last))
            items |= ids
    places = []
    if hit:
        places = [{"start": m.start(), "end": m.end()} for i, m in enumerate(WORD.finditer(text)) if i in hit]
    return {"n_words": len(words), "words": places, "items": sorted(items - {None})}


def _matcher(block) -> Column:
    @F.pandas_udf(MATCH)
    def match(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = _automaton(block.value)
        for texts in batches:
            yield pd.DataFrame([_match(t, automaton) for t in texts], columns=["n_words", "words", "items"])
    return match


def with_benchmark_hits(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                        item_text_col: str = "text", window: int = 10, hits_col: str = "benchmark_hits") -> DataFrame:
    """``docs`` with a column ``hits_col``: ``n_words``; the place of each word inside an occurring
    window (``start, end`` in code points, end exclusive); and the ids of the items found."""
    spark = docs.sparkSession
    items = ((r[0], r[1]) for r in benchmark.select(item_id_col, item_text_col).toLocalIterator())
    windows = benchmark_windows(items, window)
    found, block = None, list(itertools.islice(windows, MAX_WINDOWS))
    row = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    while found is None or block:
        match = _matcher(spark.sparkContext.broadcast(block))
        if found is None:
            found = row.withColumn("hits", match("text"))
        else:
            found = saved(found, "benchmark-hits").withColumn("more", match("text")).select("row", "text", F.struct(
                F.col("hits.n_words").alias("n_words"),
                F.array_sort(F.array_union("hits.words", "more.words")).alias("words"),
                F.array_sort(F.array_union("hits.items", "more.items")).alias("items")).alias("hits"))
        block = list(itertools.islice(windows, MAX_WINDOWS))
    return found.select("row.*", F.col("hits").alias(hits_col))
