"""Removes long lines that many documents share, keeping each in one document.

Two Bloom filters record which line hashes occurred once and which occurred again.
Only lines that the second filter knows, the suspected repeats, are shuffled to be
counted exactly; a false alarm of the filter costs a shuffled row and never a line.

A line's key is the line without leading and trailing white space (space and the
controls tab to carriage return), ASCII letters in lower case. A null or empty text is
one empty line. Every row counts as a document. Where rows share the largest id that
holds a line, each of them keeps it.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.runtime import id_and_text, map_texts
from tillwatch.session import saved

WHITE = b" \t\n\x0b\x0c\r"
# The filter has about eight bits for each line of the corpus that can be long enough, within these bounds.
# Beyond the upper one (128 MB per copy) it raises more false alarms; results stay the same.
MIN_FILTER_BITS, MAX_FILTER_BITS = 1 << 20, 1 << 30
SLICES = 256


def long_keys(text: str | None, min_chars: int):
    """The key of each line of ``text``, or None for a line too short to be removed."""
    for line in (text or "").encode().split(b"\n"):
        key = line.strip(WHITE).lower()
        yield key if len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars) else None


def _digest(key: bytes) -> bytes:
    return hashlib.blake2b(key, digest_size=16).digest()


def _positions(hashes: np.ndarray, slice_bits: int) -> list[np.ndarray]:
    """Three bit positions of each hash within its slice of the filter."""
    mask = np.uint64(slice_bits - 1)
    return [((hashes >> np.uint64(8)) & mask), ((hashes >> np.uint64(32)) & mask),
            (((hashes >> np.uint64(20)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)) & mask]


def _known(bits: np.ndarray, at: list[np.ndarray]) -> np.ndarray:
    found = np.ones(len(at[0]), dtype=bool)
    for p in at:
        found &= (bits[p >> np.uint64(3)] >> (p & np.uint64(7)).astype(np.uint8)) & np.uint8(1) == 1
    return found


def _add(bits: np.ndarray, at: list[np.ndarray]) -> None:
    for p in at:
        np.bitwise_or.at(bits, p >> np.uint64(3), np.uint8(1) << (p & np.uint64(7)).astype(np.uint8))


def _hash_batches(min_chars: int):
    def run(batches):
        for batch in batches:
            digests = [_digest(k)[:8] for text in batch["text"] for k in set(long_keys(text, min_chars)) if k]
            hashes, counts = np.unique(np.frombuffer(b"".join(digests), dtype="<u8"), return_counts=True)
            yield pd.DataFrame({"slice": (hashes % np.uint64(SLICES)).astype("int32"), "hash": hashes.view("int64"),
                                "again": counts > 1})
    return run


def _fill_filters(slice_bits: int):
    def run(batches):
        once, twice = {}, {}
        for batch in batches:
            for part, rows in batch.groupby("slice"):
                if part not in once:
                    once[part], twice[part] = (np.zeros(slice_bits // 8, np.uint8) for _ in range(2))
                # A hash can come from several batches; the first time in this batch adds, the rest repeat.
                hashes, first = np.unique(rows["hash"].to_numpy().view("uint64"), return_index=True)
                again = np.ones(len(rows), dtype=bool)
                again[first] = rows["again"].to_numpy()[first]
                repeated = np.union1d(rows["hash"].to_numpy().view("uint64")[again],
                                      hashes[_known(once[part], _positions(hashes, slice_bits))])
                _add(twice[part], _positions(repeated, slice_bits))
                _add(once[part], _positions(hashes, slice_bits))
        yield pd.DataFrame({"slice": list(twice), "bits": [b.tobytes() for b in twice.values()]})
    return run


def repeated_line_filter(texts: DataFrame, min_chars: int) -> tuple[dict[int, bytes], int]:
    """The filter of lines seen in two documents or more, by slice, and the bits of a slice."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    wanted = max(MIN_FILTER_BITS, min(MAX_FILTER_BITS, 8 * size // (4 * min_chars)))
    slice_bits = 1 << ((wanted - 1).bit_length() - SLICES.bit_length() + 1)
    hashes = texts.mapInPandas(_hash_batches(min_chars), "slice int, hash long, again boolean")
    filled = hashes.repartition("slice").mapInPandas(_fill_filters(slice_bits), "slice int, bits binary")
    return {r["slice"]: bytes(r["bits"]) for r in filled.toLocalIterator()}, slice_bits


def _suspects(shared_filter, slice_bits: int, min_chars: int):
    def start():
        twice = {k: np.frombuffer(v, np.uint8) for k, v in shared_filter.value.items()}

        def find(batch):
            rows, digests = [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                own = {_digest(k) for k in long_keys(text, min_chars) if k}
                digests += own
                rows += [row] * len(own)
            hashes = np.frombuffer(b"".join(d[:8] for d in digests), dtype="<u8")
            parts = hashes % np.uint64(SLICES)
            keep = np.zeros(len(hashes), dtype=bool)
            for part in np.unique(parts):
                at = np.flatnonzero(parts == part)
                if int(part) in twice:
                    keep[at] = _known(twice[int(part)], _positions(hashes[at], slice_bits))
            chosen = np.flatnonzero(keep)
            return [rows[i] for i in chosen], {"key": pa.array([digests[i] for i in chosen], pa.binary())}
        return find
    return start


def _cut(min_chars: int):
    @F.pandas_udf("kept_text string, n_lines long, n_dropped long")
    def cut(texts: pd.Series, lost_keys: pd.Series) -> pd.DataFrame:
        rows = []
        for text, lost in zip(texts, lost_keys):
            lines = kept = (text or "").split("\n")
            if lost is not None and len(lost):
                lost = {bytes(x) for x in lost}
                kept = [line for line, key in zip(lines, long_keys(text, min_chars))
                        if key is None or _digest(key) not in lost]
            rows.append((text if len(kept) == len(lines) else "\n".join(kept), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(rows, columns=["kept_text", "n_lines", "n_dropped"])
    return cut.asNondeterministic()  # A caller's filter on the result would otherwise cut every text a second time.


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 40,
                        min_docs: int = 5, carry: str | None = None) -> DataFrame:
    """Drop lines of ``min_chars`` code points or more that ``min_docs`` documents or more hold,
    except in the document with the largest id.

    Returns ``id_col, kept_text, n_lines, n_dropped`` for every row; ``n_lines`` counts the lines
    before dropping. A text that loses no line stays as it is, null included. ``carry`` names a
    column to keep beside them.
    """
    spark = docs.sparkSession
    texts = id_and_text(docs, id_col, text_col)
    bits, slice_bits = repeated_line_filter(texts.select("text"), min_chars)
    shared_filter = spark.sparkContext.broadcast(bits)
    suspects = saved(map_texts(texts, _suspects(shared_filter, slice_bits, min_chars), "key binary"), "suspected-lines")
    # Written first: a join of two plain tables can split a line that a large share of the documents holds.
    common = (suspects.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("keeper"))
                      .where(F.col("n") >= min_docs).select("key", "keeper"))
    common = saved(common, "common-lines")
    lost = (suspects.join(common, "key").where(~F.col("id").eqNullSafe(F.col("keeper")))
                    .groupBy("id").agg(F.collect_set("key").alias("lost")))
    carried = [F.col(carry)] if carry else []
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *carried)
    with_lost = rows.alias("t").join(lost.alias("l"), F.col("t.id").eqNullSafe(F.col("l.id")), "left")
    out = with_lost.select(F.col("t.id").alias(id_col), *carried, _cut(min_chars)("t.text", "l.lost").alias("cut"))
    return out.select(id_col, *carried, "cut.*")
