"""Reproducible shuffled shards by a permutation of global row numbers.

A Feistel network permutes the row numbers; walking its cycles keeps the result inside
the row count. A row's permuted number gives its shard and its slot, so both can be
computed from the row number and the seed alone, and the row at any shard and slot can be
found without reading the data. Shard sizes differ by one row at most.

Rows are numbered by id, null first; rows with equal ids by size and checksum. A null text
has no bytes and the checksum of an empty text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.session import saved

ROUNDS = 6


@dataclass(frozen=True)
class RowShuffle:
    """A permutation of the numbers 0 to ``rows - 1`` fixed by ``seed``."""

    rows: int
    seed: int = 0

    @property
    def half_bits(self) -> int:
        return max(1, ((self.rows - 1).bit_length() + 1) // 2)

    def _mix(self, half: np.ndarray, turn: int) -> np.ndarray:
        key = (self.seed * ROUNDS + turn + 1) * 0x9E3779B97F4A7C15 % (1 << 64)
        x = (half + np.uint64(key)) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
        return (x >> np.uint64(64 - self.half_bits)) & np.uint64((1 << self.half_bits) - 1)

    def _pass(self, x: np.ndarray, back: bool) -> np.ndarray:
        bits, mask = np.uint64(self.half_bits), np.uint64((1 << self.half_bits) - 1)
        left, right = x >> bits, x & mask
        for turn in reversed(range(ROUNDS)) if back else range(ROUNDS):
            if back:
                left, right = right ^ self._mix(left, turn), left
            else:
                left, right = right, left ^ self._mix(right, turn)
        return (left << bits) | right

    def _walk(self, numbers, back: bool) -> np.ndarray:
        x = self._pass(np.asarray(numbers, dtype="uint64"), back)
        while len(outside := np.flatnonzero(x >= np.uint64(self.rows))):
            x[outside] = self._pass(x[outside], back)
        return x.astype("int64")

    def place(self, row_numbers) -> np.ndarray:
        """Where each row goes."""
        return self._walk(row_numbers, back=False)

    def row_at(self, places) -> np.ndarray:
        """Which row went to each place."""
        return self._walk(places, back=True)


def numbered_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, int]:
    """``id, size, text_crc32, row_number`` for every row, and the row count.

    Rows are dealt by ranges of the id and written in order, so each knows its place in its
    range; the ranges' counts (one small row each) give where a range starts.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = saved(docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                             F.crc32(text.cast("binary")).alias("text_crc32")), "sizes")
    order = ["id", "size", "text_crc32"]
    ranged = saved(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                       .withColumn("at", F.monotonically_increasing_id()), "ranges")
    ranged = ranged.select(*order, F.shiftright("at", 33).alias("part"),
                           F.col("at").bitwiseAND(F.lit((1 << 33) - 1)).alias("pos"))
    starts, total = [], 0
    for part, n in sorted(map(tuple, ranged.groupBy("part").agg(F.count(F.lit(1))).collect())):
        starts.append((part, total))
        total += n
    first = docs.sparkSession.createDataFrame(starts, "part long, first long")
    numbered = ranged.join(F.broadcast(first), "part").select(*order, (F.col("first") + F.col("pos")).alias("row_number"))
    return numbered, total


def shuffle_into_shards(docs: DataFrame, shards: int = 16, seed: int = 0, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """``id_col, size, text_crc32, shard, slot`` for every row; ``size`` is the text's bytes plus one."""
    numbered, total = numbered_rows(docs, id_col, text_col)
    shuffle = RowShuffle(max(1, total), seed)

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(shuffle.place(numbers.to_numpy()))

    return (numbered.withColumn("place", place("row_number"))
                    .select(F.col("id").alias(id_col), "size", "text_crc32",
                            (F.col("place") % shards).cast("int").alias("shard"),
                            F.expr(f"place div {int(shards)}").alias("slot")))
