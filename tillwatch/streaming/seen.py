"""Drops repeated rows of a numbered stream, remembering the seen numbers as ranges.

The numbers seen are kept as first and last of each range without a gap, so their memory grows with the
gaps, not with the rows. Numbers far apart take sixteen bytes each. No row is ever too late to be recognised.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle, TimerValues

from tillwatch.streaming.blocks import GROUPS, packed, read_blocks

# Neighbours of one block share a group, so that a run of numbers stays a range.
BLOCK_BITS = 14
BLOCK = 1 << BLOCK_BITS


def unseen(numbers: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    """Which of the ascending ``numbers`` lie in none of the ``ranges`` (first, last), which ascend too."""
    if not len(ranges):
        return np.ones(len(numbers), bool)
    at = np.searchsorted(ranges[:, 0], numbers, side="right") - 1
    return (at < 0) | (numbers > ranges[at, 1])


def with_numbers(ranges: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """The ``ranges`` with new ``numbers`` added; ranges that touch become one."""
    if not len(numbers):
        return ranges
    both = np.concatenate([ranges, np.stack([numbers, numbers], axis=1)])
    both = both[np.argsort(both[:, 0])]
    gap = both[1:, 0] - 1 > both[:-1, 1]
    return np.stack([both[np.append(True, gap), 0], both[np.append(gap, True), 1]], axis=1)


class FirstOfEachNumber(StatefulProcessor):
    """Passes on the first row of each ``number`` that has not been seen, from blocks of ``schema`` to one block."""

    def __init__(self, schema: pa.Schema, number: str):
        self.schema, self.number = schema, number

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", T.StructType([
            T.StructField("flags", T.BinaryType()), T.StructField("unnumbered", T.BooleanType())]))

    def handleInputRows(self, key, rows, timerValues: TimerValues) -> Iterator[Row]:
        kept, unnumbered = self.seen.get() or (b"", False)
        ranges = np.frombuffer(kept, np.int64).reshape(-1, 2)
        table = read_blocks(rows, self.schema)
        column = table[self.number].cast(pa.int64()).combine_chunks()
        missing = column.is_null().to_numpy(zero_copy_only=False)
        places = np.flatnonzero(~missing)
        numbers, first = np.unique(column.drop_null().to_numpy(), return_index=True)
        new = unseen(numbers, ranges)
        chosen = places[first[new]]
        if missing.any() and not unnumbered:
            chosen, unnumbered = np.append(chosen, missing.argmax()), True
        if len(chosen):
            self.seen.update((with_numbers(ranges, numbers[new]).tobytes(), unnumbered))
            for part in table.take(np.sort(chosen)).combine_chunks().to_batches():
                yield Row(block=part.serialize().to_pybytes())

    def close(self) -> None:
        pass


def drop_numbered_replays(stream: DataFrame, number: str, groups: int = GROUPS) -> DataFrame:
    """The first row of each ``number`` (a whole number), however late a copy or a new row arrives.

    Rows without a number count as copies of one another. Timestamps travel as microseconds.
    """
    stamps = {f.name for f in stream.schema if isinstance(f.dataType, T.TimestampType)}
    rows = stream.select(*[F.unix_micros(c).alias(c) if c in stamps else F.col(c) for c in stream.columns])
    schema = to_arrow_schema(rows.schema)
    block = F.coalesce(F.shiftright(F.col(number).cast("long"), BLOCK_BITS), F.lit(0))
    first = packed(rows, schema, F.pmod(F.xxhash64(block), F.lit(groups))).groupBy("order_group").transformWithState(
        FirstOfEachNumber(schema, number), "block binary", "Append", "None")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch["block"]:
                yield pa.ipc.read_record_batch(pa.py_buffer(block.as_py()), schema)

    return first.mapInArrow(unpack, rows.schema).select(
        *[F.timestamp_micros(c).alias(c) if c in stamps else F.col(c) for c in stream.columns])
