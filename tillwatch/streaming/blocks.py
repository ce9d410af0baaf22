"""Hands the rows of a keyed stream to stateful Python processors in blocks instead of one by one.

Every call between Spark and a Python worker costs far more than the work on one order. Orders are
therefore dealt by hash to a fixed number of groups. A group is the key of the state, and its rows of
a task travel together as one Arrow block. The number of groups belongs to a checkpoint and cannot
change with it. A micro-batch rewrites the state of the groups it touches: few groups suit replays and
large micro-batches, more suit frequent small ones over very many orders.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

GROUPS = 1 << 14
# Group of the rows without an order.
NO_ORDER = -1
# A task packs this many rows or bytes at a time, which bounds its memory.
ROWS_AT_ONCE = 500_000
BYTES_AT_ONCE = 128 << 20


def _pack(schema: pa.Schema):
    def blocks(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        group = table["order_group"].to_numpy()
        order = np.argsort(group, kind="stable")
        rows = table.select(schema.names).cast(schema).take(order).combine_chunks().to_batches()[0]
        found, starts = np.unique(group[order], return_index=True)
        ends = np.append(starts[1:], len(group))
        blobs = [rows.slice(a, b - a).serialize().to_pybytes() for a, b in zip(starts.tolist(), ends.tolist())]
        return pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(blobs, pa.binary())], ["order_group", "block"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows, size = [], 0, 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                rows, size = rows + batch.num_rows, size + batch.nbytes
            if rows >= ROWS_AT_ONCE or size >= BYTES_AT_ONCE:
                yield blocks(held)
                held, rows, size = [], 0, 0
        if held:
            yield blocks(held)
    return run


def packed(rows: DataFrame, schema: pa.Schema, group: Column) -> DataFrame:
    """``order_group, block``: the columns of ``schema`` of all rows, packed by ``group``."""
    return rows.select(group.cast("int").alias("order_group"), *schema.names).mapInArrow(
        _pack(schema), "order_group int, block binary")


def in_blocks(rows: DataFrame, schema: pa.Schema, groups: int = GROUPS, gather: bool = False) -> DataFrame:
    """The rows packed by group of ``order_id``.

    With ``gather``, the rows of a group are brought together first. That makes one block of nearly every
    group, where each block is a call of its own."""
    group = F.when(F.col("order_id").isNull(), NO_ORDER).otherwise(F.pmod(F.xxhash64("order_id"), F.lit(groups)))
    return packed(rows.repartition(group).sortWithinPartitions(group) if gather else rows, schema, group)


def read_blocks(rows: Iterator[Row], schema: pa.Schema) -> pa.Table:
    """The rows of a group's blocks."""
    return pa.Table.from_batches([pa.ipc.read_record_batch(pa.py_buffer(r.block), schema) for r in rows], schema)


def unpacked(rows: Iterator[Row], schema: pa.Schema) -> pa.Table:
    """The rows of a group's blocks. Rows without an order get the order 0 of their own group."""
    table = read_blocks(rows, schema)
    at = schema.get_field_index("order_id")
    return table.set_column(at, schema.field(at), table["order_id"].fill_null(0))


def _values(column: pa.Array) -> list:
    """The column as Python values, by way of NumPy where that keeps them as they are."""
    if column.null_count == len(column):
        return [None] * len(column)
    if pa.types.is_string(column.type) or pa.types.is_integer(column.type) and not column.null_count:
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()


def tuples(table: pa.Table) -> Iterator[tuple]:
    """The rows of a table as tuples, made a part at a time."""
    for part in table.to_batches(max_chunksize=50_000):
        yield from zip(*map(_values, part.columns))


def take_orders(kept: bytes | None, width: int, orders: np.ndarray) -> tuple[dict[int, list[int]], np.ndarray]:
    """Splits a saved table of whole numbers, whose first column is the order: the rows of ``orders``, and the rest."""
    table = np.frombuffer(kept or b"", np.int64).reshape(-1, width)
    hit = np.isin(table[:, 0], orders)
    return {row[0]: row[1:] for row in table[hit].tolist()}, table[~hit]


def put_orders(rest: np.ndarray, changed: list[tuple]) -> bytes:
    """The table with the ``changed`` rows added, to be saved."""
    added = np.array(changed, np.int64).reshape(-1, rest.shape[1])
    return np.concatenate([rest, added]).tobytes()


def named(key, orders: tuple[int, ...]) -> list[int | None]:
    """The ids of orders of the group ``key`` as they came in."""
    return [None] * len(orders) if key[0] == NO_ORDER else list(orders)
