"""Packs tokenised documents into training sequences of a fixed number of tokens.

Best-two-fit: the largest open piece starts a sequence, which is filled greedily with the
largest pieces that fit; then its smallest piece is replaced by two unpacked pieces that
fill the widened gap more tightly, as long as that helps. Pieces of equal length are
interchangeable, so the plan is made on the number of pieces of each length. It has one
entry per distinct filling with the number of sequences that repeat it, and its size
depends on the sequence length and not on the corpus. Spark then deals the pieces to the
planned places.

A document is its token ids and one end-of-document id. Only documents longer than a
sequence are cut: into full sequences, the remainder first. A null or empty text is the end
id alone. Rows that repeat an id are packed each on its own.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_right
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillwatch.llm.runtime import id_and_text, map_texts
from tillwatch.llm.token_counts import tokenizer_text
from tillwatch.session import saved

# How byte-level vocabularies of this family split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_level_encoder(tokenizer_json: str):
    """``text -> ids`` with the ids of a byte-level BPE tokenizer file, special strings included.

    The merge ranks are the vocabulary's own ids, which tiktoken applies several times faster
    than the library the file is made for.
    """
    import tiktoken

    content = json.loads(tokenizer_json)
    # Byte-level vocabularies write printable bytes as themselves and the others as characters from 256 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    as_byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(shown)))}
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    ranks = {bytes(as_byte[c] for c in token): i for token, i in content["model"]["vocab"].items()
             if token not in special}
    encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    return lambda text: encoding.encode_to_numpy(text, allowed_special="all")


PIECE = ("piece", "start", "length", "ids_crc32", "part", "rank")


def cut_points(tokens: int, capacity: int) -> list[int]:
    """Where the pieces of a document of ``tokens`` tokens start, and its end."""
    return [0, *range((tokens - 1) % capacity + 1, tokens + 1, capacity)]


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 0, id_col: str = "doc_id",
                     text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """``id, piece, start, length, ids_crc32`` of every piece, its ``part`` and its ``rank`` among the
    pieces of that length in the part; with ``with_ids`` also the token ids."""
    shared = tokenizer_text(docs.sparkSession, tokenizer_path)

    def start():
        encode, seen, part = byte_level_encoder(shared.value), Counter(), TaskContext.get().partitionId()

        def cut(batch):
            rows, pieces, cut_ids = [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                ids = np.append(encode(text or ""), end_id).astype("<u4")
                cuts = cut_points(len(ids), capacity)
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append(row)
                    pieces.append((piece, a, b - a, zlib.crc32(ids[a:b].tobytes()), part, seen[b - a]))
                    seen[b - a] += 1
                    if with_ids:
                        cut_ids.append(ids[a:b].astype("int32"))
            columns = dict(zip(PIECE, np.array(pieces, dtype="int64").reshape(-1, len(PIECE)).T))
            columns = {name: pa.array(values, pa.int32() if name in ("piece", "part") else pa.int64(), safe=False)
                       for name, values in columns.items()}
            return rows, columns | ({"ids": pa.array(cut_ids, pa.list_(pa.int32()))} if with_ids else {})
        return cut

    schema = ", ".join(f"{name} {'int' if name in ('piece', 'part') else 'long'}" for name in PIECE)
    return map_texts(id_and_text(docs, id_col, text_col), start, schema + ", ids array<int>" * with_ids)


class _Open:
    """Numbers of unpacked pieces by length, less what the sequence being filled has taken."""

    def __init__(self, counts: dict[int, int]):
        self.left = dict(counts)
        self.lengths = sorted(counts)

    def largest(self, room: int, taken: Counter) -> int:
        at = bisect_right(self.lengths, room) - 1
        while at >= 0 and self.left[self.lengths[at]] <= taken[self.lengths[at]]:
            at -= 1
        return self.lengths[at] if at >= 0 else 0

    def best_two(self, room: int, taken: Counter, above: int) -> tuple[int, int] | None:
        """Two open pieces with the largest sum within ``room``, if it is over ``above``."""
        lengths = [x for x in self.lengths[:bisect_right(self.lengths, room)] if self.left[x] > taken[x]]
        best, low, high = None, 0, len(lengths) - 1
        while low <= high:
            total = lengths[low] + lengths[high]
            if total > room:
                high -= 1
                continue
            if total > above and (low != high or self.left[lengths[low]] >= taken[lengths[low]] + 2):
                best, above = (lengths[high], lengths[low]), total
                if total == room:
                    break
            low += 1
        return best

    def remove(self, taken: Counter, times: int) -> None:
        for length, n in taken.items():
            self.left[length] -= n * times
            if not self.left[length]:
                self.lengths.remove(length)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Fillings (lengths in order) and how many sequences repeat each, for pieces counted by length."""
    still_open, plan = _Open(counts), []
    while still_open.lengths:
        taken, gap = Counter(), capacity
        while gap and (length := still_open.largest(gap, taken)):
            taken[length] += 1
            gap -= length
        while gap:
            smallest = min(taken)
            taken[smallest] -= 1
            two = still_open.best_two(gap + smallest, taken, smallest) if taken.total() else None
            taken.update(two or [smallest])
            taken = +taken
            if not two:
                break
            gap += smallest - sum(two)
        times = min(still_open.left[length] // n for length, n in taken.items())
        plan.append((tuple(sorted(taken.elements(), reverse=True)), times))
        still_open.remove(taken, times)
    return plan


def planned_places(plan) -> pd.DataFrame:
    """``length, first_rank, first_sequence, offset``: the ranks of a length from ``first_rank`` on go to
    consecutive sequences from ``first_sequence`` on, at ``offset``. Sorted by length and rank."""
    ranks, rows, sequence = Counter(), [], 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            rows.append((length, ranks[length], sequence, offset))
            ranks[length] += times
            offset += length
        sequence += times
    places = pd.DataFrame(rows, columns=["length", "first_rank", "first_sequence", "offset"], dtype="int64")
    return places.sort_values(["length", "first_rank"], ignore_index=True)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` instead of ``part`` and ``rank``. Pieces must come from a
    written table, since ranks are places in the run that made them."""
    per_part = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = saved(per_part.withColumn("first", F.coalesce(F.sum("n").over(before), F.lit(0))), "length-counts")
    counts = {r[0]: r[1] for r in starts.groupBy("length").agg(F.sum("n")).collect()}  # at most ``capacity`` rows
    places = pieces.sparkSession.sparkContext.broadcast(planned_places(plan_sequences(counts, capacity)))

    @F.pandas_udf("struct<sequence_id:long, offset:long>")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        p, rank_bits = places.value, 48
        at = np.searchsorted((p["length"].to_numpy() << rank_bits) + p["first_rank"].to_numpy(),
                             (lengths.to_numpy() << rank_bits) + ranks.to_numpy(), side="right") - 1
        chosen = p.iloc[at]
        return pd.DataFrame({"sequence_id": chosen["first_sequence"].to_numpy() + ranks.to_numpy()
                             - chosen["first_rank"].to_numpy(), "offset": chosen["offset"].to_numpy()})

    ranked = pieces.join(starts.drop("n"), ["length", "part"]).withColumn("rank", F.col("rank") + F.col("first"))
    kept = [F.col(c) for c in pieces.columns if c not in ("part", "rank")]
    return ranked.withColumn("place", place("length", "rank")).select(*kept, "place.*")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, id_col: str = "doc_id",
                   text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Every piece of every document with its place: ``id_col, piece, start, length, ids_crc32, sequence_id,
    offset``, and the token ids with ``with_ids``."""
    pieces = saved(tokenized_pieces(docs, tokenizer_path, capacity, id_col=id_col, text_col=text_col,
                                    with_ids=with_ids), "token-pieces")
    return pack_pieces(pieces, capacity).withColumnRenamed("id", id_col)
