"""Groups documents whose sets of word shingles have a high Jaccard similarity.

Adaptive multi-match prefixes: shingles are ordered from rare to frequent, and two similar
sets must share ``k`` shingles within prefixes that are ``k - 1`` longer than the shortest
safe ones. Each document takes the ``k`` with the lowest estimated cost of reading and
comparing its candidates; a pair is compared once it shares as many prefix shingles as the
smaller ``k`` of the two asks for. No link between different texts is lost.

Three things keep the work in proportion to the corpus. Documents with equal sets are one
node. A set with too many shingles that no other set has cannot be similar to any, which
a sample of the shingles suffices to show. And inside a large family of near copies,
each set is compared with the family's most central one first; then only pairs that are
still in different groups are compared.

Words are separated by space and the controls tab to carriage return; ASCII letters count
in lower case. A text with fewer words than a shingle has all of them as one shingle. A
null text, or one without words, has no shingles and is linked with nothing. Rows may
repeat ids; a null id never names a group that has another id.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillwatch.llm.runtime import id_and_text, map_texts
from tillwatch.operators.components import connected_components
from tillwatch.session import saved

# The longest prefix extension that is considered.
MAX_MATCHES = 8
# 64-bit words of a set's parity sketch.
SKETCH_WORDS = 8

_BASE = 0x9E3779B97F4A7C15 | 5
_BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)


class ShingleHasher:
    """Hashes every run of ``words`` words of a text at once, from prefix sums of its bytes."""

    def __init__(self, words: int):
        self.words = words
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def _powers(self, size: int) -> None:
        def powers(base: int) -> np.ndarray:
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            return np.multiply.accumulate(steps)

        if len(self.up) < size:
            size = 1 << size.bit_length()
            self.up, self.down = powers(_BASE), powers(pow(_BASE, -1, 1 << 64))

    def shingles(self, text: str | None) -> np.ndarray:
        """The sorted distinct shingle hashes of ``text``."""
        words = (text or "").encode().lower().split()
        if not words:
            return np.zeros(0, dtype=np.uint64)
        line = np.frombuffer(b" ".join([*words, b""]), dtype=np.uint8)
        self._powers(len(line) + 1)
        sums = np.zeros(len(line) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[line] * self.up[:len(line)], out=sums[1:])
        ends = np.flatnonzero(line == 32)
        starts = np.concatenate([[0], ends[:-1] + 1])
        ends, starts = ends[min(self.words, len(words)) - 1:], starts[:max(1, len(words) - self.words + 1)]
        x = (sums[ends] - sums[starts]) * self.down[starts]
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return np.unique(x ^ (x >> np.uint64(29)))


def _set_key(shingles: np.ndarray) -> int | None:
    """Names a set by its content."""
    if not len(shingles):
        return None
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _describe(words: int):
    def start():
        hasher = ShingleHasher(words)

        def describe(batch):
            sets = [hasher.shingles(t) for t in batch.column("text").to_pylist()]
            return None, {"n": pa.array(map(len, sets), pa.int64()), "set": pa.array(map(_set_key, sets), pa.int64())}
        return describe
    return start


def _screen_one_in(percent: int) -> int:
    """One of so many shingles, chosen by hash, is used to find sets that are similar to none. The sample is
    well above the share that a similar set can lack, or most sets without a similar one would pass."""
    return max(1, min(4, 60 // max(1, 100 - percent)))


def _screened_shingles(words: int, one_in: int):
    def run(batches):
        hasher = ShingleHasher(words)
        for batch in batches:
            keys, parts = [], []
            for text in batch["text"]:
                shingles = hasher.shingles(text)
                part = shingles[shingles % np.uint64(one_in) == 0]
                if len(part):
                    parts.append(part)
                    keys.append(np.full(len(part), _set_key(shingles)))
            if parts:
                yield pd.DataFrame({"shingle": np.concatenate(parts).view("int64"), "set": np.concatenate(keys)})
    return run


def _parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """One bit per remainder of the hashes: whether an odd number of shingles has it."""
    counts = np.bincount((shingles >> np.uint64(7)) % np.uint64(64 * SKETCH_WORDS), minlength=64 * SKETCH_WORDS)
    return np.packbits((counts & 1).astype(np.uint8)).view("int64")


def _full_sets(words: int):
    def run(batches):
        hasher = ShingleHasher(words)
        for batch in batches:
            sets = [hasher.shingles(t) for t in batch["text"]]
            own = [_set_key(s) == key for s, key in zip(sets, batch["set"])]
            sets = [s for s, o in zip(sets, own) if o]
            yield pd.DataFrame({"set": batch["set"][own], "shingles": [s.view("int64") for s in sets],
                                "sketch": [_parity_sketch(s) for s in sets]})
    return run


def _may_differ(n: Column, percent: int) -> Column:
    """Shingles of a set of ``n`` that a similar set can lack: n less the ceiling of its share."""
    return n - F.floor((n * percent + 99) / 100)


def _reaches(most: Column, a: str, b: str, percent: int) -> Column:
    """Whether sets ``a`` and ``b`` are similar if they share ``most`` shingles."""
    return most * 100 >= (F.col(f"{a}.n") + F.col(f"{b}.n") - most) * percent


def _could_link(a: str, b: str, percent: int) -> Column:
    """Whether sizes allow the similarity: a pair shares at most the shingles that others have too."""
    return _reaches(F.least(f"{a}.common", f"{b}.common"), a, b, percent)


def _could_link_beside_centre(a: str, b: str, percent: int) -> Column:
    """The same, where both were compared with a third set: what they share lies within what each shares
    with it (``core``) or within what each shares with others only."""
    outside = F.least(F.col(f"{a}.common") - F.col(f"{a}.core"), F.col(f"{b}.common") - F.col(f"{b}.core"))
    most = F.least(f"{a}.core", f"{b}.core") + outside
    # least() passes over nulls, so an unknown core has to be told apart.
    known = F.col(f"{a}.core").isNotNull() & F.col(f"{b}.core").isNotNull()
    return F.when(known, _reaches(most, a, b, percent)).otherwise(_could_link(a, b, percent))


def _sketches_allow(a: str, b: str, percent: int) -> Column:
    """Whether the sketches leave room for the similarity: each bit that differs is a shingle, at least,
    that one of the sets lacks."""
    differ = sum((F.bit_count(F.get(f"{a}.sketch", F.lit(i)).bitwiseXOR(F.get(f"{b}.sketch", F.lit(i))))
                  for i in range(SKETCH_WORDS)), F.lit(0))
    sizes = F.col(f"{a}.n") + F.col(f"{b}.n")
    return (sizes - differ) * 100 >= (sizes + differ) * percent


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """``shingle, set, n, common, k``: the shingles of each set's prefix that other sets have too."""
    each = sets.select("set", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    shared = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("df")).where("df > 1")
    by_set = Window.partitionBy("set")
    rare_first = by_set.orderBy("df", "shingle").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (each.join(shared, "shingle")
                  .withColumn("common", F.count(F.lit(1)).over(by_set))
                  # The set's own shingles come first in the order.
                  .withColumn("place", F.col("n") - F.col("common") + F.row_number().over(
                      by_set.orderBy("df", "shingle")))
                  .withColumn("read", F.sum("df").over(rare_first)))
    # The prefix for k matches ends k places after the shingles that a similar set can lack.
    k = F.col("place") - _may_differ(F.col("n"), percent)
    # Reading a candidate list entry costs 1, comparing two sets about a tenth of their size.
    cost = F.col("read") + F.col("read") / k * F.col("n") / 10
    best = F.min(F.when((k >= 1) & (k <= MAX_MATCHES), F.struct(cost.alias("cost"), k.alias("k")))).over(by_set)
    ranked = ranked.where(F.col("n") - F.col("common") <= _may_differ(F.col("n"), percent))
    return (ranked.withColumn("own_k", k).withColumn("k", best["k"]).where("own_k <= k")
                  .select("shingle", "set", "n", "common", "k"))


def _compare(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` with the number of shingles they share and whether that makes them similar."""
    full = (pairs.join(sets.select(F.col("set").alias("a"), F.col("shingles").alias("x")), "a")
                 .join(sets.select(F.col("set").alias("b"), F.col("shingles").alias("y")), "b"))
    both = F.size(F.array_intersect("x", "y"))
    return (full.select("a", "b", both.alias("both"), (F.size("x") + F.size("y")).alias("sizes"))
                .select("a", "b", "both", (F.col("both") * 100 >= (F.col("sizes") - F.col("both")) * percent).alias("similar")))


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect the same sets as all similar pairs do."""
    prefixes = saved(_prefixes(sets, percent), "shingle-prefixes")
    centre = F.min(F.struct((F.col("n") - F.col("common")).alias("own"), "set", "n", "common")).alias("c")
    # Written first, as is ``main``: a join of two plain tables can split a shingle that many sets have.
    centres = saved(prefixes.groupBy("shingle").agg(centre).select("shingle", "c.*"), "centres")
    by_centre = saved(prefixes.alias("p").join(centres.alias("c"), "shingle")
                              .select("p.*", F.col("c.set").alias("centre"), _could_link("p", "c", percent).alias("near")),
                      "shingle-prefixes")
    to_centre = by_centre.where("near and set != centre").select(F.col("set").alias("a"), F.col("centre").alias("b")).distinct()
    compared = saved(_compare(to_centre, sets, percent), "compared-sets")
    first = compared.where("similar").select("a", "b")

    groups = connected_components(first, "a", "b").select(F.col("node").alias("set"), F.col("component").alias("grp"))
    core = compared.select(F.col("a").alias("set"), F.col("b").alias("centre"), "both")
    grouped = saved(by_centre.join(groups, "set", "left").join(core, ["set", "centre"], "left")
                             .join(sets.select("set", "sketch"), "set").select(
        "shingle", "set", "sketch", "n", "common", "k", F.coalesce("grp", "set").alias("grp"),
        F.when(F.col("set") == F.col("centre"), F.col("common")).otherwise(F.col("both")).alias("core")), "shingle-prefixes")
    # Of two groups that meet at a shingle, one at least is not its largest.
    sizes = grouped.groupBy("shingle", "grp").agg(F.count(F.lit(1)).alias("size"))
    main = saved(sizes.groupBy("shingle").agg(F.max_by("grp", F.struct("size", "grp")).alias("main"),
                                        F.count(F.lit(1)).alias("groups"))
                      .where("groups > 1"), "main-groups")
    mixed = grouped.join(main, "shingle")
    others = mixed.where("grp != main")
    apart = (F.col("o.grp") != F.col("m.grp")) & ((F.col("m.grp") == F.col("m.main")) | (F.col("o.set") < F.col("m.set")))
    candidates = (others.alias("o").join(mixed.alias("m"), "shingle")
                        .where(apart & _could_link_beside_centre("o", "m", percent) & _sketches_allow("o", "m", percent))
                        .groupBy(F.least("o.set", "m.set").alias("a"), F.greatest("o.set", "m.set").alias("b"))
                        .agg(F.count(F.lit(1)).alias("shared"), F.min(F.least("o.k", "m.k")).alias("k"))
                        .where("shared >= k").select("a", "b"))
    return first.union(_compare(candidates, sets, percent).where("similar").select("a", "b"))


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4,
                   percent: int = 85) -> DataFrame:
    """``id_col, n_shingles, component_id`` for every row of ``docs``.

    Documents link when ``100 * shared shingles >= percent * shingles of either``; a component is
    named by the smallest id that links reach.
    """
    texts = id_and_text(docs, id_col, text_col)
    described = saved(map_texts(texts, _describe(words), "n long, set long"), "shingle-sets")

    seen = texts.select("text").mapInPandas(_screened_shingles(words, _screen_one_in(percent)), "shingle long, set long")
    alone = (seen.groupBy("shingle").agg(F.min("set").alias("set"), F.max("set").alias("last"))
                 .where("set = last").groupBy("set").agg(F.count(F.lit(1)).alias("alone")))
    distinct_sets = described.where("set is not null").groupBy("set").agg(F.first("n").alias("n"), F.min("id").alias("id"))
    possible = (distinct_sets.join(alone, "set", "left")
                             .where(F.coalesce("alone", F.lit(0)) <= _may_differ(F.col("n"), percent)).select("id", "set"))
    wanted = texts.alias("t").join(possible.alias("p"), F.col("t.id").eqNullSafe(F.col("p.id"))).select("t.text", "p.set")
    full = wanted.mapInPandas(_full_sets(words), "set long, shingles array<long>, sketch array<long>")
    # A set comes from the rows of one id, so only repeated ids can give it twice.
    if described.groupBy("id").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").limit(1).count():
        full = full.dropDuplicates(["set"])
    sets = saved(full, "shingle-sets")

    groups = connected_components(_links(sets, percent), "a", "b")
    member = (described.join(groups.withColumnRenamed("node", "set"), "set", "left")
                       .select("id", "n", F.coalesce("component", "set").alias("grp")))
    names = member.where("grp is not null").groupBy("grp").agg(F.min("id").alias("component_id"))
    return member.join(names, "grp", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
