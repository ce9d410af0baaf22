"""Finds collocations: phrases whose words stand together far more often than by chance.

Stripes: each prefix keys a counter of the words that follow it. Tasks build stripes over their
texts, and equal prefixes are merged word by word. One merged table gives the phrases that extend
a prefix, the counts of every phrase's parts, and the most frequent extension, which tells whether
a phrase is only a piece of a longer one. The stripes of very frequent prefixes are dealt in slices
by the following word, so no task merges such a prefix alone.

Phrases grow by one word a pass over the texts. A phrase can be frequent only if it is so without
its last and without its first word, which a table of bits shows; all others are not counted.

Texts are compared with ASCII letters in lower case. Punctuation and line ends part a text into
pieces that no phrase spans. Null and empty texts have no words; a null language is ``und``. Rows
that repeat count each.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillwatch.session import saved

# Lower case, and one byte that no text has for everything that ends a piece.
_TO_PIECES = bytes(255 if b in b".,;:!?\n\x0b\x0c\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))
_END = b"\xff"
# Words that a task turns into stripes at once.
CHUNK_WORDS = 1 << 22
# A prefix is dealt in slices if one word in so many belongs to it, which at most as many prefixes can reach.
HOT_ONE_IN = 500
SLICES = 64
# Phrases in one table of bits (32 MB). More of them are counted in several passes, each for a share of the prefixes.
MAX_FILTERED = 1 << 24
# ``next`` has the following words with a space between them, a third of the size of an array.
STRIPES = "lang string, prefix string, slice int, next string, n array<int>"


def words_of(text: str | None) -> list[bytes]:
    """The text's words, with ``_END`` after each piece."""
    return (text or "").encode().translate(_TO_PIECES).replace(_END, b" \xff ").split() + [_END]


def _hash_word(word: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")


def _hash_phrases(lang, words: list[np.ndarray]) -> np.ndarray:
    """One number for each phrase from the hashes of its language and its words."""
    def add(so_far, word):
        return (so_far ^ (so_far >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + word
    mixed = reduce(add, words, lang)
    return mixed ^ (mixed >> np.uint64(32))


class _Numbers(dict):
    """Numbers words in the order in which they come."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class PhraseFilter:
    """The frequent phrases of one length whose hash has a given remainder, as a table of bits."""

    def __init__(self, bits: np.ndarray, share: int, shares: int):
        self.bits, self.share, self.shares = bits, np.uint64(share), np.uint64(shares)

    def owns(self, hashes: np.ndarray) -> np.ndarray:
        return hashes % self.shares == self.share

    def knows(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes // self.shares % np.uint64(64 * len(self.bits))
        return (self.bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def _stripes(lang: str, ids: np.ndarray, texts: pa.Array, hashes: np.ndarray, size: int, known: PhraseFilter | None,
             hot: np.ndarray):
    """The stripes of all phrases of ``size`` words in ``ids``; number 0 ends a piece."""
    count = len(ids) - size + 1
    inside = reduce(np.logical_and, [ids[i:i + count] > 0 for i in range(size)])
    at = np.flatnonzero(inside)
    slices = SLICES
    if known:
        lang_hash = np.uint64(_hash_word(lang.encode()))
        first, last = (_hash_phrases(lang_hash, [hashes[ids[at + i + shift]] for i in range(size - 1)]) for shift in (0, 1))
        counted = known.owns(first) & known.knows(first) & (~known.owns(last) | known.knows(last))
        at, slices = at[counted], np.where(np.isin(first[counted], hot), SLICES, 1)
    prefix = np.zeros(len(at), dtype=np.int64)
    for i in range(size - 1):
        prefix = np.unique(prefix * len(texts) + ids[at + i], return_inverse=True)[1]
    following = ids[at + size - 1]
    stripe = prefix * SLICES + hashes[following].astype(np.int64) % slices
    entries, first, n = np.unique(stripe * len(texts) + following, return_index=True, return_counts=True)
    starts = np.flatnonzero(np.diff(entries // len(texts), prepend=-1))
    offsets = pa.array(np.append(starts, len(entries)), pa.int32())
    heads = at[first[starts]]
    words = [texts.take(pa.array(ids[heads + i])) for i in range(size - 1)]
    return pa.RecordBatch.from_pydict({
        "lang": pa.array([lang] * len(starts), pa.string()),
        "prefix": pc.binary_join_element_wise(*words, " ") if words else pa.array([""] * len(starts), pa.string()),
        "slice": pa.array(stripe[first[starts]] % SLICES, pa.int32()),
        "next": pc.binary_join(pa.ListArray.from_arrays(offsets, texts.take(pa.array(following[first]))), " "),
        "n": pa.ListArray.from_arrays(offsets, pa.array(n, pa.int32()))})


def _count_stripes(size: int, shared):
    def run(batches):
        known, hot = (PhraseFilter(*shared.value[0]), shared.value[1]) if shared else (None, None)

        def flush():
            texts = pa.array([w.decode(errors="replace") for w in numbers], pa.string())
            hashes = np.fromiter(map(_hash_word, numbers), np.uint64, len(numbers))
            for lang, parts in by_lang.items():
                yield _stripes(lang, np.concatenate(parts), texts, hashes, size, known, hot)

        by_lang, numbers, words = {}, _Numbers({_END: 0}), 0
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                found = words_of(text)
                by_lang.setdefault(lang, []).append(np.fromiter(map(numbers.__getitem__, found), np.int64, len(found)))
                words += len(found)
                if words >= CHUNK_WORDS:
                    yield from flush()
                    by_lang, numbers, words = {}, _Numbers({_END: 0}), 0
        yield from flush()
    return run


def _merged(stripes: DataFrame) -> DataFrame:
    """``lang, phrase, prefix, n`` of every entry of the merged stripes."""
    entries = stripes.repartition("lang", "prefix", "slice").select(
        "lang", "prefix", "slice", F.explode(F.arrays_zip(F.split("next", " ").alias("next"), "n")).alias("entry"))
    merged = entries.groupBy("lang", "prefix", "slice", "entry.next").agg(F.sum("entry.n").alias("n"))
    phrase = F.when(F.col("prefix") == "", F.col("next")).otherwise(F.concat_ws(" ", "prefix", "next"))
    return merged.select("lang", phrase.alias("phrase"), "prefix", "n")


def _hash_listed(langs: list[str], phrases: list[str]) -> np.ndarray:
    """The hashes of phrases that have the same number of words."""
    rows = [[_hash_word(w) for w in p.encode().split(b" ")] for p in phrases]
    words = np.array(rows, dtype=np.uint64).reshape(len(rows), len(rows[0]) if rows else 1)
    return _hash_phrases(np.array([_hash_word(x.encode()) for x in langs], dtype=np.uint64), list(words.T))


def _filters(frequent: DataFrame, phrases: int):
    """Arguments of the :class:`PhraseFilter` for each share of the ``frequent`` phrases of one length."""
    def hashed(batches):
        for batch in batches:
            found = _hash_listed(batch.column("lang").to_pylist(), batch.column("phrase").to_pylist())
            at = found // np.uint64(shares) % np.uint64(64 * size)
            yield pa.RecordBatch.from_pydict({
                "share": pa.array((found % np.uint64(shares)).astype(np.int32)), "place": pa.array((at >> np.uint64(6)).astype(np.int64)),
                "bit": pa.array((np.uint64(1) << (at & np.uint64(63))).view(np.int64))})

    shares = 1 + phrases // MAX_FILTERED
    size = 1 << max(4, (16 * phrases // shares // 64).bit_length())  # 64-bit words: at least 16 bits for a phrase
    bits = saved(frequent.select("lang", "phrase").mapInArrow(hashed, "share int, place long, bit long")
                         .groupBy("share", "place").agg(F.bit_or("bit").alias("bits")), "phrase-bits")
    for share in range(shares):
        table, filled = np.zeros(size, dtype=np.int64), bits.where(F.col("share") == share).toArrow()
        table[filled.column("place").to_numpy()] = filled.column("bits").to_numpy()
        yield table.view(np.uint64), share, shares


def count_phrases(docs: DataFrame, min_count: int, max_words: int, text_col: str = "text",
                  lang_col: str = "lang") -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, prefix, n`` of all phrases of up to ``max_words`` words that occur ``min_count`` times or
    more, and ``lang, words``: how many words each language has."""
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    words = saved(_merged(texts.mapInArrow(_count_stripes(1, None), STRIPES)), "word-counts")
    levels, total = [words.where(F.col("n") >= min_count)], words.agg(F.sum("n")).first()[0]
    for size in range(2, max_words + 1):
        frequent, found = levels[-1].count(), None
        if not frequent:
            break
        often = levels[-1].where(F.col("n") * HOT_ONE_IN >= total).select("lang", "phrase").collect()
        hot = _hash_listed([x.lang for x in often], [x.phrase for x in often])
        for block in _filters(levels[-1], frequent):
            shared = spark.sparkContext.broadcast((block, hot))
            part = saved(_merged(texts.mapInArrow(_count_stripes(size, shared), STRIPES)).where(F.col("n") >= min_count),
                         "phrases")
            shared.destroy()
            found = part if found is None else found.union(part)
        levels.append(found)
    return reduce(DataFrame.union, levels), words.groupBy("lang").agg(F.sum("n").alias("words"))


def cut_score(whole: Column, words: Column, left: Column, right: Column) -> Column:
    """floor(1000 * whole * words / (left * right)), exact beyond 64 bits."""
    a, n, l, r = (F.col(c).cast("decimal(38,0)") for c in (whole, words, left, right))
    return F.call_function("div", F.lit(1000).cast("decimal(38,0)") * a * n, l * r)


def collocations(docs: DataFrame, min_count: int = 100, max_words: int = 5, top: int = 2000, percent: int = 100,
                 **columns) -> DataFrame:
    """The ``top`` collocations of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut, ``n`` the language's words. A phrase
    goes if a longer one that contains it has ``percent`` of its count. Equal scores are ranked by count, then phrase.
    """
    known, totals = count_phrases(docs, min_count, max_words, **columns)
    longer = known.where("prefix != ''")
    without_first = F.expr("substring(phrase, instr(phrase, ' ') + 1)")
    # One more word is enough to look at: a phrase is at least as frequent as any that contains it.
    extended = (longer.select("lang", F.col("prefix").alias("phrase"), F.col("n").alias("most"))
                      .union(longer.select("lang", without_first, "n")).groupBy("lang", "phrase").agg(F.max("most").alias("most")))
    kept = longer.join(extended, ["lang", "phrase"], "left").where(
        F.col("most").isNull() | (100 * F.col("most") < percent * F.col("n"))).select("lang", "phrase", F.col("n").alias("a"))

    words = F.split("phrase", " ")
    cuts = kept.select("*", F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k")).select(
        "*", F.concat_ws(" ", F.slice(words, F.lit(1), F.col("k"))).alias("left"),
        F.concat_ws(" ", F.slice(words, F.col("k") + 1, F.size(words))).alias("right"))
    scored = (cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
                  .join(known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
                  .join(totals.withColumnRenamed("words", "n"), "lang")
                  .withColumn("score", cut_score("a", "n", "l", "r")))
    weakest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    # Compared as it is, the row number lets every task drop what cannot be among the first.
    return weakest.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
