"""Language identification by prediction by partial matching (PPM).

For each language a variable-order tree of byte contexts is counted once and then frozen.
A text's exact code length under a language is the sum over its bytes of the bits the tree
needs: the longest known context predicts the byte or escapes to the next shorter one. The
language with the shortest code wins; of equally short ones, the first by name.

Bytes are those of the UTF-8 text with ASCII letters in lower case. A text that is null or
has no letter has the language ``und`` and score 0. Rows that repeat an id repeat in the
result; where labelled rows repeat, the sample takes all of them or none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Bytes of the longest context.
ORDER = 4
UNKNOWN = "und"
# Bytes scored at once, which bounds memory on very long texts.
CHUNK = 1 << 18


def symbols_of(text: str) -> np.ndarray:
    """The text's bytes after ``ORDER`` line feeds, which give the first byte its context."""
    return np.frombuffer(b"\n" * ORDER + text.encode().lower(), dtype=np.uint8)


def _grams(symbols: np.ndarray) -> np.ndarray:
    """For each byte, its context of ``ORDER`` bytes and itself as one number."""
    code = np.zeros(len(symbols) - ORDER, dtype=np.int64)
    for i in range(ORDER + 1):
        code = code << 8 | symbols[i:len(symbols) - ORDER + i]
    return code


def count_contexts(labelled: DataFrame, text_col: str, label_col: str) -> DataFrame:
    """``label, gram, n`` over the labelled texts."""
    def run(batches):
        for batch in batches:
            for label, rows in batch.groupby("label"):
                grams, n = np.unique(np.concatenate([_grams(symbols_of(t)) for t in rows["text"]]), return_counts=True)
                yield pd.DataFrame({"label": label, "gram": grams, "n": n})

    texts = labelled.select(F.col(label_col).alias("label"), F.col(text_col).alias("text"))
    return (texts.mapInPandas(run, "label string, gram long, n long")
                 .groupBy("label", "gram").agg(F.sum("n").alias("n")))


@dataclass(frozen=True)
class LanguageModel:
    """Frozen statistics, for contexts of each length from 0 on: the known pairs of context and next byte
    (``grams``, sorted) with the ``bits`` each takes per language, and the known ``contexts`` with the bits
    of an ``escape`` to the next shorter one."""

    languages: list[str]
    grams: list[np.ndarray]
    bits: list[np.ndarray]
    contexts: list[np.ndarray]
    escape: list[np.ndarray]

    def code_lengths(self, text: str) -> np.ndarray:
        """Bits that the text takes in each language."""
        symbols, total = symbols_of(text), np.zeros(len(self.languages))
        for at in range(0, len(symbols) - ORDER, CHUNK):
            left = _grams(symbols[at:at + CHUNK + ORDER])
            for order in range(ORDER, -1, -1):
                left = np.sort(left & (1 << 8 * (order + 1)) - 1)  # Sorted numbers are found several times faster.
                place, known = _find(self.grams[order], left)
                total += self.bits[order][place[known]].sum(axis=0, dtype=np.float64)
                left = left[~known]
                place, known = _find(self.contexts[order], left >> 8)
                total += self.escape[order][place[known]].sum(axis=0, dtype=np.float64)
            total += 8 * len(left)
        return total

    def predict(self, text: str | None) -> tuple[str, float, float | None]:
        """The language, its probability if all languages are equally likely beforehand, and the bits that a
        byte of the text takes in it."""
        if not self.languages or not text or not (text.isalpha() or any(map(str.isalpha, text))):
            return UNKNOWN, 0.0, None
        bits = self.code_lengths(text)
        best = int(bits.argmin())
        score = float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())
        return self.languages[best], score, float(bits[best] / len(text.encode()))


def _find(table: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``wanted`` numbers stand in the sorted ``table``, and which of them do."""
    place = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
    return place, table[place] == wanted


def freeze(counts: pd.DataFrame) -> LanguageModel:
    """Code lengths from context counts (``label, gram, n``). What a context does not predict escapes, as
    often as the context met a byte for the first time."""
    languages = sorted(counts["label"].unique())
    which = counts["label"].map({name: i for i, name in enumerate(languages)}).to_numpy(dtype=np.int64)
    gram, n = counts["gram"].to_numpy(dtype=np.int64), counts["n"].to_numpy(dtype=np.float64)
    model = LanguageModel(languages, [], [], [], [])
    shorter_grams, shorter = np.zeros(1, dtype=np.int64), np.full((1, len(languages)), 1 / 256)
    for order in range(ORDER + 1):
        grams, at = np.unique(gram & (1 << 8 * (order + 1)) - 1, return_inverse=True)
        found = np.zeros((len(grams), len(languages)))
        np.add.at(found, (at, which), n)
        contexts, first, of_context = np.unique(grams >> 8, return_index=True, return_inverse=True)
        new, total = np.add.reduceat(found > 0, first, dtype=np.int64), np.add.reduceat(found, first)
        escape = np.where(total > 0, new / np.maximum(total + new, 1), 1.0)
        below = shorter[np.searchsorted(shorter_grams, grams & (1 << 8 * order) - 1)]
        shares = np.where(found > 0, found / np.maximum(total + new, 1)[of_context], escape[of_context] * below)
        model.grams.append(grams)
        model.bits.append(-np.log2(shares).astype(np.float32))
        model.contexts.append(contexts)
        model.escape.append(-np.log2(escape).astype(np.float32))
        shorter_grams, shorter = grams, shares
    return model


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "lang", docs_per_language: int = 1000,
          sample_key: str = "doc_id") -> LanguageModel:
    """Learn from a sample of about ``docs_per_language`` whole texts of each language, chosen by
    the hash of ``sample_key``. Rows without a text or label are left out."""
    usable = labelled.select(F.col(text_col).alias("text"), F.col(label_col).alias("label"),
                             F.pmod(F.xxhash64(F.col(sample_key)), F.lit(1 << 20)).alias("draw"))
    usable = usable.where("text is not null and label is not null")
    sizes = {r[0]: r[1] for r in usable.groupBy("label").agg(F.count(F.lit(1))).collect()}  # one row a language
    chosen = F.lit(False)
    for label, rows in sizes.items():
        chosen = chosen | ((F.col("label") == label) & (F.col("draw") < min(1.0, docs_per_language / rows) * (1 << 20)))
    counts = count_contexts(usable.where(chosen), "text", "label").toPandas() if sizes else None
    if counts is None or counts.empty:
        return LanguageModel([], [], [], [], [])
    return freeze(counts)


def language_column(spark: SparkSession, model: LanguageModel, text_col: str = "text") -> Column:
    """A struct column ``lang_pred, score, bits_per_byte`` of the text column."""
    # Plain values: executors may lack this package, which broadcasts do not carry along.
    shared = spark.sparkContext.broadcast((model.languages, model.grams, model.bits, model.contexts, model.escape))

    @F.pandas_udf("lang_pred string, score double, bits_per_byte double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = LanguageModel(*shared.value)
        for texts in batches:
            yield pd.DataFrame([own.predict(t) for t in texts], columns=["lang_pred", "score", "bits_per_byte"])
    return predict(F.col(text_col))
