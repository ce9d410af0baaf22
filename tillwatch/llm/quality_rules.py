"""Text quality rules kept as a ledger of measurements and failure bits.

Each rule is evaluated once per document. The ledger stores the measurements and one
bit per failed rule; policies are sets of rules under a version name and are applied to
the bits alone, so changing a policy or measuring what one rule removes needs no text.

Only DataFrame functions are used. A word is a run of characters other than space and
the controls tab to carriage return. A null or empty text has no words. Rows that repeat
an id repeat in the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"

# Rule name -> failure condition over the measurements. The position is the rule's bit; append only.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "short_or_long_words": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
}

# Policy version -> rules that reject a document.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "2026-01": ("few_words", "repeated_words", "short_or_long_words", "many_symbols", "repeated_lines"),
}


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated_window_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more in ``words``."""
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3),
                          lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
                                             .alias("h"), i.alias("i")))

    def covered(ordered: Column) -> Column:
        # Equal windows are neighbours once sorted by hash.
        repeated = F.filter(ordered, lambda w, k: (F.get(ordered, k - 1)["h"].eqNullSafe(w["h"]))
                            | (F.get(ordered, k + 1)["h"].eqNullSafe(w["h"])))
        places = F.flatten(F.transform(repeated, lambda w: F.array(w["i"], w["i"] + 1, w["i"] + 2)))
        return F.size(F.array_distinct(places))

    return F.when(F.size(words) < 4, 0).otherwise(_let(F.sort_array(windows), covered))


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ledger: ``id_col``, the measurements and ``failed_bits`` for every row of ``docs``."""
    text = F.coalesce(F.col(text_col), F.lit(""))

    def per_text(t: Column) -> Column:
        trimmed = F.btrim(t, F.lit(" \t\n\x0b\f\r"))
        words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{SPACE}]+"))
        lines = F.filter(F.split(t, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
        return F.struct(
            _let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"),
                                           _repeated_window_words(w).cast("long").alias("n_repeat_words"))).alias("w"),
            _let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"),
                                           (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")
                                           )).alias("l"),
            F.length(F.regexp_replace(t, f"[{SPACE}]+", "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(t, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"))

    # Exploding a one-element array keeps later steps from evaluating the measurements again.
    m = docs.select(F.col(id_col).alias("id"), F.explode(F.array(per_text(text))).alias("m"))
    m = m.select("id", "m.w.n_words", "m.word_chars", "m.n_symbols", "m.l.n_lines", "m.l.n_dup_lines",
                 "m.w.n_repeat_words")
    bits = F.lit(0).cast("long")
    for bit, condition in enumerate(RULES.values()):
        bits = bits + F.when(F.expr(condition), F.lit(1 << bit).cast("long")).otherwise(0)
    return m.withColumn("failed_bits", bits).withColumnRenamed("id", id_col)


def policy_mask(policy: str) -> int:
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def passes(policy: str) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed_bits").bitwiseAND(F.lit(policy_mask(policy)).cast("long")) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy removes: ``rule, failed, only_this`` (rejected by no other rule)."""
    names, mask = list(RULES), policy_mask(policy)
    patterns = (ledger.select(F.col("failed_bits").bitwiseAND(F.lit(mask).cast("long")).alias("bits"))
                      .groupBy("bits").agg(F.count(F.lit(1)).alias("n")))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).cast("long").alias("bit"))
                                for r in POLICIES[policy]]))
    hit = F.col("bits").bitwiseAND(F.col("rule.bit")) != 0
    return (patterns.select("bits", "n", rules.alias("rule")).groupBy("rule.rule")
                    .agg(F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).alias("failed"),
                         F.coalesce(F.sum(F.when(F.col("bits") == F.col("rule.bit"), F.col("n"))), F.lit(0))
                         .alias("only_this")))
