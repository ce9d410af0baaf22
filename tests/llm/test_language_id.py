import math
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tillwatch.llm import language_id as L

# Syllables of two invented languages that share their letters.
SYLLABLES = {"aa": ["ka", "to", "né", "ri", "sol"], "bb": ["ak", "ot", "én", "ir", "los"]}


def _made_up(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(words))


def _rows(seed, n, words):
    rng = random.Random(seed)
    return [(i, _made_up(rng, lang, words), lang) for i in range(n) for lang in SYLLABLES]


def _bits(texts, text):
    """PPM code length by dictionaries: the longest context first, escapes to shorter ones."""
    counts = defaultdict(Counter)
    for t in texts:
        s = L.symbols_of(t).tolist()
        for i in range(L.ORDER, len(s)):
            for order in range(L.ORDER + 1):
                counts[tuple(s[i - order:i])][s[i]] += 1
    total, s = 0.0, L.symbols_of(text).tolist()
    for i in range(L.ORDER, len(s)):
        share = 1.0
        for order in range(L.ORDER, -2, -1):
            seen = counts.get(tuple(s[i - order:i])) if order >= 0 else None
            if order < 0:
                share /= 256
            elif seen and s[i] in seen:
                share *= seen[s[i]] / (seen.total() + len(seen))
                break
            elif seen:
                share *= len(seen) / (seen.total() + len(seen))
        total -= math.log2(share)
    return total


def test_code_lengths_equal_a_direct_coder(spark):
    # Words of random letters beside the syllables: many more contexts than a language of few syllables has.
    rng = random.Random(7)
    noise = [(100 + i, " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(150)), "aa")
             for i in range(8)]
    rows = _rows(1, 6, 12) + noise
    model = L.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert len(model.contexts[L.ORDER]) > 4000
    for text in ("kato ot!", noise[0][1], "Né én xyz 中", "sol" * 9):
        got = model.code_lengths(text)
        for i, lang in enumerate(model.languages):
            assert abs(got[i] - _bits([t for _, t, own in rows if own == lang], text)) < 1e-3 * got[i]


def test_languages_of_unseen_texts(spark, odd_docs):
    schema = "doc_id long, text string, lang string"
    model = L.train(spark.createDataFrame(_rows(1, 50, 30) + [(1, None, "aa"), (2, "x", None)], schema))
    unseen = spark.createDataFrame(_rows(2, 100, 6), schema)
    got = unseen.select("lang", L.language_column(spark, model).alias("p")).select("lang", "p.*").collect()
    assert sum(r.lang == r.lang_pred for r in got) >= 0.97 * len(got)
    assert all(0 <= r.score <= 1 for r in got)
    odd = odd_docs.select("text", L.language_column(spark, model).alias("p")).collect()
    for r in odd:
        assert (r.p.lang_pred == "und") == (not any(c.isalpha() for c in r.text or "")), r.text[:20]


def test_nothing_to_learn_from(spark, no_docs, odd_docs):
    model = L.train(no_docs.withColumn("lang", F.lit("aa")))
    assert {r.p.lang_pred for r in odd_docs.select(L.language_column(spark, model).alias("p")).collect()} == {"und"}
