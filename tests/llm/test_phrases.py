import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tillwatch.llm import phrases as P

SCHEMA = "doc_id long, text string, lang string"


def _expected(rows, min_count, top):
    """All phrases counted one by one."""
    f, total, out = defaultdict(Counter), Counter(), []
    for _, text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, 6):
                f[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    for lang, counts in f.items():
        frequent, found = {p: a for p, a in counts.items() if len(p) > 1 and a >= min_count}, []
        for p, a in frequent.items():
            inside = any(b >= a and len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))
                         for q, b in frequent.items())
            if not inside:
                cuts = [(1000 * a * total[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                found.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return sorted(out)


def _rows(odd_docs):
    rng = random.Random(8)
    words = ["New", "york", "the", "of", "état", "x\x00y", "中文", "a", "a", "b"] + [f"w{i}" for i in range(20)]
    fixed = ["new York city hall", "over and over and over", "a a a a a a", "once upon a time there was"]
    rows = []
    for i in range(400):
        parts = rng.choices(words, k=rng.randrange(30)) + rng.choices(fixed, k=2)
        rng.shuffle(parts)
        rows.append((i, "".join(p + rng.choice([" ", " ", " ", "\t ", ", ", "\r\n"]) for p in parts), rng.choice(["en", "de", None])))
    return rows + [(r.doc_id, r.text, "en") for r in odd_docs.collect()]


def test_collocations_equal_a_direct_count(spark, odd_docs, monkeypatch):
    rows = _rows(odd_docs)
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({"phrase": F.lit("clash"), "n": F.lit(1)})
    for min_count, top in ((10, 40), (25, 2000)):
        expected = _expected(rows, min_count, top)
        assert sorted(map(tuple, P.collocations(docs, min_count=min_count, top=top).collect())) == expected
        assert len(expected) > 20
        # The same in several passes and many small chunks.
        monkeypatch.setattr(P, "MAX_FILTERED", 7)
        monkeypatch.setattr(P, "CHUNK_WORDS", 500)


def test_scores_are_exact_beyond_64_bits(spark):
    rows = [(10**14 + 7, 3 * 10**14 + 1, 10**14 + 9, 2 * 10**14 + 3), (10**14 + 7, 10**14 + 1, 10**14 + 7, 10**14 + 9)]
    got = spark.createDataFrame(rows, "a long, n long, l long, r long").select("*", P.cut_score("a", "n", "l", "r").alias("s"))
    assert [r.s for r in got.collect()] == [1000 * a * n // (l * r) for a, n, l, r in rows]


def test_nothing_frequent(spark, no_docs):
    assert P.collocations(no_docs.withColumn("lang", F.lit("en"))).count() == 0
    assert P.collocations(spark.createDataFrame([(1, "a few words", "en")], SCHEMA)).count() == 0
