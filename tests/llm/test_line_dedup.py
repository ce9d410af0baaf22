import random
from collections import defaultdict

from tillwatch.llm.line_dedup import drop_repeated_lines

WHITE = " \t\n\x0b\x0c\r"


def _key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(WHITE))


def _expected(rows):
    holders = defaultdict(set)
    for i, t in rows:
        for line in (t or "").split("\n"):
            if len(_key(line)) >= 40:
                holders[_key(line)].add(i)
    out = {}
    for i, t in rows:
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(_key(x)) < 40 or len(holders[_key(x)]) < 5 or max(holders[_key(x)]) == i]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def test_lines_dropped_equal_a_direct_count(spark, odd_docs):
    rng = random.Random(2)
    pool = [f"{c} made-up line that repeats {'é' * n}" for n in range(8, 22) for c in "ab"]
    made = []
    for i in range(200):
        lines = rng.choices(pool, k=rng.randrange(6)) + [f"only in document {i} and long enough to be counted here"]
        made.append("\n".join(rng.choice([x, x.upper().replace("É", "é"), f" \t{x}\r"]) for x in lines))
    rows = [(r.doc_id, r.text) for r in odd_docs.where("doc_id is not null").distinct().collect()]
    rows += [(100 + i, t) for i, t in enumerate(made)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, row int")
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_text or "") for r in drop_repeated_lines(docs).collect()}
    assert got == _expected(rows)
    assert sum(n for _, n, _ in got.values()) > 100


def test_odd_rows_and_no_documents(odd_docs, no_docs):
    assert drop_repeated_lines(odd_docs).count() == odd_docs.count()
    assert drop_repeated_lines(no_docs).count() == 0
