import random

import pytest

from tillwatch.llm.similar_docs import similar_groups


def _shingles(text, k=4):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\x1c", "\x01").split(" ")
    words = [w for part in words for w in part.replace("\t", " ").replace("\n", " ").replace("\r", " ").replace("\x0b", " ")
             .replace("\x0c", " ").split(" ") if w]
    return {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def _expected(rows, percent):
    sets = [(i, _shingles(t)) for i, t in rows]
    group = list(range(len(rows)))

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    for a in range(len(sets)):
        for b in range(a):
            both = len(sets[a][1] & sets[b][1])
            if both and 100 * both >= percent * (len(sets[a][1]) + len(sets[b][1]) - both):
                group[root(a)] = root(b)
    members = {}
    for a in range(len(sets)):
        members.setdefault(root(a), []).append(sets[a][0])
    return sorted((sets[a][0], len(sets[a][1]), min(members[root(a)])) for a in range(len(sets)))


def _families(seed, edits):
    """Made-up near copies: each family edits one text, some copies edit another copy."""
    rng, out = random.Random(seed), []
    for size in (60, 25, 8, 1, 1, 1):
        family = [[f"w{rng.randrange(3000)}" for _ in range(rng.choice([9, 40, 120]))]]
        for _ in range(size - 1):
            copy = list(rng.choice(family if rng.random() < 0.3 else family[:1]))
            for _ in range(rng.randrange(edits)):
                at = rng.randrange(len(copy))
                copy[at:at + rng.randrange(2)] = [f"w{rng.randrange(3000)}"] * rng.randrange(2)
            family.append(copy)
        out += [" ".join(words) for words in family]
    rng.shuffle(out)
    return out


@pytest.mark.parametrize("seed,edits", [(1, 3), (2, 6), (3, 9)])
def test_groups_equal_comparing_all_pairs(spark, odd_docs, seed, edits):
    rows = [(r.doc_id, r.text) for r in odd_docs.where("doc_id is not null").collect()]
    rows += [(100 + i, t) for i, t in enumerate(_families(seed, edits))]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, n int")
    got = sorted(tuple(r) for r in similar_groups(docs).collect())
    assert got == _expected(rows, 85)


def test_null_ids_and_no_documents(spark, odd_docs, no_docs):
    assert similar_groups(odd_docs).count() == odd_docs.count()
    assert similar_groups(no_docs).count() == 0
