import hashlib
import random
import re

from tillwatch.llm import secret_scan
from tillwatch.session import scratch_path

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
KINDS = (("assign", ASSIGN, 2, 6), ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20), ("hex", re.compile("[0-9a-f]+"), 0, 24))


def _spans(text):
    found = [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for rank, (kind, pattern, group, least) in enumerate(KINDS)
             for m in pattern.finditer(text or "") if len(m[group]) >= least]
    return [s for *_, s in sorted(found)]


def _made_up_texts():
    # Made-up credentials: random pieces that sometimes form one.
    rng = random.Random(3)
    parts = ["password", "PassWD", "token", "api_key", "apikey", "=", ": ", "'", '"', " ", "\n", "AKIA", "ABCDEFGH12345678",
             "0123456789abcdef", "deadbeefdeadbeef", "xy", "é\U0001f600", "secret=token: abcdefgh", "zzzzzz"]
    return ["".join(rng.choices(parts, k=rng.randrange(1, 25))) for _ in range(400)]


def test_spans_equal_a_direct_search(spark, odd_docs):
    rows = [(100 + i, t, "") for i, t in enumerate(_made_up_texts())]
    docs = odd_docs.union(spark.createDataFrame(rows, odd_docs.schema))
    out = secret_scan.scan_versions(docs, scratch_path(spark, "ledger"), path_col="doc_id")
    got = secret_scan.span_digests(out, "doc_id").collect()
    texts = [(r.doc_id, r.text) for r in docs.collect()]
    expected = {i: ",".join(_spans(t)) for i, t in texts}
    assert len(got) == len(texts)
    for r in got:
        assert r.spans == expected[r.doc_id]
        assert r.base_sha256 == hashlib.sha256(r.spans.encode()).hexdigest()
        assert [r.n_assign, r.n_access, r.n_hex] == [r.spans.count(k) for k in ("assign", "access", "hex")]


def test_repeated_rows_keep_their_places(spark):
    # Made-up credentials.
    text = "token=abcdef1 and password: qwerty12"
    docs = spark.createDataFrame([("a", text), ("a", text), ("b", text)], "path string, text string")
    got = secret_scan.span_digests(secret_scan.scan_versions(docs, scratch_path(spark, "ledger")), "path").collect()
    assert [r.spans for r in got] == [",".join(_spans(text))] * 3


def test_only_unseen_contents_and_rule_versions_are_scanned(spark):
    ledger = scratch_path(spark, "ledger")
    first = spark.createDataFrame([("a", "token=abcdef1"), ("b", "token=abcdef1")], "path string, text string")
    assert [len(r.spans) for r in secret_scan.scan_versions(first, ledger).collect()] == [1, 1]
    second = first.union(spark.createDataFrame([("c", "nothing")], first.schema))
    got = {r.path: len(r.spans) for r in secret_scan.scan_versions(second, ledger).collect()}
    assert got == {"a": 1, "b": 1, "c": 0}
    scanned = spark.read.parquet(f"{ledger}/scanned")
    assert scanned.count() == 6 == scanned.distinct().count()
    newer = tuple(secret_scan.SecretRule(r.kind, r.version + (r.kind == "hex"), r.pattern, r.value_group, r.min_chars,
                                         r.hints) for r in secret_scan.RULES)
    assert {r.path: len(r.spans) for r in secret_scan.scan_versions(second, ledger, rules=newer).collect()} == got
    assert spark.read.parquet(f"{ledger}/scanned").count() == 8


def test_no_documents(spark, no_docs):
    assert secret_scan.scan_versions(no_docs, scratch_path(spark, "ledger"), path_col="doc_id").count() == 0
