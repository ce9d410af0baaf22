import random
import re

from tillwatch.llm import url_filter as U

ODD_URLS = [None, "", "no-scheme.org/", "http://", "HTTP://A.Example.ORG/es/x", "http://example.org/en/12?x=/es/", "http://borg/",
            "http://org", "x://y.com/de/#a", "http://com/fr/a://b.org/", "http://example.org/en/2\nz", "http://É.com/DE/" + "a" * 9000]


def _parts(url):
    if not url or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.split("[/?#]", rest)[0]
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    return lower, re.split("[?#]", rest[len(host):])[0]


def _rule(host, path):
    fit = [r for r in U.RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return max(fit, key=lambda r: len(r.text), default=None)


def test_rules_and_parts(spark):
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(ODD_URLS)] + [(1, "", "h")], "page_id long, url string, host string")
    got = U.judge_urls(pages).collect()
    assert len(got) == len(ODD_URLS) + 1
    for r in got:
        host, path = _parts(ODD_URLS[r.page_id])
        rule = _rule(host, path)
        assert (r.host, r.path, r.rule) == (host, path, rule and rule.text)
        assert r.verdict == rule.verdict if rule else r.verdict in ("allow", "block")
    assert U.judge_urls(pages.limit(0)).count() == 0


def test_trees_tell_unseen_urls_apart(spark):
    # Made-up spam: many parameters and digits on a few suffixes.
    rng = random.Random(8)

    def made_up(blocked):
        name = "".join(rng.choices("abcdefgh", k=8))
        if blocked:
            return f"http://{name}.{rng.choice(['win.top', 'x.biz'])}/{rng.randrange(10**9)}?a={rng.random()}&b=1&c=2"
        return f"https://www.{name}.{rng.choice(['net', 'info', 'biz'])}/news/{name}"

    rows = [(made_up(b), b) for _ in range(300) for b in (True, False)]
    model = U.train(spark.createDataFrame(rows[:400], "url string, blocked boolean"))
    unseen = U.with_url_parts(spark.createDataFrame(rows[400:], "url string, blocked boolean"))
    got = U.with_blocked_probability(unseen, model).collect()
    assert sum((r.blocked_probability > 0.5) == r.blocked for r in got) >= 0.95 * len(got)


def test_every_labelled_suffix_counts(spark):
    # Made-up hosts: only the suffix tells which are blocked.
    urls = spark.range(36_000).selectExpr("format_string('http://s%05d.com/%d', id div 3, id % 3) AS url",
                                          "xxhash64(id div 3) % 2 = 0 AS blocked")
    got = U.with_blocked_probability(U.with_url_parts(urls), U.train(urls))
    assert got.where("(blocked_probability > 0.5) != blocked").count() == 0
