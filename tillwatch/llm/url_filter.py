"""Allow or block URLs by host and path rules, and by gradient-boosted trees where no rule fits.

The trees see only how a URL is written: its length, depth, share of digits, entropy and
number of parameters, and how often labelled URLs with the same host suffix were blocked.

The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case;
the path goes on to ``?``, ``#`` or the end. Both are empty for a null URL or one without
``://``. Only DataFrame functions and Spark ML are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.session import saved


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        host = (F.col("host") == self.host) | F.col("host").endswith("." + self.host)
        return host & F.col("path").startswith(self.path)


RULES = (UrlRule("allow", "org"), UrlRule("block", "example.org", "/es/"), UrlRule("block", "example.org", "/en/1"),
         UrlRule("allow", "com", "/fr/"), UrlRule("block", "com", "/de/"))
FEATURES = ["length", "depth", "digit_ratio", "entropy", "parameters", "suffix_blocked"]


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def with_url_parts(urls: DataFrame, url_col: str = "url") -> DataFrame:
    """``urls`` with ``host`` and ``path``."""
    # (?s) lets a path hold line breaks.
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(F.col(url_col), F.lit(""))
    return urls.withColumns({"host": _lower(F.regexp_extract(url, parts, 1)), "path": F.regexp_extract(url, parts, 2)})


def with_rule(urls: DataFrame, rules=RULES) -> DataFrame:
    """Add ``rule`` and ``rule_verdict`` of the longest rule that fits ``host`` and ``path``, else null."""
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        text = F.when(rule.fits(), rule.text).otherwise(text)
        verdict = F.when(rule.fits(), rule.verdict).otherwise(verdict)
    return urls.withColumns({"rule": text, "rule_verdict": verdict})


def with_features(urls: DataFrame, url_col: str = "url") -> DataFrame:
    """Add the lexical features and the host's ``suffix``: its last two labels."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))

    def bits(c: Column) -> Column:
        share = (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / size
        return F.when(share > 0, -share * F.log2(share)).otherwise(0.0)

    characters = F.array_distinct(F.split(url, ""))
    return urls.withColumns({
        "length": F.length(url).cast("double"),
        "depth": F.size(F.filter(F.split("path", "/"), lambda part: part != "")).cast("double"),
        "digit_ratio": F.length(F.regexp_replace(url, "[^0-9]", "")) / size,
        "entropy": F.aggregate(characters, F.lit(0.0), lambda total, c: total + bits(c)),
        "parameters": F.size(F.filter(F.split(F.regexp_extract(url, r"(?s)\?([^#]*)", 1), "&"), lambda p: p != ""))
                       .cast("double"),
        "suffix": F.regexp_extract("host", r"([^.]*\.)?[^.]*$", 0)})


@dataclass(frozen=True)
class UrlModel:
    """Trained trees, the blocked share by suffix, and the overall one. ``trees`` is None if the
    labelled URLs all had one verdict, which then holds for every URL."""

    trees: object
    suffixes: DataFrame
    blocked_share: float


def _vectors(urls: DataFrame, suffixes: DataFrame, blocked_share: float) -> DataFrame:
    # No broadcast is forced: there can be as many suffixes as URLs, and a plain join can split a frequent one.
    known = urls.join(suffixes, "suffix", "left")
    known = known.withColumn("suffix_blocked", F.coalesce("suffix_blocked", F.lit(blocked_share)))
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(known)


def train(labelled: DataFrame, url_col: str = "url", blocked_col: str = "blocked", max_rows: int = 20_000,
          trees: int = 10, depth: int = 4, seed: int = 7) -> UrlModel:
    """Fit the trees on labelled URLs, a sample of about ``max_rows`` of them by the URL's hash.

    Suffix statistics count all labelled URLs, drawn towards the overall share by ten URLs.
    """
    urls = labelled.select(F.col(url_col).alias("url"), F.col(blocked_col).cast("double").alias("label"))
    urls = with_features(with_url_parts(urls.where("url is not null and label is not null")))
    total, share = urls.agg(F.count(F.lit(1)), F.avg("label")).first()
    share = share or 0.0
    suffixes = (urls.groupBy("suffix").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("blocked"))
                    .select("suffix", ((F.col("blocked") + 10 * share) / (F.col("n") + 10)).alias("suffix_blocked")))
    suffixes = saved(suffixes, "url-suffixes")
    if share in (0.0, 1.0):
        return UrlModel(None, suffixes, share)
    drawn = F.pmod(F.xxhash64("url"), F.lit(1 << 20)) < min(1.0, max_rows / total) * (1 << 20)
    sample = _vectors(urls.where(drawn), suffixes, share).select("features", "label").persist()
    fitted = GBTClassifier(maxIter=trees, maxDepth=depth, seed=seed).fit(sample)
    sample.unpersist()
    return UrlModel(fitted, suffixes, share)


def with_blocked_probability(urls: DataFrame, model: UrlModel) -> DataFrame:
    """``urls`` (with ``url``, ``host`` and ``path``) with ``blocked_probability``."""
    if model.trees is None:
        return urls.withColumn("blocked_probability", F.lit(model.blocked_share))
    scored = model.trees.transform(_vectors(with_features(urls), model.suffixes, model.blocked_share))
    return scored.select(*urls.columns, vector_to_array("probability")[1].alias("blocked_probability"))


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", rules=RULES,
               labelled: DataFrame | None = None) -> DataFrame:
    """``id_col, host, path, rule, verdict, blocked_probability`` for every row of ``pages``.

    The trees learn from ``labelled`` (``url, blocked``); without it, from the URLs of ``pages``
    that a rule decides.
    """
    urls = with_rule(with_url_parts(pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))), rules)
    if labelled is None:
        labelled = urls.where("rule is not null").select("url", (F.col("rule_verdict") == "block").alias("blocked"))
    scored = with_blocked_probability(urls, train(labelled))
    judged = F.when(F.col("blocked_probability") > 0.5, "block").otherwise("allow")
    return scored.select(F.col("id").alias(id_col), "host", "path", "rule",
                         F.coalesce("rule_verdict", judged).alias("verdict"), "blocked_probability")
