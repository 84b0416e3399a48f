"""URL filters: host and path rules, and boosted trees on lexical features for the rest.

Everything is built-in SQL expressions and MLlib.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.llm.tables import let, staged

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_FEATURES = [
    "length", "host_length", "depth", "digit_ratio", "entropy", "parameters", "hyphens", "labels",
    "suffix_rate", "domain_rate",
]


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host with all its subdomains, below a path."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


DEFAULT_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def host_of(url: Column) -> Column:
    """The part between the first ``://`` and the path, A-Z lower-cased; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """The part from the host to the query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """(rule, verdict) of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def _suffix(host: Column, labels: int) -> Column:
    return F.substring_index(host, ".", -labels)


def _with_features(urls: DataFrame) -> DataFrame:
    """Add the lexical features of ``url``; null counts as empty."""
    url = F.coalesce(F.col("url"), F.lit(""))
    host, path = host_of(url), path_of(url)
    size = F.greatest(F.length(url), F.lit(1))
    count = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / size
    entropy = F.aggregate(
        F.array_distinct(F.split(url, "")), F.lit(0.0),
        lambda acc, c: acc - F.when(count(c) > 0, count(c) * F.log2(count(c))).otherwise(F.lit(0.0)),
    )
    return urls.withColumns({
        "length": F.length(url), "host_length": F.length(host), "depth": F.regexp_count(path, F.lit("/[^/]")),
        "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / size, "entropy": entropy,
        "parameters": F.regexp_count(url, F.lit(r"[?&][^?&=#]+=")), "hyphens": F.regexp_count(host, F.lit("-")),
        "labels": F.regexp_count(host, F.lit("[^.]+")),
        "_suffix": _suffix(host, 1), "_domain": _suffix(host, 2),
    })


class UrlModel:
    """Boosted trees with the block rates of host suffixes.

    The rates count all labelled rows.  The trees are fitted on at most ``rows`` distinct URLs of one
    half, with the rates of the other half: a URL's own label is never among what they learn from.
    """

    def __init__(self, labelled: DataFrame, rows: int = 20_000, trees: int = 20, depth: int = 4):
        """``labelled`` holds (url, blocked); the sample is taken in hash order."""
        known = labelled.where("url is not null and blocked is not null").select(
            "url", F.col("blocked").cast("double").alias("blocked")
        )
        half = F.pmod(F.xxhash64(F.lit("half"), "url"), F.lit(2))
        other = lambda c: F.when(half == 0, c)
        domains = known.groupBy(_suffix(host_of(F.col("url")), 2).alias("_domain")).agg(
            F.sum("blocked").alias("_blocked"), F.count(F.lit(1)).alias("_rows"),
            F.coalesce(F.sum(other(F.col("blocked"))), F.lit(0.0)).alias("_half_blocked"), F.count(other(F.lit(1))).alias("_half_rows"),
        )
        self.domains = staged(domains, "url-domains")
        self.overall = known.agg(F.avg("blocked")).first()[0]
        urls = known.where(half == 1).groupBy("url").agg((F.avg("blocked") >= 0.5).cast("double").alias("blocked"))
        self.sample = staged(_with_features(urls.orderBy(F.xxhash64("url"), "url").limit(rows)), "url-sample")
        self.model = None
        if self.sample.select("blocked").distinct().count() == 2:
            training = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(self._rated(self.sample, "_half"))
            trainer = GBTClassifier(labelCol="blocked", maxIter=trees, maxDepth=depth, seed=1)
            self.model = trainer.fit(staged(training.select("features", "blocked").repartition(4), "url-training"))

    def _rated(self, df: DataFrame, counts_of: str = "") -> DataFrame:
        """Add smoothed block rates of the host's last one and two labels, from all labelled rows or one half."""
        rate = (F.sum(f"{counts_of}_blocked") + F.lit(10.0 * self.overall)) / (F.sum(f"{counts_of}_rows") + 10)
        counts = self.domains.withColumn("_suffix", _suffix(F.col("_domain"), 1))
        for key, name in (("_suffix", "suffix_rate"), ("_domain", "domain_rate")):
            df = df.join(counts.groupBy(key).agg(rate.alias(name)), key, "left").fillna({name: self.overall})
        return df

    def judge(self, urls: DataFrame) -> DataFrame:
        """Add ``blocked``: the model's verdict on ``url``.

        If all sampled labels are of one kind, the more frequent label goes to all; without labels nothing is blocked.
        """
        if self.model is None:
            return urls.withColumn("blocked", F.lit((self.overall or 0) > 0.5))
        packed = urls.select(F.struct(*urls.columns).alias("_row"), "url")
        rated = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(self._rated(_with_features(packed)))
        judged = self.model.transform(rated.select("_row", "features"))
        return judged.select("_row.*", (F.col("prediction") > 0).alias("blocked"))


def filter_urls(urls: DataFrame, rules: Sequence[UrlRule] = DEFAULT_RULES, rows: int = 20_000) -> DataFrame:
    """Add host, path, rule and verdict to rows with a ``url``.

    The longest fitting rule decides.  URLs that no rule fits are judged by a
    model trained on those that rules have labelled, ``rows`` of them at most.
    Input columns with the added names are replaced.
    """
    kept = [c for c in urls.columns if c not in ("host", "path", "rule", "verdict", "blocked")]
    parts = let(
        F.struct(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")),
        lambda p: F.struct(p["host"].alias("host"), p["path"].alias("path"),
                           matching_rule(p["host"], p["path"], rules).alias("found")),
    )
    matched = urls.select(*kept).withColumn("_parts", parts).select(*kept, "_parts.*")
    labelled = matched.where("found is not null").select("url", (F.col("found.verdict") == "block").alias("blocked"))
    judged = UrlModel(labelled, rows).judge(matched)
    verdict = F.coalesce("found.verdict", F.when(F.col("blocked"), "block").otherwise("allow"))
    return judged.select(*kept, "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Host, path, rule and verdict of every page of the source folder."""
    pages = spark.read.parquet(f"{source}/pages.parquet").select("page_id", "url")
    return filter_urls(pages).select("page_id", "host", "path", "rule", "verdict")
