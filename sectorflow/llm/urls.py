"""Which web pages to take, judged by their URLs alone.

A list of rules decides the URLs that it covers. All others are judged by gradient-boosted trees over
lexical features, which labelled URLs have taught. Everything runs as DataFrame expressions and Spark's
own trees, without Python workers.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorflow.llm.tables import stored

ALLOW, BLOCK = "allow", "block"
#: Labelled URLs that the trees are grown on, at most; they are chosen by a hash of the URL.
SAMPLE_ROWS = 20_000
#: Labels at the overall rate that a host's suffix or a folder starts with, so that few labels say little.
PRIOR_LABELS = 20
TREES, TREE_DEPTH = 20, 4
#: Characters that the entropy counts one by one; all others count as one more.
_ALPHABET = string.ascii_lowercase + string.digits + "-._/%=&"


def url_host(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?` or `#`, in lower case; empty without one."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to `?` or `#`; empty without a host."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


@dataclass(frozen=True)
class Rule:
    """`place` is a host, which stands for its subdomains too, and the beginning of a path."""

    place: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        own, slash, beginning = self.place.partition("/")
        return ((host == own) | host.endswith(f".{own}")) & path.startswith(slash + beginning)


def matching_rule(rules: Sequence[Rule], host: Column, path: Column) -> tuple[Column, Column]:
    """Place and verdict of the longest rule that fits; null if none does.

    The rules become one expression, so this suits lists of a few hundred.
    """
    place = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.place)):
        fits = rule.fits(host, path)
        place = F.when(fits, F.lit(rule.place)).otherwise(place)
        verdict = F.when(fits, F.lit(rule.verdict)).otherwise(verdict)
    return place, verdict


def _entropy(text: Column) -> Column:
    """Bits per character."""
    size = F.length(text)
    known = F.transform(F.array(*[F.lit(c) for c in _ALPHABET]), lambda c: size - F.length(F.replace(text, c, F.lit(""))))
    counts = F.array_append(known, size - F.aggregate(known, F.lit(0), lambda a, n: a + n))
    return F.aggregate(counts, F.lit(0.0), lambda bits, n: bits - F.when(
        n > 0, n / size * F.log2(n / size)).otherwise(F.lit(0.0)))


def _features(url: Column) -> dict[str, Column]:
    text = F.lower(F.coalesce(url, F.lit("")))
    digits = F.length(F.regexp_replace(text, "[^0-9]+", ""))
    return {
        "length": F.length(text), "depth": F.length(F.regexp_replace(url_path(url), "[^/]+", "")),
        "digit_ratio": digits / F.greatest(F.length(text), F.lit(1)), "entropy": _entropy(text),
        "parameters": F.length(F.regexp_replace(F.regexp_extract(text, r"(?s)\?([^#]*)", 1), "[^=]+", "")),
        "host_labels": F.size(F.split(url_host(url), r"\.")),
    }


def _tokens(url: Column) -> dict[str, Column]:
    """Parts of a URL whose share of blocked labels is a feature: the host's suffix, the first folder."""
    return {"suffix": F.substring_index(url_host(url), ".", -1),
            "folder": F.regexp_extract(url_path(url), r"^/([^/]*)/", 1)}


@dataclass(frozen=True)
class UrlFilter:
    """Trees over lexical features, and the share of blocked labels of every known suffix and folder.

    Without labels of both kinds there are no trees, and `overall` (0 or 1) decides every URL.
    """

    trees: GBTClassificationModel | None
    shares: dict[str, DataFrame]
    overall: float

    def with_features(self, rows: DataFrame, url: str) -> DataFrame:
        """Add the column `features`; the tables of shares have `SAMPLE_ROWS` rows at most."""
        numbers = _features(F.col(url))
        rows = rows.withColumns({f"_{k}": v.cast("double") for k, v in numbers.items()} | {
            f"_{k}": v for k, v in _tokens(F.col(url)).items()})
        for token, shares in self.shares.items():
            rows = rows.join(F.broadcast(shares), f"_{token}", "left").withColumn(
                f"_{token}_share", F.coalesce(f"_{token}_share", F.lit(self.overall)))
        names = [f"_{k}" for k in numbers] + [f"_{k}_share" for k in self.shares]
        return VectorAssembler(inputCols=names, outputCol="features").transform(rows)

    def judge(self, rows: DataFrame, url: str) -> DataFrame:
        """Add the column `blocked`: 1.0 for URLs that are likelier blocked than not."""
        if self.trees is None:
            return rows.withColumn("blocked", F.lit(self.overall))
        return self.trees.transform(self.with_features(rows, url)).withColumnRenamed("prediction", "blocked")


def learn_filter(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> UrlFilter:
    """Learn from `labelled` (url, blocked) which URLs to block; rows with a null are left out.

    At most `sample_rows` of them are used.
    """
    labelled = labelled.select("url", F.col("blocked").cast("double").alias("blocked")).dropna()
    total, blocked = labelled.agg(F.count("*"), F.sum("blocked")).first()
    if not blocked or blocked == total:
        return UrlFilter(None, {}, 1.0 if blocked else 0.0)
    # a few more than wanted by their hash, so that only about `sample_rows` rows are sorted
    spread = 1 << 30
    share = min(1.0, 1.2 * sample_rows / total + 100 / total)
    near = labelled.where(F.pmod(F.xxhash64("url"), F.lit(spread)) <= int(share * spread))
    sample = stored(near.orderBy(F.xxhash64("url"), "url", "blocked").limit(sample_rows), "labelled-urls")
    overall, shares = sample.agg(F.avg("blocked")).first()[0] or 0.0, {}
    for token, value in _tokens(F.col("url")).items():
        share_of = (F.sum("blocked") + PRIOR_LABELS * overall) / (F.count("*") + PRIOR_LABELS)
        shares[token] = stored(sample.groupBy(value.alias(f"_{token}")).agg(
            share_of.alias(f"_{token}_share")), "url-shares")
    untrained = UrlFilter(None, shares, overall)
    trees = GBTClassifier(featuresCol="features", labelCol="blocked", maxIter=TREES, maxDepth=TREE_DEPTH, seed=1)
    return UrlFilter(trees.fit(untrained.with_features(sample, "url").select("features", "blocked")), shares, overall)


def judge_urls(pages: DataFrame, rules: Sequence[Rule], learned: UrlFilter, key: str = "page_id") -> DataFrame:
    """`key`, host, path, rule and verdict (`allow` or `block`) of every page.

    The longest rule that fits a page's host and path decides; without one, `rule` is null and `learned`
    decides. A null URL, or one without `://`, has an empty host and path. Repeated rows are judged each.
    """
    rows = pages.select(F.col(key).alias("_key"), F.col("url").alias("_url"))
    host, path = url_host(F.col("_url")), url_path(F.col("_url"))
    place, verdict = matching_rule(rules, host, path)
    judged = learned.judge(rows, "_url")
    return judged.select(
        F.col("_key").alias(key), host.alias("host"), path.alias("path"), place.alias("rule"),
        F.coalesce(verdict, F.when(F.col("blocked") == 1, BLOCK).otherwise(ALLOW)).alias("verdict"))


def rule_labels(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """url and `blocked` of the pages that a rule decides."""
    url = F.col("url")
    return pages.select("url", (matching_rule(rules, url_host(url), url_path(url))[1] == BLOCK).alias("blocked")) \
        .where("blocked is not null")
