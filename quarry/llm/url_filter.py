"""Filtering of URLs by rules and, where no rule fits, by gradient-boosted trees.

A rule names a host and the start of a path.  It fits the host and all its subdomains;
of several fitting rules the longest decides.

The trees see lexical features of a URL (lengths, depths, digit ratio, character entropy,
parameters, hyphens) and how often its host's suffix is blocked among the labelled URLs.
Suffixes are counted over all labelled URLs; only the trees are fitted on a sample, of about
``max_rows`` URLs at most.  The table of suffixes is broadcast if it is short, else joined by a shuffle.

A NULL URL, or one without ``://``, has an empty host and path and is judged as it is.
Without labelled URLs of both kinds, every URL gets the only verdict known, else ``allow``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import stored
from quarry.llm.text import bind
from quarry.operators.joins import bounded_broadcast

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``pattern`` is a host followed by the start of a path, such as ``example.org/en/``."""

    pattern: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        name, slash, rest = self.pattern.partition("/")
        return (((host == name) | host.endswith("." + name)) & path.startswith(slash + rest))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host, and path up to the query or fragment; both empty without ``://``."""
    parts = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", 2)
    return F.translate(parts, UPPER, LOWER), path


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """Pattern and verdict of the longest fitting rule; NULL if none fits."""
    pattern = verdict = F.when(F.lit(False), "")
    for rule in sorted(rules, key=lambda r: -len(r.pattern)):
        pattern = pattern.when(rule.fits(host, path), rule.pattern)
        verdict = verdict.when(rule.fits(host, path), rule.verdict)
    return pattern, verdict


def _count(text: Column, character: str) -> Column:
    return F.char_length(text) - F.char_length(F.replace(text, F.lit(character), F.lit("")))


def _entropy(text: Column) -> Column:
    """Bits per character of the text's own character distribution."""
    n = F.char_length(text)
    share = F.transform(F.array_distinct(F.split(text, "")),
                        lambda c: (n - F.char_length(F.replace(text, c, F.lit("")))) / n)
    return F.when(n == 0, 0.0).otherwise(F.aggregate(
        share, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0)))


def lexical_features(url: Column) -> dict[str, Column]:
    """Numbers that describe a URL's form."""
    text = F.coalesce(url, F.lit(""))
    host, path = host_and_path(url)
    return {
        "url_length": F.char_length(text), "host_length": F.char_length(host),
        "host_depth": _count(host, "."), "path_depth": _count(path, "/"),
        "digit_ratio": F.regexp_count(text, F.lit("[0-9]")) / F.greatest(F.char_length(text), F.lit(1)),
        "entropy": bind(text, _entropy), "host_entropy": bind(host, _entropy),
        "parameters": _count(text, "="), "host_hyphens": _count(host, "-"),
    }


def suffix(url: Column) -> Column:
    """The last two labels of the host."""
    return F.substring_index(host_and_path(url)[0], ".", -2)


@dataclass(frozen=True)
class UrlModel:
    """Trees and the suffix statistics of all labelled URLs; without trees, one verdict."""

    trees: GBTClassificationModel | None
    suffixes: DataFrame | None
    blocked_share: float

    def vectors(self, urls: DataFrame, url: str) -> DataFrame:
        """``urls`` (columns of your own choice) with the column ``features`` added."""
        table = lexical_features(F.col(url))
        wide = (urls.withColumns({**table, "suffix": suffix(F.col(url))})
                .join(bounded_broadcast(self.suffixes), "suffix", "left")
                .fillna({"suffix_share": self.blocked_share}))
        made = VectorAssembler(inputCols=[*table, "suffix_share"], outputCol="features").transform(wide)
        return made.select(*urls.columns, "features")


def train(labelled: DataFrame, url: str = "url", blocked: str = "blocked", max_rows: int = 20_000,
          trees: int = 15, depth: int = 4) -> UrlModel:
    """A model learned from URLs labelled 1 (blocked) or 0; NULL labels are left out."""
    rows = labelled.select(F.col(url).alias("url"), F.col(blocked).cast("double").alias("label")).dropna()
    counts = stored(rows.groupBy(suffix(F.col("url")).alias("suffix")).agg(
        F.sum("label").alias("blocked"), F.count("*").alias("n")), "url-suffixes")
    blocked_rows, total = counts.agg(F.sum("blocked"), F.sum("n")).first()
    mean = blocked_rows / total if total else 0.0
    if mean in (0.0, 1.0):
        return UrlModel(None, None, mean)
    # Twenty rows at the overall share keep rare suffixes near it.
    suffixes = counts.select("suffix", ((F.col("blocked") + 20 * mean) / (F.col("n") + 20)).alias("suffix_share"))
    model = UrlModel(None, suffixes, mean)
    sample = stored(rows.where(F.rand(seed=1) < max_rows / total), "labelled-urls")
    fitted = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=1).fit(model.vectors(sample, "url"))
    return UrlModel(fitted, model.suffixes, mean)


def judge(urls: DataFrame, model: UrlModel, rules: Sequence[Rule], url: str = "url") -> DataFrame:
    """``row`` (a struct of the columns as given), ``host, path, rule, verdict`` per URL."""
    rows = urls.select(F.struct(*urls.columns).alias("row"), F.col(url).alias("url"))
    host, path = host_and_path(F.col("url"))
    if model.trees is None:
        judged = rows.withColumn("prediction", F.lit(model.blocked_share))
    else:
        judged = model.trees.transform(model.vectors(rows, "url"))
    judged = judged.select("row", host.alias("host"), path.alias("path"), "prediction")
    pattern, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    return judged.select("row", "host", "path", pattern.alias("rule"), F.coalesce(
        verdict, F.when(F.col("prediction") == 1, "block").otherwise("allow")).alias("verdict"))
