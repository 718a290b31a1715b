"""Judge URLs by rules and, where none fits, by gradient-boosted trees.

A rule names a host and the start of a path.  URLs that a rule decides are the labelled
examples: trees learn from their lexical features what blocked URLs look like and judge
all others.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping

import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from sparktally.llm.tables import written

FEATURES = ["length", "host_length", "host_labels", "depth", "digit_ratio", "entropy",
            "parameters", "dashes", "suffix_rate", "domain_rate"]
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path.

    The host follows the first ``://``; both end at ``?`` or ``#``.  They are empty if the url is null
    or has no ``://``.
    """
    def part(group: int) -> Column:
        found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group)
        return F.coalesce(found, F.lit(""))

    return F.translate(part(1), _UPPER, _LOWER), part(2)


def fitting_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule that fits, or null.

    A rule such as ``example.net/en/`` fits its host and all subdomains where the path starts
    with the rule's.
    """
    def fits(rule: str) -> Column:
        own, slash, start = rule.partition("/")
        return ((host == own) | host.endswith(f".{own}")) & path.startswith(slash + start)

    ordered = sorted(rules, key=lambda rule: (-len(rule), rule))
    return F.coalesce(*[F.when(fits(rule), F.lit(rule)) for rule in ordered],
                      F.lit(None).cast("string"))


@F.pandas_udf(DoubleType())
def _entropy(text: pd.Series) -> pd.Series:
    """Bits per character."""
    def one(value: str) -> float:
        return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())

    return text.fillna("").map(one).astype(float)


def _suffix(host: Column, labels: int) -> Column:
    return F.substring_index(host, ".", -labels)


def lexical_features(urls: DataFrame) -> DataFrame:
    """Add what can be read off ``url``, ``host`` and ``path`` to each row."""
    url = F.coalesce("url", F.lit(""))
    length = F.char_length(url)
    count = lambda pattern: F.regexp_count(url, F.lit(pattern)).cast("double")
    return urls.select(
        "*", length.cast("double").alias("length"),
        F.char_length("host").cast("double").alias("host_length"),
        F.regexp_count("host", F.lit(r"[^.]+")).cast("double").alias("host_labels"),
        F.regexp_count("path", F.lit("[^/]+")).cast("double").alias("depth"),
        (count("[0-9]") / F.greatest(length, F.lit(1))).alias("digit_ratio"),
        _entropy(url).alias("entropy"), count("[?&][^=&#]+=").alias("parameters"),
        count("-").alias("dashes"), _suffix(F.col("host"), 1).alias("suffix"),
        _suffix(F.col("host"), 2).alias("domain"))


class UrlModel:
    """Trees, and the share of blocked URLs for each host ending of the examples."""

    def __init__(self, trees: GBTClassificationModel | None, rates: dict[str, DataFrame], base: float):
        self._trees, self._rates, self._base = trees, rates, base

    def with_rates(self, rows: DataFrame) -> DataFrame:
        for name, rates in self._rates.items():
            rows = rows.join(rates, name, "left").fillna({f"{name}_rate": self._base})
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)

    def block_probability(self, rows: DataFrame) -> DataFrame:
        """Add ``blocked``, the probability from 0 to 1, to rows with lexical features."""
        if self._trees is None:
            return rows.withColumn("blocked", F.lit(self._base))
        return self._trees.transform(self.with_rates(rows)).withColumn(
            "blocked", vector_to_array("probability")[1])


def train_url_model(labelled: DataFrame, sample: int = 20_000, trees: int = 15,
                    depth: int = 4) -> UrlModel:
    """Learn the rates of host endings from all rows of ``labelled``, and the trees from about ``sample``
    of them, chosen by a hash of the url.

    The rows have lexical features and ``blocked`` (0 or 1).  If all examples have one verdict, so has
    every URL; without examples nothing is blocked.
    """
    blocked, rows = labelled.agg(F.sum("blocked"), F.count("*")).first()
    share = int(1_000_000 * min(1.0, sample / max(1, rows)))
    chosen = written(labelled.where(F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < share), "labelled-urls")
    base = (blocked or 0) / max(1, rows)
    # Smoothed towards the overall rate, so that a rare ending says little.
    rates = {name: written(labelled.groupBy(name).agg(
        ((F.sum("blocked") + 10 * base) / (F.count("*") + 10)).alias(f"{name}_rate")), f"{name}-rates")
        for name in ("suffix", "domain")}
    model = UrlModel(None, rates, base)
    if not 0 < base < 1:
        return model
    examples = written(model.with_rates(chosen).select("features", F.col("blocked").cast("double")
                                                       .alias("label")), "url-examples")
    fitted = GBTClassifier(maxIter=trees, maxDepth=depth, seed=0).fit(examples)
    return UrlModel(fitted, rates, base)


def judge_urls(pages: DataFrame, rules: Mapping[str, str], id_col: str = "page_id",
               url_col: str = "url", **training) -> DataFrame:
    """Judge every row of ``pages``.

    ``rules`` maps each rule to ``allow`` or ``block``.  Returns ``(page_id, host, path, rule,
    verdict, blocked)``: the rule that decided, or null, and the probability of the trees where
    they were asked.  A null url is judged like an empty one.
    """
    host, path = url_parts(F.col("url"))
    rows = (pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"))
            .withColumns({"host": host, "path": path})
            .withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules)))
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    rows = written(lexical_features(rows.withColumn("verdict", verdicts[F.col("rule")])), "urls")
    model = train_url_model(rows.where("rule is not null").withColumn(
        "blocked", (F.col("verdict") == "block").cast("int")), **training)
    columns = ["page_id", "host", "path", "rule"]
    judged = model.block_probability(rows.where("rule is null")).select(
        *columns, F.when(F.col("blocked") >= 0.5, "block").otherwise("allow").alias("verdict"), "blocked")
    return rows.where("rule is not null").select(
        *columns, "verdict", F.lit(None).cast("double").alias("blocked")).unionAll(judged)
