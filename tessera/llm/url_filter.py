"""URL verdicts from host and path rules, and from a classifier where no rule fits.

The classifier is a logistic regression on hashed character n-grams of host and path.
It is trained from a small table of labelled URLs. Everything runs as column
expressions and built-in estimators.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.scratch import Scratch

#: Lengths of the character n-grams, and the number of hashed features.
GRAMS, FEATURES = (3, 4), 1 << 14
#: Labelled URLs used for training at most; the ones with the smallest hashes are taken.
MOST_LABELLED = 10_000
BLOCK_AT = 0.5

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, where the path begins as given."""

    verdict: str
    host: str
    path: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    rest = F.when(F.locate("://", url) > 0, F.substring_index(url, "://", 1))
    rest = url.substr(F.length(rest) + 4, F.length(url))
    part = lambda pattern: F.coalesce(F.regexp_extract(rest, pattern, 1), F.lit(""))
    return F.translate(part("^([^/?#]*)"), _UPPER, _LOWER), part("^[^/?#]*([^?#]*)")


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The fitting rule with the longest text as a struct; null if none fits."""
    ordered = sorted(rules, key=lambda r: (-len(r.host + r.path), -len(r.host), r))
    result = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in reversed(ordered):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        result = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                       F.lit(rule.verdict).alias("verdict"))).otherwise(result)
    return result


def _grams(text: Column, n: int, mark: str) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1)))
    return F.transform(starts, lambda i: F.concat(F.lit(mark), text.substr(i, F.lit(n))))


def _features(urls: DataFrame) -> DataFrame:
    """Count the n-grams of host and path, kept apart by their first sign."""
    grams = []
    for name, mark in (("host", "^"), ("path", "|")):
        text = F.concat(F.lit(mark), F.col(name), F.lit("$"))
        for n in GRAMS:
            grams.append(_grams(text, n, mark))
    hashing = HashingTF(numFeatures=FEATURES, inputCol="grams", outputCol="features", binary=True)
    return hashing.transform(urls.withColumn("grams", F.concat(*grams)))


def url_verdicts(pages: DataFrame, rules: Sequence[Rule], labelled: DataFrame) -> DataFrame:
    """Judge every URL: by its longest fitting rule, else by the classifier.

    ``pages`` needs page_id and url; other columns are ignored. ``labelled`` has url and
    verdict (allow or block); up to ``MOST_LABELLED`` distinct URLs of it are used. With
    labels of one verdict only, that verdict is given; without labels, allow. Null URLs
    have an empty host and path. Returns page_id, host, path, rule (null if none fits),
    verdict and ``p_block``, the classifier's probability of block.
    """
    scratch = Scratch(pages.sparkSession)
    host, path = host_and_path(F.col("url"))
    known = labelled.where("verdict in ('allow', 'block')").groupBy("url").agg(F.max("verdict").alias("verdict")) \
        .orderBy(F.xxhash64("url"), "url").limit(MOST_LABELLED)
    known = scratch.save(_features(known.withColumns({"host": host, "path": path})).select(
        "features", (F.col("verdict") == "block").cast("double").alias("label")), "labelled")
    judged = pages.select("page_id", host.alias("host"), path.alias("path"))
    classes = [row.label for row in known.select("label").distinct().collect()]
    if len(classes) == 2:
        model = LogisticRegression(regParam=0.001, maxIter=50).fit(known)
        judged = model.transform(_features(judged)).withColumn("p_block", vector_to_array("probability")[1])
    else:
        judged = judged.withColumn("p_block", F.lit(sum(classes)))
    judged = judged.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    return judged.select("page_id", "host", "path", "found.rule", F.coalesce(
        "found.verdict", F.when(F.col("p_block") >= BLOCK_AT, "block").otherwise("allow")).alias("verdict"), "p_block")
