"""URL filtering by host and path rules, and by a character n-gram model where no rule fits."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 4
FEATURES = 1 << 14
TRAINING_ROWS = 20_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Allows or blocks a host and its subdomains below a path."""

    verdict: str
    host: str
    path: str


def parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, pattern, 1), UPPER, LOWER), F.regexp_extract(text, pattern, 2)


def grams(text: Column, size: int = GRAM) -> Column:
    """All substrings of ``size`` characters; a shorter text is its own only one."""
    return F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - (size - 1), F.lit(1))),
                       lambda i: F.substring(text, i, F.lit(size)))


def train(labelled: DataFrame):
    """Fit logistic regression on hashed n-grams of ``labelled`` (host, path, blocked 0/1).

    Returns a function from a table with host and path to the same with ``p_blocked``. With one class alone the
    probability is 0 or 1; without rows it is 0.
    """
    hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="_grams", outputCol="_features")

    def features(df: DataFrame) -> DataFrame:
        return hashing.transform(df.withColumn("_grams", grams(F.concat("host", "path"))))

    classes = {r["blocked"] for r in labelled.select("blocked").distinct().collect()}
    if len(classes) < 2:
        return lambda df: df.withColumn("p_blocked", F.lit(float(1 in classes)))
    model = LogisticRegression(featuresCol="_features", labelCol="blocked", probabilityCol="_p", rawPredictionCol="_raw",
                               predictionCol="_class", regParam=0.001, maxIter=50).fit(features(labelled))

    from pyspark.ml.functions import vector_to_array

    return lambda df: model.transform(features(df)).withColumn(
        "p_blocked", vector_to_array("_p")[1]).drop("_grams", "_features", "_p", "_raw", "_class")


def judge(pages: DataFrame, rules: list[Rule], training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Judge every row of ``pages`` (page_id, url): page_id, host, path, rule and verdict.

    The longest fitting rule decides. Other URLs are judged by a model whose labelled table is a sample of at most
    ``training_rows`` URLs that rules decided.
    """
    host, path = parts(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == r.host) | F.endswith("host", F.lit("." + r.host))) & F.startswith("path", F.lit(r.path))
        rule, verdict = F.when(fits, r.host + r.path).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    pages = pages.withColumn("rule", rule).withColumn("decided", verdict)
    labelled = (pages.where("decided is not null").select("host", "path", (F.col("decided") == "block").cast("int").alias("blocked"))
                .orderBy(F.xxhash64("host", "path")).limit(training_rows))
    scored = train(labelled)(pages)
    return scored.select("page_id", "host", "path", "rule", F.coalesce(
        "decided", F.when(F.col("p_blocked") > 0.5, "block").otherwise("allow")).alias("verdict"))
