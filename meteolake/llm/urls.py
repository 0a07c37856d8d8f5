"""URL filter: allow and block rules, and a learned verdict for addresses without a rule."""

from __future__ import annotations

import string

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
BUCKETS = 1 << 12


def host(url: Column) -> Column:
    """What stands between ``://`` and the path, A-Z lower-cased; empty for null or no ``://``."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty for null or no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str] = RULES) -> Column:
    """The longest rule that fits, or null.

    A rule is a host and the start of a path (``example.net/en/``); it holds for the host and
    its subdomains. Equally long rules that fit are the same host and path, hence one rule.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, start = rule.split("/", 1)
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _with_letters(df: DataFrame) -> DataFrame:
    """Host and path as arrays of characters, marked at both ends."""
    def letters(c):
        return F.split(F.concat(F.lit("^"), F.col(c), F.lit("$$")), "", -1)
    return df.withColumn("host_letters", letters("host")).withColumn("path_letters", letters("path"))


def train(labelled: DataFrame, *, sample_rows: int = 5000) -> PipelineModel | None:
    """Logistic regression on hashed runs of three characters of host and path.

    ``labelled`` has ``host``, ``path`` and ``blocked`` (0.0 or 1.0). At most about
    ``sample_rows`` of its distinct rows are used, chosen by a hash. With labels of one kind
    only there is nothing to learn, and the result is None.
    """
    rows = labelled.select("host", "path", "blocked").distinct()
    counts = rows.agg(F.count("*").alias("n"), F.count_distinct("blocked").alias("kinds")).first()
    if counts["kinds"] < 2:
        return None
    draw = F.pmod(F.xxhash64("host", "path"), F.lit(1 << 30)) / float(1 << 30)
    steps, inputs = [], []
    for part in ("host", "path"):
        steps += [NGram(n=3, inputCol=f"{part}_letters", outputCol=f"{part}_runs"),
                  HashingTF(numFeatures=BUCKETS, binary=True, inputCol=f"{part}_runs", outputCol=f"{part}_terms")]
        inputs.append(f"{part}_terms")
    steps += [VectorAssembler(inputCols=inputs, outputCol="terms"),
              LogisticRegression(featuresCol="terms", labelCol="blocked", regParam=0.01, maxIter=20,
                                 probabilityCol="chance", rawPredictionCol="margin", predictionCol="is_blocked")]
    return Pipeline(stages=steps).fit(_with_letters(rows.where(draw < sample_rows / counts["n"])))


def judge(pages: DataFrame, *, rules: dict[str, str] = RULES, labelled: DataFrame | None = None,
          id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Allow or block every url: ``page_id, host, path, rule, verdict``.

    A rule decides where one fits, else the model. The model learns from ``labelled`` (``url``,
    ``blocked``); without it, from the addresses in ``pages`` that rules decide. Where there is
    nothing to learn from, addresses without a rule are allowed. Null or malformed urls have an
    empty host and path and are judged like any other.
    """
    seen = pages.select(F.col(id_column).alias("page_id"), host(F.col(url_column)).alias("host"),
                        path(F.col(url_column)).alias("path"))
    seen = seen.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    given = F.when(F.col("rule").isin([r for r, v in rules.items() if v == "block"]), "block").when(
        F.col("rule").isNotNull(), "allow")
    if labelled is None:
        known = seen.where("rule is not null").withColumn("blocked", (given == "block").cast("double"))
    else:
        known = labelled.select(host(F.col("url")).alias("host"), path(F.col("url")).alias("path"),
                                F.col("blocked").cast("double").alias("blocked"))
    model = train(known)
    if model is None:
        return seen.withColumn("verdict", F.coalesce(given, F.lit("allow")))
    judged = model.transform(_with_letters(seen))
    learned = F.when(F.col("is_blocked") == 1, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce(given, learned).alias("verdict"))
