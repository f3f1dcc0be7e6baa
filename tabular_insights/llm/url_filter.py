"""URL filter: allow and block rules, and a model for the URLs that no rule covers.

A rule names a host and the start of a path. It covers the host with all its subdomains,
and the longest rule that fits a URL decides. Other URLs are judged by a logistic
regression on hashed character n-grams of host and path, trained from a small table of
labelled URLs.

Everything here runs on Spark's own functions and MLlib; no Python runs per row.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabular_insights.llm.tables import lower_ascii, saved, small_side

BLOCK, ALLOW = "block", "allow"
GRAM = 4
HASHED_GRAMS = 1 << 14
# Labelled URLs that the model is trained on, at most.
LABELLED_URLS = 5_000
# Probability from which a URL is blocked. Labelled tables hold about as many unwanted as
# ordinary URLs, while most URLs of a crawl are ordinary, so one half would be too low.
BLOCK_FROM = 0.8

URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, lower-cased."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, URL_PARTS, 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``urls`` (with host and path) and the ``rule`` that decides each, with its verdict.

    ``rules`` has rule (``host/path``) and rule_verdict. Rules are looked up once per
    distinct host, by the host's endings of as many labels as the rules have.
    """
    host = F.substring_index("rule", "/", 1)
    table = small_side(
        rules.select("rule", "rule_verdict", host.alias("rule_host"), F.substring("rule", F.char_length(host) + 1, F.char_length("rule")).alias("rule_path"))
    )
    longest = rules.agg(F.max(F.size(F.split(host, r"\.")))).first()[0] or 0
    labels = F.split("host", r"\.")
    endings = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(longest))), lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n))
    entry = F.struct((-F.char_length("rule")).alias("order"), "rule", "rule_path", "rule_verdict")
    found = (
        urls.select("host").distinct()
        .select("host", F.explode(endings).alias("ending"))
        .join(table, F.col("ending") == F.col("rule_host"))
        .groupBy("host").agg(F.array_sort(F.collect_set(entry)).alias("host_rules"))
    )
    joined = urls.join(small_side(saved(found, "host-rules")), "host", "left")
    first = F.get(F.filter("host_rules", lambda r: F.startswith(F.col("path"), r["rule_path"])), F.lit(0))
    return joined.withColumns({"rule": first["rule"], "rule_verdict": first["rule_verdict"]}).drop("host_rules")


def _grams() -> list:
    """Stages that turn a URL's characters into hashed n-gram features."""
    return [NGram(n=GRAM, inputCol="characters", outputCol="grams"), HashingTF(numFeatures=HASHED_GRAMS, binary=True, inputCol="grams", outputCol="features")]


def characters(host: Column, path: Column) -> Column:
    """The characters of host and path, with marks at the host's start and end."""
    return F.split(F.concat(F.lit("^"), host, F.lit("$"), path), "")


def train_url_model(labelled: DataFrame, rows: int = LABELLED_URLS) -> PipelineModel | str:
    """Fit the model on host, path and blocked (0 or 1) of labelled URLs.

    At most ``rows`` distinct URLs, the first in hash order, are used. When they hold
    only one class, that verdict is returned in place of a model, and ``allow`` when
    there are none.
    """
    distinct = labelled.select("host", "path", F.col("blocked").cast("double").alias("label")).distinct()
    sample = saved(distinct.orderBy(F.xxhash64("host", "path"), "host", "path", "label").limit(rows), "labelled-urls")
    classes = [row["label"] for row in sample.select("label").distinct().collect()]
    if len(classes) < 2:
        return BLOCK if classes == [1.0] else ALLOW
    regression = LogisticRegression(regParam=0.001, maxIter=100, threshold=BLOCK_FROM)
    return Pipeline(stages=[*_grams(), regression]).fit(sample.select(characters(F.col("host"), F.col("path")).alias("characters"), "label"))


def judge_urls(urls: DataFrame, rules: DataFrame, labelled: DataFrame, id: str = "page_id", url: str = "url") -> DataFrame:
    """Verdict for every URL: id, host, path, rule (null where none fits) and verdict.

    ``rules`` has rule and rule_verdict, ``labelled`` has url and blocked.

    A null URL, or one without ``://``, has an empty host and path, fits no rule and is
    judged by the model like any other. Every row gets its own verdict; repeated rows get
    the same one.
    """
    parts = urls.select(F.col(id), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    ruled = match_rules(parts, rules)
    known = labelled.select(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "blocked")
    model = train_url_model(known)
    if isinstance(model, str):
        return ruled.select(id, "host", "path", "rule", F.coalesce("rule_verdict", F.lit(model)).alias("verdict"))
    judged = model.transform(ruled.withColumn("characters", characters(F.col("host"), F.col("path"))))
    guess = F.when(F.col("prediction") == 1, BLOCK).otherwise(ALLOW)
    return judged.select(id, "host", "path", "rule", F.coalesce("rule_verdict", guess).alias("verdict"))
