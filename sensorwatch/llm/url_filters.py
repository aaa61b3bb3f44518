"""Verdicts on URLs: by rules for hosts and paths, and by boosted trees where no rule fits.  SQL and MLlib only.

The URLs that a rule decides are the labelled examples.  Gradient-boosted
trees learn from lexical features of theirs: length, path depth, share of
digits, character entropy, number of parameters, host labels, and how often
labelled URLs with the same host suffix are blocked.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import saved

# Verdict for each host suffix with a path prefix; the longest that fits a URL decides.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
TRAINING_ROWS = 20_000
FEATURES = ["length", "host_length", "depth", "labels", "digits", "entropy", "parameters", "suffix_blocked", "suffix_seen"]
# The suffix statistics begin as if so many URLs, half of them blocked, had been seen.
PRIOR_ROWS = 10

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty if the URL is null or has no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url.cast("string"), F.lit(""))
    return F.translate(F.regexp_extract(url, parts, 1), _UPPER, _LOWER), F.regexp_extract(url, parts, 2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is the URL's or a parent of it and whose path begins the URL's; null if none fits."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        suffix, slash, rest = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith(F.lit("." + suffix)) & path.startswith(F.lit(slash + rest))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Numbers that describe how a URL is written."""
    n = F.greatest(F.char_length(url), F.lit(1))
    chars = F.array_distinct(F.split(url, ""))
    share = lambda c: (n - F.char_length(F.replace(url, c, F.lit("")))) / n
    entropy = F.aggregate(F.filter(chars, lambda c: c != ""), F.lit(0.0), lambda a, c: a - share(c) * F.log2(share(c)))
    return {
        "length": F.char_length(url).cast("double"),
        "host_length": F.char_length(host).cast("double"),
        "depth": F.size(F.array_remove(F.split(path, "/"), "")).cast("double"),
        "labels": F.size(F.split(host, r"\.")).cast("double"),
        "digits": F.char_length(F.regexp_replace(url, "[^0-9]+", "")) / n,
        "entropy": entropy,
        "parameters": F.when(F.instr(url, "?") > 0, F.regexp_count(url, F.lit("[?&][^&#]"))).otherwise(0).cast("double"),
    }


def _trained(examples: DataFrame, rows: int) -> GBTClassifier | None:
    """Trees fitted to at most ``rows`` labelled rows, half of them of each label, or None if only one label occurs.

    Each sampled row weighs as many rows as it stands for.
    """
    seen = {r["label"]: r["count"] for r in examples.groupBy("label").count().collect()}
    if len(seen) < 2:
        return None
    picked = None
    for label, count in sorted(seen.items()):
        some = examples.where(F.col("label") == label).orderBy(F.xxhash64("page_id", "length", "entropy")).limit(rows // 2)
        some = some.withColumn("weight", F.lit(max(1.0, count / (rows // 2))))
        picked = some if picked is None else picked.unionByName(some)
    # Few partitions: each step of the training is a job over them.
    picked = saved(VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep").transform(picked)
                   .select("features", "label", "weight").coalesce(2))
    return GBTClassifier(maxIter=10, maxDepth=3, maxBins=16, seed=7, cacheNodeIds=False, weightCol="weight").fit(picked)


def judged_urls(pages: DataFrame, rules: dict[str, str] = RULES, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """(page_id, host, path, rule, verdict): allow or block for every row of ``pages``.

    The rule's verdict holds where one fits, the trees' elsewhere.  If the
    rules don't decide some URLs either way there is nothing to learn from,
    and URLs without a rule get the labelled ones' only verdict, or allow.
    """
    host, path = split_url(F.col("url"))
    urls = pages.select("page_id", F.coalesce(F.col("url").cast("string"), F.lit("")).alias("url"), host.alias("host"), path.alias("path"))
    urls = urls.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    blocked = F.lit(None).cast("double")
    for rule, verdict in rules.items():
        blocked = F.when(F.col("rule") == rule, F.lit(float(verdict == "block"))).otherwise(blocked)
    urls = urls.withColumn("label", blocked).withColumn("suffix", F.substring_index("host", ".", -1))
    urls = saved(urls.withColumns(lexical_features(F.col("url"), F.col("host"), F.col("path"))).drop("url"))
    suffixes = urls.groupBy("suffix").agg(((F.coalesce(F.sum("label"), F.lit(0.0)) + PRIOR_ROWS / 2) / (F.count("label") + PRIOR_ROWS)).alias("suffix_blocked"),
                                          F.log1p(F.count(F.lit(1))).alias("suffix_seen"))
    described = urls.join(suffixes, "suffix")
    model = _trained(described.where("label is not null"), training_rows)
    if model is None:
        only = urls.agg(F.max("label")).first()[0]
        judged = described.withColumn("prediction", F.lit(only or 0.0))
    else:
        judged = model.transform(VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep").transform(described))
    verdict = F.when(F.coalesce("label", "prediction") > 0.5, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"))
