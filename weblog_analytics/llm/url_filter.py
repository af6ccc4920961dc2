"""Judging web addresses by rules, and by gradient-boosted trees where no rule applies.

A rule names a host and the start of a path, fits that host and its subdomains,
and the longest fitting rule decides. Addresses that rules decide are the labelled
examples the trees learn from: lengths, depth, digit ratio, character entropy,
parameter counts, and how often the examples with the same host suffix were
blocked. Everything runs as DataFrame expressions and Spark ML.

Null addresses and those without ``://`` have an empty host and path; no rule
fits them and the trees judge them like others. If the rules leave fewer than two
classes of examples, the method allows what no rule blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weblog_analytics.llm.frames import small_side, stored
from weblog_analytics.sources.tables import read_table

# (verdict, host, start of the path)
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
TRAIN_ROWS = 20_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_FEATURES = ["url_length", "host_length", "path_length", "host_depth", "path_depth", "digit_ratio", "entropy",
             "parameters", "hyphens", "has_fragment", "suffix_blocked", "suffix_known"]


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda n: F.coalesce(F.regexp_extract(url, pattern, n), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, as text, and its verdict; both null if none does."""
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, name, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        text, verdict = F.when(fits, F.lit(name + start)).otherwise(text), F.when(fits, F.lit(decision)).otherwise(verdict)
    return text, verdict


def _lexical(judged: DataFrame) -> DataFrame:
    """Adds the features that a single address shows, and its host suffix (the last two names)."""
    url, host, path = F.coalesce("url", F.lit("")), F.col("host"), F.col("path")
    count = lambda text, chars: F.length(text) - F.length(F.translate(text, chars, ""))
    length = F.greatest(F.length(url), F.lit(1))
    kinds = F.array_distinct(F.split(url, ""))
    share = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / length
    entropy = F.aggregate(kinds, F.lit(0.0), lambda total, c: total - F.when(share(c) > 0, share(c) * F.log2(share(c))).otherwise(0.0))
    features = {
        "url_length": F.length(url), "host_length": F.length(host), "path_length": F.length(path),
        "host_depth": count(host, "."), "path_depth": count(path, "/"), "digit_ratio": count(url, "0123456789") / length,
        "entropy": entropy, "parameters": count(url, "="), "hyphens": count(host, "-"), "has_fragment": F.sign(count(url, "#")),
    }
    return judged.withColumns({k: v.cast("double") for k, v in features.items()} | {"suffix": F.substring_index(host, ".", -2)})


def judge_addresses(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, train_rows: int = TRAIN_ROWS) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` (null where a rule decided) of every page.

    The trees learn from at most ``train_rows`` addresses decided by rules, chosen by hash over all of them; how often
    a host suffix was blocked is counted over all of them.
    """
    host, path = address_parts(F.col("url"))
    parsed = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    judged = parsed.withColumns({"rule": rule, "rule_verdict": verdict})
    decided = _lexical(judged.where("rule IS NOT NULL")).withColumn("label", (F.col("rule_verdict") == "block").cast("double"))
    sample = stored(decided.orderBy(F.xxhash64("url"), "page_id").limit(train_rows), "labelled-addresses")
    if sample.select("label").distinct().count() < 2:
        return judged.select("page_id", "host", "path", "rule", F.coalesce("rule_verdict", F.lit("allow")).alias("verdict"),
                             F.lit(None).cast("double").alias("block_score"))
    counts = stored(decided.groupBy("suffix").agg(F.sum("label").alias("blocked"), F.count("*").alias("known")), "host-suffixes")
    share = counts.agg(F.sum("blocked") / F.sum("known")).first()[0]
    suffixes = small_side(counts).select(
        F.col("suffix").alias("known_suffix"), ((F.col("blocked") + 5 * share) / (F.col("known") + 5)).alias("blocked_share"),
        F.log1p("known").alias("known_log"))

    def features(rows: DataFrame) -> DataFrame:
        known = rows.join(suffixes, F.col("suffix") == F.col("known_suffix"), "left").withColumns(
            {"suffix_blocked": F.coalesce("blocked_share", F.lit(share)), "suffix_known": F.coalesce("known_log", F.lit(0.0))})
        return VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(known)

    trees = GBTClassifier(maxIter=10, maxDepth=3, stepSize=0.3, seed=1, subsamplingRate=0.8).fit(features(sample).select("features", "label"))
    scored = trees.transform(features(_lexical(judged))).withColumn(
        "block_score", F.when(F.col("rule").isNull(), vector_to_array("probability")[1]))
    learned = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("rule_verdict", learned).alias("verdict"), "block_score")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict for the address of every page."""
    return judge_addresses(read_table(spark, data_dir, "pages"))
