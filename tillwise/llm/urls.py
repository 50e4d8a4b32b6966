"""URL filter: allow and block rules, and gradient-boosted trees for what no rule covers.

The trees see only the spelling of a URL: lengths, depth, digits, entropy, parameters, and how the
host's suffix fared in the labelled URLs. They are fitted by Spark ML to URLs whose verdict is
known. Everything is planned as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.sources.warehouse import Warehouse, materialize, new_run_id

RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
"""(verdict, host, beginning of the path). A rule covers its host and all subdomains."""

LABELLED_URLS = 20_000
"""At most this many distinct labelled URLs are used to fit the trees; suffixes are counted over all."""

FEATURES = [
    "url_length", "host_length", "path_length", "host_depth", "path_depth", "digit_ratio", "hyphens",
    "host_entropy", "parameters", "has_fragment", "suffix_rate", "suffix_weight",
]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both are empty for null and for a URL without ``://``."""
    text = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(text, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(text, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that covers a host and path, as struct(rule, verdict), else null."""
    choice = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, name, start in sorted(rules, key=lambda rule: len(rule[1]) + len(rule[2])):
        covers = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        choice = F.when(covers, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(choice)
    return choice


def entropy(text: Column) -> Column:
    """Shannon entropy of a text's characters in bits."""
    characters = F.filter(F.split(text, ""), lambda c: c != "")
    share = lambda c: F.size(F.filter(characters, lambda other: other == c)) / F.size(characters)
    return F.aggregate(F.transform(F.array_distinct(characters), share), F.lit(0.0), lambda total, p: total - p * F.log2(p))


def lexical_features(urls: DataFrame) -> DataFrame:
    """Add the lexical features to a table of (url, host, path)."""
    url = F.coalesce("url", F.lit(""))
    count = lambda text, pattern: (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("double")
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    return urls.withColumns(
        {
            "url_length": F.length(url).cast("double"),
            "host_length": F.length("host").cast("double"),
            "path_length": F.length("path").cast("double"),
            "host_depth": count(F.col("host"), r"\."),
            "path_depth": count(F.col("path"), "/"),
            "digit_ratio": count(url, "[0-9]") / F.greatest(F.length(url), F.lit(1)),
            "hyphens": count(F.col("host"), "-"),
            "host_entropy": entropy(F.col("host")),
            "parameters": F.when(query != "", count(query, "&") + 1).otherwise(0.0),
            "has_fragment": F.contains(url, F.lit("#")).cast("double"),
            "suffix": F.substring_index("host", ".", -1),
        }
    )


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``allow`` or ``block`` for every URL: id, host, path, ``rule``, ``verdict``, ``block_score``.

    The longest matching rule decides. URLs that a rule covers are also the labelled examples for
    the trees, which decide the rest. If the examples all have one verdict the rest get it, and
    without examples they are allowed. Repeated rows are answered one by one.
    """
    host, path = url_parts(F.col(url_col))
    judged = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host.alias("host"), path.alias("path"))
    judged = judged.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    known = lexical_features(judged.filter("match is not null").select("url", "host", "path", "match").distinct())
    known = known.withColumn("label", (F.col("match.verdict") == "block").cast("double"))
    sample = materialize(known.orderBy(F.xxhash64("url"), "url").limit(LABELLED_URLS))
    # Written to a file, whose size tells Spark whether the suffixes are few enough to broadcast.
    folder = Warehouse.of(pages.sparkSession).path("url-suffixes", new_run_id())
    known.groupBy("suffix").agg(F.sum("label").alias("blocked"), F.count(F.lit(1)).alias("n")).write.parquet(folder)
    suffixes = pages.sparkSession.read.parquet(folder)
    base = suffixes.agg(F.sum("blocked") / F.sum("n")).first()[0]
    rate = F.coalesce((F.col("blocked") + F.lit(base or 0.0) * 5) / (F.col("n") + 5), F.lit(base or 0.0))

    def assembled(urls: DataFrame) -> DataFrame:
        urls = urls.join(suffixes, "suffix", "left")
        urls = urls.withColumn("suffix_rate", rate).withColumn("suffix_weight", F.log1p(F.coalesce("n", F.lit(0))).cast("double"))
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(urls)

    if base is None or base in (0.0, 1.0):
        scored = judged.withColumn("block_score", F.lit(base or 0.0))
    else:
        model = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=11).fit(assembled(sample).select("features", "label"))
        scored = model.transform(assembled(lexical_features(judged))).withColumn("block_score", vector_to_array("probability")[1])
    verdict = F.coalesce("match.verdict", F.when(F.col("block_score") >= 0.5, "block").otherwise("allow"))
    return scored.select(F.col("id").alias(id_col), "host", "path", F.col("match.rule").alias("rule"), verdict.alias("verdict"), "block_score")


def page_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judge_urls(spark.read.parquet(f"{source}/pages.parquet"))
