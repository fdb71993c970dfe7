"""Judge web addresses by rules, and by boosted trees where no rule fits.

The trees look at the address alone: lengths, depth, digits, entropy,
parameters, and how often labelled addresses with the same suffix are allowed.
All of it is DataFrame expressions and Spark's own tree learner.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.session import storage_root

#: verdict, host, start of path
Rule = tuple[str, str, str]
_PARTS = r"://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def address_parts(url: Column) -> dict[str, Column]:
    """``host``, A-Z in lower case, and ``path``; both empty for null or where no ``://`` is."""
    return {"host": F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER),
            "path": F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))}


def fitting_rule(rules: Sequence[Rule], value: int | None = None) -> Column:
    """The longest rule whose host is the address's or a parent of it and whose path begins the address's, else null.

    Gives the rule's text, host and path, or its field number ``value``.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r[1] + r[2])):
        own_host = (F.col("host") == rule[1]) | F.col("host").endswith("." + rule[1])
        found = F.when(own_host & F.col("path").startswith(rule[2]),
                       F.lit(rule[1] + rule[2] if value is None else rule[value])).otherwise(found)
    return found


def lexical_features(url: Column) -> dict[str, Column]:
    text = F.coalesce(url, F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))
    shares = F.transform(F.array_distinct(F.split(text, "")), lambda c: (F.length(text) - F.length(F.replace(text, c, F.lit("")))) / size)
    return {"url_length": F.length(text), "host_length": F.length("host"), "host_parts": F.size(F.split("host", r"\.")),
            "depth": F.length("path") - F.length(F.replace(F.col("path"), F.lit("/"), F.lit(""))),
            "digit_ratio": F.length(F.regexp_replace(text, "[^0-9]", "")) / size,
            "entropy": F.aggregate(shares, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0)),
            "parameters": F.size(F.split(F.regexp_extract(text, r"\?([^#]*)", 1), "[&;]")) - (F.regexp_extract(text, r"\?([^#]*)", 1) == "").cast("int"),
            "section_length": F.length(F.regexp_extract("path", "^/([^/]*)", 1))}


def judge(pages: DataFrame, rules: Sequence[Rule], *, key: str = "page_id", url: str = "url", most: int = 20_000) -> DataFrame:
    """``host``, ``path``, ``rule`` and ``verdict`` (allow or block) for each address.

    The trees learn from at most ``most`` addresses that a rule judges, those
    with the least hash.  If these have only one verdict, or there are none,
    there is nothing to learn and the rest get that verdict, or ``allow``.
    """
    storage_root(pages.sparkSession)
    address = F.col("url")
    parts = pages.select(F.col(key).alias("key"), F.col(url).alias("url")).withColumns(address_parts(address))
    judged = parts.withColumns({"rule": fitting_rule(rules), "ruled": fitting_rule(rules, 0)})
    suffix = F.substring_index("host", ".", -1)
    sample = (judged.where("ruled is not null").orderBy(F.xxhash64("url"), "key").limit(most)
              .select("url", "host", "path", (F.col("ruled") == "allow").cast("double").alias("label")).checkpoint())
    verdicts = [row[0] for row in sample.select("label").distinct().collect()]
    if len(verdicts) < 2:
        rest = F.lit("block" if verdicts == [0.0] else "allow")
        return judged.select(F.col("key").alias(key), "host", "path", "rule", F.coalesce("ruled", rest).alias("verdict"))
    overall = sample.agg(F.avg("label")).first()[0]
    # At most one row for each sampled address, so small enough to send everywhere.
    by_suffix = F.broadcast(sample.groupBy(suffix.alias("suffix")).agg(
        ((F.sum("label") + 10 * overall) / (F.count("*") + 10)).alias("suffix_allowed"), F.log1p(F.count("*")).alias("suffix_seen")))
    features = lexical_features(address)
    names = [*features, "suffix_allowed", "suffix_seen"]

    def described(rows: DataFrame) -> DataFrame:
        seen = rows.withColumn("suffix", suffix).join(by_suffix, "suffix", "left").fillna({"suffix_allowed": overall, "suffix_seen": 0.0})
        return VectorAssembler(inputCols=names, outputCol="features").transform(seen.withColumns(features)).drop("suffix", *names)

    trees = GBTClassifier(maxIter=12, maxDepth=4, maxBins=32, seed=1).fit(described(sample))
    return (trees.transform(described(judged))
            .select(F.col("key").alias(key), "host", "path", "rule",
                    F.coalesce("ruled", F.when(F.col("prediction") == 1, "allow").otherwise("block")).alias("verdict")))
