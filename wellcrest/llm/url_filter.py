"""URL rules matched by host suffix and path prefix.

Every URL is expanded into the expressions a rule could be written as: suffixes of
its host joined with prefixes of its path that end in a slash, and with the whole
path. Only suffixes and prefixes of as many parts as some rule has are built, so a long
URL costs no more than its length. Expressions meet the rules in an equi-join on a short prefix
of their SHA-256 digest; the full digests then confirm the match, and the longest
rule decides, of equally long ones the last in code-point order.

A rule's path ends in a slash or is a whole path. A URL that is null or has no
"://" has an empty host and path and fits no rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcrest.llm import rows

#: Verdict per rule, written as host and path.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PREFIX_DIGITS = 8


def host(url: Column) -> Column:
    """What lies between the first "://" and the next "/", "?" or "#", with A-Z lower-cased."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, LOWER), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host, up to "?" or "#"."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def occurrences(text: Column, sign: str) -> Column:
    """How often the single character ``sign`` stands in ``text``."""
    return F.char_length(text) - F.char_length(F.replace(text, F.lit(sign), F.lit("")))


def depths(rules: DataFrame) -> DataFrame:
    """One row: the distinct numbers of host labels and of slashes that ``rules`` have."""
    host_part = F.substring_index("rule", "/", 1)
    slashes = occurrences(F.col("rule"), "/")
    return rules.agg(
        F.collect_set(occurrences(host_part, ".") + 1).alias("labels"), F.collect_set(F.when(slashes > 0, slashes)).alias("slashes")
    )


def expressions(host_col: Column, path_col: Column, labels: Column, slashes: Column) -> Column:
    """Host suffixes of so many ``labels`` joined with path prefixes of so many ``slashes`` and the whole path."""
    def part(text: Column, sign: str, count: Column) -> Column:
        return F.call_function("substring_index", text, F.lit(sign), count)

    hosts = F.transform(F.filter(labels, lambda n: n <= occurrences(host_col, ".") + 1), lambda n: part(host_col, ".", -n))
    folders = F.transform(
        F.filter(slashes, lambda n: n <= occurrences(path_col, "/")), lambda n: F.concat(part(path_col, "/", n), F.lit("/"))
    )
    paths = F.array_union(folders, F.array(path_col))
    return F.array_distinct(F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p)))))


def judge(urls: DataFrame, rules: DataFrame, default: str = "allow", url_col: str = "url") -> DataFrame:
    """``urls`` with host, path, rule (null if none fits) and verdict.

    ``rules`` has rule and verdict; rows with a null in either are ignored, and of
    a repeated rule the smallest verdict counts. Repeated rows all stay.
    """
    split = urls.select(
        F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"),
        host(F.col(url_col)).alias("host"), path(F.col(url_col)).alias("path"),
    )
    rules = rules.where("rule is not null and verdict is not null")
    asked = (
        split.where("host <> ''").crossJoin(F.broadcast(depths(rules)))
        .select("row", F.explode(expressions(*map(F.col, ("host", "path", "labels", "slashes")))).alias("expression"))
        .select("row", F.sha2(F.encode("expression", "UTF-8"), 256).alias("asked"))
        .withColumn("short", F.substring("asked", 1, PREFIX_DIGITS))
    )
    listed = (
        rules.groupBy("rule").agg(F.min("verdict").alias("verdict"))
        .withColumn("listed", F.sha2(F.encode("rule", "UTF-8"), 256))
        .withColumn("short", F.substring("listed", 1, PREFIX_DIGITS))
    )
    fits = (
        asked.join(listed, "short").where("asked = listed")
        .groupBy("row").agg(F.max(F.struct(F.char_length("rule").alias("length"), "rule", "verdict")).alias("best"))
    )
    return split.join(fits, "row", "left").select(
        "doc.*", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL judged by ``RULES``; a page no rule fits is allowed."""
    rules = spark.createDataFrame(list(RULES.items()), "rule string, verdict string")
    pages = rows.table(spark, folder, "pages").select("page_id", "url")
    return judge(pages, rules).select("page_id", "host", "path", "rule", "verdict")
